"""Column expressions and small array helpers; nothing here triggers a Spark job."""
