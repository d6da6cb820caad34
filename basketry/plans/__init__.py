"""Jobs that read inputs from paths, compose operators and write the results."""
