"""Labels and features for candidates. Features for week w use no data after that week."""
