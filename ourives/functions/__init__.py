"""Column expressions. Each function takes column names and uses only Spark's built-ins."""
