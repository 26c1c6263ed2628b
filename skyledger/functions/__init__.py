"""Column expressions shared by the models and reports, using only Spark's built-in functions."""
