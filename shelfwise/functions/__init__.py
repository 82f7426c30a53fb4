"""Column -> Column building blocks; all are built-in Spark expressions."""
