"""Column functions built from native Spark expressions. None of them raises on invalid data."""
