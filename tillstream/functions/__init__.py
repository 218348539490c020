"""Column expressions. All are native Spark, work on streams, and never raise on invalid values."""
