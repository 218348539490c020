"""Sales and clickstream analytics for a web shop, as Spark batch and streaming jobs."""

__version__ = "0.1.0"
