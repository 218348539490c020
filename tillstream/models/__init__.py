"""Machine learning models, trained on Spark and evaluated on held-out data."""
