"""Structured Streaming jobs. Each ``start_*`` function returns the running query for the caller to await or stop."""
