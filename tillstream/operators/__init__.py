"""DataFrame transformations and the batch jobs that write their results."""
