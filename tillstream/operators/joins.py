"""Joins on skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import optimization_barrier


def join_skewed(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that spreads hot keys in ``df`` across tasks.

    Spark broadcasts ``lookup`` if its runtime size is below the broadcast threshold. Otherwise,
    adaptive query execution splits skewed partitions of ``df``, unless ``lookup`` is already
    partitioned by the join key (as after any aggregation on it) or the next operator would reuse
    the join's partitioning. An optimization barrier on the key in both places enables the split.
    """
    join_key = on if isinstance(on, str) else on[0]
    barrier_key = optimization_barrier(F.col(join_key))
    return df.join(lookup.withColumn(join_key, barrier_key), on, how).withColumn(
        join_key, barrier_key
    )
