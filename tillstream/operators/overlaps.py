"""Exact set-overlap join that finds item pairs sharing enough groups, without a full self-join per group.

Items are products here, and groups are their baskets or their buyers. The method is prefix
filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Groups are ordered globally, smallest first.
Two items that share k groups still share one after each excludes its suffix: its last k - 1 groups,
which are its largest. So a huge basket or the guest account generates no candidate pairs. It is
only probed to verify the candidates from smaller groups, which keeps the counts exact.

Small groups always stay in the prefix, because generating their few pairs is cheaper than probing.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.joins import join_skewed
from tillstream.sources.workspace import materialize

_SMALL_GROUP_SIZE = 16
_TILE_SIZE = 512
_LEVELS_PER_SIZE_CLASS = 64


def find_overlapping_pairs(
    memberships: DataFrame,
    min_size: int,
    needed_by_item: Callable[[Column], Column],
    needed_by_pair: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return pairs ``item_a < item_b`` with their group counts (``size_a``, ``size_b``) and overlap (``shared``).

    ``memberships`` holds distinct ``item`` and ``group`` rows and is read several times. Items in fewer
    than ``min_size`` groups are excluded. ``needed_by_pair`` gives the minimum overlap for two item
    sizes, and ``needed_by_item`` a lower bound on it, at least 1, from one size alone.
    """
    entries = materialize(_with_prefix_cutoffs(memberships, min_size, needed_by_item))
    in_prefix = F.col("level") <= F.col("cut")
    min_overlap = needed_by_pair(F.col("size_a"), F.col("size_b"))

    # Shared groups up to the lower of a pair's two cutoffs are already counted. Any others are in
    # the suffix of the item with that cutoff. If the cutoffs are equal, probe with the shorter suffix.
    a_is_probe = F.struct("cut_a", "aside_a") <= F.struct("cut_b", "aside_b")
    suffix_size = F.when(a_is_probe, F.col("aside_a")).otherwise(F.col("aside_b"))
    candidates = materialize(
        _count_prefix_overlaps(entries.filter(in_prefix)).filter(
            F.least(F.col("met") + suffix_size, "size_a", "size_b") >= min_overlap
        )
    )
    unverified = (
        candidates.filter(suffix_size > 0)
        .withColumn(
            "prober", F.when(a_is_probe, F.col("item_a")).otherwise(F.col("item_b"))
        )
        .withColumn(
            "item", F.when(a_is_probe, F.col("item_b")).otherwise(F.col("item_a"))
        )
    )
    suffixes = entries.filter(~in_prefix).select(F.col("item").alias("prober"), "group")
    members = entries.filter(F.col("level") > 0).select(
        "item", "group", F.lit(True).alias("is_member")
    )
    pair_columns = ("item_a", "item_b", "size_a", "size_b")
    return (
        join_skewed(
            join_skewed(unverified, suffixes, "prober"), members, ["item", "group"]
        )
        .groupBy(*pair_columns)
        .agg((F.max("met") + F.count("is_member")).alias("shared"))
        .filter(F.col("shared") >= min_overlap)
        .unionByName(
            candidates.filter(suffix_size == 0).select(
                *pair_columns, F.col("met").alias("shared")
            )
        )
    )


def _with_prefix_cutoffs(
    memberships: DataFrame, min_size: int, needed_by_item: Callable[[Column], Column]
) -> DataFrame:
    """Add the group's ``level`` and the item's ``size``, last prefix level (``cut``) and suffix size (``aside``).

    Levels order the groups coarsely, by size class and hash. There are a few thousand at most, so
    the window below stays small even for an item that is in every group. Small groups share level 0.
    """
    size_class = F.floor(F.log2("count"))
    level = size_class * _LEVELS_PER_SIZE_CLASS + F.pmod(
        F.xxhash64("group"), _LEVELS_PER_SIZE_CLASS
    )
    large_groups = (
        memberships.groupBy("group").count().filter(F.col("count") > _SMALL_GROUP_SIZE)
    )
    group_levels = materialize(large_groups.select("group", level.alias("level")))
    with_levels = join_skewed(memberships, group_levels, "group").fillna({"level": 0})

    item_window = Window.partitionBy("item")
    size = F.sum("count").over(item_window)
    cutoffs = (
        with_levels.groupBy("item", "level")
        .count()
        .withColumns(
            {
                "size": size,
                "aside": size - F.sum("count").over(item_window.orderBy("level")),
            }
        )
        .filter(
            (F.col("size") >= min_size)
            & (F.col("aside") < needed_by_item(F.col("size")))
        )
        .groupBy("item", "size")
        .agg(F.min("level").alias("cut"), F.max("aside").alias("aside"))
    )
    return join_skewed(with_levels, cutoffs, "item", "inner")


def _count_prefix_overlaps(prefixes: DataFrame) -> DataFrame:
    """Count the prefix groups shared by each item pair, as ``met``."""
    small = _repartition_for_pairs(prefixes.filter(F.col("level") == 0), "group")
    large = prefixes.filter(F.col("level") > 0)
    # Both sides of the self-join reuse the same shuffle.
    small_pairs = small.select("group", *_alias_item_columns("a")).join(
        small.select("group", *_alias_item_columns("b")), "group"
    )
    pairs = small_pairs.unionByName(_generate_tiled_pairs(large)).drop("group")
    return (
        pairs.filter(F.col("item_a") < F.col("item_b"))
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("met"))
    )


def _generate_tiled_pairs(prefixes: DataFrame) -> DataFrame:
    """Generate all item pairs within each group. Groups still large after prefix filtering are joined in tiles."""
    tile_counts = (
        prefixes.groupBy("group")
        .agg(F.ceil(F.count("*") / _TILE_SIZE).alias("tiles"))
        .filter("tiles > 1")
    )
    tiled = join_skewed(prefixes, tile_counts, "group").fillna({"tiles": 1})
    join_keys = ["group", "tile_a", "tile_b"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        replicated = tiled.select(
            "group",
            F.pmod(F.xxhash64("item"), "tiles").alias(f"tile_{side}"),
            F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias(
                f"tile_{other_side}"
            ),
            *_alias_item_columns(side),
        )
        return _repartition_for_pairs(replicated, *join_keys)

    # Force a sort-merge join: a broadcast join would leave all tiles of a group in the task that read it.
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), join_keys)
        .drop("tile_a", "tile_b")
    )


def _repartition_for_pairs(df: DataFrame, *keys: str) -> DataFrame:
    """Use every shuffle partition. AQE would coalesce them by input size, ignoring the join's fan-out."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _alias_item_columns(side: str) -> list[Column]:
    return [
        F.col(name).alias(f"{name}_{side}") for name in ("item", "size", "cut", "aside")
    ]
