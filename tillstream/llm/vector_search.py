"""Exact top-k search by inner product, for any number of queries.

Vectors are sorted by norm and split into equal-sized shards; queries are hash-partitioned into blocks.
A task searches one shard for one block, so neither table is broadcast and duplicate vectors cause no
skew. Every query first searches the shard with the largest norms. Its k-th best score there becomes a
threshold, used to prune the remaining shards whose norms are too small to reach it.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import integer_divide
from tillstream.llm.corpus import array_sum
from tillstream.llm.norm_buckets import NO_SCORE, TOLERANCE, TopKSearch, Vectors
from tillstream.llm.tasks import ship_package
from tillstream.operators.joins import join_skewed
from tillstream.operators.ordering import with_row_index
from tillstream.sources.workspace import materialize, release


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component x to floor(scale * x); return null if the vector or a component is null or not finite."""
    scaled = F.transform(vector, lambda component: component.cast("double") * scale)
    is_finite = F.forall(scaled, lambda component: F.abs(component) < math.inf)
    return F.when(is_finite, F.transform(scaled, lambda component: F.floor(component)))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return up to ``k`` top matches per query by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables have a ``vec_id`` and an integer ``vector``, and a query never matches its own id. Ties go
    to the smaller id. Rows with a null id, vector or component are ignored, and rows are deduplicated by
    id, keeping the greatest vector. Vectors with fewer dimensions are zero-padded. Scores are exact,
    but are clamped to the 64-bit range on overflow.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    ship_package(vectors.sparkSession)
    queries = materialize(_with_norm(queries))
    vectors = _assign_shards(vectors, shard_rows)
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)))

    threshold_defaults = {"bar_score": F.lit(NO_SCORE), "bar_id": F.lit(NO_SCORE)}
    initial_hits = materialize(
        _rank_hits(
            _search_shards(
                queries.withColumns(threshold_defaults | {"shard": F.lit(0)}),
                vectors,
                k,
            ),
            k,
        )
    )
    thresholds = (
        initial_hits.filter(F.col("rank") == k)
        .select("query_id", "score", "vec_id")
        .toDF("vec_id", *threshold_defaults)
    )
    max_norms = vectors.groupBy("shard").agg(F.max("norm").alias("longest"))
    probes = (
        queries.join(thresholds, "vec_id", "left")
        .withColumns(
            {
                name: F.coalesce(name, default)
                for name, default in threshold_defaults.items()
            }
        )
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
        .filter(F.col("shard") > 0)
    )
    can_reach_threshold = F.col("norm") * F.col("longest") * (1 + TOLERANCE) >= F.col(
        "bar_score"
    )
    remaining_hits = _search_shards(
        join_skewed(probes, max_norms, "shard", "inner").filter(can_reach_threshold),
        vectors,
        k,
    )
    return _rank_hits(initial_hits.drop("rank").unionByName(remaining_hits), k)


def _with_norm(vectors: DataFrame) -> DataFrame:
    non_null = vectors.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda component: component.isNotNull())
    )
    deduplicated = non_null.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max("vector").alias("vector")
    )
    squares = F.transform("vector", lambda component: F.pow(component, 2))
    return deduplicated.withColumn("norm", F.sqrt(array_sum(squares)))


def _assign_shards(vectors: DataFrame, shard_rows: int) -> DataFrame:
    with_norms = materialize(_with_norm(vectors))
    ordered = with_row_index(
        with_norms.withColumn("shortness", 0 - F.col("norm")), ["shortness", "vec_id"]
    )
    shard = integer_divide(F.col("position"), shard_rows).cast("int")
    sharded = materialize(
        ordered.select("vec_id", "vector", "norm", shard.alias("shard"))
    )
    release(with_norms)
    return sharded


def _search_shards(probes: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per query and probed shard. A shard is replicated only for blocks that probe it."""

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        n_dims = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (block, shard)
            ),
        )
        query_vectors = _as_vectors(block, n_dims)
        search = TopKSearch(
            query_vectors, k, block["bar_score"].to_numpy(), block["bar_id"].to_numpy()
        )
        hits = search.run(_as_vectors(shard, n_dims))
        return pa.table(
            {
                "query_id": query_vectors.ids[hits.queries],
                "vec_id": hits.ids,
                "score": hits.scores,
            }
        )

    shard_block_pairs = (
        probes.select("shard", "block").distinct().toDF("shard", "visitor")
    )
    replicated_vectors = join_skewed(
        vectors.drop("norm"), shard_block_pairs, "shard", "inner"
    )
    return (
        probes.groupBy("shard", "block")
        .cogroup(replicated_vectors.groupBy("shard", "visitor"))
        .applyInArrow(search_cogroup, "query_id bigint, vec_id bigint, score bigint")
    )


def _as_vectors(table: pa.Table, n_dims: int) -> Vectors:
    values = np.zeros((len(table), n_dims), np.int64)
    value_mask = (
        np.arange(n_dims) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    )
    values[value_mask] = pc.list_flatten(table["vector"]).to_numpy()
    return Vectors(table["vec_id"].to_numpy(), values)


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
