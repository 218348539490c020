"""Near-duplicate document detection using MinHash LSH, verification, and connected components.

No step enumerates all pairs in a bucket, and no task has to load an entire bucket:

1. Documents with identical shingle sets are deduplicated to one representative.
2. LSH banding selects as candidates the representatives that collide with others in enough buckets.
3. Each candidate is compared with its anchor, the most central candidate in any of its buckets, in blocks
   of bounded size. This resolves large clusters of near-duplicates in linear time.
4. Shingles exclusive to one of the resulting groups bound its similarity to any other text. This prunes,
   in linear time, the texts that only share a passage or a template.
5. The remaining candidates are compared block by block with the others in their buckets, so no match is
   lost. Only this step is quadratic, for clusters whose similarity is just below the threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.functions.columns import named
from tillstream.llm.components import connected_components
from tillstream.llm.corpus import unused_column_name
from tillstream.llm.minhash import MinHash, union_shingles
from tillstream.llm.tasks import apply_text_udf, utf8_text
from tillstream.operators.joins import join_skewed
from tillstream.sources.workspace import materialize, release

BLOCK_BYTES = 2**21
# Every text counts as at least this many bytes, which also bounds the number of texts per block.
_MIN_TEXT_BYTES = 4096
_ANCHOR_STEPS = 2
_COMPARED = pa.schema(
    dict.fromkeys(("doc_id", "anchor", "root", "n_shingles", "n_core"), pa.int64())
    | {"pooled": pa.list_(pa.int64())}
)


def near_duplicates(
    documents: DataFrame, scheme: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Texts without
    words match nothing. Rows with a null id also match nothing, and are kept with a null component.
    Duplicate rows get the same result, and the matches of different texts that share an id are merged.
    Each task compares two blocks of about ``block_bytes`` of text; the block size never affects the result.
    """
    sketch = apply_text_udf(
        documents.sparkSession,
        scheme.sketch,
        "n_shingles bigint, fingerprint binary, buckets array<bigint>",
    )
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    sketches = materialize(
        documents.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    is_matchable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    representatives = materialize(
        sketches.where(is_matchable)
        .groupBy("fingerprint", "buckets")
        .agg(F.min("doc_id").alias("doc_id"))
    )

    candidates = materialize(
        _with_texts(_find_lsh_candidates(representatives, scheme), documents)
    )
    anchored = materialize(_assign_anchors(candidates))
    first_pass = materialize(
        _compare(
            _assign_tiles_by_anchor(anchored, block_bytes),
            candidates,
            scheme,
            pool=True,
        )
    )
    unresolved = materialize(
        _find_unresolved_candidates(first_pass, candidates, scheme)
    )
    comparisons = materialize(_find_cluster_comparisons(unresolved, scheme))
    second_pass = _compare(
        _assign_tiles_by_comparison(comparisons, block_bytes),
        candidates,
        scheme,
        pool=False,
    )
    components = connected_components(
        first_pass.union(second_pass).select("doc_id", "root")
    )
    release(candidates, anchored, first_pass, unresolved, comparisons)

    component_lookup = representatives.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    ).select("fingerprint", F.coalesce("component", "doc_id").alias("component"))
    component = F.when(is_matchable, F.col("component")).otherwise(F.col("doc_id"))
    return join_skewed(sketches, component_lookup, "fingerprint").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHash = MinHash()
) -> DataFrame:
    """Return the documents that ``near_duplicates`` keeps, with all their columns and duplicate rows removed.

    Only rows that share an id (including null) are checked for exact duplicates. They are deduplicated on
    both id and text, so a heavily skewed id is distributed across tasks.
    """
    join_key = unused_column_name(documents, "key")
    hash_col = unused_column_name(documents, "digest")
    # Wrap the id in a struct to make the joins null-safe.
    null_safe_id = F.struct(F.col("doc_id").cast("bigint").alias("doc_id"))
    by_id = near_duplicates(documents, scheme).groupBy("doc_id")
    id_stats = by_id.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("uses"))
    flagged_ids = materialize(
        id_stats.where("NOT kept OR uses > 1").select(
            null_safe_id.alias(join_key), "kept"
        )
    )

    keyed = documents.withColumn(join_key, null_safe_id)
    columns = [named(name) for name in documents.columns]
    unique_id_rows = join_skewed(keyed, flagged_ids.select(join_key), join_key, "anti")
    shared_id_rows = join_skewed(
        keyed, flagged_ids.where("kept").select(join_key), join_key, "semi"
    )
    deduplicated = shared_id_rows.withColumn(
        hash_col, F.xxhash64("text")
    ).dropDuplicates([join_key, hash_col])
    return unique_id_rows.select(columns).union(deduplicated.select(columns))


def _find_lsh_candidates(representatives: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the representatives that could have a match, with the ``buckets`` to search and their ``centrality``.

    Prefix filtering: matching texts share at least ``min_shared_bands`` buckets, so they still share one after
    each drops its ``min_shared_bands - 1`` largest. This empties buckets that boilerplate fills with dissimilar texts.
    """
    entries = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    buckets_by_size = F.sort_array(F.collect_list(F.struct("size", "bucket")))["bucket"]
    prefix_length = F.size("buckets") - (scheme.min_shared_bands - 1)
    return (
        join_skewed(entries, bucket_sizes, "bucket", "inner")
        .groupBy("doc_id")
        .agg(buckets_by_size.alias("buckets"), F.sum("size").alias("centrality"))
        .where(prefix_length > 0)
        .withColumn("buckets", F.slice("buckets", 1, prefix_length))
    )


def _with_texts(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    texts = documents.select("doc_id", utf8_text().alias("text"))
    weight = F.greatest(F.length("text"), F.lit(_MIN_TEXT_BYTES))
    return (
        join_skewed(texts, candidates, "doc_id", "inner")
        .distinct()
        .withColumn("weight", weight)
    )


def _assign_anchors(suspects: DataFrame) -> DataFrame:
    """Pick each candidate's ``anchor`` by centrality, which favours source texts as they are in the largest buckets."""
    entries = suspects.select(
        "doc_id", "weight", "centrality", F.explode("buckets").alias("bucket")
    )
    bucket_centres = entries.groupBy("bucket").agg(
        F.max(F.struct("centrality", "doc_id")).alias("centre")
    )
    return (
        join_skewed(entries, bucket_centres, "bucket")
        .groupBy("doc_id", "weight")
        .agg(F.max("centre")["doc_id"].alias("anchor"))
    )


def _block_count(weight: Column, block_bytes: int) -> Column:
    """Return an aggregate for the number of blocks the texts need. An oversized text counts as one block."""
    return F.ceil(
        F.sum(F.when(weight > block_bytes, block_bytes).otherwise(weight)) / block_bytes
    )


def _assign_tiles_by_anchor(anchored: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each anchor's candidates into tiles of one block, replicating the anchor to every tile."""
    block_counts = anchored.groupBy("anchor").agg(
        _block_count(F.col("weight"), block_bytes).alias("blocks")
    )
    tile = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    member_id = F.explode(F.array("doc_id", "anchor"))
    assignments = join_skewed(anchored, block_counts, "anchor").select(
        "anchor", tile, member_id
    )
    return assignments.toDF("anchor", "tile", "doc_id").distinct()


def _may_meet_threshold(other_private_count: Column, scheme: MinHash) -> Column:
    """Check the Jaccard upper bound across groups: private shingles are in the union but never the intersection."""
    n_shingles = F.col("n_shingles")
    return 100 * (n_shingles - F.col("private")) >= scheme.percent * (
        n_shingles + other_private_count
    )


def _find_unresolved_candidates(
    first_pass: DataFrame, suspects: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return candidates that could still match outside their group, with cluster (``pack``) and ``private`` count.

    A shingle is private if it occurs in every member of the group, across all its tiles, and in no other candidate.
    """
    root_rows = first_pass.where(F.col("n_core").isNotNull())
    shingles = root_rows.select(
        "root", "n_core", F.posexplode("pooled").alias("place", "shingle")
    )
    n_core_tiles = F.count_if(F.col("place") < F.col("n_core")).alias("tiles")
    by_shingle = shingles.groupBy("shingle").agg(
        F.min("root").alias("root"), F.max("root").alias("last"), n_core_tiles
    )
    exclusive_counts = (
        by_shingle.where("root = last")
        .groupBy("root", "tiles")
        .agg(F.count("*").alias("private"))
    )
    groups = (
        root_rows.groupBy("root")
        .agg(F.count("*").alias("tiles"))
        .join(exclusive_counts, ["root", "tiles"])
    )
    return (
        join_skewed(first_pass, groups, "root")
        .groupBy("doc_id", "n_shingles")
        .agg(F.min(F.zeroifnull("private")).alias("private"))
        .where(_may_meet_threshold(F.lit(0), scheme))
        .join(_assign_clusters(first_pass), "doc_id")
        .join(suspects.select("doc_id", "weight", "buckets"), "doc_id")
    )


def _assign_clusters(first_pass: DataFrame) -> DataFrame:
    """Assign each candidate a cluster (``pack``): an anchor, and whether the two are known to be connected.

    Chains of near-duplicates have many anchors, each with an anchor of its own. Following these for a few
    hops merges them into two clusters, which avoids comparing hundreds of clusters pairwise.
    """
    cluster = F.struct("anchor", (F.col("root") == F.col("anchor")).alias("is_linked"))
    initial_cluster = F.max(
        F.struct(F.col("anchor") != F.col("doc_id"), cluster.alias("pack"))
    )["pack"]
    clusters = (
        first_pass.groupBy("doc_id")
        .agg(initial_cluster.alias("pack"))
        .select("doc_id", "pack.*")
    )
    next_hops = clusters.toDF("anchor", "next", "leads_on")
    for _ in range(_ANCHOR_STEPS):
        clusters = join_skewed(clusters, next_hops, "anchor").select(
            "doc_id",
            F.col("next").alias("anchor"),
            (F.col("is_linked") & F.col("leads_on")).alias("is_linked"),
        )
    return clusters.select("doc_id", F.struct("anchor", "is_linked").alias("pack"))


def _find_cluster_comparisons(unresolved: DataFrame, scheme: MinHash) -> DataFrame:
    """Pair each candidate with every cluster (``other``) in its buckets that could match, its own only if unlinked."""
    entries = unresolved.withColumn("bucket", F.explode("buckets"))
    clusters = entries.groupBy("bucket", F.col("pack").alias("other")).agg(
        F.min("private").alias("others_private")
    )
    return (
        entries.join(clusters, "bucket")
        .where((F.col("pack") != F.col("other")) | ~F.col("pack.is_linked"))
        .where(_may_meet_threshold(F.col("others_private"), scheme))
        .select("doc_id", "weight", "pack", "other")
        .distinct()
    )


def _assign_tiles_by_comparison(comparisons: DataFrame, block_bytes: int) -> DataFrame:
    """Split both sides of each cluster pair into blocks, and assign a tile to each pair of opposite blocks."""
    paired = comparisons.withColumn("meeting", F.sort_array(F.array("pack", "other")))
    side_filters = [F.col("pack") == F.col("meeting")[side] for side in (0, 1)]
    n_blocks = F.array(
        *(
            _block_count(F.when(on_side, F.col("weight")), block_bytes)
            for on_side in side_filters
        )
    )
    block_counts = paired.groupBy("meeting").agg(n_blocks.alias("blocks"))

    side = F.when(side_filters[0], 0).otherwise(1)
    block_key = F.xxhash64("pack", F.pmod(F.xxhash64("doc_id"), F.get("blocks", side)))
    other_block_key = F.xxhash64("other", "other_block")
    tile = F.xxhash64(
        F.least(block_key, other_block_key), F.greatest(block_key, other_block_key)
    )
    return (
        join_skewed(paired, block_counts, "meeting")
        .withColumn(
            "other_block",
            F.explode(F.sequence(F.lit(0), F.get("blocks", 1 - side) - 1)),
        )
        .select(
            F.lit(None).cast("bigint").alias("anchor"), tile.alias("tile"), "doc_id"
        )
    )


def _compare(
    seats: DataFrame, suspects: DataFrame, scheme: MinHash, pool: bool
) -> DataFrame:
    """Label each tile assignment in ``seats`` with the ``root`` of its group of matches within the tile.

    The root is the anchor if the group contains it. With ``pool``, the root's row also has the union of the
    group's shingles (``pooled``) and the number common to all members (``n_core``).
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        rows = tile.sort_by(
            [("is_anchor", "descending"), ("doc_id", "ascending")]
        ).to_pylist()
        shingle_sets = [scheme.shingles(row.pop("text")) for row in rows]
        roots = scheme.linked_groups(shingle_sets)
        for index, row in enumerate(rows):
            row |= {
                "root": rows[roots[index]]["doc_id"],
                "n_shingles": len(shingle_sets[index]),
            }
            if pool and roots[index] == index:
                union, n_core = union_shingles(
                    [shingle_sets[member] for member in np.flatnonzero(roots == index)]
                )
                row |= {"pooled": union.view(np.int64), "n_core": n_core}
        return pa.Table.from_pylist(rows, _COMPARED)

    return (
        join_skewed(seats, suspects.select("doc_id", "text"), "doc_id", "inner")
        .withColumn("is_anchor", F.col("doc_id").eqNullSafe(F.col("anchor")))
        .groupBy("anchor", "tile")
        .applyInArrow(compare_tile, from_arrow_schema(_COMPARED))
    )
