"""Finding benchmark passages in training text by spaced seeds, with built-in functions only.

A seed hashes the words under the ones of a mask and ignores those under its zeros, so it survives
a changed word where a plain n-gram would not. Equal seeds align an item with a document, and the
words around them are then compared one by one.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import let
from tillstream.llm.corpus import (
    array_sum,
    join_lookup_column,
    document_key,
    unused_column_name,
    text_or_empty,
)
from tillstream.operators.joins import join_skewed
from tillstream.sources.workspace import materialize, release

_CHUNK_WORDS = 256


@dataclass(frozen=True)
class SpacedSeeds:
    """A text overlaps an item if ``window`` words in a row match but for ``substitutions`` at most.

    An item that is shorter than the window must occur whole and unchanged, and one of fewer than
    ``min_words`` words is too common a phrase to count. Words are lower-cased matches of ``word_pattern``.
    The masks must be lossless: wherever the substitutions fall, one of them fits around all.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")
    min_words: int = 8
    word_pattern: str = r"[\p{L}\p{N}]+"

    def __post_init__(self) -> None:
        if not min(map(len, self.masks)) <= self.min_words <= self.window:
            raise ValueError(
                "min_words must lie between the length of the shortest mask and the window."
            )
        placements = [
            {shift + offset for offset in ones}
            for ones in self.offsets
            for shift in range(self.window - ones[-1])
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"The masks would miss a window with substitutions at {changed}."
                )

    @property
    def offsets(self) -> list[list[int]]:
        """Where each mask has its ones."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    name: str = "overlaps",
    max_broadcast_seeds: int = 2_000_000,
) -> DataFrame:
    """Add the document's overlaps with the ``benchmark`` (``item_id``, ``text``), one for each alignment.

    An overlap has the ``item_id``, its ``start`` and exclusive ``end`` among the document's words, and
    the number of ``matched`` words in its windows. Null and empty texts, on either side, overlap nothing.
    Repeated documents get the same answer, and repeated items count once.

    The benchmark's seeds, three numbers each, are broadcast if there are ``max_broadcast_seeds`` at
    most, so that only the words around hits leave the scan. More are joined by a shuffle, with the
    same result.
    """
    items = benchmark.select("item_id", _hash_words(seeds).alias("words")).filter(
        F.size("words") >= seeds.min_words
    )
    items = materialize(
        items.distinct().withColumn("item", F.xxhash64("item_id", "words"))
    )
    item_position = (F.col("first") + F.col("at")).alias("item_position")
    wanted = _explode_seeds(_split_into_chunks(items, "item", seeds), seeds).select(
        "seed", "item", item_position
    )
    wanted = materialize(wanted.distinct())
    chunks = _split_into_chunks(
        documents.select(
            document_key().alias("key"), _hash_words(seeds).alias("words")
        ),
        "key",
        seeds,
    )
    if wanted.count() <= max_broadcast_seeds:
        hits = _explode_seeds(chunks, seeds).join(F.broadcast(wanted), "seed")
    else:
        places = join_skewed(
            _explode_seeds(chunks, seeds).drop("chunk"), wanted, "seed", "inner"
        )
        hits = places.distinct().join(chunks, ["key", "first"])
    overlaps = materialize(_verify_hits(hits, items, seeds))
    release(items, wanted)

    none = F.array().cast(overlaps.schema["overlaps"].dataType)
    return join_lookup_column(documents, document_key(), overlaps, name).withColumn(
        name, F.coalesce(name, none)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """The documents that overlap no item of the benchmark, with all their columns."""
    overlaps = unused_column_name(documents, "overlaps")
    return (
        find_contamination(documents, benchmark, seeds, overlaps)
        .filter(F.size(overlaps) == 0)
        .drop(overlaps)
    )


def _hash_words(seeds: SpacedSeeds) -> Column:
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(seeds.word_pattern), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _split_into_chunks(rows: DataFrame, key: str, seeds: SpacedSeeds) -> DataFrame:
    """The rows' ``words`` in pieces that overlap, so that each window lies whole in the ``chunk`` at some ``first``."""

    def cut(words: Column) -> Column:
        def chunk(first: Column) -> Column:
            own = F.slice(words, first + 1, _CHUNK_WORDS + seeds.window - 1)
            return F.struct(first.alias("first"), own.alias("chunk"))

        return F.transform(
            F.sequence(F.lit(0), F.size(words), F.lit(_CHUNK_WORDS)), chunk
        )

    return rows.select(key, F.inline(let(F.col("words"), cut)))


def _explode_seeds(chunks: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """A row for the ``seed`` of each mask ``at`` each place of a chunk."""

    def seed(number: int, ones: list[int]) -> Column:
        sampled = (F.get("chunk", F.col("at") + offset) for offset in ones)
        return F.when(
            F.col("at") + ones[-1] < F.size("chunk"),
            F.xxhash64(F.lit(number), *sampled),
        )

    return (
        chunks.withColumn("at", F.explode(F.sequence(F.lit(0), F.size("chunk"))))
        .withColumn(
            "seed",
            F.explode(
                F.array(*(seed(*numbered) for numbered in enumerate(seeds.offsets)))
            ),
        )
        .filter(F.col("seed").isNotNull())
    )


def _verify_hits(hits: DataFrame, items: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Each document's ``overlaps``. Hits that align an item in the same way are verified together."""
    shift = (F.col("first") + F.col("at") - F.col("item_position")).alias("shift")
    alignments = hits.groupBy("key", "first", "chunk", "item", shift).agg(
        F.greatest(F.min("item_position") - seeds.window, F.lit(0)).alias("begin"),
        (F.max("item_position") + seeds.window).alias("end"),
    )
    overlap = F.struct(
        "item_id",
        (F.array_min("matches") + F.col("shift")).alias("start"),
        (F.array_max("matches") + F.col("shift") + 1).alias("end"),
        F.size("matches").alias("matched"),
    )
    return (
        join_skewed(alignments, items, "item")
        .withColumn("match", F.explode(_matching_positions(seeds)))
        .groupBy("key", "item_id", "item", "shift")
        .agg(F.collect_set("match").alias("matches"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(overlap)).alias("overlaps"))
    )


def _matching_positions(seeds: SpacedSeeds) -> Column:
    """The item's positions from ``begin`` to ``end`` whose words agree with the chunk, in windows that pass."""
    begin, length = F.col("begin"), F.size("words")
    window = F.least(length, F.lit(seeds.window))
    needed = F.when(length < seeds.window, length).otherwise(
        seeds.window - seeds.substitutions
    )

    def agrees(word: Column, at: Column) -> Column:
        """Null beyond the ends of the chunk, which rules out the windows that reach there."""
        return (
            F.get("chunk", begin + at + F.col("shift") - F.col("first")) == word
        ).cast("int")

    def in_passing_windows(flags: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(flags) - window)
        passing = F.filter(
            starts, lambda start: array_sum(F.slice(flags, start + 1, window)) >= needed
        )
        covered = F.array_distinct(
            F.flatten(
                F.transform(
                    passing, lambda start: F.sequence(start, start + window - 1)
                )
            )
        )
        return F.transform(
            F.filter(covered, lambda at: flags[at] == 1), lambda at: begin + at
        )

    return let(
        F.transform(F.slice("words", begin + 1, F.col("end") - begin), agrees),
        in_passing_windows,
    )
