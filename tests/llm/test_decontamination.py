import re
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.build import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import (
    assert_extra_columns_preserved,
    documents,
    replace_words,
    random_words,
    read_texts,
)
from tillstream.llm import queries
from tillstream.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string, words string, item string"


def overlaps_by_brute_force(doc_words: list[str], item_words: list[str]) -> bool:
    positions_by_word = defaultdict(list)
    for doc_pos, word in enumerate(doc_words):
        positions_by_word[word].append(doc_pos)
    offsets = {
        doc_pos - item_pos
        for item_pos, word in enumerate(item_words)
        for doc_pos in positions_by_word[word]
    }
    return any(
        sum(
            item_words[item_pos] == doc_words[item_pos + offset]
            for item_pos in range(start, start + 13)
        )
        >= 11
        for offset in offsets
        for start in range(
            max(0, -offset), min(len(item_words), len(doc_words) - offset) - 12
        )
    )


@pytest.mark.parametrize(
    "max_broadcast_seeds", [0, 10**6], ids=["shuffled", "broadcast"]
)
def test_finds_exactly_the_windows_with_at_most_two_substitutions(
    spark, configure, max_broadcast_seeds
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = Random(0)
    items = [random_words(rng, rng.randint(13, 40)) for _ in range(10)]
    texts = []
    for _ in range(600):
        item = rng.choice(items)
        start = rng.randrange(len(item) - 12)
        passage = item[start : start + rng.randint(11, 16)]
        passage = replace_words(
            rng, passage, rng.sample(range(len(passage)), rng.randint(0, 4))
        )
        prefix = random_words(rng, rng.choice([0, 1, *range(240, 258)]))
        texts.append(prefix + passage + random_words(rng, rng.randrange(3)))
    expected = [
        (
            doc_id,
            [
                item_id
                for item_id, item in enumerate(items)
                if overlaps_by_brute_force(words, item)
            ],
        )
        for doc_id, words in enumerate(texts)
    ]
    assert 200 < sum(bool(item_ids) for _, item_ids in expected) < 450
    rows = enumerate(map(" ".join, texts))
    benchmark = make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    result_df = find_contamination(
        documents(spark, rows), benchmark, max_broadcast_seeds=max_broadcast_seeds
    )
    assert_rows_equal(result_df.select("doc_id", "overlaps.item_id"), expected)


def test_reports_overlap_positions_for_edge_case_rows_and_short_items(
    spark, either_ansi_mode
):
    rng = Random(1)
    long_item = random_words(rng, 30)
    short_item = random_words(rng, 8)
    phrase = random_words(rng, 7)
    items = [(1, " ".join(long_item))] * 2 + [
        (None, " ".join(short_item)),
        (3, " ".join(phrase)),
        (4, None),
        (5, ""),
    ]
    uppercase_variant = ",\n".join(replace_words(rng, long_item, [9, 19])).upper()
    cases = [
        ((1, None), []),
        ((2, ""), []),
        ((None, f"Été: {uppercase_variant}!"), [(1, 1, 31, 28)]),
        ((3, " ".join(short_item)), [(None, 0, 8, 8)]),
        ((3, " ".join(short_item)), [(None, 0, 8, 8)]),
        ((3, " ".join(replace_words(rng, short_item, [7]) + phrase)), []),
        ((4, "word " * 300_000 + " ".join(long_item)), [(1, 300_000, 300_030, 30)]),
    ]
    docs = documents(spark, [row for row, _ in cases])
    benchmark = make_df(spark, BENCHMARK_SCHEMA, items)
    actual = collect_rows(
        find_contamination(docs, benchmark).select("doc_id", "overlaps")
    )
    assert_rows_equal(
        [
            (doc_id, [tuple(overlap.values()) for overlap in overlaps])
            for doc_id, overlaps in actual
        ],
        [(row[0], overlaps) for row, overlaps in cases],
    )


def test_drop_contaminated_preserves_clean_documents(spark):
    item = " ".join(random_words(Random(2), 20))
    docs = documents(spark, [(1, item), (2, "clean"), (3, None)]).withColumn(
        "overlaps", F.lit("own")
    )
    clean_df = drop_contaminated(docs, make_df(spark, BENCHMARK_SCHEMA, [(1, item)]))
    assert_rows_equal(
        clean_df.select("doc_id", "text", "overlaps"),
        [(2, "clean", "own"), (3, None, "own")],
    )
    assert_extra_columns_preserved(clean_df)


def test_corpus_contamination_matches_ngram_overlap(spark, corpus, without_python):
    def extract_ngrams(text: str | None) -> set[tuple]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[start : start + 11]) for start in range(len(words) - 10)}

    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for _, text in read_texts(corpus, "benchmark"))
    )
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in read_texts(corpus)
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(
        queries.benchmark_overlaps(spark, corpus).select("doc_id", "contaminated"),
        expected,
    )


def test_rejects_masks_that_could_miss_a_window():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("11111",))
    SpacedSeeds(masks=("11001011",))
