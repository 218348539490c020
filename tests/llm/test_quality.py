import zlib
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.build import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import assert_extra_columns_preserved, documents, random_words
from tillstream.llm import quality, queries
from tillstream.llm.corpus import read_table
from tillstream.llm.network import fit_temperature, train_network
from tillstream.llm.quality import (
    QualityModel,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tillstream.llm.word_vectors import train_word_vectors

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_classifies_held_out_documents_accurately(spark, large_shop):
    scored_df = queries.quality_scores(spark, large_shop).join(
        read_table(spark, large_shop, "labels"), "doc_id"
    )
    predicted, score, label = np.array(
        collect_rows(
            scored_df.filter("held_out").select("predicted", "score", "quality")
        )
    ).T
    assert predicted[label == 1].mean() > 0.99 and predicted[label == 0].mean() < 0.03
    assert ((score - label) ** 2).mean() < 0.01 and np.array_equal(
        predicted, score >= 0.7
    )


def test_scores_ignore_held_out_labels_other_columns_and_partitioning(
    spark, corpus, tmp_path
):
    labels = pq.read_table(f"{corpus}/labels.parquet").to_pylist()
    held_out_ids = {
        doc_id for doc_id in range(1000) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    flipped_labels = [
        (row["doc_id"], row["quality"] ^ (row["doc_id"] in held_out_ids))
        for row in labels
    ]
    make_df(spark, LABELS_SCHEMA, flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, corpus, "documents").select("doc_id", "text").repartition(
        3
    ).write.parquet(f"{tmp_path}/documents.parquet")
    scores = collect_rows(queries.quality_scores(spark, corpus))
    assert {row[0] for row in scores if row[1]} == held_out_ids
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), scores)


def test_words_in_similar_contexts_get_similar_vectors(spark):
    drinks, tools = (
        [f"{stem}{letter}" for letter in "abcdefgh"] for stem in ("tea", "saw")
    )
    texts = [f"pour {word} slowly" for word in drinks] + [
        f"sharpen {word} often" for word in tools
    ]
    vectors = train_word_vectors(documents(spark, enumerate(texts)))
    pooled = np.array([vectors.pool(word.encode())[:-2] for word in drinks + tools])
    similarities = pooled @ pooled.T / (pooled**2).sum(axis=1).mean()
    assert (
        similarities[:8, :8][~np.eye(8, dtype=bool)].mean()
        > similarities[:8, 8:].mean() + 0.3
    )


def test_training_sample_is_capped_and_reloaded_model_handles_edge_cases(
    spark, monkeypatch, tmp_path
):
    rng, sample_sizes = Random(0), []
    monkeypatch.setattr(
        quality,
        "train_network",
        lambda *args: sample_sizes.append(len(args[1])) or train_network(*args),
    )

    def make_text(is_good: bool, word_count: int = 80) -> str:
        return (" " if is_good else " ### ").join(
            random_words(rng, word_count, vocabulary=300)
        )

    rows = [
        (doc_id, make_text(doc_id % 2, rng.randint(30, 600))) for doc_id in range(200)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)] * 2 + [
        (None, 1),
        (200, None),
        (201, 1),
        (999, 0),
    ]
    training_df = documents(
        spark, [*rows, *rows[:9], (200, "x"), (201, None), (None, "x")]
    )
    train_quality_model(
        training_df, make_df(spark, LABELS_SCHEMA, labels), max_training_rows=60
    ).save(spark, f"{tmp_path}/model")
    assert 59 <= sample_sizes[0] <= 60

    model = QualityModel.load(spark, f"{tmp_path}/model")
    good_text = make_text(True)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, make_text(False)),
        (5, good_text),
        (5, good_text),
        (None, good_text),
    ]
    edge_cases += [(6, make_text(True, 200_000))]
    assert_rows_equal(
        score_quality(documents(spark, edge_cases[:3]), model).select("score"),
        [(0.0,)] * 3,
    )
    filtered_df = drop_low_quality(
        documents(spark, edge_cases).withColumn("score", F.lit("own")), model
    )
    assert_rows_equal(
        filtered_df.select("doc_id", "score"),
        [(doc_id, "own") for doc_id in (5, 5, None, 6)],
    )
    assert_extra_columns_preserved(filtered_df)


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).choice([-1.0, 1.0], (400, 2))
    labels = (features[:, 0] == features[:, 1]).astype(int)
    assert np.array_equal(
        train_network(features, labels).probability(features) > 0.5, labels
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


@pytest.mark.parametrize(("labels", "score"), [([], 1.0), ([1, 1], 1.0), ([0], 0.0)])
def test_score_is_constant_with_fewer_than_two_classes(labels, score):
    assert (
        train_network(np.ones((len(labels), 3)), np.array(labels, int)).probability(
            np.zeros(3)
        )
        == score
    )
