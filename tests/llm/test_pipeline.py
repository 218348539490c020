from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.build import make_arrow_table
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import replace_words, random_words
from tillstream.llm import queries
from tillstream.llm.corpus import read_table
from tillstream.llm.licenses import scan_licenses
from tillstream.sources.workspace import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, n_chars bigint, score string, n_lines string, kept string",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def write_corpus(output_dir, **tables) -> str:
    for table_name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path, plain_ids):
    rng = Random(0)
    words_by_doc = {
        doc_id: random_words(rng, rng.randint(70, 600), vocabulary=500)
        for doc_id in range(100)
    }
    benchmark_item = random_words(rng, 20, vocabulary=500)
    words_by_doc[1] = replace_words(rng, words_by_doc[0], [60])
    words_by_doc[2] += replace_words(rng, benchmark_item, [10])
    words_by_doc[3] = random_words(rng, 20_000, vocabulary=500)
    texts = {
        doc_id: (" " if doc_id < 70 else " ### ").join(words)
        for doc_id, words in words_by_doc.items()
    }
    footer = " ".join(random_words(rng, 60, vocabulary=500))
    rows = [
        (doc_id, f"{text}\n{footer}" if 10 <= doc_id < 19 else text)
        for doc_id, text in texts.items()
    ]
    texts[None] = " ".join(random_words(rng, 120, vocabulary=500))
    rows += [(100, footer), (101, None), (102, ""), (None, texts[None]), rows[5]]
    labels = [(doc_id, int(doc_id < 70)) for doc_id in range(20, 95)]
    data_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=labels,
        benchmark=[(1, " ".join(benchmark_item))],
    )

    docs = read_table(spark, data_dir, "documents")
    expected_ids = [row[0] for row in rows]
    dropped_ids_by_stage = [[*range(70, 100), 101, 102], [100], [1, 5], [2]]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        docs, previous_docs = materialize(stage(spark, docs, data_dir)), docs
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs.dtypes == previous_docs.dtypes
        assert_rows_equal(docs.select("doc_id"), [(doc_id,) for doc_id in expected_ids])
    assert_rows_equal(
        docs,
        [
            (doc_id, texts[doc_id], None, len(texts[doc_id]), None, None, None)
            for doc_id in expected_ids
        ],
    )

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    token_counts = collect_rows(packed_df.groupBy("doc_id").sum("length"))
    assert_rows_equal(
        token_counts,
        [(doc_id, len(plain_ids(texts[doc_id]))) for doc_id in expected_ids],
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.nearest_vectors,
        queries.personal_data_spans,
        queries.secret_spans,
        queries.stored_token_ids,
        lambda spark, data_dir: scan_licenses(
            read_table(spark, data_dir, "documents").withColumnRenamed("lang", "path")
        ),
    ],
    ids=[
        "the five stages",
        "search",
        "personal data",
        "secrets",
        "token files",
        "licences",
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert_rows_equal(query(spark, write_corpus(tmp_path)), [])
