from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.texts import assert_extra_columns_preserved, documents
from tillstream.llm import queries
from tillstream.llm.repeated_lines import drop_repeated_lines, strip_boilerplate


def test_deduplicated_lines_match_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.deduplicated_lines(spark, corpus),
        queries.DEDUPLICATED_LINES_SQL,
        corpus,
    )


def test_line_normalization_threshold_and_edge_cases(spark, either_ansi_mode):
    cases = [
        ((1, "Menu\nown\n\nmenu\r\ntwice\ntwice\nÉ"), ("own\n\ntwice\ntwice\nÉ", 7, 2)),
        ((2, "\x0b MENU\t\ntwice\n\né"), ("twice\n\né", 4, 1)),
        ((2, "\x0b MENU\t\ntwice\n\né"), ("twice\n\né", 4, 1)),
        ((None, "menu"), ("", 1, 1)),
        ((3, "\xa0menu\n \né\n"), ("\xa0menu\n \né\n", 4, 0)),
        ((4, None), ("", 1, 0)),
        ((5, ""), ("", 1, 0)),
    ]
    cleaned_df = drop_repeated_lines(
        documents(spark, [row for row, _ in cases]), min_documents=3
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped"),
        [(row[0], *expected) for row, expected in cases],
    )
    assert_extra_columns_preserved(cleaned_df)


def test_preserves_line_order_in_large_document(spark):
    unique_lines = [f"line {i}" for i in range(100_000)]
    docs_df = documents(spark, [(1, "\nfooter\n".join(unique_lines)), (2, "footer")])
    assert_rows_equal(
        drop_repeated_lines(docs_df, 2).select("text", "n_dropped"),
        [("\n".join(unique_lines), 99_999), ("", 1)],
    )


def test_strip_boilerplate_drops_only_all_boilerplate_documents(spark):
    docs_df = documents(
        spark, [(1, "footer\n \nfooter"), (2, "ok\nfooter"), (3, "ok"), (4, None)]
    )
    stripped_df = strip_boilerplate(docs_df, min_documents=2, min_length=3)
    assert stripped_df.columns == docs_df.columns
    assert_rows_equal(
        stripped_df.select("doc_id", "text"), [(2, "ok"), (3, "ok"), (4, "")]
    )
