import pytest

from tests.compare import assert_rows_equal
from tillstream.operators.revenue import compute_top_categories_from_csv
from tillstream.sources.csv_files import (
    MissingTableError,
    build_load_report,
    load_tables,
    read_csv,
)


def test_fields_are_preserved_as_strings(spark, tmp_path):
    expected_by_line = {
        '"[{""id"": 1}]",007, x ': ('[{"id": 1}]', "007", " x "),
        r'"unit 4\b, rear\",NULL,#7': ("unit 4\\b, rear\\", "NULL", "#7"),
        '"",,🚲': (None, None, "🚲"),
        "#short": ("#short", None, None),
        '1,2,3,4,"5,6"': ("1", "2", "3"),
        "a,b,c": ("a", "b", "c"),
        "\t": ("\t", None, None),
        " \t\x0c ": (" \t\x0c ", None, None),
    }
    (tmp_path / "odd name [1].csv").write_text(
        "\n".join(["a,b,c", "", *expected_by_line, "  "]), encoding="utf-8"
    )
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [("a", "string"), ("b", "string"), ("c", "string")]
    assert_rows_equal(df, expected_by_line.values())


def test_column_names_come_from_first_file_with_header(spark, tmp_path):
    (tmp_path / "0.csv").write_text("")
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("x,y,z\n" + "3,4,5\n" * 3)
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["a", "b"]
    assert_rows_equal(df, [("1", "2")] + [("3", "4")] * 3)


def test_reads_multiline_fields_with_explicit_schema(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('n,note\n1,"two\nlines"\n')
    notes_df = read_csv(
        spark, str(tmp_path / "notes.csv"), "n int, note string", multi_line=True
    )
    assert_rows_equal(notes_df, [(1, "two\nlines")])


def test_missing_tables_warn_and_are_reported(spark, tmp_path, caplog):
    (tmp_path / "category.csv").write_text("category_id,app.name\n")
    (tmp_path / "sales.csv").write_text("id,total\n1,\n2\n3,4\n")
    (tmp_path / "product.csv").mkdir()
    tables = load_tables(spark, str(tmp_path), {"transactions": "sales.csv"})

    assert "'customer'" in caplog.text and "'product'" in caplog.text
    assert_rows_equal(
        build_load_report(spark, tables),
        [
            ("category", True, "category_id,app.name", 0, 0),
            ("customer", False, None, None, None),
            ("product", False, None, None, None),
            ("transactions", True, "id,total", 3, 2),
        ],
    )


def test_load_report_preserves_raw_header(spark, tmp_path):
    (tmp_path / "product.csv").write_text("id,,Name,name\n1,2,3,4\n\t\n")
    report_df = build_load_report(spark, load_tables(spark, str(tmp_path))).filter(
        "present"
    )
    assert_rows_equal(report_df, [("product", True, "id,,Name,name", 2, 3)])


def test_batch_job_requires_all_tables_except_customer(spark, tmp_path):
    (tmp_path / "category.csv").write_text(
        "category_id,cat_level1,cat_level2\na,Home,Tea\n"
    )
    (tmp_path / "transactions.csv").write_text(
        'product_metadata\n"[{""product_id"":7,""quantity"":2,""item_price"":1.5},{""quantity"":1,""item_price"":1}]"\n'
    )
    with pytest.raises(MissingTableError, match="lacks: product$"):
        compute_top_categories_from_csv(spark, str(tmp_path))

    (tmp_path / "product.csv").write_text("id,category_id\n007,a\n")
    assert_rows_equal(
        compute_top_categories_from_csv(spark, str(tmp_path), top_n=1),
        [("Home", "Tea", 3.0)],
    )
