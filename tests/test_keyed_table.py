from pathlib import Path
from random import Random

import pytest

from tests.build import make_arrow_table, write_parquet_atomically, make_df
from tests.compare import assert_rows_equal
from tillstream.sources import files
from tillstream.sources.keyed_table import SingleWriterTable, KeyedTable

SCHEMA = "key int, value int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), ["key"])


def test_repeated_upserts_keep_latest_row_per_key(spark, table):
    rng, expected, version_by_key = Random(0), {}, {}
    for version in [*range(1, 20), 25]:
        changes = {key: version for key in rng.sample([None, *range(30)], version % 5)}
        table.upsert(make_df(spark, SCHEMA, changes.items()), version)
        expected |= changes
        version_by_key |= dict.fromkeys(changes, version)

    assert table.version() == 25
    assert_rows_equal(table.read(), expected.items())
    recent_keys = [(key,) for key, version in version_by_key.items() if version > 12]
    assert_rows_equal(table.changed_keys(after=12).distinct(), recent_keys)

    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    obsolete_dirs = {Path(folder).name for folder in table.obsolete_folders()}
    assert (
        len(active_dirs) <= 8
        and len(obsolete_dirs) == 20 - len(active_dirs)
        and not active_dirs & obsolete_dirs
    )


@pytest.mark.parametrize(("tidy_after_s", "left_over"), [(0, 1), (3600, 8)])
def test_single_writer_skips_listing_and_deletes_only_its_own_files(
    spark, table, monkeypatch, tidy_after_s, left_over
):
    table.upsert(make_df(spark, SCHEMA, [(1, 1)]), 1)
    [previous_run_dir] = Path(table.path).iterdir()
    writer = SingleWriterTable(spark, table.path, ["key"], tidy_after_s)
    with monkeypatch.context() as patch:
        patch.delattr(files, "child_names")
        for version in range(2, 11):
            writer.upsert(
                make_df(spark, SCHEMA, [(version, version)]), writer.version() + 1
            )
    assert_rows_equal(table.read(), [(n, n) for n in range(1, 11)])
    assert (
        len(table.obsolete_folders()) == left_over
        and str(previous_run_dir) in table.obsolete_folders()
    )


def test_read_returns_only_matching_keys(spark, table):
    table.upsert(make_df(spark, SCHEMA, [(None, 1), (1, 1), (2, 1), (3, 1)]), 1)
    table.upsert(make_df(spark, SCHEMA, [(None, 2), (3, 2)]), 2)
    assert_rows_equal(
        table.read(make_df(spark, "key int", [(None,), (1,), (3,), (3,)])),
        [(None, 2), (1, 1), (3, 2)],
    )
    assert_rows_equal(table.read(make_df(spark, "key int", [])), [])


def test_uncommitted_upsert_is_ignored_and_can_be_retried(spark, table):
    table.upsert(make_df(spark, SCHEMA, [(1, 1)]), 1)
    write_parquet_atomically(
        f"{table.path}/v2-2-ffff",
        make_arrow_table(f"{SCHEMA}, _version bigint", [(1, -1, 2), (7, -1, 2)]),
    )
    assert table.version() == 1
    assert_rows_equal(table.read(), [(1, 1)])

    table.upsert(make_df(spark, SCHEMA, [(1, 2)]), 2)
    assert_rows_equal(table.read(), [(1, 2)])


def test_raises_on_missing_table_or_duplicate_version(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(make_df(spark, SCHEMA, []), 1)
    with pytest.raises(ValueError, match="already has version 1"):
        table.upsert(make_df(spark, SCHEMA, []), 1)
