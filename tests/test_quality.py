import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_rows_equal
from tillstream.operators.quality import quarantine_transactions
from tillstream.sources.shop import Shop


def test_every_row_is_written_unchanged_to_exactly_one_table(
    spark, awkward_shop, tmp_path
):
    shop = Shop(spark, awkward_shop)
    accepted, quarantined = quarantine_transactions(
        shop.transactions, shop.products, str(tmp_path / "checked")
    )
    assert accepted.count() > 0 and quarantined.select("reason").distinct().count() == 6
    assert_rows_equal(accepted.union(quarantined.drop("reason")), shop.transactions)


def test_existing_output_directory_is_not_overwritten(spark, awkward_shop, tmp_path):
    shop = Shop(spark, awkward_shop)
    (tmp_path / "keep.txt").write_text("kept")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        quarantine_transactions(shop.transactions, shop.products, str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "kept"
