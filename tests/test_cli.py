import json
import shlex

import pyarrow.parquet as pq
import pytest

from tests.build import make_arrow_table, write_parquet_atomically, make_message
from tests.compare import assert_matches_sql, assert_rows_equal
from tillstream.cli import main
from tillstream.operators.ledger import DailyRevenue
from tillstream.plans.exports import DAILY_REVENUE_REFRESH_SQL
from tillstream.plans.sales import SALES_BY_HOUR_SQL
from tillstream.streaming.live_tables import READERS


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> str:
        main(shlex.split(command), spark)
        return capsys.readouterr().out

    return run_command


def test_publishes_scores_and_archives_clicks_end_to_end(spark, run, tmp_path):
    (tmp_path / "clicks.csv").write_text("page,minutes\nhome,0.5\ncart,3\nhelp,\n")
    (tmp_path / "model.json").write_text('{"exclude_keys": ["ts"]}')
    topic_args = f"--source {tmp_path}/log --topic clicks"
    model_args = f"--model {tmp_path}/model.json"

    run(f"publish {tmp_path}/clicks.csv {topic_args} --start 1700000000")
    run(
        f"score {topic_args} {model_args} --output {tmp_path}/out --checkpoint {tmp_path}/a --until-drained"
    )
    run(
        f"archive {tmp_path}/out --output {tmp_path}/archive --checkpoint {tmp_path}/b --until-drained"
    )
    archived_df = spark.read.parquet(f"{tmp_path}/archive").selectExpr(
        "json.page", "prediction"
    )
    assert_rows_equal(archived_df, [("home", 0), ("cart", 1), ("help", 0)])

    assert "|3      |cart|1700000000|" in run(f"snapshot {topic_args}")
    tail_output = run(f"tail {topic_args} --max-messages 1")
    assert "home" in tail_output and "cart" not in tail_output


def test_tail_prints_every_message(run, small_shop):
    log_path = f"{small_shop}/topic_messages.parquet"
    stored = pq.read_table(log_path).to_pylist()
    printed = map(
        json.loads,
        run(
            f"tail --source {log_path} --topic {stored[0]['topic']} --until-drained"
        ).split("\n")[:-1],
    )
    assert len(stored) > 100
    assert_rows_equal(
        *(
            [(row["partition"], row["offset"]) for row in rows]
            for rows in (printed, stored)
        )
    )


def test_remember_for_option_expires_deduplication_state(spark, run, tmp_path):
    command = f"score --source {tmp_path}/log --topic clicks --output {tmp_path}/out --checkpoint {tmp_path}/a"
    for hour, event_id in ((1, "a"), (9, "b"), (10, "a")):
        write_parquet_atomically(
            tmp_path / "log",
            make_arrow_table(
                "topic_messages",
                [make_message(hour, {"event_id": event_id}, 0, hour * 3600)],
            ),
        )
        run(f"{command} --mode deduplicate --remember-for '1 hour' --until-drained")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3
    with pytest.raises(SystemExit, match="needs --mode deduplicate"):
        run(f"{command} --remember-for '1 hour'")


def test_csv_reports(run, tmp_path):
    (tmp_path / "category.csv").write_text(
        "category_id,cat_level1,cat_level2\na,Home,Tea\n"
    )
    (tmp_path / "product.csv").write_text("id,category_id\n1,a\n")
    (tmp_path / "sales.csv").write_text(
        "product_metadata\n\"{'product_id': 1, 'quantity': 3, 'item_price': 4.5}\"\n"
    )
    assert "13.5" in run(
        f"top-categories {tmp_path} --table transactions=sales.csv --top-n 1"
    )
    assert "|transactions|false" in run(f"catalog {tmp_path}")
    with pytest.raises(SystemExit, match="lacks: transactions"):
        run(f"top-categories {tmp_path}")


def test_nightly_commands_and_named_queries(spark, run, small_shop, tmp_path):
    run(
        f"merge-export {small_shop}/shop_transactions.parquet --ledger {tmp_path}/ledger"
    )
    run(
        f"refresh-revenue {small_shop} --ledger {tmp_path}/ledger --summary {tmp_path}/daily"
    )
    assert_matches_sql(
        DailyRevenue(spark, f"{tmp_path}/daily").read(),
        DAILY_REVENUE_REFRESH_SQL,
        small_shop,
    )

    run(f"query sales_by_hour {small_shop} --output {tmp_path}/hours")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/hours"), SALES_BY_HOUR_SQL, small_shop
    )


@pytest.mark.parametrize("name", READERS)
def test_every_live_table_can_be_materialized_and_read(
    spark, run, small_shop, tmp_path, name
):
    model_path = tmp_path / "model"
    if name in ("nowcast", "purchases", "segments"):
        run(f"train {name} {small_shop} --model {model_path}")
    else:
        model_path.write_text("{}")
    options = f"--model {model_path} --tidy-after 0"
    if name in ("checkouts", "nowcast", "prediction-counts", "trending", "visits"):
        options += " --max-lateness '3 days'"
    run(
        f"keep {name} {small_shop} {options} --output {tmp_path}/live --checkpoint {tmp_path}/a --until-drained"
    )
    run(f"read {name} {tmp_path}/live --output {tmp_path}/now")
    assert spark.read.parquet(f"{tmp_path}/now").count() > 0
