"""Run the shop's batch and streaming jobs."""

import logging
import time
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import SHOP_TIMEZONE
from tillstream.models import nowcast, purchase, segments
from tillstream.operators.catalog import build_category_lookup
from tillstream.operators.customers import compute_rfm_features
from tillstream.operators.feed import ReplaySchedule, publish_csv
from tillstream.operators.ledger import DailyRevenue, TransactionLedger
from tillstream.operators.messages import snapshot
from tillstream.operators.revenue import compute_top_categories_from_csv
from tillstream.operators.scoring import ThresholdModel
from tillstream.plans import all_queries
from tillstream.sources.csv_files import (
    MissingTableError,
    build_load_report,
    load_tables,
)
from tillstream.sources.shop import SCHEMAS, Shop
from tillstream.sources.topics import Topic, open_topic
from tillstream.sources.workspace import is_local
from tillstream.streaming import scoring
from tillstream.streaming.lateness import LatenessBounds
from tillstream.streaming.live_tables import READERS, start_live_table
from tillstream.streaming.sinks import Sink
from tillstream.streaming.tail import start_tail

_SCORING_MODES = {
    "all": scoring.start_scoring,
    "deduplicate": scoring.start_deduplicated_scoring,
    "validate": scoring.start_validated_scoring,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command in the given Spark session, or in a new one set to the shop's time zone."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    try:
        args.run(spark or _create_spark_session(args.command), args)
    except (FileNotFoundError, MissingTableError) as error:
        raise SystemExit(f"tillstream: {error}") from error


def _create_spark_session(command: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"tillstream {command}").config(
        "spark.sql.session.timeZone", SHOP_TIMEZONE
    )
    spark = builder.getOrCreate()
    # Streams keep a state store per shuffle partition, and Spark's default of 200 would overload a single machine.
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def _catalog(spark: SparkSession, args: Namespace) -> None:
    """Report which CSV tables a data folder holds."""
    _write_or_show(
        build_load_report(spark, load_tables(spark, args.data_dir, dict(args.table))),
        args,
    )


def _top_categories(spark: SparkSession, args: Namespace) -> None:
    """Rank categories by revenue, from a folder of CSV tables."""
    _write_or_show(
        compute_top_categories_from_csv(
            spark, args.data_dir, args.top_n, dict(args.table)
        ),
        args,
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the lines of a CSV file to a topic as timestamped JSON messages."""
    publish_csv(
        spark,
        args.csv,
        _topic(args),
        ReplaySchedule(args.start, args.batch_size, args.pause),
        args.multi_line,
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a topic's messages and write them to Parquet with checkpointing."""
    model = ThresholdModel.load(spark, args.model) if args.model else None
    dedup_kwargs = {"remember_for": args.remember_for} if args.remember_for else {}
    if dedup_kwargs and args.mode != "deduplicate":
        raise SystemExit("tillstream: --remember-for needs --mode deduplicate")
    _SCORING_MODES[args.mode](
        spark, _topic(args), _build_sink(args), model, **dedup_kwargs
    ).awaitTermination()


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Copy scored events into a compacted archive partitioned by date."""
    scoring.start_archiving(spark, args.scored, _build_sink(args)).awaitTermination()


def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Read a topic as a table with one column per JSON key."""
    _write_or_show(snapshot(_topic(args).read(spark), args.max_messages), args)


def _tail(spark: SparkSession, args: Namespace) -> None:
    """Follow a topic and print every message as a line of JSON."""

    def print_events(events: DataFrame) -> None:
        for (line,) in (
            events.drop("json").select(F.to_json(F.struct("*"))).toLocalIterator()
        ):
            print(line, flush=True)

    start_tail(
        spark,
        _topic(args),
        print_events,
        args.only_new,
        args.max_messages,
        args.until_drained,
    ).awaitTermination()


def _merge_export(spark: SparkSession, args: Namespace) -> None:
    """Merge a nightly Parquet export into the ledger of current transactions."""
    TransactionLedger(spark, args.ledger).merge(
        spark.read.schema(SCHEMAS["shop_transactions"]).parquet(args.export)
    )


def _refresh_revenue(spark: SparkSession, args: Namespace) -> None:
    """Refresh the daily revenue table from the ledger."""
    shop = Shop(spark, args.data_dir)
    category_lookup = build_category_lookup(shop.products, shop.categories)
    DailyRevenue(spark, args.summary).refresh(
        TransactionLedger(spark, args.ledger), category_lookup
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the model for a live table."""
    shop = Shop(spark, args.data_dir)
    match args.name:
        case "purchases":
            purchase.select_model(shop.clicks, shop.transactions, args.model).show(
                truncate=False
            )
        case "segments":
            segments.build_segment_profiles(
                segments.train_and_assign(
                    compute_rfm_features(shop.transactions), args.model
                )
            ).show()
        case "nowcast":
            nowcast.fit(shop.clicks, shop.transactions).save(args.model)


def _keep(spark: SparkSession, args: Namespace) -> None:
    """Run the streaming query that maintains a live table."""
    shop = Shop(spark, args.data_dir)
    topic = _topic(args) if args.source else shop.topic
    lateness = (
        LatenessBounds(args.max_lateness, args.max_clock_lead)
        if args.max_lateness
        else None
    )
    sink = replace(_build_sink(args), tidy_after_s=args.tidy_after)
    start_live_table(
        args.name, shop, topic, sink, args.model, lateness
    ).awaitTermination()


def _read(spark: SparkSession, args: Namespace) -> None:
    """Read the current snapshot of a live table."""
    _write_or_show(READERS[args.name](spark, args.folder), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of the shop's Parquet tables."""
    _write_or_show(all_queries()[args.name](spark, args.data_dir), args)


def _topic(args: Namespace) -> Topic:
    return open_topic(args.source, args.topic, dict(args.option))


def _build_sink(args: Namespace) -> Sink:
    return Sink(args.output, args.checkpoint, args.until_drained, args.interval)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def _add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _build_topic_parser(required: bool) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--source",
        required=required,
        help="kafka://host:port, or the folder of a message log",
    )
    parser.add_argument("--topic", default="clickstream")
    _add_key_value_option(
        parser, "--option", "an option for the Kafka connector or the file stream"
    )
    return parser


def _build_parser() -> ArgumentParser:
    topic_parser = _build_topic_parser(required=True)
    csv_parser, output_parser, limit_parser, trigger_parser = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    csv_parser.add_argument(
        "data_dir",
        help="folder with category.csv, customer.csv, product.csv, transactions.csv",
    )
    _add_key_value_option(
        csv_parser,
        "--table",
        "a table's other file name, such as transactions=sales.csv",
    )
    limit_parser.add_argument("--max-messages", type=int, default=0, help="0 means all")
    trigger_parser.add_argument(
        "--until-drained",
        action="store_true",
        help="end when all that is there has been handled",
    )

    output_parser.add_argument("--show", type=int, default=100, help="rows to print")
    output_parser.add_argument(
        "--output",
        help="new folder to write the result to as Parquet, instead of printing it",
    )
    stream_parser = ArgumentParser(add_help=False, parents=[trigger_parser])
    stream_parser.add_argument("--output", required=True)
    stream_parser.add_argument("--checkpoint", required=True)
    stream_parser.add_argument(
        "--interval",
        default=Sink.interval,
        help="time between batches, such as '30 seconds'",
    )

    parser = ArgumentParser(prog="tillstream", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("catalog", _catalog, csv_parser, output_parser)
    add_command(
        "top-categories", _top_categories, csv_parser, output_parser
    ).add_argument("--top-n", type=int, default=10)

    publish = add_command("publish", _publish, topic_parser)
    publish.add_argument("csv", help="a CSV file with any header, or a folder of them")
    publish.add_argument(
        "--start",
        type=int,
        default=int(time.time()),
        help="first event time, in epoch seconds",
    )
    publish.add_argument("--batch-size", type=int, default=ReplaySchedule.batch_size)
    publish.add_argument(
        "--pause",
        type=int,
        default=ReplaySchedule.pause_s,
        help="seconds of event time per batch",
    )
    publish.add_argument(
        "--multi-line", action="store_true", help="quoted fields may hold line ends"
    )

    score = add_command("score", _score, topic_parser, stream_parser)
    score.add_argument(
        "--model",
        help="JSON file of a threshold model; without one every prediction is 0",
    )
    score.add_argument("--mode", choices=_SCORING_MODES, default="all")
    score.add_argument(
        "--remember-for",
        help="when deduplicating, forget ids after this long, such as '7 days'",
    )
    add_command("archive", _archive, stream_parser).add_argument(
        "scored", help="output folder of the score command"
    )

    add_command("snapshot", _snapshot, topic_parser, limit_parser, output_parser)
    add_command("tail", _tail, topic_parser, limit_parser, trigger_parser).add_argument(
        "--only-new", action="store_true"
    )

    merge = add_command("merge-export", _merge_export)
    merge.add_argument("export")
    merge.add_argument("--ledger", required=True)
    refresh = add_command("refresh-revenue", _refresh_revenue)
    refresh.add_argument("data_dir", help="folder with the product and category tables")
    refresh.add_argument("--ledger", required=True)
    refresh.add_argument("--summary", required=True)

    train = add_command("train", _train)
    train.add_argument("name", choices=("nowcast", "purchases", "segments"))
    train.add_argument("data_dir")
    train.add_argument("--model", required=True, help="new folder for the model")

    keep = add_command(
        "keep", _keep, _build_topic_parser(required=False), stream_parser
    )
    keep.add_argument("name", choices=READERS)
    keep.add_argument(
        "data_dir",
        help="folder of the shop's tables; its stored topic is read unless --source is given",
    )
    keep.add_argument(
        "--model",
        help="what train wrote, or for prediction-counts and regions a threshold model",
    )
    keep.add_argument(
        "--max-lateness",
        help="ignore rows later than this, such as '3 days', to bound the state",
    )
    clock_lead_help = "with --max-lateness, set aside rows whose clock is further ahead than this; '' trusts all"
    keep.add_argument(
        "--max-clock-lead", default=LatenessBounds.ahead, help=clock_lead_help
    )
    keep.add_argument(
        "--tidy-after",
        type=float,
        metavar="SECONDS",
        help="remove this run's folders once obsolete",
    )
    read = add_command("read", _read, output_parser)
    read.add_argument("name", choices=READERS)
    read.add_argument("folder", help="output folder of the keep command")

    query = add_command("query", _query, output_parser)
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir")
    return parser
