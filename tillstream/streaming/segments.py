"""Customer segmentation updated from live site activity.

A customer's feature vector (``point``) is their scaled RFM features plus two live features, clicks and
cart adds. The stream maintains the count and sum of the points in each cell of a fixed grid, so a batch's
cost scales with the customers it updates. After each batch, k-means runs over the cells, initialized from
a fitted :class:`Segmentation`. Customers are assigned to centroids at read time, so assignments are never
stale and do not depend on micro-batch boundaries.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.columns import all_not_null
from tillstream.models.segments import RFM_FEATURES, Segmentation, nearest_centre
from tillstream.operators.messages import as_clicks, parse_events
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.topics import Topic
from tillstream.sources.workspace import cached
from tillstream.streaming.sinks import Sink

_LIVE_FEATURES = ("clicks", "cart_adds")
_DIMENSIONS = range(len(RFM_FEATURES) + len(_LIVE_FEATURES))
# Scales log-transformed live counts to roughly the spread of the scaled RFM features.
_LIVE_WEIGHT = 0.6
# Cells are half a standard deviation wide and the outermost are unbounded, so there are at most 13^3 * 7^2.
_CELLS_PER_UNIT, _OUTERMOST_CELL = 2, 6


def start_customer_segments(
    spark: SparkSession,
    topic: Topic,
    sink: Sink,
    habits: DataFrame,
    model: Segmentation,
) -> StreamingQuery:
    """Incrementally update segments and their members. Customer IDs must be canonical decimal integers.

    Customers with clicks but no purchases are included, with a recency one day above the maximum in ``habits``.
    """
    cells = sink.within("cells").table(spark, ["cell"])
    centroids = sink.within("centres").table(spark, ["segment"])
    default_recency_days = habits.agg(F.zeroifnull(F.max("recency_days")) + 1).first()[
        0
    ]

    def upsert_members(members: KeyedTable, batch_df: DataFrame, version: int) -> None:
        with cached(batch_df):
            existing_members = (
                members.read(batch_df.select("customer_id"))
                if version > 1
                else _build_initial_members(habits)
            )
            members.upsert(
                _update_customer_points(
                    existing_members, batch_df, model, default_recency_days
                ),
                version,
            )

    def update_centroids(members: KeyedTable) -> None:
        cells_version = cells.version()
        members_version = members.version()
        if cells_version < members_version:
            deltas = _compute_cell_deltas(
                members.read(
                    members.changed_keys(after=cells_version) if cells_version else None
                )
            )
            cells.upsert(
                _aggregate_cell_deltas(
                    deltas.unionByName(cells.read()) if cells_version else deltas
                ),
                members_version,
            )
        if centroids.version() < members_version:
            refined_centroids = _refine_centres(
                cells.read().filter(F.col("customers") > 0).toArrow(), model
            )
            centroids.upsert(
                spark.range(1).select(
                    F.posexplode(F.lit(refined_centroids)).alias("segment", "centre")
                ),
                members_version,
            )

    numeric_id = F.col("customer_id").try_cast("long")
    activity = (
        as_clicks(parse_events(topic.stream(spark)))
        .filter(numeric_id.cast("string") == F.col("customer_id"))
        .groupBy(numeric_id.alias("customer_id"))
        .agg(
            F.count("*").alias("clicks"),
            F.count_if(F.col("event_name") == "add_to_cart").alias("cart_adds"),
        )
    )
    return sink.within("members").maintain(
        activity, ["customer_id"], upsert_members, update_centroids
    )


def read_members(spark: SparkSession, output: str) -> DataFrame:
    """Return each customer's RFM features, live activity counts and current ``segment``."""
    return _read_segment_assignments(spark, output).select(
        "customer_id", *RFM_FEATURES, *_LIVE_FEATURES, "segment"
    )


def read_segments(spark: SparkSession, output: str) -> DataFrame:
    """Return each non-empty segment with its size (``customers``) and mean feature vector (``centre``)."""
    centroid = F.array(*map(F.avg, _coordinates("point"))).alias("centre")
    return (
        _read_segment_assignments(spark, output)
        .groupBy("segment")
        .agg(F.count("*").alias("customers"), centroid)
    )


def _read_segment_assignments(spark: SparkSession, output: str) -> DataFrame:
    centroids = [
        centroid
        for _, centroid in sorted(
            KeyedTable(spark, f"{output}/centres", ["segment"]).read().collect()
        )
    ]
    members = KeyedTable(spark, f"{output}/members", ["customer_id"]).read()
    return members.withColumn(
        "segment", nearest_centre(_coordinates("point"), centroids)
    )


def _coordinates(array_col: str) -> list[Column]:
    return [F.col(array_col)[index] for index in _DIMENSIONS]


def _build_initial_members(habits: DataFrame) -> DataFrame:
    """Build the initial members from RFM features, with zero live counts and no grid cell yet."""
    zero_counts = {name: F.lit(0).cast("long") for name in _LIVE_FEATURES}
    return habits.withColumns(
        {**zero_counts, "point": F.lit(None).cast("array<double>")}
    )


def _update_customer_points(
    existing_members: DataFrame,
    activity: DataFrame,
    model: Segmentation,
    default_recency_days: int,
) -> DataFrame:
    """Recompute each customer's ``point``, keeping the previous value in ``former``."""
    latest_activity = activity.select(
        "customer_id", F.struct(*_LIVE_FEATURES).alias("latest")
    )
    customers = existing_members.join(latest_activity, "customer_id", "full").select(
        "customer_id",
        F.coalesce("recency_days", F.lit(default_recency_days)).alias("recency_days"),
        F.zeroifnull("order_count").alias("order_count"),
        F.zeroifnull("spend").alias("spend"),
        *(F.coalesce(f"latest.{name}", name).alias(name) for name in _LIVE_FEATURES),
        F.col("point").alias("former"),
    )
    return customers.withColumn(
        "point",
        F.array(*model.point(), *(_LIVE_WEIGHT * F.log1p(n) for n in _LIVE_FEATURES)),
    )


def _compute_cell_deltas(changed_members: DataFrame) -> DataFrame:
    """Return count and sum deltas that add customers to their current cells and remove them from their previous ones."""

    def cell_index(coordinate: Column) -> Column:
        index = F.floor(coordinate * _CELLS_PER_UNIT)
        return F.greatest(
            F.least(index, F.lit(_OUTERMOST_CELL)), F.lit(-_OUTERMOST_CELL)
        )

    signed_points = changed_members.select(
        F.stack(F.lit(2), "point", F.lit(1), "former", F.lit(-1)).alias(
            "point", "customers"
        )
    )
    sums = F.transform(
        "point", lambda coordinate: coordinate * F.col("customers")
    ).alias("sums")
    return signed_points.filter(all_not_null("point")).select(
        F.transform("point", cell_index).alias("cell"), "customers", sums
    )


def _aggregate_cell_deltas(deltas: DataFrame) -> DataFrame:
    sums = F.array(*map(F.sum, _coordinates("sums")))
    return deltas.groupBy("cell").agg(
        F.sum("customers").alias("customers"), sums.alias("sums")
    )


def _refine_centres(cells: pa.Table, model: Segmentation) -> list[list[float]]:
    """Run Lloyd's algorithm from the fitted centroids until inertia stops decreasing. Empty segments keep their centroid."""
    counts = cells["customers"].to_numpy()
    sums = np.reshape(cells["sums"].to_pylist(), (-1, len(_DIMENSIONS)))
    centroids = np.pad(model.centres, ((0, 0), (0, len(_LIVE_FEATURES))))
    inertia = np.inf
    while True:
        squared_distances = (((sums / counts[:, None])[:, None] - centroids) ** 2).sum(
            axis=2
        )
        previous_inertia = inertia
        inertia = counts @ squared_distances.min(axis=1)
        if not inertia < previous_inertia:
            return centroids.tolist()
        labels = squared_distances.argmin(axis=1)
        for segment in np.unique(labels):
            centroids[segment] = (
                sums[labels == segment].sum(axis=0) / counts[labels == segment].sum()
            )
