"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

import sys
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.sources.workspace import materialize

# Feature columns produced by tillstream.operators.customers.compute_rfm_features.
RFM_FEATURES = ("recency_days", "order_count", "spend")

_MODEL_SCHEMA = (
    "means array<double>, factors array<double>, centres array<array<double>>"
)
_MAX_ATTEMPTS = 10


def nearest_centre(
    point: Sequence[Column], centres: Sequence[Sequence[float]]
) -> Column:
    """Return the index of the nearest cluster centre, breaking ties by lowest index."""
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(point, centre, strict=True))
            for centre in centres
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _log_scale(habit: str) -> Column:
    return F.log1p(F.least(F.greatest(habit, F.lit(0.0)), F.lit(sys.float_info.max)))


@dataclass(frozen=True)
class Segmentation:
    """A fitted model: feature scaling parameters and cluster centres ordered by segment number."""

    means: list[float]
    factors: list[float]
    centres: list[list[float]]

    def point(self) -> list[Column]:
        """Return the log-scaled RFM features, standardized to mean 0 and variance 1 on the training set."""
        scaling = zip(RFM_FEATURES, self.means, self.factors, strict=True)
        return [
            (_log_scale(feature) - mean) * factor for feature, mean, factor in scaling
        ]

    def assign(self, rfm_features: DataFrame) -> DataFrame:
        """Add each customer's ``segment``, including for customers not seen in training."""
        return rfm_features.withColumn(
            "segment", nearest_centre(self.point(), self.centres)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON under the directory ``path``."""
        fields = (F.lit(value).alias(name) for name, value in asdict(self).items())
        spark.range(0, 1, numPartitions=1).select(*fields).write.json(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        """Load a model written by ``save``."""
        return cls(**spark.read.json(f"{path}/model", _MODEL_SCHEMA).first().asDict())


def build_segment_profiles(assignments: DataFrame) -> DataFrame:
    """Return the customer count and the mean of each RFM feature per segment."""
    means = (F.avg(feature).alias(f"mean_{feature}") for feature in RFM_FEATURES)
    return assignments.groupBy("segment").agg(F.count("*").alias("customers"), *means)


def fit(rfm_features: DataFrame, segment_count: int = 4) -> Segmentation:
    """Fit segments, numbered by ascending mean spend. ``segment_count`` is capped at the number of distinct points."""
    moments = rfm_features.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in map(_log_scale, RFM_FEATURES))
    ).first()
    model = Segmentation(
        means=[mean or 0.0 for mean, _ in moments],
        factors=[
            1 / stddev if stddev and stddev > 1e-12 else 0.0 for _, stddev in moments
        ],
        centres=[[0.0] * len(RFM_FEATURES)],
    )
    distinct_points = materialize(
        rfm_features.groupBy(F.array(*model.point()).alias("point")).count()
    )
    points = distinct_points.withColumn("features", array_to_vector("point"))
    k = min(segment_count, points.count())
    if k < 2:
        return model

    # K-means can produce an empty cluster, so retry with a new seed and more initialization steps.
    for attempt in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=k,
            weightCol="count",
            seed=attempt,
            initSteps=2 + attempt,
            maxIter=50,
            tol=0.005,
        )
        model = replace(
            model,
            centres=[centre.tolist() for centre in kmeans.fit(points).clusterCenters()],
        )
        profiles = build_segment_profiles(model.assign(rfm_features)).collect()
        if len(profiles) == k:
            profiles.sort(
                key=lambda profile: (profile["mean_spend"], profile["segment"])
            )
            return replace(
                model,
                centres=[model.centres[profile["segment"]] for profile in profiles],
            )
    raise RuntimeError(f"Found no {k} non-empty segments in {_MAX_ATTEMPTS} attempts.")


def train_and_assign(
    rfm_features: DataFrame, output_dir: str, segment_count: int = 4
) -> DataFrame:
    """Fit segments, write ``model`` and ``profiles`` under ``output_dir``, and return the customer assignments."""
    model = fit(rfm_features, segment_count)
    model.save(rfm_features.sparkSession, output_dir)
    assignments = model.assign(rfm_features)
    build_segment_profiles(assignments).write.parquet(f"{output_dir}/profiles")
    return assignments
