"""Text quality classification using pooled random-indexing word vectors and a small calibrated network."""

import io
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.columns import optimization_barrier
from tillstream.llm.corpus import unused_column_name
from tillstream.llm.network import Network, train_network
from tillstream.llm.tasks import apply_text_udf
from tillstream.llm.word_vectors import WordVectors, train_word_vectors
from tillstream.sources import files

MIN_SCORE = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Scores text quality using only its words. The word vector table determines the model size, 6 MB by default."""

    vectors: WordVectors
    network: Network

    def score(self, text: bytes) -> float:
        """Return the probability that the text is high quality, or 0 if it has no words."""
        features = self.vectors.pool(text)
        return 0.0 if features is None else float(self.network.probability(features))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new NumPy archive."""
        archive = io.BytesIO()
        np.savez(archive, table=self.vectors.table, **asdict(self.network))
        files.write_bytes(spark, path, archive.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        arrays = dict(np.load(io.BytesIO(files.read_bytes(spark, path))))
        return cls(WordVectors(arrays.pop("table")), Network(**arrays))


def train_quality_model(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = 50_000
) -> QualityModel:
    """Train word vectors on all documents, and the network on those with a ``quality`` label of 0 or 1.

    The network is trained on at most ``max_training_rows`` labelled documents, sampled by a hash of their id.
    Null labels, labels without a document and texts without words are excluded. Examples are deduplicated
    by id, keeping the lowest label and one of the texts.
    """
    vectors = train_word_vectors(documents)
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "semi"
    )
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_training_rows
    )

    spark = documents.sparkSession
    vectors_bc = spark.sparkContext.broadcast(vectors)
    pooled = optimization_barrier(
        apply_text_udf(spark, lambda text: vectors_bc.value.pool(text), "array<double>")
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "quality", pooled.alias("features"))
        .filter(F.col("features").isNotNull())
        .groupBy("doc_id", "quality")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    vectors_bc.unpersist()
    features = (
        pc.list_flatten(examples["features"])
        .to_numpy()
        .reshape(-1, len(vectors.spreads))
    )
    return QualityModel(
        vectors,
        train_network(features, examples["quality"].to_numpy(), vectors.spreads),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, name: str = "score"
) -> DataFrame:
    """Add a quality score between 0 and 1 to each row, without a shuffle. Null and empty texts score 0."""
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    score = apply_text_udf(
        documents.sparkSession, lambda text: model_bc.value.score(text), "double"
    )
    return documents.withColumn(name, optimization_barrier(score))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents that score at least ``min_score``, with all their columns."""
    score_col = unused_column_name(documents, "score")
    return (
        score_quality(documents, model, score_col)
        .filter(F.col(score_col) >= min_score)
        .drop(score_col)
    )
