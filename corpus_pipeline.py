"""Batch pipeline that cleans raw documents and packs them into training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus folder> <output folder>

The corpus directory contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage takes
``(spark, docs, sf_dir)`` and processes the full output of the previous stage; all but the last preserve
their input columns. Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.corpus import read_table
from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.near_duplicates import drop_near_duplicates
from tillstream.llm.quality import drop_low_quality, train_quality_model
from tillstream.llm.queries import build_packing_plan, training_labels
from tillstream.llm.repeated_lines import strip_boilerplate
from tillstream.sources.workspace import materialize, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier and drop low-quality documents, including those with null or empty text."""
    return drop_low_quality(
        docs, train_quality_model(docs, training_labels(spark, sf_dir))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip lines shared by ten or more documents, drop boilerplate-only documents and recompute ``n_chars``."""
    stripped_df = strip_boilerplate(docs)
    if "n_chars" not in docs.columns:
        return stripped_df
    return stripped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the smallest id per near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences. Empty text contributes only its end token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet before releasing the previous one."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packing plan")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.corpus).write.parquet(
        arguments.output
    )
