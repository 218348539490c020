"""Predefined queries that run the corpus operators on a directory of Parquet tables and summarize the output.

Each query is a function ``(spark, data_dir) -> DataFrame``. Queries that can be expressed in SQL have a
matching constant with a DuckDB reference query, and the tests compare the two results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.corpus import read_table
from tillstream.llm.decontamination import find_contamination
from tillstream.llm.minhash import MinHash
from tillstream.llm.near_duplicates import near_duplicates
from tillstream.llm.packing import tokenize_and_split, pack
from tillstream.llm.personal_data import KINDS, find_personal_data
from tillstream.llm.quality import MIN_SCORE, score_quality, train_quality_model
from tillstream.llm.repeated_lines import drop_repeated_lines
from tillstream.llm.secret_scan import RULE_KINDS, find_secrets
from tillstream.llm.token_files import read_token_files, write_token_files
from tillstream.llm.tokens import Encoder, load_encoder, tokenizer_path
from tillstream.llm.vector_search import quantize, top_k
from tillstream.sources.workspace import create_scratch_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096

_LOWER_CASE_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents with at least 85% Jaccard similarity on three-word shingles."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=3, percent=85)
    )


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_SQL.format("text")}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2])
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return line counts and a hash of each remaining text."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), keyed AS (
    SELECT *, regexp_replace({_LOWER_CASE_SQL.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 4,096-token sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Return the packed position of each document chunk, with its token ids replaced by a checksum."""
    chunks = tokenize_and_split(
        documents, _load_default_encoder(documents.sparkSession), SEQUENCE_TOKENS
    )
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th embedding, quantized to steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data: counts and a digest of the plain finds, and the spans of all."""
    detections = find_personal_data(read_table(spark, data_dir, "documents"))
    unobfuscated_spans = F.filter("personal_data", lambda span: ~span["disguised"])
    return detections.select(
        "doc_id",
        *_span_report_columns(
            F.col("personal_data"), unobfuscated_spans, KINDS, "n_disguised"
        ),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the rule-based matches, plus the spans of all matches."""
    detections = find_secrets(read_table(spark, data_dir, "documents"))
    rule_spans = F.filter("secrets", lambda span: span["kind"].isin(*RULE_KINDS))
    return detections.select(
        "doc_id",
        *_span_report_columns(F.col("secrets"), rule_spans, RULE_KINDS, "n_random"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the documents through binary token files and return their offsets, token counts and checksums."""
    folder = create_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, _load_default_encoder(spark)
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the number of matched items and the overlapping spans."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        (F.size("overlaps") > 0).alias("contaminated"),
        F.size(F.array_distinct("overlaps.item_id")).alias("n_items"),
        F.zeroifnull(F.array_max("overlaps.matched")).alias("matched_words"),
        _format_spans(F.col("overlaps"), "item_id").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with a quarter of the labels held out."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(documents, training_labels(spark, data_dir))
    predicted = (F.col("score") >= MIN_SCORE).cast("int")
    return score_quality(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels; the rest are held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _load_default_encoder(spark: SparkSession) -> Encoder:
    return load_encoder(spark, tokenizer_path(TOKENIZER), END_ID)


def _format_spans(spans: Column, label_field: str = "kind") -> Column:
    def format_span(span: Column) -> Column:
        return F.format_string(
            "%s:%d:%d", span[label_field], span["start"], span["end"]
        )

    return F.array_join(F.transform(spans, format_span), ",")


def _span_report_columns(
    spans: Column, base_spans: Column, kinds: Sequence[str], other_count_alias: str
) -> list[Column]:
    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_kind, kinds),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
        (F.size(spans) - F.size(base_spans)).cast("bigint").alias(other_count_alias),
    ]
