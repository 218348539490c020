"""Licence detection for a file tree, using each file's own notices or else its nearest ancestor licence file.

A notice is any line, paragraph or run of paragraphs containing a licence keyword, anywhere in a file.
Licence files are also scored in full. Notices are represented as sparse TF-IDF vectors of unigrams and
bigrams, and their cosine similarity to the templates is computed by joining on terms. Notices are
deduplicated first, so a header shared by many files is scored once.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import let
from tillstream.llm.corpus import join_lookup_column, text_or_empty
from tillstream.llm.license_templates import (
    LICENSE_KEYWORDS,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
)
from tillstream.operators.joins import join_skewed
from tillstream.sources.workspace import materialize, release

UNRECOGNISED = "NOASSERTION"

_WORD = r"[0-9]++(?:\.[0-9]++)?|[a-z][a-z0-9]*+"
_LICENSE_FILE = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/]*|\.(?:txt|md|rst|lesser))?$"
)
# A line without a letter or digit, such as a bare comment marker, ends a paragraph.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``path`` and the detected licence for each (``doc_id``, ``path``, ``text``) row.

    ``license`` comes from the most similar (licence, text) template, ``similarity`` is the cosine similarity,
    ``declared_in`` is the path of the declaring file, and ``inherited`` is true if that is a different file.
    All four are null if no licence applies. Licence grants take precedence over "all rights reserved", and
    ties are broken by licence name, then path. An unrecognised licence file propagates ``NOASSERTION`` to
    its subtree, blocking inheritance from parent directories. Files without text can still inherit a
    licence, but files without a path cannot. Duplicate rows get the same result.

    The ``text`` column is scanned once and never shuffled. Term weights are meant to distinguish licences
    and come from the templates, so a file's licence does not depend on corpus statistics.
    """
    is_license_file = F.coalesce(F.col("path").rlike(_LICENSE_FILE), F.lit(False))
    notices = let(
        F.lower(text_or_empty()),
        lambda text: _extract_notices(text, is_license_file, keywords),
    )
    file_notices = materialize(
        documents.select(
            "doc_id", "path", is_license_file.alias("governs"), notices.alias("notices")
        )
    )

    notices_hash = F.when(F.size("notices") > 0, F.md5(F.array_join("notices", "\0")))
    exploded_notices = file_notices.select(
        notices_hash.alias("wording"), "notices"
    ).select("wording", F.explode("notices").alias("notice"))
    matches = _best_matches(exploded_notices, templates, min_similarity)
    unrecognised = F.struct(
        F.lit(UNRECOGNISED).alias("license"),
        F.lit(None).cast("double").alias("similarity"),
    )
    declared_license = F.coalesce("own", F.when(F.col("governs"), unrecognised))
    # Most files have no notice. Use the path as a non-matching join key to avoid skew on null keys.
    joined = join_lookup_column(
        file_notices, F.coalesce(notices_hash, F.col("path")), matches, "own"
    )
    files = materialize(
        joined.select("doc_id", "path", "governs", declared_license.alias("own"))
    )
    release(file_notices)

    has_declared_license = F.col("own").isNotNull()
    ancestor_license = F.col("above")
    return join_lookup_column(
        files, _directory_parts(), _nearest_license_files(files), "above"
    ).select(
        "doc_id",
        "path",
        F.coalesce("own", ancestor_license["own"])["license"].alias("license"),
        F.coalesce("own", ancestor_license["own"])["similarity"].alias("similarity"),
        F.when(has_declared_license, False)
        .when(ancestor_license.isNotNull(), True)
        .alias("inherited"),
        F.when(has_declared_license, F.col("path"))
        .otherwise(ancestor_license["path"])
        .alias("declared_in"),
    )


def _extract_notices(
    text: Column, is_license_file: Column, keywords: Sequence[str]
) -> Column:
    def has_keyword(segment: Column) -> Column:
        return F.exists(
            F.lit(list(keywords)), lambda keyword: F.contains(segment, keyword)
        )

    def extract_segments(paragraphs: Column) -> Column:
        masked_paragraphs = F.transform(
            paragraphs,
            lambda paragraph: F.when(has_keyword(paragraph), paragraph).otherwise("\0"),
        )
        paragraph_runs = F.split(F.array_join(masked_paragraphs, "\n"), "\n?\0\n?")
        return F.filter(
            F.concat(F.split(text, "\n"), paragraphs, paragraph_runs), has_keyword
        )

    empty_array = F.array().cast("array<string>")
    segments = F.when(
        has_keyword(text), let(F.split(text, _PARAGRAPH_BREAK), extract_segments)
    ).otherwise(empty_array)
    return F.array_union(
        segments, F.when(is_license_file, F.array(text)).otherwise(empty_array)
    )


def _extract_terms(notice: Column) -> Column:
    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.concat(
            words,
            F.transform(
                next_words, lambda word, index: F.concat_ws(" ", words[index], word)
            ),
        )

    return let(
        F.regexp_extract_all(
            F.replace(notice, F.lit("licenc"), F.lit("licens")), F.lit(_WORD), 0
        ),
        append_bigrams,
    )


def _build_template_index(templates: Sequence[tuple[str, str]]) -> pa.Table:
    """Build an inverted index of each term's ``idf`` across licences and ``postings`` (normalized template weights)."""
    term_counts = []
    licenses_by_term = defaultdict(set)
    for name, template_text in templates:
        words = re.findall(_WORD, template_text.lower().replace("licenc", "licens"))
        term_counts.append(Counter([*words, *map(" ".join, pairwise(words))]))
        for term in term_counts[-1]:
            licenses_by_term[term].add(name)
    if not licenses_by_term:
        raise ValueError("At least one template must have a word.")
    n_licenses = len({name for name, _ in templates})
    idf = {
        term: 1 + math.log(n_licenses / len(names))
        for term, names in licenses_by_term.items()
    }
    postings = defaultdict(list)
    for template_id, ((name, _), terms) in enumerate(
        zip(templates, term_counts, strict=True)
    ):
        weights = {
            term: (1 + math.log(count)) * idf[term] for term, count in terms.items()
        }
        norm = math.hypot(*weights.values())
        for term, weight in weights.items():
            postings[term].append(
                {"template": template_id, "license": name, "share": weight / norm}
            )
    return pa.Table.from_pylist(
        [{"term": term, "idf": idf[term], "postings": postings[term]} for term in idf]
    )


def _best_matches(
    notices: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best template match of any ``notice`` for each ``wording`` (the hash of a file's notices).

    Scoring always groups within a notice, so it reuses the deduplication's partitioning and never shuffles terms.
    """
    index = F.broadcast(
        notices.sparkSession.createDataFrame(_build_template_index(templates))
    )
    notice_key = ["wording", "number"]
    unique_notices = notices.withColumn("number", F.xxhash64("notice")).dropDuplicates(
        notice_key
    )
    terms = unique_notices.select(
        *notice_key, F.explode(_extract_terms(F.col("notice"))).alias("term")
    )
    # Out-of-vocabulary terms, such as a copyright holder's name, get the minimum IDF and only affect the norm.
    weight = (1 + F.log("count")) * F.coalesce("idf", F.lit(1.0))
    vectors = (
        terms.groupBy(*terms.columns)
        .count()
        .join(index, "term", "left")
        .withColumn("weight", weight)
    )
    match = F.struct(
        "license",
        F.round(F.sum(F.col("weight") * F.col("share") / F.col("norm")), 9).alias(
            "similarity"
        ),
    )
    similarities = (
        vectors.withColumn(
            "norm",
            F.sqrt(F.sum(F.pow("weight", 2)).over(Window.partitionBy(*notice_key))),
        )
        .select(*notice_key, "weight", "norm", F.inline("postings"))
        .groupBy(*notice_key, "template", "license")
        .agg(match.alias("own"))
    )
    candidates = similarities.filter(F.col("own.similarity") >= min_similarity)
    return candidates.groupBy("wording").agg(F.min_by("own", _match_sort_key()))


def _match_sort_key() -> Column:
    """Build a sort key that orders ``own`` matches from best to worst."""
    name = F.col("own.license")
    return F.struct(
        name == UNRECOGNISED,
        name == ALL_RIGHTS_RESERVED,
        -F.col("own.similarity"),
        name,
    )


def _directory_parts() -> Column:
    """Return the directory components of ``path``, starting from the root."""
    parts = F.split("path", "/")
    return F.filter(
        F.slice(parts, 1, F.size(parts) - 1), lambda part: ~part.isin("", ".")
    )


def _nearest_license_files(files: DataFrame) -> DataFrame:
    """Return the best licence file in each directory, falling back to the nearest ancestor that has one."""
    files_with_directory = files.withColumn("directory", _directory_parts()).filter(
        F.col("path").isNotNull()
    )
    best_license_file = F.min_by(
        F.struct("own", "path"), F.struct(_match_sort_key(), "path")
    )
    directory_licenses = (
        files_with_directory.filter("governs")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(best_license_file.alias("above"))
    )
    depths = F.sequence(F.lit(0), F.size("directory"))
    ancestors = F.explode(
        F.transform(depths, lambda depth: F.slice("directory", 1, depth))
    )
    directory_ancestors = (
        files_with_directory.select("directory")
        .distinct()
        .withColumn("ancestor", ancestors)
    )
    return (
        join_skewed(directory_ancestors, directory_licenses, "ancestor", "inner")
        .groupBy("directory")
        .agg(F.max_by("above", F.size("ancestor")))
    )
