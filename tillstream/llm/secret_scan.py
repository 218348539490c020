"""Finding credentials in text by their form and by their randomness, with built-in functions only.

Every long token that is not simply a word or a number is presumed to be a random key, and is cleared
if the test battery discovers structure in it. A corpus holds millions of such tokens, so the
discoveries are controlled by Benjamini and Hochberg's procedure. It runs apart for each encoding and
band of lengths, because the tests see far more in long tokens than in short ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import let, optimization_barrier
from tillstream.llm.corpus import text_or_empty
from tillstream.llm.randomness import score_randomness
from tillstream.sources.workspace import materialize

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
_HEX = "[0-9a-f]{16,}"
_WORD_OR_NUMBER = "^(?:[A-Z]*+[a-z]*+|[0-9]++)$"
# P-values are counted on a grid this fine per halving, rounded up, which errs towards reporting a token.
_GRID_STEPS = 16
_MIN_P_VALUE = 2.0**-64


def find_secrets(
    documents: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """For every row, ``doc_id`` and its ``secrets``, ordered by start and kind.

    A secret has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Those of kind ``random``
    are tokens of ``min_length`` or more, with their ``encoding`` and ``p_value``; the other kinds match a
    rule and are never cleared. Of the cleared tokens, a share of ``false_discovery_rate`` at most is
    expected to be truly random. A null or empty text has no secrets. Repeated rows get the same
    answer, and a token counts once towards the cutoffs however often it occurs.

    The texts are read once and never shuffled, and no secret is written to working storage.
    """
    if min_length < 2 or not 0 < false_discovery_rate < 1:
        raise ValueError(
            "min_length must be 2 or more, and the false discovery rate between 0 and 1."
        )
    text = text_or_empty()
    assigned = F.filter(_find_matches(text, _ASSIGNMENT), _has_min_assigned_length)
    tokens = _find_matches(text, f"[A-Za-z0-9+/_-]{{{min_length},}}")
    spans = F.concat(
        F.transform(assigned, lambda match: _span(match, "assign")),
        F.transform(
            _find_matches(text, _ACCESS_KEY), lambda match: _span(match, "access")
        ),
        F.transform(_find_matches(text, _HEX), lambda match: _span(match, "hex")),
        F.transform(
            F.filter(tokens, lambda match: ~match["value"].rlike(_WORD_OR_NUMBER)),
            _span_with_randomness,
        ),
    )
    found = materialize(documents.select("doc_id", F.sort_array(spans).alias("spans")))

    def is_secret(span: Column) -> Column:
        return ~F.coalesce(
            _p_value_bucket(span) >= F.try_element_at("cutoffs", _stratum(span)),
            F.lit(False),
        )

    def reported(span: Column) -> Column:
        place = (span[field].alias(field) for field in ("kind", "start", "end"))
        return F.struct(
            *place,
            *(span["test"][field].alias(field) for field in ("encoding", "p_value")),
        )

    judged = found.withColumn(
        "cutoffs",
        optimization_barrier(
            _compute_fdr_cutoffs(found, false_discovery_rate).scalar()
        ),
    )
    return judged.select(
        "doc_id", F.transform(F.filter("spans", is_secret), reported).alias("secrets")
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """The ``value`` and ``end`` of each match. The gaps and matches up to it add up to its end."""

    def with_ends(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        ends = let(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            _prefix_sums,
        )
        return F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(match.alias("value"), end.alias("end")),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_ends)


def _prefix_sums(numbers: Column) -> Column:
    """Adding to each entry the one 1, 2, 4, ... places back takes n log n steps, where appending takes n²."""

    def look_back(sums: Column, power: Column) -> Column:
        reach = F.pow(2, power).cast("int")
        return F.transform(
            sums, lambda value, at: value + F.zeroifnull(F.get(sums, at - reach))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(numbers) + 1))), numbers, look_back
    )


def _has_min_assigned_length(match: Column) -> Column:
    return (
        F.length(F.regexp_extract(match["value"], _ASSIGNMENT, 2))
        >= _MIN_ASSIGNED_LENGTH
    )


def _span(match: Column, kind: str, test: Column | None = None) -> Column:
    untested = F.lit(None).cast("struct<encoding: string, p_value: double>")
    return F.struct(
        (match["end"] - F.length(match["value"])).alias("start"),
        F.lit(KINDS.index(kind)).alias("order"),
        F.lit(kind).alias("kind"),
        match["end"].alias("end"),
        F.xxhash64(match["value"]).alias("digest"),
        (untested if test is None else test).alias("test"),
    )


def _span_with_randomness(match: Column) -> Column:
    return _span(match, "random", score_randomness(match["value"]))


def _stratum(span: Column) -> Column:
    return F.concat(
        span["test"]["encoding"],
        F.lit("/"),
        F.floor(F.log2(span["end"] - span["start"])).cast("string"),
    )


def _p_value_bucket(span: Column) -> Column:
    """How many grid steps the p-value lies below 1; higher is less random."""
    return F.floor(
        -F.log2(F.greatest(span["test"]["p_value"], F.lit(_MIN_P_VALUE))) * _GRID_STEPS
    )


def _compute_fdr_cutoffs(found: DataFrame, false_discovery_rate: float) -> DataFrame:
    """One map from each stratum, of which there are a few hundred at most, to the lowest grade that is cleared.

    The step-up procedure needs only ranks, so it runs on counts per grade, not on the sorted tokens.
    """
    span = F.col("span")
    tested = found.select(F.explode("spans").alias("span")).filter(
        span["test"].isNotNull()
    )
    tokens = tested.select(
        _stratum(span).alias("stratum"),
        _p_value_bucket(span).alias("grade"),
        "span.digest",
    ).distinct()
    stratum = Window.partitionBy("stratum")
    share = F.sum("count").over(stratum.orderBy(F.desc("grade"))) / F.sum("count").over(
        stratum
    )
    return (
        tokens.groupBy("stratum", "grade")
        .count()
        .withColumn("allowed", share * false_discovery_rate)
        .filter(F.pow(2, -F.col("grade") / _GRID_STEPS) <= F.col("allowed"))
        .groupBy("stratum")
        .agg(F.min("grade").alias("grade"))
        .agg(F.map_from_entries(F.collect_list(F.struct("stratum", "grade"))))
    )
