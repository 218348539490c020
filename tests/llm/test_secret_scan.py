"""All keys and passwords in this module are synthetic test data."""

import hashlib
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.build import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import documents, read_texts
from tillstream.llm import queries
from tillstream.llm.randomness import ENCODINGS, score_randomness
from tillstream.llm.secret_scan import RULE_KINDS, find_secrets

NON_RANDOM_TOKENS = (
    "AbstractSingletonProxyFactoryBeanDefinitionParser",
    "src/main/resources/templates/index",
    "123e4567-e89b-12d3-a456-426614174000",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "how-to-make-the-best-tea-in-10-steps",
    "x1x1x1x1x1x1x1x1x1x1x1x1",
    "MAX_CONNECTIONS_PER_EXECUTOR_THREAD",
    "Donaudampfschifffahrtsgesellschaft",
)


def reference_rule_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = zip(
        RULE_KINDS,
        (assignment_pattern, "AKIA[A-Z0-9]+", "[0-9a-f]+"),
        (2, 0, 0),
        (12, 18, 16),
        strict=True,
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_token(rng: Random, encoding: str, length: int) -> str:
    return "".join(rng.choices(ENCODINGS[encoding], k=length))


def run_randomness_tests(spark, tokens) -> dict[str, tuple]:
    tokens_df = make_df(spark, "token string", [(token,) for token in tokens])
    return {
        token: tuple(result.values())
        for token, result in collect_rows(
            tokens_df.select("token", score_randomness(F.col("token")))
        )
    }


def collect_spans(secrets_df, kind_filter) -> list[tuple]:
    return [
        (
            doc_id,
            [
                (span["kind"], span["start"], span["end"])
                for span in spans
                if kind_filter(span["kind"])
            ],
        )
        for doc_id, spans in collect_rows(secrets_df)
    ]


def test_corpus_secret_spans_match_reference_rules(spark, corpus, without_python):
    expected = []
    for doc_id, text in read_texts(corpus):
        spans = reference_rule_spans(text or "")
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in RULE_KINDS),
                digest,
            )
        )
    result = collect_rows(queries.secret_spans(spark, corpus))
    assert_rows_equal([row[:5] for row in result], expected)
    # In this corpus, random tokens appear only as values in secret assignments.
    assert all(row[6] <= row[1] for row in result)
    assert sum(row[6] for row in result) > 0.9 * sum(row[1] for row in result)


def test_rules_match_reference_on_fuzzed_text_and_edge_cases(spark, either_ansi_mode):
    rng = Random(0)
    fragments = [
        "TOKEN",
        "api_key",
        "secret",
        "ſecret",
        "=",
        " : ",
        "'",
        '"',
        "AKIA",
        "Q7" * 4,
        "0a" * 4,
    ]
    fragments += ["🚲", "é", " ", "\n"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=80))) for doc_id in range(300)]
    rows += [(300, None), (301, ""), (None, "f" * 16), (302, "f" * 15), (302, "f" * 15)]
    rows += [(303, f"é {'ab' * 8}" * 30_000)]
    actual = collect_spans(
        find_secrets(documents(spark, rows)), RULE_KINDS.__contains__
    )
    assert_rows_equal(
        actual, [(doc_id, reference_rule_spans(text or "")) for doc_id, text in rows]
    )


def test_random_tokens_get_correct_encoding_and_near_uniform_p_values(spark):
    rng = Random(1)
    token_specs = [("hex", 32), ("base32", 32), ("base62", 40), ("base64", 400)]
    tokens_by_spec = {
        spec: [random_token(rng, *spec) for _ in range(500)] for spec in token_specs
    }
    results = run_randomness_tests(spark, sum(tokens_by_spec.values(), []))
    for (encoding, _), tokens in tokens_by_spec.items():
        assert np.mean([results[token][0] == encoding for token in tokens]) > 0.95
        p_values = np.array([results[token][1] for token in tokens])
        assert (p_values < 0.01).mean() < 0.03 and 0.4 < (p_values < 0.5).mean() < 0.6


def test_detects_standalone_keys_and_ignores_structured_tokens(spark):
    rng = Random(2)
    keys = [
        random_token(rng, encoding, 40)
        for encoding in ("hex_upper", "base32", "base62", "base64url")
        for _ in range(50)
    ]
    rows = [
        (doc_id, f"🚲 use {token} here")
        for doc_id, token in enumerate([*NON_RANDOM_TOKENS, *keys])
    ]
    spans_by_doc = dict(
        collect_spans(find_secrets(documents(spark, rows)), "random".__eq__)
    )
    assert [
        token for doc_id, token in enumerate(NON_RANDOM_TOKENS) if spans_by_doc[doc_id]
    ] == []
    assert sum(
        spans == [("random", 6, 46)] for spans in spans_by_doc.values()
    ) >= 0.98 * len(keys)


def test_applies_benjamini_hochberg_per_token_length_stratum(spark):
    rng, fdr = Random(3), 0.1
    biased_tokens = [
        "".join(rng.choices("0123456789abcdef", [3, 1] * 8, k=100)) for _ in range(300)
    ]
    strata = [biased_tokens + [random_token(rng, "hex", 100) for _ in range(200)]]
    strata += [[random_token(rng, "hex", 40) for _ in range(300)]]
    tokens = sum(strata, [])
    p_values = {
        token: p_value
        for token, (_, p_value) in run_randomness_tests(spark, tokens).items()
    }
    secrets_df = find_secrets(
        documents(spark, enumerate(tokens + biased_tokens[:1] * 500)),
        false_discovery_rate=fdr,
    )
    unflagged = {
        tokens[doc_id]
        for doc_id, spans in collect_spans(secrets_df, "random".__eq__)
        if doc_id < len(tokens) and not spans
    }

    def find_discoveries(stratum: list[str], alpha: float) -> set[str]:
        ranked = sorted(stratum, key=p_values.get)
        significant_ranks = [
            rank
            for rank, token in enumerate(ranked, 1)
            if p_values[token] <= alpha * rank / len(ranked)
        ]
        return set(ranked[: max(significant_ranks, default=0)])

    for stratum in strata:
        assert (
            find_discoveries(stratum, fdr / 1.05)
            <= unflagged & set(stratum)
            <= find_discoveries(stratum, fdr)
        )
    assert len(unflagged) > 150


def test_rejects_invalid_false_discovery_rate(spark):
    with pytest.raises(ValueError):
        find_secrets(documents(spark, []), false_discovery_rate=0)
