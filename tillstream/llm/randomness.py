"""Statistical tests, built as column expressions, for whether a token was drawn at random from its alphabet."""

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.columns import let
from tillstream.llm.corpus import array_sum

# The alphabets of common encodings, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base52": ascii_uppercase + ascii_lowercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
    "mixed": ascii_uppercase + ascii_lowercase + digits + "+/-_",
}
_CHARACTER_CLASSES = ("[0-9]", "[a-z]", "[A-Z]", "[^0-9a-zA-Z]")


def score_randomness(token: Column) -> Column:
    """Return a struct of the smallest ``encoding`` that covers the token and its randomness ``p_value`` in it.

    Three tests are combined by Fisher's method. Random tokens have roughly uniform p-values, while
    words, paths and counters have very small ones. The token must have at least two characters, all
    from the ``mixed`` alphabet.
    """

    def run_tests(encoding: Column) -> Column:
        tests = (_uniformity_z_score, _runs_z_score, _serial_correlation_z_score)
        neg_log_p_sum = -sum(
            let(test(token, encoding), _log_two_sided_p_value) for test in tests
        )
        # Fisher's statistic, 2 * neg_log_p_sum, is chi-squared with six degrees of freedom.
        p_value = let(
            neg_log_p_sum,
            lambda x: F.least(F.exp(-x) * (1 + x + x * x / 2), F.lit(1.0)),
        )
        return F.struct(encoding["name"].alias("encoding"), p_value.alias("p_value"))

    encodings = F.array(
        *(_encoding_struct(name, alphabet) for name, alphabet in ENCODINGS.items())
    )
    return let(
        F.get(
            F.filter(
                encodings, lambda encoding: F.btrim(token, encoding["alphabet"]) == ""
            ),
            0,
        ),
        run_tests,
    )


def _encoding_struct(name: str, alphabet: str) -> Column:
    """Build an encoding's struct, with the probabilities that two and three random symbols share a character class."""
    class_probs = [
        len(re.findall(char_class, alphabet)) / len(alphabet)
        for char_class in _CHARACTER_CLASSES
    ]
    p_pair, p_triple = (sum(prob**power for prob in class_probs) for power in (2, 3))
    fields = {
        "name": name,
        "alphabet": alphabet,
        "size": float(len(alphabet)),
        "pair": p_pair,
        "triple": p_triple,
    }
    return F.struct(*(F.lit(value).alias(field) for field, value in fields.items()))


def _uniformity_z_score(token: Column, encoding: Column) -> Column:
    """Return Pearson's chi-squared over the symbol counts as a z-score, using the Wilson-Hilferty transformation."""
    length = F.octet_length(token)
    size = encoding["size"]
    squared_counts = F.transform(
        F.split(encoding["alphabet"], ""),
        lambda symbol: F.pow(length - F.octet_length(F.replace(token, symbol)), 2),
    )
    chi_squared = size * array_sum(squared_counts) / length - length
    variance = 2 / (9 * (size - 1))
    return (F.cbrt(chi_squared / (size - 1)) - (1 - variance)) / F.sqrt(variance)


def _runs_z_score(token: Column, encoding: Column) -> Column:
    """Return the z-score of the number of runs of digits, lowercase letters, uppercase letters and punctuation."""
    n_pairs = F.octet_length(token) - 1
    p_pair = encoding["pair"]
    p_triple = encoding["triple"]
    transitions = (
        F.regexp_count(
            token,
            F.lit("|".join(f"{char_class}+" for char_class in _CHARACTER_CLASSES)),
        )
        - 1
    )
    variance = n_pairs * p_pair * (1 - p_pair) + 2 * (p_triple - p_pair * p_pair) * (
        n_pairs - 1
    )
    return (transitions - n_pairs * (1 - p_pair)) / F.sqrt(variance)


def _serial_correlation_z_score(token: Column, encoding: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation of the symbol values."""
    n_pairs = F.octet_length(token) - 1
    size = encoding["size"]
    centered = F.transform(
        F.split(token, ""),
        lambda symbol: F.instr(encoding["alphabet"], symbol) - (size + 1) / 2,
    )
    products = let(
        centered,
        lambda values: F.transform(
            F.slice(values, 2, n_pairs), lambda x, i: x * values[i]
        ),
    )
    return array_sum(products) / ((size * size - 1) / 12 * F.sqrt(n_pairs))


def _log_two_sided_p_value(score: Column) -> Column:
    """Return the log of a z-score's two-sided p-value, approximated to 0.3% (Börjesson and Sundberg, 1979)."""
    inverse_mills_ratio = 0.661 * F.abs(score) + 0.339 * F.sqrt(score * score + 5.51)
    return F.least(
        math.log(2 / math.pi) / 2 - score * score / 2 - F.log(inverse_mills_ratio),
        F.lit(0.0),
    )
