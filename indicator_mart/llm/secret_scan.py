"""Secret detection using fixed regex patterns and a token randomness model.

Two character-level Markov models, one for random strings and one for ordinary identifiers, are
trained on labelled samples. A token is flagged as a secret if its log-likelihood ratio is high.
Training and scanning use only Spark built-in functions. The model is a lookup table over a fixed
alphabet, and a scan is a single pass without shuffles.
"""

import json
import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    explode,
    from_json,
    get,
    greatest,
    length,
    lit,
    position,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from indicator_mart.llm.spans import bind, find_spans, concat_and_sort_spans

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = (
    r"""(?i)(?=[apst])(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
)
_VALUE_CHAR_PATTERN = r"[A-Za-z0-9+/_.=-]"

# Token characters grouped by class. The space is the start-of-token marker.
_CHAR_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "_-",
    "+/",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_TOKEN_CHAR_PATTERN = r"[A-Za-z0-9_+/-]"

# Interpolation weight of the class-level estimate in each transition probability.
_CLASS_SMOOTHING_WEIGHT = 0.3


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier) per character bigram, in nats."""

    log_ratios: tuple[float, ...]
    min_length: int = 16
    min_evidence: float = 8.0
    min_evidence_per_character: float = 0.25

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score ``token``; positive values favour a random string over an identifier."""
        return bind(
            from_json(lit(json.dumps(self.log_ratios)), "array<double>"),
            lambda table: aggregate(
                _encode_transitions(token),
                lit(0.0),
                lambda total, bigram: total + table[bigram],
            ),
        )

    def spans(self, text: Column) -> Column:
        """Return spans of random-looking tokens in ``text``, scored by log-likelihood ratio."""

        def score_token(token: Column, _: Column) -> Column:
            threshold = greatest(
                lit(self.min_evidence), self.min_evidence_per_character * length(token)
            )
            return bind(
                self.log_likelihood_ratio(token),
                lambda llr: when(llr >= threshold, llr),
            )

        pattern = rf"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}{{{self.min_length},}}+={{0,2}}"
        return find_spans(text, "random", pattern, score_token)


def train_randomness(samples: DataFrame) -> RandomnessModel:
    """Train a model by counting the character bigrams in ``token``, grouped by ``is_random``.

    Nulls and characters outside the alphabet are ignored. With no samples, both Markov models are
    identical and no token is flagged. At most two counts per bigram are collected to the driver.
    """
    bigrams = samples.dropna(subset=["token", "is_random"]).select(
        "is_random", explode(_encode_transitions(col("token"))).alias("pair")
    )
    counts = {False: Counter(), True: Counter()}
    for is_random, bigram, n in bigrams.groupBy("is_random", "pair").count().collect():
        counts[is_random][divmod(bigram, len(_ALPHABET))] = n
    probs = zip(
        _smoothed_probabilities(counts[True]), _smoothed_probabilities(counts[False])
    )
    return RandomnessModel(
        tuple(
            round(math.log(p_random / p_identifier), 3)
            for p_random, p_identifier in probs
        )
    )


def secret_spans(text: Column, model: RandomnessModel) -> Column:
    """Return secret spans sorted by start offset, then by kind. Different kinds may overlap.

    The kinds are ``assign`` (a password, secret, token or key assignment, including its value),
    ``access`` (a cloud access key id), ``hex`` (a long hexadecimal string) and ``random`` (any
    other token flagged by ``model``). The first three always score 1.
    """

    def score_assignment(match: Column, _: Column) -> Column:
        return when(match.rlike(f"^{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{6}}"), 1)

    def constant_score(_: Column, __: Column) -> Column:
        return lit(1)

    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            previous = get(spans, index - 1)
            return (
                (span["kind"] != "random")
                | previous.isNull()
                | (previous["end"] < span["end"])
            )

        return F.filter(spans, should_keep)

    span_arrays = [
        find_spans(
            text,
            "assign",
            f"{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}++",
            score_assignment,
        ),
        find_spans(text, "access", "AKIA[A-Z0-9]{16,}+", constant_score),
        find_spans(text, "hex", "[0-9a-f]{24,}+", constant_score),
        model.spans(text),
    ]
    return bind(concat_and_sort_spans(span_arrays), deduplicate_spans)


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Return each row's unchanged ``doc_id`` and secret ``spans`` (none for null or empty text)."""
    return docs.select("doc_id", secret_spans(col("text"), model).alias("spans"))


def _encode_transitions(token: Column) -> Column:
    """Encode each character bigram in ``token`` as a table index, including the start marker."""
    chars = split(
        concat(lit(" "), regexp_replace(token, f"[^{_TOKEN_CHAR_PATTERN[1:]}", "")), ""
    )
    char_codes = transform(chars, lambda char: position(char, lit(_ALPHABET)) - 1)
    return bind(
        char_codes,
        lambda codes: transform(
            F.slice(codes, 2, size(codes)),
            lambda code, i: codes[i] * len(_ALPHABET) + code,
        ),
    )


def _smoothed_probabilities(counts: Counter) -> list[float]:
    """Interpolate character- and class-level transition probabilities so that none is zero."""
    classes = [members for members in _CHAR_CLASSES for _ in members]
    char_totals = Counter()
    class_totals = Counter()
    class_transitions = Counter()
    for (src, dst), n in counts.items():
        char_totals[src] += n
        class_totals[classes[src]] += n
        class_transitions[classes[src], classes[dst]] += n

    def transition_probability(src: int, dst: int) -> float:
        src_class, dst_class = classes[src], classes[dst]
        class_prob = (class_transitions[src_class, dst_class] + 1) / (
            class_totals[src_class] + len(_CHAR_CLASSES)
        )
        class_prob /= len(dst_class)
        char_prob = (counts[src, dst] + class_prob) / (char_totals[src] + 1)
        return (
            _CLASS_SMOOTHING_WEIGHT * class_prob
            + (1 - _CLASS_SMOOTHING_WEIGHT) * char_prob
        )

    char_codes = range(len(_ALPHABET))
    return [
        transition_probability(src, dst) for src in char_codes for dst in char_codes
    ]
