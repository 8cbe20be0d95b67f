"""PII detection: match candidate spans with regexes, validate them, and score them by context.

Everything is a column expression, so a scan is one pass over the corpus without UDFs or shuffles.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from indicator_mart.llm.spans import find_spans, concat_and_sort_spans

# Scores are percentages. A valid match is reported if it scores at least MIN_SCORE.
MIN_SCORE = 50
CONTEXT_BONUS = 30
NEGATIVE_CONTEXT_PENALTY = 20

# Keywords suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_KEYWORDS = (
    "build|invoice|isbn|order|release|serial|sku|tracking|version"
)


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII using a regex ``pattern``, a validator and context ``cues``."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    base_score: int
    cues: str

    def spans(self, text: Column) -> Column:
        return find_spans(text, self.kind, self.pattern, self._score)

    def _score(self, match: Column, context: Column) -> Column:
        def has_keyword(keywords: str) -> Column:
            return context.rlike(rf"(?i)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast(
                "int"
            )

        score = (
            self.base_score
            + CONTEXT_BONUS * has_keyword(self.cues)
            - NEGATIVE_CONTEXT_PENALTY * has_keyword(NEGATIVE_CONTEXT_KEYWORDS)
        )
        return when(self.is_valid(match) & (score >= MIN_SCORE), score / 100)


def passes_luhn(number: Column) -> Column:
    """Check whether the digits in ``number`` pass the Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(_extract_digits(number)), ""), luhn_term)
    return aggregate(terms, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check whether an IBAN has valid check digits (ISO 13616)."""
    rotated = regexp_replace(translate(account, " ", ""), "^(.{4})(.*)", "$2$1")

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(number: Column) -> Column:
    return regexp_replace(number, "[^0-9]+", "")


def _has_digits(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda number: length(_extract_digits(number)).between(
        min_digits, max_digits
    )


def _is_card(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda number: _has_digits(min_digits, max_digits)(number) & passes_luhn(
        number
    )


def _has_valid_octets(address: Column) -> Column:
    return forall(
        split(address, r"\."),
        lambda octet: octet.rlike(r"^0*+(25[0-5]|2[0-4]\d|1?\d?\d)?\z"),
    )


def _is_valid_ssn(number: Column) -> Column:
    """Reject SSNs with an all-zero group or an area number of 666 or 900-999."""
    return ~number.rlike("^(000|666|9)|-00-|-0000")


def _always_valid(_: Column) -> Column:
    return lit(True)


_CARD_KEYWORDS = "amex|card|carte|credit|debit|karte|mastercard|tarjeta|visa"
_PHONE_KEYWORDS = "call|cell|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone"
_IP_ADDRESS_KEYWORDS = "address|client|host|ip|ipv6|login|server"

# PII kinds that are distinctive enough to be reported in any context.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        70,
        "contact|correo|courriel|email|mail|mailto",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _has_valid_octets,
        70,
        _IP_ADDRESS_KEYWORDS,
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", _is_card(14, 19), 70, _CARD_KEYWORDS),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _has_digits(10, 15), 70, _PHONE_KEYWORDS
    ),
)

# Additional PII kinds. Those with a base score below MIN_SCORE require a nearby context keyword.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        passes_mod_97,
        70,
        "account|bank|compte|cuenta|iban|konto",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:\p{XDigit}{1,4}+:){7}\p{XDigit}{1,4}+(?![\w:])",
        _always_valid,
        60,
        _IP_ADDRESS_KEYWORDS,
    ),
    Recognizer(
        "ssn",
        r"\d(?<![\w-].)\d\d-\d\d-\d{4}(?![\w-])",
        _is_valid_ssn,
        40,
        "social security|ssn",
    ),
    Recognizer(
        "national_phone",
        r"[(\d](?<![\w+.(-].|[\d)] .)\d{2,3}\)?[ .-]?\d{3}[ .-]\d{4}(?![\w-])",
        _has_digits(10, 11),
        30,
        _PHONE_KEYWORDS,
    ),
    Recognizer(
        "short_card",
        r"[456](?<![0-9].|[0-9][ -].)(?:[ -]?[0-9])++",
        _is_card(12, 13),
        30,
        _CARD_KEYWORDS,
    ),
)


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = CORE_RECOGNIZERS + EXTRA_RECOGNIZERS,
) -> Column:
    """Return PII spans sorted by start offset, then by recognizer. Different kinds may overlap."""
    return concat_and_sort_spans([recognizer.spans(text) for recognizer in recognizers])


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = CORE_RECOGNIZERS + EXTRA_RECOGNIZERS,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for every row, preserving null and duplicate ids.

    Null or empty text yields no spans. A match that fails validation is discarded entirely,
    without searching for shorter matches inside it.
    """
    return docs.select("doc_id", pii_spans(col("text"), recognizers).alias("spans"))
