"""Clean and compare the text of spreadsheet cells."""

import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

# Cell values that are treated as missing.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters with the Unicode White_Space property. Spark's trim only strips the ASCII space.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A footnote marker: asterisks in parentheses, such as (*) or (**).
FOOTNOTE_MARKER_PATTERN = r"\(\*+\)"


def is_filled(cell: Column) -> Column:
    """Check whether a cell has a value. Whitespace-only cells count as filled."""
    return cell.isNotNull() & ~cell.isin(*NA_VALUES)


def null_if_blank(cell: Column) -> Column:
    return when(is_filled(cell), cell)


def is_missing(text: Column) -> Column:
    return text.isNull() | (text == "")


def exceeds_length(text: Column, max_length: int) -> Column:
    """Check for more than ``max_length`` code points. A cheap byte count short-circuits most rows."""
    return (octet_length(text) > max_length) & (length(text) > max_length)


def trim_label(label: Column) -> Column:
    return btrim(label, lit(WHITESPACE))


def is_footnote(label: Column) -> Column:
    """Check whether a group cell starts with a marker, making it a footnote, not a group name."""
    return coalesce(trim_label(label).rlike(f"^{FOOTNOTE_MARKER_PATTERN}"), lit(False))


def strip_markers(label: Column) -> Column:
    """Remove footnote markers and the whitespace before them, then trim the label."""
    # The lookbehind tries each whitespace run only once, keeping matching linear on long cells.
    return trim_label(
        regexp_replace(label, rf"(?U)(?<!\s)\s*+{FOOTNOTE_MARKER_PATTERN}", "")
    )


def extract_markers(label: Column) -> Column:
    """Return a label's distinct footnote markers in order of appearance."""
    return array_distinct(regexp_extract_all(label, lit(FOOTNOTE_MARKER_PATTERN), 0))


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so that non-ASCII letters never map to ASCII ones."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def normalize_spelling(name: Column) -> Column:
    """Normalize case, accents and whitespace so that spelling variants compare equal."""

    # Spark has no function for Unicode normalization.
    @pandas_udf("string")
    def decompose(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFD")

    unaccented = regexp_replace(decompose(name), "[\u0300-\u036f]", "")
    return trim(regexp_replace(lower(unaccented), r"(?U)\s+", " "))
