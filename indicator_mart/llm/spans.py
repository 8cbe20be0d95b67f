"""Extract regex matches and their offsets using only Spark built-in functions.

A span is a struct of ``start`` and ``end`` (code points, end exclusive), ``kind`` and ``score``.
Patterns should use possessive quantifiers and be anchored to the start of a character run, so that
very long texts are matched in linear time without overflowing the stack.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    concat_ws,
    element_at,
    flatten,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

CONTEXT_CHARS = 32

_PREFIX_SUM_BLOCK_SIZE = 256


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding re-evaluation inside lambdas."""
    return transform(array(value), func)[0]


def find_spans(
    text: Column, kind: str, pattern: str, score_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return spans for the leftmost non-overlapping ``pattern`` matches that ``score_fn`` accepts.

    ``score_fn`` takes the match and its surrounding context, and returns null to reject the match.
    Offsets are prefix sums of the lengths of the matches and the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, index: Column) -> Column:
            context = concat_ws(
                " ",
                right(gaps[index], lit(CONTEXT_CHARS)),
                left(gaps[index + 1], lit(CONTEXT_CHARS)),
            )
            return struct(
                (ends[index] - length(match)).alias("start"),
                ends[index].alias("end"),
                lit(kind).alias("kind"),
                score_fn(match, context).cast("double").alias("score"),
            )

        return F.filter(
            transform(matches, build_span), lambda span: span["score"].isNotNull()
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return bind(
            bind(lengths, _blocked_prefix_sums),
            lambda ends: build_spans(matches, gaps, ends),
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = bind(split(text, pattern), lambda gaps: locate_matches(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), matches_to_spans)


def concat_and_sort_spans(span_arrays: Sequence[Column]) -> Column:
    """Concatenate span arrays and sort by start offset, breaking ties by input order."""
    keyed_spans = transform(
        concat(*span_arrays),
        lambda span, index: struct(
            span["start"].alias("start"), index.alias("place"), span.alias("span")
        ),
    )
    return sort_array(keyed_spans)["span"]


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )


def _blocked_prefix_sums(values: Column) -> Column:
    """Compute prefix sums in blocks, because each append copies the whole array."""
    blocks = transform(
        sequence(lit(1), size(values), lit(_PREFIX_SUM_BLOCK_SIZE)),
        lambda start: _prefix_sums(F.slice(values, start, _PREFIX_SUM_BLOCK_SIZE)),
    )

    def add_block_offsets(block_sums: Column) -> Column:
        offsets = _prefix_sums(
            transform(block_sums, lambda block: element_at(block, -1))
        )
        return flatten(
            zip_with(
                block_sums,
                F.slice(offsets, 1, size(block_sums)),
                lambda block, offset: transform(
                    F.slice(block, 2, _PREFIX_SUM_BLOCK_SIZE), lambda n: n + offset
                ),
            )
        )

    return bind(blocks, add_block_offsets)


def _prefix_sums(values: Column) -> Column:
    return aggregate(
        values,
        array(lit(0)),
        lambda totals, value: concat(totals, array(element_at(totals, -1) + value)),
    )
