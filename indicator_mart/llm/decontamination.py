"""Detect and remove benchmark contamination without shuffling the corpus.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Benchmark items are
compiled into a generalised suffix automaton that is shipped to the tasks, and documents are
streamed through it. A word is a hit if it is part of a match of ``window_words`` words, or of a
full match of a shorter item. Each automaton holds a bounded-size shard of the benchmark; a larger
benchmark is split into several shards, and the corpus is matched against each in turn.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, size, struct, xxhash64

from indicator_mart.llm.suffix_automaton import SuffixAutomaton
from indicator_mart.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    to_object_array,
    code_point_spans,
    split_words,
    make_text_udf,
)
from indicator_mart.storage import stage

# Bytes of benchmark text per automaton. The automaton needs about 100 times as much memory.
AUTOMATON_BYTES = 2 << 20

_MATCH_RESULT_TYPE = """struct<
    n_words: long, hit_words: array<int>, longest_match: int, items: array<string>,
    spans: array<struct<start: int, end: int>>
>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Match every row of ``docs`` against the ``item_id`` and ``text`` rows of ``benchmark``.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the ``longest_match`` in words if there is a hit,
    the distinct ``items`` as sorted strings, and the matched ``spans`` in code points. Null and
    duplicate document ids are passed through. An item without words matches nothing, and one with
    a null id produces hits but is not listed.
    """
    matched = _match_benchmark(
        docs.select("doc_id", "text"), benchmark, window_words, automaton_bytes
    )
    return matched.select(
        "row.doc_id",
        "found.n_words",
        size("found.hit_words").cast("long").alias("n_hit"),
        "found.longest_match",
        "found.items",
        "found.spans",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_coverage: float = 0.2,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Remove contaminated spans from the text of ``docs``, leaving other columns unchanged.

    A document is dropped if the fraction of its words that are hits exceeds ``max_coverage``, so 0
    drops every contaminated document. Rows without hits, including those with null text, are
    returned unchanged.
    """
    matched = _match_benchmark(docs, benchmark, window_words, automaton_bytes)
    filtered = matched.filter(
        size("found.hit_words") <= max_coverage * col("found.n_words")
    )
    if max_coverage > 0:
        cleaned_text = make_text_udf(_remove_spans, "string")("row.text", "found.spans")
        filtered = filtered.withColumn("rest", cleaned_text).select(
            col("row").withField("text", col("rest")).alias("row")
        )
    return filtered.select("row.*")


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window_words: int, automaton_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its match results in ``found``."""
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    n_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(n_bytes / automaton_bytes)
    matched = docs.select(
        struct("*").alias("row"), lit(None).cast(_MATCH_RESULT_TYPE).alias("found")
    )
    for shard in range(n_shards):
        in_shard = (pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard) & (
            col("text") != ""
        )
        matcher = _Matcher.of(items.filter(in_shard).toArrow(), window_words)
        match_result = make_text_udf(matcher.search, _MATCH_RESULT_TYPE)(
            "row.text", "found"
        )
        matched = (stage(matched) if shard else matched).withColumn(
            "found", match_result
        )
    return matched


@dataclass(frozen=True)
class _Matcher:
    item_ids: list[str | None]
    numbers: dict[bytes, int]
    pairs: np.ndarray
    shortest_window: int
    automaton: SuffixAutomaton

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_Matcher":
        words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        sequences = [
            words.codes[start:stop].tolist() for start, stop in pairwise(words.offsets)
        ]
        return cls(
            items["item_id"].to_pylist(),
            {
                word: token_id
                for token_id, word in enumerate(to_object_array(words.vocabulary))
            },
            np.append(np.unique(_encode_bigrams(words.codes)), np.iinfo(np.int64).max),
            int(words.counts.min(initial=window_words, where=words.counts > 0)),
            SuffixAutomaton(sequences, window_words),
        )

    def search(self, texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        """Find this automaton's matches in ``texts`` and merge them with ``previous_results``."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        vocab_ids = [
            self.numbers.get(word, -1) for word in to_object_array(words.vocabulary)
        ]
        token_ids = np.array(vocab_ids, np.int64)[words.codes]
        row_indices = words.owners
        hit_mask = np.zeros(len(token_ids), bool)
        longest_matches = [0] * len(texts)
        matched_items = [set() for _ in range(len(texts))]
        for row, result in enumerate(previous_results.to_pylist()):
            if result and result["hit_words"]:
                hit_mask[words.offsets[row] + np.array(result["hit_words"])] = True
                longest_matches[row], matched_items[row] = result["longest_match"], set(
                    result["items"]
                )
        for start, stop in self._stretches(token_ids, row_indices):
            row = row_indices[start]
            for (
                end,
                window_size,
                match_length,
                item_indices,
            ) in self.automaton.windows_in(token_ids[start:stop].tolist()):
                hit_mask[start + end - window_size : start + end] = True
                longest_matches[row] = max(longest_matches[row], match_length)
                matched_items[row].update(
                    self.item_ids[index] for index in item_indices
                )
        return _build_match_results(
            words,
            hit_mask,
            longest_matches,
            [sorted(ids - {None}) for ids in matched_items],
        )

    def _stretches(
        self, token_ids: np.ndarray, row_indices: np.ndarray
    ) -> list[list[int]]:
        """Return candidate token ranges. A match cannot span a bigram that occurs in no item."""
        in_vocab = token_ids >= 0
        linked_to_next = (
            in_vocab[:-1] & in_vocab[1:] & (row_indices[:-1] == row_indices[1:])
        )
        bigrams = _encode_bigrams(token_ids)[linked_to_next]
        linked_to_next[linked_to_next.copy()] = (
            self.pairs[np.searchsorted(self.pairs, bigrams)] == bigrams
        )
        run_starts, run_ends = _find_run_bounds(in_vocab, linked_to_next)
        return np.column_stack([run_starts, run_ends + 1])[
            run_ends + 1 - run_starts >= self.shortest_window
        ].tolist()


def _encode_bigrams(token_ids: np.ndarray) -> np.ndarray:
    return (token_ids[:-1].astype(np.int64) << 32) + token_ids[1:]


def _find_run_bounds(
    mask: np.ndarray, linked_to_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive start and end indices of each run of linked words in ``mask``."""
    is_start, is_end = mask.copy(), mask.copy()
    is_start[1:] &= ~linked_to_next
    is_end[:-1] &= ~linked_to_next
    return np.flatnonzero(is_start), np.flatnonzero(is_end)


def _build_match_results(
    words: TokenizedTexts,
    hit_mask: np.ndarray,
    longest_matches: list[int],
    matched_items: list[list[str]],
) -> pa.Array:
    hit_indices = np.flatnonzero(hit_mask)
    row_indices = words.owners
    hit_words = pa.ListArray.from_arrays(
        np.searchsorted(hit_indices, words.offsets).astype(np.int32),
        (hit_indices - words.offsets[row_indices[hit_indices]]).astype(np.int32),
    )
    spans = code_point_spans(
        words,
        *_find_run_bounds(
            hit_mask,
            hit_mask[:-1] & hit_mask[1:] & (row_indices[:-1] == row_indices[1:]),
        )
    )
    columns = {
        "n_words": pa.array(words.counts),
        "hit_words": hit_words,
        "longest_match": pa.array(longest_matches, pa.int32()),
        "items": pa.array(matched_items, pa.list_(pa.string())),
        "spans": spans,
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: str, text_spans: list[dict]) -> str:
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        return "".join(text[start:end] for start, end in zip(starts, ends))

    rows = zip(to_object_array(texts), spans.to_pylist())
    return pa.array(
        [
            remove_from_text(text, text_spans) if text_spans else text
            for text, text_spans in rows
        ],
        pa.string(),
    )
