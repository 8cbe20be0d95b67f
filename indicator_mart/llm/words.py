"""Splitting batches of texts into words, for the array steps that run inside tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Tasks work on about this much text at a time, or on one text if that is longer.
SLICE_BYTES = 1 << 20

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts, one after another.

    Text ``i`` owns the words from ``offsets[i]`` up to ``offsets[i + 1]``. ``codes`` are places in
    ``vocabulary``; ``starts``, ``ends`` and ``text_starts`` are places in the bytes of ``joined``.
    """

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    offsets: np.ndarray
    joined: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return sizes_to_parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that is the same in every task."""
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Lower-case A-Z and cut at the ASCII ``separators``. A null text has no words."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    joined = b" ".join([b"", *to_object_array(raw), b""])
    plain = joined.translate(
        bytes.maketrans(separators, b" " * len(separators)).lower()
    )
    inside = np.frombuffer(plain, np.uint8) != ord(" ")
    edges = np.concatenate([[0], np.flatnonzero(inside[1:] != inside[:-1]) + 1])
    gaps_and_words = pa.Array.from_buffers(
        pa.large_binary(),
        len(edges) - 1,
        [None, pa.py_buffer(edges), pa.py_buffer(plain)],
    )
    words = gaps_and_words.take(np.arange(1, len(edges) - 1, 2)).dictionary_encode()
    text_starts = sizes_to_offsets(pc.binary_length(raw).to_numpy() + 1) + 1
    starts, ends = edges[1::2], edges[2::2]
    offsets = np.searchsorted(starts, text_starts)
    codes = words.indices.to_numpy()
    return TokenizedTexts(
        words.dictionary, codes, offsets, joined, text_starts, starts, ends
    )


def code_point_spans(
    words: TokenizedTexts, first: np.ndarray, last: np.ndarray
) -> pa.ListArray:
    """Per text, the ``start`` and ``end`` of the ordered runs from word ``first`` to ``last``."""
    owners = np.searchsorted(words.offsets, first, side="right") - 1
    continuations = np.flatnonzero(np.frombuffer(words.joined, np.int8) < -64)
    origins, starts, ends = (
        (places - np.searchsorted(continuations, places)).astype(np.int32)
        for places in (words.text_starts[owners], words.starts[first], words.ends[last])
    )
    spans = pa.StructArray.from_arrays(
        [starts - origins, ends - origins], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first, words.offsets).astype(np.int32), spans
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive stretches of ``texts`` with about ``SLICE_BYTES`` in each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    cuts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold a bounded amount of ``column``."""
    return (
        batch[part] for batch in batches for part in iter_text_slices(batch[column])
    )


def make_text_udf(
    function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """A column function that gives ``function`` bounded slices of texts and further arguments."""

    def apply(*columns: pa.Array) -> pa.Array:
        parts = [
            function(*(column[part] for column in columns))
            for part in iter_text_slices(columns[0])
        ]
        return pa.concat_arrays(parts)

    # The flag keeps the optimizer from copying the call into filters on its result.
    return arrow_udf(apply, result_type).asNondeterministic()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of the given sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of runs of the given sizes, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def to_object_array(values: pa.Array) -> np.ndarray:
    """Strings or byte strings as Python objects; many times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def hash_strings(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_object_array(values)), np.uint64, len(values)
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers with the finalizer of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive ``hashes``, by the place of the first."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = np.zeros(n_windows, np.uint64)
    for place in range(width):
        windows = (windows ^ hashes[place : place + n_windows]) * GOLDEN_RATIO
        windows ^= windows >> 29
    return windows
