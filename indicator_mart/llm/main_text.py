"""Extract the main text of web pages by removing boilerplate repeated across a host.

The token streams of a host's pages are concatenated, and a suffix array finds the shingles (runs of
``SHINGLE_WORDS`` words) that recur on distinct pages; a shorter block must match in full. Words
covered by shingles found on most of the host's pages are removed, and unique shingles are kept. A
section notice or rotating advert appears on only a small fraction of pages, so a long passage is
also removed if it co-occurs with enough distinct residual texts, regardless of host size. A page's
residual text is what remains after excluding frequent shingles.

Frequency cannot distinguish a comment from an article and gives no signal for single-page hosts, so
elements that the markup identifies as boilerplate are dropped first. Where the markup identifies
the main content, the frequency threshold rises to nearly all pages, which protects quotations and
republished articles.

Large hosts are split into shards of bounded size. Each shard has its own suffix array, and counts
are aggregated exactly, so all pages of a host are cleaned with the same template. Most shingles are
unique; prefiltering on compact hash slot counts, which can only overestimate, avoids shuffling a
row per shingle. Pages are shuffled once, as compressed text. Duplicates are distributed across
shards to avoid skew, and each text is counted only by the first shard that contains it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    size,
    xxhash64,
)

from indicator_mart.llm.html_blocks import extract_main_blocks
from indicator_mart.llm.suffix_array import find_repeated_suffixes
from indicator_mart.llm.words import (
    to_object_array,
    hash_strings,
    sizes_to_offsets,
    sizes_to_parent_indices,
    slice_batches,
    split_words,
    rolling_hashes,
)
from indicator_mart.operators.skew import join_lookup, repartition_across_cores
from indicator_mart.storage import stage

SHINGLE_WORDS = 8

# Minimum passage length, chosen to exceed a stock phrase or a headline with its date.
PASSAGE_WORDS = 2 * SHINGLE_WORDS

# A page with this fraction of its words in repeated shingles is treated as a near-duplicate.
NEAR_DUPLICATE_RATIO = 0.95

# Target HTML size per shard. Each page counts as at least MIN_PAGE_BYTES.
SHARD_BYTES = 4 << 20
MIN_PAGE_BYTES = 8 << 10

# A host's shingles are counted in this many hash slots per shard, and aggregated by slot range.
_SLOTS_PER_SHARD = 1 << 20
_SLOTS_PER_RANGE = 1 << 22

_SHARD_KEY = ["host", "shard"]


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for classifying a shingle as boilerplate.

    A shingle qualifies if it appears on at least ``pages`` of a host's distinct pages and on at
    least a fraction ``share`` of them. A long passage also qualifies, regardless of that fraction,
    if its pages have at least ``texts`` distinct residual texts.
    """

    pages: int
    share: float
    texts: int = 30

    def pages_among(self, of_pages: int) -> int:
        return max(self.pages, math.ceil(self.share * of_pages))


@dataclass(frozen=True)
class _BoilerplateRules:
    unmarked: BoilerplateThresholds
    marked: BoilerplateThresholds

    def fewest_pages(self, of_pages: int) -> int:
        """Return the minimum page count for any rule to apply on a host of ``of_pages`` or more."""
        rules = self.unmarked, self.marked
        return min(min(rule.texts, rule.pages_among(of_pages)) for rule in rules)


def extract_main_text(
    pages: DataFrame,
    unmarked: BoilerplateThresholds = BoilerplateThresholds(
        pages=2, share=0.5, texts=12
    ),
    marked: BoilerplateThresholds = BoilerplateThresholds(pages=5, share=0.8, texts=30),
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``template_words`` (removed word count) per row.

    Words are separated by single spaces and blocks by a blank line. Null HTML yields empty text.
    Duplicate pages count once, pages without a host are grouped as one host, and null or duplicate
    ids pass through. A page made up almost entirely of repeated shingles may be a near-duplicate,
    so it loses only those that co-occur with ``texts`` distinct residual texts on its host.
    """
    host = regexp_extract(lower("url"), r"^(?:\w+:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)", 1)
    host_pages = pages.select(
        coalesce(host, lit("")).alias("host"),
        col("page_id").cast("long"),
        "url",
        "html",
    )
    page_bytes = greatest(octet_length("html"), lit(MIN_PAGE_BYTES))
    shard_counts = host_pages.groupBy("host").agg(
        ceil(F.sum(page_bytes) / SHARD_BYTES).alias("n_shards")
    )
    sharded = (
        join_lookup(
            host_pages, stage(shard_counts.where(col("n_shards") > 1)), ["host"], "left"
        )
        .fillna({"n_shards": 1})
        .withColumn("shard", pmod(xxhash64("page_id", "url", "html"), col("n_shards")))
    )
    parsed = sharded.mapInArrow(
        _parse_pages,
        f"{sharded.drop('html').schema.toDDL()}, blocks binary, is_marked boolean",
    )
    shards = repartition_across_cores(parsed, *_SHARD_KEY).groupBy(*_SHARD_KEY)
    rules = _BoilerplateRules(unmarked, marked)
    duplicates = _find_cross_shard_duplicates(shards)
    templates = _find_template_shingles(
        shards, duplicates, _count_host_shingles(shards, duplicates, rules), rules
    )
    return _cogroup_by_shard(shards, templates).applyInArrow(
        lambda shard, template: _remove_boilerplate(shard, template, rules),
        "page_id long, url string, text string, template_words long",
    )


def _cogroup_by_shard(shards: GroupedData, rows: DataFrame) -> PandasCogroupedOps:
    """Cogroup the sharded pages with ``rows`` on host and shard."""
    renamed = rows.withColumnsRenamed({"host": "own_host", "shard": "own_shard"})
    return shards.cogroup(renamed.groupBy("own_host", "own_shard"))


def _count_host_shingles(
    shards: GroupedData, duplicates: DataFrame, rules: _BoilerplateRules
) -> DataFrame:
    """Return host-wide page counts for each shard's potentially frequent shingles."""
    shard_slots = shards.applyInArrow(
        _collect_hash_slots,
        "host string, shard long, n_pages long, slot_range long, slots binary",
    )
    frequent_slots = shard_slots.groupBy("host", "slot_range").applyInArrow(
        lambda slot_table: _find_frequent_slots(slot_table, rules),
        "host string, shard long, slots binary",
    )
    slots_and_duplicates = frequent_slots.unionByName(
        duplicates, allowMissingColumns=True
    )
    counts = _cogroup_by_shard(shards, slots_and_duplicates).applyInArrow(
        lambda shard, metadata: _count_shard_shingles(shard, metadata, rules),
        "host string, shard long, run long, n_pages long",
    )
    return _aggregate_across_shards(counts, ["run"], n_pages=F.sum("n_pages"))


def _find_cross_shard_duplicates(shards: GroupedData) -> DataFrame:
    """Return each shard's text digests that also occur in an earlier shard of the same host."""
    digests = shards.applyInArrow(
        _distinct_digests, "host string, shard long, digest binary"
    )
    with_first_shard = _aggregate_across_shards(
        digests, ["digest"], first_shard=F.min("shard")
    )
    return with_first_shard.where(col("shard") > col("first_shard")).drop("first_shard")


def _find_template_shingles(
    shards: GroupedData,
    duplicates: DataFrame,
    counts: DataFrame,
    rules: _BoilerplateRules,
) -> DataFrame:
    """Return each shard's frequent shingles with host-wide page and residual text counts."""
    residuals = _cogroup_by_shard(
        shards, counts.unionByName(duplicates, allowMissingColumns=True)
    ).applyInArrow(
        lambda shard, metadata: _summarize_residual_texts(shard, metadata, rules),
        "host string, shard long, run long, n_pages long, of_pages long,"
        " n_with_rest long, rests array<long>",
    )
    n_texts = size(array_distinct(flatten(collect_list("rests"))))
    return _aggregate_across_shards(
        residuals,
        ["run", "n_pages", "of_pages"],
        n_with_rest=F.sum("n_with_rest"),
        n_texts=n_texts,
    )


def _aggregate_across_shards(
    rows: DataFrame, keys: list[str], **aggregations: Column
) -> DataFrame:
    """Aggregate by host and ``keys``, then replicate the result to each contributing shard."""
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    return (
        rows.groupBy("host", *keys)
        .agg(collect_set("shard").alias("shard"), *agg_exprs)
        .withColumn("shard", explode("shard"))
    )


class _TokenStream:
    """Concatenated word tokens of multiple pages, with short blocks padded to shingle length."""

    def __init__(self, packed: pa.Array):
        decompress = zstandard.ZstdDecompressor().decompress
        pages = [
            decompress(page).decode().splitlines() for page in to_object_array(packed)
        ]
        self.blocks = [block for page in pages for block in page]
        self.blocks_per_page = list(map(len, pages))
        self.words = words = split_words(pa.array(self.blocks, pa.large_string()))
        sizes = np.maximum(words.counts, SHINGLE_WORDS)
        offsets = sizes_to_offsets(sizes)
        block_of = sizes_to_parent_indices(sizes)
        self.word_places = (
            np.arange(len(words.codes)) + (offsets - words.offsets)[words.owners]
        )
        self.tokens = np.zeros(offsets[-1], np.int32)
        self.tokens[self.word_places] = words.codes + 1
        self.block_of, self.page_of = (
            block_of,
            sizes_to_parent_indices(self.blocks_per_page)[block_of],
        )
        self.starts = np.flatnonzero(
            np.arange(offsets[-1]) + SHINGLE_WORDS <= offsets[block_of + 1]
        )
        self.n_pages = np.count_nonzero(self.blocks_per_page)

    @cached_property
    def runs(self) -> np.ndarray:
        """The shingle hash at each position. Only shingles at ``starts`` lie within one block."""
        hashes = np.append(np.uint64(1), hash_strings(self.words.vocabulary))[
            self.tokens
        ]
        return rolling_hashes(hashes, SHINGLE_WORDS).view(np.int64)

    def slots(self, n_shards: int) -> np.ndarray:
        return self.runs[self.starts] % (n_shards * _SLOTS_PER_SHARD)

    def starts_of(self, shingles: np.ndarray) -> np.ndarray:
        return self.starts[_is_in(self.runs[self.starts], shingles)]

    def cover(self, starts: np.ndarray) -> np.ndarray:
        """Return a mask of the token positions covered by the shingles at ``starts``."""
        covered = np.zeros(len(self.tokens), bool)
        for offset in range(SHINGLE_WORDS):
            covered[starts + offset] = True
        return covered

    def words_per_page(self, mask: np.ndarray) -> np.ndarray:
        """Count each page's words at the positions selected by ``mask``."""
        positions = self.word_places[mask[self.word_places]]
        return np.bincount(self.page_of[positions], minlength=len(self.blocks_per_page))


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    zstd_compress = zstandard.ZstdCompressor(level=1).compress
    for batch in slice_batches(batches, "html"):
        parsed = [
            extract_main_blocks(html or "") for html in to_object_array(batch["html"])
        ]
        compressed = [zstd_compress("\n".join(blocks).encode()) for blocks, _ in parsed]
        yield (
            batch.drop_columns("html")
            .append_column("blocks", pa.array(compressed, pa.binary()))
            .append_column(
                "is_marked", pa.array([marked for _, marked in parsed], pa.bool_())
            )
        )


def _distinct_digests(shard: pa.Table) -> pa.Table:
    return _build_shard_table(
        shard, digest=_compute_digests(pc.unique(shard["blocks"]))
    )


def _compute_digests(blocks: pa.Array) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, to_object_array(blocks)), pa.binary())


def _deduplicate_pages(
    shard: pa.Table, duplicates: pa.Table
) -> tuple[_TokenStream, np.ndarray]:
    """Return the shard's distinct pages and a mask of those to count in this shard.

    Cross-shard duplicates are not counted, but stay in the stream because they still need cleaning.
    """
    blocks = pc.unique(shard["blocks"])
    is_duplicate = pc.is_in(
        _compute_digests(blocks), duplicates["digest"].combine_chunks()
    )
    return _TokenStream(blocks), ~is_duplicate.to_numpy(zero_copy_only=False)


def _collect_hash_slots(shard: pa.Table) -> pa.Table:
    """Return the hash slots of all shingles, one row per slot range. Skip single-shard hosts."""
    n_shards = shard["n_shards"][0].as_py()
    n_pages = 0
    ranges = []
    slots_by_range = []
    if n_shards > 1:
        stream = _TokenStream(pc.unique(shard["blocks"]))
        slots = np.sort(stream.slots(n_shards))
        ranges, range_starts = np.unique(slots // _SLOTS_PER_RANGE, return_index=True)
        n_pages = stream.n_pages
        slots_by_range = np.split(slots, range_starts)[1:]
    return _build_shard_table(
        shard,
        n_pages=np.full(len(slots_by_range), n_pages, np.int64),
        slot_range=pa.array(ranges, pa.int64()),
        slots=pa.array(map(_pack_slots, slots_by_range), pa.binary()),
    )


def _find_frequent_slots(slot_table: pa.Table, rules: _BoilerplateRules) -> pa.Table:
    """Filter each shard's slots in one range to those whose host-wide count could meet a rule."""
    shard_slots = list(map(_unpack_slots, to_object_array(slot_table["slots"])))
    min_pages = rules.fewest_pages(pc.max(slot_table["n_pages"]).as_py())
    is_frequent = (
        np.bincount(np.concatenate(shard_slots) % _SLOTS_PER_RANGE) >= min_pages
    )
    frequent_slots = [
        _pack_slots(np.unique(slots[is_frequent[slots % _SLOTS_PER_RANGE]]))
        for slots in shard_slots
    ]
    return slot_table.select(_SHARD_KEY).append_column(
        "slots", pa.array(frequent_slots, pa.binary())
    )


def _pack_slots(slots: np.ndarray) -> bytes:
    """Delta-encode and compress sorted slots, byte-shuffling to group mostly zero high bytes."""
    deltas = np.diff(slots, prepend=0).astype("<i8")
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack_slots(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.cumsum(np.frombuffer(byte_planes.T.tobytes(), "<i8"))


def _count_shard_shingles(
    shard: pa.Table, metadata: pa.Table, rules: _BoilerplateRules
) -> pa.Table:
    """Count distinct pages per candidate shingle, and append a row counting all non-empty pages."""
    n_shards = shard["n_shards"][0].as_py()
    stream, is_counted = _deduplicate_pages(shard, metadata)
    starts = stream.starts
    min_pages = rules.fewest_pages(stream.n_pages)
    if n_shards > 1:
        frequent_slots = [
            np.empty(0, np.int64),
            *map(_unpack_slots, to_object_array(metadata["slots"].drop_null())),
        ]
        starts = starts[_is_in(stream.slots(n_shards), np.concatenate(frequent_slots))]
        min_pages = 1
    positions = np.flatnonzero(stream.cover(starts))
    suffixes, ranks = find_repeated_suffixes(
        stream.tokens[positions], SHINGLE_WORDS, min_pages
    )
    is_shingle_start = np.isin(positions, starts, kind="table")[suffixes]
    suffixes = positions[suffixes[is_shingle_start]]
    ranks = ranks[is_shingle_start]
    is_new_shingle = np.diff(ranks, prepend=-1) != 0
    is_new_page = is_new_shingle | (np.diff(stream.page_of[suffixes], prepend=-1) != 0)
    is_new_page &= is_counted[stream.page_of[suffixes]]
    counts = np.add.reduceat(
        is_new_page, np.flatnonzero(is_new_shingle), dtype=np.int64
    )
    return _build_shard_table(
        shard,
        run=pa.array(
            [*stream.runs[suffixes[is_new_shingle]].tolist(), None], pa.int64()
        ),
        n_pages=np.append(
            counts, np.count_nonzero(is_counted * stream.blocks_per_page)
        ),
    )


def _summarize_residual_texts(
    shard: pa.Table, metadata: pa.Table, rules: _BoilerplateRules
) -> pa.Table:
    """For each frequent shingle, count its pages with residual text and collect the text hashes."""
    counts = metadata.select(["run", "n_pages"])
    # The row with a null run holds the host's total page count, so it is always the maximum.
    total_pages = pc.max(counts["n_pages"]).as_py()
    counts = counts.filter(
        pc.greater_equal(counts["n_pages"], rules.fewest_pages(total_pages))
    )
    counts = counts.drop_null().sort_by("run")
    n_with_residual = pa.array([], pa.int64())
    residual_hashes = pa.array([], pa.list_(pa.int64()))
    if len(counts):
        stream, is_counted = _deduplicate_pages(shard, metadata)
        starts = stream.starts_of(counts["run"].to_numpy())
        pages = stream.page_of[starts]
        hashes, has_residual = _hash_residual_texts(
            stream, _residual_text_mask(stream, starts)
        )
        has_residual &= is_counted
        occurrences = {
            "run": stream.runs[starts],
            "page": pa.array(pages, mask=~has_residual[pages]),
            "rest": pa.array(hashes[pages], mask=~has_residual[pages]),
        }
        by_shingle = pa.table(occurrences).group_by("run", use_threads=False)
        summary = by_shingle.aggregate(
            [("page", "count_distinct"), ("rest", "distinct")]
        ).sort_by("run")
        n_with_residual = summary["page_count_distinct"]
        residual_hashes = summary["rest_distinct"]
        # Truncate at the higher of the two thresholds; additional hashes cannot change the result.
        residual_hashes = pc.list_slice(
            residual_hashes, 0, max(rules.unmarked.texts, rules.marked.texts)
        )
    return _build_shard_table(
        shard,
        run=counts["run"],
        n_pages=counts["n_pages"],
        of_pages=np.full(len(counts), total_pages, np.int64),
        n_with_rest=n_with_residual,
        rests=residual_hashes,
    )


def _residual_text_mask(
    stream: _TokenStream, frequent_starts: np.ndarray
) -> np.ndarray:
    """Return a mask of positions in blocks or long passages that overlap no frequent shingle.

    Shorter gaps between frequent shingles are template values such as dates and names, or edits in
    a near-duplicate. If they hold over a fifth of a block's uncovered tokens, its long gaps are
    treated as clusters of edits and excluded too.
    """
    covered = stream.cover(frequent_starts)
    span_ids = np.cumsum(np.diff(2 * stream.block_of + covered, prepend=-1) != 0)
    is_long = ~covered & (np.bincount(span_ids)[span_ids] >= PASSAGE_WORDS)
    n_covered, n_long, n_short = (
        np.bincount(stream.block_of, mask)
        for mask in (covered, is_long, ~covered & ~is_long)
    )
    return (n_covered == 0)[stream.block_of] | (
        is_long & (n_long >= 4 * n_short)[stream.block_of]
    )


def _hash_residual_texts(
    stream: _TokenStream, is_residual: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each page's residual text and flag pages with enough of it not to be near-duplicates."""
    starts = stream.starts[
        is_residual[stream.starts] & is_residual[stream.starts + SHINGLE_WORDS - 1]
    ]
    hashes = np.zeros(len(stream.blocks_per_page), np.int64)
    np.add.at(hashes, stream.page_of[starts], stream.runs[starts])
    n_residual = stream.words_per_page(is_residual)
    n_other = stream.words_per_page(~is_residual)
    return hashes, (n_residual >= PASSAGE_WORDS) & (
        n_other < NEAR_DUPLICATE_RATIO * (n_residual + n_other)
    )


def _build_shard_table(shard: pa.Table, **columns) -> pa.Table:
    """Build a table with the key columns of ``shard`` followed by ``columns``."""
    n_rows = len(next(iter(columns.values())))
    return pa.table(
        {key: pa.repeat(shard[key][0], n_rows) for key in _SHARD_KEY} | columns
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, using a hash lookup to avoid sorting a large ``values``."""
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _remove_boilerplate(
    shard: pa.Table, template: pa.Table, rules: _BoilerplateRules
) -> pa.Table:
    texts, removed_counts = [], []
    if len(shard):
        stream = _TokenStream(shard["blocks"].combine_chunks())
        is_boilerplate, is_confirmed = _mark_boilerplate_words(
            stream, shard["is_marked"].to_numpy(), template, rules
        )
        offsets = stream.words.offsets
        for start, stop in pairwise(sizes_to_offsets(stream.blocks_per_page)):
            blocks, word_slice = stream.blocks[start:stop], slice(
                offsets[start], offsets[stop]
            )
            drop_mask = is_boilerplate[word_slice]
            n_removed = 0
            if drop_mask.sum() >= NEAR_DUPLICATE_RATIO * len(drop_mask):
                drop_mask = is_confirmed[word_slice]
            if drop_mask.any():
                keep_masks = np.split(
                    ~drop_mask, offsets[start + 1 : stop] - offsets[start]
                )
                blocks = list(
                    filter(None, map(_extract_unique_text, blocks, keep_masks))
                )
                n_removed = len(drop_mask) - sum(
                    block.count(" ") + 1 for block in blocks
                )
            texts.append("\n\n".join(blocks))
            removed_counts.append(n_removed)
    return (
        shard.select(["page_id", "url"])
        .append_column("text", pa.array(texts, pa.string()))
        .append_column("template_words", pa.array(removed_counts, pa.int64()))
    )


def _mark_boilerplate_words(
    stream: _TokenStream,
    is_marked: np.ndarray,
    template: pa.Table,
    rules: _BoilerplateRules,
) -> tuple[np.ndarray, np.ndarray]:
    """Return word masks for boilerplate and the subset confirmed by distinct residual texts."""
    is_boilerplate, is_confirmed = np.zeros((2, len(stream.tokens)), bool)
    if len(template):
        template = template.sort_by("run")
        shingles, n_pages, total_pages, n_texts = (
            template[name].to_numpy()
            for name in ("run", "n_pages", "of_pages", "n_texts")
        )
        # Most copies of a republished article have no residual text, even if many add a preface.
        is_republished = 2 * template["n_with_rest"].to_numpy() < n_pages
        protected_starts = _find_near_duplicate_starts(
            stream, shingles, shingles[is_republished]
        )
        for marked in np.unique(is_marked):
            rule = rules.marked if marked else rules.unmarked
            is_common = n_pages >= rule.pages_among(total_pages[0])
            is_candidate = is_common | (n_texts >= rule.texts)
            is_confirmed_shingle = ~is_republished & (n_texts >= rule.texts)
            passage_starts = _find_passage_starts(
                stream, shingles[is_candidate], n_pages[is_candidate], marked
            )
            passage_starts = passage_starts[~_is_in(passage_starts, protected_starts)]
            starts = np.append(stream.starts_of(shingles[is_common]), passage_starts)
            starts = starts[is_marked[stream.page_of[starts]] == marked]
            is_boilerplate |= stream.cover(starts)
            is_confirmed |= stream.cover(
                starts[_is_in(stream.runs[starts], shingles[is_confirmed_shingle])]
            )
    return is_boilerplate[stream.word_places], is_confirmed[stream.word_places]


def _find_near_duplicate_starts(
    stream: _TokenStream, frequent: np.ndarray, republished: np.ndarray
) -> np.ndarray:
    """Return starts of ``republished`` shingles on pages where they exceed the residual text."""
    starts = stream.starts_of(republished)
    n_residual = stream.words_per_page(
        _residual_text_mask(stream, stream.starts_of(frequent))
    )
    is_near_duplicate = stream.words_per_page(stream.cover(starts)) > n_residual
    return starts[is_near_duplicate[stream.page_of[starts]]]


def _find_passage_starts(
    stream: _TokenStream, shingles: np.ndarray, n_pages: np.ndarray, marked: bool
) -> np.ndarray:
    """Return the start positions of ``shingles`` (must be sorted) that form a long passage.

    A passage is long if it has at least ``PASSAGE_WORDS`` words or, in unmarked content, fills half
    its block. Shorter matches may be stock phrases or common headings shared by chance.
    """
    starts = stream.starts_of(shingles)
    span_ids = np.cumsum(np.diff(starts, prepend=-2) != 1)
    # Exclude shingles that overlap a much more frequent one. They span the end of a notice and the
    # start of an article, and recur only because many articles open with the same words.
    counts = np.zeros(len(stream.tokens), np.int64)
    counts[starts] = n_pages[np.searchsorted(shingles, stream.runs[starts])]
    neighbor_counts = sliding_window_view(
        np.pad(counts, SHINGLE_WORDS - 1), 2 * SHINGLE_WORDS - 1
    )[starts]
    is_interior = 2 * counts[starts] > neighbor_counts.max(axis=1)
    starts, span_ids = starts[is_interior], span_ids[is_interior]
    span_start, span_stop = (
        np.searchsorted(span_ids, span_ids, side) for side in ("left", "right")
    )
    n_words = starts[span_stop - 1] - starts[span_start] + SHINGLE_WORDS
    is_long = n_words >= PASSAGE_WORDS
    if not marked:
        block_words = stream.words.counts[stream.block_of[starts]]
        is_long |= (SHINGLE_WORDS <= block_words) & (block_words <= 2 * n_words)
    return starts[is_long]


def _extract_unique_text(block: str, is_unique: np.ndarray) -> str:
    """Return the block's unique words, or "" if they are only template values (dates, names)."""
    if is_unique.mean() <= 0.5:
        span_lengths = (
            np.diff(np.flatnonzero(~is_unique), prepend=-1, append=len(is_unique)) - 1
        )
        if span_lengths.max() < SHINGLE_WORDS:
            return ""
    return " ".join(compress(block.split(" "), is_unique))
