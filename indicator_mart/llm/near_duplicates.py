"""Near-duplicate detection: SuperMinHash signatures, LSH banding, exact verification and union-find.

Documents with identical shingle sets are first deduplicated to one representative. Representatives
that match on a signature band share a bucket. Buckets are never expanded into pairs: their
documents are partitioned into tiles of bounded size, and a task compares the full sets within a
tile and emits at most one edge per document.

1. Each candidate is assigned a primary tile, keyed by the lowest document id in any of its buckets.
   This takes one assignment per document and resolves typical duplicate clusters of any size.
2. If a bucket still spans multiple tiles and components, documents outside its largest component
   are compared with all its members, block by block. Nothing is capped, so the components match
   those of an all-pairs comparison within every bucket.
3. Before step 2, oversized buckets of unrelated documents that share a passage are split with a
   prefix filter, which preserves every edge.

Work grows quadratically only when very many documents have pairwise similarities just below the
threshold. Task memory stays bounded even then.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from indicator_mart.llm.superminhash import (
    SLOTS,
    band_keys,
    shingle_sets,
    compute_signatures,
)
from indicator_mart.llm.union_find import find_connected_components
from indicator_mart.llm.words import (
    sizes_to_offsets,
    slice_batches,
    iter_text_slices,
    make_text_udf,
)
from indicator_mart.operators.skew import join_lookup, repartition_across_cores
from indicator_mart.storage import with_staging_cleanup, stage

# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
FALSE_NEGATIVE_RATE = 1e-4

# Target number of shingles per block. Each document counts as at least MIN_WEIGHT shingles.
BLOCK_WEIGHT = 1 << 19
MIN_WEIGHT = 512

# Split a bucket when it has more than this many blocks outside its largest component.
CROWDED_BLOCKS = 4

_BRIDGE_SAMPLE_MODULUS = 8
_SIGNATURE_TYPE = "struct<n_shingles: long, set_digest: binary, buckets: array<long>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their word shingles is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band) for the longest bands that meet ``FALSE_NEGATIVE_RATE``."""
        for rows_per_band in range(SLOTS, 0, -1):
            for n_bands in range(1, SLOTS // rows_per_band + 1):
                if (
                    1 - (self.percent / 100) ** rows_per_band
                ) ** n_bands <= FALSE_NEGATIVE_RATE:
                    return n_bands, rows_per_band
        raise ValueError(
            f"{SLOTS} slots cannot find a similarity of {self.percent} percent"
        )


@with_staging_cleanup
def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Each connected component is identified by its lowest document id, and that document is kept.
    Rows with no words or a null id match nothing and are kept. Rows that share an id are treated as
    one document: they get the same component, and any of their texts can produce a match.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    signature_udf = make_text_udf(
        partial(_compute_signatures, similarity), _SIGNATURE_TYPE
    )
    signatures = stage(
        texts.select("doc_id", signature_udf("text").alias("set")).select(
            "doc_id", "set.*"
        )
    )
    valid_docs = signatures.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    min_doc = F.min(struct("doc_id", "n_shingles", "buckets")).alias("lowest")
    representatives = stage(
        valid_docs.groupBy("set_digest")
        .agg(min_doc, count("*").alias("n_rows"))
        .select("set_digest", "n_rows", "lowest.*")
    )
    duplicate_sets = representatives.filter(col("n_rows") > 1).select(
        "set_digest", col("doc_id").alias("to")
    )
    exact_matches = join_lookup(
        valid_docs.select("doc_id", "set_digest"), duplicate_sets, ["set_digest"]
    )
    edges = _build_similarity_edges(representatives, texts, similarity).union(
        exact_matches.select("doc_id", "to")
    )
    components = find_connected_components(stage(edges)).toDF("doc_id", "component")
    component = coalesce("component", "doc_id")
    return join_lookup(
        signatures.select("doc_id", "n_shingles"), components, ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``mark_near_duplicates`` flags as ``kept``."""
    marked = mark_near_duplicates(docs, similarity)
    duplicate_ids = marked.filter(~col("kept")).select("doc_id").distinct()
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_similarity_edges(
    representatives: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build edges that give the same components as comparing all pairs within each bucket."""
    weight = greatest("n_shingles", lit(MIN_WEIGHT)).alias("weight")
    entries = representatives.select(
        explode("buckets").alias("bucket"), "doc_id", weight
    )
    members = _drop_singleton_buckets(entries)
    primary_tiles = stage(_assign_primary_tiles(members))
    candidates = stage(texts.join(primary_tiles, "doc_id").distinct())

    # Replicate a sample of each piece to its parent piece so that large clusters stay connected.
    is_bridge = (col("piece") > 0) & (
        pmod(F.hash("doc_id"), lit(_BRIDGE_SAMPLE_MODULUS)) == 0
    )
    bridges = candidates.filter(is_bridge).withColumn("piece", shiftright("piece", 1))
    primary_edges = _verify(candidates.union(bridges), ["home", "piece"], similarity)
    components = find_connected_components(stage(primary_edges)).toDF(
        "doc_id", "component"
    )

    unresolved = _find_unresolved_members(
        members.drop("home"), primary_tiles, components
    )
    is_oversized = col("outer_blocks") > CROWDED_BLOCKS
    if not unresolved.filter(is_oversized).isEmpty():
        split_members = _split_oversized_buckets(
            unresolved.filter(is_oversized), candidates, similarity
        )
        unresolved = _find_unresolved_members(
            unresolved.filter(~is_oversized)
            .select(split_members.columns)
            .union(split_members),
            primary_tiles,
            components,
        )
    assignments = unresolved.select("doc_id", "bucket", _block_pairs().alias("blocks"))
    tiles = assignments.join(candidates, "doc_id").withColumn(
        "blocks", explode("blocks")
    )
    return components.union(_verify(tiles, ["bucket", "blocks"], similarity))


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Drop single-entry buckets and add each remaining bucket's lowest id as ``home``."""
    shared_buckets = stage(
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("home"), count("*").alias("n"))
        .filter(col("n") > 1)
        .drop("n")
    )
    return stage(join_lookup(entries, shared_buckets, ["bucket"]))


def _n_blocks(weight: Column) -> Column:
    return ceil(weight / BLOCK_WEIGHT)


def _assign_primary_tiles(members: DataFrame) -> DataFrame:
    """Assign each candidate a ``home`` (the lowest id in its buckets) and a salt, ``piece``."""
    docs = stage(
        members.groupBy("doc_id").agg(
            F.min("home").alias("home"), F.max("weight").alias("weight")
        )
    )
    salt_counts = docs.groupBy("home").agg(_n_blocks(F.sum("weight")).alias("n_pieces"))
    skewed_keys = stage(salt_counts.filter(col("n_pieces") > 1))
    salt = pmod(xxhash64("doc_id"), coalesce("n_pieces", lit(1)))
    return join_lookup(docs, skewed_keys, ["home"], "left").select(
        "doc_id", "home", salt.alias("piece")
    )


def _find_unresolved_members(
    members: DataFrame, primary_tiles: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple primary tiles and multiple components.

    ``is_outer`` flags members outside the bucket's largest component. ``outer_blocks`` and
    ``inner_blocks`` are the block counts needed for members outside and inside that component.
    """
    doc_labels = primary_tiles.join(groups, "doc_id", "left").select(
        "doc_id",
        xxhash64("home", "piece").alias("tile"),
        coalesce("component", "doc_id").alias("component"),
    )
    labelled_members = stage(members.join(doc_labels, "doc_id"))
    component_stats = labelled_members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight"),
        F.min("tile").alias("low"),
        F.max("tile").alias("high"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        _n_blocks(F.max("weight")).alias("inner_blocks"),
        _n_blocks(F.sum("weight") - F.max("weight")).alias("outer_blocks"),
        (F.min("low") < F.max("high")).alias("scattered"),
    )
    unresolved_buckets = stage(
        bucket_stats.filter(col("scattered") & (col("outer_blocks") > 0))
    )
    return stage(
        join_lookup(labelled_members, unresolved_buckets, ["bucket"]).select(
            *members.columns,
            (col("component") != col("main")).alias("is_outer"),
            "outer_blocks",
            "inner_blocks",
        )
    )


def _block_pairs() -> Column:
    """Return a member's block pairs (tiles), skipping inner-inner pairs as already connected."""
    doc_hash = xxhash64("doc_id")
    n_outer = col("outer_blocks")
    n_inner = col("inner_blocks")
    block_id = when(col("is_outer"), pmod(doc_hash, n_outer)).otherwise(
        n_outer + pmod(doc_hash, n_inner)
    )
    n_candidate_blocks = when(col("is_outer"), n_outer + n_inner).otherwise(n_outer)
    return transform(
        array_remove(sequence(lit(0), n_candidate_blocks - 1), block_id),
        lambda other_id: array(least(block_id, other_id), greatest(block_id, other_id)),
    )


def _split_oversized_buckets(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split oversized buckets with a prefix filter, so matching members still share a bucket."""
    texts = texts.select("doc_id", "text")
    samples = members.groupBy("bucket").agg(
        array(F.min("doc_id"), F.max("doc_id")).alias("ids")
    )
    common_texts = stage(
        samples.select("bucket", explode("ids").alias("doc_id"))
        .join(texts, "doc_id")
        .groupBy("bucket")
        .agg(concat_ws(" ", F.min("text"), F.max("text")).alias("common"))
    )
    member_texts = repartition_across_cores(
        members.select("bucket", "doc_id", "weight"), "doc_id"
    ).join(texts, "doc_id")
    entries = join_lookup(
        member_texts, common_texts, ["bucket"], keys_from=members
    ).mapInArrow(
        partial(_prefix_buckets, similarity), "bucket long, doc_id long, weight long"
    )
    return _drop_singleton_buckets(stage(entries.distinct())).drop("home")


def _verify(
    visits: DataFrame, tile: list[str], similarity: SimilarityConfig
) -> DataFrame:
    def build_edges(table: pa.Table) -> pa.Table:
        return _cluster_tile(similarity, table)

    tiles = repartition_across_cores(
        visits.select(*tile, "doc_id", "text"), *tile
    ).groupBy(*tile)
    return tiles.applyInArrow(build_edges, "doc_id long, to long")


def _compute_signatures(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, similarity.shingle_words)
    keys = band_keys(compute_signatures(sets), *similarity.banding())
    return pa.StructArray.from_arrays(
        [
            pa.array(map(len, sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            pa.array(list(keys), pa.list_(pa.int64())),
        ],
        ["n_shingles", "set_digest", "buckets"],
    )


def _iter_shingle_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    for text_slice in iter_text_slices(texts):
        yield from shingle_sets(texts[text_slice], similarity.shingle_words)


def _prefix_buckets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a bucket for each shingle in a member's prefix, ordering ``common`` shingles last.

    The prefixes of two matching sets always overlap. All common shingles map to the original
    bucket, so only members made up almost entirely of common shingles remain in it.
    """
    for batch in slice_batches(batches, "text"):
        sets = (
            _iter_shingle_sets(batch[column], similarity)
            for column in ("text", "common")
        )
        keys = []
        for shingles, common, bucket in zip(
            *sets, batch["bucket"].to_numpy().view(np.uint64)
        ):
            prefix_length = (
                len(shingles) - math.ceil(len(shingles) * similarity.percent / 100) + 1
            )
            rare = np.setdiff1d(shingles, common, assume_unique=True)
            keys.append(np.append(rare, bucket)[:prefix_length].view(np.int64))
        row_indices = np.repeat(np.arange(len(batch)), list(map(len, keys)))
        members = batch.select(["doc_id", "weight"]).take(row_indices)
        yield members.add_column(0, "bucket", pa.array(np.concatenate(keys)))


def _cluster_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Cluster a tile's documents by exact Jaccard similarity and return edges to cluster roots."""
    sets = list(_iter_shingle_sets(tile["text"].combine_chunks(), similarity))
    order = np.argsort(list(map(len, sets)))
    ids = tile["doc_id"].to_numpy()[order]
    sizes = np.array([len(sets[i]) for i in order])
    vocabulary, shingles = np.unique(
        np.concatenate([sets[i] for i in order]), return_inverse=True
    )
    offsets = sizes_to_offsets(sizes)
    roots = np.arange(len(ids))
    candidate_stops = np.searchsorted(
        similarity.percent * sizes, 100 * sizes, side="right"
    )
    in_doc = np.zeros(len(vocabulary), np.int32)
    for doc in range(len(ids) - 1):
        unmerged = (
            doc
            + 1
            + np.flatnonzero(roots[doc + 1 : candidate_stops[doc]] != roots[doc])
        )
        if not len(unmerged):
            continue
        candidates = slice(unmerged[0], unmerged[-1] + 1)
        doc_shingles = shingles[offsets[doc] : offsets[doc + 1]]
        in_doc[doc_shingles] = 1
        hits = in_doc[shingles[offsets[candidates.start] : offsets[candidates.stop]]]
        in_doc[doc_shingles] = 0
        overlap = np.add.reduceat(
            hits, offsets[candidates] - offsets[candidates.start], dtype=np.int64
        )
        is_match = 100 * overlap >= similarity.percent * (
            sizes[doc] + sizes[candidates] - overlap
        )
        roots[np.isin(roots, roots[candidates][is_match])] = roots[doc]
    is_non_root = ids != ids[roots]
    return pa.table({"doc_id": ids[is_non_root], "to": ids[roots][is_non_root]})
