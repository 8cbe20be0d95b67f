"""Mix sources to target weights by hash-based sampling, using only built-in Spark functions.

A source's target consists of a number of full passes plus a remainder. Each document has a
deterministic hash, and documents below a hash threshold fill the remainder. The threshold comes
from a histogram of word counts by source and hash prefix; only the boundary bucket is refined,
using the next hash bits, until it holds a single document. Documents are never sorted, and a large
source costs no more than its histogram.

Multiple budgets share the histogram passes, and their samples are nested: a larger budget includes
every document at least as often as a smaller one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from indicator_mart.operators.keys import union_all
from indicator_mart.operators.skew import join_lookup, with_range_buckets
from indicator_mart.storage import stage

HASH_BITS = 60
BUCKET_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """``budgets`` are output sizes as multiples of the corpus size. ``seed`` controls sampling."""

    budgets: Sequence[float] = (1.0,)
    max_passes: int = 3
    seed: int = 0


def allocate_samples(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the copy count per budget for each row of ``docs``, given a ``weight`` per ``source``.

    Returns ``budget``, ``doc_id``, ``size`` in words, ``source_size``, the source's ``target`` and
    ``copies``. Targets are proportional to the weights but capped at ``max_passes`` times the
    source size, with the excess redistributed to other sources. The sampled word count is within
    half a document of each target.

    Null is treated as a regular source. Sources without a positive weight and rows without words
    are never sampled. Rows with the same id and text are included or excluded together.
    """
    doc_sizes = _compute_doc_sizes(docs, config)
    plan = _build_sampling_plan(doc_sizes, weights, config)
    return (
        join_lookup(doc_sizes, plan, ["source_key"])
        .select("doc_id", "size", "source_size", "hash", inline("quotas"))
        .withColumn("copies", when(col("size") > 0, _copy_count()).otherwise(0))
        .select("budget", "doc_id", "size", "source_size", "target", "copies")
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate rows of ``docs`` according to ``allocate_samples``, adding ``budget`` and ``copy``.

    ``copy`` is 1-based. The two added columns replace existing columns of the same name.
    """
    plan = _build_sampling_plan(_compute_doc_sizes(docs, config), weights, config)
    non_empty_docs = docs.filter(col("text").rlike(r"\S")).drop("budget", "copy")
    keyed_docs = non_empty_docs.select(
        _source_key(), _sampling_hash(config), struct("*").alias("row")
    )
    return (
        join_lookup(
            keyed_docs, plan, ["source_key"], keys_from=docs.select(_source_key())
        )
        .select("row", "hash", inline("quotas"))
        .filter(_copy_count() > 0)
        .select(
            "row.*", "budget", explode(sequence(lit(1), _copy_count())).alias("copy")
        )
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` to sources round-robin, in code point order with null last."""
    sources = docs.select("source").distinct().withColumn("is_null", isnull("source"))
    chunks = with_range_buckets(sources, ["is_null", "source"], "chunk")
    # The unpartitioned window is small: one row per chunk, and a few chunks per shuffle partition.
    preceding_count = F.sum("count").over(Window.orderBy("chunk")) - col("count")
    chunk_offsets = (
        chunks.groupBy("chunk").count().select("chunk", preceding_count.alias("start"))
    )
    index_in_chunk = (
        row_number().over(Window.partitionBy("chunk").orderBy("is_null", "source")) - 1
    )
    weight = lit(list(cycle))[
        ((col("start") + index_in_chunk) % len(cycle)).cast("int")
    ]
    return chunks.join(broadcast(chunk_offsets), "chunk").select(
        "source", weight.alias("weight")
    )


def _source_key() -> Column:
    """Build a null-safe join key from ``source``."""
    return coalesce(concat(lit("="), col("source")), lit("")).alias("source_key")


def _sampling_hash(config: MixConfig) -> Column:
    full_hash = xxhash64(lit(config.seed), "doc_id", "text")
    return shiftrightunsigned(full_hash, 64 - HASH_BITS).alias("hash")


def _copy_count() -> Column:
    return col("passes") + (col("hash") < col("threshold")).cast("int")


def _compute_doc_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(r"\S+")), lit(0)).cast("long")
    return stage(
        docs.select(
            "doc_id", _source_key(), word_count.alias("size"), _sampling_hash(config)
        )
    )


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each source's size and one quota per budget: target, full passes and threshold."""
    source_weights = weights.groupBy(_source_key()).agg(F.max("weight").alias("weight"))
    sources = stage(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source_key", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    targets = union_all(
        _compute_targets(sources, budget, config.max_passes)
        for budget in set(config.budgets)
    )
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    remainder = col("target") - passes * col("source_size")
    thresholds = _compute_hash_thresholds(
        doc_sizes, targets.select("source_key", "budget", remainder.alias("wanted"))
    )
    threshold = coalesce("threshold", lit(0)).alias("threshold")
    quota = struct("budget", "target", passes.alias("passes"), threshold)
    return stage(
        targets.join(thresholds, ["source_key", "budget"], "left")
        .groupBy("source_key", "source_size")
        .agg(collect_list(quota).alias("quotas"))
    )


def _compute_targets(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Allocate by water-filling: raise words per unit weight until the budget or all caps are met."""
    cap = max_passes * col("source_size")
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= words_per_weight * weight)
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            target = least(cap.cast("double"), words_per_weight * weight)
            return sources.withColumns({"budget": lit(float(budget)), "target": target})
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def _compute_hash_thresholds(doc_sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the hash threshold per source and budget that samples closest to ``wanted`` words."""
    pending = remainders.filter(col("wanted") > 0).withColumn(
        "prefix", lit(0).cast("long")
    )
    candidates = doc_sizes.filter(col("size") > 0)
    resolved = []
    bucket_window = Window.partitionBy("source_key", "budget").orderBy("bucket")
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        candidates = candidates.withColumn(
            "prefix", shiftright("hash", shift + BUCKET_BITS)
        )
        if resolved:
            prefixes = pending.select("source_key", "prefix").distinct()
            candidates = stage(
                join_lookup(candidates, prefixes, prefixes.columns, "left_semi")
            )
        histogram = candidates.groupBy(
            "source_key", "prefix", shiftright("hash", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("words"),
            (F.min("hash") == F.max("hash")).alias("is_single"),
        )
        words_before = F.sum("words").over(bucket_window) - col("words")
        boundary_buckets = stage(
            histogram.join(pending, ["source_key", "prefix"])
            .withColumn("wanted", col("wanted") - words_before)
            .filter((col("wanted") > 0) & (col("wanted") <= col("words")))
        )
        include_bucket = (2 * col("wanted") >= col("words")).cast("long")
        threshold = shiftleft(col("bucket") + include_bucket, shift).alias("threshold")
        resolved.append(
            boundary_buckets.filter("is_single").select(
                "source_key", "budget", threshold
            )
        )
        pending = boundary_buckets.filter(~col("is_single")).select(
            "source_key", "budget", "wanted", col("bucket").alias("prefix")
        )
        if pending.isEmpty():
            break
    return union_all(resolved)
