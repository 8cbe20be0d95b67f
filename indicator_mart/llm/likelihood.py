"""Score documents by their likelihood under a subword unigram model.

Text is split on ASCII whitespace, lowercased (A-Z only) and terminated with an end-of-sequence
(EOS) token. Its probability is marginalized over all segmentations into vocabulary pieces. Pieces
never cross word boundaries, so the marginal factorizes over words and the forward algorithm runs
once per distinct word in the corpus. The set of pieces is fixed; their scores are adapted to the
training documents by expectation-maximization (EM).

The word table grows with the corpus and stays distributed. A size-limited set of the most frequent
words is sent to every task for map-side lookup, so only rare words need a shuffle join.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
)

from indicator_mart.llm.lattice import Lattice, Vocabulary
from indicator_mart.llm.words import slice_batches, split_words, make_text_udf
from indicator_mart.storage import with_staging_cleanup, stage

# Additive smoothing constant for the baseline word model.
SMOOTHING = 0.1

# Weight of the vocabulary's existing scores as a prior, in total pseudocounts.
PRIOR_COUNT = 1000.0

# Per-task memory budget for frequent words. Each word costs its length plus _ROW_BYTES of overhead.
FREQUENT_BYTES = 8 << 20
_ROW_BYTES = 28
_MAX_FREQUENT_WORD_LENGTH = 1024

_WORDS_PER_FLUSH = 1 << 19
_TERMS = ("n_known", "base_score", "score")


@with_staging_cleanup
def score_likelihood(
    docs: DataFrame,
    vocabulary: Vocabulary,
    is_training: Column,
    adaptation_steps: int = 1,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row of ``docs``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and
    two log10 probabilities: ``score`` from the lattice and a baseline ``base_score`` from smoothed
    word counts. Null or empty text is scored as a single EOS token. Null and duplicate ids are
    preserved, and a null ``is_training`` is treated as false. If there are no training rows or
    ``adaptation_steps`` is 0, the vocabulary's original scores are used.
    """
    rows = docs.select(
        "doc_id", "text", coalesce(is_training, lit(False)).alias("trains")
    )
    word_counts = stage(
        rows.select("text", "trains")
        .mapInArrow(_count_words, "word binary, n_all long, n_training long")
        .groupBy("word")
        .agg(F.sum("n_all").alias("n_all"), F.sum("n_training").alias("n_training"))
    )
    training_words = word_counts.filter(col("n_training") > 0)
    for _ in range(adaptation_steps):
        vocabulary = _run_em_step(vocabulary, training_words)

    n_eos = rows.filter("trains").count()
    n_distinct, n_words = training_words.agg(
        F.count("*"), coalesce(F.sum("n_training"), lit(0))
    ).first()
    n_tokens = n_words + n_eos
    n_types = n_distinct + (n_eos > 0)
    eos_prob = (n_eos + 1) / (n_tokens + 2)

    def build_score_columns(count: Column, score: Column) -> dict[str, Column]:
        base_score = log10((count + SMOOTHING) / (n_tokens + SMOOTHING * (n_types + 1)))
        return dict(zip(_TERMS, [(count > 0).cast("double"), base_score, score]))

    log_marginal = make_text_udf(partial(_log10_marginals, vocabulary), "double")(
        "word"
    )
    lexicon = stage(
        word_counts.withColumns(
            build_score_columns(
                col("n_training"), log_marginal + math.log10(1 - eos_prob)
            )
        )
    )
    eos_scores = build_score_columns(lit(n_eos), lit(math.log10(eos_prob)))
    return _sum_word_scores(rows, lexicon).select(
        "doc_id",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_known") + eos_scores["n_known"]).cast("long").alias("n_known"),
        lit(n_tokens).cast("long").alias("train_tokens"),
        *(
            (col(name) + eos_scores[name]).alias(name)
            for name in ("base_score", "score")
        ),
    )


def _run_em_step(vocabulary: Vocabulary, words: DataFrame) -> Vocabulary:
    """Run one EM iteration, collecting only one count per piece to the driver."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary.log_probs))
        for batch in slice_batches(batches, "word"):
            lattice = Lattice(vocabulary, batch["word"])
            totals += lattice.expected_counts(batch["n_training"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = words.select("word", "n_training").mapInArrow(
        compute_expected_counts, "piece long, count double"
    )
    pieces, counts = partial_counts.groupBy("piece").sum("count").toArrow().columns
    totals = np.bincount(
        pieces.to_numpy(), counts.to_numpy(), len(vocabulary.log_probs)
    )
    return vocabulary.reweighted(totals, PRIOR_COUNT)


def _sum_word_scores(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the lexicon's score columns summed over each row's words."""
    score_fields = ", ".join(f"{name}: double" for name in _TERMS)
    lookup_udf = make_text_udf(
        partial(_sum_frequent_word_scores, _collect_frequent_words(lexicon)),
        f"struct<n_words: long, rare: array<binary>, {score_fields}>",
    )
    frequent_scores = stage(
        rows.select("doc_id", lookup_udf("text").alias("sums")).select(
            monotonically_increasing_id().alias("row"), "doc_id", "sums.*"
        )
    )
    rare_scores = (
        frequent_scores.select("row", explode("rare").alias("word"))
        .join(lexicon, "word")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _TERMS))
    )
    return frequent_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_words",
        *(
            (col(name) + coalesce(f"rare_{name}", lit(0))).alias(name)
            for name in _TERMS
        ),
    )


def _collect_frequent_words(lexicon: DataFrame) -> pa.Table:
    """Collect the most frequent words that fit in ``FREQUENT_BYTES``, using a count histogram.

    Very long words are excluded so that thousands of words fit, leaving no other word frequent
    enough to skew the shuffle.
    """
    lexicon = lexicon.filter(length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    bucket = floor(4 * log2("n_all"))
    bucket_sizes = (
        lexicon.groupBy(bucket).agg(F.sum(length("word") + _ROW_BYTES)).collect()
    )
    min_bucket = math.inf
    remaining_bytes = FREQUENT_BYTES
    for bucket_id, size in sorted(bucket_sizes, reverse=True):
        remaining_bytes -= size
        if remaining_bytes >= 0:
            min_bucket = bucket_id
    return (
        lexicon.filter(bucket >= min_bucket)
        .select("word", *_TERMS)
        .toArrow()
        .combine_chunks()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by("word", use_threads=False)
        totals = groups.aggregate([("n_all", "sum"), ("n_training", "sum")])
        return totals.rename_columns(tables[0].column_names).to_batches()

    pending = []
    for batch in slice_batches(batches, "text"):
        words = split_words(batch["text"])
        training_mask = np.repeat(
            batch["trains"].to_numpy(zero_copy_only=False), words.counts
        )
        counts = {
            "word": words.vocabulary.cast(pa.binary()),
            "n_all": np.bincount(words.codes),
            "n_training": np.bincount(
                words.codes[training_mask], minlength=len(words.vocabulary)
            ),
        }
        pending.append(pa.table(counts))
        if sum(map(len, pending)) >= _WORDS_PER_FLUSH:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)


def _log10_marginals(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    return pa.array(Lattice(vocabulary, words).log_marginals() / math.log(10))


def _sum_frequent_word_scores(frequent: pa.Table, texts: pa.Array) -> pa.Array:
    """Sum the scores of each text's ``frequent`` words and list its remaining rare words."""
    words = split_words(texts)
    vocabulary = words.vocabulary.cast(pa.binary())
    text_indices = words.owners
    lookup_indices = (
        pc.index_in(vocabulary, frequent["word"]).fill_null(-1).to_numpy()[words.codes]
    )
    rare_positions = np.flatnonzero(lookup_indices < 0)
    rare_lists = pa.ListArray.from_arrays(
        np.searchsorted(rare_positions, words.offsets).astype(np.int32),
        vocabulary.take(words.codes[rare_positions]),
    )
    sums = (
        np.bincount(
            text_indices, np.append(frequent[name], 0.0)[lookup_indices], len(texts)
        ).astype(float)
        for name in _TERMS
    )
    columns = [words.counts, rare_lists, *sums]
    return pa.StructArray.from_arrays(columns, ["n_words", "rare", *_TERMS])
