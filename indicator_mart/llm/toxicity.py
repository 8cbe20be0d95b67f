"""Toxicity classification by multiple-instance learning of sentence scores from document labels.

A document is toxic if any of its sentences is. Each sentence gets a logistic score ``p`` from word
and prefix features, and the document score is their noisy-or, ``1 - prod(1 - p)``. Fitting this to
document labels trains the model to locate toxic sentences, and a single toxic sentence is not
diluted by many clean ones. An ambiguous word is a stronger signal in a short text than in a long
one, so brevity, with length capped at ``LONG_TEXT_WORDS``, is also a learned feature.

Once one sentence explains a label, the noisy-or gradient vanishes for the others. To compensate,
features supported by more documents are regularized less, and the middle third of training applies
sentence dropout to toxic documents. The final third uses all sentences to calibrate the scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from indicator_mart.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    code_point_spans,
    hash_strings,
    splitmix64_finalize,
    sizes_to_offsets,
    sizes_to_parent_indices,
    slice_batches,
    split_words,
    make_text_udf,
)
from indicator_mart.storage import with_staging_cleanup, stage

N_FEATURES = 1 << 22
STEM_BYTES = (4, 5, 6, 7, 8)
SENTENCE_ENDS = b".!?\n"
LONG_TEXT_WORDS = 2000

_SCORE_TYPE = "struct<score: double, offending: array<struct<start: int, end: int>>>"
_PADDING_FEATURE = 0
_BREVITY_FEATURE = N_FEATURES


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    ``max_documents`` and ``max_bytes`` limit the sample: whole labelled documents are selected in
    id hash order until either limit is reached. ``penalty`` is the L1 penalty in nats per unit of
    weight, before division by the square root of the feature's evidence. ``clean_logit`` is the
    logit of a sentence with no weighted features. ``dropout`` is the fraction of a toxic
    document's sentences masked per step. ``leak`` is the probability that a document is labelled
    toxic even though none of its unmasked sentences is.
    """

    max_documents: int = 20_000
    max_bytes: int = 24 << 20
    penalty: float = 0.6
    clean_logit: float = -14.0
    dropout: float = 0.5
    leak: float = 0.01
    steps: int = 150
    step_size: float = 0.4


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic sentence model with hashed ``features``, their ``weights`` and a ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def judge(self, text: Column) -> Column:
        """Return a text's toxicity ``score`` and code point spans of ``offending`` sentences."""
        return make_text_udf(self._judge, _SCORE_TYPE)(text)

    def _judge(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, NOT_ALPHANUMERIC)
        weights = np.zeros(N_FEATURES + 1, np.float32)
        weights[self.features] = self.weights
        word_weights = weights[_word_features(words.vocabulary)].sum(
            axis=1, dtype=float
        )
        bounds = _sentence_bounds(words)
        first_word = bounds[:-1]
        last_word = bounds[1:] - 1
        doc_indices = words.owners[first_word]
        logits = self.bias + weights[_BREVITY_FEATURE] * _brevity(words)[doc_indices]
        logits += np.add.reduceat(word_weights[words.codes], first_word)
        scores = 1 - np.exp(
            -np.bincount(doc_indices, np.logaddexp(0, logits), len(texts))
        )
        spans = code_point_spans(words, first_word[logits >= 0], last_word[logits >= 0])
        return pa.StructArray.from_arrays([scores, spans], ["score", "offending"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the ``offending`` sentences for every row.

    Only the text is scored, and text with no words scores 0. Null and duplicate ids are preserved.
    """
    return docs.select("doc_id", model.judge(col("text")).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``, including all rows with no words."""
    return docs.filter(model.judge(col("text"))["score"] < threshold)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on a bounded sample of ``docs``, using the ``toxic`` column of ``labels``.

    Null labels and null ids are ignored, and conflicting labels resolve to toxic. If either class
    is missing, the model has no weights and flags nothing. Training runs in a single task, and
    only the weights, at most ``N_FEATURES``, are collected to the driver.
    """
    weights_table = (
        _sample(docs, labels, training)
        .repartition(1)
        .sortWithinPartitions(*_sample_order())
        .mapInArrow(partial(_fit_sample, training), "feature long, weight double")
        .toArrow()
    )
    features, weights = (column.to_numpy() for column in weights_table.columns)
    return ToxicityModel(features, weights, training.clean_logit)


def _sample_order() -> list[Column]:
    return [xxhash64("doc_id"), col("doc_id")]


@with_staging_cleanup
def _sample(docs: DataFrame, labels: DataFrame, training: TrainingConfig) -> DataFrame:
    """Sample one labelled text per id, up to the document and byte limits in ``training``."""
    sampled_labels = stage(
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*_sample_order())
        .limit(training.max_documents)
    )
    texts = stage(
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    # This unpartitioned window processes only the sizes of the sampled documents.
    preceding_bytes = F.sum("size").over(Window.orderBy(*_sample_order())) - col("size")
    sizes = texts.select("doc_id", octet_length("text").alias("size"))
    within_budget = sizes.withColumn("before", preceding_bytes).filter(
        col("before") < training.max_bytes
    )
    return texts.join(broadcast(within_budget), "doc_id", "left_semi")


def _word_features(vocabulary: pa.Array) -> np.ndarray:
    """Return a row of hashed feature ids per word: the whole word, then each of its prefixes."""
    sizes = pc.binary_length(vocabulary).to_numpy()
    padding = pa.scalar(bytes(8), vocabulary.type)
    padded = pc.binary_slice(
        pc.binary_join_element_wise(vocabulary, padding, padding), 0, 8
    )
    prefixes = np.frombuffer(padded.buffers()[2] or b"", "<u8", len(sizes))
    features = np.empty((len(sizes), 1 + len(STEM_BYTES)), np.int32)
    features[:, 0] = hash_strings(vocabulary) % N_FEATURES
    for column, size in enumerate(STEM_BYTES, 1):
        stem_features = (
            splitmix64_finalize(prefixes << np.uint64(64 - 8 * size)) % N_FEATURES
        )
        features[:, column] = np.where(sizes >= size, stem_features, _PADDING_FEATURE)
    return features


def _brevity(words: TokenizedTexts) -> np.ndarray:
    return np.log(LONG_TEXT_WORDS / words.counts.clip(20, LONG_TEXT_WORDS))


def _sentence_bounds(words: TokenizedTexts) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    is_terminator = np.isin(
        np.frombuffer(words.joined, np.uint8), list(SENTENCE_ENDS), kind="sort"
    )
    return np.union1d(
        np.searchsorted(words.starts, np.flatnonzero(is_terminator)), words.offsets
    )


@dataclass(frozen=True)
class _Bags:
    """Labelled documents as bags of sentences, each a sequence of ``word_features`` rows."""

    toxic: np.ndarray
    brevity: np.ndarray
    n_sentences: np.ndarray
    sentence_sizes: np.ndarray
    codes: np.ndarray
    word_features: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Bags":
        words = split_words(batch["text"], NOT_ALPHANUMERIC)
        bounds = _sentence_bounds(words)
        n_sentences = np.diff(np.searchsorted(bounds, words.offsets))
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        features = _word_features(words.vocabulary)
        return cls(
            toxic, _brevity(words), n_sentences, np.diff(bounds), words.codes, features
        )

    def feature_uses(self, toxic: bool) -> np.ndarray:
        """Return all feature occurrences in documents with the given label."""
        word_mask = np.repeat(
            np.repeat(self.toxic == toxic, self.n_sentences), self.sentence_sizes
        )
        return self.word_features[self.codes[word_mask]].ravel()

    def occurrences(self, feature_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sentence indices and feature ids of occurrences selected by ``feature_mask``."""
        word_indices, columns = np.nonzero(feature_mask[self.word_features][self.codes])
        return (
            sizes_to_parent_indices(self.sentence_sizes)[word_indices],
            self.word_features[self.codes[word_indices], columns],
        )


def _fit_sample(
    training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bag_batches = [_Bags.of(batch) for batch in slice_batches(batches, "text")]
    if bag_batches:
        features, weights = _fit(bag_batches, training)
        yield pa.record_batch({"feature": features.astype(np.int64), "weight": weights})


def _fit(
    bag_batches: list[_Bags], training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Maximize the noisy-or likelihood with Adam, keeping weights sparse and non-negative."""
    toxic = np.concatenate([bags.toxic for bags in bag_batches])
    doc_indices = sizes_to_parent_indices(
        np.concatenate([bags.n_sentences for bags in bag_batches])
    )
    feature_mask = _mark_overrepresented_features(bag_batches)
    occurrences = [bags.occurrences(feature_mask) for bags in bag_batches]
    offsets = sizes_to_offsets([len(bags.sentence_sizes) for bags in bag_batches])
    sentence_indices = np.concatenate(
        [indices + offset for (indices, _), offset in zip(occurrences, offsets)]
    )
    features, columns = np.unique(
        np.concatenate([ids for _, ids in occurrences]), return_inverse=True
    )
    if not len(features):
        return features, np.zeros(0)
    features = np.append(features, _BREVITY_FEATURE)
    brevity = np.concatenate([bags.brevity for bags in bag_batches])[doc_indices]
    in_toxic_doc = toxic[doc_indices]
    evidence = _log_likelihood_ratios(
        columns, doc_indices[sentence_indices], toxic, in_toxic_doc.mean()
    )
    penalties = training.penalty / np.sqrt(np.append(evidence, 1).clip(min=0.5))

    rng = np.random.default_rng(0)
    weights, first_moment, second_moment = np.zeros((3, len(features)))
    for step in range(1, training.steps + 1):
        # Delay brevity and leak so they don't explain the labels before word weights are learned.
        after_warmup = step > training.steps // 3
        logits = training.clean_logit + weights[-1] * brevity
        logits += np.bincount(sentence_indices, weights[columns], len(doc_indices))
        hazards = np.logaddexp(0, logits)
        leak = after_warmup * training.leak
        dropout = (
            training.dropout if after_warmup and 3 * step <= 2 * training.steps else 0
        )
        is_dropped = in_toxic_doc & (rng.random(len(doc_indices)) < dropout)
        logit_grad = _noisy_or_gradient(
            np.where(is_dropped, 0, hazards), doc_indices, toxic, leak
        )
        grad = (
            np.bincount(columns, logit_grad[sentence_indices], len(features))
            + penalties
        )
        if after_warmup:
            # Skip dropout for the brevity gradient so it doesn't compensate for dropped sentences.
            grad[-1] += _noisy_or_gradient(hazards, doc_indices, toxic, leak) @ brevity
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        update = (first_moment / (1 - 0.9**step)) / (
            np.sqrt(second_moment / (1 - 0.99**step)) + 1
        )
        weights = np.maximum(weights - training.step_size * update, 0)
    return features[weights > 0], weights[weights > 0]


def _noisy_or_gradient(
    hazards: np.ndarray, doc_indices: np.ndarray, toxic: np.ndarray, leak: float
) -> np.ndarray:
    """Return the noisy-or loss gradient for each sentence logit, given its ``-log(1 - p)``."""
    doc_hazards = np.bincount(doc_indices, hazards, len(toxic)) + leak
    doc_grad = np.where(toxic, -1 / np.expm1(doc_hazards.clip(1e-12, 50)), 1)
    return doc_grad[doc_indices] * -np.expm1(-hazards)


def _log_likelihood_ratios(
    features: np.ndarray, doc_indices: np.ndarray, toxic: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each feature's log-likelihood ratio for a toxic document rate above ``base_rate``.

    ``features`` and ``doc_indices`` have one entry per occurrence. Each document is counted once
    per feature.
    """
    features, doc_indices = np.divmod(
        np.unique(features * len(toxic) + doc_indices), len(toxic)
    )
    n_documents = np.bincount(features)
    rate = (np.bincount(features, toxic[doc_indices]) / n_documents).clip(
        base_rate, 1 - 1e-9
    )
    kl_div = rate * np.log(rate / base_rate) + (1 - rate) * np.log(
        (1 - rate) / (1 - base_rate)
    )
    return n_documents * kl_div


def _mark_overrepresented_features(bag_batches: list[_Bags]) -> np.ndarray:
    """Return a mask of features that recur in toxic documents at over twice their clean rate."""
    clean_counts, toxic_counts = counts = np.zeros((2, N_FEATURES), np.float32)
    for bags in bag_batches:
        for label in (0, 1):
            np.add.at(counts[label], bags.feature_uses(bool(label)), np.float32(1))
    feature_mask = (toxic_counts >= 2) & (
        toxic_counts * clean_counts.sum() > 2 * clean_counts * toxic_counts.sum()
    )
    feature_mask[_PADDING_FEATURE] = False
    return feature_mask
