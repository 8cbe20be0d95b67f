import math
import os
import struct
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from indicator_mart.llm import jobs, likelihood
from indicator_mart.llm.lattice import Lattice, Vocabulary
from indicator_mart.llm.likelihood import score_likelihood
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_documents_df, reference_tokenize, read_sample_rows

WEIGHTS = {
    b"a": 9,
    b"b": 5,
    b" ": 4,
    b"ab": 7,
    b" a": 6,
    b"aba": 3,
    b" abab": 2,
    b"bb": 0.01,
}
TOY_VOCABULARY = Vocabulary.of(WEIGHTS)
PIECES = list({bytes([byte]): 0 for byte in range(256)} | WEIGHTS)

needs_vocabulary = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR names no folder of vocabularies",
)


def iter_segmentations(text: bytes):
    """Yield every segmentation of ``text`` as a (piece ids, probability) pair."""
    if not text:
        yield [], 1.0
    for piece_id, piece in enumerate(PIECES):
        if text.startswith(piece):
            for suffix_ids, probability in iter_segmentations(text[len(piece) :]):
                yield [piece_id, *suffix_ids], probability * math.exp(
                    TOY_VOCABULARY.log_probs[piece_id]
                )


def compute_marginal_probability(word: str) -> float:
    return sum(
        probability for _, probability in iter_segmentations(f" {word}".encode())
    )


def compute_reference_word_scores(rows: list[tuple], is_training_doc) -> list[tuple]:
    """Return (id, token count, known token count, training token count, smoothed score) per row."""
    tokenized_docs = [
        (doc_id, [*reference_tokenize(text), " end"]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training_doc(doc_id)
        for token in tokens
    )
    total = counts.total()
    denominator = total + 0.1 * (len(counts) + 1)
    return [
        (
            *(doc_id, len(tokens), sum(token in counts for token in tokens), total),
            pytest.approx(
                sum(math.log10((counts[token] + 0.1) / denominator) for token in tokens)
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]


def test_forward_backward_matches_brute_force_enumeration():
    words = ["ababab", "a", "é", "bbb", "abxaba"]
    word_counts = np.array([3, 1, 2, 5, 1])
    lattice = Lattice(TOY_VOCABULARY, pa.array([word.encode() for word in words]))
    assert lattice.log_marginals() == pytest.approx(
        np.log(list(map(compute_marginal_probability, words)))
    )
    expected = np.zeros(len(PIECES))
    for word, n in zip(words, word_counts):
        for piece_ids, probability in iter_segmentations(f" {word}".encode()):
            np.add.at(
                expected,
                piece_ids,
                n * probability / compute_marginal_probability(word),
            )
    assert lattice.expected_counts(word_counts) == pytest.approx(expected)


def test_loads_unigram_model_scores_unchanged(tmp_path):
    def serialize_piece(piece: str, probability: float, piece_type: int = 1) -> bytes:
        """Serialize one piece of a synthetic SentencePiece model in protobuf wire format."""
        text = piece.encode()
        score = struct.pack("<f", math.log(probability))
        fields = b"\x0a%c%s\x15%s\x18%c" % (len(text), text, score, piece_type)
        return b"\x0a%c%s" % (len(fields), fields)

    model_path = tmp_path / "unigram.model"
    pieces = [
        serialize_piece("<unk>", 1, piece_type=2),
        serialize_piece("▁a", 0.7),
        serialize_piece("▁b", 0.3),
        serialize_piece("c", 1e-12),
    ]
    model_path.write_bytes(b"".join(pieces))
    lattice = Lattice(Vocabulary.load(str(model_path)), pa.array([b"a", b"b"]))
    assert np.exp(lattice.log_marginals()) == pytest.approx([0.7, 0.3])


def test_long_word_does_not_underflow():
    [score] = Lattice(TOY_VOCABULARY, pa.array([b"x" * 20_000])).log_marginals()
    assert score == pytest.approx(
        TOY_VOCABULARY.log_probs[ord(" ")] + 20_000 * TOY_VOCABULARY.log_probs[ord("x")]
    )


@pytest.mark.parametrize("frequent_bytes", [0, 70, 10_000])
def test_edge_case_scores_are_independent_of_lookup_strategy(
    spark, monkeypatch, frequent_bytes
):
    monkeypatch.setattr(likelihood, "FREQUENT_BYTES", frequent_bytes)
    rows = [
        (None, "b é"),
        (1, "AB\tab a"),
        (1, "AB\tab a"),
        (2, None),
        (3, ""),
        (7, "É aba ab"),
    ]
    rows.append((8, "ab a " * 250_000))
    scores = collect_sorted_rows(
        score_likelihood(
            make_documents_df(spark, rows), TOY_VOCABULARY, col("doc_id") < 5, 0
        )
    )
    assert [row[:-1] for row in scores] == compute_reference_word_scores(
        rows, lambda doc_id: doc_id in (1, 2, 3)
    )
    end_prob = (4 + 1) / (10 + 2)
    for (_, text), (*_, score) in zip(rows, scores):
        word_counts = Counter(reference_tokenize(text)).items()
        expected = sum(
            n * math.log10(compute_marginal_probability(word) * (1 - end_prob))
            for word, n in word_counts
        )
        assert score == pytest.approx(expected + math.log10(end_prob))


def test_falls_back_to_vocabulary_without_training_rows(spark):
    [row] = score_likelihood(
        make_documents_df(spark, [(1, "ab")]), TOY_VOCABULARY, lit(False)
    ).collect()
    assert row == (
        1,
        2,
        0,
        0,
        0,
        pytest.approx(math.log10(compute_marginal_probability("ab") / 4)),
    )


@needs_vocabulary
def test_adaptation_improves_held_out_likelihood_on_sample_data(spark, sample_dir):
    scores = jobs.compute_likelihood_scores(spark, sample_dir)
    rows = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    expected = compute_reference_word_scores(
        rows, lambda doc_id: crc32(b"%d" % doc_id) % 10
    )
    assert collect_sorted_rows(scores.drop("held_out", "score")) == expected
    docs = jobs.read_table(spark, sample_dir, "documents")
    baseline_scores = score_likelihood(
        docs, Vocabulary.load(), ~jobs.is_held_out(10), 0
    )
    baseline_total, adapted_total = (
        df.filter(jobs.is_held_out(10)).agg(F.sum("score")).first()[0]
        for df in (baseline_scores, scores)
    )
    assert 0.8 * baseline_total < adapted_total < 0
