from itertools import combinations
from random import Random

import numpy as np
import pytest

from indicator_mart.llm import jobs, jobs_sql, near_duplicates
from indicator_mart.llm.near_duplicates import SimilarityConfig, mark_near_duplicates
from indicator_mart.llm.superminhash import SLOTS, compute_signatures
from indicator_mart.llm.union_find import find_connected_components
from indicator_mart.llm.words import GOLDEN_RATIO, splitmix64_finalize
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import make_documents_df, reference_tokenize, generate_text


def brute_force_groups(texts: list[str], config: SimilarityConfig) -> list[int]:
    shingle_size = config.shingle_words
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(len(words) - shingle_size + 1)
        }
        for words in map(reference_tokenize, texts)
    ]
    groups = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if 100 * len(shingles[left] & shingles[right]) >= config.percent * len(
            shingles[left] | shingles[right]
        ):
            min_id, max_id = sorted([groups[left], groups[right]])
            groups = [min_id if group == max_id else group for group in groups]
    return groups


def apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def compute_reference_signature(elements: np.ndarray) -> list[int]:
    signature = [1 << 64] * SLOTS
    for element in elements:
        permutation = list(range(SLOTS))
        draws = splitmix64_finalize(
            element + np.arange(1, SLOTS + 1, dtype=np.uint64) * GOLDEN_RATIO
        ).tolist()
        for rank, draw in enumerate(draws):
            swap_index = rank + ((draw & 0xFFFFFF) * (SLOTS - rank) >> 24)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 48 | draw >> 24
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    rng = np.random.default_rng(1)
    sets = [rng.integers(0, 1 << 64, size, np.uint64) for size in (1, 0, 7, 300, 2500)]
    for elements, signature in zip(sets, compute_signatures(sets)):
        assert not len(elements) or signature.tolist() == compute_reference_signature(
            elements
        )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(2).integers(0, 1 << 64, (400, 100), np.uint64)
    estimates = (
        compute_signatures(list(unions[:, :80]))
        == compute_signatures(list(unions[:, 20:]))
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.6, abs=0.005)
    assert estimates.var() < 0.7 * 0.6 * 0.4 / SLOTS


def test_chain_across_partitions_forms_one_connected_component(spark):
    edges = spark.range(1, 40).selectExpr("id", "id + 1 AS next").repartition(3)
    assert collect_sorted_rows(find_connected_components(edges)) == [
        (node, 1) for node in range(1, 41)
    ]


def test_near_duplicate_groups_match_sql_on_sample_data(spark, sample_dir):
    result = jobs.find_near_duplicate_groups(spark, sample_dir)
    assert assert_matches_sql(result, jobs_sql.NEAR_DUPLICATE_GROUPS, sample_dir) > 0


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"t{n}" for n in range(22)]
    long_text = generate_text("long", 250_000)
    rows = [
        *[(1, " ".join(words)), (2, " ".join(words[:19])), (3, " ".join(words[4:]))],
        *[
            (4, "One two"),
            (5, " one\tTWO "),
            (5, " one\tTWO "),
            (None, "one two"),
            (6, "two one"),
        ],
        *[(7, None), (8, ""), (9, " \n"), (10, "É"), (11, "é")],
        *[(12, long_text + " more"), (-13, long_text)],
    ]
    assert collect_sorted_rows(
        mark_near_duplicates(make_documents_df(spark, rows), SimilarityConfig(3, 85))
    ) == [
        *[(None, 1, None, True), (-13, 249_998, -13, True)],
        *[(1, 20, 1, True), (2, 17, 1, False), (3, 16, 3, True)],
        *[(4, 1, 4, True), (5, 1, 4, False), (5, 1, 4, False), (6, 1, 6, True)],
        *[
            (7, 0, 7, True),
            (8, 0, 8, True),
            (9, 0, 9, True),
            (10, 1, 10, True),
            (11, 1, 11, True),
        ],
        (12, 249_999, -13, False),
    ]


@pytest.mark.usefixtures("large_cluster")
def test_skewed_buckets_are_split_without_losing_matches(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "BLOCK_WEIGHT", 12 * near_duplicates.MIN_WEIGHT
    )
    monkeypatch.setattr(near_duplicates, "CROWDED_BLOCKS", 2)
    rng = Random(3)
    base_text = generate_text("base", 150)
    shared_prefix = generate_text("passage", 90)
    texts = [apply_random_edits(base_text, rng.randrange(6), rng) for _ in range(90)]
    texts += [
        f"{shared_prefix} {generate_text(n, rng.randrange(6, 40))}" for n in range(120)
    ]
    texts += [apply_random_edits(text, 2, rng) for text in rng.sample(texts, 60)]
    rng.shuffle(texts)
    actual = collect_sorted_rows(
        mark_near_duplicates(make_documents_df(spark, enumerate(texts)))
    )
    expected = brute_force_groups(texts, SimilarityConfig())
    assert [row[2] for row in actual] == expected
    assert 50 < len(set(expected)) < 200


def test_heavily_duplicated_row_is_verified_once(spark, monkeypatch):
    original_verify = near_duplicates._verify
    candidate_counts = []

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    text = generate_text("repeated", 100)
    marked = mark_near_duplicates(
        make_documents_df(spark, [(1, f"{text} more"), *[(2, text)] * 500])
    )
    assert collect_sorted_rows(marked, "doc_id", "component_id") == [
        (1, 1),
        *[(2, 1)] * 500,
    ]
    assert sum(candidate_counts) == 2
