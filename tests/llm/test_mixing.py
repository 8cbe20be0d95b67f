from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from indicator_mart.llm import jobs, mixing
from indicator_mart.llm.mixing import (
    MixConfig,
    allocate_samples,
    assign_cyclic_weights,
    mix_sources,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    reference_tokenize,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_words = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_words * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_source_mix_matches_reference_on_sample_data(spark, sample_dir):
    docs = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "source", "text"))
    mix = jobs.compute_source_mix(spark, sample_dir).toPandas().sort_values("doc_id")
    assert mix["size"].tolist() == [len(reference_tokenize(text)) for *_, text in docs]
    assert (mix.taken <= 3 * mix["size"]).all()
    by_source = mix.assign(source=[source for _, source, _ in docs]).groupby("source")
    sizes = by_source["size"].sum().to_dict()
    targets = compute_reference_targets(
        sizes, {name: n % 3 + 1 for n, name in enumerate(sorted(sizes))}
    )
    for name, source_rows in by_source:
        assert set(source_rows.source_size) == {sizes[name]}
        assert source_rows.target.tolist() == pytest.approx(
            [targets[name]] * len(source_rows)
        )
        assert (
            abs(source_rows.taken.sum() - targets[name])
            <= source_rows["size"].max() / 2
        )


def test_weights_cycle_by_code_point_with_null_last(spark):
    names = ["", "B", "a", "\uffff", "😀", None]
    docs = table(spark, DOCUMENTS_SCHEMA, [(1, name, "x") for name in names * 2])
    weights = dict(assign_cyclic_weights(docs, [1, 2, 3, 4]).collect())
    assert [weights[name] for name in names] == [1, 2, 3, 4, 1, 2]


@pytest.mark.usefixtures("large_cluster")
def test_refined_thresholds_are_exact_and_nested(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    source = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 2).cast("string"))
    docs = spark.range(6000).select(
        col("id").alias("doc_id"), source.alias("source"), lit("word").alias("text")
    )
    weights = table(spark, WEIGHTS_SCHEMA, [("hot", 1.0), ("0", 2.0), ("1", 3.0)])
    allocations = (
        allocate_samples(docs, weights, MixConfig(budgets=(0.1, 1.3)))
        .join(docs, "doc_id")
        .toPandas()
    )
    totals = allocations.groupby(["budget", "source"]).copies.sum()
    assert totals.tolist() == [200, 300, 100, 2600, 3900, 1300]
    by_budget = allocations.pivot(index="doc_id", columns="budget", values="copies")
    assert (by_budget[0.1] <= by_budget[1.3]).all()


def test_handles_edge_case_rows_and_cap_reached_after_redistribution(spark):
    rows = [
        *[(1, None, "a b"), (1, None, "a b"), (2, None, None), (3, "blank", " ")],
        *[
            (None, "mid", "w " * 70_000),
            (5, "big", "w " * 329_990),
            (6, "unweighted", "w " * 6),
        ],
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)).withColumn(
        "copy", lit("old")
    )
    weights = table(
        spark, WEIGHTS_SCHEMA, [(None, 5.0), ("blank", 1.0), ("mid", 2.0), ("big", 1.0)]
    )
    assert collect_sorted_rows(allocate_samples(docs, weights).drop("budget")) == [
        (None, 70_000, 70_000, 210_000, 3),
        *[(1, 2, 4, 12, 3), (1, 2, 4, 12, 3), (2, 0, 4, 12, 0), (3, 0, 0, 0, 0)],
        *[(5, 329_990, 329_990, 189_988, 1), (6, 6, 6, 0, 0)],
    ]
    mixed = mix_sources(docs, weights)
    assert mixed.columns == [*docs.columns[:-1], "budget", "copy"]
    assert Counter(collect_sorted_rows(mixed, "doc_id", "copy", "hash")) == {
        **{(None, copy, "hash"): 1 for copy in (1, 2, 3)},
        **{(1, copy, "hash"): 2 for copy in (1, 2, 3)},
        (5, 1, "hash"): 1,
    }
