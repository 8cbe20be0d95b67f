import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indicator_mart.llm import jobs, jobs_sql
from indicator_mart.llm.decontamination import decontaminate, find_contamination
from indicator_mart.llm.suffix_automaton import SuffixAutomaton
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    assert_same_columns,
    make_documents_df,
    generate_text,
    table,
)

BENCHMARK_ITEMS = [
    *[(2, "a b c d e f"), (2, "a b c d e f"), (10, "x, C-D e; f y")],
    *[(3, "café noir"), (4, "solo"), (None, "no id here"), (5, None), (6, " ?! ")],
]
EDGE_CASE_ROWS = [
    (1, "😀 A.b c d e f!z"),
    *[(2, "q a b c"), (3, "d e q")],
    *[(4, "Café noir, CAFÉ noir"), (4, "Café noir, CAFÉ noir")],
    *[(5, None), (6, ""), (None, "no id here")],
    (7, generate_text("long", 300_000) + " solo"),
]


@pytest.fixture
def benchmark_items(spark):
    return table(spark, "item_id long, text string", BENCHMARK_ITEMS)


sequences = st.lists(st.integers(0, 2), max_size=9)


@settings(deadline=None, max_examples=500)
@given(st.lists(sequences, max_size=5), sequences, st.integers(1, 4))
def test_automaton_matches_brute_force_search(items, words, width):
    expected = {
        (end, size, item_index)
        for item_index, item in enumerate(items)
        if (size := min(width, len(item)))
        for end in range(size, len(words) + 1)
        if any(item[i : i + size] == words[end - size : end] for i in range(len(item)))
    }
    matches = SuffixAutomaton(items, width).windows_in(words)
    assert {
        (end, size, item_index)
        for end, size, _, item_indices in matches
        for item_index in item_indices
    } == expected


def test_contamination_report_matches_sql_on_sample_data(spark, sample_dir):
    result = jobs.build_contamination_report(spark, sample_dir)
    assert_matches_sql(
        result.drop("longest_match"), jobs_sql.BENCHMARK_HITS, sample_dir
    )
    assert result.filter("longest_match > 10").count() > 0


@pytest.mark.parametrize("automaton_bytes", [20, 1000])
def test_handles_edge_cases_with_single_or_multiple_automata(
    spark, benchmark_items, automaton_bytes
):
    result = find_contamination(
        make_documents_df(spark, EDGE_CASE_ROWS), benchmark_items, 4, automaton_bytes
    )
    assert collect_sorted_rows(result.drop("spans")) == [
        (None, 3, 3, 3, []),
        (1, 8, 6, 6, ["10", "2"]),
        *[(2, 4, 0, 0, []), (3, 3, 0, 0, [])],
        *[(4, 4, 2, 2, ["3"]), (4, 4, 2, 2, ["3"])],
        *[(5, 0, 0, 0, []), (6, 0, 0, 0, [])],
        (7, 300_001, 1, 1, ["4"]),
    ]
    assert result.filter("doc_id = 1").first().spans == [(2, 13)]


def test_removes_matched_spans_and_drops_documents_above_max_coverage(
    spark, benchmark_items
):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    cleaned = decontaminate(docs, benchmark_items, 4, max_coverage=0.8)
    assert collect_sorted_rows(cleaned, "doc_id", "text") == [
        *[
            (1, "😀 !z"),
            (2, "q a b c"),
            (3, "d e q"),
            (4, ", CAFÉ noir"),
            (4, ", CAFÉ noir"),
        ],
        *[(5, None), (6, ""), (7, generate_text("long", 300_000) + " ")],
    ]
    assert_same_columns(cleaned, docs)
    uncontaminated = decontaminate(docs, benchmark_items, 4, max_coverage=0)
    assert collect_sorted_rows(uncontaminated, "doc_id") == [(2,), (3,), (5,), (6,)]


def test_empty_benchmark_leaves_documents_unchanged(spark, benchmark_items):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    assert collect_sorted_rows(
        decontaminate(docs, benchmark_items.limit(0))
    ) == collect_sorted_rows(docs)
