import pytest

import corpus_pipeline
from indicator_mart.llm import jobs
from indicator_mart.storage import stage
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    assert_same_columns,
    generate_text,
    table,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def write_input_tables(spark, data_dir, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        df = table(spark, schema, rows_by_table.get(name, []))
        if name == "documents":
            df = with_conflicting_columns(df)
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_input_tables(spark, tmp_path_factory.mktemp("empty_corpus"))


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    question = generate_text("question", 15)
    texts = {n: generate_text(n, 80) for n in range(100)}
    texts |= {
        n: f"{generate_text(n, 40)}. You grumbler. {generate_text(-n, 40)}"
        for n in range(100, 130)
    }
    texts |= {
        200: texts[1].replace(" ", "\n"),
        201: f"{texts[2]} more",
        202: None,
        203: "",
    }
    texts |= {
        204: f"{generate_text(204, 80)} {question}",
        205: generate_text(205, 200_000),
        None: generate_text(206, 80),
    }
    rows = [(n, text, ["a", "b", None][(n or 0) % 3]) for n, text in texts.items()]
    labels = [(n, int(n >= 100)) for n in range(125)]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        documents=rows + rows[:1],
        labels=labels,
        benchmark=[(1, question)],
    )

    docs, remaining_ids = jobs.read_table(spark, data_dir, "documents"), set(texts)
    expected_removals = [set(range(100, 130)), {200, 203}, {201}, {204}]
    for (name, run_stage), removed_ids in zip(
        corpus_pipeline.STAGES, expected_removals
    ):
        result = stage(run_stage(spark, docs, data_dir))
        remaining_ids -= removed_ids
        assert dict(collect_sorted_rows(result, "doc_id", "text")) == {
            n: texts[n] for n in remaining_ids
        }, name
        assert_same_columns(result, docs)
        docs = result
    assert docs.count() == len(remaining_ids)

    mixed = corpus_pipeline.resample_by_source(spark, docs, data_dir)
    assert mixed.columns == [*docs.columns, "copy"]
    ids_with_three_copies = {
        doc_id for (doc_id,) in collect_sorted_rows(mixed.filter("copy = 3"), "doc_id")
    }
    assert ids_with_three_copies == {n for n in remaining_ids if (n or 0) % 3 != 1}


@pytest.mark.parametrize(
    "job",
    [
        jobs.find_near_duplicate_groups,
        jobs.archive_pages,
        jobs.build_secret_report,
        jobs.build_contamination_report,
        jobs.find_exact_duplicate_groups,
        jobs.build_pii_report,
        jobs.compute_toxicity_scores,
        jobs.compute_source_mix,
        jobs.compute_likelihood_scores,
        jobs.extract_page_texts,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
