"""Tests for streaming jobs with restarts, late duplicates and replayed micro-batches."""

import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from indicator_mart.mart.audit import read_audit_history
from indicator_mart.operators.star_joins import denormalize_facts
from indicator_mart.schema import READINGS, SHEET_FILES, SHEET_ROWS, Table
from indicator_mart.settings import RESOLUTION_RATE as RATE
from indicator_mart.streaming import readings, sheets
from indicator_mart.streaming.job import StreamJob, read_landing_stream
from tests.builders import (
    CATALOG,
    KEY_HEADERS,
    make_df,
    make_timestamp,
    make_reading,
    spreadsheet,
)
from tests.comparing import collect_sorted_rows


def crash_before_checkpoint_commit(job: StreamJob) -> None:
    def handle_then_fail(batch_df, batch_id):
        job.handle(batch_df, batch_id)
        raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, handle=handle_then_fail).catch_up()


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a factory for functions that land rows, run a new job instance and return its result."""

    def make_ingest(table: Table, make_job, *job_args):
        def ingest(rows: list[tuple], crash: bool = False):
            landing_dir = str(tmp_path / "landing")
            make_df(spark, table, rows).write.mode("append").parquet(landing_dir)
            job = make_job(
                read_landing_stream(spark, table, landing_dir),
                str(tmp_path / "job"),
                *job_args,
            )
            if crash:
                crash_before_checkpoint_commit(job)
            job.catch_up()
            return job.result()

        return ingest

    return make_ingest


def test_deduplication_emits_only_first_reading_per_key(feed):
    ingest = feed(READINGS, readings.create_deduplication_job, CATALOG)
    first_batch = [
        make_reading(3, "2015-01", "A", "I", "3", minutes=-9),
        make_reading(2, "2015-01", "A", "I", "2"),
        make_reading(1, "2015-01", "B", "I", "-"),
    ]
    assert collect_sorted_rows(
        ingest(first_batch, crash=True), "reading_id", "valor"
    ) == [(2, 2)]
    second_batch = [
        make_reading(4, "2015-01", "A", "I", "4"),
        make_reading(5, "2015-01", "B", "I", "5", minutes=-9e5),
    ]
    assert collect_sorted_rows(
        ingest(first_batch + second_batch), "reading_id", "valor"
    ) == [(2, 2), (5, 5)]


def test_job_sets_state_partitions_without_changing_session_conf(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    make_df(spark, READINGS, [make_reading(1, "2015-01", "A", "I", "1")]).write.parquet(
        landing_dir
    )
    job = readings.create_ingestion_monitor_job(
        read_landing_stream(spark, READINGS, landing_dir), str(tmp_path)
    )
    conf_before = spark.conf.getAll
    replace(job, state_partitions=2).catch_up()
    assert spark.conf.getAll == conf_before
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 2


def test_correction_replaces_value_in_live_report(spark, feed, tmp_path):
    ingest = feed(READINGS, readings.create_live_report_job, CATALOG)
    columns = ("Mes", "Taxa de variação media")
    first_batch = [
        make_reading(1, "2015-01", "A", RATE, "50"),
        make_reading(2, "2015-02", "A", RATE, "60"),
    ]
    assert collect_sorted_rows(ingest(first_batch), *columns) == [("2015-02", 20)]
    stale_reading = make_reading(9, "2015-02", "A", RATE, "10", minutes=-1)
    corrected_df = ingest(
        [make_reading(3, "2015-02", "A", RATE, "75"), stale_reading, *first_batch],
        crash=True,
    )
    assert collect_sorted_rows(corrected_df, *columns) == [("2015-02", 50)]
    assert ingest([make_reading(4, "2015-01", "A", RATE, "0")]).isEmpty()
    assert (
        spark.read.parquet(str(tmp_path / "job" / "values" / "portion=2")).count() == 1
    )


def test_monitor_counts_each_reading_once_by_event_date(feed):
    ingest = feed(READINGS, readings.create_ingestion_monitor_job)
    ingest([make_reading(1, "2015-01", "A", "I", "1", minutes=9e5)], crash=True)
    late_batch = [
        make_reading(1, "2015-01", "A", "I", "1", minutes=9e5),
        make_reading(2, "", "A", "I", "-"),
    ]
    counts = collect_sorted_rows(
        ingest(late_batch), "n_readings", "n_missing_keys", "n_bad_values"
    )
    assert counts == [(1, 0, 0), (1, 1, 1)]


def test_each_conflicting_reading_emits_one_alert(feed, star_of):
    star = star_of(
        [("2015-01", "A", "SMP", "I", 5), ("2015-01", "B", "SMP", "I", None)]
    )
    ingest = feed(READINGS, readings.create_correction_alerts_job, star)
    first_batch = [
        make_reading(1, "2015-01", "A", "I", "7"),
        make_reading(2, "2015-01", "A", "I", "5.00001"),
    ]
    ingest(first_batch)
    alerts_df = ingest(
        [*first_batch, make_reading(3, "2015-01", "B", "I", "1")], crash=True
    )
    assert collect_sorted_rows(alerts_df, "reading_id", "difference") == [
        (1, 2),
        (3, None),
    ]


def test_rows_are_buffered_until_header_arrives_and_emitted_once(spark, feed, tmp_path):
    files_df = make_df(
        spark,
        SHEET_FILES,
        [(n, f"d{n}", "SMP2015.ods", make_timestamp()) for n in (1, 2)],
    )
    ingest = feed(SHEET_ROWS, sheets.create_unpivot_job, files_df, CATALOG)
    header_row = (1, 9, [*KEY_HEADERS, "2015-01"])
    early_row = (1, 10, ["A (*)", "I", "1"])
    assert ingest([early_row, (2, 10, ["no header ever", "I", "1"])]).isEmpty()
    assert collect_sorted_rows(
        ingest([header_row], crash=True), "nome_grupo_economico"
    ) == [("A",)]
    result_df = ingest([early_row, header_row, (1, 11, ["B", "I", "2"])])
    assert collect_sorted_rows(result_df, "nome_grupo_economico") == [("A",), ("B",)]
    assert spark.read.parquet(str(tmp_path / "job" / "waiting")).count() == 2


def test_watched_folder_is_loaded_incrementally(spark, mart, tmp_path):
    def write_workbook(name: str, *values: int) -> None:
        months = [f"2015-0{n + 1}" for n in range(len(values))]
        content = spreadsheet([*KEY_HEADERS, *months], ["A", "I", *values])
        (tmp_path / "drop" / name).write_bytes(content)

    def make_job() -> StreamJob:
        file_stream = sheets.watch_drop_folders(spark, str(tmp_path / "drop"))
        return sheets.create_workbook_load_job(
            file_stream, str(tmp_path / "job"), mart, CATALOG
        )

    (tmp_path / "drop" / "old").mkdir(parents=True)
    make_job().catch_up()
    write_workbook("SMP2015.ods", 1)
    write_workbook("old/SCM2015.ods", 7)
    crash_before_checkpoint_commit(make_job())
    write_workbook("smp2015.ods", 9, 2)
    os.utime(tmp_path / "drop" / "smp2015.ods", (0, 86_400))
    make_job().catch_up()
    fact_rows = collect_sorted_rows(
        denormalize_facts(mart.facts, mart), "ano_mes", "valor"
    )
    assert fact_rows == [("2015-01", 1), ("2015-02", 2)]
    audit_rows = collect_sorted_rows(
        read_audit_history(mart, "files"), "file_name", "n_inserted"
    )
    assert audit_rows == [("SMP2015.ods", 1), ("smp2015.ods", 1)]
