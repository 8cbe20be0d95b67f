"""Test mart loads with handcrafted inputs. Data quality issues are synthetic."""

import os
from decimal import Decimal
from pathlib import Path

import pytest

from indicator_mart import storage
from indicator_mart.mart import loads, maintenance
from indicator_mart.mart.audit import AuditLog, read_audit_history
from indicator_mart.mart.inserts import CommitPolicy
from indicator_mart.mart.store import Mart
from indicator_mart.operators.sheet_screening import get_failed_files
from indicator_mart.operators.star_joins import denormalize_facts
from indicator_mart.plans import loading, loading_sql
from indicator_mart.schema import (
    FACT_TABLE,
    DIM_GROUP,
    MART_TABLES,
    DIM_MONTH,
    PENDING_FACTS,
    READINGS,
    DIM_SERVICE,
    SHEET_FILES,
    SHEET_ROWS,
    WORKBOOKS,
)
from indicator_mart.settings import RESOLUTION_RATE as RATE
from indicator_mart.sources.folders import get_manifest_folders, restore_folders
from indicator_mart.sources.workbooks import decode_sheets
from tests.builders import (
    CATALOG,
    KEY_HEADERS,
    make_df,
    make_timestamp,
    make_reading,
    spreadsheet,
)
from tests.comparing import (
    assert_matches_sql,
    assert_mart_integrity,
    collect_sorted_rows,
    list_table_files,
)

DIRTY_SHEET = spreadsheet(
    [*KEY_HEADERS, "2015-01", "2015-02", "2014-12"],
    [" ALGAR ", RATE, 80, 88.12345, 1],
    ["CLARO (*)", RATE, None, 60],
    [None],
    ["CLARO (**)", RATE, 50, 99],
    ["NET (*) SUL", RATE, 0, "N/A"],
    ["OI", None, 10, "-"],
    [None, RATE, 7],
    ["TIM", f"{RATE} ", 5],
    [" (*) nota", RATE, 1, 1],
    ["Fonte: exemplo"],
    ["G" * 256, RATE, 3],
)

CLEAN_VALUES = [
    ("2015-01", "ALGAR", "SMP", RATE, 80),
    ("2015-01", "CLARO", "SMP", RATE, 50),
    ("2015-01", "NET SUL", "SMP", RATE, 0),
    ("2015-01", "TIM", "SMP", f"{RATE} ", 5),
    ("2015-02", "ALGAR", "SMP", RATE, Decimal("88.1235")),
    ("2015-02", "CLARO", "SMP", RATE, 60),
]


def drop(folder: Path, files: dict[str, bytes]) -> str:
    """Write files to a new drop folder with increasing modification times."""
    folder.mkdir()
    for mtime, (name, content) in enumerate(files.items()):
        (folder / name).write_bytes(content)
        os.utime(folder / name, (mtime, mtime))
    return str(folder)


def make_single_value_workbook(month: str, group: str | None, value: object) -> bytes:
    return spreadsheet([*KEY_HEADERS, month], [group, RATE, value])


def collect_fact_values(mart: Mart) -> list[tuple]:
    return collect_sorted_rows(denormalize_facts(mart.facts, mart))


def collect_mart_rows(mart: Mart) -> set[tuple]:
    return {
        (table.name, *row)
        for table in MART_TABLES
        for row in collect_sorted_rows(mart.read(table))
    }


def test_dirty_sheet_load_is_idempotent_and_insert_only(mart, tmp_path):
    folder = drop(tmp_path / "drop", {"SMP2015.ods": DIRTY_SHEET})
    report_columns = ("status", "n_values", "n_skipped", "n_submitted", "n_inserted")

    initial_load = loads.load_folders(mart, folder)
    assert collect_fact_values(mart) == CLEAN_VALUES
    assert collect_sorted_rows(initial_load.report, *report_columns) == [
        ("loaded", 11, 4, 7, 6)
    ]
    assert collect_sorted_rows(initial_load.rejects, "source_row", "reason") == [
        (15, "missing_key"),
        (15, "missing_key"),
        (16, "missing_key"),
        (20, "name_too_long"),
    ]

    rows_before = collect_mart_rows(mart)
    files_before = list_table_files(mart)
    rerun = loads.load_folders(mart, folder)
    assert collect_sorted_rows(rerun.report, *report_columns) == [
        ("loaded", 11, 4, 7, 0)
    ]
    assert rerun.inserted.isEmpty() and list_table_files(mart) == files_before

    corrected = spreadsheet(
        [*KEY_HEADERS, "2015-01", "2015-03"], ["ALGAR", RATE, 81, 82]
    )
    correction_folder = drop(
        tmp_path / "later", {"smp2015.ods": corrected, "SCM2015.ods": corrected}
    )
    correction_load = loads.load_folders(mart, f"{correction_folder}/smp2015.ods")
    assert collect_sorted_rows(denormalize_facts(correction_load.inserted, mart)) == [
        ("2015-03", "ALGAR", "SMP", RATE, 82)
    ]
    assert initial_load.inserted.count() == 6
    assert collect_mart_rows(mart) > rows_before
    assert read_audit_history(mart, "files").select("run").distinct().count() == 3
    assert_mart_integrity(mart)


def test_invalid_files_are_rejected_without_blocking_valid_files(spark, mart, tmp_path):
    mart.append(
        DIM_SERVICE, make_df(spark, DIM_SERVICE, [(1, "Telefonia Celular", "SMP")])
    )
    cases = {
        "TV2015.ods": (make_single_value_workbook("2015-01", "A", 1), "bad_name"),
        "SMP2010.ods": (b"", "unreadable"),
        "SMP2011.ods": (spreadsheet(["x"], ["NA"]), "empty"),
        "SMP2012.ods": (
            spreadsheet(["VARIÁVEL", "2012-01"], ["B", 1]),
            "missing_header",
        ),
        "SMP2013.ods": (make_single_value_workbook("2015-01", "C", 1), "no_months"),
        "DUP2015.ods": (
            make_single_value_workbook("2015-01", "D", "-"),
            "service_conflict",
        ),
        "SCM2015.ods": (
            spreadsheet([*KEY_HEADERS, "2015-01"], ["E", RATE, 1], ["F", RATE, "85,3"]),
            "bad_value",
        ),
        "SMP2015.ods": (make_single_value_workbook("2015-01", "G", 1), "loaded"),
    }
    folder = drop(
        tmp_path / "drop", {name: content for name, (content, _) in cases.items()}
    )
    result = loads.load_folders(mart, folder, CATALOG)
    expected_statuses = {name: status for name, (_, status) in cases.items()}
    assert (
        dict(collect_sorted_rows(result.report, "file_name", "status"))
        == expected_statuses
    )
    assert collect_fact_values(mart) == [("2015-01", "G", "SMP", RATE, 1)]
    assert collect_sorted_rows(mart.read(DIM_GROUP), DIM_GROUP.key) == [("G",)]
    assert mart.read(DIM_SERVICE).count() == 1
    assert collect_sorted_rows(result.rejects, "reason", "valor") == [
        ("bad_value", "85,3"),
        ("file_voided", "1"),
        ("missing_header", "1"),
        ("service_conflict", "-"),
    ]
    failed_df = get_failed_files(AuditLog(mart, result.run_id).read("files"))
    assert collect_sorted_rows(
        failed_df, "file_name", "cause", "source_row", "ano_mes", "cell_text"
    ) == [
        ("DUP2015.ods", "service_conflict", None, None, None),
        ("SCM2015.ods", "bad_value", 11, "2015-01", "85,3"),
        ("SMP2010.ods", "no_bytes", None, None, None),
        ("SMP2011.ods", "empty", None, None, None),
        ("SMP2012.ods", "no_group_header", None, None, None),
        ("SMP2013.ods", "no_months", None, None, None),
        ("TV2015.ods", "bad_name", None, None, None),
    ]
    assert all(message for (message,) in collect_sorted_rows(failed_df, "message"))


def test_file_missing_from_manifest_is_reported(spark, mart, tmp_path):
    names = enumerate(["SMP2015.ods", "SCM2015.ods"])
    rows = [
        (
            n,
            "drop",
            name,
            make_timestamp(),
            make_single_value_workbook("2015-01", "A", n),
        )
        for n, name in names
    ]
    manifest = restore_folders(
        make_df(spark, WORKBOOKS, rows), str(tmp_path / "restored")
    )
    partial_manifest = manifest.where("workbook_id = 0")
    result = loads.load_folders(
        mart, get_manifest_folders(manifest), manifest=partial_manifest
    )
    statuses = dict(collect_sorted_rows(result.report, "file_name", "status"))
    assert statuses == {"SMP2015.ods": "loaded", "SCM2015.ods": "not_announced"}
    assert collect_fact_values(mart) == [("2015-01", "A", "SMP", RATE, 0)]


@pytest.mark.parametrize(
    ("failing_at", "n_visible"), [("/load_id=", 0), ("/audit/files/", 6)]
)
def test_fact_commit_is_atomic_on_crash_and_replay_reports_inserts(
    spark, mart, monkeypatch, failing_at, n_visible
):
    original_move = storage.move

    def fail_once(session, source: str, target: str) -> None:
        if failing_at in target:
            monkeypatch.undo()
            raise OSError("power cut")
        original_move(session, source, target)

    workbooks = make_df(
        spark, WORKBOOKS, [(1, "drop", "SMP2015.ods", make_timestamp(), DIRTY_SHEET)]
    )
    sheets = decode_sheets(workbooks, CATALOG)
    log = AuditLog(mart)
    monkeypatch.setattr(storage, "move", fail_once)
    with pytest.raises(OSError, match="power cut"):
        loads.load_sheets(mart, sheets, CATALOG, log=log)
    assert Mart.open(spark, mart.name, mart.location).facts.count() == n_visible
    replayed = loads.load_sheets(mart, sheets, CATALOG, log=log)
    assert collect_sorted_rows(replayed.report, "n_inserted") == [(6,)]
    assert (
        collect_sorted_rows(denormalize_facts(replayed.inserted, mart))
        == collect_fact_values(mart)
        == CLEAN_VALUES
    )


def test_each_quarterly_run_loads_all_files_to_date(spark, mart):
    files = [
        (1, "a", "SMP2015.ods", make_timestamp()),
        (2, "b", "SMP2015.ods", make_timestamp(200_000)),
    ]
    header = [*KEY_HEADERS, "2015-01", "2015-02"]
    rows = [(1, 9, header), (1, 10, ["A", RATE, "1"]), (1, 11, [None, RATE, "7"])]
    rows += [(2, 9, header), (2, 10, ["A", RATE, "9", "2"])]
    runs = loads.load_exports_by_quarter(
        mart,
        make_df(spark, SHEET_FILES, files),
        make_df(spark, SHEET_ROWS, rows),
        CATALOG,
    )
    assert collect_sorted_rows(runs) == [
        ("2024-Q1", 1, 1, 1, 1, 1, 1, 1),
        ("2024-Q3", 2, 3, 1, 2, 2, 1, 1),
    ]
    reports = collect_sorted_rows(
        read_audit_history(mart, "files"), "run", "file_id", "n_inserted"
    )
    assert [row[1:] for row in reports] == [(1, 1), (1, 0), (2, 1)]
    assert collect_sorted_rows(
        read_audit_history(mart, "rejected_values"), "valor"
    ) == [("7",), ("7",)]


def test_undo_load_allows_reloading_keys_and_keeps_shared_members(
    spark, mart, star_of, monkeypatch
):
    def load(*keys: tuple) -> str:
        rows = [
            make_reading(n, month, group, RATE, "1")
            for n, (month, group) in enumerate(keys)
        ]
        return loads.load_reading_batches(
            mart, make_df(spark, READINGS, rows), CATALOG
        ).run_id

    mart.copy_from(star_of([("2015-01", "given", "SMP", RATE, 5)]))
    bad_run_id = load(
        ("2015-01", "given"), ("2015-01", "shared"), ("2015-02", "only wrong")
    )
    load(("2015-01", "shared"), ("2015-03", "shared"))
    maintenance.compact_facts(mart)
    rows_before = collect_mart_rows(mart)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Mart, "replace", lambda *_: 1 / 0)
        maintenance.undo_load(mart, bad_run_id)
    assert_mart_integrity(mart)
    maintenance.undo_load(mart, bad_run_id)
    assert [row[:2] for row in collect_fact_values(mart)] == [
        ("2015-01", "given"),
        ("2015-03", "shared"),
    ]
    assert collect_sorted_rows(mart.read(DIM_GROUP), DIM_GROUP.key) == [
        ("given",),
        ("shared",),
    ]
    assert collect_sorted_rows(mart.read(DIM_MONTH), DIM_MONTH.key) == [
        ("2015-01",),
        ("2015-03",),
    ]
    assert collect_mart_rows(mart) < rows_before

    load(("2015-02", "only wrong"))
    files_before = list_table_files(mart)
    maintenance.undo_load(mart, bad_run_id)
    assert list_table_files(mart) == files_before and mart.facts.count() == 3
    with pytest.raises(ValueError, match="no record"):
        maintenance.undo_load(mart, "unknown")


def test_missing_and_empty_folders_load_nothing(spark, tmp_path):
    folders = [drop(tmp_path / "empty", {}), str(tmp_path / "missing")]
    assert loads.build_report(
        spark, "first_start", str(tmp_path / "mart"), folders
    ).isEmpty()
    assert not list_table_files(Mart.open(spark, "first_start", str(tmp_path / "mart")))


def test_strict_load_aborts_only_folder_with_invalid_file(mart, tmp_path):
    aborted_folder_files = {
        "SMP2014.ods": spreadsheet(KEY_HEADERS[:1], ["no months, so no stop"]),
        "SMP2015.ods": make_single_value_workbook("2015-01", None, 1),
        "SMP2016.ods": make_single_value_workbook("2016-01", "A", "-"),
        "SCM2017.ods": make_single_value_workbook("2017-01", "A", 3),
    }
    other_files = {
        "x.ods": b"",
        "SMP2010.ods": b"",
        "SMP2018.ods": make_single_value_workbook("2018-01", " ", 4),
    }
    folders = [
        drop(tmp_path / "stopping", aborted_folder_files),
        drop(tmp_path / "other", other_files),
    ]
    result = loads.load_folders(mart, folders, strict=True)
    assert collect_fact_values(mart) == [
        ("2015-01", "nan", "SMP", RATE, 1),
        ("2018-01", "", "SMP", RATE, 4),
    ]
    assert collect_sorted_rows(
        result.report.where("status = 'not_reached'"), "file_name"
    ) == [("SCM2017.ods",)]
    stopped_folders = read_audit_history(mart, "stopped_folders")
    assert collect_sorted_rows(stopped_folders, "file_name", "status") == [
        ("SMP2016.ods", "bad_value")
    ]


def test_reading_load_is_idempotent_and_rejected_batch_adds_no_members(
    spark, mart, star_of
):
    mart.copy_from(star_of([("2015-01", "A", "SMP", RATE, None)]))
    rows = [
        make_reading(1, "2015-01", "A", RATE, "1"),
        make_reading(2, "2015-02", "A", RATE, "2", minutes=5),
        make_reading(3, "2015-02", "A", RATE, "0"),
        make_reading(4, "2015-02", None, RATE, "-"),
        make_reading(5, "2015-02", "B", RATE, "5", batch=2),
        make_reading(6, "2015-03", "B", RATE, "-", batch=2),
    ]
    readings = make_df(spark, READINGS, rows * 2)
    result = loads.load_reading_batches(mart, readings, CATALOG)
    assert collect_fact_values(mart) == [
        ("2015-01", "A", "SMP", RATE, None),
        ("2015-02", "A", "SMP", RATE, 0),
    ]
    assert mart.read(DIM_GROUP).count() == 1
    reasons = collect_sorted_rows(result.rejects, "reading_id", "reason")
    assert reasons == [(4, "missing_key"), (5, "batch_voided"), (6, "bad_value")]
    assert collect_sorted_rows(result.report) == [(1, False, 1, 1), (2, True, 2, 0)]

    files_before = list_table_files(mart)
    loads.load_reading_batches(mart, readings, CATALOG)
    loads.load_reading_batches(mart, readings.limit(0), CATALOG)
    assert list_table_files(mart) == files_before


def test_interrupted_single_month_load_keeps_integrity_and_completes_on_restart(
    spark, mart
):
    readings = make_df(
        spark,
        READINGS,
        [make_reading(n, "2015-01", f"G{n}", RATE, "1") for n in (1, 2)],
    )

    def interrupt_load() -> None:
        raise loading.LoadStopped

    with pytest.raises(loading.LoadStopped):
        loads.load_reading_batches(
            mart, readings, CATALOG, CommitPolicy(2, between=interrupt_load)
        )
    assert (mart.facts.count(), mart.read(DIM_GROUP).count()) == (1, 2)
    assert_mart_integrity(mart)

    committed_rows = collect_mart_rows(mart)
    restarted = Mart.open(spark, f"{mart.name}_again", mart.location)
    assert (
        loads.load_reading_batches(restarted, readings, CATALOG).inserted.count() == 1
    )
    assert collect_mart_rows(restarted) > committed_rows
    assert_mart_integrity(restarted)


def test_submission_is_inserted_atomically(spark, mart, star_of):
    mart.copy_from(
        star_of([("2015-01", "A", "SMP", RATE, 1), ("2015-02", "B", "SMP", RATE, 2)])
    )
    existing_key = (5, 5, 2, 2)
    new_key = (2, 5, 2, 2)
    other_new_key = (5, 2, 2, 2)
    entries = [
        (1, *new_key, "7"),
        (1, *existing_key, "-"),
        (1, 99, 5, 2, 2, "7"),
        (2, *new_key, None),
        (2, *new_key, "8"),
        (2, *existing_key, "8"),
        (3, *other_new_key, "9"),
        (3, None, 5, 2, 2, "9"),
    ]
    pending_df = make_df(
        spark, PENDING_FACTS, [(n, *entry) for n, entry in enumerate(entries)]
    )
    result = loads.load_submissions(mart, pending_df)
    assert collect_sorted_rows(result.inserted.drop(FACT_TABLE.id)) == [
        (*new_key, None)
    ]
    assert collect_sorted_rows(result.report) == [
        (1, 3, ["bad_value", "unknown_id"], 0),
        (2, 3, None, 1),
        (3, 2, ["missing_id"], 0),
    ]
    files_before = list_table_files(mart)
    loads.load_submissions(mart, pending_df)
    assert list_table_files(mart) == files_before


def test_new_members_get_unique_ids_above_existing_max(spark, odd_dir):
    members = loading.extend_dimensions(spark, odd_dir)
    assert_matches_sql(
        members.drop("member_id"), loading_sql.MEMBERS_AFTER_READINGS, odd_dir
    )
    for _, dimension in members.toPandas().groupby("dim_name"):
        existing = dimension.dropna(subset="stored_id")
        new = dimension[dimension.stored_id.isna()]
        assert dimension.member_id.is_unique
        assert (existing.member_id == existing.stored_id).all()
        assert new.member_id.min() > existing.member_id.max()
