"""Test mart setup, integrity checks and maintenance."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from indicator_mart.mart import maintenance, rewrites
from indicator_mart.mart.audit import read_audit_history
from indicator_mart.mart.layout import get_member_facts
from indicator_mart.mart.loads import load_reading_batches
from indicator_mart.mart.store import Mart
from indicator_mart.operators.integrity import find_mart_violations
from indicator_mart.operators.star_joins import denormalize_facts
from indicator_mart.plans import loading, upkeep
from indicator_mart.schema import (
    FACT_ID,
    FACT_TABLE,
    GROUP_ID,
    DIM_GROUP,
    INDICATOR_ID,
    MART_TABLES,
    MONTH_ID,
    READINGS,
    REMOVAL_REQUESTS,
    SERVICE_ID,
    VALUE,
)
from indicator_mart.settings import DEFAULT_REPORT
from indicator_mart.sources.tables import TableFolder
from tests.builders import CATALOG, make_df, make_reading
from tests.comparing import (
    assert_mart_integrity,
    collect_sorted_rows,
    run_sql,
    list_table_files,
)


def test_repeated_setup_preserves_rows_and_schema(spark, odd_dir):
    expected = []
    for table in MART_TABLES:
        [counts] = run_sql(
            f"SELECT count(COLUMNS(*)) FROM {table.name}", odd_dir
        ).to_pylist()
        expected += [
            (
                table.name,
                f.name,
                f.type.simpleString(),
                counts[table.id],
                counts[f.name],
            )
            for f in table.fields
        ]
    assert collect_sorted_rows(
        loading.create_mart(spark, odd_dir).drop("description")
    ) == sorted(expected)


def test_data_dictionary_describes_all_objects(mart):
    entries = mart.describe().collect()
    assert all(entry.description for entry in entries)
    assert {
        (entry.kind, entry.table_name) for entry in entries if entry.kind != "column"
    } == {
        ("namespace", None),
        ("view", DEFAULT_REPORT.view),
        *(("table", table.name) for table in MART_TABLES),
    }


def test_reopening_with_empty_catalog_recovers_latest_rows(spark, mart, odd_dir):
    mart.copy_from(TableFolder(spark, odd_dir))
    mart.replace(FACT_TABLE, mart.facts.filter(col(VALUE) > 0))
    rows_before = [collect_sorted_rows(mart.read(table)) for table in MART_TABLES]
    report_before = collect_sorted_rows(mart.report())
    for table in MART_TABLES:
        spark.sql(f"DROP TABLE {mart.relation(table)}")
    reopened = Mart.open(spark.newSession(), mart.name, mart.location)
    assert [
        collect_sorted_rows(reopened.read(table)) for table in MART_TABLES
    ] == rows_before
    assert collect_sorted_rows(reopened.report()) == report_before


def test_load_sees_writes_from_other_sessions(spark, mart, star_of):
    assert mart.facts.isEmpty()
    other_mart = Mart.open(spark.newSession(), f"{mart.name}_elsewhere", mart.location)
    other_mart.copy_from(star_of([("2015-01", "A", "SMP", "I", 1)]))
    maintenance.compact_facts(other_mart)
    rows = [
        make_reading(1, "2015-01", "A", "I", "9"),
        make_reading(2, "2015-02", "A", "I", "2"),
    ]
    load_reading_batches(mart, make_df(spark, READINGS, rows), CATALOG)
    other_mart.refresh()
    assert collect_sorted_rows(other_mart.facts, VALUE) == [(1,), (2,)]


def test_fact_files_are_partitioned_by_indicator_and_sorted(spark, mart, odd_dir):
    mart.copy_from(TableFolder(spark, odd_dir), [FACT_TABLE])
    for file in mart.facts.inputFiles():
        keys = pq.ParquetFile(urlparse(file).path).read(
            [MONTH_ID, SERVICE_ID, GROUP_ID]
        )
        assert f"/{INDICATOR_ID}=" in file
        assert keys == keys.sort_by([(name, "ascending") for name in keys.column_names])


def test_open_rejects_name_registered_at_another_location(spark, mart, tmp_path):
    with pytest.raises(ValueError, match="not as part of the mart"):
        Mart.open(spark, mart.name, str(tmp_path / "elsewhere"))


def test_failed_rewrite_preserves_facts(spark, mart, star_of):
    mart.copy_from(
        star_of([("2015-01", "A", "SMP", "I", 1), ("2015-02", "A", "SMP", "I", 2)])
    )
    rows_before = collect_sorted_rows(mart.facts)
    failing_expr = when(col(FACT_ID) == 2, raise_error("lost")).otherwise(col(VALUE))
    with pytest.raises(PySparkException, match="lost"):
        mart.replace(FACT_TABLE, mart.facts.withColumn(VALUE, failing_expr))
    assert (
        collect_sorted_rows(Mart.open(spark, mart.name, mart.location).facts)
        == rows_before
    )


def test_null_in_required_column_fails_entire_write(spark, mart):
    with pytest.raises(PySparkException, match="nome_grupo_economico is required"):
        mart.append(DIM_GROUP, make_df(spark, DIM_GROUP, [(1, "A"), (2, None)]))
    assert mart.read(DIM_GROUP).isEmpty()


def test_detects_integrity_violations(spark, mart, star_of):
    mart.copy_from(star_of([("2015-01", "A", "SMP", "I", 1)]))
    assert_mart_integrity(mart)
    mart.append(DIM_GROUP, make_df(spark, DIM_GROUP, [(7, "A"), (9, "x" * 256)]))
    mart.append(
        FACT_TABLE,
        make_df(spark, FACT_TABLE, [(1, 99, 2, 2, 2, None), (5, 2, 2, 2, 2, None)]),
    )
    violations = {
        name: collect_sorted_rows(df) for name, df in find_mart_violations(mart).items()
    }
    fact_key = '{"id_tempo":2,"id_grupo_economico":2,"id_servico":2,"id_indicador":2}'
    assert violations == {
        "repeated_keys": [
            (DIM_GROUP.name, '{"nome_grupo_economico":"A"}', 2),
            (FACT_TABLE.name, '{"id_fato":1}', 2),
            (FACT_TABLE.name, fact_key, 2),
        ],
        "orphaned_ids": [(FACT_TABLE.name, 1, "id_tempo", 99)],
        "broken_rules": [(DIM_GROUP.name, 9, DIM_GROUP.key, "too_long")],
    }


def test_corrections_preserve_fact_ids_and_are_idempotent(spark, mart, star_of):
    existing = [
        ("2015-01", group, "SMP", "I", value)
        for group, value in zip("ABC", [1, None, 3])
    ]
    mart.copy_from(star_of(existing))
    corrections = [
        ("A", "5", 9),
        ("A", "4", 0),
        ("B", "0", 0),
        ("C", "3.00001", 0),
        ("D", "6", 0),
    ]
    rows = [
        make_reading(n, "2015-01", g, "I", v, minutes=m)
        for n, (g, v, m) in enumerate(corrections)
    ]
    changes = maintenance.apply_corrections(
        mart, make_df(spark, READINGS, rows), CATALOG
    )
    actions = collect_sorted_rows(changes, "action", "old_valor")
    assert actions == [("insert", None), ("update", None), ("update", 1)]
    *matched_rows, (_, inserted_value) = collect_sorted_rows(mart.facts, FACT_ID, VALUE)
    assert (matched_rows, inserted_value) == ([(1, 5), (2, 0), (3, 3)], 6)
    assert_mart_integrity(mart)

    files_before = list_table_files(mart)
    assert maintenance.apply_corrections(
        mart, make_df(spark, READINGS, rows), CATALOG
    ).isEmpty()
    assert list_table_files(mart) == files_before


def test_correction_rewrites_one_file_and_recovers_from_interrupted_swap(
    spark, mart, star_of, monkeypatch
):
    mart.copy_from(
        star_of((f"2015-0{n}", "A", "SMP", i, n) for n in (1, 2, 3) for i in "IJ")
    )
    files_before = set(mart.facts.inputFiles())
    original_move = rewrites.move

    def fail_after_first_move(session, source: str, target: str) -> None:
        monkeypatch.undo()
        original_move(session, source, target)
        raise OSError("power cut")

    monkeypatch.setattr(rewrites, "move", fail_after_first_move)
    correction = make_df(spark, READINGS, [make_reading(1, "2015-02", "A", "I", "9")])
    with pytest.raises(OSError, match="power cut"):
        maintenance.apply_corrections(mart, correction, CATALOG)
    reopened = Mart.open(spark, mart.name, mart.location)
    assert collect_sorted_rows(reopened.facts, FACT_ID, VALUE) == list(
        enumerate([1, 1, 9, 2, 3, 3], 1)
    )
    assert (
        len(files_before) > 2
        and len(files_before - set(reopened.facts.inputFiles())) == 1
    )
    assert collect_sorted_rows(read_audit_history(mart, "corrections").drop("run")) == [
        (3, "update", 2)
    ]


def test_compaction_reduces_file_count_and_preserves_facts(spark, data_root):
    folder = str(data_root / "sf0.001")
    compacted_df = upkeep.compact_fact_files(spark, folder)
    assert collect_sorted_rows(
        compacted_df, *FACT_TABLE.columns
    ) == collect_sorted_rows(TableFolder(spark, folder).facts)
    [(n_before, n_after)] = set(
        collect_sorted_rows(compacted_df, "files_before", "files_after")
    )
    assert (
        n_before > 5 * n_after
        and n_after == compacted_df.select(INDICATOR_ID).distinct().count()
    )


def test_compaction_respects_target_size_and_never_increases_file_count(mart, star_of):
    mart.copy_from(star_of(("2015-01", f"G{n}", "SMP", "I", n) for n in range(100)))
    file_counts = [len(mart.facts.inputFiles())]
    for target_bytes in (1, 5000, 1 << 20, 5000):
        maintenance.compact_facts(mart, target_bytes)
        file_counts.append(len(mart.facts.inputFiles()))
    assert (
        file_counts[0]
        == file_counts[1]
        > file_counts[2]
        > file_counts[3]
        == file_counts[4]
        == 1
    )


def test_merge_groups_deduplicates_facts_by_key(mart, star_of):
    existing = [
        ("2015-01", "OI", None),
        ("2015-01", "ói", 2),
        ("2015-02", "Oi ", 3),
        ("2015-01", "X", 4),
    ]
    mart.copy_from(
        star_of((month, group, "SMP", "I", value) for month, group, value in existing)
    )
    changes = maintenance.merge_groups(mart)
    assert collect_sorted_rows(changes, FACT_ID, "action") == [
        (1, "moved"),
        (2, "dropped"),
        (3, "moved"),
    ]
    assert collect_sorted_rows(mart.facts, FACT_ID, VALUE) == [
        (1, None),
        (3, 3),
        (4, 4),
    ]
    assert collect_sorted_rows(mart.read(DIM_GROUP), DIM_GROUP.key) == [("X",), ("ói",)]
    assert_mart_integrity(mart)

    files_before = list_table_files(mart)
    assert (
        maintenance.merge_groups(mart).isEmpty()
        and list_table_files(mart) == files_before
    )


def test_only_unreferenced_members_are_removed(spark, mart, star_of):
    mart.copy_from(star_of([("2015-01", "used", "SMP", "I", None)]))
    mart.append(
        DIM_GROUP, make_df(spark, DIM_GROUP, [(7, "idle"), (8, "not asked for")])
    )
    requests = [
        (n, DIM_GROUP.name, key)
        for n, key in enumerate(["used", "idle", "idle", "IDLE"])
    ]
    result = maintenance.remove_members(
        mart, make_df(spark, REMOVAL_REQUESTS, requests)
    )
    outcomes = [
        outcome for _, outcome in collect_sorted_rows(result, "request_id", "outcome")
    ]
    assert outcomes == ["blocked", "removed", "removed", "unknown"]
    assert collect_sorted_rows(mart.read(DIM_GROUP)) == [
        (2, "used"),
        (8, "not asked for"),
    ]
    assert denormalize_facts(mart.facts, mart).count() == 1


def test_deleted_member_id_is_not_reused(spark, mart):
    mart.append(DIM_GROUP, make_df(spark, DIM_GROUP, [(1, "kept"), (5000, "deleted")]))
    mart.replace(DIM_GROUP, mart.read(DIM_GROUP).filter(col(DIM_GROUP.id) == 1))
    rows = [make_reading(1, "2015-01", "new", "I", "1")]
    load_reading_batches(mart, make_df(spark, READINGS, rows), CATALOG)
    existing_member, (new_id, new_name) = collect_sorted_rows(mart.read(DIM_GROUP))
    assert existing_member == (1, "kept") and new_name == "new" and new_id > 5000


def test_unknown_member_has_no_facts(star_of):
    star = star_of([("2015-01", "A", "SMP", "I", 1)])
    assert [
        get_member_facts(star, DIM_GROUP, key).count() for key in ("A", "a", None)
    ] == [1, 0, 0]
