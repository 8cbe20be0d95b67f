"""Run the mart's day-to-day jobs. Every command first sets up whatever is missing."""

import argparse
import json
import os
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.mart.audit import AuditLog, list_run_ids
from indicator_mart.mart.imports import import_mart
from indicator_mart.mart.loads import load_folders
from indicator_mart.mart.maintenance import compact_facts, undo_load
from indicator_mart.mart.store import Mart
from indicator_mart.operators.integrity import find_mart_violations
from indicator_mart.operators.sheet_screening import get_failed_files, is_fatal
from indicator_mart.session import start_session
from indicator_mart.settings import DEFAULT_CATALOG, Catalog, Service
from indicator_mart.sources import exports
from indicator_mart.sources.database import Database, deliver
from indicator_mart.streaming.sheets import watch_drop_folders, create_workbook_load_job

# Credentials come from the environment, which keeps them out of process listings.
CREDENTIAL_VARIABLES = {"user": "DB_USER", "password": "DB_PASSWORD"}

MAX_PRINTED_ROWS = 1000


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 if it reported a problem, otherwise 0."""
    options = _build_parser().parse_args(argv)
    mart = Mart.open(start_session(), options.name, options.mart)
    return int(bool(options.run(mart, options)))


def _describe(mart: Mart, options: argparse.Namespace) -> None:
    """list the tables, the view, their columns and what they mean"""
    _show(mart.describe())


def _load(mart: Mart, options: argparse.Namespace) -> bool:
    """load folders or single spreadsheets; fails if a file has a bad header or value"""
    result = load_folders(mart, options.paths, options.catalog, strict=options.strict)
    report = result.report
    print(f"run {result.run_id}")
    sums = (
        F.sum(name).alias(name) for name in ("n_values", "n_submitted", "n_inserted")
    )
    _show(
        report.groupBy("status")
        .agg(F.count("*").alias("n_files"), *sums)
        .orderBy("status")
    )
    _print_failed_files(report)
    return not report.filter(is_fatal()).isEmpty()


def _runs(mart: Mart, options: argparse.Namespace) -> None:
    """list the recorded runs"""
    for run_id in list_run_ids(mart):
        print(run_id)


def _failures(mart: Mart, options: argparse.Namespace) -> bool:
    """show a past load's failed files and skipped values, from its records alone"""
    load_run_ids = list_run_ids(mart, "files")
    run_id = options.run_id or max(load_run_ids, default=None)
    if run_id not in load_run_ids:
        print("there is no record of such a load")
        return True
    audit_log = AuditLog(mart, run_id)
    files = audit_log.read("files")
    print(f"run {run_id}")
    _print_failed_files(files)
    rejected_values = files.select("file_id", "file_name").join(
        audit_log.read("rejected_values"), "file_id"
    )
    _show(
        rejected_values.orderBy("file_id", "source_row").drop("file_id", "sent_at"),
        options.rows,
    )
    return False


def _undo(mart: Mart, options: argparse.Namespace) -> None:
    """take back a load's facts, and the members that only it used"""
    undo_load(mart, options.run_id)


def _watch(mart: Mart, options: argparse.Namespace) -> None:
    """keep loading the spreadsheets that land in a folder"""
    file_stream = watch_drop_folders(mart.spark, options.folders)
    job = create_workbook_load_job(
        file_stream, f"{mart.location}/watch", mart, options.catalog
    )
    if options.once:
        job.catch_up()
    else:
        job.start(processingTime=options.every).awaitTermination()


def _report(mart: Mart, options: argparse.Namespace) -> None:
    """print the variation report"""
    _show(mart.report(), options.rows)


def _facts(mart: Mart, options: argparse.Namespace) -> None:
    """print a few stored facts"""
    _show(mart.facts, options.rows)


def _check(mart: Mart, options: argparse.Namespace) -> bool:
    """check keys, ids and column rules; fails if any is broken"""
    audit_log = AuditLog(mart)
    violation_counts = {
        name: audit_log.record(name, violations).count()
        for name, violations in find_mart_violations(mart).items()
    }
    for name, count in violation_counts.items():
        print(f"{name}: {count}")
    return any(violation_counts.values())


def _compact(mart: Mart, options: argparse.Namespace) -> None:
    """merge the small fact files that many loads leave behind"""
    compact_facts(mart, options.target_mb << 20)


def _export(mart: Mart, options: argparse.Namespace) -> None:
    """export all facts as comma-separated text, or as yearly sheets"""
    write = exports.write_yearly_sheets if options.yearly else exports.write_flat_export
    write(mart, options.root)


def _deliver(mart: Mart, options: argparse.Namespace) -> None:
    """set up the tables and the report view in a relational database, and add what it lacks"""
    deliver(mart, _create_database(mart, options), mart.report_spec)


def _import(mart: Mart, options: argparse.Namespace) -> None:
    """take over the mart that lives in a relational database, keeping its ids"""
    import_mart(_create_database(mart, options), mart.name, mart.location)


def _create_database(mart: Mart, options: argparse.Namespace) -> Database:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }
    return Database(mart.spark, options.url, credentials, options.schema)


def _print_failed_files(files: DataFrame) -> None:
    for file in (
        get_failed_files(files).orderBy("folder", "file_name").toLocalIterator()
    ):
        print(f"{file.folder}/{file.file_name}: {file.cause}: {file.message}")


def _show(df: DataFrame, max_rows: int = MAX_PRINTED_ROWS) -> None:
    df.show(max_rows, truncate=False)


def _read_catalog(path: str) -> Catalog:
    return [
        Service(**entry) for entry in json.loads(Path(path).read_text(encoding="utf-8"))
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="indicator-mart", description=__doc__)
    parser.add_argument(
        "--mart", required=True, help="folder that holds the mart's files"
    )
    parser.add_argument(
        "--name", default="indicators", help="the mart's namespace in the catalog"
    )
    parser.add_argument(
        "--catalog",
        type=_read_catalog,
        default=DEFAULT_CATALOG,
        help="JSON file with a list of services, each with acronym, name and skiprows",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("describe", _describe)
    load_parser = add_command("load", _load)
    load_parser.add_argument("paths", nargs="+")
    load_parser.add_argument(
        "--strict", action="store_true", help="end a folder at its first bad file"
    )
    watch_parser = add_command("watch", _watch)
    watch_parser.add_argument("folders", help="a folder, or a glob of folders")
    watch_parser.add_argument("--every", default="1 minute", help="how often to look")
    watch_parser.add_argument(
        "--once", action="store_true", help="load what is new, then stop"
    )
    add_command("report", _report).add_argument(
        "--rows", type=int, default=MAX_PRINTED_ROWS
    )
    add_command("facts", _facts).add_argument("--rows", type=int, default=5)
    add_command("check", _check)
    add_command("runs", _runs)
    failures_parser = add_command("failures", _failures)
    failures_parser.add_argument(
        "run_id", nargs="?", help="by default the last load that runs lists"
    )
    failures_parser.add_argument("--rows", type=int, default=MAX_PRINTED_ROWS)
    add_command("undo", _undo).add_argument("run_id")
    add_command("compact", _compact).add_argument("--target-mb", type=int, default=128)
    export_parser = add_command("export", _export)
    export_parser.add_argument("root")
    export_parser.add_argument(
        "--yearly", action="store_true", help="write Parquet with month columns"
    )
    for jdbc_parser in (
        add_command("deliver", _deliver),
        add_command("import", _import),
    ):
        jdbc_parser.add_argument(
            "url", help="a JDBC URL; DB_USER and DB_PASSWORD are read if set"
        )
        jdbc_parser.add_argument("--schema", help="the schema that holds the tables")
    return parser
