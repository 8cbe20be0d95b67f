"""Builders for small test inputs. All names and values that the tests pass in are synthetic."""

import io
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from indicator_mart import schema
from indicator_mart.settings import (
    DEFAULT_CATALOG,
    GROUP_HEADER,
    INDICATOR_HEADER,
    Service,
)

INPUT_TABLES = (
    schema.SERVICE_CATALOG,
    schema.WORKBOOKS,
    schema.SHEET_FILES,
    schema.SHEET_ROWS,
    schema.READINGS,
    schema.PENDING_FACTS,
    schema.REMOVAL_REQUESTS,
)

# RAD is a new service with a shorter preamble; DUP is a new service with the same name as SMP.
CATALOG = (
    *DEFAULT_CATALOG,
    Service("RAD", "Rádio", 0),
    Service("DUP", "Telefonia Celular", 8),
)

KEY_HEADERS = [GROUP_HEADER, INDICATOR_HEADER]


def make_timestamp(minutes: float = 0) -> datetime:
    return datetime(2024, 3, 1) + timedelta(minutes=minutes)


def make_arrow_table(table: schema.Table, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def make_df(
    spark: SparkSession, table: schema.Table, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(
    folder: Path, rows_by_table: dict[schema.Table, Iterable[Sequence]]
) -> str:
    """Write all tables as Parquet. The service catalog defaults to ``CATALOG``, the rest to empty."""
    folder.mkdir(exist_ok=True)
    rows_by_table = {schema.SERVICE_CATALOG: CATALOG} | rows_by_table
    for table in (*INPUT_TABLES, *schema.MART_TABLES):
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def make_star_schema_rows(
    records: Iterable[Sequence],
) -> dict[schema.Table, list[tuple]]:
    """Build fact and dimension rows from (month, group, service, indicator, value) records.

    Dimension ids are non-contiguous and in reverse name order, to catch accidental reliance on them.
    """
    records = list(records)
    months, groups, services, indicators = dimension_ids = [
        {
            key: 3 * n + 2
            for n, key in enumerate(sorted({row[i] for row in records}, reverse=True))
        }
        for i in range(4)
    ]
    service_names = {service.acronym: service.name for service in CATALOG}
    return {
        schema.DIM_MONTH: [
            (n, date.fromisoformat(f"{key}-01"), key) for key, n in months.items()
        ],
        schema.DIM_GROUP: [(n, key) for key, n in groups.items()],
        schema.DIM_SERVICE: [
            (n, service_names[key], key) for key, n in services.items()
        ],
        schema.DIM_INDICATOR: [(n, key) for key, n in indicators.items()],
        schema.FACT_TABLE: [
            (
                n,
                *(dimension_ids[i][key[i]] for i in range(4)),
                None if value is None else Decimal(str(value)),
            )
            for n, (*key, value) in enumerate(records, 1)
        ],
    }


def make_reading(
    reading_id, month, group, indicator, value, batch=1, minutes=0, service="SMP"
) -> tuple:
    return (
        reading_id,
        batch,
        make_timestamp(minutes),
        service,
        group,
        indicator,
        month,
        value,
    )


def make_cell_xml(cell: object) -> str:
    """Build an empty, numeric or text cell. Strings starting with ``<table:`` are treated as raw XML."""
    if cell is None:
        return "<table:table-cell/>"
    if not isinstance(cell, str):
        return f'<table:table-cell office:value-type="float" office:value="{cell}"/>'
    if cell.startswith("<table:"):
        return cell
    text = escape(cell, {"\r": "&#13;"})
    return make_text_cell_xml(f"<text:p>{text}</text:p>")


def make_text_cell_xml(markup: str) -> str:
    return f'<table:table-cell office:value-type="string">{markup}</table:table-cell>'


def make_row_xml(cells: Iterable[object], repeats: int = 1) -> str:
    content = "".join(map(make_cell_xml, cells))
    return f'<table:table-row table:number-rows-repeated="{repeats}">{content}</table:table-row>'


def make_document_xml(*sheets: str) -> str:
    namespaces = " ".join(
        f'xmlns:{name}="urn:oasis:names:tc:opendocument:xmlns:{name}:1.0"'
        for name in ("office", "table", "text")
    )
    body = "".join(f"<table:table>{sheet}</table:table>" for sheet in sheets)
    return (
        f"<office:document-content {namespaces}><office:body><office:spreadsheet>{body}"
        "</office:spreadsheet></office:body></office:document-content>"
    )


def make_zip(text: str, member_name: str = "content.xml") -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        archive.writestr(member_name, text)
    return buffer.getvalue()


def spreadsheet(*rows: Iterable[object] | str) -> bytes:
    """Build a spreadsheet with eight preamble rows followed by ``rows``, given as cells or raw XML."""
    body = "".join(row if isinstance(row, str) else make_row_xml(row) for row in rows)
    return make_zip(
        make_document_xml(make_row_xml(["Quadro"]) + make_row_xml([None], 7) + body)
    )
