"""Read and write WARC archives of web pages, with revisit records, segments and chunked bodies.

Tasks stream files on both read and write, with one gzip member per record. The segments of a large
record may span several files, so only segments are shuffled: they are grouped by origin record ID,
sorted by segment number and validated against the total length before decoding.
"""

import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, repeat
from operator import itemgetter
from string import punctuation
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from indicator_mart.llm import warc_records
from indicator_mart.operators.skew import join_lookup, repartition_across_cores
from indicator_mart.sources.filesystem import make_filesystem_resolver
from indicator_mart.storage import qualify_path, stage

_BATCH_BYTES = 4 << 20
_ROW_BYTES = 512

_HEADER_FIELDS = {
    "location": pa.string(),
    "record_id": pa.string(),
    "record_type": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "revisits": pa.string(),
    "stated_digest": pa.string(),
    "is_http": pa.bool_(),
}
_SEGMENT_SCHEMA = pa.schema(
    _HEADER_FIELDS | {"number": pa.int64(), "total": pa.int64(), "block": pa.binary()}
)
_RECORD_SCHEMA = pa.schema(
    _HEADER_FIELDS
    | {
        "n_segments": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size thresholds for file rollover, segmentation, HTTP chunking and payload deduplication."""

    file_bytes: int = 1 << 30
    segment_bytes: int = 32 << 10
    chunk_bytes: int = 8 << 10
    min_revisit_bytes: int = 100


def write_archives(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per page to a new, shared ``folder`` and return each file's ``location``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID (nulls
    last) is stored in full and the others become revisit records. Null HTML is written as an empty
    payload and a null URL as ``about:blank``. Duplicate rows produce duplicate records with the
    same record ID.

    Each task attempt writes its own files, and only files in the committed manifest belong to the
    archive, so executor loss cannot drop or duplicate records.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    payload = coalesce("html", lit("")).cast("binary")
    records = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    ).withColumn("record_id", _record_id())
    original_id = F.min(struct(isnull("page_id"), "page_id", "record_id"))["record_id"]
    originals = stage(
        records.where(length("payload") >= layout.min_revisit_bytes)
        .groupBy("digest")
        .agg(original_id.alias("original"), count("*").alias("n"))
        .where(col("n") > 1)
        .drop("n")
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    manifest = join_lookup(records, originals, ["digest"], "left").mapInArrow(
        partial(_write_files, folder, layout, date), "name string"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return list_archive_files(spark, folder)


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``location`` of each file that ``write_archives`` committed to ``folder``."""
    manifest = spark.read.schema("name string").parquet(f"{folder}/manifest")
    return manifest.select(
        concat(lit(f"{qualify_path(spark, folder)}/"), "name").alias("location")
    )


def read_archives(files: DataFrame) -> DataFrame:
    """Read the plain or gzipped WARC file at each ``location`` into one row per logical record.

    Each row has the record ID, type, page ID, URL, revisit target (``revisits``), ``n_segments``
    and the decoded ``payload`` with its size and SHA-256. Records with missing or conflicting
    segments, invalid framing, or a length or digest mismatch have an ``error`` and no payload.
    A missing or corrupt file adds one error row; records read before the failure are kept.
    Duplicates are preserved, with one row per stored copy of a record or of its first segment.
    """
    locations = repartition_across_cores(files.select("location"))
    unsegmented = locations.mapInArrow(
        _read_whole_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    reassembled = (
        locations.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
        .repartition("record_id")
        .sortWithinPartitions("record_id", "number")
        .mapInArrow(_reassemble_records, from_arrow_schema(_RECORD_SCHEMA))
    )
    return unsegmented.union(reassembled).drop("stated_digest", "is_http")


def index_archives(files: DataFrame) -> DataFrame:
    """Return record metadata without payloads, resolving each revisit to its original record.

    A revisit gets the original's payload size and digest, plus its page ID in ``refers_to``.
    These columns stay null if the original is not found in any file.
    """
    records = stage(read_archives(files).drop("payload"))
    originals = records.where(col("record_type") == "response").select(
        col("record_id").alias("revisits"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    is_revisit = col("revisits").isNotNull()
    revisits = records.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = join_lookup(
        revisits, originals.dropDuplicates(["revisits"]), ["revisits"], "left"
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _record_id() -> Column:
    """Build a name-based UUID so that a revisit can reference a record written by another task."""
    hex_digest = md5(to_json(struct("page_id", "url", "digest")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_files(
    folder: str, layout: ArchiveLayout, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gzip_members = (
        zlib.compress(warc_records.encode_record(*segment), level=1, wbits=31)
        for page in _iter_rows(batches)
        for segment in warc_records.split_into_segments(
            *_build_record(page, layout, date), layout.segment_bytes
        )
    )
    filesystem, path = make_filesystem_resolver()(folder)
    for first_member in gzip_members:
        file_name = f"{uuid4().hex}.warc.gz"
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{file_name}", None, _BATCH_BYTES
        ) as stream:
            for member in chain([first_member], gzip_members):
                stream.write(member)
                if stream.tell() >= layout.file_bytes:
                    break
        yield pa.record_batch({"name": [file_name]})


def _build_record(
    page: dict, layout: ArchiveLayout, date: str
) -> tuple[warc_records.Fields, bytes]:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if page["original"] in (None, page["record_id"]):
        fields["Content-Type"] = "application/http; msgtype=response"
        return fields, warc_records.build_http_response(
            page["payload"], layout.chunk_bytes
        )
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": page["original"],
    }
    return fields | revisit_fields, b""


def _scan_records(files: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the raw records of each file, keying continuations by their origin record ID."""
    resolve_filesystem = make_filesystem_resolver()
    for file in _iter_rows(files):
        filesystem, path = resolve_filesystem(file["location"])
        try:
            with io.BufferedReader(filesystem.open_input_stream(path)) as stream:
                for fields, block in warc_records.parse_records(stream):
                    yield file | _parse_header_fields(fields) | {"block": block}
        except (ValueError, FileNotFoundError) as error:
            yield file | {"error": str(error)}
        except OSError as error:
            # Errors unrelated to decompression may be transient, so fail the task to retry it.
            if not str(error).startswith(("zlib", "Truncated compressed")):
                raise
            yield file | {"error": str(error)}


def _parse_header_fields(fields: dict[str, str]) -> dict:
    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return {
        "record_id": fields.get("warc-segment-origin-id")
        or fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": get_int_field("page-id"),
        "url": fields.get("warc-target-uri"),
        "revisits": (
            fields.get("warc-refers-to")
            if fields.get("warc-type") == "revisit"
            else None
        ),
        "stated_digest": fields.get("warc-payload-digest", ""),
        "is_http": fields.get("content-type", "").startswith("application/http"),
        "number": get_int_field("warc-segment-number"),
        "total": get_int_field("warc-segment-total-length"),
    }


def _read_whole_records(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unsegmented = (row for row in _scan_records(files) if row.get("number") is None)
    return _to_record_batches(
        (row if "error" in row else _decode_record(row, [row]) for row in unsegmented),
        _RECORD_SCHEMA,
    )


def _read_segments(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (row for row in _scan_records(files) if row.get("number") is not None),
        _SEGMENT_SCHEMA,
    )


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def reassemble_copies(segments: Iterator[dict]) -> Iterator[dict]:
        unique_segments, n_copies = {}, 0
        for row in segments:
            unique_segments[row["number"], row["block"]] = row
            n_copies += row["number"] == 1
        return repeat(_join_segments(list(unique_segments.values())), max(n_copies, 1))

    groups = groupby(_iter_rows(batches), itemgetter("record_id"))
    return _to_record_batches(
        (record for _, group in groups for record in reassemble_copies(group)),
        _RECORD_SCHEMA,
    )


def _join_segments(segments: list[dict]) -> dict:
    if [row["number"] for row in segments] != list(range(1, len(segments) + 1)):
        return segments[0] | {"error": "segments are missing or in conflict"}
    if segments[-1]["total"] is None:
        return segments[0] | {"error": "the last segment is missing"}
    if segments[-1]["total"] != sum(len(row["block"]) for row in segments):
        return segments[0] | {"error": "the segments do not add up to the total length"}
    return _decode_record(segments[0], segments)


def _decode_record(header: dict, segments: list[dict]) -> dict:
    record = header | {"n_segments": len(segments)}
    if record["record_type"] == "revisit":
        return record
    block = b"".join(segment["block"] for segment in segments)
    payload = warc_records.extract_http_payload(block) if record["is_http"] else block
    if payload is None:
        return record | {"error": "the transfer framing is broken"}
    digest = hashlib.sha256(payload).hexdigest()
    algorithm, _, expected_digest = record["stated_digest"].lower().partition(":")
    if (
        algorithm == "sha256"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        return record | {"error": "the payload does not match its digest"}
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += _ROW_BYTES + len(row.get("payload") or row.get("block", b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, schema)
