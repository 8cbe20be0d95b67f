"""Executor-side helpers for listing and writing whole files."""

import os
import posixpath
import re
from collections.abc import Iterator
from functools import cache
from itertools import batched, chain

import pyarrow as pa
from pyarrow import fs

LISTING_SCHEMA = pa.schema({"location": pa.string(), "modified_at": pa.timestamp("us")})
FILES_PER_BATCH = 10_000

_LOCATION_PATTERN = re.compile(
    r"(?:(?P<scheme>\w+):)?(?://(?P<host>[^/]*))?(?P<path>.*)", re.DOTALL
)


def list_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the files at each ``location``, non-recursively.

    A path to a single file yields that file, and a missing path yields nothing.
    """
    resolve = make_filesystem_resolver()

    def list_files(location: str) -> Iterator[tuple[str, int]]:
        file_system, path = resolve(location)
        folder = posixpath.dirname(location)
        entries = [file_system.get_file_info(path)]
        if entries[0].type == fs.FileType.Directory:
            folder = location
            entries = _iter_entries(file_system, path)
        for entry in entries:
            if entry.is_file:
                yield f"{folder}/{entry.base_name}", entry.mtime_ns // 1000

    locations = (
        location for batch in batches for location in batch["location"].to_pylist()
    )
    for files in batched(
        chain.from_iterable(map(list_files, locations)), FILES_PER_BATCH
    ):
        yield pa.record_batch(list(zip(*files)), schema=LISTING_SCHEMA)


def write_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each row's ``content`` to its ``location`` and yield the batches without ``content``."""
    resolve = make_filesystem_resolver()
    for batch in batches:
        for location, content in zip(batch["location"].to_pylist(), batch["content"]):
            file_system, path = resolve(location)
            file_system.create_dir(posixpath.dirname(path))
            with file_system.open_output_stream(path, compression=None) as file:
                file.write(content.as_py())
        yield batch.drop_columns("content")


def make_filesystem_resolver():
    """Return a function that resolves a Hadoop URI to a file system and path, caching connections."""
    connect = cache(fs.FileSystem.from_uri)

    def resolve(location: str) -> tuple[fs.FileSystem, str]:
        scheme, host, path = _LOCATION_PATTERN.fullmatch(location).groups("")
        scheme = {"": "file", "s3a": "s3"}.get(scheme, scheme)
        file_system, root = connect(f"{scheme}://{host}/")
        return file_system, root.rstrip("/") + path

    return resolve


def _iter_entries(file_system: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries, lazily if it is local; other stores only support a full listing."""
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (file_system.get_file_info(entry.path) for entry in entries)
    else:
        yield from file_system.get_file_info(fs.FileSelector(folder))
