"""Shared storage utilities for staging intermediate tables and publishing results.

Results are never overwritten in place. They are written to a temporary sibling path and then
renamed, so readers never see partial output. Like Spark's own streaming checkpoints, this requires
a file system with atomic directory renames.
"""

import logging
import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

Writer = Callable[[str], None]

_stage_folder: ContextVar[str | None] = ContextVar("stage_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="indicator-mart-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def make_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid4().hex}"


def make_timestamped_name() -> str:
    """Return a unique name that sorts by creation time."""
    return make_unique_name(f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}")


def make_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{make_unique_name(purpose)}"


def save(df: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return that table."""
    df.write.partitionBy(*partition_columns).parquet(path)
    logger.info("Wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet for reuse in its own or another ``session``.

    Unlike a cache, the staged table survives executor loss, does not change when its sources do,
    and gives the optimizer accurate size statistics.
    """
    spark = session or df.sparkSession
    path = _stage_path(spark)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder path and delete it on exit. The library deletes nothing else."""
    folder = make_folder_path(spark, purpose)
    try:
        yield folder
    finally:
        file_system, path = _resolve(spark, folder)
        file_system.delete(path, True)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete any tables staged within this context on exit."""
    with temporary_folder(spark, "stages") as folder:
        token = _stage_folder.set(folder)
        try:
            yield
        finally:
            _stage_folder.reset(token)


def with_staging_cleanup(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a DataFrame function to stage its result and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        all_args = (*args, *kwargs.values())
        spark = next(
            value for value in all_args if isinstance(value, DataFrame)
        ).sparkSession
        path = _stage_path(spark)
        with temporary_stages(spark):
            return save(operator(*args, **kwargs), path)

    return wrapper


def exists(spark: SparkSession, path: str) -> bool:
    file_system, resolved = _resolve(spark, path)
    return file_system.exists(resolved)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme, so it resolves the same on every node."""
    file_system, resolved = _resolve(spark, path)
    return file_system.makeQualified(resolved).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, resolved = _resolve(spark, path)
    file_system.mkdirs(resolved)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it is missing."""
    file_system, resolved = _resolve(spark, folder)
    if not file_system.exists(resolved):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(resolved))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if ``target`` already exists."""
    file_system, resolved = _resolve(spark, target)
    file_system.mkdirs(resolved.getParent())
    if file_system.exists(resolved) or not file_system.rename(
        _resolve(spark, source)[1], resolved
    ):
        raise OSError(f"could not publish {target}; is another job writing to it?")


def make_temp_path(path: str) -> str:
    """Return a unique sibling of ``path`` that is hidden from readers of the parent folder."""
    return f"{path.rpartition('/')[0]}/{make_unique_name('_draft')}"


def write_if_absent(spark: SparkSession, path: str, write: Writer) -> None:
    """Atomically publish the output of ``write`` at ``path``, unless the path already exists."""
    if not exists(spark, path):
        write(temp_path := make_temp_path(path))
        move(spark, temp_path, path)


def overwrite_with_backup(spark: SparkSession, path: str, write: Writer) -> None:
    """Replace ``path`` with the output of ``write``, keeping a backup in ``<path>.earlier``.

    Readers see either the old or the new result, although the path is briefly missing between the
    two renames. Raises ``FileExistsError`` if the folder holds anything but completed Spark output.
    """
    path = qualify_path(spark, path)
    if list_entry_names(spark, path) and not exists(spark, f"{path}/_SUCCESS"):
        raise FileExistsError(f"{path} holds other files")
    write(temp_path := make_temp_path(path))
    if exists(spark, path):
        move(spark, path, f"{path}.earlier/{make_timestamped_name()}")
    move(spark, temp_path, path)


@dataclass(frozen=True)
class VersionedOutput:
    """An output whose versions are published as sequentially numbered subfolders.

    Previous versions are retained so that active readers can finish and changes can be rolled back.
    """

    spark: SparkSession
    root: str

    def path(self, number: int) -> str:
        return f"{self.root}/v{number:06d}"

    def latest_number(self) -> int | None:
        names = list_entry_names(self.spark, self.root)
        return max(
            (int(name[1:]) for name in names if re.fullmatch(r"v\d+", name)),
            default=None,
        )

    def latest(self) -> str:
        version = self.latest_number()
        if version is None:
            raise FileNotFoundError(f"nothing has been published under {self.root}")
        return self.path(version)

    def publish(self, write: Writer) -> str:
        """Write the next version and return its path."""
        version = self.latest_number()
        path = self.path(0 if version is None else version + 1)
        write_if_absent(self.spark, path, write)
        return path


def _stage_path(spark: SparkSession) -> str:
    return f"{_stage_folder.get() or get_checkpoint_dir(spark)}/{make_unique_name('stage')}"


def _resolve(spark: SparkSession, path: str):
    resolved = spark._jvm.org.apache.hadoop.fs.Path(path)
    return resolved.getFileSystem(spark._jsc.hadoopConfiguration()), resolved
