from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from indicator_mart.session import run_concurrently
from indicator_mart.storage import (
    VersionedOutput,
    with_staging_cleanup,
    list_entry_names,
    get_checkpoint_dir,
    stage,
    temporary_stages,
    write_if_absent,
)


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", None))


def test_temporary_stages_removes_only_tables_staged_in_context(spark):
    def is_on_disk(files: list[str]) -> bool:
        return all(Path(urlparse(file).path).exists() for file in files)

    retained_files = stage(spark.range(3)).inputFiles()
    with temporary_stages(spark):
        [temporary_files] = run_concurrently(
            spark, lambda: stage(spark.range(3)).inputFiles()
        )
        assert is_on_disk(temporary_files)
    assert is_on_disk(retained_files) and not is_on_disk(temporary_files)


def test_staging_cleanup_keeps_only_final_result(spark):
    entries_before = list_entry_names(spark, get_checkpoint_dir(spark))
    result_df = with_staging_cleanup(lambda df: stage(stage(df)))(spark.range(3))
    assert (
        result_df.count() == 3
        and len(list_entry_names(spark, get_checkpoint_dir(spark)))
        == len(entries_before) + 1
    )


def test_write_if_absent_skips_existing_output(spark, tmp_path):
    path = str(tmp_path / "result")
    write_if_absent(spark, path, spark.range(3).write.parquet)
    write_if_absent(spark, path, spark.range(9).write.parquet)
    assert spark.read.parquet(path).count() == 3


def test_failed_write_does_not_publish_version(spark, tmp_path):
    def write_then_fail(path: str) -> None:
        spark.range(1).write.parquet(path)
        raise OSError("disk full")

    versions = VersionedOutput(spark, str(tmp_path / "result"))
    with pytest.raises(FileNotFoundError):
        versions.latest()
    first_version = versions.publish(spark.range(3).write.parquet)
    with pytest.raises(OSError, match="disk full"):
        versions.publish(write_then_fail)
    assert versions.latest() == first_version
    versions.publish(spark.range(5).write.parquet)
    assert spark.read.parquet(versions.latest()).count() == 5
