import json

import pytest

from indicator_mart.cli import main
from tests.builders import KEY_HEADERS, spreadsheet


@pytest.fixture
def run(spark, mart, capsys):
    def invoke_cli(*args) -> tuple[int, str]:
        exit_code = main(
            ["--mart", mart.location, "--name", mart.name, *map(str, args)]
        )
        return exit_code, capsys.readouterr().out

    return invoke_cli


def test_load_with_custom_catalog_reports_invalid_files(run, tmp_path):
    catalog = tmp_path / "services.json"
    catalog.write_text(
        json.dumps([{"acronym": "TV", "name": "Televisão", "skiprows": 8}])
    )
    (tmp_path / "tv2015.ods").write_bytes(
        spreadsheet([*KEY_HEADERS, "2015-01"], ["OI", "I", "-"])
    )
    (tmp_path / "tv2016.ods").write_bytes(b"made up, and no archive")
    assert run("failures")[0] == 1
    exit_code, load_output = run("--catalog", catalog, "load", tmp_path)
    failures_output = run("failures")[1]
    assert exit_code == 1 and "|OI" in failures_output
    for output in (load_output, failures_output):
        assert (
            "tv2015.ods: bad_value: row 10 has no number under 2015-01, but '-'"
            in output
        )
        assert "tv2016.ods: bad_archive: BadZipFile" in output
