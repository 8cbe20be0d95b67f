"""Test exports and database publishing."""

import duckdb
import pytest
from indicator_mart.schema import DIMENSIONS, FACT_TABLE, DIM_GROUP, MART_TABLES
from indicator_mart.sources import exports
from tests.comparing import collect_sorted_rows

# Synthetic names that exercise CSV quoting and escaping.
EDGE_CASE_NAMES = [
    *(
        "",
        " ",
        " a ",
        '"',
        '""',
        'a"b',
        '"a"',
        ",",
        "\\",
        '\\"',
        "a\\",
        "#a",
        "null",
        "\\N",
    ),
    *(
        "\n",
        "\r",
        "a\r\nb",
        "a\rb",
        "a\r",
        "\t",
        "\0",
        "a\0b",
        "\N{BOM}a",
        "\N{LINE SEPARATOR}",
    ),
]


def test_flat_export_round_trips_edge_case_names(spark, star_of, tmp_path):
    star = star_of(("0001-01", name, "SMP", name, None) for name in EDGE_CASE_NAMES)
    exports.write_flat_export(star, str(tmp_path))
    exported_df = exports.read_flat_export(spark, str(tmp_path))
    assert collect_sorted_rows(exported_df) == collect_sorted_rows(
        exports.denormalize_facts(star)
    )


def test_rerun_overwrites_previous_export_for_external_readers(star_of, tmp_path):
    root = tmp_path / "export"
    exports.write_flat_export(star_of([("2014-01", "A", "STFC", "I", 1)]), str(root))
    star = star_of([("2015-01", "A", "SMP", "I", 2), ("2016-01", "A", "SCM", "I", 3)])
    exports.write_flat_export(star, str(root))
    partition_dirs = {
        str(file.parent.relative_to(root)) for file in root.rglob("*.csv")
    }
    assert partition_dirs == {"service=SMP/year=2015", "service=SCM/year=2016"}
    assert sorted(duckdb.read_csv(f"{root}/**/*.csv").select("valor").fetchall()) == [
        (2,),
        (3,),
    ]
    with pytest.raises(FileExistsError):
        exports.write_flat_export(star, str(tmp_path))
