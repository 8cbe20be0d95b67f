"""Small synthetic tables for edge-case testing. Many rows are intentionally malformed."""

from datetime import date
from itertools import product
from random import Random

from indicator_mart import schema
from indicator_mart.settings import RESOLUTION_RATE, SUBSCRIBERS
from tests.builders import (
    CATALOG,
    KEY_HEADERS,
    make_timestamp,
    spreadsheet,
    make_star_schema_rows,
)

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
LONGEST_NAME = "\N{SATELLITE ANTENNA}" * 255

MONTHS = [
    f"{year}-{month:02d}"
    for year in (2022, 2023)
    for month in range(1, 13)
    if month != 6
]
GROUPS = [
    "CLARO",
    "Claro",
    f"CLÁRO{NO_BREAK_SPACE}",
    "OI",
    "OI ",
    "nan",
    "",
    'A "B", C\\',
    " two\r\nlines\n",
    LONGEST_NAME,
]
INDICATORS = [RESOLUTION_RATE, f"{RESOLUTION_RATE} ", SUBSCRIBERS, "Horas"]
NUMBERS = [
    "0",
    "7.",
    ".5",
    " +8.5E+01 ",
    "85",
    "85.00004",
    "-0.00005",
    "-3",
    "99999999999.9999",
]
NON_NUMBERS = [
    "-",
    "85,3",
    "1.204,50",
    "12.04,5",
    "12.5d",
    "1e11",
    "7\n",
    " ",
    "Infinity",
    "٧",
]
BAD_MONTHS = [None, "", "2023-1", "2023-13", "0000-01", "2023-01\n", "2023-01-01"]
FAR_MONTHS = ["0001-01", "9999-10"]
BAD_NAMES = [None, "", LONGEST_NAME + "x"]
GROUP_CELLS = [
    *GROUPS,
    f"{NO_BREAK_SPACE}OI (*)\t",
    "NET (**) SUL (*)(*)",
    "A ((*)*) ()",
    " (*) nota ",
    "(**)",
    "\N{EM SPACE} ",
    "N/A",
    None,
    LONGEST_NAME + "x",
]


def make_edge_case_tables(seed: int = 0) -> dict[schema.Table, list[tuple]]:
    rng = Random(seed)
    tables = make_star_schema_rows(_generate_fact_values(rng))
    tables[schema.DIM_MONTH].append((1, date(2021, 1, 1), "2021-01"))
    tables[schema.DIM_GROUP].append((1, "unused"))
    files = list(_generate_sheet_files(rng))
    contents = [b"", b"not an archive", spreadsheet(KEY_HEADERS)]
    return tables | {
        schema.READINGS: _shuffle_with_duplicates(rng, list(_generate_readings(rng))),
        schema.SHEET_FILES: files,
        schema.SHEET_ROWS: _shuffle_with_duplicates(
            rng, list(_generate_sheet_rows(rng, files))
        ),
        schema.WORKBOOKS: [(*file, rng.choice(contents)) for file in files],
        schema.PENDING_FACTS: list(_generate_pending_facts(rng, tables)),
        schema.REMOVAL_REQUESTS: list(_generate_removal_requests()),
    }


def _pick(
    rng: Random, typical_values: list, edge_cases: list, edge_case_rate: float = 0.05
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _shuffle_with_duplicates(rng: Random, rows: list) -> list:
    rows += rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _generate_fact_values(rng: Random):
    for group, service, indicator in product(
        GROUPS, ["SMP", "SCM", "STFC"], INDICATORS
    ):
        density = rng.choice([0, 0.1, 0.6, 1])
        baseline, noise = rng.choice([(85, 0), (85, 5), (-2, 3), (1000, 0.0002)])
        for month in MONTHS:
            if rng.random() < density:
                value = round(rng.uniform(baseline - noise, baseline + noise), 4)
                yield month, group, service, indicator, _pick(
                    rng, [value], [None, 0, 850], 0.1
                )


def _generate_readings(rng: Random):
    for i in range(1500):
        yield (
            i * 7 - 100,
            i // 10,
            make_timestamp(rng.choice([0, 0.01, 1439.99, 1440, -500_000, 90_000])),
            _pick(rng, ["SMP", "SMP", "RAD"], ["DUP", "smp", "", "ELEVENCHARS"]),
            _pick(rng, [*GROUPS[:5], "VIVO"], [*BAD_NAMES, *GROUPS]),
            _pick(rng, [RESOLUTION_RATE, "Novo"], [*BAD_NAMES, *INDICATORS]),
            _pick(
                rng, [*MONTHS[3:7], "2022-06", "2024-02"], [*BAD_MONTHS, *FAR_MONTHS]
            ),
            _pick(rng, [*NUMBERS[:-1], None], [*NON_NUMBERS, "", "NaN"], 0.03),
        )


def _generate_sheet_files(rng: Random):
    typical_names = [
        "SMP2023.ods",
        "scm2023.ods",
        "Rad2023.ods",
        "STFC2024.ods",
        "DUP2023.ods",
    ]
    edge_cases = [
        "SMP0000.ods",
        "SMP2023.ODS",
        "old/SMP2023.ods",
        "TV2023.ods",
        "ſmp2023.ods",
        ".ods",
    ]
    for file_id, (folder, name_index) in enumerate(
        product(range(20), range(len(typical_names)))
    ):
        name = _pick(
            rng,
            [typical_names[name_index]],
            [edge_cases[(folder + name_index) % len(edge_cases)]],
            0.15,
        )
        yield file_id, f"drop {folder}", name, make_timestamp(
            rng.choice([0, 0.51, 50_000])
        )


def _generate_sheet_rows(rng: Random, files: list[tuple]):
    for file_id, _, name, _ in [*files[1:], (-1, None, "SMP2023.ods", None)]:
        matching_skiprows = (
            s.skiprows for s in CATALOG if name.upper().startswith(s.acronym)
        )
        header_row = next(matching_skiprows, 8) + 1
        extra_headers = [f"{name[-8:-4]}-{month:02d}" for month in (1, 2, 2, 6)] + [
            "2019-01",
            "NA",
            None,
        ]
        drifted_headers = [KEY_HEADERS[:1], KEY_HEADERS[1:], KEY_HEADERS * 2]
        header = _pick(rng, [KEY_HEADERS], drifted_headers, 0.2)
        header = header + rng.sample(extra_headers, rng.randint(0, len(extra_headers)))
        rng.shuffle(header)
        if rng.random() < 0.95:
            yield file_id, header_row, _pick(rng, [header], [None, []])
        if header_row > 1:
            yield file_id, 1, KEY_HEADERS
        values_by_header = dict(
            zip(KEY_HEADERS, [GROUP_CELLS, [*INDICATORS, "Novo", " ", *BAD_NAMES]])
        )
        for offset in rng.sample(range(1, 30), rng.randint(0, 15)):
            cells = [
                _pick(
                    rng,
                    values_by_header.get(label, [*NUMBERS, None, "n/a"]),
                    NON_NUMBERS,
                    0.02,
                )
                for label in header
            ]
            cells = _pick(rng, [cells], [None, [], ["NA"], cells[:2]], 0.1)
            yield file_id, header_row + offset, cells


def _generate_pending_facts(rng: Random, tables: dict):
    dimension_ids = [
        [row[0] for row in tables[dimension]][:4] for dimension in schema.DIMENSIONS
    ]
    for row_id in range(400):
        foreign_keys = (
            _pick(rng, valid_ids, [None, 999], 0.01) for valid_ids in dimension_ids
        )
        yield row_id, rng.randrange(60), *foreign_keys, _pick(
            rng, [*NUMBERS, None], NON_NUMBERS, 0.02
        )


def _generate_removal_requests():
    dimension_names = [
        *(dimension.name for dimension in schema.DIMENSIONS),
        "DIM_TEMPO",
        None,
    ]
    keys = ["unused", "unused", "2021-01", "2022-01", "OI", "oi", "SMP", "Horas", None]
    return (
        (request_id, *request)
        for request_id, request in enumerate(product(dimension_names, keys))
    )
