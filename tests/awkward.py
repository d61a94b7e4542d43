"""Small synthetic test dataset covering the data quality issues found in real exports."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from partcast.settings import CUTOFF, HISTORY_START, HOLDOUT_END
from partcast.sources import schemas
from partcast.sources.movement_text import HEADER

SCHEMAS = {
    "movements": schemas.MOVEMENT_EXPORT,
    "movement_lines": (
        StructType()
        .add("line_id", LongType())
        .add("file_name", StringType())
        .add("line_text", StringType())
    ),
    "stored_forecasts": StructType(
        [*schemas.STORED_FORECASTS, StructField("stored_at", TimestampNTZType())]
    ),
    "challenger_forecasts": schemas.CHALLENGER_FORECASTS,
    "forecast_paths": schemas.FORECAST_PATHS,
    "pin_list": schemas.PIN_LIST,
    "run_settings": schemas.RUN_SETTINGS,
}

BOUNDARY_DAYS = [0, 1, 641, 642, 671, 672, 731, 732]
EDGE_CASE_IDS = [
    "7",
    "007",
    " 7",
    "7 ",
    "k",
    "K",
    "",
    'a;3/4"',
    "two\nlines",
    "Ü",
    "Ü",
    "null",
]


def day(day_number: int) -> date:
    """Convert a day number to a date; the default history covers days 1 to 641."""
    return HISTORY_START + timedelta(days=day_number - 1)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``folder``; those missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    movements = _make_movements(rng)
    part_ids = [*sorted({row[0] for row in movements if row[0] is not None}), "unknown"]
    challenger = [
        (part_id, *sorted(rng.choices(range(400), k=3))) for part_id in part_ids
    ]
    return {
        "movements": movements,
        "movement_lines": _make_movement_lines(rng),
        "stored_forecasts": _make_stored_forecasts(rng, part_ids),
        "challenger_forecasts": rng.sample(challenger, len(part_ids) - 3),
        "forecast_paths": _paths(rng, part_ids),
        "pin_list": [
            (pin,) for pin in ["007", "007", "", None, "unknown", "49 rows", "50 rows"]
        ],
        "run_settings": _make_run_settings(),
    }


def _make_movements(rng: random.Random) -> list[tuple]:
    rows = []

    def add_movement(part_id, day_number, usage, movement_id="m", part_type=10):
        delay = (
            rng.choice([0, 0, 0, 0, 0, 0, 1, 7, 8, 60, -2]) if day_number < 700 else 0
        )
        loaded_at = datetime.combine(
            day(min(day_number + delay, 700)), time(rng.choice([0, 0, 23]))
        )
        rows.append(
            (part_id, part_type, day(day_number), movement_id, usage, loaded_at, None)
        )

    for part_id in [*EDGE_CASE_IDS, None]:
        for _ in range(rng.randint(100, 160)):
            day_number = rng.choice([rng.randint(-20, 750)] * 9 + BOUNDARY_DAYS)
            movement_id = rng.choice([None, "", "m", "M", "m ", "n"])
            usage = rng.choice([None, 0.0, -4.0, 0.1, 0.25, 1.0, 2.0, 3.5, 40.0])
            for _ in range(rng.choice([1, 1, 1, 3])):
                add_movement(
                    part_id,
                    day_number,
                    usage,
                    movement_id,
                    rng.choice([10] * 8 + [20, None]),
                )
    demand_patterns = {
        "constant": [(n, 1000.1) for n in range(1, 732)],
        "smooth": [(n, 5.0 + n % 3) for n in range(1, 732) if n % 7],
        "erratic": [(n, 1.0 + 50 * (n % 9 == 0)) for n in range(1, 732)],
        "only zeros": [(n, 0.0) for n in range(1, 732, 10)],
        "only returns": [(n, -1.5) for n in range(1, 732, 10)],
        "one day": [(300, 8.0)] * 60,
        "first and last day": [(1, 8.0), (641, 8.0)] * 30,
        "before history": [(-5, 1.0)] * 60,
        "holdout only": [(n, 2.0) for n in range(642, 702)],
        "late start": [(n, 3.0) for n in range(620, 700)],
        "same each month": [(n, 2.0) for n in range(732) if day(n).day < 4],
        "twin a": [(n, float(n % 11)) for n in range(1, 732, 9)],
        "twin b": [(n, float(n % 11)) for n in range(1, 732, 9)],
        "typing error": [(n, 0.1) for n in range(1, 732, 8)] + [(100, 1e7), (650, 1e7)],
        "49 rows": [(n, 1.0) for n in range(620, 669)],
        "50 rows": [(n, 1.0) for n in range(620, 670)],
        "no usage in history": [(5, None), (700, None)] + [(800, 1.0)] * 50,
    }
    for part_id, series in demand_patterns.items():
        for day_number, usage in series:
            add_movement(part_id, day_number, usage)
    for day_number in range(1, 732, 20):
        for movement_id, usage in {"a": 0.1, "b": 0.2, "c": -0.3}.items():
            add_movement("cancels out", day_number, usage, movement_id)
        add_movement("other type", day_number, 1.0, part_type=20)
    for outlier_date in (None, date(1970, 1, 1), date(2099, 12, 31)):
        rows.append(
            ("007", 10, outlier_date, "m", 5.0, datetime(2023, 3, 17), "two\nlines")
        )
    rng.shuffle(rows)
    return rows


def _make_movement_lines(rng: random.Random) -> list[tuple]:
    field_values = [
        ["007", " 7 ", "", '"a', "Ü"],
        ["10", " 10 ", "", "010", "ten"],
        [
            "2023-09-01",
            " 2023-09-01 23:59:59",
            "",
            "0001-01-01",
            "2023-02-30",
            "1.9.2023",
        ],
        ["m", "", " ", "m;n"],
        ["1", "-0.50 ", "", "1,5"],
    ]
    lines = [";".join(map(rng.choice, field_values)) for _ in range(300)] + [
        "",
        " ",
        HEADER,
        "cut;1",
    ]
    return [
        (line_id, f"{line_id % 3}.csv", line) for line_id, line in enumerate(lines * 2)
    ]


def _make_stored_forecasts(rng: random.Random, part_ids: list[str]) -> list[tuple]:
    rows = []
    for part_id in [*part_ids, None]:
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            values = [
                rng.choice([None, -3.0, 2.5, *[rng.uniform(0, 300)] * 12])
                for _ in "123"
            ]
            rows += [(part_id, *values, None)] * rng.choice([1, 1, 2])
    return rows


def _paths(rng: random.Random, part_ids: list[str]) -> list[tuple]:
    invalid_paths = [
        None,
        [1.0, None],
        [None],
        [math.nan],
        [2.0, math.inf],
        [-math.inf, None],
    ]
    edge_case_paths = [[], [0.25] * 90, [-1.0] * 40, [1.0] * 90 + [None, math.nan]]
    rows = []
    for model in ("first", "First", "second"):
        for part_id in rng.choices([*part_ids, None], k=45):
            typical_path = [rng.uniform(0, 3) for _ in range(90)]
            path = rng.choice([typical_path] * 20 + invalid_paths + edge_case_paths * 2)
            rows.append((model, part_id, datetime(2023, 3, rng.choice([14, 15])), path))
    rows.append(("lone", "smooth", datetime(2023, 3, 1), [5.0] * 90))
    rng.shuffle(rows)
    return [(submission_id, *row) for submission_id, row in enumerate(rows)]


def _make_run_settings() -> list[tuple]:
    default_dates = HISTORY_START, CUTOFF, HOLDOUT_END
    runs = [
        (*default_dates, None, None, 50),
        (*default_dates, 0, [], 50),
        (*default_dates, 4, ["007", "007", None, "unknown", ""], 1),
        (*default_dates, 1, ["7", "007"], 50),
        (*default_dates, 5, [], 2_000_000_000),
        (CUTOFF, CUTOFF, day(642), None, [], 50),
        (date.min, CUTOFF, date.max, None, [], 50),
        (*default_dates, -1, [], 50),
        (*default_dates, 5, [], 0),
        (*default_dates, 5, [], None),
        (HISTORY_START, CUTOFF, CUTOFF, 5, [], 50),
        (None, CUTOFF, HOLDOUT_END, 5, [], 50),
    ]
    return [(run_id, *run) for run_id, run in enumerate(runs, -1)]
