"""Test export reconciliation against a reference implementation. All corruption is synthetic."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from partcast.cli import main
from tests.awkward import day
from tests.building import table

LINES_SCHEMA = "process_date date, part_id string, consumption double"


def series_to_lines(series: dict[str, list[float]]) -> list[tuple]:
    return [
        (day(day_number), part_id, float(amount))
        for part_id, amounts in series.items()
        for day_number, amount in enumerate(amounts, 1)
    ]


def reference_discrepancies(
    series: dict[str, list[float]], lines: list[tuple]
) -> list[tuple]:
    exported = defaultdict(lambda: defaultdict(list))
    for date, part_id, amount in lines:
        exported[part_id][date].append(amount)
    report = []
    for part_id in {*series, *exported}:
        expected = {
            day(day_number): amount
            for day_number, amount in enumerate(series.get(part_id, []), 1)
        }
        actual = exported[part_id]
        matched_dates, n_lines = expected.keys() & actual.keys(), sum(
            map(len, actual.values())
        )
        n_altered = sum(
            any(amount != expected[date] for amount in actual[date])
            for date in matched_dates
        )
        report.append(
            (
                part_id,
                n_lines,
                len(expected) - len(matched_dates),
                n_lines - len(matched_dates),
                n_altered,
            )
        )
    return sorted(report)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_export_verification_passes_for_edge_case_ids_and_empty_tables(
    spark, tmp_path, request, tables
):
    data_dir = request.getfixturevalue(tables)
    main(["export", "--data", data_dir, "--output", str(tmp_path), "--verify"])
    assert (tmp_path / "_SUCCESS").exists()


def test_reconcile_accepts_current_export_and_rejects_stale_export(
    spark, small_dir, tmp_path, capsys
):
    main(["export", "--data", small_dir, "--output", str(tmp_path)])
    main(["reconcile", str(tmp_path), "--data", small_dir])
    assert "matches the history" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(
            ["reconcile", str(tmp_path), "--data", small_dir, "--cutoff", "2023-03-23"]
        )
    assert "has 7 missing, 0 surplus and 0 altered" in capsys.readouterr().err
