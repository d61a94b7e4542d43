"""Tests for schema validation, result tables, change logs and delivery file parsing."""

from __future__ import annotations

import csv
import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from partcast.operators.series import fill_gaps
from partcast.sources import schemas
from partcast.sources.change_log import ChangeLog, keep_latest_by
from partcast.sources.folders import Folder
from partcast.sources.movement_text import HEADER, parse_movement_lines
from partcast.sources.result_table import ResultTable, partition_by_month
from tests.awkward import day
from tests.building import table


def test_conform_renames_and_casts(spark):
    row = ("007", 10, datetime(2022, 1, 2, 23), "m", Decimal("1.5"), "ignored")
    schema = (
        "ITEM string, PART_TYPE long, process_date timestamp_ntz, movement_id string, "
    )
    source_df = table(spark, [row], schema + "`qty.used` decimal(5, 1), note string")
    column_mapping = {"part_id": "item", "usage_qty": "qty.used"}
    result = schemas.conform_to_schema(source_df, schemas.MOVEMENTS, column_mapping)
    assert result.schema == schemas.MOVEMENTS
    assert result.collect() == [("007", 10, date(2022, 1, 2), "m", 1.5)]


def test_conform_reports_all_schema_mismatches(spark):
    with pytest.raises(
        schemas.SchemaError, match="part_id is int.*usage_qty is missing"
    ):
        schemas.conform_to_schema(table(spark, [], "part_id int"), schemas.MOVEMENTS)


def test_append_is_idempotent_per_label(spark, tmp_path):
    for label in ("a", "b", "a"):
        result_table = ResultTable(spark, str(tmp_path)).append(spark.range(3), label)
    assert result_table.read().count() == 6
    assert result_table.read_change("b").count() == 3


def test_failed_write_preserves_existing_data(spark, tmp_path):
    result_table = ResultTable(spark, str(tmp_path)).replace(spark.range(3))
    failing_expr = when(col("id") < 99, col("id")).otherwise(raise_error(lit("lost")))
    with pytest.raises(Exception, match="lost"):
        result_table.replace(
            spark.range(100).select(failing_expr.alias("id")), "second"
        )
    assert result_table.read().count() == 3
    assert result_table.replace(spark.range(5), "second").read().count() == 5


def test_replace_partitions_overwrites_only_affected_partitions(spark, tmp_path):
    schema = "process_date date, x int"
    result_table = ResultTable(spark, str(tmp_path), partitioning=partition_by_month())
    result_table.replace(table(spark, [(day(1), 1), (day(40), 1), (None, 1)], schema))
    result_table.replace_partitions(table(spark, [(day(41), 2), (None, 2)], schema))
    assert result_table.partitions() == ["2021-06-01", "2021-07-01", "undated"]
    assert set(result_table.read().collect()) == {(day(1), 1), (day(41), 2), (None, 2)}
    assert result_table.read(["undated", "1999-01-01"]).collect() == [(None, 2)]


def test_compaction_preserves_data_and_labels(spark, tmp_path):
    result_table = ResultTable(spark, str(tmp_path))
    for label in "abc":
        result_table.append(spark.range(2), label).compact(max_folders=2)
    assert len(result_table.folders()) == 1
    assert result_table.append(spark.range(2), "a").read().count() == 6


def test_change_log_stays_bounded_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("partcast.sources.result_table.LABELS_KEPT", 5)
    log = ChangeLog(spark, str(tmp_path), keep_latest_by(["id"]))
    log.update(spark.range(20_000).withColumn("value", lit(0)), "start")
    (base_folder,) = log.changes.folders()
    for batch_id in range(1, 19):
        log.update(
            table(spark, [(batch_id % 3, batch_id)], "id long, value int"),
            str(batch_id),
        )
    assert log.changes.labels() == ["14", "15", "16", "17", "18"]
    assert (
        log.changes.folders()[0] == base_folder and len(list(tmp_path.glob("v*"))) == 4
    )
    assert sorted(log.read().filter("id < 4").collect()) == [
        (0, 18),
        (1, 16),
        (2, 17),
        (3, 0),
    ]


def test_cleanup_preserves_files_from_other_runs(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    ResultTable(spark, str(tmp_path)).replace(spark.range(1))
    result_table = ResultTable(spark, str(tmp_path), tidy=True)
    for n_rows in range(2, 6):
        result_table.replace(spark.range(n_rows))
    versions = sorted(folder.name[:7] for folder in tmp_path.glob("v*"))
    assert versions == ["v000001", "v000004", "v000005"]
    assert (tmp_path / "notes.txt").exists() and result_table.read().count() == 5


def test_cleanup_retains_folders_with_active_partitions(spark, tmp_path):
    result_table = ResultTable(
        spark, str(tmp_path), partitioning=partition_by_month(), tidy=True
    )
    for days in ([1, 40], [41], [42], [43]):
        result_table.replace_partitions(
            table(spark, [(day(n),) for n in days], "process_date date")
        )
    assert sorted(folder.name[6] for folder in tmp_path.glob("v*")) == ["1", "3", "4"]
    assert sorted(result_table.read().collect()) == [(day(1),), (day(43),)]


def test_table_path_can_contain_glob_characters(spark, tmp_path):
    assert (
        ResultTable(spark, f"{tmp_path}/run [2]*")
        .replace(spark.range(3))
        .read()
        .count()
        == 3
    )


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ResultTable(spark, str(tmp_path)).read()


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("log/1", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("log/1", "second")
    assert folder.read_text("log/1") == "first"


def test_movement_lines_are_parsed_or_rejected_with_first_error(spark):
    # All lines, including the malformed ones, are synthetic test data.
    accepted = {
        ' 7; 010 ; 2024-02-29 23:59:59 ;"m" ; -1.50 ': (
            " 7",
            10,
            date(2024, 2, 29),
            '"m" ',
            -1.5,
        ),
        ";; ;;": (None, None, None, None, None),
        "a;999999999;0001-01-01;m;"
        + "9" * 18: ("a", 999_999_999, date(1, 1, 1), "m", 1e18),
    }
    bad_dates = [
        "2023-02-29",
        "0000-01-01",
        "1.2.2023",
        "2023-1-2",
        "2023-01-02 24:00:00",
    ]
    bad_usages = ["1,5", "1.", ".5", "+1", "1e3", "NaN", "9" * 19]
    rejected = {
        "bad_shape": ["\t", "a;10;2023-01-02;m", 'a;x;y;"m;n";1'],
        "bad_type": [
            f" {HEADER}",
            "a;-1;x;m;x",
            "a;1234567890;;;",
            "a;１０;;;",
            "a;10\u2028;;;",
        ],
        "bad_date": [f"a;10;{text};m;x" for text in bad_dates],
        "bad_usage": [f"a;10;;m;{text}" for text in bad_usages],
    }
    lines = [
        "",
        "  ",
        HEADER,
        *accepted,
        *(line for group in rejected.values() for line in group),
    ]
    parsed_df = parse_movement_lines(
        table(spark, [(line,) for line in lines], "value string")
    )
    assert parsed_df.collect() == [
        *(("ok", *values, None) for values in accepted.values()),
        *(
            (status, *[None] * 5, line)
            for status, group in rejected.items()
            for line in group
        ),
    ]
