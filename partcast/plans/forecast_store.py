"""Publish forecasts and archive every version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from partcast.functions.horizons import horizon_column_names, unpivot_horizons
from partcast.operators.baseline import PREDICTIONS, select_stored_predictions
from partcast.operators.scoring import BASELINE, CHALLENGER
from partcast.operators.submissions import with_horizon_totals
from partcast.settings import HORIZONS
from partcast.sources.result_table import ResultTable


def publish_forecasts(stored: DataFrame, forecast: DataFrame, path: str) -> DataFrame:
    """Upsert ``forecast`` into the table at ``path``, which starts as a copy of ``stored``.

    A part's new row replaces all its existing rows (``row_state`` is ``updated``) or is
    ``inserted``; all other rows are ``kept``. The upsert is atomic for readers.
    """
    target = ResultTable(stored.sparkSession, path)
    initial_rows = stored.select(
        "group_by_value", *PREDICTIONS, lit("kept").alias("row_state")
    )
    target.replace(initial_rows, "copy of the stored forecasts")
    existing_keys = (
        target.read()
        .select("group_by_value", lit("updated").alias("row_state"))
        .distinct()
    )
    updates = (
        forecast.select("part_id", *horizon_column_names("forecast", HORIZONS))
        .toDF("group_by_value", *PREDICTIONS)
        .join(existing_keys, "group_by_value", "left")
        .fillna({"row_state": "inserted"})
    )
    return target.upsert(updates, ["group_by_value"]).read()


def archive_forecasts(
    stored: DataFrame, forecast: DataFrame, paths: DataFrame, path: str, edition: str
) -> DataFrame:
    """Append the three sources to the archive at ``path``, unpivoted to one row per horizon.

    No rows are merged or dropped. Reruns are idempotent: each source is appended once per
    ``edition`` (for example, the forecast cutoff).
    """
    baseline = select_stored_predictions(stored, measure="forecast")
    sources = {
        "stored": baseline.withColumn("model_name", lit(BASELINE)),
        "totals": forecast.withColumn("model_name", lit(CHALLENGER)),
        "paths": with_horizon_totals(paths),
    }
    archive = ResultTable(stored.sparkSession, path)
    for name, df in sources.items():
        columns = ("model_name", "part_id", unpivot_horizons(HORIZONS, "forecast"))
        archive.append(
            df.select(lit(name).alias("source_name"), *columns), f"{edition}: {name}"
        )
    return archive.read()
