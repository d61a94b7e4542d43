"""Streaming ingestion of delivered movement text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from partcast.session import materialize
from partcast.sources.movement_text import parse_movement_lines
from partcast.sources.result_table import ResultTable
from partcast.sources.schemas import MOVEMENTS
from partcast.streaming.jobs import StreamJob, read_file_stream


def ingest_deliveries(spark: SparkSession, input_folder: str, folder: str) -> StreamJob:
    """Ingest each UTF-8 file in ``input_folder`` once into ``movements`` and ``quarantine``.

    Both tables record each row's ``source_file``. The result is their union, with a ``status``.
    """
    movements_table = ResultTable(spark, f"{folder}/movements", tidy=True)
    quarantine_table = ResultTable(spark, f"{folder}/quarantine", tidy=True)
    lines = read_file_stream(
        spark, input_folder, "value string", file_format="text"
    ).select("value", col("_metadata.file_path").alias("source_file"))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        parsed_df = materialize(parse_movement_lines(batch_df))
        is_valid = col("status") == "ok"
        movements_table.append(
            parsed_df.filter(is_valid).select(*MOVEMENTS.names, "source_file"), label
        ).compact()
        quarantine_table.append(
            parsed_df.filter(~is_valid).drop(*MOVEMENTS.names), label
        ).compact()

    def read_result() -> DataFrame:
        valid_df = movements_table.read().select(lit("ok").alias("status"), "*")
        return valid_df.unionByName(quarantine_table.read(), allowMissingColumns=True)

    return StreamJob(lines, folder, process_batch, read_result)
