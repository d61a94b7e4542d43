"""Read file streams and process their micro-batches with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from partcast.session import materialize, create_literal_df
from partcast.sources.folders import Folder
from partcast.sources.result_table import batch_label


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
    max_file_age_days: int = 36_500,
) -> DataFrame:
    """Stream files from ``folder`` and its subfolders, oldest first.

    Spark tracks file names for ``max_file_age_days`` and skips files older than that, relative to
    the newest file. The default skips nothing; lower it for sources with millions of files.
    """
    options = {"recursiveFileLookup": True, "maxFileAge": f"{max_file_age_days}d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    return spark.readStream.load(folder, file_format, schema, **options)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and result reader.

    On restart, Spark uses the checkpoint in ``folder`` to replay an unfinished batch under the same
    ID. ``apply`` labels its commits with that ID, which makes them idempotent.
    The tables reject a new checkpoint, since its batches would duplicate or skip rows.
    """

    stream: DataFrame
    folder: str
    apply: Callable[[DataFrame, str], object]
    read: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query, with a trigger such as ``processingTime="5 minutes"``."""
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._handle)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(availableNow=True).awaitTermination()
        try:
            return self.read()
        except FileNotFoundError:
            empty_df = create_literal_df(
                self.stream.sparkSession, [], self.stream.schema.simpleString()
            )
            self.apply(empty_df, "before the first batch")
            return self.read()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # An aggregation commits its state only when its output is computed. That must happen
        # exactly once, even if ``apply`` reads the batch twice or skips it as already committed.
        is_stateful = self.output_mode != "append"
        metadata = json.loads(
            Folder(batch_df.sparkSession, self.folder).read_text("checkpoint/metadata")
        )
        self.apply(
            materialize(batch_df) if is_stateful else batch_df,
            batch_label(metadata["id"], batch_id),
        )
