"""Spark session setup, partition sizing and shared storage for intermediate results."""

from __future__ import annotations

import atexit
import re
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# On-disk size of about 500,000 rows, whose keys fit comfortably in one task's memory.
BYTES_PER_TASK = 4 << 20
_MAX_TASKS = 50_000

# Configs that must be set before the session starts. The last three reduce planning time.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Defaults that apply unless already set by the cluster or the caller.
_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("partcast")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_CONF, **(conf or {})}).getOrCreate()
    for key, value in _DEFAULT_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="partcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for exploding a short list of literals."""
    return spark.range(1, numPartitions=1).drop("id")


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a JVM-backed DataFrame from a few driver-side rows, such as fitted coefficients."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a compute-heavy stage with a small input.

    Adaptive query execution (AQE) sizes a stage by its input, which leaves too few tasks for
    fitting models or densifying sparse series. Such stages use this fixed count instead. It is
    capped at twice the core count in local mode only, since a cluster may still add executors.
    """
    num_cores = spark.sparkContext.defaultParallelism
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_tasks = max(
        num_cores,
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return min(num_tasks, 2 * num_cores) if _is_local(spark) else num_tasks


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks needed to group ``df`` by high-cardinality keys.

    A task keeps all its keys in memory, and a file split or AQE-sized partition can hold millions
    of them. The count scales with the size of the source tables to keep the data per task
    constant. Falls back to ``task_count`` when the sources have no size statistics.
    """
    spark = df.sparkSession
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    if size_bytes >= sys.maxsize:
        return task_count(spark)
    return max(
        spark.sparkContext.defaultParallelism,
        min(size_bytes // BYTES_PER_TASK, _MAX_TASKS),
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into small partitions; grouping by them needs no further shuffle."""
    return df.repartition(estimate_task_count(df), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
