"""Output tables with atomic commits, so an interrupted job never exposes partial results.

Each commit writes its data to a new subfolder. A JSON manifest then lists the subfolders that make
up the table, and readers use the latest manifest. Nothing is overwritten in place, so a write can
read from the table it replaces, and partially written subfolders are never visible.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, spark_partition_id, trunc
from pyspark.sql.types import StructType

from partcast.sources.folders import Folder, escape_glob

_VERSIONS_DIR = "_versions"
_DEFAULT_PARTITION = "all"
_N_SALT_BUCKETS = 4
_STREAM_LABEL_SEPARATOR = " of stream "

# Number of most recent commit labels retained when ``tidy`` is enabled.
LABELS_KEPT = 256

# Maps each partition value to its subfolders; an unpartitioned table has a single entry.
PartitionLayout = dict[str, list[str]]


class Partitioning(NamedTuple):
    """Partition spec for ``<name>=<value>`` folders; ``name`` must not be a table column."""

    name: str
    value: Column


def partition_by_month(date_col: str = "process_date") -> Partitioning:
    """Partition by the first day of the month, with a separate partition for null dates."""
    return Partitioning(
        "month", coalesce(trunc(date_col, "month").cast("string"), lit("undated"))
    )


def batch_label(stream_id: str, batch_id: int) -> str:
    """Build a micro-batch's commit label. A table with such a label rejects other streams."""
    return f"batch {batch_id}{_STREAM_LABEL_SEPARATOR}{stream_id}"


def save(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    return ResultTable(rows.sparkSession, path).replace(rows).read()


class _TableVersion(NamedTuple):
    """Table snapshot after commit ``number``, which added the folders in ``written``."""

    number: int
    labels: dict[str, int]
    schema: dict
    written: PartitionLayout
    layout: PartitionLayout


class ResultTable:
    """A versioned, file-based table that supports one writer at a time.

    Writes with a ``label`` are idempotent, so reruns and replayed micro-batches are safe.
    With ``partitioning``, individual partitions can be read and overwritten.
    With ``tidy``, only the latest labels are retained, and files written by this instance are
    deleted once the last two versions no longer use them; files from other runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partitioning: Partitioning | None = None,
        tidy: bool = False,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._folder = Folder(spark, self.path)
        self._partitioning = partitioning
        self._tidy = tidy
        self._format = file_format
        self._options = dict(options or {})
        self._newest_seen = _TableVersion(0, {}, {}, {}, {})
        self._own_files: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.n_changes() > 0

    def n_changes(self) -> int:
        """Return the number of commits."""
        return self._current().number

    def labels(self) -> list[str]:
        """Return the commit labels, oldest first."""
        return list(self._current().labels)

    def folders(self) -> list[str]:
        """Return the data folders of the current version, for external readers."""
        return self._paths(self._current().layout)

    def partitions(self) -> list[str]:
        """Return the sorted partition values of the current version."""
        return sorted(self._current().layout)

    def partitions_written(self, label: str) -> list[str]:
        """Return the partitions written by the commit with this label."""
        return list(self._version(self._current().labels[label]).written)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to ``partitions``."""
        version = self._current()
        layout = version.layout
        if partitions is not None:
            layout = {value: layout[value] for value in partitions if value in layout}
        return self._load(version, layout)

    def read_change(self, label: str) -> DataFrame:
        """Read the rows written by the commit with this label."""
        version = self._version(self._current().labels[label])
        return self._load(version, version.written)

    def replace(self, rows: DataFrame, label: str | None = None) -> ResultTable:
        """Overwrite the entire table with ``rows``."""
        return self._change(rows, label, lambda old, new: new)

    def replace_partitions(
        self,
        rows: DataFrame,
        label: str | None = None,
        partitions_to_clear: Collection[str] = (),
    ) -> ResultTable:
        """Overwrite only the partitions found in ``rows`` or listed in ``partitions_to_clear``."""
        cleared = {value: [] for value in partitions_to_clear}
        return self._change(rows, label, lambda old, new: old | cleared | new)

    def append(
        self, rows: DataFrame, label: str | None = None, *, arranged: bool = False
    ) -> ResultTable:
        """Append ``rows`` to the table.

        Set ``arranged`` to skip the shuffle when each task already holds few table partitions.
        """

        def append_folders(
            old: PartitionLayout, new: PartitionLayout
        ) -> PartitionLayout:
            return old | {
                value: old.get(value, []) + added for value, added in new.items()
            }

        return self._change(rows, label, append_folders, arranged)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], label: str | None = None
    ) -> ResultTable:
        """Insert ``rows``, replacing all existing rows that match on non-null ``keys``."""
        if self.exists():
            unmatched_df = self.read().join(rows.select(*keys), list(keys), "left_anti")
            rows = rows.unionByName(unmatched_df)
        return self.replace(rows, label)

    def compact(
        self,
        max_folders: int = 16,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> ResultTable:
        """Compact the newest folders of partitions exceeding ``max_folders``, applying ``combine``.

        An older folder is included only once the newer ones together reach its size, so small
        appends do not trigger a rewrite of a large table.
        """
        version, to_compact = self._current(), {}
        for value, folders in version.layout.items():
            if len(folders) > max_folders:
                sizes = [self._folder.size(name) for name in folders]
                start = max_folders * 3 // 4
                while start and sizes[start - 1] <= sum(sizes[start:]):
                    start -= 1
                to_compact[value] = folders[start:]

        def replace_folders(
            old: PartitionLayout, new: PartitionLayout
        ) -> PartitionLayout:
            return old | {
                v: old[v][: -len(stale)] + new.get(v, [])
                for v, stale in to_compact.items()
            }

        if not to_compact:
            return self
        return self._change(
            combine(self._load(version, to_compact)), None, replace_folders
        )

    def _change(
        self,
        rows: DataFrame,
        label: str | None,
        combine: Callable[[PartitionLayout, PartitionLayout], PartitionLayout],
        arranged: bool = False,
    ) -> ResultTable:
        current = self._current()
        if label in current.labels:
            return self
        stream_ids = {
            name.partition(_STREAM_LABEL_SEPARATOR)[2]
            for name in [*current.labels, label or ""]
        } - {""}
        if len(stream_ids) > 1:
            raise ValueError(
                f"{self.path} was filled under another checkpoint; "
                "restore that checkpoint, or start afresh in a new folder"
            )
        number = current.number + 1
        folder = f"v{number:06d}-{uuid.uuid4().hex[:12]}"
        written = self._write(rows, folder, arranged)
        labels = current.labels if label is None else current.labels | {label: number}
        if self._tidy:
            labels = dict(list(labels.items())[-LABELS_KEPT:])
        layout = combine(current.layout, written)
        new_version = _TableVersion(
            number, labels, rows.schema.jsonValue(), written, layout
        )
        self._folder.create_text(
            _version_file(number), json.dumps(new_version._asdict())
        )
        self._newest_seen = new_version
        if self._tidy:
            self._own_files |= {_version_file(number), folder, *_sub_folders(written)}
            self._remove_own_files(keep=(current, new_version))
        return self

    def _write(self, rows: DataFrame, folder: str, arranged: bool) -> PartitionLayout:
        path = f"{self.path}/{folder}"
        if self._partitioning is None:
            rows.write.save(path, self._format, **self._options)
            return {_DEFAULT_PARTITION: [folder]}
        name, value = self._partitioning
        if name in rows.columns:
            raise ValueError(
                f"the partitioning would take the place of the column {name}"
            )
        # Salting spreads each partition over a few tasks; AQE splits skewed partitions further.
        salted_df = rows.withColumns(
            {name: value, "_lane": spark_partition_id() % _N_SALT_BUCKETS}
        )
        output_df = (
            salted_df if arranged else salted_df.hint("rebalance", name, "_lane")
        )
        output_df.drop("_lane").write.save(
            path, self._format, partitionBy=name, **self._options
        )
        children = self._folder.names(folder)
        return {
            child.removeprefix(f"{name}="): [f"{folder}/{child}"] for child in children
        }

    def _remove_own_files(self, keep: Sequence[_TableVersion]) -> None:
        unused = set(self._own_files)
        for version in keep:
            in_use = _sub_folders(version.layout)
            parents = [name.partition("/")[0] for name in in_use]
            unused -= {_version_file(version.number), *in_use, *parents}
        for name in unused:
            self._folder.remove(name)
        self._own_files -= unused

    def _current(self) -> _TableVersion:
        manifests = self._folder.names(_VERSIONS_DIR)
        number = int(manifests[-1].removesuffix(".json")) if manifests else 0
        self._newest_seen = self._version(number)
        return self._newest_seen

    def _version(self, number: int) -> _TableVersion:
        if number == self._newest_seen.number:
            return self._newest_seen
        return _TableVersion(
            **json.loads(self._folder.read_text(_version_file(number)))
        )

    def _load(self, version: _TableVersion, layout: PartitionLayout) -> DataFrame:
        if not version.number:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(version.schema)
        escaped_paths = [escape_glob(path) for path in self._paths(layout)]
        return self.spark.read.load(
            escaped_paths, self._format, schema, **self._options
        )

    def _paths(self, layout: PartitionLayout) -> list[str]:
        return [f"{self.path}/{name}" for name in _sub_folders(layout)]


def _version_file(number: int) -> str:
    return f"{_VERSIONS_DIR}/{number:012d}.json"


def _sub_folders(layout: PartitionLayout) -> list[str]:
    return [name for names in layout.values() for name in names]
