"""Utilities for metadata files on any file system accessible to the Spark session."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_SETTINGS_FILE = "_settings.json"
# Object stores implement a rename as a copy, so run renames concurrently.
_MAX_CONCURRENT_RENAMES = 32


def escape_glob(path: str) -> str:
    """Escape glob characters; Spark treats paths as globs on read but as literals on write."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """Thin wrapper around the Hadoop FileSystem API for metadata; never reads table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, child: str) -> bool:
        """Return whether the child file or folder exists."""
        return self._files.exists(self._path(child))

    def size(self, child: str) -> int:
        """Return the size of a child folder in bytes."""
        return self._files.getContentSummary(self._path(child)).getLength()

    def names(self, child: str) -> list[str]:
        """Return the sorted non-hidden names in a child folder, or ``[]`` if it is missing."""
        if not self.exists(child):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(child))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, child: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path(child))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, child: str, text: str) -> None:
        """Create a text file atomically; raise if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, child)

    def claim(self, settings: Mapping[str, object]) -> None:
        """Store the job's settings on first use; raise if they differ from the stored ones."""
        requested = {name: str(value) for name, value in settings.items()}
        if not self.exists(_SETTINGS_FILE):
            self.create_text(_SETTINGS_FILE, json.dumps(requested))
        stored = json.loads(self.read_text(_SETTINGS_FILE))
        for name, value in requested.items():
            if stored.get(name) != value:
                raise ValueError(
                    f"{self.path} belongs to a run with another {name}: "
                    f"{stored.get(name)}, not {value}"
                )

    def move(self, child: str, new_name: str) -> None:
        """Rename a child; raise if the target already exists."""
        target = self._path(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._path(child), target
        ):
            raise FileExistsError(target.toString())

    def move_all(self, new_names: Mapping[str, str]) -> None:
        """Rename children concurrently. On failure, wait for in-flight renames before raising."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(self.move, new_names, new_names.values()))

    def remove(self, child: str) -> None:
        """Delete a child recursively."""
        self._files.delete(self._path(child), True)

    def discard(self, child: str) -> None:
        """Delete a child on a best-effort basis, so a cleanup error does not fail the job."""
        with suppress(Py4JJavaError):
            self.remove(child)

    def _path(self, child: str):
        return self._path_class(self._root, child)
