"""Storage for small JSON records on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

Record = dict[str, Any]


class RecordStore:
    """A directory of immutable, atomically written JSON records."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._as_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._as_path(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        return self._files.isFile(self._child(name))

    def depth(self) -> int:
        """Return the number of path components from the file system root to this directory."""
        return self._files.makeQualified(self._as_path(self.path)).depth()

    def names(self) -> list[str]:
        statuses = self._files.listStatus(self._as_path(self.path))
        return sorted(status.getPath().getName() for status in statuses)

    def read(self, name: str) -> Record:
        stream = self._files.open(self._child(name))
        try:
            return json.loads(
                self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            )
        finally:
            stream.close()

    def create(self, name: str, record: Record) -> None:
        """Write a new record; raise ``FileExistsError`` if ``name`` already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record, allow_nan=False).encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} has already been written.")


class Journal:
    """A commit log numbered from 0. Appending a record commits the change it describes."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = RecordStore(spark, path)
        self._known_length = 0

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"

    def _lacks(self, number: int) -> bool:
        return not self._folder.has(self._name(number))

    def length(self) -> int:
        """Count records by binary search, since listing gets slower with every micro-batch."""
        start, probe_offset = self._known_length, 0
        while not self._lacks(start + probe_offset):
            probe_offset = 2 * probe_offset + 1
        num_new_records = bisect_left(
            range(start, start + probe_offset), True, key=self._lacks
        )
        self._known_length = start + num_new_records
        return self._known_length

    def head(self) -> tuple[int, Record | None]:
        """Return the next sequence number and the latest record, if any."""
        length = self.length()
        return length, self._folder.read(self._name(length - 1)) if length else None

    def last(self) -> Record | None:
        return self.head()[1]

    def records(self) -> list[Record]:
        return [
            self._folder.read(self._name(number)) for number in range(self.length())
        ]

    def append(self, record: Record, number: int | None = None) -> None:
        """Append a record. Given ``number`` from ``head``, fail if another writer appended since."""
        self._folder.create(
            self._name(self.length() if number is None else number), record
        )
