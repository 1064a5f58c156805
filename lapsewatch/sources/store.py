"""Parquet tables with atomic commits and optimistic concurrency control.

Each write goes to a new directory (a *part*) and becomes visible only once it is committed to the
table's journal. A failure before the commit leaves the table unchanged. If two writers conflict,
the later one fails with ``FileExistsError``. This module never deletes data; ``unused_folders``
lists the directories that can be cleaned up.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from copy import copy
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lapsewatch.sources.files import RecordStore, Journal, Record

# Each stored row is tagged with the sequence number of the load that wrote it.
_LOAD_COL = "_load"
_INITIAL_STATE = {
    "schema": None,
    "parts": [],
    "loads": 0,
    "progress": None,
    "hot_keys": [],
}
_HOT_KEY_FRACTION = 0.01
_NUM_SALTS = 256


class _StoredTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._journal = Journal(spark, f"{path}/_journal")
        self._pin: Record | None = None

    def pinned(self) -> Self:
        """Return a snapshot of the table for read-modify-write operations.

        The snapshot sees only its own later writes, and fails to commit if another writer has.
        """
        snapshot = copy(self)
        snapshot._pin = self._state()
        return snapshot

    def loads(self) -> int:
        """Return the number of committed writes."""
        return self._state()["loads"]

    def exists(self) -> bool:
        return self.loads() > 0

    def progress(self) -> Any:
        """Return the progress marker committed with the latest write."""
        return self._state()["progress"]

    def unused_folders(self) -> list[str]:
        """List directories orphaned by failed writes or old versions. The table must be idle."""
        referenced = {part.split("/")[0] for part in self._state()["parts"]} | {
            "_journal"
        }
        names = RecordStore(self.spark, self.path).names()
        return [f"{self.path}/{name}" for name in names if name not in referenced]

    def _state(self) -> Record:
        return self._pin or self._journal.last() or _INITIAL_STATE

    def _commit(self, state: Record) -> None:
        self._journal.append(state, number=state["loads"] - 1)
        self._pin = self._pin and state

    def _scan(self, state: Record, parts: Sequence[str]) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"No table has been stored at {self.path}.")
        reader = self.spark.read.schema(StructType.fromJson(state["schema"]))
        return reader.parquet(*(f"{self.path}/{part}" for part in parts))

    def _write(self, rows: DataFrame) -> str:
        part = f"part-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{part}")
        return part

    def _stage(self, rows: DataFrame, progress: Any, keep_earlier: bool) -> Record:
        """Write ``rows`` as an uncommitted part and return the table state to commit."""
        state = self._state()
        tagged_df = rows.withColumn(_LOAD_COL, lit(state["loads"]))
        return state | {
            "schema": tagged_df.schema.jsonValue(),
            "parts": [
                *(state["parts"] if keep_earlier else []),
                self._write(tagged_df),
            ],
            "base_parts": state.get("base_parts", 1) if keep_earlier else 1,
            "loads": state["loads"] + 1,
            "progress": progress,
        }


class AppendTable(_StoredTable):
    """An append-only table written in atomic loads, numbered from 0.

    Every ``fan_in`` parts of the same tier are compacted into one, which keeps the part count low
    even with streaming writes.
    """

    def __init__(self, spark: SparkSession, path: str, fan_in: int = 32):
        super().__init__(spark, path)
        self.fan_in = fan_in

    def append(self, rows: DataFrame, progress: Any = None) -> None:
        state = self._stage(rows, progress, keep_earlier=True)
        compaction_interval = self.fan_in
        while state["loads"] % compaction_interval == 0:
            retained_parts = state["parts"][: -self.fan_in]
            parts_to_compact = state["parts"][-self.fan_in :]
            state["parts"] = [
                *retained_parts,
                self._write(self._scan(state, parts_to_compact)),
            ]
            compaction_interval *= self.fan_in
        self._commit(state)

    def read(self, start: int = 0, stop: int | None = None) -> DataFrame:
        """Return the rows from loads ``start`` (inclusive) to ``stop`` (exclusive)."""
        state = self._state()
        in_range = col(_LOAD_COL).between(
            start, (state["loads"] if stop is None else stop) - 1
        )
        return self._scan(state, state["parts"]).filter(in_range).drop(_LOAD_COL)


class KeyedTable(_StoredTable):
    """A merge-on-read table in which an upserted row replaces all earlier rows with the same key.

    An upsert writes only the changed rows, which readers merge with the base. After ``max_upserts``
    upserts, compaction rewrites only the base files that contain an updated key. With
    ``max_upserts=1``, every upsert is compacted immediately and every read is a plain scan.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_upserts: int = 32
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.max_upserts = max_upserts

    def start_from(self, rows: DataFrame) -> None:
        """Reset the table to ``rows``. Unlike later writes, they may have duplicate or null keys.

        Hot keys are recorded so that readers can salt them to avoid skew.
        """
        state = self._stage(rows, None, keep_earlier=False)
        key_hashes = self._scan(state, state["parts"]).select(
            xxhash64(*self.key).alias("hash")
        )
        (state["hot_keys"],) = key_hashes.freqItems(["hash"], _HOT_KEY_FRACTION).first()
        self._commit(state)

    def replace(self, rows: DataFrame, progress: Any = None) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(self._stage(rows, progress, keep_earlier=False))

    def upsert(self, rows: DataFrame, progress: Any = None) -> DataFrame:
        """Upsert ``rows`` and return them as stored. Keys must be unique and non-null."""
        state = self._stage(rows, progress, keep_earlier=True)
        needs_compaction = len(state["parts"]) - state["base_parts"] >= self.max_upserts
        self._commit(self._folded(state) if needs_compaction else state)
        return self._scan(state, state["parts"][-1:]).drop(_LOAD_COL)

    def read(self) -> DataFrame:
        state = self._state()
        base, changes = self._layers(state)
        if changes is None:
            return base.drop(_LOAD_COL)
        return changes.unionByName(
            self._against(base, changes, state, "left_anti")
        ).drop(_LOAD_COL)

    def _layers(self, state: Record) -> tuple[DataFrame, DataFrame | None]:
        """Return the base rows and the latest uncompacted upsert for each key, if there are any."""
        num_base_parts = state.get("base_parts", 1)
        base = self._scan(state, state["parts"][:num_base_parts])
        upsert_parts = state["parts"][num_base_parts:]
        if not upsert_parts:
            return base, None
        changes = self._scan(state, upsert_parts)
        if len(upsert_parts) > 1:
            row_num = row_number().over(
                Window.partitionBy(self.key).orderBy(desc(_LOAD_COL))
            )
            changes = (
                changes.withColumn("_age", row_num).filter("_age = 1").drop("_age")
            )
        return base, changes

    def _folded(self, state: Record) -> Record:
        """Compact upserts into the base and return the new state. Its parts may be single files."""
        base, changes = self._layers(state)
        base_with_file = base.withColumn(
            "_file", substring_index("_metadata.file_path", "/", -2)
        )
        matched_df = self._against(base_with_file, changes, state, "left_semi")
        affected_files = {
            file for (file,) in matched_df.select("_file").distinct().collect()
        }
        if affected_files:
            unmatched_df = self._against(
                self._scan(state, sorted(affected_files)), changes, state, "left_anti"
            )
            changes = changes.unionByName(unmatched_df)
        base_files = {"/".join(path.split("/")[-2:]) for path in base.inputFiles()}
        parts = [*sorted(base_files - affected_files), self._write(changes)]
        return state | {"parts": parts, "base_parts": len(parts)}

    def _against(
        self, base: DataFrame, changes: DataFrame, state: Record, how: str
    ) -> DataFrame:
        """Join ``base`` to the changed keys, salting hot keys to avoid skew.

        Base rows are salted by file position, and each changed hot key is replicated to all salts.
        """
        changed_keys = changes.select(self.key)
        if not state["hot_keys"]:
            return base.join(changed_keys, self.key, how)
        is_hot = xxhash64(*self.key).isin(state["hot_keys"])
        position_hash = F.hash("_metadata.file_name", "_metadata.row_index")
        salted_base = base.withColumn(
            "_salt", when(is_hot, pmod(position_hash, _NUM_SALTS)).otherwise(0)
        )
        all_salts = sequence(lit(0), when(is_hot, _NUM_SALTS - 1).otherwise(0))
        salted_keys = changed_keys.withColumn("_salt", explode(all_salts))
        return salted_base.join(salted_keys, [*self.key, "_salt"], how).drop("_salt")
