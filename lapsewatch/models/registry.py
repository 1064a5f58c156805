"""A model registry that stores versioned bundles and tracks the current version."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from lapsewatch.concurrency import parallel_map
from lapsewatch.models.bundle import (
    Bundle,
    BundleError,
    load_bundle,
    read_manifest,
    read_profile,
    save_bundle,
)
from lapsewatch.operators.drift import PROFILE_SCHEMA
from lapsewatch.operators.layout import union_all
from lapsewatch.sources.files import Journal


class ModelRegistry:
    """An append-only directory of immutable model bundles.

    The latest journal record lists the committed versions and identifies the current one. A run
    that stops before writing its record publishes nothing. Commits use optimistic concurrency
    control and raise ``FileExistsError`` if another writer commits first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._journal = Journal(spark, f"{path}/_journal")

    def _state(self) -> tuple[dict[int, str], int | None, int]:
        """Return the folders by version, the current version and the next sequence number."""
        next_seq, record = self._journal.head()
        return (
            (dict(record["folders"]), record["current"], next_seq)
            if record
            else ({}, None, 0)
        )

    def _commit(self, folders: dict[int, str], current: int, next_seq: int) -> None:
        self._journal.append(
            {"folders": sorted(folders.items()), "current": current}, next_seq
        )

    def _paths(self) -> dict[int, str]:
        return {
            version: f"{self.path}/{folder}"
            for version, folder in self._state()[0].items()
        }

    def _save(self, bundle: Bundle) -> str:
        folder = f"v{bundle.model_version}-{uuid.uuid4().hex}"
        save_bundle(self.spark, bundle, f"{self.path}/{folder}")
        return folder

    def _missing(self, version: int | None) -> BundleError:
        description = (
            "model bundle"
            if version is None
            else f"model bundle with version {version}"
        )
        return BundleError(f"No {description} has been published at {self.path}.")

    def versions(self) -> list[int]:
        return sorted(self._state()[0])

    def current_version(self) -> int | None:
        return self._state()[1]

    def load(self, version: int | None = None) -> Bundle:
        """Load the given version, defaulting to the current one."""
        folders, current, _ = self._state()
        target_version = current if version is None else version
        if target_version not in folders:
            raise self._missing(version)
        return load_bundle(self.spark, f"{self.path}/{folders[target_version]}")

    def facts(self) -> DataFrame:
        """Return each version's name, training date and baseline metrics without loading models."""
        metadata_df = self.spark.createDataFrame(
            [read_manifest(self.spark, path) for path in self._paths().values()],
            """model_version BIGINT, best_model_name STRING, baseline_pr_auc DOUBLE,
               baseline_recall DOUBLE, trained_on STRING""",
        )
        return metadata_df.withColumn("trained_on", to_date("trained_on"))

    def profiles(self) -> DataFrame:
        """Return the union of all available training profiles, tagged with ``model_version``."""
        profile_dfs = [
            profile_df.withColumn("model_version", lit(version).cast("bigint"))
            for version, path in self._paths().items()
            if (profile_df := read_profile(self.spark, path)) is not None
        ]
        schema = f"{PROFILE_SCHEMA}, model_version BIGINT"
        return (
            union_all(profile_dfs)
            if profile_dfs
            else self.spark.createDataFrame([], schema)
        )

    def adopt(self, bundles: Iterable[Bundle]) -> None:
        """Import externally released bundles under their own versions, skipping existing versions.

        If an imported version is the highest in the registry, it becomes current.
        """
        folders, current, next_seq = self._state()
        new_bundles = {
            b.model_version: b for b in bundles if b.model_version not in folders
        }
        added = dict(
            zip(new_bundles, parallel_map(self.spark, self._save, new_bundles.values()))
        )
        if added:
            latest = max(folders | added)
            self._commit(
                folders | added, latest if latest in added else current, next_seq
            )

    def publish(self, bundle: Bundle) -> Bundle:
        """Publish and activate a bundle as the next version if it reloads and passes a smoke test.

        Returns the bundle as loaded from the registry.
        """
        folders, _, next_seq = self._state()
        version = max(folders, default=0) + 1
        folder = self._save(replace(bundle, model_version=version))
        loaded_bundle = load_bundle(self.spark, f"{self.path}/{folder}")
        loaded_bundle.smoke_test(self.spark)
        self._commit(folders | {version: folder}, version, next_seq)
        return loaded_bundle

    def activate(self, version: int) -> None:
        """Set a registered version as the current version."""
        folders, current, next_seq = self._state()
        if version not in folders:
            raise self._missing(version)
        if version != current:
            self._commit(folders, version, next_seq)

    def roll_back(self) -> int:
        """Activate and return the next lower version, or the current one if it is the lowest."""
        folders, current, _ = self._state()
        if current is None:
            raise self._missing(None)
        target_version = max(
            (version for version in folders if version < current), default=current
        )
        self.activate(target_version)
        return target_version
