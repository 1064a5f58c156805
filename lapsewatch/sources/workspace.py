"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode may leave it unset."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or checkpoint_dir
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_CONF} to a folder shared by the cluster."
                )
            folder = tempfile.mkdtemp(prefix="lapsewatch-")
        if not checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to reliable storage so that executor loss cannot change its rows."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like ``materialize``, but write compressed Parquet, which suits large or wide results.

    Readers get column and partition pruning, and Spark removes the upstream shuffle files as soon
    as the write completes, so they do not accumulate on disk during a long job.
    """
    return _write(df, new_run_path(df.sparkSession, name), partition_by)


@contextmanager
def held_aside(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``materialize_to_parquet``, but delete the output when the ``with`` block exits."""
    spark = df.sparkSession
    path = new_run_path(spark, name)
    materialized_df = _write(df, path)
    try:
        yield materialized_df
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _write(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
