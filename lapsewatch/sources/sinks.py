"""Report tables and CSV outputs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from lapsewatch.functions.dates import utc_month
from lapsewatch.sources.files import RecordStore

# Standard CSV options that round-trip strings, including leading and trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "timeZone": "UTC",
}

SCORE_EXPORT_SCHEMA = "proba_churn DOUBLE, y_true INT, user_id BIGINT, candidate STRING"

PREDICTION_LOG_SCHEMA = """
    timestamp TIMESTAMP, proba_churn DOUBLE, riesgo STRING, freq_180 BIGINT, spend_total DOUBLE,
    recency_days BIGINT, tenure_days BIGINT, region STRING, canal STRING, user_id BIGINT,
    request_id BIGINT, prediction_id BIGINT, model_version BIGINT, month DATE"""


def overwrite_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the Parquet table at ``folder/name`` with ``df`` and read it back."""
    path = f"{folder}/{name}"
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table."""
    writer = df.write.partitionBy(partition_col).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def _read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV output. Null and empty strings are not distinguished; both are read as empty."""
    return (
        spark.read.schema(schema)
        .options(multiLine="true", **CSV_OPTIONS)
        .csv(path)
        .fillna("")
    )


def export_scores(
    scored_df: DataFrame, folder: str, per_run: bool = False
) -> DataFrame:
    """Overwrite ``folder/holdout_scores`` with the scores and labels as CSV, and read them back.

    If ``per_run`` is set, the output is partitioned by ``run_id``.
    """
    path = f"{folder}/holdout_scores"
    partition_cols = ["run_id"] if per_run else []
    writer = scored_df.select(
        "proba_churn", "y_true", "user_id", "candidate", *partition_cols
    ).write
    writer = writer.partitionBy(partition_cols).options(
        partitionOverwriteMode="static", **CSV_OPTIONS
    )
    writer.csv(path, mode="overwrite")
    schema = SCORE_EXPORT_SCHEMA + (", run_id BIGINT" if per_run else "")
    return _read_csv(scored_df.sparkSession, path, schema)


def log_predictions(entries: DataFrame, path: str) -> None:
    """Append the materialized ``entries`` to the CSV prediction log, skipping any already logged.

    The log is partitioned by month, so a rerun is deduplicated only against the months it covers.
    Every file has a header row.
    """
    spark = entries.sparkSession
    month = utc_month("logged_at")
    if RecordStore(spark, path).exists():
        (months,) = entries.agg(collect_set(month)).first()
        existing_df = read_prediction_log(spark, path, months)
        entries = entries.join(existing_df, ["prediction_id", "logged_at"], "left_anti")
    output_df = entries.withColumns({"timestamp": col("logged_at"), "month": month})
    writer = output_df.select(StructType.fromDDL(PREDICTION_LOG_SCHEMA).names).write
    writer.partitionBy("month").options(**CSV_OPTIONS).csv(path, mode="append")


def read_prediction_log(
    spark: SparkSession, path: str, months: Sequence[date] | None = None
) -> DataFrame:
    """Read ``log_predictions`` output in the monitoring schema, optionally filtered by month."""
    entries = _read_csv(spark, path, PREDICTION_LOG_SCHEMA)
    if months is not None:
        entries = entries.filter(col("month").isin(months))
    return entries.withColumnRenamed("timestamp", "logged_at").drop("month")
