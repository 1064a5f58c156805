"""The input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.sources.files import RecordStore

_BATCH_BYTES_PER_CORE = 256 * 2**20

_CSV_LINES_SCHEMA = "line_id BIGINT, file_name STRING, exported_at TIMESTAMP, line_no INT, raw_line STRING"
_REQUESTS_SCHEMA = (
    "request_id BIGINT, received_at TIMESTAMP, user_id BIGINT, body STRING"
)

SCHEMAS = {
    "shop_users": "user_id BIGINT, signup_date DATE, region STRING, canal STRING",
    "shop_orders": """
        user_id BIGINT, order_id STRING, order_date DATE, amount DECIMAL(18,2), category STRING,
        coupon_flag INT, loaded_at TIMESTAMP""",
    "user_csv_lines": _CSV_LINES_SCHEMA,
    "order_csv_lines": _CSV_LINES_SCHEMA,
    "sparse_requests": _REQUESTS_SCHEMA,
    "typed_requests": _REQUESTS_SCHEMA,
    "model_bundles": """
        model_version BIGINT, best_model_name STRING, trained_on DATE, deployed_at TIMESTAMP,
        feature_cols ARRAY<STRING>, threshold_top10 DOUBLE, baseline_pr_auc DOUBLE,
        baseline_recall DOUBLE,
        folds ARRAY<STRUCT<intercept: DOUBLE, scales: ARRAY<DOUBLE>, weights: ARRAY<DOUBLE>,
                           knots_x: ARRAY<DOUBLE>, knots_y: ARRAY<DOUBLE>>>""",
    "holdout_scores": """
        run_id BIGINT, candidate STRING, user_id BIGINT, raw_score DOUBLE, proba_churn DOUBLE,
        y_true INT""",
    "prediction_log": """
        prediction_id BIGINT, logged_at TIMESTAMP, proba_churn DOUBLE, riesgo STRING,
        freq_180 BIGINT, spend_total DOUBLE, recency_days INT, tenure_days INT, region STRING,
        canal STRING, user_id BIGINT, model_version BIGINT""",
    "service_log": """
        log_id BIGINT, ts TIMESTAMP, replica STRING, endpoint STRING, status INT,
        latency_ms DOUBLE, detail STRING""",
    "health_probes": "probe_id BIGINT, ts TIMESTAMP, replica STRING, http_status INT, body STRING",
}


@dataclass(frozen=True)
class Tables:
    """Reader for input tables stored at ``<folder>/<name>.parquet``, as a file or a directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive.

        Micro-batches are capped at ``files_per_batch`` if set, or else sized by the cluster's cores.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            num_cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE
            )
        relative_path = f"{name}.parquet"
        if RecordStore(self.spark, self.folder).has_file(relative_path):
            # The file source accepts a single file only if its path is a glob pattern.
            relative_path = f"{{{relative_path}}}"
        return reader.parquet(f"{self.folder}/{relative_path}")

    @property
    def users(self) -> DataFrame:
        return self.read("shop_users")

    @property
    def orders(self) -> DataFrame:
        return self.read("shop_orders")

    @property
    def predictions(self) -> DataFrame:
        return self.read("prediction_log")

    @property
    def releases(self) -> DataFrame:
        return self.read("model_bundles")
