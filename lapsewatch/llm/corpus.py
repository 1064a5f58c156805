"""Schemas and a reader for the tables of a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<base_path>/<name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_path}/{name}.parquet")
