"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All stages but the last preserve the input
columns. The first stage drops null and empty texts; later stages pass them through. Deduplication
keeps one copy of duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from lapsewatch.llm.corpus import read_table
from lapsewatch.llm.decontamination import drop_contaminated
from lapsewatch.llm.jaccard_join import drop_near_duplicates
from lapsewatch.llm.packing import tokenize_and_split, pack_pieces
from lapsewatch.llm.quality_rules import filter_by_quality, learn_quality_rules
from lapsewatch.llm.queries import TOKENIZER
from lapsewatch.llm.secret_scan import (
    RandomnessModel,
    pattern_labelled_samples,
    redact_secrets,
)
from lapsewatch.llm.tokens import resolve_tokenizer_path
from lapsewatch.sources.workspace import materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the rules learned from the ``labels`` table."""
    return filter_by_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate group (5-word shingle Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an n-gram from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``."""
    redacted = redact_secrets(docs, RandomnessModel.fit(pattern_labelled_samples(docs)))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ids, their checksum and its position in a sequence."""
    pieces = tokenize_and_split(docs, resolve_tokenizer_path(TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
