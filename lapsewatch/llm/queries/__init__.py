"""Predefined ``(spark, data_dir)`` reports that apply each operator to a full corpus table."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from lapsewatch.llm.chat_formatting import format_conversations
from lapsewatch.llm.corpus import read_table
from lapsewatch.llm.decontamination import find_contamination
from lapsewatch.llm.jaccard_join import JaccardJoin
from lapsewatch.llm.language_model import LanguageModel
from lapsewatch.llm.packing import tokenize_and_split, pack_pieces
from lapsewatch.llm.page_differencing import extract_main_text
from lapsewatch.llm.quality_rules import evaluate_quality, learn_quality_rules
from lapsewatch.llm.secret_scan import (
    RandomnessModel,
    find_secrets,
    pattern_labelled_samples,
)
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from lapsewatch.llm.tokens import resolve_tokenizer_path
from lapsewatch.llm.url_filters import (
    ALLOW,
    BLOCK,
    TemplateTree,
    UrlRule,
    classify_urls,
    looks_unwanted,
)

TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_reference_sql(name: str) -> str:
    """Read the DuckDB reference query for the report ``name`` from this package's directory."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with 4-word shingle Jaccard similarity >= 0.85."""
    docs = read_table(spark, data_dir, "documents")
    components = JaccardJoin(docs, shingle_words=4, threshold=0.85).components()
    return components.select("doc_id", "n_shingles", "component_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by crawl rules, falling back to the content of its URL template."""
    pages = read_table(spark, data_dir, "pages")
    tree = TemplateTree.fit(pages.withColumn("is_bad", looks_unwanted(col("html"))))
    return classify_urls(pages, URL_RULES, tree)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return their positions and checksums."""
    pieces = tokenize_and_split(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_shared")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a hash of its regex spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    model = RandomnessModel.fit(pattern_labelled_samples(docs))
    findings = find_secrets(docs, model, whole_matches=True)

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    pattern_spans = F.filter("spans", lambda span: span["kind"] != "random")
    return findings.select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("random"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    n_hit = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        col("n_words").cast("long"),
        n_hit.cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, applying the minimum-cost role repair."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = LanguageModel.fit(docs.filter(~held_out))
    scores = model.score_training_texts().unionByName(
        model.score(docs.filter(held_out))
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return evaluate_quality(docs, learn_quality_rules(docs, labels))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 50+ byte duplicates of earlier documents, and hash the remainder."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
