"""Evaluate document quality with interpretable rules learned from labelled documents.

The features and rules are built-in Spark expressions, so evaluation is a single scan with no
shuffle or Python UDFs. Words are split on ASCII whitespace, and a null text has no words.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    col,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from lapsewatch.llm.columns import indices, pushdown_barrier, text_or_empty
from lapsewatch.llm.decision_list import DecisionList, learn_decision_list

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LABELLED_ROWS = 10_000
MIN_PRECISION = 0.75

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = greatest(size(words) - 2, lit(0))
    shifted = (
        F.slice(words, start, n_trigrams).alias(f"w{start}") for start in (1, 2, 3)
    )
    return sort_array(arrays_zip(*shifted, indices(0, n_trigrams).alias("place")))


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_previous(i: Column) -> Column:
        curr, prev = trigrams[i], trigrams[i - 1]
        return (
            (curr["w3"] == prev["w3"])
            & (curr["w2"] == prev["w2"])
            & (curr["w1"] == prev["w1"])
        )

    def get_word_positions(i: Column) -> Column:
        return array(
            *(trigrams[i - lag]["place"] + n for lag in (0, 1) for n in range(3))
        )

    duplicate_indices = F.filter(indices(1, size(trigrams)), equals_previous)
    return size(
        array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
    )


def _compute_text_counts(docs: DataFrame, passthrough: Column) -> DataFrame:
    """Return each text's counts and ``passthrough`` as ``carried``. Spark prunes unused counts."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = docs.select(
        passthrough.alias("carried"), text_or_empty().alias("text")
    ).withColumns(
        {
            "words": regexp_extract_all(text, lit(r"\S+"), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
        }
    )

    def count_chars(pattern: str) -> Column:
        return length(array_join(regexp_extract_all(text, lit(f"{pattern}+"), 0), ""))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_digits": count_chars(r"\d"),
        "n_sentence_marks": count_chars("[.!?]"),
    }
    with_trigrams = tokenized.withColumn("windows", _sorted_trigrams(words))
    return with_trigrams.select(
        "carried", *(n.cast("long").alias(name) for name, n in counts.items())
    )


def _statistics() -> dict[str, Column]:
    """Return the feature expressions available to rules, keyed by name."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(col(denominator), lit(1))

    return {
        "n_words": col("n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "sentence_marks_per_word": ratio("n_sentence_marks", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
    }


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    min_precision: float = MIN_PRECISION,
) -> DecisionList:
    """Learn rules that reject documents similar to those with ``quality`` 0 in ``labels``.

    Rules are fitted on at most ``max_labelled_rows`` labelled documents, sampled by a hash of the
    id, excluding those that the base rules already reject. Null labels are ignored, and conflicting
    labels resolve to the highest quality. The list is empty unless both classes are present.
    """
    valid_labels = labels.filter(col("quality").isNotNull()).select("doc_id", "quality")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("quality") == 0).alias("bad")
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_labelled_rows
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )

    feature_exprs = _statistics()
    features = _compute_text_counts(labelled_docs, struct("doc_id", "bad")).select(
        pushdown_barrier(
            xxhash64("carried.doc_id").alias("draw"),
            col("carried.bad").alias("bad"),
            _fails_base_rules().alias("base_failed"),
            *(expr.alias(name) for name, expr in feature_exprs.items()),
        )
    )
    # Limit again so that the row cap holds even with duplicate document ids.
    train_set = (
        features.filter("NOT base_failed")
        .orderBy(*features.columns)
        .limit(max_labelled_rows)
    )
    matrix = np.array(train_set.collect(), float).reshape(-1, len(train_set.columns))
    columns = dict(zip(train_set.columns, matrix.T))
    train_features = {name: columns[name] for name in feature_exprs}
    return learn_decision_list(train_features, columns["bad"] > 0, min_precision)


def _apply_rules(
    docs: DataFrame, passthrough: Column, rules: DecisionList
) -> DataFrame:
    result_cols = {
        "base_failed": _fails_base_rules(),
        "rule": rules.first_match(_statistics()),
    }
    evaluated = _compute_text_counts(docs, passthrough).withColumns(result_cols)
    return evaluated.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, the base counts, ``base_failed``, ``kept`` and ``rule`` per input row.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words covered by a repeated trigram. The base rules reject a text with fewer than 50 words
    (including null or empty text) or with more than half of its words repeated. ``rule`` is the
    first learned rule that rejects the text. A text is kept if no rule rejects it.
    """
    evaluated = _apply_rules(docs, col("doc_id"), rules)
    result_cols = pushdown_barrier(*BASE_COUNTS, "base_failed", "kept", "rule")
    return evaluated.select(col("carried").alias("doc_id"), result_cols)


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with all input columns."""
    evaluated = _apply_rules(docs, struct("*"), rules).select(
        "carried", pushdown_barrier("kept")
    )
    return evaluated.filter("kept").select("carried.*")
