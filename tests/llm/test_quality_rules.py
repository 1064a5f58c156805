from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from lapsewatch.llm.corpus import read_table
from lapsewatch.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from lapsewatch.llm.quality_rules import (
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
)
from tests.llm.odd_texts import (
    EDGE_CASE_DOCS,
    assert_no_python_udfs,
    assert_rows,
    create_documents_df,
    create_df,
    generate_text,
    split_words,
)

NO_SYMBOLS = DecisionList((Rule((Condition("symbols_per_word", True, 0.5),), 9, 9),))
DOCS = [
    (1, "a b c a b c a\nsame\n \nsame\nsame \n\nsame\n \n#*$%&|<>!"),
    (2, "a a a a"),
    (3, "A b c a b c"),
    (4, " ".join(f"w{i % 75}" for i in range(100))),
    (5, " ".join(f"w{i % 74}" for i in range(100))),
    (6, generate_text(6, 49)),
    (7, generate_text(7, 50)),
    (8, generate_text(8, 80).replace(" ", "## ")),
    *EDGE_CASE_DOCS,
]


def brute_force_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    rule = "symbols_per_word > 0.5" if 2 * symbol_count > len(words) else None
    counts = (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *counts, base_failed, not base_failed and not rule, rule


def test_metrics_and_filter_results_match_brute_force(spark):
    docs_df = create_documents_df(spark, DOCS)
    expected = [brute_force_quality_metrics(*doc) for doc in DOCS]
    evaluated_df = evaluate_quality(docs_df, NO_SYMBOLS)
    assert_no_python_udfs(evaluated_df)
    assert_rows(evaluated_df, expected)
    filtered_df = filter_by_quality(docs_df, NO_SYMBOLS)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [doc for doc, row in zip(DOCS, expected) if row[-2]],
    )


def test_sequential_covering_learns_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    decision_list = learn_decision_list(
        features, true_labels ^ (rng.random(6000) < 0.03), 0.75
    )
    rule_masks = [
        np.all(
            [
                condition.holds(features[condition.statistic])
                for condition in rule.conditions
            ],
            axis=0,
        )
        for rule in decision_list.rules
    ]
    assert (np.any(rule_masks, axis=0) == true_labels).mean() > 0.99
    assert len(decision_list.rules) <= 6


def test_learned_rules_generalize_to_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_even = col("doc_id") % 2 == 0
    rules = learn_quality_rules(docs_df, labels_df.filter(is_even))
    evaluated_df = evaluate_quality(docs_df, rules).join(
        labels_df.filter(~is_even), "doc_id"
    )
    confusion_matrix = Counter(
        evaluated_df.filter("NOT base_failed").select("quality", "kept").collect()
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]


def test_handles_edge_case_labels_and_respects_max_labelled_rows(spark):
    low_quality_docs = [
        (i, generate_text(i, 60).replace(" ", "$$ ")) for i in range(0, 80, 2)
    ]
    docs_df = create_documents_df(
        spark,
        low_quality_docs
        + [(i, generate_text(i, 60)) for i in range(1, 80, 2)]
        + EDGE_CASE_DOCS,
    )
    rows = [(i, i % 2) for i in range(500)] + [(1, 0), (2, None), (None, 0), (9001, 0)]
    labels_df = create_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())
    [rule] = learn_quality_rules(docs_df, labels_df, max_labelled_rows=30).rules
    assert 5 < rule.bad == rule.covered < 30
    assert (
        learn_quality_rules(docs_df, labels_df.filter("quality = 1")) == DecisionList()
    )


def test_empty_input_returns_no_rules_and_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    rules = learn_quality_rules(
        docs_df, create_df(spark, [], doc_id=pa.int64(), quality=pa.int32())
    )
    assert rules == DecisionList() and evaluate_quality(docs_df, rules).isEmpty()
