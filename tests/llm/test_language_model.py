import math
import zlib
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm import language_model, queries
from lapsewatch.llm.language_model import LanguageModel
from lapsewatch.llm.maxent import Architecture, Weights, WordWeights
from lapsewatch.llm.word_tree import WordTree
from tests.helpers import index_by_key, records, read_rows
from tests.llm.odd_texts import EDGE_CASE_DOCS, create_documents_df, lower, split_words

TINY_ARCHITECTURE = Architecture(width=4, hash_rows=211)


def tokenize(text):
    return [*split_words(lower(text)), None]


def compute_unigram_stats(text, counts: Counter, total: int):
    own = [counts[token] for token in tokenize(text)]
    score = sum(
        math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1))) for count in own
    )
    return len(own), sum(count > 0 for count in own), score


@pytest.fixture
def weights():
    draw = np.random.default_rng(0)
    start = Weights.of_unigrams(
        TINY_ARCHITECTURE, draw.random(TINY_ARCHITECTURE.slots) + 0.1
    )
    return replace(
        start, table=draw.normal(0, 0.5, TINY_ARCHITECTURE.shape).astype(np.float32)
    )


def test_the_next_slot_has_a_total_probability_of_one(weights):
    texts = np.array([[3, 9, 1, last] for last in range(TINY_ARCHITECTURE.slots)])
    scores = weights.log10_probabilities(texts.ravel(), np.full(len(texts), 4))
    assert (10 ** scores[3::4]).sum() == pytest.approx(1, abs=1e-5)


def test_feature_counts_give_the_gradient_of_the_log_likelihood(weights):
    draw = np.random.default_rng(1)
    text = draw.integers(0, TINY_ARCHITECTURE.slots, 200), np.array([1, 120, 79])
    direction = draw.normal(0, 0.01, TINY_ARCHITECTURE.shape).astype(np.float32)
    up, down = (
        replace(weights, table=weights.table + change).log10_probabilities(*text).sum()
        for change in (direction, -direction)
    )
    observed, expected = weights.count_features(*text)
    slope = ((observed - expected) * direction).sum()
    assert (up - down) / 2 * math.log(10) == pytest.approx(slope, rel=0.01)


@pytest.mark.usefixtures("as_if_large")
def test_word_order_and_skips_are_learned_and_odd_rows_scored(spark):
    train = [(i, "left x right up x down " * 40) for i in range(40)] + EDGE_CASE_DOCS[
        :6
    ]
    model = LanguageModel.fit(
        create_documents_df(spark, train), TINY_ARCHITECTURE, updates=3
    )
    openings = ("left x right", "left x down", "right x left")
    docs = [
        *((i, f"{opening} up x down") for i, opening in enumerate(openings, 1)),
        *EDGE_CASE_DOCS,
    ]
    rows = records(model.score(create_documents_df(spark, docs)))

    scores = {row["doc_id"]: row["score"] for row in rows}
    assert scores[1] > scores[2] + 0.5 and scores[1] > scores[3] + 0.5
    assert all(-math.inf < score < 0 for score in scores.values())
    counts = Counter(token for _, text in train for token in tokenize(text))
    found = sorted(
        (row["n_tokens"], row["n_known"], row["unigram_score"]) for row in rows
    )
    expected = sorted(
        compute_unigram_stats(text, counts, counts.total()) for _, text in docs
    )
    assert np.array(found) == pytest.approx(np.array(expected), rel=1e-10)


def test_rare_words_with_one_ending_predict_each_other(spark):
    pairs = [(f"ask{n}ing", f"tell{n}ing") for n in range(30)]
    train = [(i, " ".join(pairs[i % 30])) for i in range(3_000)]
    train.append((-1, "a b c d e f g h " * 200))
    model = LanguageModel.fit(
        create_documents_df(spark, train), TINY_ARCHITECTURE, updates=3
    )
    seen = [f"{first} {second}" for first, second in pairs]
    crossed = [f"{pairs[n - 1][0]} {second}" for n, (_, second) in enumerate(pairs)]
    rows = index_by_key(
        model.score(create_documents_df(spark, enumerate(seen + crossed))), "doc_id"
    )
    assert all(rows[n]["score"] > rows[30 + n]["score"] + 0.5 for n in range(30))


@pytest.fixture
def word_weights():
    draw = np.random.default_rng(2)
    slots, counts = np.divmod(np.arange(TINY_ARCHITECTURE.slots * 3), 3)
    tree = WordTree.of(slots, counts**5, draw.integers(1, 9, len(slots)))
    return WordWeights.of_unigrams(TINY_ARCHITECTURE, tree)


def test_all_words_start_at_their_counts_and_keep_a_total_probability_of_one(
    word_weights,
):
    words = np.arange(word_weights.tree.bounds[-1])
    texts = np.array([[30, 90, 10, last] for last in words]).ravel(), np.full(
        len(words), 4
    )
    masses = word_weights.tree.counts_of(words) + 0.5
    start = 10 ** word_weights.log10_probabilities(*texts)[3::4]
    assert start == pytest.approx(masses / masses.sum(), rel=1e-4)
    word_weights.move(np.random.default_rng(3).normal(0, 0.5, word_weights.size))
    assert sum(10 ** word_weights.log10_probabilities(*texts)[3::4]) == pytest.approx(
        1, abs=1e-5
    )


def test_feature_counts_give_the_gradient_for_whole_words(word_weights):
    weights = word_weights
    draw = np.random.default_rng(4)
    weights.move(draw.normal(0, 0.5, weights.size))
    text = draw.integers(0, weights.tree.bounds[-1], 200), np.array([1, 120, 79])
    totals = np.zeros((2, weights.size), np.float32)
    weights.count_features(*text, totals)
    direction = draw.normal(0, 0.01, weights.size)
    weights.move(direction)
    up = weights.log10_probabilities(*text).sum()
    for start in range(0, weights.size, 5_000):
        weights.move(-2 * direction[start : start + 5_000], start)
    down = weights.log10_probabilities(*text).sum()
    slope = (totals[0] - totals[1]) @ direction
    assert (up - down) / 2 * math.log(10) == pytest.approx(slope, rel=0.01)


def test_a_node_is_cut_once_however_many_words_lie_below_it(monkeypatch):
    tree = WordTree.of(np.array([0]), np.array([1]), np.array([1024]))
    asked, mass_below = [], WordTree._mass_below

    def note_and_answer(self, words):
        asked.append(len(words))
        return mass_below(self, words)

    monkeypatch.setattr(WordTree, "_mass_below", note_and_answer)
    paths = tree.paths(np.arange(1024))
    assert list(paths.rightward.reshape(-1, 10) @ 2 ** np.arange(10)[::-1]) == list(
        range(1024)
    )
    assert sum(asked) == 3 * 1023


def test_batch_sizes_change_neither_scores_nor_counts(word_weights, monkeypatch):
    weights = word_weights
    draw = np.random.default_rng(5)
    weights.move(draw.normal(0, 0.5, weights.size))
    text = draw.integers(0, weights.tree.bounds[-1], 200), np.array([1, 2, 118, 79])
    at_once, in_parts = np.zeros((2, 2, weights.size), np.float32)
    scores = weights.log10_probabilities(*text)
    weights.count_features(*text, at_once)
    for name, size in (
        ("_TOKENS_AT_ONCE", 11),
        ("_SCORES_AT_ONCE", 7),
        ("_CHOICES_AT_ONCE", 3),
    ):
        monkeypatch.setattr(f"lapsewatch.llm.maxent.{name}", size)
    weights.count_features(*text, in_parts)
    assert weights.log10_probabilities(*text) == pytest.approx(scores)
    assert np.allclose(in_parts, at_once)


def test_texts_are_split_once_per_use_and_training_clears_its_own_scratch(
    spark, folder, monkeypatch
):
    split = spark.sparkContext.accumulator(0)
    tokens = language_model._tokens

    def count_and_split(texts):
        split.add(len(texts))
        return tokens(texts)

    monkeypatch.setattr(language_model, "_tokens", count_and_split)
    monkeypatch.setattr("lapsewatch.sources.workspace.shared_folder", lambda _: folder)
    Path(folder, "earlier").mkdir()
    docs = create_documents_df(
        spark, [(1, "left x right"), (1, "up x down"), (None, None)]
    )
    model = LanguageModel.fit(docs, TINY_ARCHITECTURE, updates=1)
    assert split.value == 3
    kept = {path.name.rsplit("-", 1)[0] for path in Path(folder).iterdir()}
    assert kept == {"earlier", "token-counts", "ranked", "minibatches"}
    assert sorted(row.n_known for row in model.score(docs).collect()) == [1, 4, 4]
    assert split.value == 6


@pytest.mark.usefixtures("as_if_large")
def test_training_texts_get_their_usual_scores_without_a_shuffle(spark):
    rows = [
        (1, "left x right"),
        (1, "left x right"),
        (1, "up x down"),
        (None, None),
        *EDGE_CASE_DOCS,
    ]
    docs = create_documents_df(spark, rows)
    model = LanguageModel.fit(docs, TINY_ARCHITECTURE, updates=2)
    scored = model.score_training_texts()
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    assert Counter(scored.collect()) == Counter(model.score(docs).collect())


def test_the_report_splits_each_text_once_and_scores_every_row(
    spark, folder, monkeypatch
):
    split = spark.sparkContext.accumulator(0)
    tokens = language_model._tokens

    def count_and_split(texts):
        split.add(len(texts))
        return tokens(texts)

    monkeypatch.setattr(language_model, "_tokens", count_and_split)
    rows = [
        (i, text)
        for i in (None, *range(12))
        for text in (None, "", "up x down", "up x down")
    ]
    create_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    report = records(queries.language_model_scores(spark, folder))
    assert split.value == len(rows)
    assert {row["held_out"] for row in report} == {False, True}
    found = Counter((row["doc_id"], row["n_tokens"]) for row in report)
    assert found == Counter((doc_id, len(tokenize(text))) for doc_id, text in rows)


def test_a_few_texts_spread_the_vocabulary_as_widely_as_training_did(spark):
    few = language_model._tokenize_blocks(
        create_documents_df(spark, [(1, "left x right")]).select("text")
    )
    many = replace(few, tasks=few.tasks + 3)
    vocabulary = language_model.Vocabulary.of(many, TINY_ARCHITECTURE.slots)
    assert vocabulary._word_numbers(few).rdd.getNumPartitions() == many.tasks


def test_a_key_ends_in_the_checksum_of_the_last_three_bytes():
    tokens, keys = language_model._tokens(pa.array(["a ab abc abcd xbcd añejo né", ""]))
    assert list(keys & 0xFFF) == [
        zlib.crc32(token[-3:]) & 0xFFF for token in tokens.distinct
    ]


def test_empty_tables(spark):
    model = LanguageModel.fit(
        create_documents_df(spark, []), TINY_ARCHITECTURE, updates=1
    )
    assert model.score(create_documents_df(spark, [])).isEmpty()
    assert model.score_training_texts().isEmpty()
    [row] = records(model.score(create_documents_df(spark, [(1, "word")])))
    assert row["n_known"] == 0 and row["score"] == pytest.approx(
        2 * math.log10(1 / TINY_ARCHITECTURE.slots)
    )


def test_the_report_beats_unigrams_on_held_out_documents(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    counts = Counter(
        token for i in texts.keys() - held_out for token in tokenize(texts[i])
    )
    total = counts.total()
    report = index_by_key(queries.language_model_scores(spark, sample_dir), "doc_id")
    for doc_id, text in texts.items():
        row = report[doc_id]
        assert (row["held_out"], row["train_tokens"]) == (doc_id in held_out, total)
        found = row["n_tokens"], row["n_known"], row["base_score"]
        assert found == pytest.approx(
            compute_unigram_stats(text, counts, total), rel=1e-10
        )
    better = [
        report[doc_id]["score"] > report[doc_id]["base_score"] for doc_id in held_out
    ]
    assert np.mean(better) > 0.95
