"""Train a maximum-entropy language model on a corpus and score texts with it.

Tokenization lowercases A-Z, splits on ASCII whitespace and appends one EOS token. The vocabulary is
open: every distinct training token has its own word ID, stored in a distributed table and used both
as a prediction target and as context. The softmax (``maxent``) first predicts a slot. The most
frequent tokens get dedicated slots; all others are grouped by suffix, which signals language and
part of speech, and the context then selects the word within the slot. Each shared slot also holds
one out-of-vocabulary (OOV) word. Tokens are identified by a 64-bit hash.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    greatest,
    lit,
    pmod,
    when,
)

from lapsewatch.llm.arrays import (
    ArrowColumn,
    Groups,
    TokenizedTexts,
    sizes_to_offsets,
    segment_ids,
    pack_binary,
    unpack_binary,
)
from lapsewatch.llm.blocks import (
    RESPONSE_SCHEMA,
    BLOCK_BYTES,
    REQUEST_SCHEMA,
    Blocks,
    build_responses,
    bucket_of,
    group_round_robin,
    rebatch_by_bytes,
    build_requests,
    unpack_responses,
)
from lapsewatch.llm.columns import select_id_and_text
from lapsewatch.llm.maxent import Architecture, WordWeights
from lapsewatch.llm.word_tree import SMOOTHING, WordTree
from lapsewatch.operators.ordered import with_rank
from lapsewatch.sources.workspace import held_aside, materialize, materialize_to_parquet

NUM_UPDATES = 6

_SCORES_SCHEMA = (
    "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, unigram_score DOUBLE, score DOUBLE"
)
# Suffix mask: the low bits of a token's key depend only on the token's last three bytes.
_ENDING = 0xFFF
_TOKENS_PER_BUCKET = 2_000_000
# Each task emits a gradient as large as the model, so amortize that cost over many tokens.
_TOKENS_PER_TASK = 1_500_000
# Tree paths are computed once per distinct word in a slice, regardless of the word's frequency.
_TRAINING_SLICE_BYTES = 2 * BLOCK_BYTES
_GRADIENT_SHARDS = 64
# Pseudo-counts that agree with the model, which damp the updates for rare features.
_PRIOR_EVIDENCE = 12.0


def _tokens(texts: ArrowColumn) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and the hash key of each distinct token."""
    tokens = TokenizedTexts.of(pc.ascii_lower(texts)).with_ends()
    last_bytes = pc.binary_replace_slice(
        pa.array(tokens.distinct, pa.binary()), 0, -3, b""
    )
    suffixes = last_bytes.dictionary_encode()
    checksums = np.fromiter(
        map(zlib.crc32, suffixes.dictionary.to_numpy(False)), np.uint64
    )
    low_bits = checksums.take(suffixes.indices.to_numpy()) & _ENDING
    return tokens, tokens.hashes() & ~np.uint64(_ENDING) | low_bits


def _tokenize_blocks(texts: DataFrame) -> Blocks:
    """Group texts into blocks and tokenize each ``text`` once, into dictionary ``codes``.

    Codes index the block's sorted ``keys``, which are stored in its first row with ``counts``.
    """
    passthrough_dtypes = texts.drop("text").dtypes

    def tokenize_block(block: pa.Table) -> pa.Table:
        tokens, keys = _tokens(block["text"])
        key_groups = Groups(keys)
        codes = key_groups.spread(np.arange(len(key_groups.keys), dtype=np.int32)).take(
            tokens.codes
        )
        first_row_offsets = np.append(0, np.full(len(block), len(key_groups.keys)))
        return pa.table(
            {
                "place": np.arange(len(block)),
                "block": block["block"],
                "codes": pack_binary(codes, sizes_to_offsets(tokens.counts)),
                "keys": pack_binary(key_groups.keys, first_row_offsets),
                "counts": pack_binary(
                    np.bincount(codes).astype(np.int32), first_row_offsets
                ),
                **{name: block[name] for name, _ in passthrough_dtypes},
            }
        )

    encoded_schema = "place BIGINT, block INT, codes BINARY, keys BINARY, counts BINARY"
    blocks = Blocks.of(texts, BLOCK_BYTES)
    return replace(
        blocks,
        rows=blocks.apply(
            tokenize_block,
            ", ".join([encoded_schema, *map(" ".join, passthrough_dtypes)]),
        ),
    )


def _look_up(
    keys: np.ndarray, known_keys: np.ndarray, values: np.ndarray, default: int
) -> np.ndarray:
    """Return the value for each key, or ``default`` if it is not in ``known_keys``."""
    indices = pc.index_in(keys, pa.array(known_keys)).fill_null(len(known_keys))
    return np.append(values, default)[indices.to_numpy()]


@dataclass(frozen=True)
class SlotMap:
    """Map keys to slots: ``frequent`` keys get one leading slot each, and others share the rest."""

    frequent: np.ndarray
    slots: int

    @property
    def shared(self) -> int:
        return self.slots - len(self.frequent)

    def of(self, keys: np.ndarray) -> np.ndarray:
        dedicated_slots = _look_up(
            keys, self.frequent, np.arange(len(self.frequent)), default=-1
        )
        suffix_slots = (
            len(self.frequent) + (keys & _ENDING).astype(np.int64) % self.shared
        )
        return np.where(dedicated_slots >= 0, dedicated_slots, suffix_slots).astype(
            np.uint16
        )

    def of_column(self, key: Column) -> Column:
        frequent_keys = self.frequent.view(np.int64).tolist()
        dedicated_slot = (
            array_position(lit(frequent_keys).cast("array<bigint>"), key) - 1
        )
        suffix_slot = len(frequent_keys) + key.bitwiseAND(_ENDING) % self.shared
        return when(key.isin(frequent_keys), dedicated_slot).otherwise(suffix_slot)


def _count_tokens(tokenized: Blocks) -> DataFrame:
    def unpack_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "keys"):
            keys = unpack_binary(batch["keys"], np.int64)[0]
            counts = unpack_binary(batch["counts"], np.int32)[0]
            yield pa.record_batch({"key": keys, "count": counts})

    block_counts = tokenized.rows.filter("place = 0").select("keys", "counts")
    partial_counts = block_counts.mapInArrow(unpack_counts, "key BIGINT, count INT")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Vocabulary:
    """Distributed vocabulary whose ``entries`` map each token ``key`` to a ``word`` ID in the tree.

    Lookups partition the entries across at least ``buckets`` tasks, even for small inputs.
    """

    entries: DataFrame
    n_tokens: int
    n_distinct: int
    slot_map: SlotMap
    tree: WordTree
    buckets: int

    @classmethod
    def of(cls, tokenized: Blocks, slots: int) -> Vocabulary:
        token_counts = materialize_to_parquet(_count_tokens(tokenized), "token-counts")
        top_tokens = (
            token_counts.orderBy(desc("count"), "key").limit(slots // 2).collect()
        )
        slot_map = SlotMap(
            np.array([key for key, _ in top_tokens], np.int64).view(np.uint64), slots
        )
        with_slots = token_counts.withColumn("slot", slot_map.of_column(col("key")))
        histogram = (
            with_slots.groupBy("slot", "count").agg(count("*").alias("words")).toArrow()
        )
        known_bins = _, counts, n_words = np.array(
            [column.to_numpy() for column in histogram.columns], np.int64
        )
        oov_bins = np.array([(slot, 0, 1) for slot in range(len(top_tokens), slots)]).T
        tree = WordTree.of(*np.hstack([known_bins, oov_bins]))

        ranked = with_rank(
            with_slots.withColumn("count", -col("count")), "slot", "count", "key"
        )
        oov_offset = greatest(col("slot") - len(top_tokens), lit(0))
        entries = ranked.select("key", (col("rank") + oov_offset).alias("word"))
        n_buckets = max(tokenized.tasks, math.ceil(n_words.sum() / _TOKENS_PER_BUCKET))
        return cls(
            entries,
            int(counts @ n_words),
            int(n_words.sum()),
            slot_map,
            tree,
            n_buckets,
        )

    def _word_numbers(self, tokenized: Blocks) -> DataFrame:
        """Return ``RESPONSE_SCHEMA`` rows with the word IDs of each block's keys, including OOV."""
        n_buckets = max(tokenized.tasks, self.buckets)
        slot_map = self.slot_map
        oov_ids = self.tree.rarest_in(np.arange(self.slot_map.slots))

        def emit_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                keys, _ = unpack_binary(block["keys"], np.uint64)
                yield from build_requests(
                    block, keys, None, n_buckets, np.uint64
                ).to_batches()

        def resolve_requests(
            bucket_requests: pa.Table, bucket_entries: pa.Table
        ) -> pa.Table:
            keys, sizes = unpack_binary(bucket_requests["keys"], np.int64)
            word_ids = _look_up(
                keys,
                bucket_entries["key"].to_numpy(),
                bucket_entries["word"].to_numpy(),
                default=-1,
            )
            is_oov = word_ids < 0
            word_ids[is_oov] = oov_ids[slot_map.of(keys[is_oov].view(np.uint64))]
            return build_responses(bucket_requests, word_ids, sizes)

        entries = self.entries.withColumn("bucket", bucket_of(col("key"), n_buckets))
        block_keys = tokenized.rows.filter("place = 0").select("block", "keys")
        requests = group_round_robin(
            block_keys.mapInArrow(emit_requests, REQUEST_SCHEMA), "bucket", n_buckets
        )
        return requests.cogroup(
            group_round_robin(entries, "bucket", n_buckets)
        ).applyInArrow(resolve_requests, RESPONSE_SCHEMA)

    def apply(
        self,
        tokenized: Blocks,
        func: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each block, its concatenated word IDs and its per-text token counts."""

        def apply_to_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            codes, sizes = unpack_binary(block["codes"], np.int32)
            return func(block, unpack_responses(responses, np.int64).take(codes), sizes)

        blocks = replace(tokenized, rows=tokenized.rows.drop("keys", "counts"))
        return blocks.apply_with(self._word_numbers(tokenized), apply_to_block, schema)


def _build_minibatches(
    texts: DataFrame, slots: int, updates: int
) -> tuple[Vocabulary, DataFrame]:
    """Return the vocabulary and each text's ``doc_id``, ``words`` and minibatch (``update``)."""

    def encode(block: pa.Table, word_ids: np.ndarray, sizes: np.ndarray) -> pa.Table:
        return block.select(["doc_id", "update"]).append_column(
            "words", pack_binary(word_ids, sizes_to_offsets(sizes))
        )

    assigned_texts = texts.withColumn(
        "update", pmod(F.hash("doc_id", "text"), lit(updates))
    )
    blocks = _tokenize_blocks(assigned_texts)
    with held_aside(blocks.rows, "tokens") as materialized:
        tokenized = replace(blocks, rows=materialized)
        vocabulary = Vocabulary.of(tokenized, slots)
        encoded = vocabulary.apply(
            tokenized, encode, "doc_id BIGINT, update INT, words BINARY"
        )
        return vocabulary, materialize(encoded)


def _aggregate_feature_counts(
    minibatch: DataFrame, weights: WordWeights
) -> Iterator[tuple[int, np.ndarray]]:
    """Run ``count_features`` over a minibatch and yield each shard's weight offset and counts.

    Partial results from the tasks are summed on the executors.
    """
    shape = (2, weights.size)
    shard_bounds = np.linspace(0, weights.size, _GRADIENT_SHARDS + 1).astype(np.int64)
    sc = minibatch.sparkSession.sparkContext
    broadcast_weights = sc.broadcast(weights)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.float32)
        for batch in rebatch_by_bytes(batches, "words", _TRAINING_SLICE_BYTES):
            broadcast_weights.value.count_features(
                *unpack_binary(batch["words"], np.int64), totals
            )
        for shard, counts in enumerate(np.split(totals, shard_bounds[1:-1], axis=1)):
            packed = pack_binary(counts.ravel(), sizes_to_offsets([counts.size]))
            yield pa.record_batch(
                {"shard": pa.array([shard], pa.int32()), "counts": packed}
            )

    def sum_shard(shard: pa.Table) -> pa.Table:
        counts, sizes = unpack_binary(shard["counts"], np.float32)
        total = (
            counts.reshape(len(shard), -1)
            .sum(axis=0, dtype=np.float64)
            .astype(np.float32)
        )
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "counts": pack_binary(total, sizes_to_offsets(sizes[:1])),
            }
        )

    schema = "shard INT, counts BINARY"
    n_tasks = min(_GRADIENT_SHARDS, sc.defaultParallelism)
    shards = group_round_robin(
        minibatch.mapInArrow(count_partition, schema), "shard", n_tasks
    ).applyInArrow(sum_shard, schema)
    # Materializing the sum frees the shuffle data, which holds a full-size gradient per task.
    with held_aside(shards, "gradient") as summed:
        broadcast_weights.destroy()
        for shard, counts in summed.toLocalIterator():
            yield shard_bounds[shard], np.frombuffer(counts, np.float32).reshape(2, -1)


@dataclass(frozen=True)
class LanguageModel:
    """A corpus vocabulary and the weights that predict each word from its preceding context.

    ``training_texts`` holds the ``doc_id`` and word IDs (``words``) of each text in that corpus.
    """

    vocabulary: Vocabulary
    weights: WordWeights
    training_texts: DataFrame

    @property
    def n_tokens(self) -> int:
        return self.vocabulary.n_tokens

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        architecture: Architecture = Architecture(),
        updates: int = NUM_UPDATES,
    ) -> LanguageModel:
        """Train on every token of ``docs`` for one epoch of ``updates`` synchronous steps.

        Training starts from the unigram model. Each step sums the gradient over its minibatch and
        divides it by the accumulated feature counts, which estimate the curvature, so the same
        hyperparameters work for any corpus. With no documents, all slots are equally likely.
        """
        vocabulary, texts = _build_minibatches(
            select_id_and_text(docs), architecture.slots, updates
        )
        # File sizes determine the floating-point summation order, so store only the word IDs.
        minibatches = materialize_to_parquet(
            texts.drop("doc_id"), "minibatches", partition_by=["update"]
        )

        weights = WordWeights.of_unigrams(architecture, vocabulary.tree)
        curvature = np.full(weights.size, _PRIOR_EVIDENCE, np.float32)
        # A token's features are highly correlated, so each takes only a fraction of the step.
        learning_rate = min(1, 3 / len(architecture.features))
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        n_tasks = min(n_cores, 1 + vocabulary.n_tokens // (updates * _TOKENS_PER_TASK))
        for update in range(updates):
            minibatch = minibatches.filter(col("update") == update).coalesce(n_tasks)
            for start, (observed, expected) in _aggregate_feature_counts(
                minibatch, weights
            ):
                shard_curvature = curvature[start : start + len(observed)]
                shard_curvature += (observed + expected) / 2
                weights.move(
                    learning_rate * (observed - expected) / shard_curvature, start
                )
        return cls(vocabulary, weights, texts.drop("update"))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` per row.

        ``score`` is the log10 probability of the whole text. ``unigram_score`` is the baseline: the
        same quantity under a unigram model with add-0.5 smoothing and one OOV token. ``n_known``
        counts the tokens seen in training. A null or empty text is scored as just the EOS token.
        """
        blocks = _tokenize_blocks(select_id_and_text(docs))
        tokenized = replace(
            blocks, rows=materialize_to_parquet(blocks.rows.drop("counts"), "tokens")
        )
        return self.vocabulary.apply(tokenized, self._block_scorer, _SCORES_SCHEMA)

    def score_training_texts(self) -> DataFrame:
        """Compute ``score`` for the rows passed to ``fit``, without retokenizing or shuffling."""
        score_block = self._block_scorer

        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in map(pa.table, rebatch_by_bytes(batches, "words")):
                yield from score_block(
                    block, *unpack_binary(block["words"], np.int64)
                ).to_batches()

        return self.training_texts.mapInArrow(score_partition, _SCORES_SCHEMA)

    @cached_property
    def _block_scorer(self) -> Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]:
        """The block scoring function, cached so that each worker holds one copy of the weights."""
        smoothed_total = self.n_tokens + SMOOTHING * (self.vocabulary.n_distinct + 1)
        broadcast_weights = self.training_texts.sparkSession.sparkContext.broadcast(
            self.weights
        )

        def score_block(
            block: pa.Table, word_ids: np.ndarray, sizes: np.ndarray
        ) -> pa.Table:
            word_groups = Groups(word_ids)
            row_indices = segment_ids(sizes)
            counts = word_groups.spread(
                broadcast_weights.value.tree.counts_of(word_groups.keys)
            )
            scores = broadcast_weights.value.log10_probabilities(
                word_ids, sizes, word_groups
            )
            return pa.table(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": sizes,
                    "n_known": np.bincount(row_indices, counts > 0).astype(np.int64),
                    "unigram_score": np.bincount(
                        row_indices, np.log10((counts + SMOOTHING) / smoothed_total)
                    ),
                    "score": np.bincount(row_indices, scores),
                }
            )

        return score_block
