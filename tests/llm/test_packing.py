import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapsewatch.llm import queries, tokens
from lapsewatch.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    solve_subset_sum,
    pack_pieces,
    plan_sequences,
)
from tests.helpers import records, read_rows
from tests.llm.odd_texts import EDGE_CASE_DOCS, create_documents_df, generate_text

LENGTH_HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 4), max_size=5)


def expected_chunks(docs, capacity):
    tokenizer = Tokenizer.from_file(
        str(tokens.resolve_tokenizer_path(queries.TOKENIZER))
    )
    for doc_id, text in docs:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids), ids[start : start + capacity].tobytes()


def group_by_sequence(chunks, capacity):
    """Group chunks by sequence ID, asserting that they are contiguous and fit the capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        sequences[chunk["sequence_id"]].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_chunks in sequences.values():
        *offsets, total = accumulate(
            (chunk["length"] for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk["offset"] for chunk in sequence_chunks
        ] == offsets and total <= capacity
    return sequences


@settings(deadline=None, derandomize=True, database=None)
@given(LENGTH_HISTOGRAMS, st.integers(0, 60))
def test_subset_sum_matches_brute_force_optimum(length_counts, capacity):
    choices = product(
        *(range(0, size * count + 1, size) for size, count in length_counts.items())
    )
    selected = solve_subset_sum(length_counts.items(), capacity)
    assert selected <= Counter(length_counts)
    assert sum(selected.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )


@settings(deadline=None, derandomize=True, database=None)
@given(LENGTH_HISTOGRAMS, st.sampled_from([1, 10**12]))
def test_plan_assigns_every_chunk_and_has_bounded_size(length_counts, scale):
    histogram = {size: count * scale for size, count in length_counts.items()}
    plan = list(plan_sequences(histogram, 30))
    assigned = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 30
        assigned.update({size: count * repeats for size, count in pattern.items()})
    assert assigned == histogram and len(plan) <= 30


def test_plan_uses_fewer_sequences_than_first_fit():
    assert (
        sum(repeats for _, repeats in plan_sequences({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == 2
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 20)
    tokenizer_json = tokens.resolve_tokenizer_path(name).read_text(encoding="utf-8")
    edge_cases = [
        "it 's IT'S e \u0301 e\u0301 ΟΔΟΣ x\u0085y 12.5",
        "a<|endoftext|>b <|ENDOFTEXT|>",
    ]
    texts = [(text or "")[:500] for _, text in EDGE_CASE_DOCS] + edge_cases
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = tokens.Encoder(tokenizer_json, end_id=1)
    for _ in range(2):
        ids, sizes = encoder.encode(pa.array(texts))
        assert ids.tolist() == [
            token_id for encoding in encodings for token_id in (*encoding.ids, 1)
        ]
        assert sizes.tolist() == [len(encoding.ids) + 1 for encoding in encodings]


@pytest.mark.usefixtures("as_if_large")
def test_every_token_is_packed_exactly_once(spark):
    docs = [(i, generate_text(i, i % 40)) for i in range(150)] + EDGE_CASE_DOCS
    chunks_df = tokenize_and_split(
        create_documents_df(spark, docs),
        tokens.resolve_tokenizer_path(queries.TOKENIZER),
        128,
    )
    packed_df = pack_pieces(chunks_df, 128)
    chunks = records(packed_df)
    actual = Counter(
        (c["doc_id"], c["start"], c["doc_tokens"], c["ids"]) for c in chunks
    )
    assert actual == Counter(expected_chunks(docs, 128))

    assembled = {
        row["sequence_id"]: row["ids"]
        for row in records(assemble_sequences(packed_df, 128))
    }
    assert assembled == {
        sequence_id: b"".join(chunk["ids"] for chunk in sequence_chunks).ljust(
            512, b"\0"
        )
        for sequence_id, sequence_chunks in group_by_sequence(chunks, 128).items()
    }


def test_empty_input_returns_no_sequences(spark):
    chunks_df = tokenize_and_split(
        create_documents_df(spark, []), tokens.resolve_tokenizer_path(queries.TOKENIZER)
    )
    assert pack_pieces(chunks_df).isEmpty()


def test_report_has_correct_checksums_and_under_one_percent_padding(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    chunks = records(queries.packed_pieces(spark, sample_dir))
    actual = sorted(
        (c["doc_id"], c["start"], c["doc_tokens"], c["ids_crc32"]) for c in chunks
    )
    assert actual == sorted(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_chunks(docs, 2048)
    )
    assert sum(c["length"] for c in chunks) > 0.99 * 2048 * len(
        group_by_sequence(chunks, 2048)
    )
