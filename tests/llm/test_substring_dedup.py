import hashlib
import math
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import queries
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from lapsewatch.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.helpers import read_rows
from tests.llm.odd_texts import (
    EDGE_CASE_DOCS,
    assert_rows,
    create_documents_df,
    apply_random_edits,
    generate_text,
)

_REPETITIVE = st.lists(
    st.tuples(
        st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"bab"]), st.integers(1, 40)
    ),
    max_size=12,
).map(lambda parts: b"".join(pattern * repeats for pattern, repeats in parts))


def assert_suffix_and_lcp_arrays(text: bytes):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    suffixes = [text[i:] for i in suffix_array]
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.binary(max_size=60) | _REPETITIVE)
def test_induced_sorting_matches_naive_sorting(text):
    assert_suffix_and_lcp_arrays(text)


def test_induced_sorting_handles_large_buckets():
    assert_suffix_and_lcp_arrays(
        (
            generate_text(1, 900) + apply_random_edits(generate_text(1, 900), 2, 90)
        ).encode()
    )


def brute_force_dedup(docs, min_length=50):
    rows = [
        (d, math.inf if d is None else d, (text or "").encode()) for d, text in docs
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(rows, key=lambda row: row[1]):
        for i in range(len(data) - min_length + 1):
            min_rank_by_window.setdefault(data[i : i + min_length], rank)
    for doc_id, rank, data in rows:
        mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if min_rank_by_window[data[i : i + min_length]] < rank:
                mask[i : i + min_length] = b"x" * min_length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", mask)
        ], deduplicated


@pytest.mark.usefixtures("as_if_large")
def test_spans_match_brute_force_across_many_shards(spark):
    shared_passage = generate_text(1, 40)
    letters = "".join(chr(65 + i) for i in range(50))
    docs = [
        *(
            (
                i,
                f"{generate_text(i, i % 30)} {shared_passage} {generate_text(i + 999, i % 7)}",
            )
            for i in range(100, 250)
        ),
        *(
            (i, apply_random_edits(generate_text(2, 90), i, i % 4))
            for i in range(300, 400)
        ),
        *((i, "la " * i) for i in range(15, 22)),
        (1, letters),
        (2, f"1{letters}2{letters}{letters}"),
        (3, letters[:49]),
        (4, letters[:25]),
        (5, letters[25:]),
        (9500, generate_text(9007, 30_000)[90_000:150_000]),
        *EDGE_CASE_DOCS,
    ]
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, docs), shard_bytes=8_000
    )
    assert_rows(deduplicated_df, brute_force_dedup(docs))


@pytest.mark.parametrize(
    "docs", [[], [(1, None), (2, "short"), (3, generate_text(3, 40))]]
)
def test_preserves_text_without_duplicates(spark, docs):
    assert_rows(
        remove_repeated_passages(create_documents_df(spark, docs)),
        brute_force_dedup(docs),
    )


def test_report_matches_brute_force(spark, small_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_dedup(docs)
    ]
    assert_rows(queries.repeated_passages(spark, small_dir), expected)
