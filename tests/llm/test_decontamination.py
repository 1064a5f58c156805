import re

import pyarrow as pa
import pytest

from lapsewatch.llm import decontamination, queries
from lapsewatch.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import assert_same_rows, run_sql
from tests.llm.odd_texts import (
    EDGE_CASE_DOCS,
    assert_no_python_udfs,
    assert_rows,
    create_documents_df,
    create_df,
    lower,
    generate_text,
)

# These benchmark items are synthetic test data.
QUESTION = "Which of the nine moons of Zed is said to hum at night, and why?"
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (3, "Größe 42"),
    (4, None),
    (5, "?!"),
    (None, "nameless item"),
]
DOCS = [
    (1, f"Quiz: {QUESTION.upper().replace(' ', ' -_ ')} Answer below."),
    (2, "which of the nine moons of zed is said nothing"),
    (3, "größe 42, größe 42; GRÖßE 42 and größe 421"),
    (4, "a nameless item"),
    (4, "a nameless item"),
    (5, " ".join(f"größe 42 {generate_text(i, 2)}" for i in range(700))),
    *EDGE_CASE_DOCS,
]


def items(spark, rows=BENCHMARK_ITEMS):
    return create_df(spark, rows, item_id=pa.int64(), text=pa.string())


def brute_force_contamination(docs, benchmark=BENCHMARK_ITEMS):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text)))

    ngrams = [
        (item_id, item_words[i : i + 10])
        for item_id, text in benchmark
        if (item_words := tokenize(text))
        for i in range(max(len(item_words) - 9, 1))
    ]
    for doc_id, text in docs:
        doc_words = tokenize(text)
        mask, matched_ids = bytearray(len(doc_words)), set()
        for item_id, ngram in ngrams:
            for i in range(len(doc_words)):
                if doc_words[i : i + len(ngram)] == ngram:
                    mask[i : i + len(ngram)] = b"x" * len(ngram)
                    matched_ids.add(item_id)
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, len(doc_words), spans, sorted(matched_ids - {None})


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_matches_brute_force_with_and_without_broadcast(spark, broadcast_bytes):
    result = find_contamination(
        create_documents_df(spark, DOCS), items(spark), 10, broadcast_bytes
    )
    assert_no_python_udfs(result)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan) == bool(broadcast_bytes)
    assert_rows(result, brute_force_contamination(DOCS))


def test_detects_items_across_lengths_offsets_and_casing(spark):
    # These benchmark items are synthetic test data.
    benchmark = [
        (n, " ".join(f"{'wÉİΣ'[i % 4]}i{n}x{i}" for i in range(n)))
        for n in range(1, 13)
    ]
    benchmark += [
        (20 + n, " ".join(f"q{n}x{i}" for i in range(n))) for n in range(1, 13)
    ]
    texts = [
        f"{'- pad ' * offset}{passage.replace('x', 'X').replace('i', 'I')}{suffix}"
        for _, item in benchmark
        for passage in (item, item.lower(), item.rpartition(" ")[0])
        for offset in range(15)
        for suffix in ("", ", more.")
    ]
    docs = [*enumerate(texts), (-1, "a".join(map(chr, range(300)))), *EDGE_CASE_DOCS]
    result = find_contamination(
        create_documents_df(spark, docs), items(spark, benchmark)
    )
    assert_rows(result, brute_force_contamination(docs, benchmark))


def test_generates_candidate_windows_only_near_benchmark_passages(spark):
    _, anchors, lengths = decontamination._benchmark_windows(items(spark), 10, 2**20)
    clean = generate_text(1, 5_000)
    contaminated = f"{generate_text(2, 500)} {QUESTION} {generate_text(3, 500)}"
    docs = create_documents_df(spark, [(1, clean), (2, contaminated)])
    candidates = decontamination._candidate_windows(docs, anchors, lengths).filter(
        "start >= 0"
    )
    positions = {(row.key.doc_id, row.start) for row in candidates.collect()}
    assert (
        {(2, i) for i in range(500, 506)}
        <= positions
        <= {(2, i) for i in range(490, 515)}
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = create_documents_df(spark, DOCS)
    result = drop_contaminated(docs, items(spark))
    assert result.columns == docs.columns
    assert_rows(result.select("doc_id", "text"), [DOCS[1], *EDGE_CASE_DOCS])


def test_removes_only_contaminated_spans(spark):
    result = remove_contaminated_spans(
        create_documents_df(spark, DOCS[:4] + EDGE_CASE_DOCS), items(spark)
    )
    expected = [
        (1, "Quiz? Answer below."),
        DOCS[1],
        (3, "; GRÖßE 42 and größe 421"),
        (4, "a"),
    ]
    assert_rows(result.select("doc_id", "text"), expected + EDGE_CASE_DOCS)


def test_empty_tables(spark):
    assert find_contamination(create_documents_df(spark, []), items(spark)).isEmpty()
    result = find_contamination(
        create_documents_df(spark, [(1, QUESTION)]), items(spark, [])
    )
    assert_rows(result, [(1, 15, [], [])])


def test_report_matches_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, queries.read_reference_sql("benchmark_overlap"))
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, small_dir), expected)
