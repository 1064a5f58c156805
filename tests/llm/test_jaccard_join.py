import random
from fractions import Fraction
from itertools import combinations

import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.helpers import assert_same_rows, run_sql
from tests.llm.odd_texts import (
    EDGE_CASE_DOCS,
    assert_rows,
    create_documents_df,
    apply_random_edits,
    lower,
    generate_text,
    split_words,
)


def shingles(text, width=5):
    words = split_words(lower(text))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[i : i + width]) for i in starts)


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def min_non_null(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def build_corpus():
    words = [f"w{i}" for i in range(200)]
    chain = [" ".join(words[i : i + 60]) for i in range(0, 100, 5)]
    near_duplicates = [
        apply_random_edits(generate_text(1, 120), seed, seed % 5) for seed in range(80)
    ]
    with_shared_passage = [
        f"{generate_text(seed, seed % 9)} {generate_text(2, 50)}"
        for seed in range(100, 130)
    ]
    # 20, 16 and 12 shingles: Jaccard similarity is exactly 0.8 (first two) and 0.75 (last two).
    borderline = [" ".join(words[170 : 170 + size]) for size in (24, 20, 16)]
    texts = chain + near_duplicates + with_shared_passage + borderline
    random.Random(0).shuffle(texts)
    return list(enumerate(texts)) + EDGE_CASE_DOCS


@pytest.mark.usefixtures("as_if_large")
def test_components_pairs_and_members_match_brute_force(spark):
    docs = build_corpus()
    ids = [doc_id for doc_id, _ in docs]
    shingle_sets = [shingles(text) for _, text in docs]
    similarities = {
        (i, j): Fraction(overlap, len(a) + len(b) - overlap)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
    }
    edges = {
        pair: jaccard
        for pair, jaccard in similarities.items()
        if jaccard >= Fraction(4, 5)
    }
    assert Fraction(4, 5) in edges.values()
    components = find_connected_components(range(len(docs)), edges)

    join = JaccardJoin(create_documents_df(spark, docs))
    assert_rows(
        join.components().select("doc_id", "n_shingles", "component_id"),
        [
            (ids[i], len(shingle_sets[i]), min_non_null(ids[j] for j in components[i]))
            for i in components
        ],
    )
    set_ids = [
        min_non_null(
            ids[j] for j in components[i] if shingle_sets[j] == shingle_sets[i]
        )
        for i in range(len(docs))
    ]
    assert_rows(join.members(), zip(ids, set_ids))
    expected_pairs = {
        (*sorted((set_ids[i], set_ids[j])), float(jaccard))
        for (i, j), jaccard in edges.items()
        if jaccard < 1
    }
    assert_rows(join.pairs(), expected_pairs)
    link_counts = [sum(i in pair for pair in edges) for i in range(len(docs))]
    assert_rows(join.link_counts(), zip(ids, link_counts))


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark):
    text = generate_text(3, 200)
    docs_df = create_documents_df(
        spark,
        [(5, text), (3, apply_random_edits(text, 1, 1)), (7, text), *EDGE_CASE_DOCS],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    duplicates = {(9005, "one"), (None, generate_text(9009, 60))}
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        {(3, apply_random_edits(text, 1, 1)), *EDGE_CASE_DOCS} - duplicates,
    )


def test_empty_input_returns_no_components(spark):
    join = JaccardJoin(create_documents_df(spark, []))
    assert join.components().isEmpty() and join.link_counts().isEmpty()


def test_connected_components_across_many_partitions(spark):
    chain = [(i, i + 1) for i in range(120)]
    star = [(leaf, 1000) for leaf in range(900, 1100) if leaf != 1000]
    edges = [*chain, *star, (-5, -6), (-6, -5)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT"), cell_links=60
    )
    rows = components_df.collect()
    nodes = {node for edge in edges for node in edge}
    assert len(rows) == len(nodes) and len({root for _, root in rows}) == 3
    assert find_connected_components(nodes, rows) == find_connected_components(
        nodes, edges
    )


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(
        sample_dir, queries.read_reference_sql("near_duplicate_components")
    )
    assert_same_rows(queries.near_duplicate_components(spark, sample_dir), expected)
