"""All hosts and pages in this file are synthetic test data."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from lapsewatch.llm import queries
from lapsewatch.llm.url_filters import TemplateTree, classify_urls, looks_unwanted
from tests.helpers import index_by_key, configured, read_rows
from tests.llm.odd_texts import (
    assert_no_python_udfs,
    assert_rows,
    create_df,
    generate_text,
)

SITE = "https://site.example.org"


def create_pages_df(spark, urls):
    return create_df(spark, enumerate(urls), page_id=pa.int64(), url=pa.string())


def create_labelled_df(spark, rows):
    return create_df(spark, rows, url=pa.string(), is_bad=pa.bool_())


@pytest.fixture(scope="module")
def tree(spark):
    rows = [(None, True), ("no scheme", True), (f"{SITE}/once/1/2", True)] * 2
    for i in range(60):
        slug = generate_text(i, 4).replace(" ", "-")
        rows += [
            (f"{SITE}/news/{i}.html", i % 20 == 0),
            (f"{SITE}/sport/{i}.html", i % 30 == 0),
            (f"{SITE}/tag/{slug}", i % 20 > 0),
            (f"{SITE}/search/{slug}", True),
            (f"{SITE}/unrated/{slug}", None),
            (f"https://other.example.org/tag/{i:032x}", False),
        ]
    return TemplateTree.fit(create_labelled_df(spark, rows))


def test_generalizes_variable_segments_and_merges_similar_branches(tree):
    assert_rows(
        tree.templates.select("template", "urls", "rejected"),
        [
            ("site.example.org/{news..sport}/{n}.html", 120, False),
            ("site.example.org/{search..tag}/*", 120, True),
            ("site.example.org/unrated/*", 60, False),
            ("site.example.org/*/*/*", 2, False),
            ("other.example.org/tag/{id}", 60, False),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_classifies_unseen_urls_by_template(spark, tree):
    expected_verdicts = {
        f"{SITE}/tag/never-seen?page=2": "block",
        f"{SITE}/news/98765.html": "allow",
        f"{SITE}/tag/a/b/c/d/e/f/g/h": "allow",
        "https://other.example.org/tag/never-seen": "allow",
        "https://new.example.org/tag/never-seen": "allow",
    }
    classified_df = classify_urls(create_pages_df(spark, expected_verdicts), [], tree)
    assert_no_python_udfs(classified_df)
    assert_rows(
        classified_df.select("page_id", "verdict"),
        enumerate(expected_verdicts.values()),
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tree):
    long_path = "/fr/" + "a1/" * 50_000
    cases = [
        (
            "http://A.Example.COM/en/X?q",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "://m.www.example.com/en/#/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://net/es/://x.com/\n", "net", "/es/://x.com/\n", "net/es/", "block"),
        ("http://Ä.example.net:80/es/", "Ä.example.net:80", "/es/", None, "allow"),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "net/fr/",
            "block",
        ),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [(None, url) for url, *_ in cases * 2]
    pages_df = create_df(spark, rows, page_id=pa.int64(), url=pa.string())
    classified_df = classify_urls(pages_df, queries.URL_RULES, tree).drop(
        "template", "purity"
    )
    assert_rows(classified_df, [(None, *expected) for _, *expected in cases * 2])


def test_blocks_small_unwanted_sections_of_large_host(spark):
    crawl_df = spark.range(30_000).selectExpr(
        """CASE WHEN id < 20 THEN 'bets' WHEN id < 40 THEN 'pills'
            WHEN id < 1000 THEN translate(string(id DIV 20), '0123456789', 'ghijklmnop')
            ELSE 'news' END AS section""",
        f"concat('{SITE}/', section, '/', id) AS url",
        "id < 40 AS is_bad",
    )
    urls = [f"{SITE}/{section}/1" for section in ("bets", "pills", "hh", "news")]
    classified_df = classify_urls(
        create_pages_df(spark, urls), [], TemplateTree.fit(crawl_df)
    )
    assert_rows(
        classified_df.select("page_id", "verdict", "template"),
        [
            (0, "block", "site.example.org/{bets..pills}/{n}"),
            (1, "block", "site.example.org/{bets..pills}/{n}"),
            (2, "allow", "site.example.org/*/{n}"),
            (3, "allow", "site.example.org/news/{n}"),
        ],
    )


def test_weak_labels(spark):
    text = generate_text(1, 40)
    cases = [
        (f"<p>{text} alphabets</p><script>casino</script>", False),
        (f"<p>{text} Casino!</p>", True),
        (f"<p>thin</p><style>{text}", True),
        (None, None),
    ]
    pages_df = create_df(spark, [case[:1] for case in cases], html=pa.string())
    assert_rows(pages_df.select("html", looks_unwanted(col("html"))), cases)


def test_empty_tables(spark):
    empty_tree = TemplateTree.fit(create_labelled_df(spark, []))
    assert classify_urls(
        create_pages_df(spark, []), queries.URL_RULES, empty_tree
    ).isEmpty()
    assert (
        classify_urls(create_pages_df(spark, [f"{SITE}/tag/x"]), [], empty_tree)
        .first()
        .verdict
        == "allow"
    )


def test_report_classifies_every_page(spark, sample_dir):
    report = index_by_key(queries.url_verdicts(spark, sample_dir), "page_id")
    assert report.keys() == {page["page_id"] for page in read_rows(sample_dir, "pages")}
    assert {row["verdict"] for row in report.values()} == {"allow", "block"}


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_and_null_urls_do_not_cause_partition_skew(spark):
    crawl_df = spark.range(3_000).selectExpr(
        "id AS page_id",
        """CASE id % 3
            WHEN 0 THEN 'http://busy.example/ads/1'
            WHEN 1 THEN concat('http://host', id, '.example/news') END AS url""",
        "id % 3 = 0 AS is_bad",
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        classified_df = classify_urls(crawl_df, [], TemplateTree.fit(crawl_df))
        rows = classified_df.select(
            "page_id", "verdict", spark_partition_id().alias("task")
        ).collect()
    expected = [
        (page_id, "allow" if page_id % 3 else "block") for page_id in range(3_000)
    ]
    assert sorted(row[:2] for row in rows) == expected
    assert max(Counter(row.task for row in rows).values()) < 500
