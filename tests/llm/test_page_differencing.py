"""All pages in this file are synthetic test data."""

import html
import re
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import queries
from lapsewatch.llm.page_differencing import lcs_indices, extract_main_text
from lapsewatch.llm.page_lines import Zone, parse_page
from tests.helpers import read_rows
from tests.llm.odd_texts import assert_rows, create_df, generate_text

LINES = st.lists(st.integers(0, 4), max_size=14)


def create_pages_df(spark, rows):
    return create_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def to_html_blocks(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(LINES, LINES)
def test_lcs_indices_form_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(diagonal, lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = lcs_indices(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and all(
        left[index] in remaining for index in indices
    )
    assert len(indices) == lcs_length(0, 0)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<P>a \n<b>b</b>c<br>d &amp;lt; &#x41;&copy;<p> 1 < 2",
            ["a bc", "d &lt; A©", "1 < 2"],
        ),
        (
            '<title>t</title><script>s="</p>"</script><!-- <p>c --><i title="a>b">x',
            ["x"],
        ),
        (
            "<header>h</header><ul class=menu><li>a<li>b</ul>text<form>f</form>",
            ["text"],
        ),
        (
            "x<article><h1>T</h1>a <button>b</button>c<p class=comment>no</article>",
            ["T", "a c"],
        ),
        (
            "<div class=has-sidebar><p>text<p hidden>no<p><a href=/>Home</a></div>",
            ["text"],
        ),
        ("</div>stray</p><svg/>end<script>never closed", ["stray", "end"]),
        pytest.param("<div>" * 20_000 + "&#" + "9" * 5_000, ["\ufffd"], id="deep"),
    ],
)
def test_parse_page_extracts_content_lines(page, expected):
    assert [
        line.text for line in parse_page(page)[1] if line.zone != Zone.FURNITURE
    ] == expected


@pytest.mark.usefixtures("as_if_large")
def test_removes_boilerplate_without_markup_hints(spark):
    cases = []
    for i in range(40):
        section = ("news", "shop")[i % 2]
        content = [generate_text(i, 20), "A saying of a few pages."][
            : 1 + (i % 9 == 0)
        ] + [generate_text(i + 50, 5)]
        page = to_html_blocks(
            "Welcome",
            f"All about {section}",
            content[0],
            "Read on",
            *content[1:],
            "Imprint",
        )
        cases.append(
            (i, f"http://a.example/{section}/{i:02}", page, "\n".join(content))
        )
    for i in range(5):
        page = f"<article><p>{generate_text(i, 30)}<p>Follow us!</article>"
        cases.append((100 + i, "http://b.example/same", page, generate_text(i, 30)))
        lines = [generate_text(10 * i + n, 20) for n in range(6)]
        lines.insert(i + 1, "A saying that every article quotes somewhere.")
        page_with_quote = f"<article>{to_html_blocks(*lines)}</article>"
        cases.append(
            (150 + i, f"http://e.example/{i}", page_with_quote, "\n".join(lines))
        )
        duplicate_page = to_html_blocks("Copied", "article")
        cases.append(
            (200 + i, f"http://c.example/{i}", duplicate_page, "Copied\narticle")
        )
    long_page_lines = [generate_text(i, 6) for i in range(1000, 9000)]
    cases += [
        cases[0],
        (
            300,
            "http://d.example/1",
            to_html_blocks("Top", *long_page_lines[:4000]),
            "\n".join(long_page_lines[:4000]),
        ),
        (
            301,
            "http://d.example/2",
            to_html_blocks("Top", *long_page_lines[4000:]),
            "\n".join(long_page_lines[4000:]),
        ),
        (302, "http://alone.example/", to_html_blocks("Welcome", "x"), "Welcome\nx"),
        (303, None, to_html_blocks("Welcome", "y"), "Welcome\ny"),
        (303, "nowhere", to_html_blocks("Welcome", "z"), "Welcome\nz"),
        (304, "http://a.example/news/05", None, ""),
        (None, None, "", ""),
    ]
    extracted_df = extract_main_text(
        create_pages_df(spark, [case[:3] for case in cases]), chunk_pages=4
    )
    assert_rows(
        extracted_df.drop("n_shared"),
        [(page_id, url, text) for page_id, url, _, text in cases],
    )


@pytest.mark.usefixtures("as_if_large")
def test_removes_boilerplate_from_pages_with_many_duplicates(spark):
    cases = []

    def add_case(url, title, content, wrapper="{}"):
        page = f"<title>{title}</title>" + wrapper.format(
            to_html_blocks("Welcome", *content, "Imprint")
        )
        cases.append((len(cases), url, page, "\n".join(content)))

    for host, wrapper in (("plain", "{}"), ("marked", "<article>{}</article>")):
        for i in range(30):
            add_case(
                f"http://{host}.example/copy?{i}",
                "Copy",
                [generate_text(1, 40)],
                wrapper,
            )
            add_case(
                f"http://{host}.example/near/{i}",
                "Near",
                [generate_text(2, 40), f"Visit {i}"],
                wrapper,
            )
        for i in range(3):
            add_case(
                f"http://{host}.example/other/{i}",
                f"Other {i}",
                [generate_text(10 + i, 40)],
                wrapper,
            )
    # An excerpt is a duplicate of each page quoting it, but those pages don't duplicate each other.
    add_case("http://far.example/a", "Excerpt", ["A saying."])
    for i in range(40):
        content = generate_text(100 + i, 40)
        page = to_html_blocks("Welcome", "A saying.", content, "Imprint")
        cases.append((len(cases), f"http://far.example/b/{i}", page, content))
    add_case("http://far.example/c", "Last", [generate_text(3, 40)])

    extracted_df = extract_main_text(
        create_pages_df(spark, [case[:3] for case in cases]), chunk_pages=4
    )
    assert_rows(
        extracted_df.drop("n_shared"),
        [(page_id, url, text) for page_id, url, _, text in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()


def test_report_extracts_article_text_from_each_sample_page(spark, sample_dir):
    def extract_article_text(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, lines))

    expected_texts = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_rows(sample_dir, "pages")
    }
    report_df = queries.page_main_text(spark, sample_dir).select(
        "page_id", "text", "n_chars"
    )
    assert_rows(
        report_df,
        [(page_id, text, len(text)) for page_id, text in expected_texts.items()],
    )
