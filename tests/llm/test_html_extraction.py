"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import prose, read_rows
from tests.support import collect_sorted_rows
from unspent.llm import queries
from unspent.llm.dom import parse
from unspent.llm.html_extraction import extract_main_text
from unspent.llm.wrapper import Wrapper

MARKUP = [*"<p> </p> <div> </div> <li> <td> <a> <svg> < > ' &".split(), " x "]


def extract(*pages: str) -> list[str]:
    trees = [parse(page) for page in pages]
    wrapper = Wrapper(trees)
    return [wrapper.main_text(tree) for tree in trees]


def make_article_blocks(page_id: int) -> list[str]:
    return [
        f"Title {page_id}",
        *(prose(100 * page_id + n, 40) for n in range(1 + page_id % 4)),
    ]


def make_non_semantic_page(page_id: int) -> str:
    """Build a page with no semantic markup to separate content from boilerplate."""
    title, *paragraphs = make_article_blocks(page_id)
    optional_banner = "<div>Sale this week only</div>" * (page_id % 2)
    return f"""<div>The Daily Example</div>{optional_banner}
        <div><a href="/{page_id}">Section {page_id}</a> <a href="/">Home</a></div>
        <div class="x{page_id}"><h1>{title}</h1><div class="y">
            {"".join(f"<p>{paragraph}" for paragraph in paragraphs)}
            <p>Thank you for reading.</div></div>
        <div class="z">Buy item {page_id} now</div><div>All rights reserved.</div>"""


def test_extracts_article_blocks_from_sample(spark, sample_dir):
    def get_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = read_rows(sample_dir, "pages", "page_id", "url", "html")

    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == sorted(
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in pages
    )


@pytest.mark.parametrize("cohort_pages", [200, 20])
def test_removes_per_host_boilerplate_without_semantic_markup(frame_of, cohort_pages):
    pages = [
        (n, f"https://{'Aa'[n % 2]}.example/{n}", make_non_semantic_page(n))
        for n in range(60)
    ]
    pages.append((60, "https://b.example/", "<p>Thank you for reading."))

    result_df = extract_main_text(frame_of(pages=pages), cohort_pages=cohort_pages)

    assert collect_sorted_rows(result_df, "page_id", "text") == [
        *((n, "\n".join(make_article_blocks(n))) for n in range(60)),
        (60, "Thank you for reading."),
    ]


@pytest.mark.parametrize("container", ["article", "div"])
def test_article_duplicates_and_revisions_are_not_treated_as_boilerplate(container):
    texts = [f"Same title\n{prose(1, 50)}\nUpdate {n // 2}" for n in range(20)]
    template = "<{0}><h1>{1}</h1><p>{2}<p>{3}</{0}><footer>Bye</footer>"

    assert (
        extract(*(template.format(container, *text.split("\n")) for text in texts))
        == texts
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&nbsp;&amp;amp; &#233;&#x1F600;\n\t <b>b</b>y &lt;p&gt;",
            "a &amp; é😀 by <p>",
        ),
        (
            "<script>'</p><p>x'</script><style>p{}</style><!-- <p>y --><p title='>'>1 < 2",
            "1 < 2",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>e</article>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<article><header><h1>T</h1>By me</header><p>a<aside>b</aside></article>",
            "T\na",
        ),
        (
            "<main><article><p>ab</article><div id=comments><article><p>long talk</div></main>",
            "ab",
        ),
        (
            "<p>a<span class=ad>b</span><button>c</button><i hidden>d</i> e<form>f</form>",
            "a e",
        ),
        (
            "<form><div class='has-sidebar'><h1>T</h1><p>a<nav>b</nav></div></form>",
            "T\na",
        ),
        (
            "<header><h1>S</h1></header><div class='cookie-notice'>a</div><p>b <a>cde</a>",
            "b cde",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<div>x</div>" * 5000, "\n".join("x" * 5000)),
        (f"<p>&#{'9' * 5000}; cut <a href='", "� cut"),
    ],
    ids=range(11),
)
def test_extracts_text_from_single_page(page, text):
    assert extract(page) == [text]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(MARKUP)).map("".join), max_size=4))
def test_arbitrary_markup_yields_trimmed_blocks(pages):
    for text in extract(*pages):
        assert all(
            line and line == " ".join(line.split()) for line in text.splitlines()
        )


def test_handles_nulls_duplicates_and_long_pages(frame_of):
    long_text = prose(1, 200_000)
    pages = [
        (1, None, None),
        (None, "not a url", "<p>a"),
        *[(2, "", "b")] * 2,
        (3, "//c", long_text),
    ]

    assert collect_sorted_rows(extract_main_text(frame_of(pages=pages))) == [
        (None, "not a url", "a"),
        (1, None, ""),
        *[(2, "", "b")] * 2,
        (3, "//c", long_text),
    ]
