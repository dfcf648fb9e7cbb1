"""Tests for main-text extraction on synthetic pages with known article text."""

import html
import re

import pytest

from framelake.llm import jobs
from framelake.llm.extraction import extract_main_text, learn_host_paths
from framelake.llm.page_outline import Outline
from framelake.operators import joins
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows, read_table_rows, table

PAGE_SCHEMA = "page_id bigint, url string, html string"
LONG_TEXT = "Readers have plenty to say about this. " * 30
MENU_HTML = "<ul>" + "<li><a href=/>Section</a>" * 5 + "</ul>"


def extract_single_page(page: str) -> str:
    outline = Outline(page)
    return outline.text_at(outline.best_path()) or ""


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("just  text\n", "just text"),
        (
            "<p>a<b>b</b>c<br>d<p>e &amp;lt; &#233;&#xE9;&nbsp;&copy",
            "abc d e &lt; éé ©",
        ),
        (
            "<title>T</title><script>a='</p><p>x'</script><style>p{}</style><!-- c -->y",
            "y",
        ),
        (
            f"<nav>{LONG_TEXT}</nav><div class=ad>{LONG_TEXT}</div><footer>{LONG_TEXT}</footer>",
            "",
        ),
        (
            f"<header><h1>Site</h1></header><article><h1>A</h1><p>b</article><aside>{LONG_TEXT}",
            "A b",
        ),
        (
            f"<article>a<div class='inline-ad'>{LONG_TEXT}</div>b<form>c</form><p hidden>d</p>e",
            "a b e",
        ),
        (
            f"<main><div class=post>a</div><div id=userComments><article>{LONG_TEXT}</div></main>",
            "a",
        ),
        (
            f"<div>{MENU_HTML}</div><div><h1>A</h1><p>see <a href=x>it</a></p>{MENU_HTML}</div>",
            "A see it",
        ),
        (
            f"<article><h1>A</h1><section>{LONG_TEXT}</section><section>z</section>",
            f"A {LONG_TEXT}z",
        ),
        ("<form><div class='has-sidebar'><main><p>a</main></div></form>", "a"),
        (
            "<div class=sidebar-left><article><h2 id=related-work>a</h2>b</article></div>",
            "a b",
        ),
        (
            f"<table><tr><td>{MENU_HTML}<td><p>a<table><tr><td>b<td>c</table>{LONG_TEXT}z",
            f"a b c {LONG_TEXT}z",
        ),
        ("<div><b><p>a</b>b</i></span><![if x]>c</div></div></p><a", "abc"),
        ("<div>" * 5000 + "deep" + "</i>" * 5000, "deep"),
    ],
    ids=lambda value: value[:24],
)
def test_extracts_article_from_single_page(page, expected):
    assert extract_single_page(page) == expected


def make_blog_page(page_number: int, article: str, comments: str) -> str:
    """Build a page whose class names do not indicate which block is the article or the comments."""
    return f"""<body class="p-{page_number}">
        <div class="w"><div class="k7 item-{page_number}"><p>{article}</p></div></div>
        <div class="q"><div class="z2"><p>{comments}</p></div></div></body>"""


@pytest.mark.parametrize("heavy_keys", [1, 100])
def test_host_voting_corrects_misleading_pages_and_keeps_edge_case_rows(
    monkeypatch, spark, heavy_keys
):
    monkeypatch.setattr(joins, "HEAVY_KEYS", heavy_keys)
    misleading_page = make_blog_page(9, "Brief.", LONG_TEXT)
    long_text = LONG_TEXT.strip()
    assert extract_single_page(misleading_page) == long_text
    cases = [
        *(
            (f"//{h}.example/{n}", make_blog_page(n, LONG_TEXT, "Hi"), long_text)
            for h in "ab"
            for n in range(5)
        ),
        ("HTTP://user@A.example:80/x?y#z", misleading_page, "Brief."),
        ("https://b.example", misleading_page, "Brief."),
        ("https://a.example/empty", make_blog_page(7, "", LONG_TEXT), ""),
        (
            "https://a.example/other",
            "<article>Another template</article>",
            "Another template",
        ),
        (
            "https://a.example/long",
            make_blog_page(8, LONG_TEXT * 400, "Hi"),
            (LONG_TEXT * 400).strip(),
        ),
        *((url, "<p>😀 é", "😀 é") for url in (None, "", "not a url")),
        ("https://a.example/null", None, ""),
        (None, "", ""),
    ]
    ids = [None, 1, *range(1, len(cases) - 1)]
    pages = table(
        spark, PAGE_SCHEMA, [(n, url, page) for n, (url, page, _) in zip(ids, cases)]
    )
    actual = collect_sorted_rows(
        extract_main_text(with_conflicting_columns(pages.repartition(3)))
    )
    expected = [(n, url, text, len(text)) for n, (url, _, text) in zip(ids, cases)]
    assert sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(
    "votes", [[2] * 7, [30, 2]], ids=["many templates", "a rare template"]
)
def test_host_voting_corrects_misleading_page_for_each_template(spark, votes):
    cases = [
        (
            make_blog_page(n, article, comments)
            .replace("k7", f"k{t}")
            .replace("z2", f"z{t}"),
            article,
        )
        for t, n_votes in enumerate(votes)
        for n, (article, comments) in enumerate(
            [*[(LONG_TEXT, "Hi")] * n_votes, ("Brief.", LONG_TEXT)]
        )
    ]
    rows = [(n, f"//a.example/{n}", page) for n, (page, _) in enumerate(cases)]
    pages = table(spark, PAGE_SCHEMA, rows)
    expected = [(n, article.strip()) for n, (_, article) in enumerate(cases)]
    for host_paths in (None, learn_host_paths(pages)):
        assert (
            collect_sorted_rows(extract_main_text(pages, host_paths), "page_id", "text")
            == expected
        )


def test_extracts_article_elements_from_sample_pages(spark, sample_library):
    def extract_article(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = read_table_rows(sample_library, "pages")
    expected = [(row["page_id"], extract_article(row["html"])) for row in pages]
    assert collect_sorted_rows(
        jobs.extract_pages(spark, sample_library), "page_id", "text"
    ) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, PAGE_SCHEMA, [])).isEmpty()
