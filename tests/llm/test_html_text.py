"""Tests for HTML main text extraction. All pages defined in this file are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import queries
from ordermill.llm.html_text import LineBlockConfig, extract_main_text
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import generate_text, read_exported_rows

main_text = LineBlockConfig().main_text
FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
ASIDE = generate_text(3, 15)
LINKS = "".join(f'<li><a href="/{n}">{generate_text(n, 4)}</a>' for n in range(30))


def test_line_blocks_detect_article_without_semantic_markup():
    page = f"""<div><ul>{LINKS}</ul></div><div><div>Welcome back</div></div>
        <div><h1>Title</h1><p>{FIRST}<p>Short.<p><a href="/x">A link</a><p>{SECOND}</div>
        <div><div>{ASIDE}</div></div><div><div>All rights reserved</div></div>"""
    assert main_text(page) == f"Title {FIRST} Short. A link {SECOND}"


def test_extraction_continues_after_link_list():
    assert (
        main_text(f"<p>{FIRST}</p><div><ul>{LINKS}</ul></div><p>{SECOND}")
        == f"{FIRST} {SECOND}"
    )


@pytest.mark.parametrize("box", ["div", "td"])
def test_container_boundaries_exclude_unmarked_sidebars_and_comments(box):
    comments = f"<div><p>A reader<p>{ASIDE}</div>" * 12
    page = f"""<main><{box}>{ASIDE}</{box}><{box}><h2>Title</h2><p>{FIRST}</p><aside></aside>
        <div class="ad"></div><p>The end.</p><a>Back</a> | <a>Next page</a></{box}>{comments}"""
    assert main_text(page) == f"Title {FIRST} The end."


@pytest.mark.parametrize("around", ["main", "div", "body"])
@pytest.mark.parametrize(
    "short", [f"<p>{FIRST}<p>{SECOND}", f"<p>{SECOND}", f"<h2>On</h2>{ASIDE}"]
)
def test_keeps_short_and_long_sections_of_unmarked_article(around, short):
    sections = [short, f"<p>{generate_text(4, 150)}<p>{generate_text(5, 150)}", short]
    divs = "".join(
        f"<div>{section}</div>"
        for section in [*sections, f"<p>{SECOND}<ul>{LINKS}</ul>"]
    )
    expected_words = re.sub("<[^>]*>", " ", " ".join(sections)).split()
    assert main_text(f"<{around}>{divs}</{around}>") == " ".join(expected_words)


@pytest.mark.parametrize("tag", ["main", "article"])
def test_excludes_sibling_of_semantic_content_element(tag):
    page = f"<{tag}><p>{FIRST}<p>{FIRST}</{tag}><div><h2>About us</h2><p>{SECOND}</div>"
    assert main_text(page) == f"{FIRST} {FIRST}"


def test_removes_marked_boilerplate_even_when_longer_than_article():
    page = f"""<title>{ASIDE}</title><body class="has-sidebar"><header>{FIRST}</header>
        <div id=cookie-notice>{FIRST}</div><main><article><header><h1>Head</h1></header>
        <p>Text<span class="ad">{ASIDE}</span><p class="promo">{ASIDE}<p hidden>x<p class="lead">End
        <form><label>{ASIDE}</label></form></article>
        <section class="comments"><article>{SECOND}</article></section></main>
        <aside><div>{FIRST}</div></aside><footer>{SECOND}"""
    assert main_text(page) == "Head Text End"


@pytest.mark.parametrize(
    "wrapper",
    [
        '<form id="page">{}</form>',
        '<div class="sidebar-layout"><section class="menu-open">{}</section></div>',
        '<article class="post tag-cookies">{}</article>',
        "<form>{}",
    ],
)
def test_article_wrapper_is_not_classified_as_boilerplate(wrapper):
    content = f"""<nav>{LINKS}</nav><h1>Title</h1><p>{FIRST}<p class="ad">{ASIDE}<p>{SECOND}
        <form>{ASIDE}</form><div class="sidebar">{ASIDE}</div>"""
    page = f"<body>{wrapper.format(content)}<footer>{ASIDE}</footer>"
    assert main_text(page) == f"Title {FIRST} {SECOND}"


def test_removes_boilerplate_containing_heading():
    assert main_text(f"<form><h1>Sign in</h1><p>{ASIDE}</form>") == ""
    assert (
        main_text(f"<aside><div><h1>More</h1><p>{FIRST}<p>{SECOND}</div></aside>") == ""
    )
    comments = f'<div class="comments"><h1>Comments</h1><p>{FIRST}<p>{SECOND}</div>'
    assert main_text(f"<article>{ASIDE}</article>{comments}") == ASIDE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain  text", "plain text"),
        ("<P>un<B>bro</B>ken<BR/>next\n\tline</P>", "unbroken next line"),
        ("<p>&amp;lt; &#233;&#x1F600;&nbsp;&lt;b&gt; 1 < 2", "&lt; é😀 <b> 1 < 2"),
        (
            '<script>x = "</p>"</script><p title="a>b">t<!-- <p>no --></p><style>p{}',
            "t",
        ),
        ("</div></p>a<p>b</i></nav><a href='", "a b"),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=range(7),
)
def test_strips_markup_and_decodes_entities(page, text):
    assert main_text(page) == text


HTML_FRAGMENTS = [
    " ",
    *"< > </ / p a div article nav script = \" ' <!-- &# 1 ; x".split(),
]


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_preserves_edge_case_rows(spark):
    rows = [(1, None, ""), (None, "", ""), (2, "<p>a", "a"), (2, "<p>a", "a")]
    rows.append((3, "<p><b>word" * 50_000, " ".join(["word"] * 50_000)))
    schema = "page_id long, html string, text int"
    pages_df = spark.createDataFrame([(*row[:2], 0) for row in rows], schema)
    assert_same_rows(extract_main_text(pages_df), rows)
    assert collect_rows(extract_main_text(pages_df.where("page_id < 0"))) == []


def test_page_texts_query_extracts_articles(spark, small_tables):
    expected = []
    for page_id, url, page in read_exported_rows(
        small_tables, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, small_tables), expected)
