"""Test main-text extraction on synthetic pages and the min-cut solver against brute force."""

import html
import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plaintscope.llm import queries
from plaintscope.llm.html_extraction import (
    extract_main_text,
    fit_block_weights,
    extract_page_text,
)
from plaintscope.llm.min_cut import solve_min_cut
from tests.llm.samples import to_sorted_tuples, generate_text

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
OTHER = generate_text(3, 50)
LEAD = " ".join(FIRST.split()[:20])
REST = " ".join(FIRST.split()[20:])
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Yes</p><p>{SECOND}</p>"
ARTICLE = f"Title {FIRST} Yes {SECOND}"
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav>
        <main><article>{BODY}</article><aside><p>{OTHER}</p></aside></main>
        <footer>{OTHER}</footer>""",
    "class names": f"""<div id="cookieNotice">{OTHER}</div><div class="post-content">{BODY}</div>
        <div class="comments">{f"<article><p>{OTHER}</p></article>" * 9}</div>""",
    "no hints": f"""<div><ul>{LINKS}</ul></div><div class="k1">{BODY}</div>
        <div class="k2">{f'<div class="k3"><p>Someone</p><p>{OTHER}</p></div>' * 4}</div>
        <div class="k4">© 2020 Example. All rights reserved.</div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Contact us</table>",
    "furniture inside": f"""<article><header><h1>Title</h1><p>By someone</p></header>
        <div><p>{FIRST}<div class="ad">{OTHER}</div><p>Yes<p>{SECOND}</div>
        <form><label>Mail</label><button>Go</button></form>
        <section id="comments"><p>{OTHER}</p></section></article>""",
    "misleading wrapper": f'<form><div class="with-sidebar"><div>{BODY}</div></div></form>',
    "line breaks": f"<ul>{LINKS}</ul><div><h1>Title</h1>{FIRST}<br><br>Yes<br>{SECOND}</div>",
    "divs as paragraphs": f"<ul>{LINKS}</ul><div>{BODY.replace('p>', 'div>')}</div>",
    "teasers": f"<article>{BODY}</article><article><h2>More</h2><p>{OTHER}</p></article>",
    "unnamed inset": f"""<div><h1>Title</h1><p>{FIRST}<div class="q7">{generate_text(4, 12)}</div>
        <p>Yes <span class="sponsored">Buy <span>it</span> now</span><p>{SECOND}</div>""",
    "comments by heading": f"<div>{BODY}<h3>12 Comments</h3>{f'<p>{OTHER}</p>' * 12}</div>",
    "site name as h1": f"""<title>Title</title><div class="a"><h1>Site</h1></div>
        <div class="b">{BODY.replace("h1", "h2")}</div><div class="c">{OTHER}</div>""",
    "sections": f"""<div class="post tag-social"><h1>Title</h1><section><p>{FIRST}<p>Yes</section>
        <section><p>{SECOND}</section></div><div class="sidebar">{f"<p>{OTHER}" * 9}</div>""",
    "invisible": f"""<title>Tab</title><style>p {{}}</style><article>{BODY}<!-- <p>note</p> -->
        <script>a = "</p>" < 1</script><p hidden>{OTHER}</p>
        <span style="display: none"><span>x</span>{OTHER}</span></article>""",
    "nested articles": f"<article>{BODY}{f'<article><p>{OTHER}</p></article>' * 4}</article>",
    "signed comments": f"""<article>{BODY}
        <div>{f"<div><a href=/u>Bo</a> 2 days ago<p>{OTHER}</p></div>" * 3}</div></article>""",
    "joined names": f"""<article>{BODY}<ol class="commentlist"><li>{OTHER}<li>{OTHER}</ol>
        <section class="adslot">{OTHER}</section></article>""",
    "header left open": f"<header><ul>{LINKS}</ul><article>{BODY}</article><footer>{OTHER}",
    "link left open": f'<div><a href="/">Home</div><article>{BODY}</article>',
    "empty comment": f"<!--><article>{BODY}</article>",
    "wrapper without headline": f"""<form><div class="layout-sidebar-right">
        <article class="comments-open">{BODY.replace("h1", "h2")}</article>
        <aside>{OTHER}</aside></div></form>""",
    "header in a plain box": f"""<header><h1>Site</h1></header>
        <div><header><h1>Title</h1></header><p>{FIRST}<p>Yes<p>{SECOND}</div>""",
    "lead": f"""<main><h1>Title</h1><div class="a"><p>{LEAD}</div>
        <div class="b"><p>{REST}<p>Yes<p>{SECOND}</div><div class="c"><p>{OTHER}</div>""",
    "flat body": f"<div><a href=/>Home</a></div>{BODY}<div>Copyright 2020 Example Inc.</div>",
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_only_article_text(name):
    assert extract_page_text(f"<html><body>{LAYOUTS[name]}</body></html>") == ARTICLE


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<blockquote><p>So it is.</p><footer>Ann Lee</footer></blockquote>",
            "So it is. Ann Lee",
        ),
        ('<h2 id="social-impact">Social impact</h2>', "Social impact"),
        (
            '<section id="side-effects"><h2>Side effects</h2><p>Few.</section>',
            "Side effects Few.",
        ),
        (
            "<section><p>So.<p>Bo wrote:<p>No.</section>" * 2,
            "So. Bo wrote: No. So. Bo wrote: No.",
        ),
        (
            '<p>Run <code>ls <span class="comment"># list</span></code></p>',
            "Run ls # list",
        ),
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(markup, text):
    page = f"<article><h1>Title</h1><p>{FIRST}</p>{markup}<p>{SECOND}</p></article>"
    assert extract_page_text(page) == f"Title {FIRST} {text} {SECOND}"


def test_keeps_all_chapters_in_plain_divs():
    chapters = f"<div><h2>One</h2><p>{FIRST}</div><div><h2>Two</h2><p>{SECOND}</div>"
    page = f"<div><h1>Title</h1>{chapters}<div><h4>About us</h4><p>{OTHER}</div></div>"
    assert extract_page_text(page) == f"Title One {FIRST} Two {SECOND}"


@pytest.mark.parametrize("text", ["", "Hi"])
def test_selects_single_article_regardless_of_length(text):
    assert (
        extract_page_text(
            f'<div class="x">{OTHER}</div><article><p>{text}</p></article>'
        )
        == text
    )


def test_ignores_single_article_that_is_a_teaser():
    teaser = '<article><h3><a href="/next">Next story</a></h3><p>Read on.</p></article>'
    assert (
        extract_page_text(f"<div><p>{FIRST}<p>{SECOND}</div>{teaser}")
        == f"{FIRST} {SECOND}"
    )


def test_decodes_entities_and_joins_text_across_inline_tags():
    page = "<article><P title='a > b'>un<b>believ</b>able &amp;lt; 1 < 2\n\t&eacute;&#x41;&#66;"
    assert extract_page_text(page) == "unbelievable &lt; 1 < 2 éAB"


def test_keeps_low_scoring_block_between_content_blocks():
    link = '<p><a href="/x">the report</a></p>'
    assert extract_page_text(f"<article>{link}</article>") == ""
    page = f"<article><p>{FIRST}</p>{link}<p>{SECOND}</p></article>"
    assert extract_page_text(page) == f"{FIRST} the report {SECOND}"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &#;x", "<p>", "</p>", "<svg>", "<!--", "<td>", "<h1>"]
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    assert isinstance(extract_page_text("".join(fragments)), str)


@settings(deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=6, max_size=6),
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(0, 6)), max_size=12
    ),
)
def test_min_cut_finds_minimum_cost_labelling(scores, edges):
    def cost(labels):
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if label != (score > 0)
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        )

    all_labellings = itertools.product([False, True], repeat=6)
    assert cost(solve_min_cut(scores, edges)) == min(map(cost, all_labellings))


def test_handles_edge_case_pages(spark):
    expected_by_html = {
        None: "",
        "": "",
        "Plain text.": "Plain text.",
        "<div>" * 20_000 + FIRST: FIRST,
        f"<p>{FIRST}" * 5000: " ".join([FIRST] * 5000),
        f"<p>Odd &#{'9' * 5000};.": "Odd �.",
    }
    rows = [(None, page, "clash") for page in expected_by_html] * 2
    pages_df = spark.createDataFrame(rows, "page_id long, html string, text string")
    actual = extract_main_text(pages_df).select("html", "text").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples([*expected_by_html.items()] * 2)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_trained_weights_extract_articles(spark):
    rows = [(page, ARTICLE) for page in LAYOUTS.values()]
    weights = fit_block_weights(
        spark.createDataFrame(rows, "html string, text string").coalesce(1)
    )
    assert all(extract_page_text(page, weights) == ARTICLE for page in LAYOUTS.values())


def test_extracts_articles_from_sample_pages(spark, small_data):
    def extract_reference_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = queries.load(spark, small_data, "pages").collect()
    actual = (
        queries.html_extraction(spark, small_data).select("page_id", "text").collect()
    )
    assert dict(actual) == {
        page.page_id: extract_reference_text(page.html) for page in pages
    }
