"""Tests for HTML main-content extraction. All pages defined here are synthetic."""

import html
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hexloom.llm import queries
from hexloom.llm.html_extraction import (
    Weights,
    extract_page_text,
    extract_main_text,
    learn_weights,
)
from hexloom.llm.min_cut import min_cut_labels
from tests.helpers import assert_same_rows, data_dir, collect_tuples
from tests.llm.corpus import CONFLICTING_COLUMNS, make_documents, prose

TITLE = "A made-up title"
PARAGRAPHS = [
    f"{prose(seed, num_words, num_words)}."
    for seed, num_words in enumerate((40, 2, 60))
]
ARTICLE = "\n".join([TITLE, *PARAGRAPHS])
HEADING = f"<h1>{TITLE}</h1>"
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "<ul>" + "<li><a href='/'>Some other page</a>" * 5 + "</ul>"
BOILERPLATE = f"<p>{prose(9, 45, 45)}.</p>"

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1>{BOILERPLATE}</header><nav>{LINKS}</nav><main><article>{HEADING}{BODY}</article>
        <section id=comments>{f"<article>{BOILERPLATE}</article>" * 9}</section></main><aside>{BOILERPLATE}</aside>
        <form>{BOILERPLATE}<input><button>Send</button></form><footer>{BOILERPLATE}</footer>""",
    "class names": f"""<body class="has-sidebar comments-open"><div class=cookieNotice>{BOILERPLATE}</div>
        <div class="page sidebar-left"><div class=post-content>{HEADING}{BODY}</div><div class=sidebar>{BOILERPLATE}</div>
        </div><div role=contentinfo>{BOILERPLATE}</div>""",
    "no hints": f"""<div>{LINKS}</div><div><div>{HEADING}{BODY}</div><div><h3>More</h3>{LINKS}</div>
        <div>{f"<div><a href=/u>reader</a>{BOILERPLATE}</div>" * 4}</div></div><div>© Example. All rights reserved.""",
    "layout table": f"<table><tr><td colspan=2>{LINKS}<tr><td>{LINKS}<td>{HEADING}{BODY}<tr><td>Contact us</table>",
    "line breaks": f"<div>{LINKS}</div><div>{HEADING}{'<br><br>'.join(PARAGRAPHS)}</div><div>Imprint</div>",
    "divs as paragraphs": f"{LINKS}<div>{HEADING}{BODY.replace('p>', 'div>')}</div><div>{LINKS}</div>",
    "page inside a form": f"<form><div class=menu>{LINKS}</div><div>{HEADING}{BODY}</div></form>",
    "heading beside the body": f"<div>{LINKS}</div><div>{HEADING}</div><div class=entry>{BODY}</div>",
    "furniture inside the article": f"""<article><header>{HEADING}<p>By Nobody</p></header>
        {BODY.replace("</p>", f"</p><div class='ad-slot'>{BOILERPLATE}</div>", 1)}
        <p hidden>no<p style="display: none">no</p>
        <p><span class=share>Tell a friend.</span></p>{LINKS}<h2>3 comments</h2>{BOILERPLATE}</article>""",
    "article in parts": f"""<div>{LINKS}</div><div class=x1>{HEADING}<p>{"</div><div class=x1><p>".join(PARAGRAPHS)}
        </div><div class=x2>{BOILERPLATE}</div><div class=x3>{f"<div class=x4>{BOILERPLATE}</div>" * 5}</div>""",
    "title in a lower heading": f"""<title>{TITLE} | Site</title><div><h1><a href=/>Site</a></h1>{BOILERPLATE}</div>
        <div><h2>{TITLE}</h2><div class=k>By Nobody</div><div>{BODY}</div><div>{BOILERPLATE * 4}</div></div>""",
    "headline in the post's header": f"""<div class=post><div class=post-header>{HEADING}<p>1 May</p></div>
        <div class=post-body>{BODY}</div></div>""",
    "no end tags": f"<title>x</title><nav>{LINKS}</nav>{HEADING}{BODY.replace('</p>', '<b>')}<script>'</p>x'</script>",
}


@given(st.data())
def test_min_cut_finds_minimum_cost_labelling(data):
    scores = data.draw(st.lists(st.integers(-9, 9), min_size=1, max_size=7))
    node_ids = st.integers(0, len(scores) - 1)
    edges = data.draw(
        st.lists(st.tuples(node_ids, node_ids, st.integers(0, 6)), max_size=14)
    )

    def cost(labels):
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if (score > 0) != label
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    assert cost(min_cut_labels(scores, edges)) == min(
        map(cost, product([False, True], repeat=len(scores)))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE


def test_neighbour_weights_keep_ambiguous_block():
    page = f"<article>{BOILERPLATE}<p><a href=/source>The source</a></p>{BOILERPLATE}</article>"
    assert "The source" in extract_page_text(page)
    assert "The source" not in extract_page_text(page, Weights(adjacent=0, siblings=0))


def test_learned_weights_classify_link_lists_as_content(spark):
    pages = []
    for seed in range(40):
        intro, *links = prose(seed, 40, 4 + seed % 5).split("\n")
        markup = f"<nav>{LINKS}</nav><article><p>{intro}<ul>{''.join(f'<li><a>{link}</a>' for link in links)}</article>"
        pages.append((markup, "\n".join([intro, *links])))
    train_df = make_documents(
        spark, [*pages[:30], (None, ""), ("<p>x", None)], "html string, text string"
    )
    weights = learn_weights(train_df)
    assert all(
        extract_page_text(markup) != text == extract_page_text(markup, weights)
        for markup, text in pages[30:]
    )
    assert learn_weights(train_df.limit(0)) == Weights()


def test_normalises_entities_inline_markup_and_whitespace():
    page = "<article><p>\n A&amp;B  &lt;p&gt;&#233;&#x1F642;&nbsp; un<b>bro</b>ken<!-- <p>no --> &amp;lt; 1 < 2 </p>"
    assert extract_page_text(page) == "A&B <p>é🙂 unbroken &lt; 1 < 2"


@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^<]*", "".join(LAYOUTS.values()))
            + ["<![x", "&#", "<", "<!--"]
        )
    )
)
def test_malformed_html_yields_normalised_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    long_html = "<article>" + "<p>A line." * 30_000
    nested_html = "<div>" * 30_000 + "Far down."
    pages = [
        (1, None),
        (2, ""),
        (None, "plain"),
        (4, f"<nav>{LINKS}"),
        (5, long_html),
        (6, nested_html),
        (6, nested_html),
    ]
    texts = [
        "",
        "",
        "plain",
        "",
        "\n".join(["A line."] * 30_000),
        "Far down.",
        "Far down.",
    ]
    conflicting_df = make_documents(
        spark, pages, "page_id bigint, html string"
    ).selectExpr("*", "1 AS text", "'x' AS n_chars")
    expected = [
        (page_id, *CONFLICTING_COLUMNS, text, len(text))
        for (page_id, _), text in zip(pages, texts)
    ]
    assert_same_rows(extract_main_text(conflicting_df), expected)
    assert extract_main_text(conflicting_df.limit(0)).collect() == []


def test_query_returns_article_text_for_each_page(spark):
    expected = []
    for page_id, url, markup in collect_tuples(
        queries.read(spark, data_dir("sf0.1"), "pages")
    ):
        parts = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_dir("sf0.1")), expected)
