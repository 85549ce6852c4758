"""Tests for main text extraction from synthetic HTML pages in several layouts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df, collect_sorted_tuples
from tests.llm.corpora import generate_prose, with_conflicting_columns
from trackflow.llm.html_extraction import (
    content_cluster_mask,
    extract_main_text,
    extract_main_blocks,
    smooth,
)

BLOCKS = [
    "A headline",
    generate_prose(1, 80),
    "Short.",
    generate_prose(2, 120),
    generate_prose(3, 60),
    "The end.",
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_prose(n, 2)}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>reader {n}</b><p>{generate_prose(n, 150)}</p></div>"
    for n in range(10, 15)
)
SMALL_PRINT = f"<div>{generate_prose(20, 12)}</div>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header>{HEADLINE}</header>
        {PARAGRAPHS}<footer>Filed under x</footer></article><section id="comments">{COMMENTS}</section></main>
        <aside><p>{generate_prose(21, 300)}</p></aside><footer>{SMALL_PRINT}</footer>""",
    "named divisions": f"""<div class="cookieNotice">{generate_prose(22, 90)}</div><div class="page has-sidebar">
        <div class="post">{HEADLINE}<div class="ad-slot">{generate_prose(23, 40)}</div><div>{PARAGRAPHS}</div></div>
        <div id="sidebar">{generate_prose(24, 100)}</div></div><div class="comment_list">{COMMENTS}</div>""",
    "nameless divisions": f"<div>{LINKS}</div>{SMALL_PRINT}<div>{HEADLINE}{PARAGRAPHS}</div>{LINKS}{SMALL_PRINT}",
    "nameless comments": f"<div><div>{HEADLINE}{PARAGRAPHS}</div><div>{COMMENTS}</div></div>{SMALL_PRINT}",
    "comments as articles": f"<article>{HEADLINE}{PARAGRAPHS}</article><article><p>{generate_prose(19, 400)}</p></article>",
    "flat": f"{SMALL_PRINT}{LINKS}{HEADLINE}{PARAGRAPHS}{LINKS}{SMALL_PRINT}",
    "table": f"<table><tr><td>{LINKS}<td>{HEADLINE}{PARAGRAPHS.replace('</p>', '')}<tr><td>{generate_prose(25, 9)}</table>",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><div>{HEADLINE}{PARAGRAPHS}</div></form>",
    "interrupted": f"""<article>{HEADLINE}<script>s = "</p>{generate_prose(26, 200)}"</script><style>p {{}}</style>
        <!-- {generate_prose(27, 50)} --><form><label>{generate_prose(28, 30)}</label><input></form><div hidden>{generate_prose(29, 50)}</div>
        {LINKS}<![unknown]>{PARAGRAPHS}""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_main_blocks(
            f"<!DOCTYPE html><html><head><title>Title</title></head><body>{LAYOUTS[layout]}"
        )
        == BLOCKS
    )


def paragraphs(blocks: list[str]) -> str:
    return "".join(f"<p>{block}</p>" for block in blocks)


@pytest.mark.parametrize("sizes", [(2, 4), (2, 7), (8, 2), (1, 9), (2, 3, 2)], ids=str)
@pytest.mark.parametrize(
    "page", ["<div>{}</div>", "<body>{}", "<div>{}<div>{comments}</div></div>"]
)
def test_extracts_article_split_across_sibling_containers(page, sizes):
    parts = [
        [*(generate_prose(10 * part_index + n, 100) for n in range(size)), "Short."]
        for part_index, size in enumerate(sizes)
    ]
    siblings = f"<div>{HEADLINE}{'</div><div>'.join(map(paragraphs, parts))}</div>"
    html = LINKS + page.format(siblings, comments=COMMENTS) + SMALL_PRINT
    assert extract_main_blocks(html) == [
        BLOCKS[0],
        *(block for part in parts for block in part),
    ]


def test_keeps_short_lead_with_article_body():
    html = f"<div><div>{HEADLINE}<p>In brief.</p><div>By a writer</div></div>{LINKS}<div>{PARAGRAPHS}</div></div>"
    assert extract_main_blocks(html) == [
        BLOCKS[0],
        "In brief.",
        "By a writer",
        *BLOCKS[1:],
    ]


@pytest.mark.parametrize(
    ("page", "label"),
    [
        ("<div>{lead}</div><div>{steps}</div>", "h2"),
        ("<div>{lead}{steps}</div>", "b"),
        ("<article><div>{lead}</div><div>{steps}</div></article>", "b"),
        ("<div>{lead}</div><div>{more}{steps}</div>", "b"),
        ("<div>{lead}</div><div>{steps}</div><div>{more}</div>", "b"),
    ],
)
def test_labelled_sections_are_not_misclassified_as_comments(page, label):
    texts = [generate_prose(n, 100) for n in range(40, 44)]
    steps = "".join(
        f"<div><{label}>Step {n}</{label}><p>{text}</p></div>"
        for n, text in enumerate(texts)
    )
    extracted = extract_main_blocks(
        page.format(
            lead=HEADLINE + PARAGRAPHS,
            steps=steps,
            more=paragraphs([generate_prose(44, 120)] * 2),
        )
    )
    assert {*BLOCKS, *texts} <= set(extracted)


@pytest.mark.parametrize(
    "standfirst", ["In brief.", generate_prose(50, 100)], ids=["short", "long"]
)
@pytest.mark.parametrize("body", ["{}", "<div>{}</div>", "<article>{}</article>"])
def test_keeps_body_after_article_element(body, standfirst):
    html = f"{LINKS}<article>{HEADLINE}<p>{standfirst}</p></article>{body.format(PARAGRAPHS)}{LINKS}{SMALL_PRINT}"
    assert extract_main_blocks(html) == [BLOCKS[0], standfirst, *BLOCKS[1:]]


def test_keeps_short_article_after_longer_text():
    html = f"<div><p>{generate_prose(51, 200)}</p></div>{LINKS}<article>{HEADLINE}<p>In brief.</p></article>"
    assert extract_main_blocks(html)[-2:] == [BLOCKS[0], "In brief."]


def test_keeps_headline_outside_article_element():
    lead = f"<div>{HEADLINE}<div>By a writer</div><div>Today</div><article>{PARAGRAPHS}</article></div>"
    assert extract_main_blocks(f"{lead}<div>{PARAGRAPHS}</div>") == [
        BLOCKS[0],
        "By a writer",
        "Today",
        *BLOCKS[1:] * 2,
    ]


def test_normalizes_entities_inline_markup_and_whitespace():
    html = "<article><p> caf&eacute; &amp;lt; &#x1F600;\n\t<b>bo</b>ld<br>next <a href=/>link</a>. <p><i>open</article>"
    assert extract_main_blocks(html) == ["café &lt; 😀 bold next link.", "open"]


def test_smoothing_keeps_short_line_between_long_lines():
    ratios = np.array([2, 1, 2, 1, 90, 80, 3, 85, 95, 1, 2, 1, 2.0])
    assert not content_cluster_mask(ratios)[6]
    assert np.flatnonzero(content_cluster_mask(smooth(ratios, 0.8))).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]
    assert content_cluster_mask(np.array([70, 90, 80.0])).all()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <tr> <nav> </body> <![ <!-- < & &# x é".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        block == " ".join(block.split()) != ""
        for block in extract_main_blocks("".join(fragments))
    )


def test_handles_edge_case_pages(spark):
    long_text = generate_prose(30, 50_000)
    cases = [
        (None, "u", "bare text", "bare text"),
        (1, None, None, ""),
        (2, "u", "", ""),
        (3, "u", f"<nav>{LINKS}</nav><footer>small print</footer>", ""),
        (4, "u", "<div>" * 20_000 + long_text, long_text),
        *[(5, "u", "<p>one</p><p>two</p>", "one\ntwo")] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_df(
            spark, [case[:3] for case in cases], "page_id long, url string, html string"
        )
    )
    assert collect_sorted_tuples(
        extract_main_text(pages_df), "page_id", "url", "text"
    ) == [(*case[:2], case[3]) for case in cases]
    assert extract_main_text(pages_df.limit(0)).count() == 0
