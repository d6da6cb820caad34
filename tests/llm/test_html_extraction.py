"""Tests for main-text extraction across page layouts. All pages are synthetic."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketry.llm.html_extraction import (
    cluster_threshold,
    select_content_lines,
    extract_main_text,
)
from basketry.llm.html_lines import parse_lines
from basketry.llm.queries import html_extraction
from tests.llm.corpus import generate_text
from tests.support import assert_rows, create_df

BLOCKS = ["A title", generate_text(1, 60), "Yes.", generate_text(2, 45), "The end."]
HEADING = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
ARTICLE_HTML = HEADING + "".join(PARAGRAPHS)
NAV_LINKS_HTML = "".join(f"<li><a href='/{n}'>Section number {n}</a>" for n in range(8))
COMMENTS_HTML = "".join(
    f"<div><b>reader {n}</b><p>{generate_text(n, 70)}</p></div>" for n in range(10, 16)
)
PAGES = {
    "semantic tags": f"""<!DOCTYPE html><head><title>Site</title><style>p {{}}</style></head><body>
        <header><h1>Site</h1></header><nav><ul>{NAV_LINKS_HTML}</ul></nav><div>{generate_text(3, 200)}</div>
        <article>{ARTICLE_HTML}<aside>{generate_text(4, 30)}</aside></article><footer>{generate_text(5, 30)}</footer>""",
    "class names": f"""<div class="page has-sidebar"><div id="cookieNotice">{generate_text(3, 50)}</div>
        <div class="post">{HEADING}{PARAGRAPHS[0]}<div class="ad-slot">{generate_text(4, 20)}</div>
        {"".join(PARAGRAPHS[1:])}</div><div class="user_comments">{COMMENTS_HTML}</div></div>""",
    "no hints": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div>Today only: two for one</div><div>{ARTICLE_HTML}</div>
        <div><h3>More</h3><ul>{NAV_LINKS_HTML}</ul></div><div><p>Imprint</p><p>All rights kept</p></div>""",
    "layout table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "heading above the text": f"""<div><ul>{NAV_LINKS_HTML}</ul></div>
        <div>{HEADING}<div>{"".join(PARAGRAPHS)}</div></div>""",
    "split in two": f"""<ul>{NAV_LINKS_HTML}</ul><div><div>{HEADING}{"".join(PARAGRAPHS[:2])}</div>
        <div>{"".join(PARAGRAPHS[2:])}</div></div>""",
    "line breaks": f"<ul>{NAV_LINKS_HTML}</ul><div>{'<br><br>'.join(BLOCKS)}</div>",
    "one form around all": f"""<form><input><article><header>{HEADING}</header>
        {"".join(PARAGRAPHS)}<form>Your name <input></form></article></form>""",
    "comments as articles": f"""<main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article>{COMMENTS_HTML}</article></section></main>""",
    "cut off": f"<article>{ARTICLE_HTML.replace('</p>', '')}<script>x = '<p>no</p>'</script><a href='cut",
}


def extract(page: str) -> list[str]:
    return [line.text for line in select_content_lines(parse_lines(page))]


@pytest.mark.parametrize("build", PAGES)
def test_extracts_only_article_text(build):
    assert extract(PAGES[build]) == BLOCKS


@pytest.mark.parametrize("tag", ["div", "main"])
def test_single_teaser_article_does_not_replace_main_content(tag):
    content = f"<{tag}>{ARTICLE_HTML}</{tag}>"
    teaser = "<article><p>Read this next</p></article>"
    assert extract(content + teaser) == extract(teaser + content) == BLOCKS


SPLIT_LAYOUTS = {
    "uneven parts": "<div>{0}{1}{2}{3}</div><div class=ad>Buy now</div><div>{4}{5}</div>",
    "parts at two depths": "<div><div>{0}{1}{2}{3}</div></div><hr><div>{4}{5}</div>",
    "lead in the parent": "<div>{0}{1}<div>{2}{3}{4}{5}</div></div>",
    "lead above an advert": "<div>{0}{1}<div class=ad>Buy<br>now</div><div>{2}{3}{4}{5}</div>",
    "lead in a part of its own": "<div>{0}{1}</div><nav>Up<br>Down</nav><div>{2}{3}{4}{5}</div>",
    "lead above an article": "<main>{0}{1}<article>{2}{3}{4}{5}</article></main>",
    "several articles": "<article>{0}{1}{2}{3}</article><article>{4}{5}</article>",
    "an article and its sequel": "<article>{0}{1}{2}{3}</article><div>{4}{5}</div>",
}


@pytest.mark.parametrize("build", SPLIT_LAYOUTS)
def test_extracts_all_parts_of_split_content(build):
    texts = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([15, 67, 67, 28, 28])
    ]
    content = SPLIT_LAYOUTS[build].format(
        HEADING, *[f"<p>{text}</p>" for text in texts]
    )
    assert extract(f"<div>Today only</div><ul>{NAV_LINKS_HTML}</ul>{content}") == [
        BLOCKS[0],
        *texts,
    ]


def test_long_sibling_article_does_not_replace_main_content():
    page = f"<div>{ARTICLE_HTML}</div><article><h1>More</h1><p>{generate_text(3, 90)}</p></article>"
    assert extract(page)[: len(BLOCKS)] == BLOCKS


def test_teaser_does_not_inherit_main_content_density():
    page = (
        f"<div>{HEADING}{PARAGRAPHS[0]}</div><article><p>Read this next</p></article>"
    )
    assert extract(page) == BLOCKS[:2]


def test_handles_entities_inline_tags_and_whitespace():
    page = """<article><p> Fish &amp;amp;\n\t<b>ch</b>ips&#33; <a href=x>&euro;5</a><!-- no -->
        <span hidden>no</span></p><![odd]><ul><li>1 &lt; 2<li>&#x1F600;</ul></article>"""
    assert extract(page) == ["Fish &amp; chips! €5", "1 < 2", "😀"]


def test_threshold_separates_sparse_and_dense_clusters():
    assert cluster_threshold(np.array([0, 1, 2, 1, 80, 120, 100, 3.0])) == 50


MARKUP_FRAGMENTS = "<p> </p> <div> </div> <article> <li> <td> <nav> <a> <br> </b> <! <![ <!-- < > &# text"


@given(
    st.lists(st.sampled_from(MARKUP_FRAGMENTS.split()) | st.text(max_size=3)).map(
        "".join
    )
)
def test_malformed_html_yields_non_empty_normalized_lines(page):
    assert all(line and line == " ".join(line.split()) for line in extract(page))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = generate_text(7, 80_000)
    nested_html = "<div>" * 20_000 + "deep"
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        (long_text, long_text),
        (nested_html, "deep"),
    ]
    rows = [(page_id, page, "old") for page_id in (1, 1, None) for page, _ in cases]
    pages = create_df(spark, rows, "page_id long, html string, text string")
    expected = [(page_id, text) for page_id in (1, 1, None) for _, text in cases]
    assert_rows(extract_main_text(pages), expected)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_query_returns_text_blocks_of_each_article(spark, sample_folder):
    expected = []
    for page in pq.read_table(f"{sample_folder}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            re.sub("<[^>]*>", "", block) for block in re.split("<p>|<br>", article)
        ]
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(html_extraction(spark, sample_folder), expected)
