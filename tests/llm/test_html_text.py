"""Tests for main-text extraction from HTML. All pages, ads and comments are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from orderlens.llm.html_blocks import TextBlock
from orderlens.llm.html_text import (
    BlockThresholds,
    BlockLabel,
    extract_main_text,
    extract_page_text,
)
from orderlens.llm.queries import page_texts
from tests.llm.corpora import generate_spam, generate_prose
from tests.support import make_df, collect_sorted_rows

FIRST, SECOND, CHATTER = (
    " ".join(generate_prose(seed, 70).split()) for seed in (1, 2, 3)
)
ARTICLE_HTML = (
    f"<h1>A title</h1><p>{FIRST}</p><p>Short one</p><h2>Next</h2><p>{SECOND}<p>The end."
)
ARTICLE_TEXT = f"A title\n{FIRST}\nShort one\nNext\n{SECOND}\nThe end."
MENU_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>News of the day</a></ul>"
COMMENT_HTML = f"<p>{CHATTER}</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>Bye",
        f"<main><article>{ARTICLE_HTML}<aside>{COMMENT_HTML}</aside></article><section>{COMMENT_HTML}</main>",
        f"<article>{ARTICLE_HTML}<div id='userComments'><article>{COMMENT_HTML * 9}</article></div></article>",
        f"<div class=cookie-notice>{CHATTER}</div><div class=x1>{ARTICLE_HTML}</div><div>{COMMENT_HTML}</div>",
        f"<body class=has-sidebar><form><div class=with-ads>{MENU_HTML}<div>{ARTICLE_HTML}</div></div></form>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>© 2024 All rights reserved</table>",
        f"{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}<form>{COMMENT_HTML}<button>Send</button></form>",
        f"<article>{ARTICLE_HTML}<h3>More stories</h3>{MENU_HTML}<p hidden>{CHATTER}</p></article>",
    ],
)
def test_extracts_article_across_page_layouts(page):
    assert extract_page_text(page) == ARTICLE_TEXT


def test_first_pass_classifies_blocks_by_length_links_and_stop_words():
    cases = {
        (FIRST, 0): BlockLabel.GOOD,
        (FIRST[:100], 0): BlockLabel.NEAR_GOOD,
        (FIRST, len(FIRST)): BlockLabel.BAD,
        ("Too short to tell", 0): BlockLabel.SHORT,
        (generate_spam(2, 60), 0): BlockLabel.NOT_PROSE,
    }
    assert {
        key: BlockThresholds().label(TextBlock(key[0], "p", key[1])) for key in cases
    } == cases


def test_short_block_inherits_label_from_nearest_classified_neighbours():
    page = f"{MENU_HTML}<p>lost</p>{MENU_HTML}<p>{FIRST}<p>one<p>two<p>{SECOND}<p>tagline</p>{MENU_HTML}"
    assert extract_page_text(page).split("\n") == [FIRST, "one", "two", SECOND]


def test_strips_markup_and_decodes_html_entities():
    page = (
        "<title>No</title><script>x = '</p><p>no'</script><style>p>b{}</style><!-- <p>no -->"
        "<article><h1> Fish &amp;\n chips </h1><p title='a>b'>1 < 2, un<b>bro</b>ken&#33;<br>"
        "&lt;p&gt; <svg><text>no</text></svg>&#x1F600;<br><br>apart<![if x]></article>"
    )
    assert extract_page_text(page) == "Fish & chips\n1 < 2, unbroken! <p> 😀\napart"


@pytest.mark.parametrize(
    "piece", ["<div>", "<a href='", "<!--", "</p>", "<", '<b x="y ']
)
def test_pathological_markup_does_not_crash_or_hang(piece):
    assert extract_page_text(f"<p>{FIRST}</p>{MENU_HTML}{piece * 50_000}") == FIRST


def test_handles_edge_case_rows_and_empty_input(spark):
    long_page = "<article>" + f"<p>{FIRST}" * 8000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", MENU_HTML),
        *[(3, "u", ARTICLE_HTML)] * 2,
        (4, "", long_page),
    ]
    pages_df = make_df(
        spark, "page_id bigint, url string, html string, text int, n_chars string", rows
    )
    actual_df = extract_main_text(pages_df).select("page_id", "text", "n_chars")
    expected_texts = ["", "", "", ARTICLE_TEXT, ARTICLE_TEXT, "\n".join([FIRST] * 8000)]
    assert collect_sorted_rows(actual_df) == [
        (page_id, text, len(text))
        for page_id, text in zip([None, 1, 2, 3, 3, 4], expected_texts)
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_exact_article_text_from_all_sample_pages(spark, sample_dir):
    def get_expected_text(page_html):
        parts = re.split(
            "<[^>]*>", page_html.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    actual = dict(page_texts(spark, sample_dir).select("page_id", "text").collect())
    assert actual == {
        page["page_id"]: get_expected_text(page["html"]) for page in pages
    }
