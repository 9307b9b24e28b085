"""Tests for main text extraction. All pages are synthetic."""

import pytest

from jobgauge.llm.main_text import extract_main_text, find_content_bounds
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import make_corpus_df, with_conflicting_columns

FIRST_PARAGRAPH = (
    "The river rose overnight and the ferry stayed on the far bank until noon. " * 3
    + "Then."
)
SECOND_PARAGRAPH = (
    "Farmers drove their cattle up the old road, as they do in most springs. " * 3
    + "End."
)
ARTICLE_HTML = f"<h1>High water</h1><p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p><p>Last.</p>"
EXPECTED_TEXT = f"High water {FIRST_PARAGRAPH} Short. {SECOND_PARAGRAPH} Last."
MENU_HTML = "<ul>" + "<li><a href='/x'>A rather long menu entry</a>" * 30 + "</ul>"
COMMENT_TEXT = "I have my own opinion about this and it takes many words to say. " * 12

PAGES = {
    "marked": (
        "<html><head><title>Site</title><style>p{}</style><script>var a='</p>';</script></head>"
        f"<body><header>{COMMENT_TEXT}</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article>"
        f"<aside>{COMMENT_TEXT}</aside><form>{COMMENT_TEXT}</form><footer>{COMMENT_TEXT}</footer>",
        EXPECTED_TEXT,
    ),
    "named by class": (
        f"<body class='sidebar'><div id='siteHeader'>{COMMENT_TEXT}</div><p class='cookie-bar'>{COMMENT_TEXT}"
        f"<div class='post has-sidebar'>{ARTICLE_HTML}</div><div id='comments'><p>{COMMENT_TEXT}</p></div>",
        EXPECTED_TEXT,
    ),
    "told by density alone": (
        f"<div class='a'>{MENU_HTML}</div><div class='b'>Buy two, get one free</div>"
        f"<div class='c'>{ARTICLE_HTML}</div><div class='d'><p>Nice one!</p></div><div>All rights</div>",
        EXPECTED_TEXT,
    ),
    "followed by long unmarked comments": (
        f"<div class='a'>{ARTICLE_HTML}</div>"
        + f"<div class='b'>Kim<p>{COMMENT_TEXT[:300]}</div>" * 9,
        EXPECTED_TEXT,
    ),
    "in sections": (
        f"<div>Menu</div><section id='1'><h1>High water</h1><p>{FIRST_PARAGRAPH}</section><section id='2'>"
        f"<h2>Short.</h2><p>{SECOND_PARAGRAPH}</section><section><p>Last.</section><div>Imprint</div>",
        EXPECTED_TEXT,
    ),
    "with its headline apart": (
        f"<div class='a'><h1>High water</h1><p>{FIRST_PARAGRAPH}</div>"
        f"<div class='b'><p>Short.<p>{SECOND_PARAGRAPH}<p>Last.</div><div>Imprint</div>",
        EXPECTED_TEXT,
    ),
    "laid out in a table": (
        f"<table><tr><td class='l'>{MENU_HTML}Since 1999<td>{ARTICLE_HTML}<td class='r'>Weather</table>",
        EXPECTED_TEXT,
    ),
    "interrupted": (
        f"<article><header><h1><a href='/'>High water</a></h1></header><p>{FIRST_PARAGRAPH}"
        f"<div class='ad'>{COMMENT_TEXT}</div><div><div><p>Short.</div></div><p>{SECOND_PARAGRAPH}<br>Last."
        f"{MENU_HTML}<article>{COMMENT_TEXT}</article><p hidden>{COMMENT_TEXT}</p></article>",
        EXPECTED_TEXT,
    ),
    "wrapped in a form": (
        f"<form><label>Search</label><article>{ARTICLE_HTML}</article></form>",
        EXPECTED_TEXT,
    ),
    "indented": (
        ARTICLE_HTML.replace("<p>", "\n\n\n\n\n   <p>\n").replace(". ", ".\n\t"),
        EXPECTED_TEXT,
    ),
    "shorter than its footer": (
        "<article><p>Closed today.</p></article><div>Registered in the county court, no. 12</div>",
        "Closed today.",
    ),
    "references and inline tags": (
        "<p>un<b>bro</b>ken &amp;lt; &lt;b&gt; caf&eacute;&nbsp;&#x1F600; 1 < 2<!-- no --></p>",
        "unbroken &lt; <b> café 😀 1 < 2",
    ),
    "broken": ("</div></p><![bad]><p>Still <i>here<script>never closed", "Still here"),
    "endless tag": ("<p>Before" + '<a b=" <a ' * 100_000, "Before"),
    "endless comment": ("<p>Before" + "<!-- >" * 100_000, "Before"),
    "odd attributes": (
        "<P title='a > b' Class = 'story'><svg/>Kept<p CLASS=ad>Sale",
        "Kept",
    ),
    "impossible characters": (f"&#{'9' * 10_000};&#xD800;", "\ufffd\ufffd"),
    "very long": (
        f"<div><p><b>{FIRST_PARAGRAPH}" * 5_000,
        " ".join([FIRST_PARAGRAPH] * 5_000),
    ),
    "only furniture": (f"<nav>{MENU_HTML}</nav><script>go()</script>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [{"url": name, "html": html} for name, (html, _) in PAGES.items()]
    results = extract_main_text(
        with_conflicting_columns(make_corpus_df(spark, "pages", rows))
    ).collect()
    return {row.url: (row.text, row.n_chars) for row in results}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(extracted, name):
    _, expected_text = PAGES[name]
    assert extracted[name] == (expected_text, len(expected_text))


def test_content_bounds_span_first_density_rise_to_last_drop():
    lengths = [9, 0, 0, 5, 100, 0, 0, 3, 0, 0, 80, 2, 0, 0, 9]
    assert find_content_bounds(lengths, 2, 0.4) == (2, 12)
    assert find_content_bounds(lengths, 2, 0.9) == (2, 5)
    assert (
        find_content_bounds([], 2, 0.4) == find_content_bounds([0, 0], 2, 0.4) == (0, 0)
    )


def test_preserves_duplicate_pages_without_shuffle(spark, capsys):
    pages_df = make_corpus_df(spark, "pages", [{"page_id": 1, "html": "twice"}] * 2)
    result_df = extract_main_text(pages_df.selectExpr("*", "1 AS text", "2 AS n_chars"))
    assert collect_sorted_rows(result_df) == [(1, None, "twice", 5)] * 2
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out
