"""Tests for main-text extraction. All pages are synthetic."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest

from coverline.llm.__main__ import main
from coverline.llm.main_text import extract_main_text, extract_page_text
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_random_sentence, with_conflicting_columns

FIRST, SECOND, THIRD = (
    make_random_sentence(random.Random(seed), 80) for seed in range(3)
)
NAV_LINKS_HTML = '<div><a href="/">Home</a> <a href="/news">News</a></div>'


def test_classifies_blocks_without_semantic_markup():
    keywords = "cheap flights hotels cars tickets deals offers coupons bargains discounts sales"
    page = (
        f"<div>Site name</div>{NAV_LINKS_HTML}<h2>Title</h2><p>{FIRST}<p>Short.<p>{SECOND}<p>End."
        f"<div>Print</div><div>{keywords}</div><div>Between</div>{NAV_LINKS_HTML}<div>© {THIRD}</div>"
    )
    assert extract_page_text(page).split("\n") == [
        "Title",
        FIRST,
        "Short.",
        SECOND,
        "End.",
    ]


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<header><p>{}</p></header>",
        "<aside><article>{}</article></aside>",
        "<form><label>{}</label></form>",
        '<div id="cookie-notice"><div>x</div><p>{}</div>',
        '<section class="user comments"><p>{}</section>',
        '<p class="ad">{}',
        '<div style="display: none">{}</div>',
        '<script>var a = "</p>{}";</script>',
        "<!-- {} -->",
        '<p><a href="/other">{}</a></p>',
    ],
)
@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_removes_boilerplate_elements_containing_prose(furniture, wrapper):
    inner = f"<p>{FIRST}</p>{furniture.format(THIRD)}<p>{SECOND}</p>"
    page = f'<body class="sidebar"><{wrapper} class="has-comments">{inner}</{wrapper}>'
    assert extract_page_text(page) == f"{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    "article", ["<article>{}</article>", '<div id="post-body">{}</div>']
)
def test_keeps_article_when_form_wraps_page(article):
    inner = article.format(f"<h1>Title</h1><p>{FIRST}</p>")
    teaser = f"<aside><article>{SECOND}</article></aside>"
    page = f"<form><header><h1>Site</h1></header>{inner}{teaser}<label>{THIRD}</label></form>"
    assert extract_page_text(page) == f"Title\n{FIRST}"


def test_keeps_short_and_non_alphabetic_blocks_in_article():
    page = (
        f"<title>Tab</title><p>{THIRD}<article><header><h1>Head</h1>By someone</header>"
        "<p><b>one &amp;lt;\n two<br>th<i>re</i>e<br> <br>&#x1F600; caf&eacute;"
        "<p>1 | 2 | 3</article>"
    )
    assert (
        extract_page_text(page)
        == f"{THIRD}\nHead\none &lt; two three\n😀 café\n1 | 2 | 3"
    )


@pytest.mark.parametrize(
    "teaser", ["Read this next.", f"{THIRD} {THIRD} {THIRD}"], ids=len
)
@pytest.mark.parametrize(
    "mark", ["<article>{}</article>", '<div id="post-body">{}</div>']
)
def test_keeps_content_outside_article_markup(mark, teaser):
    content = f"<div><h2>Title</h2><p>{FIRST}<p>Short.<p>{SECOND}</div>"
    page = f"<div>Site name</div>{NAV_LINKS_HTML}{content}{NAV_LINKS_HTML}{mark.format(teaser)}<div>Print</div>"
    assert extract_page_text(page).split("\n") == [
        "Title",
        FIRST,
        "Short.",
        SECOND,
        teaser,
    ]


def test_handles_edge_case_pages(spark):
    pages = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<article><![odd]><p>a < b</i></div> &#" + "9" * 5000 + ";"),
        (4, "u", "<main>" + "<div><b>x" * 50_000),
        (None, "u", "<article>same"),
        (None, "u", "<article>same"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, url string, html string")
    )
    assert collect_sorted_rows(
        extract_main_text(pages_df.withColumn("text", pages_df.url))
    ) == [
        (None, "u", "same", 4),
        (None, "u", "same", 4),
        (1, None, "", 0),
        (2, "u", "", 0),
        (3, "u", "a < b\n�", 7),
        (4, "u", "\n".join("x" * 50_000), 99_999),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_cli_extracts_article_from_each_page(spark, medium, tmp_path):
    expected = []
    for page in pq.read_table(f"{medium}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected.append((page["page_id"], "\n".join(filter(None, blocks))))
    main(["page_texts", "--data", medium, "--output", str(tmp_path / "texts")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "texts")), "page_id", "text"
    ) == sorted(expected)
