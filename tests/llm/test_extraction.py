"""Tests for extracting the main text from HTML. All pages defined here are synthetic."""

import time

import pytest

from tallymill.llm.extraction import extract_main_text, extract_page_text
from tallymill.llm.queries import page_texts
from tests.llm.corpora import add_colliding_columns
from tests.support import (
    assert_rows,
    get_physical_plan,
    run_sql,
    get_test_data_dir,
    to_sorted_tuples,
)

FIRST_PARAGRAPH = (
    "The river rose in the night, and by morning it was over the bridge that leads to the mill. "
    * 3
    + "It fell."
)
SECOND_PARAGRAPH = (
    "It was not the first time that the town had to leave, and it will not be the last of them. "
    * 3
    + "So be it."
)
NAV_MENU_HTML = '<div><a href="/">Home</a> <a href="/news">News</a></div>'


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav><p>{SECOND_PARAGRAPH}</p></nav>",
        f"<aside>{SECOND_PARAGRAPH}</aside>",
        f"<footer>{SECOND_PARAGRAPH}</footer>",
        f"<form><label>{SECOND_PARAGRAPH}</label></form>",
        f'<div class="box cookie-notice">{SECOND_PARAGRAPH}</div>',
        f'<section id="readerComments"><article><p>{SECOND_PARAGRAPH}</p></article></section>',
        f'<p style="display: none">{SECOND_PARAGRAPH}</p>',
        f'<script>var s = "</p><p>{SECOND_PARAGRAPH}";</script>',
        f"<style>{SECOND_PARAGRAPH}</style><!-- <p>{SECOND_PARAGRAPH}</p> -->",
        NAV_MENU_HTML,
    ],
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_removes_boilerplate_even_when_it_resembles_prose(furniture, tag):
    assert (
        extract_page_text(
            f"<body>{furniture}<{tag}><p>{FIRST_PARAGRAPH}</p></{tag}>{furniture}</body>"
        )
        == FIRST_PARAGRAPH
    )


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="content-sidebar-wrap"><article>{title}{story}</article><aside>{other}</aside></div>',
        '<div class="sidebar-layout"><article><header>{title}By us</header>{story}</article></div>',
        '<article class="post comments-open">{title}{story}</article><div class="comments">{other}</div>',
        "<nav><a href=/>Home</a><article>{title}{story}</article><footer>{other}</footer>",
        '<form><div class="menu">{other}</div><div>{title}{story}</div></form>',
        "<main><article>{title}{story}</article><div><h3>More</h3><p>Buy now.</p></div></main>",
        "<main>{title}{story}<article><p><a href=/next>Next story</a></article></main>",
        "<div>{title}{story}</div><div><h3>3 Comments</h3><h4>Kim</h4>{other}<h3>Leave a reply</h3></div>",
        "<article>{title}{story}<section><h2>Kommentare (1)</h2><article>{other}</article></section></article>",
        '<div>{title}{story}</div><ol class="commentlist"><li>{other}</ol><div id="disqus_thread">{other}</div>',
        '<header><h1>Site</h1></header><div><div class="post-header">{title}<p>Monday</div>{story}</div>',
        '<div>{title}<div class="entry-content">{story}</div></div>',
    ],
)
def test_extracts_headline_and_body_across_layouts(layout):
    page = layout.format(
        title="<h1>Flood</h1>",
        story=f"<p>{FIRST_PARAGRAPH}</p>",
        other=f"<p>{SECOND_PARAGRAPH}</p>",
    )
    assert extract_page_text(page) == f"Flood\n\n{FIRST_PARAGRAPH}"


@pytest.mark.parametrize(
    "opening",
    ["<header>", "<aside><article>", '<div id="comments"><article>', "<dialog>"],
)
def test_boilerplate_only_page_yields_empty_text(opening):
    assert extract_page_text(f"{opening}<h1>Flood</h1><p>{FIRST_PARAGRAPH}") == ""


@pytest.mark.parametrize("tag", ["div", "main"])
@pytest.mark.parametrize("n_teasers", [3, 30])
@pytest.mark.parametrize(
    "paragraphs", [[FIRST_PARAGRAPH] * 4, [FIRST_PARAGRAPH[:90]] * 11]
)
def test_keeps_main_content_regardless_of_teaser_count(tag, n_teasers, paragraphs):
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    page = (
        f"<{tag}><h1>Flood</h1>{body}</{tag}>"
        + f"<article><p>{SECOND_PARAGRAPH[:90]}</p></article>" * n_teasers
    )
    assert extract_page_text(page).startswith("\n\n".join(["Flood", *paragraphs]))


@pytest.mark.parametrize("tag", ["div", "article"])
def test_keeps_all_prose_when_article_contains_less_than_half(tag):
    page = f"<{tag}><p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}</{tag}><article><p>{SECOND_PARAGRAPH}</article>"
    assert extract_page_text(page).split("\n\n") == [
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


def test_keeps_content_section_titled_comments():
    sections = "".join(
        f"<section><h2>{name}</h2><p>{FIRST_PARAGRAPH}</section>"
        for name in ("Names", "Comments", "Loops")
    )
    assert extract_page_text(f"<article>{sections}</article>").split("\n\n")[::2] == [
        "Names",
        "Comments",
        "Loops",
    ]


def test_short_blocks_inherit_label_from_nearest_classified_neighbours():
    page = f"{NAV_MENU_HTML}<p>Log in</p>{NAV_MENU_HTML}<div><h2>Flood</h2><p>{FIRST_PARAGRAPH}<p>Then rain.<p>More.<p>{SECOND_PARAGRAPH}</div>{NAV_MENU_HTML}<p>Top"
    assert extract_page_text(page).split("\n\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        "Then rain.",
        "More.",
        SECOND_PARAGRAPH,
    ]


def test_removes_keyword_stuffing():
    assert (
        extract_page_text(
            f"<div>{'cheap flights hotels deals ' * 12}</div><div><p>{FIRST_PARAGRAPH}</p></div>"
        )
        == FIRST_PARAGRAPH
    )


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = f"<article><h1> Caf&eacute;\n &amp;lt; <b>t</b>ea&#33;</h1><p><b>{FIRST_PARAGRAPH}<br><p>a<br>b</article>"
    assert extract_page_text(page) == f"Café &lt; tea!\n\n{FIRST_PARAGRAPH}\n\na b"


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<div>",
        "<a href='",
        "<!--",
        "<script>",
        "</i>",
        "<p class=",
        "&",
        "<nav><h1>a",
    ],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_page_text(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_pages_and_colliding_columns(table):
    long_text = "\n\n".join([FIRST_PARAGRAPH] * 5_000)
    pages = [
        (1, "u", None),
        (None, None, ""),
        (3, "u", NAV_MENU_HTML),
        (4, "u", f"<p>{FIRST_PARAGRAPH}" * 5_000),
    ] + [(5, "u", FIRST_PARAGRAPH)] * 2
    pages = add_colliding_columns(
        table(pages, "page_id long, url string, html string")
    ).selectExpr("*", "1 AS text")
    result = extract_main_text(pages)
    expected = [
        (1, "", 0),
        (None, "", 0),
        (3, "", 0),
        (4, long_text, len(long_text)),
    ] + [(5, FIRST_PARAGRAPH, len(FIRST_PARAGRAPH))] * 2
    assert_rows(result.select("page_id", "text", "n_chars"), expected)
    assert to_sorted_tuples(result.select("key").distinct()) == [("mine",)]
    assert (
        "Exchange" not in get_physical_plan(result)
        and extract_main_text(pages.limit(0)).isEmpty()
    )


def test_page_texts_match_article_words(spark):
    articles_sql = r"""
        SELECT page_id, regexp_replace(regexp_extract(html, '(?s)<article>(.*)</article>', 1), '<[^>]*>', ' ', 'g')
        FROM pages WHERE NOT regexp_matches(html, '(?s)<article>.*&.*</article>')"""
    text_by_id = dict(
        to_sorted_tuples(
            page_texts(spark, get_test_data_dir("sf0.01")), "page_id", "text"
        )
    )
    expected = to_sorted_tuples(run_sql(articles_sql, get_test_data_dir("sf0.01")))
    assert len(expected) > 100 and all(
        text_by_id[page_id].split() == article.split() for page_id, article in expected
    )
