"""Tests for main-text extraction, using pages with known article text."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scrollgauge.llm import queries
from scrollgauge.llm.extraction import (
    BlockRules,
    Label,
    classify_blocks,
    extract_main_text,
    extract_page_text,
)
from scrollgauge.llm.html_blocks import split_blocks
from scrollgauge.sources.literals import create_df
from tests.llm.made_up import junk, prose, with_conflicting_columns
from tests.support import assert_same_rows

# All pages, ads and reader comments here are synthetic test data.
LINES = [
    "A headline",
    prose(60, 1),
    "Short.",
    prose(50, 2),
    "Part two",
    prose(40, 3),
    "The end.",
]
TAGS = ["h1", "p", "p", "p", "h2", "p", "p"]
BODY = "".join(f"<{tag}>{line}</{tag}>" for tag, line in zip(TAGS, LINES))
LINKS = "<ul>" + "<li><a href='/x'>Some other page</a>" * 4 + "</ul>"
COMMENT_BODY = f"<p>{prose(70, 9)}</p>"
COMMENT = f"<div class=f><div><a href=/u>A reader</a></div>{COMMENT_BODY}</div>"

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}
        <footer>{COMMENT_BODY}</footer></article><section>{COMMENT_BODY}</section></main>
        <aside>{COMMENT_BODY}</aside><form><label>Mail</label><input></form>""",
    "class names": f"""<div id="cookieNotice">{COMMENT_BODY}</div><div class="page has-sidebar">
        <div class="post-body">{BODY}<div class="ad-slot">Buy this.</div></div>
        <div class="sidebar"><p>About us</p></div></div><ol id="comments"><li>{COMMENT_BODY}</ol>""",
    "no names": f"""<div>Welcome</div>{LINKS}<div>Buy this, it is the best of all.</div>
        <div>{BODY}</div><div>{LINKS}</div><div>&copy; Nobody</div>""",
    "meaningless names": f"""<div class=a>{COMMENT_BODY}</div><div class=b>{LINKS}</div>
        <div class=c><div class=d>{BODY}</div><div class=e>{COMMENT * 5}</div></div>""",
    "sections": "".join(
        f"<div class=s>{part}</div>" for part in re.split("(?=<h2>)", BODY)
    )
    + f"{LINKS}{COMMENT}",
    "teasers and nested comments": f"""<article>{BODY}<article>{COMMENT_BODY}</article></article>
        <article><h2>Next</h2>{COMMENT_BODY}</article>""",
    "a headline above the body": f"""<h1>Site</h1><nav>{LINKS}</nav>
        {BODY.replace("</h1>", "</h1><div class=entry-content>")}</div>""",
    "misleading names": f"""<div class=layout-sidebar><article class="tag-social">{BODY}</article>
        </div><aside>{COMMENT_BODY * 9}</aside>""",
    "a table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Imprint<td>{LINKS}</table>",
    "one big form": f"<form><div>{LINKS}</div><div>{BODY}</div></form>",
    "unmarked comments": f"<div>{BODY}</div><div><h3>2 Comments</h3>{COMMENT_BODY}{COMMENT_BODY}</div>",
    "links in the article": f"<article>{BODY}<h3>Read on</h3>{LINKS}</article>",
    "unseen parts": f"""<head><title>Title</title><style>p {{}}</style></head><div>{BODY}<!-- x -->
        <script>a = "</p>"</script><p hidden>No</p><p style="display: none">No</p></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == LINES


def test_classifies_blocks_by_length_stop_words_and_links():
    texts = [
        prose(60, 1),
        prose(18, 1),
        "Of the.",
        "word " * 60,
        f"<a href=x>{prose(60, 1)}</a>",
    ]
    labels = classify_blocks(split_blocks("<p>".join(texts)), BlockRules())
    assert labels == [Label.GOOD, Label.PROSE, Label.UNCLEAR, Label.UNCLEAR, Label.BAD]


def test_classifies_short_blocks_by_context():
    page = f"{LINKS}<div>Note</div>{LINKS}<div>{COMMENT_BODY}</div><div>Note</div><div>{COMMENT_BODY}</div>"
    assert extract_page_text(page).split("\n") == [prose(70, 9), "Note", prose(70, 9)]


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;b &lt;i&gt;\n\t&#233;<b>x<i>y</b> <a href=z>z</a>&nbsp;1<br>2"
    assert extract_page_text(f"{page}<br> <br>3") == "a&b <i> éxy z 1 2\n3"


@pytest.mark.parametrize("frame", ["article", "div"])
@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ('<h2 id="related-work">Related work</h2>', "Related work"),
        ('<h2><span id="Social_life">Social life</span></h2>', "Social life"),
        ('<h2 class="section-header">Next</h2>', "Next"),
        ('<pre>x = 1 <span class="token comment"># one</span></pre>', "x = 1 # one"),
    ],
)
def test_keeps_content_with_boilerplate_like_class_or_id(frame, markup, text):
    page = f"{LINKS}<{frame}>{BODY}{markup}{COMMENT_BODY}</{frame}>{LINKS}"
    assert extract_page_text(page).split("\n") == [*LINES, text, prose(70, 9)]


def test_mismatched_heading_end_tag_closes_heading():
    page = f"<h3 class=promo>Buy this.</h4><div>{BODY}</div>{LINKS * 20}"
    assert extract_page_text(page).split("\n") == LINES


def test_heading_with_comments_class_or_id_still_starts_comment_section():
    page = f"<div>{BODY}<h3 id=comments>Comments</h3>{COMMENT_BODY}{COMMENT_BODY}</div>"
    assert extract_page_text(page).split("\n") == LINES
    assert (
        extract_page_text(page.replace("id=comments", "class=comments-title")).split(
            "\n"
        )
        == LINES
    )


def test_keeps_non_prose_text_inside_article_tag():
    text = "word " * 80 + junk(80, 2)
    assert (
        extract_page_text(f"{COMMENT_BODY}<article><h1>Hi</h1>{text}</article>")
        == f"Hi\n{text}"
    )


TAG_NAMES = "a article b br div h1 li main nav p section span td".split()
HTML_FRAGMENTS = [
    *(f"<{n}>" for n in TAG_NAMES),
    *(f"</{n}>" for n in TAG_NAMES),
    "<p class=post>",
    "<div class=s>",
]


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(HTML_FRAGMENTS)
        | st.sampled_from([" Hi ", LINKS, COMMENT_BODY]),
        max_size=30,
    )
)
def test_malformed_html_yields_subsequence_of_blocks(fragments):
    blocks = (block.text for block in split_blocks("".join(fragments)))
    assert all(
        line in blocks for line in extract_page_text("".join(fragments)).splitlines()
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    paragraphs = [prose(40, n) for n in range(3000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>{COMMENT_BODY}</footer>", ""),
        ("</p></div><![nonsense]><article>Open <b", "Open"),
        ("<div>" * 20_000 + COMMENT_BODY, prose(70, 9)),
        ("<p>".join(paragraphs), "\n".join(paragraphs)),
    ] * 2
    rows = [(None, page, "extra", article) for page, article in cases]
    pages_df = create_df(
        spark, rows, "page_id long, html string, text string, article string"
    )
    actual = extract_main_text(with_conflicting_columns(pages_df)).collect()
    assert [row.text for row in actual] == [article for _, article in cases]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def marked_article(page):
    article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(x).split()) for x in re.split("<[^>]*>", article_html)
    )
    return "\n".join(filter(None, blocks))


def test_query_extracts_tagged_articles_from_supplied_pages(spark, supplied_dir):
    pages = pq.read_table(f"{supplied_dir}/pages.parquet").to_pydict()
    articles = list(map(marked_article, pages["html"]))
    expected = zip(pages["page_id"], pages["url"], articles, map(len, articles))
    assert_same_rows(queries.page_texts(spark, supplied_dir), expected)


def test_extracts_supplied_articles_without_semantic_markup(supplied_dir):
    pages = pq.read_table(f"{supplied_dir}/pages.parquet")["html"].to_pylist()
    stripped_pages = (
        re.sub(r"<(/?)(nav|article|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    )
    exact_matches = sum(
        extract_page_text(stripped) == marked_article(page)
        for stripped, page in zip(stripped_pages, pages)
    )
    assert exact_matches >= 0.98 * len(pages)
