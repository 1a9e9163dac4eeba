"""Tests for main-text extraction. All pages, including the malformed ones, are synthetic."""

import html
import re
import time

import pytest

from flightstate.llm import queries
from flightstate.llm.main_text import extract_main_text, extract_page_text
from tests.llm.support import prose, run_sql, table, with_conflicting_columns
from tests.support import collect_column, collect_records, collect_tuples

FIRST = prose(70, 1)
SECOND = prose(90, 2)
REMARK = prose(18, 3)
ARTICLE = f"Title\n{FIRST}\nShort.\n{SECOND}"
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
MENU = "<ul>" + '<li><a href="/x">A section of the site</a></li>' * 6 + "</ul>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU}</header><main><article>{BODY}<footer>Share</footer></article>
        <section id="comments"><article><p>{prose(300)}</p></article></section></main><aside>{SECOND}</aside>""",
    "named boxes": f"""<div class="cookieNotice">{FIRST}</div><div class="page has-sidebar"><div>{BODY}</div>
        <div id="side-bar">{SECOND}</div></div><form><p>{REMARK}</p></form><div role="contentinfo">{REMARK}</div>""",
    "nameless boxes": f"""<div>{REMARK}</div><div>{MENU}</div><div>{BODY}</div>
        <div><h3>Two answers</h3><div><b>Ann</b><p>{REMARK}</p></div><div><b>Bo</b><p>{REMARK}</p></div></div>""",
    "long comments": f"<div>{BODY}</div><div><h3>2 Comments</h3><p>{SECOND}<p>{prose(300)}</div>",
    "table": f"<table><tr><td>{MENU}<p>{REMARK}<td>{BODY}<tr><td>{REMARK}</table>",
    "advert inside": f"""<div><h1>Title</h1><p>{FIRST}<span class="ad">Buy</span></p><div class="ad-slot"><p>Buy</div>
        <p hidden>Gone</p><p>Short.</p>{MENU}<p>{SECOND}</p></div>""",
    "headline apart": f"{MENU}<h1>Title</h1><div><p>{FIRST}<p>Short.<p>{SECOND}</div><p>{REMARK}</p>",
    "unclosed menu": f"<nav>{MENU}<article><header><h1>Title</h1></header>{FIRST}<br>Short.<br><br>{SECOND}",
    "form around all": f"<FORM>{MENU}<DIV>{BODY}</DIV></FORM>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE
    assert extract_page_text(LAYOUTS[layout].replace("><", ">\n\n  <")) == ARTICLE


@pytest.mark.parametrize("around", ["<main>{}</main>", "<div>{}</div>", "{}"])
@pytest.mark.parametrize(
    "section",
    ["<section>{}{}</section>", "<div>{}{}</div>", "<div>{}<div>{}</div></div>"],
)
def test_preserves_article_sections_of_unequal_length(around, section):
    sections = [
        ("h1", "Title", prose(40, 4)),
        ("h2", "Middle", prose(150, 5), prose(900, 6)),
        ("h2", "End", "So.", "Bye"),
    ]
    fragments = (
        section.format(f"<{tag}>{heading}</{tag}>", "<p>" + "<p>".join(texts))
        for tag, heading, *texts in sections
    )
    page = f"{MENU}{around.format(''.join(fragments))}<div><p>{REMARK}<p>Imprint</div>"
    assert extract_page_text(page) == "\n".join(
        text for _, *texts in sections for text in texts
    )


def test_preserves_headline_and_introduction_before_sections():
    page = f"<h1>Title</h1><p>Intro.<section><h2>A</h2><p>{SECOND}</section><section><p>x<p>y</section><p>{REMARK}"
    assert extract_page_text(page) == f"Title\nIntro.\nA\n{SECOND}\nx\ny"


def test_long_paragraph_does_not_exclude_text_in_other_containers():
    long_text = prose(5000)
    assert (
        extract_page_text(f"<div><p>{long_text}<p>a</div><div><p>{SECOND}<p>b</div>")
        == f"{long_text}\na\n{SECOND}\nb"
    )


def test_strips_markup_and_decodes_entities_once():
    page = """<title>No</title><style>p{}</style><script>s="</p>"</script><!-- <p>No</p> -->
        <p title="a>b">1 < 2 &amp;&#32;3&nbsp;&gt;\n 2, <b>bo</b>ld <a href=x>link</a> &amp;lt; &#x1F600;"""
    assert extract_page_text(page) == "1 < 2 & 3 > 2, bold link &lt; 😀"


def test_preserves_link_only_paragraph_in_article():
    assert (
        extract_page_text(f'<article>{BODY}<p><a href="/x">The source</a></article>')
        == f"{ARTICLE}\nThe source"
    )


def test_preserves_all_tied_content_regions():
    assert (
        extract_page_text(f"<div><p>{FIRST}<p>a</div>{MENU}<div><p>{FIRST}<p>b</div>")
        == f"{FIRST}\na\n{FIRST}\nb"
    )


@pytest.mark.parametrize(
    "unit", "<div>x|<b>x|</i>|<a b='|<!--|<|<script |<![ x|9|<li><p>x".split("|")
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    extract_page_text("<p>&#" + unit * 50_000)
    assert time.process_time() - start_time < 10


def test_extracts_articles_from_sample_pages(spark, data_dir):
    def extract_reference_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1] if page else "",
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    texts = [
        (row["page_id"], extract_reference_text(row["html"]))
        for row in collect_records(run_sql("FROM pages", data_dir), "page_id")
    ]
    expected = [(page_id, text, len(text)) for page_id, text in texts]
    assert (
        collect_tuples(
            queries.page_articles(spark, data_dir), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_returns_text_for_every_edge_case_row(spark):
    long_text = prose(200_000)
    rows = [
        (None, "Bare"),
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav>"),
        (4, "<p>x"),
        (4, "<p>x"),
        (5, f"<p>{long_text}"),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(
            table(spark, "page_id bigint, html string", rows), "text"
        )
    )
    assert collect_column(extracted_df, "text", "page_id") == [
        "Bare",
        "",
        "",
        "",
        "x",
        "x",
        long_text,
    ]
