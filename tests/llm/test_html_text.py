"""Tests for main text extraction from synthetic pages, with and without semantic markup."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.html_text import extract_main_text, extract_article_text
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_row_counts,
    generate_prose,
    table,
    with_conflicting_columns,
)

RNG = random.Random(5)
FIRST, SECOND, ASIDE, REMARK = (
    generate_prose(RNG, count) for count in (90, 70, 25, 200)
)
BODY = f"<p>{FIRST}</p><h2>Part two</h2><p>Yes.</p><ul><li>One<li>Two</ul>"
BODY += f"<p>{SECOND}</p><p>End.</p>"
ARTICLE = f"<h1>Title</h1>{BODY}"
EXPECTED_TEXT = "\n".join(
    ["Title", FIRST, "Part two", "Yes.", "One", "Two", SECOND, "End."]
)
LINKS = "<ul>" + "<li><a href='/x'>Another page</a></li>" * 8 + "</ul>"
HEAD = (
    "<head><title>Site</title><style>p{}</style><script>var t='</p>';</script></head>"
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><p>{ASIDE}</p>
        <main><article>{ARTICLE}<footer>Filed under things</footer></article>
        <section id="comments"><article><p>{REMARK}</p></article></section></main>
        <aside><p>{ASIDE}</p></aside><footer>{ASIDE}</footer>""",
    "named divs": f"""<div class="cookie-notice">{ASIDE}</div><div id="mainMenu">{LINKS}</div>
        <div class="page has-sidebar"><div class="post">{ARTICLE}<div class="ad">{ASIDE}</div>
        <form><p>{ASIDE}<input><button>Send</button></form></div>
        <div class="sidebar">{ASIDE}</div><div class="comment-list"><p>{REMARK}</div></div>""",
    "nameless divs": f"""<div><div>{LINKS}</div><div><span>{ASIDE}</span></div><div>{ARTICLE}</div>
        <div><h3>More</h3>{LINKS}<p>{ASIDE}</p></div><div>© Somebody</div></div>""",
    "nameless comments": f"""<div>{LINKS}</div><div class="c1">{ARTICLE}</div>
        <div class="c2">{f'<div class="c3"><b>Reader</b><p>{ASIDE}</p></div>' * 12}</div>""",
    "table": f"""<table><tr><td colspan=2>Welcome to the site<tr><td>{LINKS}<td>{ARTICLE}
        <tr><td>{ASIDE}</table>""",
    "title apart": f"<div>{LINKS}</div><div><h1>Title</h1><div>{BODY}</div></div><div>Bye</div>",
    "article header": f"<article><header><h1>Title</h1><p>By A. Writer</header>{BODY}</article>",
    "misleading names": f"""<div class="sidebar-left"><div>{LINKS}</div><div>{ARTICLE}</div>
        <div class="sidebar"><p>{ASIDE}</p></div></div>""",
    "named header": f"<article><div class='entry-header'><h1>Title</h1>Today</div>{BODY}</article>",
    "page in a form": f"<form><div>{LINKS}</div><div>{ARTICLE}</div></form>",
    "a div for each paragraph": f"""<div>{LINKS}</div>
        <div>{ARTICLE.replace("<p>", "<div>").replace("</p>", "</div>")}</div><div>Bye</div>""",
    "topics as classes": f"<article class='category-social tag-ads comments-open'>{ARTICLE}",
    "anchored heading": ARTICLE.replace(
        "<h2>", "<h2 id=related-work class=section-header>"
    ),
    "anchor in a heading": ARTICLE.replace(
        "Part two", "<span id=Social_life>Part two</span>"
    ),
    "comments under a heading": f"""<article>{ARTICLE}<section><h3>3 responses</h3>
        <article><p>{REMARK}</p></article></section></article>""",
    "comments as a section": f"""<main><section>{ARTICLE}</section>
        <section><h2>Reader comments (1)</h2><p>{REMARK}</p></section></main>""",
    "embedded services": f"""<article>{ARTICLE}<div class=adsbygoogle>{ASIDE}</div>
        <div aria-label=Advertisement>{ASIDE}</div><div aria-hidden=true>{ASIDE}</div>
        <div role=search>Find</div><div id=disqus_thread>{REMARK}</div></article>""",
    "header in main": f"<header><h1>Site</h1></header><main><header><h1>Title</h1></header>{BODY}",
    "post header": f"""<div>{LINKS}</div><div><div class=post-header><h1>Title</h1></div>
        <div class=post-body>{BODY}</div></div>""",
    "teasers marked as articles": f"""<div>{ARTICLE}</div>
        <div>{f"<article><h3><a href=x>Other</a></h3><p>{ASIDE}</p></article>" * 2}</div>""",
    "wrapper with long comments": f"""<div class=sidebar-right><article>{ARTICLE}</article></div>
        <div id=comments><p>{REMARK}<p>{REMARK}</div>""",
    "lead apart from the body": f"""<div>{LINKS}</div><div><h1>Title</h1><div class=lead>
        {BODY.replace("<h2>", "</div><div class=body><h2>")}</div></div><div>Bye</div>""",
    "split by an advert": f"""<div>{LINKS}</div><div><h1>Title</h1>
        <div>{BODY.replace("<h2>", f"</div><div class=ad>{ASIDE}</div><div><h2>")}</div>
        <div><p>{ASIDE}</p>{LINKS}</div></div><div>Bye</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html>{HEAD}<body>{LAYOUTS[layout]}</body></html>"
    assert extract_article_text(page) == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>Fish &amp;\n\t chips&#33; &lt;b&gt; &amp;amp;</p>",
            "Fish & chips! <b> &amp;",
        ),
        (
            "<p>In<b>line</b> <a href=x>link</a> stays<!-- note -->.",
            "Inline link stays.",
        ),
        (
            "<article><p><b>Open<br><p>Next</i></div></article><footer>Foot",
            "Open\nNext",
        ),
        ("<p>Seen<span hidden> not</span><p style='display: none'>Nor this", "Seen"),
        ("<p>Before<![bad[ x ]]><p>After", "Before\nAfter"),
        (f"<nav>{LINKS}</nav><article></article><footer>{ASIDE}</footer>", ""),
        (f"<div>{ASIDE}</div><article><p>Hi</p></article>", "Hi"),
        (
            f"<div><p>{FIRST}</p><table><tr><td>a<td>b</table></div><div>Bye",
            f"{FIRST}\na\nb",
        ),
        (LINKS, ""),
        ("No markup at all", "No markup at all"),
    ],
)
def test_handles_entities_whitespace_and_malformed_html(html, expected):
    assert extract_article_text(html) == expected


TAGS = "p a b div li td tr article header h1 form main script svg br".split()
HTML_FRAGMENTS = [
    template.format(tag)
    for tag in TAGS
    for template in ("<{}>", "</{}>", "<{}/>", "<{} class=ad>")
]


@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS, *["some text"] * 20, "<", "&#", "<![", "<!--", " "]
        )
    )
)
@settings(database=None, deadline=None, max_examples=500)
def test_arbitrary_markup_yields_trimmed_nonempty_lines(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_rows_and_long_or_deeply_nested_pages(spark):
    long_html = "<p>Some words</p>" * 30_000
    nested_html = "<div>" * 30_000 + "Deep"
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>Hi"),
        (None, "<p>Hi"),
        (3, long_html),
        (4, nested_html),
    ]
    schema = "page_id BIGINT, html STRING"
    pages = extract_main_text(
        extract_main_text(with_conflicting_columns(table(spark, rows, schema)))
    )
    expected_texts = ["", "", "Hi", "Hi", "\n".join(["Some words"] * 30_000), "Deep"]
    assert collect_row_counts(pages, "text") == Counter(
        (text,) for text in expected_texts
    )
    assert_conflicting_columns_preserved(pages)
    assert extract_main_text(table(spark, [], schema)).collect() == []
