"""Tests for HTML text extraction. All pages are synthetic, and some are intentionally malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinicrelay.llm.html_text import (
    mark_dense_lines,
    extract_main_text,
    extract_article_text,
)
from tests.llm.support import generate_text

A, B, C, NOISE = (
    generate_text(seed, size) for seed, size in enumerate([40, 70, 25, 30])
)
BODY = f"<p>{A}</p><p>Yes.</p><h2>Next</h2><p>{B}</p><p>End.</p>"
BLOCKS = [A, "Yes.", "Next", B, "End."]
MENU = "<ul>" + '<li><a href="/x">Home</a></li>' * 6 + "</ul>"
COMMENTS = f"<div><b>Reader</b><p>{NOISE}</p></div>" * 12
HTML_FRAGMENTS = [
    C,
    "<a href>",
    *"< </ > /> <![ <!-- &# &#x9 <p> </p> <div> </div> <form> <h1> x".split(),
]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><div class=ad>{NOISE}</div>
        <main><article><header><h1>Title</h1><p>By someone</p></header>{BODY}
        <footer>{NOISE}</footer><section id=comments>{COMMENTS}</section>
        <article>{NOISE}</article></article>
        <article><h3>Teaser</h3><p>{C}</p></article></main><aside>{NOISE}</aside>""",
    "named": f"""<div class="page has-sidebar"><div id=topMenu>{MENU}</div>
        <div class=cookie-notice>{NOISE}</div><div class=story><h1>Title</h1>{BODY}
        <form><label>{NOISE}</label><input></form></div><div class=comments>{COMMENTS}</div>
        <div class=sidebar><p>{NOISE}</p></div></div>""",
    "nameless": f"""<div><div>Welcome</div>{MENU}</div><div><h1>Title</h1>{BODY}</div>
        <div>{MENU}</div><div><span><b>All</b> <i>rights</i> <u>kept</u></span></div>""",
    "blog": f"""<a name=top><div id=header><h1>Site</h1></div><div class=post>
        <div class=post-header><h1>Title</h1>3 May</div><div class=post-body>{BODY}</div></div>""",
    "prose all around": f"""<div>{NOISE}</div>{MENU}<div><h1>Title</h1>{BODY}</div>
        <div><h3>About</h3><p>{C}</p></div><div>{COMMENTS}</div><div><p>{NOISE}</p></div>""",
    "divisions for paragraphs": f"""<div class=k1>{NOISE}</div><div class=k2><h1>Title</h1>
        {BODY.replace("<p>", "<div class=k3>").replace("</p>", "</div>")}
        <div class=k4>Print this page</div></div><div class=k5>{COMMENTS}</div>""",
    "sections": f"""<div><h1>Title</h1><section><p>{A}<p>Yes.</section>
        <section><h2>Next</h2><p>{B}<p>End.</section></div><section>{COMMENTS}</section>""",
    "lead": f"<div><h1>Title</h1><p>{A}<div><p>Yes.<h2>Next</h2><p>{B}<p>End.</div></div>{MENU}",
    "flat": f"<p>Welcome</p>{MENU}<h1>Title</h1>{BODY}{MENU}<p>{C}</p>",
    "line breaks": f"<div>{MENU}</div><div>Title<br><br>{'<br> <br/>'.join(BLOCKS)}</div>",
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<tr><td>{MENU}<td>Imprint</table>",
    "wrapped in a form": f"<form>{MENU}<div><h1>Title</h1><div>{BODY}</div></div>{MENU}</form>",
    "wrapped by a layout": f"""<div class=sidebar-right><main><h1>Title</h1>{BODY}{MENU}</main>
        <div role=complementary>{NOISE}</div></div><p hidden>{NOISE}</p>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<!DOCTYPE html><head><title>Tab</title><script>let a = "</p>";</script></head><body>'
    assert extract_article_text(head + LAYOUTS[layout]).split("\n\n") == [
        "Title",
        *BLOCKS,
    ]


@pytest.mark.parametrize("opening", ["<div>", "<div class=k1>", "<table><tr><td>"])
@pytest.mark.parametrize(
    ("ending", "blocks"),
    [
        (
            "<table><tr><th>Dose<tr><td>12 mg<td><p>daily</table>",
            ["Dose", "12 mg", "daily"],
        ),
        ("<div class=k2><pre>a = 1</pre></div><div>Print this page</div>", ["a = 1"]),
        (f"<section><h2>More</h2><p>{C}</section>", ["More", C]),
        (f"<section><h2>Voices</h2><div><b>Reader</b><p>{NOISE}</div></section>", []),
        (f"<section><h2>Read on</h2>{MENU}</section>", []),
    ],
    ids=range(5),
)
def test_handles_trailing_table_code_block_or_section(opening, ending, blocks):
    footer = "<table><tr><td>Imprint</table>"
    page = f"{MENU}<center>{opening}<h1>Title</h1>{BODY}{ending}</center>{footer}"
    assert extract_article_text(page).split("\n\n") == ["Title", *BLOCKS, *blocks]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a&amp;b &lt;i&gt;&#233;&nbsp;\n c<br>d<b>e</b> </p>", "a&b <i>é c de"),
        (
            "<article><p><b>one<br><p>two</b><ul><li>x<li>y</ul>z",
            "one\n\ntwo\n\nx\n\ny\n\nz",
        ),
        (
            "<p>see <a href=x>this</a> now<span class=ad>buy</span><!-- note --></p>",
            "see this now",
        ),
        ("<p>kept<![odd]></p><p class='cut sho", "kept"),
        ("plain text &amp", "plain text &"),
        ("<nav>only a menu</nav><style>p {}</style>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
    ],
    ids=range(8),
)
def test_converts_html_to_normalized_text(html, text):
    assert extract_article_text(html) == text


def test_smoothing_keeps_short_content_line_but_excludes_menu():
    ratios = [0, 0, 3, 0, 0, 0, 0, 90, 200, 1, 150, 80, 0, 0, 0]
    assert mark_dense_lines(ratios, 1.0).nonzero()[0].tolist() == [7, 8, 9, 10, 11]


@settings(max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_extraction_tolerates_malformed_markup(fragments):
    text = extract_article_text("".join(fragments))
    assert text == text.strip()


def test_extracts_text_for_every_row(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (1, None),
        (None, ""),
        (2, "<p>😀</p>"),
        (2, "<p>😀</p>"),
        (3, f"<p>{long_text}<p>end"),
    ]
    pages = spark.createDataFrame(rows, "page_id BIGINT, html STRING").selectExpr(
        "*", "1 AS text"
    )
    assert extract_main_text(pages).select("page_id", "text", "n_chars").collect() == [
        (1, "", 0),
        (None, "", 0),
        *[(2, "😀", 1)] * 2,
        (3, f"{long_text}\n\nend", len(long_text) + 5),
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
