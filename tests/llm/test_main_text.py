"""Tests for main-text extraction on synthetic pages with a known article and on the sample pages."""

import html
import random
import re

import pytest
from corpora import (
    index_by_key,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from hypothesis import given, settings
from hypothesis import strategies as st
from made_up import collect_sorted_rows

from tillhouse.llm.main_text import extract_main_text, main_text
from tillhouse.llm.queries import page_texts

RNG = random.Random(1)
ARTICLE = [
    "The title",
    generate_prose(RNG, 70),
    "Short.",
    generate_prose(RNG, 90),
    generate_prose(RNG, 40),
    "End.",
]
TITLE = f"<h1>{ARTICLE[0]}</h1>"
PARAGRAPHS = [f"<p>{text}</p>" for text in ARTICLE[1:]]
BODY = TITLE + "".join(PARAGRAPHS)
NOISE = generate_prose(RNG, 25)
LONG_NOISE = generate_prose(RNG, 400)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_prose(RNG, 2)}</a>' for n in range(8))
    + "</ul>"
)
TEXT = "".join(PARAGRAPHS)
FIRST_HALF = TITLE + "".join(PARAGRAPHS[:2])
SECOND_HALF = "".join(PARAGRAPHS[2:])
H2_ARTICLE_HTML = f"<h2>{ARTICLE[0]}</h2>{TEXT}"
COMMENTS_HTML = (
    f"<div><b>kim</b> <span>2 days ago</span><p>{LONG_NOISE}</p><a href=#>Reply</a></div>"
    * 3
)
LINKS = "<a href=1>Home</a> | <a href=2>News</a>"


def wrap_paragraphs(prefix: str, suffix: str) -> str:
    return "".join(prefix + paragraph + suffix for paragraph in PARAGRAPHS)


LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NOISE}</header><nav>{MENU}</nav><main><article>{BODY}<aside>{NOISE}</aside>
        <footer>{NOISE}</footer></article><section id="comments"><article><p>{LONG_NOISE}</article></section></main>""",
    "named": f"""<div class="page with-sidebar"><div id="cookieNotice"><p>{NOISE}</div><div class="post tag-social">
        {TITLE}<div class="ad-slot">{NOISE}</div>{"".join(PARAGRAPHS)}</div>
        <div class="comment">{LONG_NOISE}</div></div>""",
    "unnamed": f"""<div class="a1">{MENU}</div><div class="a2">{NOISE}</div><div class="a3">{BODY}</div><div class="a4">
        <div class="a5"><b>kim</b><p>{NOISE}</p></div><div class="a5"><p>{NOISE}</p></div></div>
        <div>{NOISE}{MENU}</div>""",
    "table": f"<table><tr><td colspan=2>{NOISE}<tr><td>{MENU}<td>{BODY}<tr><td>{NOISE}</table>",
    "divisions": f"<div>{MENU}</div><div>{''.join(f'<div>{text}</div>' for text in ARTICLE)}</div><div>{NOISE}</div>",
    "line breaks": f"<div>{MENU}</div><div>{'<br><br>'.join(ARTICLE)}</div><div>{NOISE}</div>",
    "sections": f"<div>{MENU}</div><div>{TITLE}{''.join(f'<section>{para}</section>' for para in PARAGRAPHS)}</div>",
    "title outside": f"<div>{MENU}</div><div>{TITLE}<div>{''.join(PARAGRAPHS)}</div></div><div>{NOISE}</div>",
    "own header": f"<article><header>{TITLE}<div>Posted today</div></header><div>{''.join(PARAGRAPHS)}</div></article>",
    "all in a form": f"<form><div>{MENU}</div><div>{BODY}<button>Send</button></div><select><option>{NOISE}</select>",
    "flat": f"{MENU}{BODY}{MENU}<p hidden>{NOISE}</p><noscript><p>{NOISE}</p></noscript>",
    "longer comments": f"<div>{H2_ARTICLE_HTML}</div><div><h3>1 comment</h3><div><p>{LONG_NOISE}</p></div></div>",
    "captioned comments inside": f"<article>{BODY}<section><h2>Comments (1)</h2><p>{NOISE}</section></article>",
    "signed comments inside": f"<div>{MENU}</div><div>{BODY}<div>{COMMENTS_HTML}</div></div>",
    "flat comments": f"{MENU}{BODY}<h3>Reader comments</h3><p>{NOISE}</p><p>{NOISE}</p>{MENU}",
    "related links inside": f"<div>{BODY}<div><h3>Read more</h3>{MENU}</div></div>",
    "captioned advert": f"<div>{FIRST_HALF}<div><small>Advertisement</small><p>{NOISE}</div>{SECOND_HALF}</div>",
    "split by an advert": f"<div><div>{FIRST_HALF}</div><div class=ad>{NOISE}</div><div>{SECOND_HALF}</div></div>",
    "split under two names": f"<div><div class=a>{FIRST_HALF}</div><div class=b>{SECOND_HALF}</div></div>{NOISE}",
    "two columns": f"<div><div>{BODY}</div><div><h3>About</h3><p>{NOISE}<p>{NOISE}</div></div>",
    "note beside it": f"<div><div>{BODY}</div><div><p>{NOISE}</div></div>",
    "page wrapper": f"<div><nav>{MENU}</nav><div>{BODY}</div><div><p>{NOISE}<p>{NOISE}</div></div>",
    "rows of a grid": f"<div class=row><p>{NOISE}</div><div class=row>{BODY}</div><div class=row>{NOISE}{MENU}</div>",
    "wrapped paragraphs": f"<div>{TITLE}{wrap_paragraphs('<div>', '</div>')}</div><div>{NOISE}</div>",
    "wrapped twice": f"<main>{TITLE}{wrap_paragraphs('<div class=a><div class=b>', '</div></div>')}</main><div>{NOISE}</div>",
    "teasers": f"<main><article>{BODY}</article><article><h2><a href=x>Next</a></h2><p>{NOISE}</article></main>",
    "named header": f"<div><div class=post-header>{TITLE}<p>By kim</div><div class=post-body>{TEXT}</div></div>",
    "header in main": f"<header><h1>Site</h1></header><main><header>{TITLE}</header>{TEXT}</main>",
    "site name before it": f"<div>{MENU}</div><div><h1>Site</h1></div><div>{H2_ARTICLE_HTML}</div>",
    "cue on the wrapper": f"<div class='layout sidebar-left'><div>{MENU}</div><div>{H2_ARTICLE_HTML}</div></div>",
    "cue on the article": f"<article class=comments-open>{BODY}</article><div class=comments>{COMMENTS_HTML}</div>",
    "role": f"<div class=nav-open><div role=main>{H2_ARTICLE_HTML}</div></div><div>{LONG_NOISE}</div>",
    "rows of links": f"<div><p>{LINKS}</p>{BODY}<div>Share: {LINKS}</div><p aria-hidden=true>{NOISE}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = f"<head><title>{NOISE}</title><style>p {{}}</style><script>a = '</p><p>{NOISE}'</script></head>"
    assert (
        main_text(
            f"<!DOCTYPE html><html>{head}<body><!-- {NOISE} -->{LAYOUTS[layout]}"
        ).split("\n")
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a\n\t&amp;lt; <b>b</b>c &#233;&eacute; <a href=x>link</a>.<p><i>open",
            "a &lt; bc éé link.\nopen",
        ),
        (
            "<article><p>Words.<ul><li>one<li>two</ul><p><a href=x>source</a></article>",
            "Words.\none\ntwo\nsource",
        ),
        (
            f"<div>{NOISE}</div>{MENU}<article><h1>A very short one</h1><p>Hi.</article>{MENU}",
            "A very short one\nHi.",
        ),
        ("plain text, 1 < 2", "plain text, 1 < 2"),
        ("<p>cut off <a href='x", "cut off"),
        ("<![if x]><p>kept<![unknown]></p></div></p>", "kept"),
        (f"<nav>{NOISE}</nav>{MENU}", ""),
        (f"<p>&#{'9' * 5000};&#00000000065;", "�A"),
        (
            "<article><h1>Comments</h1><p>Advertisement<p>Read more</article>",
            "Comments\nAdvertisement\nRead more",
        ),
        (
            "<div><p>See <a href=1>this</a> and <a href=2>that</a>.</div>",
            "See this and that.",
        ),
        (
            "<div><h1>A</h1><h2>Comments</h2><p>Wow.<h2>More</h2><p>Text.</div>",
            "A\nMore\nText.",
        ),
    ],
    ids=range(11),
)
def test_handles_blocks_entities_and_malformed_html(page, expected):
    assert main_text(page) == expected


HTML_FRAGMENTS = "< > </ <p> </p> <div> </div> <a <b> </b> <li> <td> <h1> <nav> <main> <article> <section> <!-- <![ & ' word"
EXTRA_HTML_FRAGMENTS = (
    "<script> <header> </html> <body> <h2> </h2> Comments Advertisement ago href=x>"
)


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS.split(), " ", *EXTRA_HTML_FRAGMENTS.split()]),
        max_size=40,
    ).map("".join)
)
def test_fuzzed_html_never_raises_or_yields_blank_lines(page):
    assert all(line and line == line.strip() for line in main_text(page).splitlines())


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    actual = index_by_key(page_texts(spark, sample_dir), "page_id")
    for page in read_table_rows(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        assert list(actual[page["page_id"]].values()) == [
            page["page_id"],
            page["url"],
            text,
            len(text),
        ]


def test_handles_edge_case_rows_and_preserves_columns(spark):
    pages = [
        (None, None),
        (1, ""),
        (2, "<div>" * 50_000 + "deep 𝄞"),
        *[(3, "<p>long line" * 100_000)] * 2,
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, html string")
    ).selectExpr("*", "0 AS text")
    actual = collect_sorted_rows(
        extract_main_text(df), "page_id", "LEFT(text, 6)", "n_chars", "size"
    )
    assert actual[:3] == [
        (None, "", 0, "mine"),
        (1, "", 0, "mine"),
        (2, "deep 𝄞", 6, "mine"),
    ]
    assert actual[3:] == [(3, "long l", 999_999, "mine")] * 2
    assert extract_main_text(df.limit(0)).collect() == []
