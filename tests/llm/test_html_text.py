"""All HTML pages in this module are synthetic test data."""

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tablewarden.llm.html_text import LineBlockExtractor
from tests.llm.texts import random_prose
from tests.support import assert_same_rows, explain_plan

extract = LineBlockExtractor().extract
FIRST = ("The first paragraph goes on. " * 9).strip()
SECOND = ("So does the second one. " * 7).strip()
MENU = "<ul>" + "<li><a href='/x'>A link with a rather long label</a>" * 12 + "</ul>"
BOILERPLATE = f"""
    <header>Site name</header><nav>{MENU}</nav><div class="cookie-notice">{SECOND}</div><aside>{SECOND}</aside>
    <form><label>Search</label><input><button>Go</button></form><div id="ad_1">Buy now</div><p hidden>Unseen</p>
    <section class="comments"><article>{FIRST}</article></section><footer>&copy; Nobody</footer>
"""


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"<title>T</title>{BOILERPLATE}<article><h1>Hi</h1><p>{FIRST}<p>Bye.</article>{BOILERPLATE}",
            f"Hi {FIRST} Bye.",
        ),
        (f"{BOILERPLATE}<main>Tiny.</main><div>An unmarked notice</div>", "Tiny."),
        (
            f"<article><header><h1>Hi</h1></header><p>A</p><div class='ad'><p>Buy</div><p>{FIRST}",
            f"Hi A {FIRST}",
        ),
        (
            "<p>un<b>bro</b>ken<br>a\n\t b&nbsp;c &lt;p&gt; &amp;amp; &#x1F642;</p>",
            "unbroken a b c <p> &amp; 🙂",
        ),
        (
            "<script>var t='</p>';</script><STYLE>p{}</STYLE><!-- <p>x</p> --><P title='a > b'>1 < 2",
            "1 < 2",
        ),
        (
            "<article><p class='notice'>Skipped<p>Kept<ul><li class='ad'>No<li><a href=/>Yes</a></ul>",
            "Kept Yes",
        ),
        (
            "<body class='sidebar'><form><article class='commentary'>Wrapped</article></form>",
            "Wrapped",
        ),
        (
            "<article>Text<b><aside>One</b> two</aside><svg/> more<table><td>a<td>b</table><a href='",
            "Text more a b",
        ),
        ("\ufeffJust text &#" + "9" * 5000 + ";", "Just text \ufffd"),
        (
            f"<html><head><title>Only a title</title></head><body>{MENU}<script>never closed",
            "",
        ),
    ],
    ids=range(10),
)
def test_extracts_main_text(page, expected):
    assert extract(page) == expected


STORY = f"<p>{FIRST}</p><p>{SECOND}</p>"
TEASER = "<h3>Next</h3><p>" + "Read another story. " * 5 + "</p>"


@pytest.mark.parametrize("headline", ["", "<h1>Title</h1>"])
@pytest.mark.parametrize(
    "layout",
    [
        "<div class='layout sidebar-right'><article>{}</article><div class='sidebar'>Archive</div></div>",
        "<div class='sidebar-right'><div>{}</div></div>",
        "<article class='post comments-open'>{}</article>",
        "<article id='cookie-recipe'>{}</article>",
        "<form id='aspnetForm'><div id='content'>{}</div></form>",
        "<form><div>{}</div></form>",
        "<nav><a href='/'>Never closed</a><article>{}</article>",
        f"<div>{{}}</div><article>{TEASER}</article>",
        f"<main>{MENU}{{}}<div><b>Ann</b><p>Thank you for writing this.</p></div></main>",
        f"<main>{MENU}<article>{{}}</article><div><p>{SECOND}</p></div></main>",
        "<article><p><a href=/>Home</a> <a href=/>News</a> <a href=/>Sport</a></p>{}</article>",
        "<div>{}</div><div id='comments'>" + STORY * 10 + "</div>",
        f"<div><p>{SECOND}</p></div><div>{{}}<div><p>{SECOND}</p></div></div>",
    ],
    ids=range(13),
)
def test_extracts_article_despite_misleading_attributes_and_tags(layout, headline):
    page = f"<div>Welcome</div>{layout.format(headline + STORY)}<div>(c) Nobody</div>"
    assert extract(page) == f"{'Title ' if headline else ''}{FIRST} {SECOND}"


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>Title</h1></div><div>{}<div><img></div><p>End.</p></div>",
        "<div><header><h1>Title</h1></header>{}<table><tr><td>End.</table></div>",
        "<main><h1>Title</h1><div><img></div>{}<div><img></div><p>End.</p></main>",
        "<header><h1>Site</h1></header><main><h1>Title</h1><article>{}<div>End.</div></article></main>",
    ],
    ids=range(4),
)
def test_keeps_detached_headline_and_short_trailing_text(layout):
    assert (
        extract(f"{layout.format(STORY)}<div><p>(c) Nobody</p></div>")
        == f"Title {FIRST} {SECOND} End."
    )


def test_keeps_article_sections_with_boilerplate_like_ids():
    sections = f"<section id='related-work'><p>{SECOND}</p></section><h2 id='social-impact'>Impact</h2><p>Little."
    assert (
        extract(f"<article><p>{FIRST}</p>{sections}</article>")
        == f"{FIRST} {SECOND} Impact Little."
    )
    assert extract(f"{BOILERPLATE}<article></article><aside>{STORY}</aside>") == ""


def reference_line_blocks(source):
    """Run basic line-block extraction on source lines, from the first dense block to the next empty block."""
    lines = [
        " ".join(re.sub("<a .*?</a>|<[^>]*>", "", line).split())
        for line in source.splitlines()
    ]
    block_lengths = [
        len("".join(lines[start : start + 3])) for start in range(len(lines) + 1)
    ]
    content_start = next(
        start for start, length in enumerate(block_lengths) if length >= 80
    )
    return " ".join(
        filter(None, lines[content_start : block_lengths.index(0, content_start)])
    )


@pytest.mark.parametrize(
    "box",
    [
        "<div>\n<div>\n{}\n</div>\n</div>",
        "<table>\n<tr><td>\n{}\n</td></tr>\n</table>",
        "<div>\n\n{}\n\n</div>",
    ],
)
def test_non_semantic_layouts_match_reference_implementation(box):
    rng = Random(1)
    for _ in range(100):
        paragraphs = [
            f"<p>{random_prose(rng, rng.randint(2 if i else 30, 90))}</p>"
            for i in range(rng.randint(1, 9))
        ]
        blocks = [
            MENU,
            *(f"<p>{random_prose(rng, 4)}</p>" for _ in range(4)),
            "\n".join(["<h2>Title</h2>", *paragraphs]),
        ]
        page = "\n".join(map(box.format, rng.sample(blocks, len(blocks))))
        assert (
            extract(page)
            == reference_line_blocks(page)
            == extract(page.replace("\n", ""))
        )


def test_finds_article_by_text_density_without_markup_hints():
    def wrap_in_divs(content):
        return f"<div><div>{content}</div></div>"

    article = f"<h2>Title</h2><div>{FIRST}</div><div>Short.</div><div>{SECOND}</div>"
    page = (
        wrap_in_divs("Welcome")
        + wrap_in_divs(MENU)
        + wrap_in_divs("Subscribe today!")
        + wrap_in_divs(article)
        + wrap_in_divs("Imprint and privacy")
    )
    assert extract(page) == f"Title {FIRST} Short. {SECOND}"


def test_excludes_sibling_containers_and_inline_ads_without_truncating_article():
    ads = "<div class='ad'><div><div>Buy</div></div></div>" * 2
    article = f"<h1>Title</h1><p>{FIRST}</p>{ads}<figure><img></figure><ul><li>One</ul><p>End."
    page = f"<div>We use cookies.</div><div>{article}</div><div><p>Well said!</p></div><div>(c) Nobody</div>"
    assert extract(page) == f"Title {FIRST} One End."


def test_replaces_invalid_utf8_in_binary_input(table):
    pages_df = table([(b"<p>caf\xe9 ok",)], "payload binary")
    assert_same_rows(
        pages_df.select(LineBlockExtractor().main_text(col("payload"))),
        [("caf\ufffd ok",)],
    )


def test_content_spans_extend_from_start_of_density_rise_to_next_empty_block():
    lengths = [20, 0, 0, 0, 5, 300, 0, 0, 8, 0, 0, 0, 30, 0, 0, 0, 60, 60]
    actual = [
        [length for length in lengths[span] if length]
        for span in LineBlockExtractor().stretches(lengths)
    ]
    assert actual == [[5, 300, 8], [60, 60]]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\"&! x", *"<p> </p> <article> </article> <a> </a> <nav> --".split()]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = extract("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(crowded):
    long_page = "<div>" * 20_000 + "<article>" + f"<p><b>{FIRST}" * 5000
    rows = [
        (1, None),
        (2, ""),
        (3, long_page),
        (4, "<p>a"),
        (4, "<p>a"),
        (None, "<" * 3 + "<a " * 50_000),
    ]
    pages_df = crowded(rows, "page_id long, html string")
    result_df = pages_df.select("page_id", LineBlockExtractor().main_text(col("html")))
    assert_same_rows(
        result_df,
        [
            (1, ""),
            (2, ""),
            (3, " ".join([FIRST] * 5000)),
            (4, "a"),
            (4, "a"),
            (None, "<<<"),
        ],
    )
    assert "BatchEvalPython" not in explain_plan(result_df)
