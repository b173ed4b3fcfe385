"""Tests for article text extraction from HTML. All pages and URLs are synthetic."""

import html
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlake.llm.article import article_text
from postlake.llm.html_tree import parse
from postlake.llm.site_templates import extract_main_text
from tests.llm.corpora import make_pages_df, generate_text
from tests.support import in_order, collect_sorted_rows

EXPECTED_TEXT_BY_MARKUP = {
    "<p>a<b>b</b>c<br>d<p>e\n\t f</p>g": "abc d e f g",
    "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy": "<p> &amp; é😀 ©",
    "<title>t</title><script>a='</p>'</script><STYLE>p{}</STYLE><!-- <p>c -->1 < 2": "1 < 2",
    '<p title="a > b" data-x=\'<\'>text<img alt="picture"/>': "text",
    "<header><h1>Site</h1></header><nav>n</nav><p>text<aside>s</aside><footer>f": "text",
    "<p>intro<article><header><h1>T</h1></header><p>text<footer>tags</footer></article>": "T text",
    "<article><p>a<div class='ad-slot'>buy</div><p>b<span class=ad>buy</span></article>": "a b",
    "<article><p>a<form>Name <input><button>Go</button></form><p hidden>b</article>": "a",
    "<article><p>a</article><div id=comments><article><p>a far longer comment</article></div>": "a",
    "<article><h1>T</h1><p>a</article><article><p>a far longer teaser</article>": "T a",
    "<div class=with-sidebar><main><p>a</main><div class=sidebar>much more</div></div>": "a",
    "<form><div><h1>T</h1><p>text</div></form>": "T text",
    "<main><h1>T</h1><article><p>text</article></main>": "T text",
    "<div><a href=/a>One</a> | <a href=/b>Two</a> | <a href=/c>Six</a></div><p>a <a>b</a>": "a b",
    "<div class=a><h1>T</h1><p>the article itself</div><div class=b><p>a remark</div>": (
        "T the article itself"
    ),
    "<section><h1>T</h1><p>the first part</section><section><p>second</section>": (
        "T the first part second"
    ),
    "<ul><li class=ad>buy<li>a<ul><li>b</ul><li>c</ul><table><tr><td class=menu>m<td>d": "a b c d",
    "<b><p>a</b>b</p></div></p><p class='lead shadow'>c<h2 id=social-life>d</h2>": "ab c d",
    "<div class=has-header><h1>T</h1><p>text</div>": "T text",
    "<div class=side-by-side><article><p>the text</article><div class=widget>w</div>": "the text",
    "<article><p>a<div><h3>2 Comments:</h3><p>b<p>c</div><div><h3>Comments on d</h3></div>": (
        "a Comments on d"
    ),
    "<div><h1>T</h1><p>a short one</div><div>"
    + "<div><p>Al<p>a remark</div>" * 9: "T a short one",
    "<table><tr><td><a>One</a><br><a>Two</a><td><h1>T</h1><p>the text<td><p>column": "T the text",
    "<div>" + "<li><a>a long entry of a menu</a></li>" * 30 + "</div><p>text": "text",
    "<p>cut <a href='": "cut",
    "<p>a<script>never ends": "a",
}


@pytest.mark.parametrize("page", EXPECTED_TEXT_BY_MARKUP)
def test_extracts_article_from_single_page_markup(page):
    assert article_text(parse(page)) == (EXPECTED_TEXT_BY_MARKUP[page], 0)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <p> </p> <a> </a> <div> </div> <li> <td> & " = x'.split()
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_text(parts):
    text, _ = article_text(parse("".join(parts)))
    assert text == " ".join(text.split())


@pytest.mark.parametrize("part", ["<div>", "<b><p>", "</i>", "<ul><li>", "<!--x-->"])
def test_deeply_nested_pages_are_fully_parsed(part):
    assert article_text(parse(part * 50_000 + "end"))[0] == "end"


def test_long_character_reference_is_invalid_only_when_out_of_range():
    assert article_text(parse(f"a&#{'9' * 9000};b&#{'0' * 9000}65;"))[0] == "a�bA"


def test_removes_boilerplate_by_frequency_without_semantic_markup(spark):
    rng, rows, expected = random.Random(1), [], []
    notices = [generate_text(rng, 30) for _ in range(3)]
    for n in range(60):
        site, body = n % 2, [generate_text(rng, 20), generate_text(rng, 8) + " <&>"]
        # The same text is boilerplate on one site and article content on the other.
        body += [notices[0]] * (n == 1)
        page = (
            f"<div class=x{n}>Welcome to site {site}</div>"
            f"<div><p>{notices[2 if site else n // 2 % 2]}"
            f"</div><div class=y>{''.join(f'<p>{html.escape(part)}' for part in body)}"
            f"<p>Read more on site {site}.</div><table><tr><td>All rights reserved</table>"
        )
        rows.append(
            (n, f"https://{'AaBb'[2 * site + n // 30]}.example.org:80/{n}", page)
        )
        expected.append((n, " ".join(body), 4))
    result_df = extract_main_text(make_pages_df(spark, rows))
    assert collect_sorted_rows(result_df, "page_id", "text", "n_deleted") == expected


def test_preserves_text_of_duplicates_revisions_and_common_sentences(spark):
    rng = random.Random(2)
    shared = [generate_text(rng, 15) for _ in range(5)]
    common = generate_text(rng, 9)
    articles_by_host = {
        "copies": [shared[:2]] * 30 + [[generate_text(rng, 15)] for _ in range(3)],
        "versions": [[*shared, generate_text(rng, 4)] for _ in range(12)],
        "stock": [[generate_text(rng, 15)] + [common] * (n % 3 == 0) for n in range(30)]
        + [[common]],
    }
    rows = [
        (
            n,
            f"http://{host}.example.org/",
            f"<nav>{n}</nav><article><p>{'<p>'.join(parts)}",
        )
        for host, pages in articles_by_host.items()
        for n, parts in enumerate(pages)
    ]
    expected = [
        (" ".join(parts),) for pages in articles_by_host.values() for parts in pages
    ]
    assert collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows)), "text"
    ) == in_order(expected)


def test_edge_case_rows_each_produce_one_output_row(spark):
    long_text = generate_text(random.Random(3), 200_000)
    rows = [
        (1, None, "<p>a"),
        (1, None, "<p>a"),
        (None, "", ""),
        (2, "?", None),
        (3, "x", long_text),
    ]
    rows += [(n, None, f"<div>no host, no template</div><p>{n}") for n in range(4, 9)]
    texts = [
        "a",
        "a",
        "",
        "",
        long_text,
        *(f"no host, no template {n}" for n in range(4, 9)),
    ]
    actual = collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "url", "text"
    )
    assert actual == in_order(
        (page_id, url, text) for (page_id, url, _), text in zip(rows, texts)
    )
