"""Test HTML-to-Markdown conversion. The malformed markup is synthetic."""

import html
import re
from urllib.parse import urlsplit

import pytest

from stocktide.operators.scraping import pages_to_markdown
from stocktide.queries.pages import html_page_load
from stocktide.sources.inputs import read_input
from stocktide.sources.tables import HTML_PAGES
from tests.building import make_df, collect_by_key, values

MARKDOWN_CASES = {
    None: "",
    "plain 1 < 2 > 0": "plain 1 < 2 > 0",
    "<H2 class='a>b'>Title</H2><p>One\n  two<br/>three": "## Title\n\nOne two\nthree",
    "<ul>\n<li> a</li>\n<li><p>b</p><li></li><li>c</ul>d": "- a\n- b\n\n- \n- c\n\nd",
    '<a class="x" href="/a?b=1&amp;c=2"><b>go</b> on</a>': "[go on](/a?b=1&c=2)",
    "<a data-href='no' href=/bare>x</a> <a name=top>y</a>": "[x](/bare) y",
    "<a href='/open'>never closed<p>next": "[never closed](/open)\n\nnext",
    "<div>ad</div><article>first</article><article>second</article>": "first",
    "<article>a <article>reply</article> b</article>ad": "a\n\nreply\n\nb",
    "<div>ad</div><article><p>cut <b>off": "cut off",
    "<!-- <article>old</article> --><p>new": "new",
    '<script>x="</p><article><!--"</script>kept<style>p{}</style>': "kept",
    "<nav>a<nav>b</nav>c</nav>kept<footer>f</footer>": "kept",
    "<nav>unclosed keeps its text": "unclosed keeps its text",
    "<!DOCTYPE html><head><title>t</title><body><header>kept</header>": "kept",
    "&amp;lt; &lt;b&gt; &quot;&#39;&nbsp;$1 \\ 🧵": "&lt; <b> \"' $1 \\ 🧵",
    "<table><tr><td>a<td>b<tr><td>c</table>": "a b\n\nc",
    '<img alt="<script>"><p>kept?</p>': "kept?",
    '<p title="<!--">one</p><p>two</p>': "one\n\ntwo",
    '<div data-t="<article>">x</div><article>real</article>': "real",
    '<nav><a title="</nav>">menu</a></nav>kept': "kept",
    "<head><title>T</title><p>body</p>": "body",
    "<head><noscript>n</noscript><script>'</head>'</script></head>body": "body",
    "<h2><div>#1 seller</div></h2>": "## #1 seller",
    "<li><p>-5% in May</p></li>": "- -5% in May",
    '<a href="/x"><h2>Title</h2><p>teaser</p></a>': "## [Title](/x)\n\n[teaser](/x)",
    "see<a href='$1\\<'> this </a>and <a href=i><img></a>": "see [this]($1\\<) and [](i)",
    "p": "p",
    "R&D &amp &copy; &&gt;": "R&D &amp &copy; &>",
    "</nav>a<nav>b<nav>hidden</nav>c": "a\n\nb\n\nc",
}
HEADING_CASES = {
    "<p>no heading": None,
    "<nav><h1>Menu</h1></nav><h3> A\n<i>b</i> &amp;&nbsp;<a href='/c'>c</a> </h3><h1>d</h1>": (
        "A b & c"
    ),
    "<h1>Site</h1><article><h2>Story</h2></article>": "Story",
    "<h1>Unclosed<p>body": "Unclosed",
    "<h1><div>Two<br>lines</div></h1>": "Two lines",
    "<h1></h1>": "",
}


def convert(pages, column):
    rows = [
        {"page_id": page_id, "html": markup} for page_id, markup in enumerate(pages)
    ]
    results_by_id = collect_by_key(
        pages_to_markdown(make_df(HTML_PAGES, rows)), "page_id", column
    )
    return {markup: results_by_id[page_id] for page_id, markup in enumerate(pages)}


def test_markdown(spark):
    assert convert(MARKDOWN_CASES, "markdown") == MARKDOWN_CASES


def test_headings(spark):
    assert convert(HEADING_CASES, "heading") == HEADING_CASES


def test_page_splits_only_on_exact_landmark_tags(spark):
    cases = {
        "<navy>a</navy> <articles>b</articles>": "a b",
        '<i title="<nav>">a</i><NAV id="n">menu</NAV> b': "a\n\nb",
        "1 <<nav>menu</nav>b> 2": "1 <\n\nb> 2",
    }
    assert convert(cases, "markdown") == cases


@pytest.mark.parametrize("depth", [6, 50, 3000])
@pytest.mark.parametrize("name", ["article", "nav", "footer"])
def test_handles_deeply_nested_elements(spark, name, depth):
    page = "before " + f"<{name}>in " * depth + f"out </{name}>" * depth + " after"
    (markdown,) = convert([page], "markdown").values()
    expected = (
        ["in"] * depth + ["out"] * depth if name == "article" else ["before", "after"]
    )
    assert markdown.split() == expected


@pytest.mark.parametrize(
    "piece",
    [
        "<p>word <b>word</b></p>",
        "word <a word ",
        "<nav>word word ",
        "<h1>word<a href=x>word",
    ],
)
def test_large_page_preserves_all_words(spark, piece):
    (markdown,) = convert(["<article>" + piece * 50_000], "markdown").values()
    assert markdown.count("word") == 100_000


def test_sample_articles_preserve_full_text(spark, small_data):
    pages_df = read_input(spark, small_data, HTML_PAGES)
    converted = collect_by_key(
        pages_to_markdown(pages_df), "page_id", "heading", "markdown"
    )
    for page_id, markup in collect_by_key(pages_df, "page_id", "html").items():
        article = markup.partition("<article>")[2].partition("</article>")[0]
        title = article.partition("<h1>")[2].partition("</h1>")[0]
        heading, markdown = converted[page_id]
        assert heading == " ".join(html.unescape(title).split())
        assert markdown.split() == [
            "#",
            *html.unescape(re.sub("<.*?>", " ", article)).split(),
        ]


def test_corpus_keeps_last_converted_page_per_slug(spark, small_data):
    converted_df = pages_to_markdown(read_input(spark, small_data, HTML_PAGES))
    expected = {}
    for url, markdown in values(converted_df, "url", "markdown"):
        slug = "_".join(re.findall("[A-Za-z0-9]+", re.sub("https?://", "", url)))[:100]
        expected[slug] = (url, urlsplit(url).hostname, markdown)
    corpus_df = html_page_load(spark, small_data)
    assert (
        collect_by_key(corpus_df, "slug", "url", "source_name", "content") == expected
    )
