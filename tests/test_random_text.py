"""Tests comparing the Spark text parsers with pure-Python references on random synthetic input."""

import json
import re
from datetime import date
from html.parser import HTMLParser
from itertools import takewhile
from random import Random

from stocktide.operators.feed import RECORD_FIELDS, decode_records
from stocktide.operators.scraping import pages_to_markdown
from stocktide.operators.wiki import parse_front_matter
from stocktide.sources.tables import HTML_PAGES, PAYLOADS, WIKI_PAGES
from tests.building import make_df, collect_by_key, make_payload, values

WIKI_LINES = [
    *[
        "---",
        "----",
        " ---",
        "",
        "tags:",
        "sources:",
        "sources:",
        "sources: x",
        " sources:",
    ],
    *[
        "title:",
        "title: A  b",
        "title:\tC",
        "Title: D",
        "title: x\rtitle: y",
        "title: a b",
    ],
    *[
        "updated: 2024-02-29",
        "updated:2023-02-29",
        "updated: 2024-1-05",
        "updated: 2024-01-05 x",
    ],
    *["  - a.md", "- b.md", "  -   c d", "  -", "-e", "\t- f", "  - - g", "- \th"],
]
HIDDEN_TAGS = ("nav", "footer", "script", "style")


def parse_reference_front_matter(body):
    lines = [line.rstrip(" \t\r") for line in body.split("\n")]
    if lines[0] != "---" or "---" not in lines[1:]:
        return False, None, None, []
    lines = lines[1 : lines.index("---", 1)]

    def get_field(prefix):
        return next(
            (
                line[len(prefix) :].strip(" ")
                for line in lines
                if line.startswith(prefix)
            ),
            "",
        )

    try:
        updated = date.fromisoformat(get_field("updated:"))
    except ValueError:
        updated = None
    lines_after_sources = (
        lines[lines.index("sources:") + 1 :] if "sources:" in lines else []
    )
    items = takewhile(
        lambda line: line.startswith("- "),
        (line.lstrip(" ") for line in lines_after_sources),
    )
    return (
        True,
        get_field("title:") or None,
        updated,
        [item[2:].strip(" ") for item in items],
    )


class ReferenceMarkdownRenderer(HTMLParser):
    """Render Markdown from HTML parser events without normalizing whitespace.

    Each line of a multiline link is rendered as a separate link.
    """

    def __init__(self):
        super().__init__()
        self.text = ""
        self.hidden = 0
        self.href = None
        self.link_start = None
        self.label = ""

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in HIDDEN_TAGS
        if not self.hidden:
            self.end_line(tag)
            self.text += {"h1": "#", "h3": "###", "li": "-"}.get(tag, "")
            if tag == "a":
                self.href, self.link_start = dict(attrs)["href"], len(self.text)

    def handle_endtag(self, tag):
        self.hidden -= tag in HIDDEN_TAGS
        if not self.hidden:
            self.end_line(tag)
            if tag == "a":
                prefix = self.text[: self.link_start]
                link_text = self.text[self.link_start :]
                self.text = (
                    prefix
                    + ("" if "[" in link_text else f"[]({self.href})")
                    + link_text
                )
                self.href = None

    def handle_data(self, data):
        if not self.hidden:
            self.label += data

    def end_line(self, tag="p"):
        if tag not in ("b", "script", "style"):
            is_link = self.href and self.label.strip(" \n")
            self.text += f"[{self.label}]({self.href})" if is_link else self.label
            self.label = ""


def generate_markup(
    rng, depth, tags=("p", "div", "b", "h1", "H3", "li", "a", "nav", "footer")
):
    leaves = [
        "word ",
        "é\n",
        "1 < 2",
        "&amp;lt;",
        "&#39;&nbsp;",
        "<br/>",
        "<p>",
        "<!-- <nav> -->",
    ]
    if depth == 0 or rng.random() < 0.3:
        return rng.choice(
            [*leaves, '<script>"</p><h1>"</script>', "<style>a>b{}</style>"]
        )
    tag = rng.choice(tags)
    attribute_choices = ["", " id=x", " title='>'", ' alt="<nav><!--"']
    attributes = ' href="/x?y=1&amp;z"' if tag == "a" else rng.choice(attribute_choices)
    child_tags = [child_tag for child_tag in tags if child_tag != "a" or tag != "a"]
    inner_html = "".join(
        generate_markup(rng, depth - 1, child_tags) for _ in range(rng.randint(0, 3))
    )
    return f"<{tag}{attributes}>{inner_html}</{tag}>"


def normalize_markdown(markdown):
    """Remove all whitespace and merge links that were split across lines."""
    return re.sub(r"\s", "", markdown).replace("](/x?y=1&z)[", "")


def test_parse_front_matter_matches_reference(spark):
    rng = Random(4)
    bodies = {
        "".join(
            line + rng.choice(["\n", "\n", "\r\n", " \t\n"])
            for line in ["---", *rng.choices(WIKI_LINES, k=12), "---", "title: later"]
        )[: rng.choice([None, None, -14, 60])]
        for _ in range(3000)
    }
    wiki_df = make_df(
        WIKI_PAGES, [{"wiki_path": body, "body": body} for body in bodies]
    )
    actual = {row[0]: row[1:] for row in parse_front_matter(wiki_df).collect()}
    assert actual == {body: parse_reference_front_matter(body) for body in bodies}


def test_decode_records_matches_reference(spark):
    rng = Random(6)
    field_names = [*RECORD_FIELDS, "time", "time", "Time"]
    cells = ["", " 1", 'é"],[', 20, -3, None, "0"]
    payloads, expected = [], []
    for payload_id in range(300):
        header = rng.choices(field_names, k=rng.randint(0, 9))
        records = [
            rng.choices(cells, k=rng.randint(0, 10)) for _ in range(rng.randint(0, 6))
        ]
        payloads.append(
            make_payload(payload_id, json.dumps([header, *records], indent=1))
        )
        for record_no, record in enumerate(records, start=1):
            string_values = [None if cell is None else str(cell) for cell in record]
            fields = dict(zip(header, string_values, strict=False))
            fields["time_slot_id"] = fields.get("time") or fields.get("time_slot_id")
            expected.append(
                (payload_id, record_no, "US", *map(fields.get, RECORD_FIELDS))
            )
    assert values(decode_records(make_df(PAYLOADS, payloads))) == expected


def test_pages_to_markdown_matches_reference(spark):
    rng = Random(8)
    pages = ["".join(generate_markup(rng, 4) for _ in range(3)) for _ in range(1000)]
    html_df = make_df(
        HTML_PAGES, [{"page_id": n, "html": markup} for n, markup in enumerate(pages)]
    )
    for page_id, markdown in collect_by_key(
        pages_to_markdown(html_df), "page_id", "markdown"
    ).items():
        renderer = ReferenceMarkdownRenderer()
        renderer.feed(pages[page_id])
        renderer.close()
        renderer.end_line()
        assert normalize_markdown(markdown) == normalize_markdown(renderer.text), pages[
            page_id
        ]
