"""HTML to markdown by native expressions.

A page is read tag by tag, so nothing inside a comment, a script or an attribute is ever taken for
markup. It is first split into *sections*: the landmark tags and the stretches between them. Depth
counters over these few find the article and the site's furniture at any nesting. Only what remains
is split into all its tags, and written as an *outline*: markup with only the few bare tags that
markdown can show, and with every other angle bracket as an entity.

Repeated groups are possessive, so a long page neither backtracks nor overflows the stack.
"""

from collections.abc import Callable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktide.functions.arrays import let, array_scan
from stocktide.functions.literals import map_lookup

# The entities that are decoded. Any other stays as it is.
ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}

BLOCK_TAGS = (
    "p div address article aside blockquote dd dl dt figcaption figure footer form header hr main "
    "nav ol pre section table tr ul"
).split()
BOILERPLATE_TAGS = ("nav", "footer")

# What each tag becomes in the outline. Any other tag vanishes and leaves its text.
NORMALIZED_TAGS = {
    **{slash + tag: "<p>" for tag in BLOCK_TAGS for slash in ("", "/")},
    **{f"h{level}": f"<h{level}>" for level in range(1, 7)},
    **{f"/h{level}": "</h>" for level in range(1, 7)},
    **{"li": "<li>", "/li": "</li>", "/ul": "</li><p>", "/ol": "</li><p>"},
    **{"br": "<br>", "/a": "</a>", "td": " ", "th": " "},
}
# What each tag of the outline becomes in markdown.
TAG_MARKDOWN = {
    **{"<p>": "\n\n", "</h>": "\n\n", "<br>": "\n", "<li>": "\n- ", "</li>": "\n"},
    **{f"<h{level}>": f"\n\n{'#' * level} " for level in range(1, 7)},
}

_ATTRIBUTES = r"""(?:[^<>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_ANY_TAG = rf"<(?:/?[a-z]|[!?]){_ATTRIBUTES}>"
_COLLAPSIBLE_WHITESPACE = r"\s(?:\s+|(?<! ))"
_HREF = (
    r"""(?i)\A<a(?=[\s/])(?:[^"'\s]+|"[^"]*"|'[^']*'|\s(?!href\s*=))*+\shref\s*=\s*+["']?+"""
    r"""((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
)


def _opening_tag_pattern(names: str) -> str:
    return rf"<(?:{names})(?=[\s/>]){_ATTRIBUTES}>"


def _raw_element_pattern(name: str) -> str:
    return rf"{_opening_tag_pattern(name)}.*?(?:</{name}\s*>|\z)"


_UNRENDERED = rf"<!--.*?(?:-->|\z)|{_raw_element_pattern('script')}|{_raw_element_pattern('style')}"
# A head that neither closes nor meets a body ends at the first thing that cannot be part of one.
_HEAD = (
    rf"{_opening_tag_pattern('head')}(?:"
    rf"(?:[^<]+|(?!</?(?:head|body)[\s/>])(?:{_UNRENDERED}|{_ANY_TAG}|<))*+(?=</head|<body)"
    rf"|(?:\s+|{_UNRENDERED}|{_opening_tag_pattern('title')}[^<]*+|</title\s*>|{_opening_tag_pattern('meta|link|base')})*+)"
)
_MARKUP = f"{_UNRENDERED}|{_HEAD}|{_ANY_TAG}|<"
_TOKEN = f"(?is)[^<]+|{_MARKUP}"
_LANDMARK = rf"<(/?(?:article|{'|'.join(BOILERPLATE_TAGS)}))(?=[\s/>]){_ATTRIBUTES}>"
_SECTION = f"(?is){_LANDMARK}|(?:[^<]+|(?!{_LANDMARK})(?:{_MARKUP}))++"

# In the outline, a heading or link ends at its closing tag, or at the next block if it has none.
_HEADING_TEXT = r"(?:[^<]+|<(?!/?h))*+(?=</h>)|(?:\s|<p>)*+(?:[^<]+|<(?=br|/?a))*+"
_LINK_TEXT = r"(?:[^<]+|<(?!/a))*+(?=</a>)|(?:[^<]+|<br>)*+"


def extract_article(html: Column) -> Column:
    """The outline of the first article, or of the whole page, without the site's furniture."""

    def named(section: Column) -> Column:
        name = F.lower(F.regexp_extract(section, rf"(?is)\A{_LANDMARK}\z", 1))
        return F.struct(name.alias("tag"), section.alias("source"))

    def tokens_of(section: Column) -> Column:
        return F.regexp_extract_all(section["source"], F.lit(_TOKEN), 0)

    page = F.coalesce(html, F.lit(""))
    sections = F.transform(F.regexp_extract_all(page, F.lit(_SECTION), 0), named)
    sections = F.aggregate(F.lit(list(BOILERPLATE_TAGS)), sections, _remove_elements)
    tokens = F.flatten(F.transform(let(sections, _extract_first_article), tokens_of))
    return F.array_join(F.transform(tokens, _normalize_token), "")


def to_markdown(outline: Column) -> Column:
    """The headings, list items, links and paragraphs of an `article`."""

    def with_links(text: Column) -> Column:
        return F.replace(
            _replace_delimited_segments(text, "<a ", _to_markdown_link), F.lit("</a>")
        )

    def with_tight_items(text: Column) -> Column:
        return F.regexp_replace(text, r"<(?:/li>\s*+<)?li>(?:\s|<p>|<br>)*+", "<li>")

    def render(piece: Column) -> Column:
        tag = F.concat(F.lit("<"), F.substring_index(piece, ">", 1), F.lit(">"))
        words = F.regexp_replace(
            F.substring_index(piece, ">", -1), _COLLAPSIBLE_WHITESPACE, " "
        )
        return F.concat_ws("", map_lookup(TAG_MARKDOWN, tag), F.trim(words))

    text = _replace_delimited_segments(outline, "<h", _flatten_heading)
    text = _transform_if_contains(
        _transform_if_contains(text, ["<a ", "</a>"], with_links),
        ["<li>"],
        with_tight_items,
    )
    text = F.array_join(
        F.transform(F.split(F.concat(F.lit("<p>"), text), "<"), render), ""
    )
    return _decode_entities(
        F.btrim(F.regexp_replace(text, r"\n\n\n+", "\n\n"), F.lit(" \n"))
    )


def extract_first_heading(outline: Column) -> Column:
    """The plain text of an `article`'s first heading on one line, null if it has none."""
    heading = F.regexp_substr(outline, F.lit(rf"<h\d>(?:{_HEADING_TEXT})"))
    text = F.regexp_replace(F.regexp_replace(heading, "</?a[^>]*>", ""), "<[^>]*>", " ")
    return F.trim(
        F.regexp_replace(_decode_entities(text), _COLLAPSIBLE_WHITESPACE, " ")
    )


def _find_tag_positions(sections: Column, name: Column) -> Column:
    """Where the opening and closing tags of this name stand, counting from 1."""
    tags = name, F.concat(F.lit("/"), name)
    return F.array_compact(
        F.transform(sections, lambda s, i: F.when(s["tag"].isin(*tags), i + 1))
    )


def _compute_nesting_depths(sections: Column, places: Column, name: Column) -> Column:
    """After each of the `_places`, the number of opening tags so far less that of closing ones."""
    steps = F.transform(
        places, lambda at: F.when(sections[at - 1]["tag"] == name, 1).otherwise(-1)
    )
    return array_scan(steps, add)


def _remove_elements(sections: Column, name: Column) -> Column:
    """Drop closed elements of this name: whatever has a lesser depth both before and after it."""

    def are_enclosed(depths: Column) -> Column:
        least_before = array_scan(depths, F.least)
        least_after = F.reverse(array_scan(F.reverse(depths), F.least))
        outside = F.zip_with(least_before, least_after, lambda a, b: F.greatest(a, b))
        return F.zip_with(depths, outside, lambda depth, level: depth > level)

    def between(places: Column) -> Column:
        def stretch(is_enclosed: Column, i: Column) -> Column:
            start = F.coalesce(F.get(places, i - 1), F.lit(1))
            end = F.coalesce(F.get(places, i), F.size(sections) + 1)
            return F.slice(
                sections, start, F.when(is_enclosed, 0).otherwise(end - start)
            )

        depths = F.array_prepend(_compute_nesting_depths(sections, places, name), 0)
        return F.flatten(F.transform(let(depths, are_enclosed), stretch))

    return let(_find_tag_positions(sections, name), between)


def _extract_first_article(sections: Column) -> Column:
    name = F.lit("article")

    def until_closed(rest: Column) -> Column:
        def end(places: Column) -> Column:
            closing = F.array_position(
                _compute_nesting_depths(rest, places, name), 0
            ).cast("int")
            return F.coalesce(F.get(places, closing - 1), F.size(rest))

        return F.slice(rest, 1, let(_find_tag_positions(rest, name), end))

    start = F.array_position(sections["tag"], name).cast("int")
    from_start = F.slice(sections, start, F.size(sections))
    return F.when(start > 0, let(from_start, until_closed)).otherwise(sections)


def _normalize_token(token: Column) -> Column:
    def escaped(text: Column) -> Column:
        return F.replace(
            F.replace(text, F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;")
        )

    link = F.concat(
        F.lit("<a "), escaped(F.regexp_extract(token, _HREF, 1)), F.lit(">")
    )
    return (
        F.when(~token.startswith("<") & ~token.contains(">"), token)
        .when(~token.startswith("<") | (token == "<"), escaped(token))
        .when(token.rlike(_HREF), link)
        .otherwise(
            map_lookup(
                NORMALIZED_TAGS, F.lower(F.regexp_extract(token, r"\A<(/?[^\s/>]*)", 1))
            )
        )
    )


def _transform_if_contains(
    text: Column, marks: list[str], change: Callable[[Column], Column]
) -> Column:
    """Change the text if it holds any of the marks. Looking costs far less than a regex pass."""

    def changed(value: Column) -> Column:
        return F.when(reduce(or_, map(value.contains, marks)), change(value)).otherwise(
            value
        )

    return let(text, changed)


def _replace_delimited_segments(
    text: Column, mark: str, rewrite: Callable[[Column], Column]
) -> Column:
    """Replace each mark, and the piece of text up to the next, by what becomes of that piece."""
    pieces = F.split(text, mark)
    rewritten = F.transform(
        pieces, lambda piece, i: F.when(i > 0, rewrite(piece)).otherwise(piece)
    )
    return F.array_join(rewritten, "")


def _flatten_heading(piece: Column) -> Column:
    start = rf"\A\d>(?:{_HEADING_TEXT})"
    heading = F.regexp_extract(piece, start, 0)
    rest = F.regexp_replace(piece, start, "")
    return F.concat(F.lit("<h"), F.regexp_replace(heading, "<p>|<br>", " "), rest)


def _to_markdown_link(piece: Column) -> Column:
    """A markdown link cannot span lines, so each line of the text gets a link of its own."""
    start = rf"\A([^>]*)>({_LINK_TEXT})"
    address, text = (F.regexp_extract(piece, start, group) for group in (1, 2))
    template = F.concat(
        F.lit("$1[$2]("), F.regexp_replace(address, r"[\\$]", r"\\$0"), F.lit(")")
    )
    line = r"(?<![^>])(\s*+)([^<]*[^<\s])"
    wordless = F.concat(F.lit("[]("), address, F.lit(")"), text)
    linked = F.when(text.rlike(line), F.regexp_replace(text, line, template)).otherwise(
        wordless
    )
    return F.concat(linked, F.regexp_replace(piece, start, ""))


def _decode_entities(text: Column) -> Column:
    def decode(piece: Column) -> Column:
        name = F.substring_index(piece, ";", 1)
        character = map_lookup(
            ENTITIES, F.concat(F.lit("&"), F.left(piece, F.length(name) + 1))
        )
        decoded = F.concat(character, F.substr(piece, F.length(name) + 2))
        return F.coalesce(decoded, F.concat(F.lit("&"), piece))

    return _replace_delimited_segments(text, "&", decode)
