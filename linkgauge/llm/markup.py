"""Tokenize HTML into a balanced stream of element start tokens, element end tokens and text blocks.

Inline markup is merged into its enclosing block. Scripts, styles and comments are dropped; missing end tags are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML tag categories used by the tokenizer.
NON_CONTENT_TAGS = (
    "script style title textarea noscript template iframe svg select".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var".split()
)
IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
BREAK_TAGS = frozenset(("br", "hr"))
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?"
    r"|copyright|disqus|foot|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pager|pagination"
    r"|popup|promo|related|replies|reply|share|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])"
)
# Words that only describe a position or container. Any other word may change the meaning of a boilerplate keyword.
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box container inner item left links list main page panel posts reader right section"
    " site slot top user wrap wrapper".split()
)
# Label suffixes for definite boilerplate, such as ``cookie-bar``, and ambiguous matches, such as ``no-sidebar``.
FURNITURE_MARK, DOUBT_MARK = MARKS = "!~"

TAG_PATTERN = re.compile(
    rf"""<(?:({"|".join(NON_CONTENT_TAGS)})(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1[^>]*+>|\Z)"""
    r"""|(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"""|!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
TITLE_PATTERN = re.compile(r"<title[^<>]*+>([^<]*+)", re.IGNORECASE)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"\s(?:class|id|role|style|hidden|aria-hidden)\b", re.IGNORECASE
)
# A numeric reference this long is not a valid code point, and Python refuses to parse ints with thousands of digits.
LONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class TextBlock(NamedTuple):
    """A block of text with character references decoded and whitespace collapsed, and its count of link characters.

    ``is_title`` is true if the text is a substring of the page title and covers more than half of it.
    """

    text: str
    link_chars: int
    is_title: bool


def tokenize_html(html: str) -> Iterator[str | TextBlock | None]:
    """Yield a label when an element opens, ``None`` when it closes, and the text blocks in between.

    A label is the tag plus its class, role and id names with numeric parts removed, as in ``div.post``. It ends in one
    of the ``MARKS`` if the markup suggests boilerplate. In code, names are syntax highlighting and never add a mark.
    """
    fields = TAG_PATTERN.split(html)
    title_match = TITLE_PATTERN.search(html)
    title = _normalize_text(title_match[1]) if title_match else ""
    open_tags: list[str] = []
    open_counts: dict[str, int] = {}
    text_parts = [fields[0]]
    link_chars = 0
    in_link = False
    in_code = False
    for tag, attributes, text in zip(
        [*fields[2::4], "/"], [*fields[3::4], ""], [*fields[4::4], ""], strict=True
    ):
        is_end_tag = tag is not None and tag[0] == "/"
        name = (tag or "wbr")[is_end_tag:].lower()
        if name == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        if name not in IGNORED_TAGS:
            in_code = (
                not is_end_tag if name == "code" else in_code and name in INLINE_TAGS
            )
            label = (
                name
                if is_end_tag
                else _build_label(
                    name, attributes, in_code or open_counts.get("pre", 0) > 0
                )
            )
            if name not in INLINE_TAGS or (
                open_counts.get(name)
                if is_end_tag
                else label[-1] in MARKS or open_counts.get(name)
            ):
                if block := _normalize_text("".join(text_parts)):
                    yield TextBlock(
                        block,
                        min(link_chars, len(block)),
                        2 * len(block) > len(title) and block in title,
                    )
                text_parts, link_chars = [], 0
                for _ in range(
                    _count_closed_elements(name, is_end_tag, open_tags, open_counts)
                ):
                    open_counts[open_tags.pop()] -= 1
                    yield None
                if name in BREAK_TAGS:
                    yield from (name, None)
                elif not is_end_tag and not attributes.endswith("/"):
                    yield label
                    open_tags.append(name)
                    open_counts[name] = open_counts.get(name, 0) + 1
        if text:
            text_parts.append(text)
            link_chars += len(text.strip()) if in_link else 0


def _normalize_text(markup: str) -> str:
    return " ".join(
        unescape(LONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", markup)).split()
    )


def _count_closed_elements(
    name: str, is_end_tag: bool, open_tags: list[str], open_counts: dict[str, int]
) -> int:
    """Return the number of open elements that a tag closes. An end tag with an empty name marks the end of the page."""
    if is_end_tag:
        if not open_counts.get(name):
            return 0 if name else len(open_tags)
        count = 1
        while open_tags[-count] != name:
            count += 1
        return count
    if name in BREAK_TAGS or name in INLINE_TAGS:
        return 0
    count = 0
    implicitly_closed = IMPLIED_END_TAGS.get(name, ())
    while count < len(open_tags) and (
        open_tags[-1 - count] == "p" or open_tags[-1 - count] in implicitly_closed
    ):
        count += 1
    return count


def _build_label(tag: str, attributes: str, in_code: bool) -> str:
    if not attributes or not RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return tag + FURNITURE_MARK if tag in BOILERPLATE_TAGS else tag
    values = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Skip a heading's id: it is generated from the heading text and says nothing about its role in the page.
    raw_names = " ".join(
        values.get(name, "")
        for name in ("class", "role", "id")[: 2 if tag in HEADING_TAGS else 3]
    )
    names = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", raw_names).lower()
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    label = ".".join(
        [
            tag,
            *sorted(
                set(
                    re.sub(
                        r"[^\w\s-]", "", re.sub(r"[-_]\d+|\d{3,}", "", names)
                    ).split()
                )
            ),
        ]
    )
    if is_hidden or tag in BOILERPLATE_TAGS:
        return label + FURNITURE_MARK
    if in_code or not BOILERPLATE_NAME_PATTERN.search(names):
        return label
    remainders = (
        BOILERPLATE_NAME_PATTERN.sub("", name)
        for name in names.split()
        if BOILERPLATE_NAME_PATTERN.search(name)
    )
    is_definite_boilerplate = any(
        LAYOUT_WORDS.issuperset(re.findall("[a-z]+", remainder))
        for remainder in remainders
    )
    return label + (FURNITURE_MARK if is_definite_boilerplate else DOUBT_MARK)
