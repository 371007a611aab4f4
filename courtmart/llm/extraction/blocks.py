"""Segment an HTML page into leaf blocks: the runs of visible text between block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from courtmart.sources.markup import VOID_TAGS, decode, parse_attributes, split_tags

CONTENT = "content"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Maps a start tag to the blocks it implicitly closes. Any block also closes a paragraph or heading.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
_AUTO_CLOSED_TAGS = HEADINGS | {"p"}

# Keywords in tag names, ids, classes and ARIA roles that identify an element's role in the page.
_ROLE_KEYWORDS = {
    "menu": r"\bnav|nav\b|menu|crumb|paginat|\b(?:pager|toolbar|toc|skip|links)\b",
    "header": r"header|masthead|topbar|\b(?:banner|logo|brand|hdr|head|top)\b",
    "footer": r"footer|contentinfo|copyright|colophon|\b(?:foot|ftr|legal|imprint|bottom)\b",
    "sidebar": r"sidebar|complementary|widget|related|recommend|popular|trending|teaser|social"
    r"|\b(?:aside|side|rail|share|sharing|tags)\b",
    "notice": r"cookie|consent|gdpr|notice|notification|disclaimer|popup|overlay|dialog"
    r"|\b(?:alert|modal)\b",
    "advert": r"advert|sponsor|promo|affiliate|\bad(?:s|v|box|slot|sense|unit)?\b",
    "form": r"newsletter|subscri|signup|\b(?:form|search|login|cta)\b",
    "comments": r"comment(?!ary)|discussion|feedback|\b(?:reply|replies|respond|responses|cmt)\b",
    "byline": r"byline|dateline|timestamp|\b(?:author|meta|date|posted)\b",
    CONTENT: r"article|\b(?:main|content|post|entry|story|prose)\b",
}
_ROLE_PATTERN = re.compile(
    "|".join(f"(?P<{role}>{keywords})" for role, keywords in _ROLE_KEYWORDS.items())
)
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_MODIFIER_PATTERN = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_ROLE_ATTRIBUTES = ("id", "class", "role", "itemprop")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"\b(?:class|id|role|itemprop|style|hidden)\b", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element. ``roles`` excludes inherited roles, and ``style`` is its class attribute."""

    tag: str
    parent: "Element | None" = None
    roles: frozenset[str] = frozenset()
    style: str = ""
    hidden: bool = False
    in_link: bool = False


class Block(NamedTuple):
    """A run of text in the block-level element ``box``.

    ``holder`` is the element that directly contains all of the text, or ``box`` if there is none.
    """

    text: str
    link_share: float
    box: Element
    holder: Element


class Page(NamedTuple):
    """A parsed page: its ``title`` text, and its elements and blocks in document order."""

    title: str
    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str, tag_cache: dict) -> Page:
    """Parse ``html`` in linear time at any nesting depth, caching start tags in ``tag_cache``."""
    current = Element("body")
    title, elements, blocks, box_stack, fragments, open_tags = (
        "",
        [current],
        [],
        [current],
        [],
        Counter(),
    )
    after_break = False

    def append_text(text: str) -> None:
        nonlocal after_break
        if not current.hidden and (fragments or not text.isspace()):
            fragments.append((decode(text), current))
            after_break = after_break and text.isspace()

    def flush_block() -> None:
        if fragments and (
            text := " ".join("".join(fragment for fragment, _ in fragments).split())
        ):
            link_chars = sum(
                len(fragment.strip())
                for fragment, element in fragments
                if element.in_link
            )
            holders = {
                element for fragment, element in fragments if not fragment.isspace()
            }
            holder = holders.pop() if len(holders) == 1 else box_stack[-1]
            blocks.append(
                Block(text, min(link_chars / len(text), 1), box_stack[-1], holder)
            )
        fragments.clear()

    def close_innermost() -> str:
        nonlocal current
        if current is box_stack[-1]:
            flush_block()
            box_stack.pop()
        closed_tag, current = current.tag, current.parent
        open_tags[closed_tag] -= 1
        return closed_tag

    def close_element(tag: str) -> None:
        # Closing a misnested inline tag such as <b> leaves the blocks inside it open.
        stop_at_block = not (_is_block(tag) or tag == "a" or current.hidden)
        while open_tags[tag] and not (stop_at_block and current is box_stack[-1]):
            if close_innermost() == tag:
                break

    def open_element(tag: str, attributes: str) -> None:
        nonlocal current
        key = (
            tag,
            (
                attributes
                if attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
                else ""
            ),
        )
        roles, css_class, hidden = tag_cache.get(key) or tag_cache.setdefault(
            key, _parse_start_tag(*key)
        )
        # Blocks inside a hidden inline element do not split the surrounding text.
        if is_box := _is_block(tag) and current.hidden == box_stack[-1].hidden:
            flush_block()
            while box_stack[-1].tag in _AUTO_CLOSED_TAGS or box_stack[
                -1
            ].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                close_innermost()
        hidden, in_link = hidden or current.hidden, tag == "a" or current.in_link
        current = Element(tag, current, roles, css_class, hidden, in_link)
        elements.append(current)
        open_tags[tag] += 1
        if is_box:
            box_stack.append(current)

    leading_text, tags = split_tags(html)
    append_text(leading_text.removeprefix("\N{BYTE ORDER MARK}"))
    for raw_text_tag, raw_text, end_tag, tag, attributes, content, tail_text in tags:
        if tag and (tag := tag.lower()) in VOID_TAGS:
            if tag == "hr" or (tag == "br" and after_break):
                flush_block()
            elif tag == "br":
                append_text(" ")
                after_break = True
        elif (
            tag
            and not (tag in _IGNORED_TAGS and attributes.endswith("/"))
            and tag != "head"
        ):
            open_element(tag, attributes)
        elif end_tag:
            close_element(end_tag.lower())
        elif raw_text and not title and raw_text_tag.lower() == "title":
            title = " ".join(decode(raw_text).split())
        if content is not None:
            append_text(content)
            close_element(tag)
        if tail_text:
            append_text(tail_text)
    flush_block()
    return Page(title, elements, blocks)


def _is_block(tag: str) -> bool:
    return tag in _BLOCK_TAGS or "-" in tag


def _parse_start_tag(tag: str, raw_attributes: str) -> tuple[frozenset[str], str, bool]:
    """Return a start tag's roles, its class attribute and whether its content is hidden."""
    attributes = parse_attributes(raw_attributes) if tag not in ("html", "body") else {}
    names = " ".join([tag, *(attributes.get(name, "") for name in _ROLE_ATTRIBUTES)])
    words = " ".join(
        _NAME_PART_PATTERN.findall(_MODIFIER_PATTERN.sub("", names))
    ).lower()
    hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    roles = frozenset(match.lastgroup for match in _ROLE_PATTERN.finditer(words))
    return roles, attributes.get("class", ""), hidden or tag in _IGNORED_TAGS
