"""Column functions that extract elements from an HTML page.

Nesting and omitted end tags require a stack, which Spark expressions lack, so this step runs as a
Python UDF over Arrow batches. It only extracts page content: native expressions decide which cells
form a header or a record.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Serialize this module with the UDF so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAGES_PER_BATCH = 32
_TEXT = pa.string()
_CELL = pa.struct(
    {"text": _TEXT, "link": _TEXT, "span": _TEXT, "has_width": pa.bool_()}
)
_ROW = pa.struct(
    {"section": _TEXT, "classes": pa.list_(_TEXT), "cells": pa.list_(pa.int32())}
)
_TABLES = pa.struct(
    {"headings": pa.list_(_TEXT), "cells": pa.list_(_CELL), "rows": pa.list_(_ROW)}
)
_ELEMENTS = pa.list_(pa.struct({"text": _TEXT, "attributes": pa.map_(_TEXT, _TEXT)}))

# Capture groups: a raw text tag and its content; an end tag; a start tag, its attributes
# and, if its end tag comes next, its text. The last two branches skip comments,
# declarations and truncated tags.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (script|style|title|textarea)(?=[\s/>])[^>]*+>?(.*?)(?:</\1(?=[\s/>])[^>]*>|\Z)
      | /([a-z][^\s/>]*+)[^>]*+>
      | ([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>
        (?:([^<]*+)</\4>)?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [a-z!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# In attributes, only semicolon-terminated entities are decoded, which keeps "?a=1&copy=2" intact.
_ENTITY_PATTERN = re.compile(r"&#?\w+;")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")

VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CELL_TAGS = {"td", "th"}
_SECTION_TAGS = {"thead", "tbody", "tfoot"}
_TABLE_TAGS = {"table", "caption", "tr", *_CELL_TAGS, *_SECTION_TAGS}
# Maps a start tag to the open elements it implicitly closes and the tags that bound the search.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_SECTION_TAGS, (_TABLE_TAGS - {"table"}, {"table"})),
    "tr": ({"caption", "tr"}, {"table"}),
    "li": ({"li"}, {"ul", "ol", "table"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "a": ({"a"}, {"table"}),
    "p": ({"p"}, {"li", "table"}),
}


def table_parts(html: Column) -> Column:
    """Extract a page's tables as a struct of three arrays in document order.

    ``headings`` has the text of every ``th``. ``cells`` has, for every ``td``, its ``text``, the
    text of its first ``link`` and first ``span``, and ``has_width``. ``rows`` has, for every
    ``tr``, its ``section`` (thead, tbody or tfoot), ``classes`` and the indices of its ``cells``.
    """
    return _apply_page_udf(html, _extract_table_parts, _TABLES)


def find_elements(html: Column, selector: str, inside: str | None = None) -> Column:
    """Return the ``text`` and ``attributes`` of the matching elements, in document order.

    ``selector`` and the ancestor selector ``inside`` accept ``tag``, ``.class`` or ``tag.class``.
    """

    def find_matches(page: str) -> list[tuple]:
        matches, in_scope = [], set()
        for element in _parse(page):
            if (inside is None or element.parent in in_scope) and element.matches(
                selector
            ):
                matches.append(
                    (element.text(), list(parse_attributes(element.attributes).items()))
                )
            if inside is not None and (
                element.parent in in_scope or element.matches(inside)
            ):
                in_scope.add(element)
        return matches

    return _apply_page_udf(html, find_matches, _ELEMENTS)


def split_tags(html: str) -> tuple[str, Iterator[tuple]]:
    """Tokenize a page into its leading text and one tuple per tag, without decoding any text.

    Each tuple holds, where applicable: the name and content of a raw text element; the name of an
    end tag; the name and attributes of a start tag, and its content if its end tag comes next.
    The last item is always the text that follows.
    """
    parts = _MARKUP_PATTERN.split(html)
    step = _MARKUP_PATTERN.groups + 1
    return parts[0], zip(*(parts[offset::step] for offset in range(1, step + 1)))


def decode(text: str) -> str:
    """Decode the character references in ``text``. Out-of-range code points become U+FFFD."""
    if "&" not in text:
        return text
    # Python rejects integer strings with thousands of digits; the first eight determine the result.
    return unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a start tag's attributes, keyed by lowercase name, keeping the first of duplicates."""
    attributes = {}
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(raw_attributes):
        value = _ENTITY_PATTERN.sub(
            lambda entity: decode(entity[0]), "".join(value_groups)
        )
        attributes.setdefault(name.lower(), value)
    return attributes


def _apply_page_udf(
    html: Column, parse_page: Callable[[str], object], return_type: pa.DataType
) -> Column:
    def read_markup(pages: pa.Array) -> pa.Array:
        # Convert in chunks to avoid materializing a whole large batch as Python objects.
        starts = range(0, max(len(pages), 1), _PAGES_PER_BATCH)
        chunks = (
            pages[start : start + _PAGES_PER_BATCH].to_pylist() for start in starts
        )
        return pa.concat_arrays(
            [
                pa.array([parse_page(p or "") for p in chunk], return_type)
                for chunk in chunks
            ]
        )

    return F.arrow_udf(read_markup, from_arrow_type(return_type))(html)


class _Element:
    """An HTML element. Its text and any ``descendants`` are slices into page-level lists."""

    __slots__ = (
        "attributes",
        "depth",
        "descendants",
        "own_texts",
        "parent",
        "tag",
        "texts",
    )

    def __init__(
        self, tag: str, attributes: str, parent: "_Element | None", texts: list[str]
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        self.texts = texts
        self.own_texts = slice(len(texts), len(texts) + 1)
        self.descendants = None

    def text(self) -> str:
        return "".join(self.texts[self.own_texts])

    def classes(self) -> list[str]:
        return (
            parse_attributes(self.attributes).get("class", "").split()
            if self.attributes
            else []
        )

    def matches(self, selector: str) -> bool:
        tag, _, css_class = selector.partition(".")
        return tag in ("", self.tag) and (not css_class or css_class in self.classes())


def _parse(html: str) -> list[_Element]:
    """Parse a page into elements in document order, inferring omitted end tags like a browser."""
    elements, texts = [], []
    current = _Element("", "", None, texts)
    descendant_starts = []
    # Index open elements by tag so parsing stays linear on pages with many unclosed tags.
    open_by_tag = defaultdict(list)

    def open_element(tag: str, attributes: str) -> None:
        nonlocal current
        current = _Element(tag, attributes, current, texts)
        elements.append(current)
        descendant_starts.append(len(elements))
        open_by_tag[tag].append(current)

    def close_to_depth(depth: int) -> None:
        nonlocal current
        while current.depth > depth:
            current.own_texts = slice(current.own_texts.start, len(texts))
            current.descendants = slice(descendant_starts.pop(), len(elements))
            current = open_by_tag[current.tag].pop().parent

    def find_open_depth(tags: Collection[str], scope_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        innermost = current
        if current.tag not in tags and current.tag not in scope_tags:
            last_opened = (
                stack[-1] for tag in (*tags, *scope_tags) if (stack := open_by_tag[tag])
            )
            innermost = max(
                last_opened, key=lambda element: element.depth, default=current
            )
        return innermost.depth if innermost.tag in tags else 0

    for raw_tag, raw_text, end_tag, tag, attributes, content, tail_text in split_tags(
        html
    )[1]:
        if tag:
            tag = tag.lower()
            if tag in _CELL_TAGS and current.tag != "tr":
                if row_depth := find_open_depth(("tr",), ("table",)):
                    close_to_depth(row_depth)
                else:
                    open_element("tr", "")
            while tag in _IMPLIED_END_TAGS and (
                match_depth := find_open_depth(*_IMPLIED_END_TAGS[tag])
            ):
                close_to_depth(match_depth - 1)
            if content is not None:
                elements.append(_Element(tag, attributes, current, texts))
                texts.append(decode(content))
            elif tag not in VOID_TAGS:
                open_element(tag, attributes)
        elif end_tag:
            tag = end_tag.lower()
            if match_depth := find_open_depth(
                (tag,), ("table",) if tag in _TABLE_TAGS else _TABLE_TAGS
            ):
                close_to_depth(match_depth - 1)
        elif raw_text and raw_tag.lower() in ("textarea", "title"):
            texts.append(decode(raw_text))
        if tail_text:
            texts.append(decode(tail_text))
    close_to_depth(0)
    return elements


def _extract_table_parts(html: str) -> tuple[list, list, list]:
    elements = _parse(html)
    headings, cells, rows, sections = [], [], {}, {}
    for element in elements:
        if element.tag == "td":
            link = span = None
            if element.descendants:
                first_by_tag = {
                    node.tag: node for node in reversed(elements[element.descendants])
                }
                link, span = (
                    first_by_tag[tag].text() if tag in first_by_tag else None
                    for tag in ("a", "span")
                )
            has_width = bool(element.attributes) and "width" in parse_attributes(
                element.attributes
            )
            rows[element.parent].append(len(cells))
            cells.append((element.text(), link, span, has_width))
        elif element.tag == "tr":
            rows[element] = []
        elif element.tag == "th":
            headings.append(element.text())
        elif element.tag in _SECTION_TAGS:
            sections[element] = element.tag
        elif element.tag not in _TABLE_TAGS and element.parent in sections:
            sections[element] = sections[element.parent]
    records = [
        (sections.get(row.parent, "tbody"), row.classes(), cell_indices)
        for row, cell_indices in rows.items()
    ]
    return headings, cells, records
