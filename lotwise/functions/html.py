"""HTML element extraction, the only row-level operation with no Spark built-in.

The UDF only extracts elements and their text. Interpreting them is left to Spark expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lotwise.functions.text import WHITE_SPACE

# Elements that HTML defines as having no content and no end tag.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# A trailing slash makes a tag self-closing, unless it ends an unquoted value as in ``href=/a/``.
_SELF_CLOSING = {"/", " /", '"/', "'/"}
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)                                    # comment
           | (script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)          # code
           | (/?[a-z][^\s/>]*+)                                  # tag name
             ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>      # attributes
           | [a-z!?/][^>]*+>?                                    # declaration or cut-off tag
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


@dataclass(slots=True)
class Element:
    """An HTML element, with the index ranges of its descendants and text nodes in the page."""

    tag: str
    markup: str
    first_child: int
    first_piece: int
    end_child: int | None = None
    end_piece: int | None = None

    def attribute(self, name: str) -> str:
        """Return the unescaped value of an attribute, or '' if it is missing or empty."""
        attributes = {
            key.lower(): a + b + c for key, a, b, c in _ATTRIBUTE.findall(self.markup)
        }
        return unescape(attributes.get(name, ""))


class Page:
    """A parsed page's elements and text nodes in document order. Tolerates malformed HTML.

    Unclosed elements end with their parent, and unmatched end tags are ignored.
    """

    def __init__(self, html: str):
        self.elements: list[Element] = []
        self.pieces: list[str] = []
        self._open: list[Element] = []
        self._n_open: dict[str, int] = defaultdict(int)
        parts = _MARKUP.split(html) + [None] * 3
        for text, tag, markup in zip(parts[0::4], parts[2::4], parts[3::4]):
            if text:
                self.pieces.append(unescape(text) if "&" in text else text)
            if tag and tag[0] == "/":
                self._end(tag[1:].lower())
            elif tag:
                self._start(tag.lower(), markup)

    def _start(self, tag: str, markup: str) -> None:
        element = Element(tag, markup, len(self.elements) + 1, len(self.pieces))
        self.elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1
        if tag in VOID_TAGS or markup[-2:] in _SELF_CLOSING:
            self._end(tag)

    def _end(self, tag: str) -> None:
        while self._n_open[tag]:
            element = self._open.pop()
            element.end_child, element.end_piece = len(self.elements), len(self.pieces)
            self._n_open[element.tag] -= 1
            if element.tag == tag:
                break

    def select(self, selector: str, inside: Element | None = None) -> list[Element]:
        """Find elements by CSS tag, class and descendant selectors, e.g. 'div.card a.more'."""
        matches = [inside or Element("", "", 0, 0)]
        for step in selector.split():
            tag, *classes = step.split(".")
            parents, matches, scan_offset = matches, [], 0
            for parent in parents:
                matches += self.elements[
                    max(parent.first_child, scan_offset) : parent.end_child
                ]
                scan_offset = max(scan_offset, parent.end_child or len(self.elements))
            if tag:
                matches = [element for element in matches if element.tag == tag]
            if classes:
                matches = [
                    element
                    for element in matches
                    if (classes[-1] in element.markup or "&" in element.markup)
                    and set(element.attribute("class").split()).issuperset(classes)
                ]
        return matches

    def raw_text(self, element: Element) -> str:
        """Return all text inside an element, preserving whitespace."""
        return "".join(self.pieces[element.first_piece : element.end_piece])

    def text(self, element: Element | None = None, glue: str = "") -> str:
        """Join the trimmed, non-empty text nodes of an element or the whole page with ``glue``."""
        text_nodes = (
            self.pieces[element.first_piece : element.end_piece]
            if element
            else self.pieces
        )
        return glue.join(filter(None, [node.strip(WHITE_SPACE) for node in text_nodes]))

    def first_text(self, selector: str) -> str:
        """Return the text of the first matching element, or '' if there is none."""
        matches = self.select(selector)
        return self.text(matches[0]) if matches else ""


def from_html(
    html: Column | str, schema: str, extractor: Callable[[Page], Any]
) -> Column:
    """Apply ``extractor`` to each page in an HTML column using an Arrow UDF, preserving nulls."""
    result_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def read_pages(pages: pa.Array) -> pa.Array:
        results = [
            extractor(Page(page.as_py())) if page.is_valid else None for page in pages
        ]
        return pa.array(results, arrow_type)

    # Mark as nondeterministic so the optimizer does not reparse pages for a filter on the result.
    return read_pages.asNondeterministic()(html)
