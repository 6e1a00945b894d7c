"""Lenient HTML reading for stored crawl pages.

Pages are parsed with the standard library's ``html.parser`` into a flat list
of elements in start-tag order; each element knows its parent, the range of
text nodes below it and the range of elements below it. That is enough for
the few lookups the crawl needs: descendant CSS selectors such as
``.addr h1``, the first ``<td>`` containing a label, the items of a titled
section and the ``href`` of every link.

Text rules: comments are ignored, ``<script>`` and ``<style>`` text is left
out, entities are decoded, and an element's text is its descendant text
nodes each stripped of surrounding whitespace and joined without separator.
Void elements (``<br>``, ``<img>``, ...) never hold content; an end tag closes
the nearest open element of that name and is ignored when there is none.

The UDFs at the bottom run this per page inside Spark tasks; Spark partitions
the pages and only the small extracted values leave the task. A worker turns
one page at a time into Python objects, so its memory does not grow with the
number of pages that Spark hands it together.
"""

from __future__ import annotations

from collections.abc import Callable
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIP_TEXT_TAGS = frozenset(("script", "style"))


class Element:
    __slots__ = ("tag", "classes", "attrs", "parent", "t_start", "t_end", "e_end")

    def __init__(self, tag, classes, attrs, parent, t_start):
        self.tag = tag
        self.classes = classes
        self.attrs = attrs
        self.parent = parent
        self.t_start = t_start
        self.t_end = t_start
        self.e_end = -1


class Document(HTMLParser):
    """A parsed page: ``elements`` in start-tag order and ``texts`` in order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements: list[Element] = []
        self.texts: list[str] = []
        self._open: list[int] = []
        self._in_text = False
        self.feed(html)
        self.close()
        n_texts, n_elems = len(self.texts), len(self.elements)
        for idx in self._open:
            el = self.elements[idx]
            el.t_end, el.e_end = n_texts, n_elems
        self._open = []

    # -- tree building -------------------------------------------------
    def _new(self, tag, attrs) -> int:
        classes: tuple[str, ...] = ()
        kept = {}
        for name, value in attrs:
            if name == "class" and value:
                classes = tuple(value.split())
            elif name == "href" and "href" not in kept:
                kept["href"] = value if value is not None else ""
        parent = self._open[-1] if self._open else -1
        self.elements.append(Element(tag, classes, kept, parent, len(self.texts)))
        return len(self.elements) - 1

    def _end_text(self, *_) -> None:
        self._in_text = False

    handle_comment = handle_decl = handle_pi = unknown_decl = _end_text

    def handle_starttag(self, tag, attrs):
        self._end_text()
        idx = self._new(tag, attrs)
        if tag in VOID_TAGS:
            self.elements[idx].e_end = idx + 1
        else:
            self._open.append(idx)

    def handle_startendtag(self, tag, attrs):
        self._end_text()
        idx = self._new(tag, attrs)
        self.elements[idx].e_end = idx + 1

    def handle_endtag(self, tag):
        self._end_text()
        for pos in range(len(self._open) - 1, -1, -1):
            if self.elements[self._open[pos]].tag == tag:
                n_texts, n_elems = len(self.texts), len(self.elements)
                for idx in self._open[pos:]:
                    el = self.elements[idx]
                    el.t_end, el.e_end = n_texts, n_elems
                del self._open[pos:]
                return

    def handle_data(self, data):
        if self._open and self.elements[self._open[-1]].tag in _SKIP_TEXT_TAGS:
            return
        # The parser hands over one text node in pieces where it holds a bare "<".
        if self._in_text:
            self.texts[-1] += data
        else:
            self.texts.append(data)
        self._in_text = True

    # -- queries ---------------------------------------------------------
    def text(self, idx: int) -> str:
        el = self.elements[idx]
        return "".join(t.strip() for t in self.texts[el.t_start : el.t_end])

    def raw_text(self, idx: int) -> str:
        el = self.elements[idx]
        return "".join(self.texts[el.t_start : el.t_end])

    def descendants(self, idx: int) -> range:
        return range(idx + 1, self.elements[idx].e_end)

    def select_first(self, selector: "Selector") -> int | None:
        for idx in range(len(self.elements)):
            if selector.matches(self, idx):
                return idx
        return None

    def hrefs(self) -> list[str]:
        return [el.attrs["href"] for el in self.elements if el.tag == "a" and "href" in el.attrs]


class Links(HTMLParser):
    """The ``href`` of every ``<a>`` of a page, as :meth:`Document.hrefs` gives them, without a tree or text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            # The first of repeated attributes counts.
            found = next((value or "" for name, value in attrs if name == "href"), None)
            if found is not None:
                self.hrefs.append(found)


class Selector:
    """A chain of simple selectors joined by descendant combinators.

    Each simple selector is ``tag``, ``.class``, ``tag.class`` or ``*``;
    for example ``.price h1 span``.
    """

    def __init__(self, text: str):
        self.parts: list[tuple[str | None, frozenset[str]]] = []
        for token in text.split():
            tag, *classes = token.split(".")
            self.parts.append((tag.lower() if tag and tag != "*" else None, frozenset(classes)))
        if not self.parts:
            raise ValueError("empty selector")

    @staticmethod
    def _simple(el: Element, part) -> bool:
        tag, classes = part
        return (tag is None or el.tag == tag) and classes.issubset(el.classes)

    def matches(self, doc: Document, idx: int) -> bool:
        els = doc.elements
        if not self._simple(els[idx], self.parts[-1]):
            return False
        want = len(self.parts) - 2
        cur = els[idx].parent
        while want >= 0 and cur >= 0:
            if self._simple(els[cur], self.parts[want]):
                want -= 1
            cur = els[cur].parent
        return want < 0


def parse(html: str | None) -> Document | None:
    """Parse a page; ``None`` for a missing page or one the parser rejects."""
    if html is None:
        return None
    try:
        return Document(html)
    except Exception:
        return None


def link_hrefs(html: str | None) -> list[str] | None:
    """``href`` of every ``<a>``, in document order; ``None`` for a page that :func:`parse` rejects."""
    if html is None:
        return None
    try:
        return Links(html).hrefs
    except Exception:
        return None


def first_text(doc: Document, selector: Selector) -> str | None:
    """Text of the first element matching ``selector``; None when there is none."""
    idx = doc.select_first(selector)
    return None if idx is None else doc.text(idx)


def labelled_cell_value(doc: Document, label: str) -> str | None:
    """Stripped text of the first ``<small>`` in the first ``<td>`` whose text holds ``label``.

    The first matching cell decides even when it has no ``<small>``.
    """
    for idx, el in enumerate(doc.elements):
        if el.tag == "td" and label in doc.raw_text(idx):
            for sub in doc.descendants(idx):
                if doc.elements[sub].tag == "small":
                    return doc.text(sub)
            return None
    return None


def section_items(doc: Document, title: str, title_class: str = "section-title") -> list[str]:
    """Non-empty ``<li>`` texts of the section whose title span reads ``title``.

    The title is the first ``<span class=section-title>`` whose stripped,
    upper-cased text equals ``title``; the section is its nearest ``<div>`` or
    ``<section>`` ancestor, else its parent, else the whole page.
    """
    els = doc.elements
    for idx, el in enumerate(els):
        if el.tag == "span" and title_class in el.classes and doc.text(idx).upper() == title:
            cur = el.parent
            while cur >= 0 and els[cur].tag not in ("div", "section"):
                cur = els[cur].parent
            container = cur if cur >= 0 else el.parent
            scope = doc.descendants(container) if container >= 0 else range(len(els))
            items = []
            for sub in scope:
                if els[sub].tag == "li":
                    item = doc.text(sub)
                    if item:
                        items.append(item)
            return items
    return []


# -- Spark UDFs -------------------------------------------------------------

LISTING_FIELDS = StructType(
    [
        StructField("parsed", BooleanType(), True),
        StructField("address_text", StringType(), True),
        StructField("price_text", StringType(), True),
        StructField("sqft_text", StringType(), True),
        StructField("included", ArrayType(StringType(), True), True),
    ]
)


LISTING_FIELDS_ARROW = pa.struct(
    [
        ("parsed", pa.bool_()),
        ("address_text", pa.string()),
        ("price_text", pa.string()),
        ("sqft_text", pa.string()),
        ("included", pa.list_(pa.string())),
    ]
)

# Pages whose extracted values are Python objects at the same time.
PAGES_AT_ONCE = 256


def read_pages(pages: pa.Array, read: Callable[[str | None], object], kind: pa.DataType) -> pa.Array:
    """``read`` of every page as Arrow values of type ``kind``; one page at a time becomes a Python string."""
    parts = [
        pa.array([read(page.as_py()) for page in pages[at : at + PAGES_AT_ONCE]], kind)
        for at in range(0, len(pages), PAGES_AT_ONCE)
    ]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


@arrow_udf(ArrayType(StringType(), True))
def page_hrefs(html: pa.Array) -> pa.Array:
    """``href`` of every ``<a>`` on each page, in document order; NULL if unparsable."""
    return read_pages(html, link_hrefs, pa.list_(pa.string()))


def listing_fields_udf(
    address_selector: str,
    price_selector: str,
    sqft_label: str,
    included_title: str,
):
    """A UDF reading the detail-page fields of each page in a single parse."""
    addr_sel = Selector(address_selector)
    price_sel = Selector(price_selector)

    def fields(page: str | None) -> dict:
        doc = parse(page)
        if doc is not None:
            try:
                return {
                    "parsed": True,
                    "address_text": first_text(doc, addr_sel),
                    "price_text": first_text(doc, price_sel),
                    "sqft_text": labelled_cell_value(doc, sqft_label),
                    "included": section_items(doc, included_title),
                }
            except Exception:
                pass
        return {"parsed": False, "included": []}

    @arrow_udf(LISTING_FIELDS)
    def listing_fields(html: pa.Array) -> pa.Array:
        return read_pages(html, fields, LISTING_FIELDS_ARROW)

    return listing_fields
