"""XML feed documents: well-formedness and the fields of their items.

A response is usable when it is one well-formed document. Its rows are the
elements named ``item`` at any depth, nested ones included, in document
order. Each document is read once, by an XML parser that knows comments,
CDATA sections and entities.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_ITEMS = pa.list_(pa.struct({"cells": pa.map_(pa.string(), pa.string()), "children": pa.list_(pa.string())}))
_DOCUMENT = pa.struct({"well_formed": pa.bool_(), "items": _ITEMS})


def _name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _item(element: ElementTree.Element) -> dict:
    """Texts by field name, a child's before an attribute's and the first child's before later ones."""
    children = [(_name(child), child.text) for child in element]
    cells = dict(element.attrib) | dict(reversed(children))
    return {"cells": list(cells.items()), "children": list(dict(children))}


def _read(payload: str | None) -> dict:
    try:
        root = ElementTree.fromstring(payload or "")
    except ElementTree.ParseError:
        return {"well_formed": False, "items": []}
    return {"well_formed": True, "items": [_item(e) for e in root.iter() if _name(e) == "item"]}


class _Items:
    """Counts the items of a document without keeping any of it."""

    def __init__(self) -> None:
        self.found = 0

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        self.found += tag.rpartition("}")[2] == "item"


def count_items(payload: str) -> int | None:
    """Number of items of a payload; null when it is not one well-formed document."""
    items = _Items()
    parser = ElementTree.XMLParser(target=items)
    try:
        parser.feed(payload)
        parser.close()
    except ElementTree.ParseError:
        return None
    return items.found


def _count_all(payloads: pa.Array) -> pa.Array:
    return pa.array([None if text is None else count_items(text) for text in (p.as_py() for p in payloads)], pa.int64())


def item_count(payload: Column) -> Column:
    """As ``count_items``, for a column."""
    return F.arrow_udf(_count_all, "long")(payload)


_PART = 1 << 16


class _Nothing:
    """Takes in a document without keeping any of it."""


def is_well_formed(payload: str) -> bool:
    """Whether a payload is one well-formed document."""
    parser = ElementTree.XMLParser(target=_Nothing())
    try:
        parser.feed(payload)
        parser.close()
    except ElementTree.ParseError:
        return False
    return True


def read_items(payload: str) -> Iterator[tuple[int, dict[str, str | None]]]:
    """Place in the document and texts by field name of each item of a well-formed document.

    An item is yielded where it ends, so one that holds others comes after them.
    """
    parser = ElementTree.XMLPullParser(("start", "end"))
    above: list[tuple[ElementTree.Element, int, dict]] = []  # open elements; the place and children of those that are items
    found = 0
    for i in range(0, len(payload), _PART):
        parser.feed(payload[i : i + _PART])
        for event, element in parser.read_events():
            if event == "start":
                is_item = _name(element) == "item"
                above.append((element, found if is_item else -1, {}))
                found += is_item
                continue
            _, place, children = above.pop()
            if above and above[-1][1] >= 0:
                above[-1][2].setdefault(_name(element), element.text)
            if place >= 0:
                yield place, dict(element.attrib) | children
            element.clear()
            if above:
                above[-1][0].remove(element)


def _read_all(payloads: pa.Array) -> pa.Array:
    return pa.array([_read(text) for text in payloads.to_pylist()], _DOCUMENT)


def document(payload: Column) -> Column:
    """Whether a payload is one well-formed document, and its items."""
    schema = "well_formed boolean, items array<struct<cells:map<string,string>,children:array<string>>>"
    return F.arrow_udf(_read_all, schema)(payload)


def cells(item: Column, fields: Column) -> Column:
    """Texts of an item in the order of ``fields``; null when missing or empty."""
    return F.transform(fields, lambda f: F.nullif(F.element_at(item["cells"], f), F.lit("")))


def child_names(item: Column) -> Column:
    """Names of an item's direct child elements."""
    return item["children"]
