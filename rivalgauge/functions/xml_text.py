"""Select and edit elements of XML documents stored in a column.

Spark's `xpath` fails the job on malformed documents and drops missing attributes, and `from_xml`
cannot search at arbitrary depth. `select_xml` and `edit_xml` therefore run the standard library
XML parser on Arrow batches. They contain no workbook logic: the calling Spark code decides what
to select and change.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter
from typing import Any
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat
from xml.sax.saxutils import quoteattr

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    coalesce,
    lit,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE = "#node"
TEXT = "."

_START_TAG = re.compile(rb"""<(?:[^>"'/]++|"[^"]*"|'[^']*')*+(/?)>""")
_ATTRIBUTE = re.compile(rb"""\s([^\s=]+)\s*=\s*("[^"]*"|'[^']*')""")


class ElementSelector:
    """Select the elements at `path` as an array of structs with the given `fields`.

    A path is relative, as in `a/b[@c='d']`, or matches at any depth if it starts with `//`. A field
    is `@name` for an attribute, a tag for the first matching child's text, `TEXT` for the element's
    own text, `NODE` for its index in document order, a nested `ElementSelector`, or a
    `LookupSelector`.
    """

    def __init__(self, path: str, /, **fields: Field) -> None:
        self.path = path
        self.fields = fields


@dataclass(frozen=True)
class LookupSelector:
    """Look up each element's match, if any, among `candidates` from the entire document.

    `find` is called once per document, so it can use an index. It takes every element's lookup key
    (from `wanted`) and the distinct candidate names, and returns the matching name's index for each
    key. Candidates are deduplicated by `name`, keeping the first; those named None are ignored.
    """

    candidates: ElementSelector
    name: Callable[[Element], str | None]
    wanted: Callable[[Element], str]
    find: Callable[[Sequence[str], Sequence[str]], Sequence[int | None]]


class DocumentOrderSelector:
    """Select several `kinds` of elements with the same fields as one array in document order.

    Each entry includes its 1-based `pos`, its `kind`, and `holder_pos`, the position of its
    nearest ancestor of kind `container_kind`.
    """

    def __init__(self, container_kind: str, /, **kinds: ElementSelector) -> None:
        self.holder = container_kind
        self.kinds = kinds


Field = str | ElementSelector | LookupSelector | DocumentOrderSelector


def select_xml(xml: Column, **fields: Field) -> Column:
    """Extract `fields` from the root element as a struct, or null for null or malformed XML."""
    result_type = _build_schema(fields)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def select_elements(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_fields(text.as_py(), fields) for text in texts], arrow_type
        )

    return select_elements(xml.cast("binary"))


def _build_schema(fields: Mapping[str, Field]) -> StructType:
    schema = StructType()
    for name, field in fields.items():
        if isinstance(field, ElementSelector):
            schema.add(name, ArrayType(_build_schema(field.fields)))
        elif isinstance(field, LookupSelector):
            schema.add(name, _build_schema(field.candidates.fields))
        elif isinstance(field, DocumentOrderSelector):
            metadata_fields = {"pos": NODE, "kind": TEXT, "holder_pos": NODE}
            schema.add(
                name,
                ArrayType(
                    _build_schema(metadata_fields | field.kinds[field.holder].fields)
                ),
            )
        else:
            schema.add(name, IntegerType() if field == NODE else StringType())
    return schema


def _extract_fields(data: bytes | None, fields: Mapping[str, Field]) -> tuple | None:
    try:
        root = ElementTree.fromstring(
            data or b"", ElementTree.XMLParser(encoding="utf-8")
        )
    except ElementTree.ParseError:
        return None
    return _Document(root).rows([root], fields)[0]


def _find_elements(element: Element, path: str) -> list[Element]:
    if not path.startswith("//"):
        return element.findall(path)
    if "[" not in path and "/" not in path[2:]:
        return list(element.iter(path[2:]))
    wrapper = Element("")
    wrapper.append(element)
    return wrapper.findall(f".{path}")


class _Document:
    """A parsed XML document that extracts fields from batches of elements."""

    def __init__(self, root: Element) -> None:
        self._root = root
        self._numbers = {element: index for index, element in enumerate(root.iter())}

    def rows(self, elements: list[Element], fields: Mapping[str, Field]) -> list[tuple]:
        return elements and list(
            zip(*[self._column(elements, field) for field in fields.values()])
        )

    def _column(self, elements: list[Element], field: Field) -> Iterable[Any]:
        if isinstance(field, str):
            if field == NODE:
                return map(self._numbers.get, elements)
            if field[0] == "@":
                return [element.get(field[1:]) for element in elements]
            return [element.findtext(field) for element in elements]
        if isinstance(field, ElementSelector):
            return [
                self.rows(_find_elements(element, field.path), field.fields)
                for element in elements
            ]
        if isinstance(field, LookupSelector):
            return self._looked_up(elements, field)
        return [self._in_order(element, field) for element in elements]

    def _looked_up(
        self, elements: list[Element], lookup: LookupSelector
    ) -> list[tuple | None]:
        candidates_by_name = {}
        for candidate in _find_elements(self._root, lookup.candidates.path):
            candidates_by_name.setdefault(lookup.name(candidate), candidate)
        candidates_by_name.pop(None, None)
        rows = self.rows(list(candidates_by_name.values()), lookup.candidates.fields)
        match_indices = lookup.find(
            list(map(lookup.wanted, elements)), list(candidates_by_name)
        )
        return [None if index is None else rows[index] for index in match_indices]

    def _in_order(self, subtree: Element, field: DocumentOrderSelector) -> list[tuple]:
        """List matches in document order, using a stack to find their containers in one pass.

        The stack holds each open container's position and the node index of its last descendant.
        """
        matches, rows, container_stack = [], [], []
        for kind, selector in field.kinds.items():
            elements = _find_elements(subtree, selector.path)
            for element, row in zip(elements, self.rows(elements, selector.fields)):
                matches.append((self._numbers[element], kind, element, row))
        for pos, (node, kind, element, row) in enumerate(
            sorted(matches, key=itemgetter(0)), 1
        ):
            while container_stack and container_stack[-1][1] < node:
                container_stack.pop()
            rows.append(
                (pos, kind, container_stack[-1][0] if container_stack else None, *row)
            )
            if kind == field.holder:
                while len(element):
                    element = element[-1]
                container_stack.append((pos, self._numbers[element]))
        return rows


def remove_element(node: Column) -> Column:
    """Build an edit that removes an element and its contents."""
    return _build_edit(node, "remove")


def set_attribute(node: Column, name: str, value: Column) -> Column:
    """Build an edit that sets an element's attribute, adding it if missing."""
    return _build_edit(node, "set", name, value)


def append_child(node: Column, tag: str, **attributes: Column | str) -> Column:
    """Build an edit that appends an empty child element. The parent must not be self-closing."""
    return _build_edit(node, "append", tag, *chain.from_iterable(attributes.items()))


def _build_edit(node: Column, *args: Column | str) -> Column:
    return array(node.cast("string"), *map(lit, args))


def edit_xml(xml: Column, edits: Column) -> Column:
    """Apply an array of edits to well-formed XML, preserving all other text verbatim."""

    @arrow_udf(BinaryType())
    def apply_edits(texts: pa.Array, edit_scripts: pa.Array) -> pa.Array:
        edited = [
            (
                _apply_edits(text.as_py(), json.loads(edit_script.as_py()))
                if text.is_valid
                else None
            )
            for text, edit_script in zip(texts, edit_scripts)
        ]
        return pa.array(edited, pa.binary())

    xml_to_edit = when(array_size(edits) > 0, xml.cast("binary"))
    return coalesce(apply_edits(xml_to_edit, to_json(edits)).cast("string"), xml)


def _apply_edits(data: bytes, edits: list[list[str]]) -> bytes:
    if b"<!ENTITY" in data:
        # Elements defined in an entity have no byte offsets of their own until it is expanded.
        data = ElementTree.canonicalize(data.decode(), with_comments=True).encode()
    starts, ends = _tag_offsets(data)
    patches = [
        _build_patch(data, starts[int(node)], ends, *args) for node, *args in edits
    ]
    parts, cursor = [], 0
    for start, stop, replacement in sorted(patches, key=itemgetter(0)):
        parts += [data[cursor:start], replacement.encode()]
        cursor = stop
    return b"".join([*parts, data[cursor:]])


def _tag_offsets(data: bytes) -> tuple[list[int], dict[int, int]]:
    """Return start tag byte offsets in document order, and a map from each to its end tag offset."""
    parser = expat.ParserCreate("utf-8")
    starts, ends, open_tag_offsets = [], {}, []

    def handle_start_tag(tag: str, attributes: list) -> None:
        starts.append(parser.CurrentByteIndex)
        open_tag_offsets.append(starts[-1])

    def handle_end_tag(tag: str) -> None:
        ends[open_tag_offsets.pop()] = parser.CurrentByteIndex

    parser.ordered_attributes = True
    parser.StartElementHandler, parser.EndElementHandler = (
        handle_start_tag,
        handle_end_tag,
    )
    parser.Parse(data, True)
    return starts, ends


def _build_patch(
    data: bytes, start: int, ends: Mapping[int, int], action: str, *args: str
) -> tuple[int, int, str]:
    """Convert an edit to its start and stop byte offsets and replacement text."""
    if action == "append":
        attributes = "".join(map(_format_attribute, args[1::2], args[2::2]))
        return ends[start], ends[start], f"<{args[0]}{attributes}/>"
    tag = _START_TAG.match(data, start)
    if action == "remove":
        is_self_closing = bool(tag[1])
        return (
            start,
            tag.end() if is_self_closing else data.index(b">", ends[start]) + 1,
            "",
        )
    for attribute in _ATTRIBUTE.finditer(data, start, tag.end()):
        if attribute[1] == args[0].encode():
            return *attribute.span(), _format_attribute(*args)
    return tag.start(1), tag.start(1), _format_attribute(*args)


def _format_attribute(name: str, value: str) -> str:
    return f" {name}={quoteattr(value)}"
