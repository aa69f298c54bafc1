"""Extract rows of text and attribute values from HTML pages.

Spark's built-in XML functions reject real-world HTML, so parsing runs in Python workers. Each page
is transferred once, in Arrow batches, and parsed in a single pass without building a DOM tree.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Splitting on this yields: text, slash, tag name, attributes, text, slash, ... Comments, scripts,
# declarations and a truncated tag at the end of the page delimit text nodes but have no tag name.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | script(?=[\s/>]).*?(?:</script\s*>|\Z)
      | style(?=[\s/>]).*?(?:</style\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>
      | /?[a-z].*
      | [!?/][^>]*+>?
      | \Z
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Require the semicolon: in a URL, `&copy=1` is a query parameter, not a copyright sign.
_CLOSED_ENTITY = re.compile(r"&#?\w+;")

_CHARS_PER_BATCH = 1 << 18
_BYTES_PER_SLICE = 1 << 20

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TABLE_SECTION_TAGS = ("table", "thead", "tbody", "tfoot")
# Valid parents of each table element. Its start tag closes anything still open inside the parent.
_PARENT_TAGS = {
    **dict.fromkeys(("td", "th"), ("tr", *_TABLE_SECTION_TAGS)),
    "tr": _TABLE_SECTION_TAGS,
    **dict.fromkeys(_TABLE_SECTION_TAGS[1:], ("table",)),
}


@dataclass(frozen=True)
class RowSelector:
    """Configuration for locating rows in a page and extracting their fields.

    A row matches one of `row_paths`, direct-child paths from an element with id `container_id`.
    For each tag in `text_tags`, the field `TAG_texts` lists the direct text nodes of the row's
    matching elements. For each pair in `attributes`, `TAG_ATTRIBUTE` lists the attribute values.
    """

    container_id: str
    row_paths: tuple[str, ...] = ("table/tr", "table/tbody/tr")
    text_tags: tuple[str, ...] = ("a", "span", "h3", "td")
    attributes: tuple[tuple[str, str], ...] = (("img", "src"),)

    @property
    def fields(self) -> list[str]:
        text_fields = [f"{tag}_texts" for tag in self.text_tags]
        return text_fields + [
            f"{tag}_{attribute}" for tag, attribute in self.attributes
        ]


def extract_html_rows(html_col: str, selector: RowSelector) -> Column:
    """Extract the rows of each page in `html_col` as an array of structs in document order."""
    fields = ", ".join(f"`{name}` array<string>" for name in selector.fields)

    @arrow_udf(f"array<struct<{fields}>>")
    def page_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return scan_batches(batches, selector)

    return page_rows(html_col)


def count_html_rows(html_col: str, selector: RowSelector) -> Column:
    """Count the rows of each page in `html_col` without extracting their fields."""
    rows_only = RowSelector(selector.container_id, selector.row_paths, (), ())

    @arrow_udf("bigint")
    def page_row_count(pages: pa.Array) -> pa.Array:
        return pa.array(
            [len(scan_page(page.as_py() or "", rows_only)) for page in pages],
            pa.int64(),
        )

    return page_row_count(html_col)


def scan_batches(
    batches: Iterable[pa.Array], selector: RowSelector
) -> Iterator[pa.Array]:
    """Yield each page's rows in chunks of about 1 MiB of HTML, however large the batches are."""
    for pages in batches:
        start, n_bytes = 0, 0
        for end, page in enumerate(pages, 1):
            n_bytes += page.as_buffer().size if page.is_valid else 0
            if n_bytes >= _BYTES_PER_SLICE or end == len(pages):
                yield scan_pages(pages[start:end], selector)
                start, n_bytes = end, 0


def scan_pages(pages: pa.Array, selector: RowSelector) -> pa.Array:
    """Parse each page's rows, flushing to Arrow often as Python objects use far more memory."""
    rows_type = pa.list_(
        pa.struct([(name, pa.list_(pa.string())) for name in selector.fields])
    )
    chunks, buffer, n_chars = [], [], 0
    for page in pages:
        html = page.as_py() or ""
        buffer.append(scan_page(html, selector))
        n_chars += len(html)
        if n_chars >= _CHARS_PER_BATCH:
            chunks.append(pa.array(buffer, rows_type))
            buffer, n_chars = [], 0
    return pa.concat_arrays([*chunks, pa.array(buffer, rows_type)])


def scan_page(html: str, selector: RowSelector) -> list[tuple[list[str], ...]]:
    """Parse one page into rows, each with a list of values for every selector field."""
    paths = [path.split("/") for path in selector.row_paths]
    row_tags = {path[-1] for path in paths}
    text_indices = {tag: i for i, tag in enumerate(selector.text_tags)}
    attribute_fields = list(enumerate(selector.attributes, len(text_indices)))
    attribute_tags = {tag for tag, _ in selector.attributes}
    n_fields = len(text_indices) + len(attribute_fields)
    container_id = selector.container_id

    rows: list[tuple[list[str], ...]] = []
    # Open elements as (tag, raw attributes, enclosing rows, depth of the nearest ancestor with the
    # same tag). `depths` maps each tag to the depth of its innermost open element, or 0 if none.
    stack: list[tuple[str, str, tuple, int]] = [("", "", (), 0)]
    depths: dict[str, int] = defaultdict(int)

    def close_elements_from(depth: int) -> None:
        while len(stack) > depth:
            closed_tag, _, _, depths[closed_tag] = stack.pop()

    tokens = iter(_MARKUP.split(html)[1:])
    for is_end_tag, tag, attributes, text in zip(tokens, tokens, tokens, tokens):
        if is_end_tag:
            # Ignore end tags that are unmatched or match an element outside the current table.
            if (depth := depths[tag.lower()]) and depth >= depths["table"]:
                close_elements_from(depth)
        elif tag:
            tag = tag.lower()
            if tag in _PARENT_TAGS and stack[-1][0] not in _PARENT_TAGS[tag]:
                if parent_depth := max(depths[name] for name in _PARENT_TAGS[tag]):
                    close_elements_from(parent_depth + 1)
            enclosing_rows = stack[-1][2]
            if tag in row_tags and any(
                _matches_path(stack, tag, p, container_id) for p in paths
            ):
                rows.append(tuple([] for _ in range(n_fields)))
                enclosing_rows += (rows[-1],)
            if enclosing_rows and tag in attribute_tags:
                for i, (field_tag, name) in attribute_fields:
                    if (
                        field_tag == tag
                        and (value := _get_attribute(attributes, name)) is not None
                    ):
                        for row in enclosing_rows:
                            row[i].append(value)
            if tag not in _VOID_TAGS:
                stack.append((tag, attributes, enclosing_rows, depths[tag]))
                depths[tag] = len(stack) - 1
        if text and stack[-1][0] in text_indices:
            parent, _, enclosing_rows, _ = stack[-1]
            for row in enclosing_rows:
                row[text_indices[parent]].append(unescape(text))
    return rows


def _matches_path(stack: list, tag: str, path: list[str], container_id: str) -> bool:
    """Return whether the element being opened matches `path` relative to the container."""
    container, *ancestors = stack[-len(path) :]
    tags = [element[0] for element in ancestors] + [tag]
    return tags == path and _get_attribute(container[1], "id") == container_id


def _get_attribute(attributes: str, target_name: str) -> str | None:
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        if name.lower() == target_name:
            return _CLOSED_ENTITY.sub(
                lambda entity: unescape(entity[0]), "".join(value_groups)
            )
    return None
