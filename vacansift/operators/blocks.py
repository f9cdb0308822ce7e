"""Detect repeated blocks in pages with an unknown layout and generate candidate selectors for them.

A group is a minimal element containing a link and at least `_MIN_TEXTS` text nodes. A block is the largest
element containing exactly one group. On a results page, the blocks are the job cards and possibly a menu.
"""

from collections import defaultdict

from pyspark.sql import DataFrame

from vacansift.layouts import is_selector_name
from vacansift.operators.extraction import explode_pages
from vacansift.operators.markup import (
    CLOSE,
    OPEN,
    class_tokens,
    decode_text,
    parse_attributes,
    parse_tag,
    tokens,
)

_MIN_TEXTS = 3
_BLOCK_SCHEMA = (
    "position int, links array<struct<selector: string, href: string>>, "
    "readings array<struct<selector: string, take: string, text: string>>"
)


class _Element:
    """An HTML element with its selector `steps` and the counts of text nodes, links and groups in its subtree."""

    __slots__ = ("name", "steps", "href", "parent", "texts", "links", "groups", "block")

    def __init__(
        self, name: str, steps: list[str], href: str | None, parent: "_Element | None"
    ):
        self.name = name
        self.steps = steps
        self.href = href
        self.parent = parent
        self.texts = 0
        self.links = int(href is not None)
        self.groups = 0
        self.block = None

    def selectors(self) -> list[str]:
        """Return the element's selector steps, prefixed with its parent's unless the parent is the block or outside it."""
        if self.block in (self, self.parent):
            return self.steps
        return [
            f"{parent_step} {step}"
            for parent_step in self.parent.steps
            for step in self.steps
        ]


def _parse_tag(markup: str) -> tuple:
    kind, name, raw_attributes = parse_tag(markup)
    attributes = parse_attributes(raw_attributes)
    tag = name if is_selector_name(name) else ""
    steps = [
        f"{tag}.{class_name}"
        for class_name in dict.fromkeys(class_tokens(attributes))
        if is_selector_name(class_name)
    ]
    return kind, name, steps or tag.split(), attributes.get("href")


def _parse_page(html: str) -> tuple[list[_Element], list[tuple[_Element, str]]]:
    """Parse a page into its elements and text nodes, both in document order."""
    stack = [_Element("", [], None, None)]
    elements = []
    text_nodes = []
    tag_cache = {}
    for markup, text in tokens(html):
        kind, name, steps, href = tag_cache.get(markup) or tag_cache.setdefault(
            markup, _parse_tag(markup)
        )
        if kind == OPEN:
            stack.append(_Element(name, steps, href, stack[-1]))
            elements.append(stack[-1])
        elif kind == CLOSE and (
            stack[-1].name == name or any(ancestor.name == name for ancestor in stack)
        ):
            while stack.pop().name != name:
                pass
        if text:
            text_nodes.append((stack[-1], decode_text(text)))
            stack[-1].texts += not text.isspace()
    return elements, text_nodes


def _extract_candidates(
    block: _Element, texts_by_selector: dict[str, list[str]]
) -> list[tuple[str, str, str]]:
    candidates = [(step, "element", "") for step in block.steps]
    for selector, text_nodes in texts_by_selector.items():
        text_by_method = {
            "first_text": text_nodes[0],
            "joined_text": " ".join(text_nodes),
        }
        candidates += [
            (selector, method, text)
            for method, text in text_by_method.items()
            if not text.isspace()
        ]
    return candidates


def _read_blocks(html: str) -> list[tuple]:
    elements, text_nodes = _parse_page(html)
    # Accumulate counts bottom-up. A group is the smallest element with a link and enough text nodes.
    for element in reversed(elements):
        element.groups = element.groups or int(
            element.links > 0 and element.texts >= _MIN_TEXTS
        )
        element.parent.texts += element.texts
        element.parent.links += element.links
        element.parent.groups += element.groups

    links_by_block = defaultdict(dict)
    texts_by_block = defaultdict(lambda: defaultdict(list))
    for element in elements:
        element.block = (
            element
            if element.groups == 1 < element.parent.groups
            else element.parent.block
        )
        if element.block and element.href is not None:
            for selector in element.selectors():
                links_by_block[element.block].setdefault(selector, element.href)
    for element, text in text_nodes:
        if element.block:
            for selector in element.selectors():
                texts_by_block[element.block][selector].append(text)
    return [
        (list(hrefs.items()), _extract_candidates(block, texts_by_block[block]))
        for block, hrefs in links_by_block.items()
    ]


def extract_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per block, with its `links` and `readings`: the text for each selector and extraction method (`take`).

    An entry with `take` 'element' holds a selector for the block itself.
    """
    return explode_pages(pages, _read_blocks, _BLOCK_SCHEMA)
