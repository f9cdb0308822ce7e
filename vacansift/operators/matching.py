"""Match a layout's selectors against one page, in a single pass. A per-page helper of `extraction`."""

import re

from vacansift.layouts import Layout, parse_selector
from vacansift.operators.markup import (
    CLOSE,
    OPEN,
    class_tokens,
    decode_text,
    parse_attributes,
    parse_tag,
    tokens,
)

_MAX_CACHED_CHARS = 4 << 20

# One record's matching state at a given nesting depth: the (field bits, value) pairs captured so
# far, a bitmask of the selector steps that may match next, and a bitmask of the fields that capture
# text at this depth. The search for containers is also a scope, with None instead of a capture list.
Scope = tuple[list | None, int, int]
# The names of the open elements, outermost first, and the scopes inside each.
OpenElements = tuple[tuple[str, ...], tuple[tuple[Scope, ...], ...]]


class _CompiledSelectors:
    """A layout's selectors, compiled to one bit per step. Matching a step activates the next one for descendants."""

    def __init__(self, layout: Layout):
        self._steps, first_bits, last_bits = [], [], []
        for selector in (
            layout.container,
            *(field.selector for field in layout.fields.values()),
        ):
            first_bits.append(1 << len(self._steps))
            self._steps += parse_selector(selector)
            last_bits.append(1 << (len(self._steps) - 1))
        self._step_names = {name for name, _ in self._steps}
        self._not_last = ~sum(last_bits)

        self.page_scope: Scope = (None, first_bits[0], 0)
        self._container = last_bits[0]
        self._inside_only = layout.inside_only

        self._field_starts = sum(first_bits[1:])
        self._fields = dict(zip(last_bits[1:], layout.fields.values(), strict=True))
        self._attributes = {
            bit: field.attribute
            for bit, field in self._fields.items()
            if field.attribute
        }
        self._texts = sum(self._fields) - sum(self._attributes)
        self._nested_texts = sum(
            bit for bit, field in self._fields.items() if field.nested
        )

    def describe(self, markup: str) -> tuple[int, str, int, tuple]:
        """Return a token's kind, tag name, bitmask of matched steps, and the attribute values that fields extract."""
        kind, name, attr_text = parse_tag(markup)
        matched, values = 0, ()
        if kind != CLOSE and (name in self._step_names or "" in self._step_names):
            attributes = parse_attributes(attr_text)
            classes = class_tokens(attributes)
            for position, (step_name, step_classes) in enumerate(self._steps):
                if step_name in (name, "") and step_classes.issubset(classes):
                    matched |= 1 << position
            values = tuple(
                [
                    (bit, attributes[key])
                    for bit, key in self._attributes.items()
                    if key in attributes
                ]
            )
        return kind, name, matched, values

    def enter(
        self, scopes: tuple[Scope, ...], matched: int, values: tuple, records: list
    ) -> tuple[Scope, ...]:
        """Return the scopes inside an element. A container opens a new scope and adds its capture list to `records`."""
        inner_scopes = ()
        for captures, active_steps, text_mask in scopes:
            hits = active_steps & matched
            for bit, value in values:
                if hits & bit:
                    captures.append((bit, value))
            next_steps = (hits & self._not_last) << 1
            inner_scopes += (
                (
                    captures,
                    active_steps | next_steps,
                    (text_mask & self._nested_texts) | (hits & self._texts),
                ),
            )
            if hits & self._container:
                records.append([])
                record_scope = (records[-1], self._field_starts, 0)
                inner_scopes += self.enter(
                    (record_scope,),
                    0 if self._inside_only else matched,
                    values,
                    records,
                )
        return inner_scopes

    def row(self, captures: list) -> list:
        """Return the value of each field of a completed record."""
        return [
            field.pick([value for bits, value in captures if bits & bit])
            for bit, field in self._fields.items()
        ]


class RecordReader:
    """Callable that parses a page and returns the field values of each record, in document order.

    Each 'show more' snapshot repeats the cards of earlier ones. A page is therefore split into chunks
    before anything that looks like a container, and recent chunks are cached to avoid parsing them again.
    """

    def __init__(self, layout: Layout):
        self._selectors = _CompiledSelectors(layout)
        name, classes = parse_selector(layout.container)[-1]
        self._container_like = re.compile(f"<{name}[^<>]*{min(classes, default='')}")
        self._forget()

    def _forget(self) -> None:
        self._tags, self._pieces, self._remembered = {}, {}, 0

    def __call__(self, html: str) -> list[list]:
        if self._remembered > _MAX_CACHED_CHARS:
            self._forget()
        offsets = [
            0,
            *(match.start() for match in self._container_like.finditer(html)),
            len(html),
        ]
        state: OpenElements = ("",), ((self._selectors.page_scope,),)
        rows = []
        start = 0
        end = 1
        last = len(offsets) - 1
        while start < last:
            cache_key = html[offsets[start] : offsets[end]], state
            chunk_rows, next_state = self._pieces.get(
                cache_key
            ) or self._pieces.setdefault(cache_key, self._read_piece(*cache_key))
            if next_state or end == last:
                rows += chunk_rows
                state, start, end = next_state, end, end + 1
            else:
                # The chunk ends inside a comment, script or record. Doubling it keeps the total retry cost linear.
                end = min(start + 2 * (end - start), last)
        return rows

    def _read_piece(
        self, chunk: str, state: OpenElements
    ) -> tuple[list[list], OpenElements | None]:
        """Return a chunk's rows and the elements left open. The latter is None if it ends inside a token or record."""
        self._remembered += len(chunk)
        selectors = self._selectors
        tag_cache = self._tags
        records = []
        open_tags, scopes = map(list, state)
        # The appended sentinel becomes a separate token only if the chunk ends in plain text.
        for markup, text in tokens(chunk + "<!"):
            kind, name, matched, values = tag_cache.get(markup) or tag_cache.setdefault(
                markup, selectors.describe(markup)
            )
            if kind == OPEN:
                open_tags.append(name)
                scopes.append(selectors.enter(scopes[-1], matched, values, records))
            elif kind == CLOSE and (open_tags[-1] == name or name in open_tags):
                while open_tags.pop() != name:
                    pass
                del scopes[len(open_tags) :]
            elif matched:
                selectors.enter(scopes[-1], matched, values, records)
            if text:
                for captures, _, text_mask in scopes[-1]:
                    if text_mask:
                        captures.append((text_mask, decode_text(text)))
        ends_cleanly = markup == "!" and len(scopes[-1]) == 1
        return list(map(selectors.row, records)), (
            (tuple(open_tags), tuple(scopes)) if ends_cleanly else None
        )
