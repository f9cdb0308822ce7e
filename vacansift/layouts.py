"""Layouts that define the selectors for extracting records and fields from a site's pages.

A selector is a CSS path of descendant steps, each a tag name, classes, or both, such as
'ul.list-unstyled li.date'. Class names must match exactly, including case.
"""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

_NAME_PATTERN = re.compile(r"[\w-]+")
_STEP_PATTERN = re.compile(
    rf"({_NAME_PATTERN.pattern})?((?:\.{_NAME_PATTERN.pattern})*)"
)

SelectorStep = tuple[str, frozenset[str]]


def is_selector_name(name: str) -> bool:
    """Return whether a tag or class name is valid in a selector."""
    return _NAME_PATTERN.fullmatch(name) is not None


def parse_selector(selector: str | None) -> list[SelectorStep]:
    """Parse a selector into (tag, classes) steps. An empty tag matches any tag; a None selector matches nothing."""
    if selector is None:
        return [("/", frozenset())]
    step_matches = [_STEP_PATTERN.fullmatch(step) for step in selector.split()]
    if not step_matches or not all(step_matches):
        raise ValueError(
            f"unsupported selector {selector!r}: use tag names, classes and descendant steps"
        )
    return [
        ((step[1] or "").lower(), frozenset(step[2].split(".")[1:]))
        for step in step_matches
    ]


@dataclass(frozen=True)
class Field:
    """An extraction rule for the elements that match a selector. Create one with the factory functions below."""

    selector: str | None
    attribute: str | None = None
    nested: bool = False
    many: bool = False
    joined: bool = False

    def pick(self, values: list[str]) -> str | list[str] | None:
        """Return the field's value, given all values that its selector matched in a record."""
        if self.many:
            return values
        if not values:
            return None
        return " ".join(values) if self.joined else values[0]


def first_text(selector: str) -> Field:
    """Select the first direct text node of the matching elements, even if blank, or null if there is none."""
    return Field(selector)


def all_text(selector: str) -> Field:
    """Select all direct text nodes of the matching elements, in order."""
    return Field(selector, many=True)


def joined_text(selector: str) -> Field:
    """Select all direct text nodes joined by spaces, or null if there are none. Includes text after a leading label."""
    return Field(selector, joined=True)


def nested_text(selector: str) -> Field:
    """Select all descendant text nodes of the matching elements, each once and in order."""
    return Field(selector, nested=True, many=True)


def attribute(selector: str, name: str) -> Field:
    """Select the first value of an attribute among the matching elements, or null if there is none."""
    return Field(selector, attribute=name.lower())


@dataclass(frozen=True)
class Layout:
    """A container selector that matches one element per record, and the fields to extract from each.

    The first step of a field's selector may also match the container itself, unless `inside_only` is set.
    """

    container: str
    fields: Mapping[str, Field]
    inside_only: bool = False

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse a layout from JSON such as `{"container": "div.job", "fields": {"href": ["attribute", "a", "href"]}}`.

        Each field lists the name of one of the factory functions above, followed by its arguments.
        """
        factories = {
            factory.__name__: factory
            for factory in (first_text, all_text, joined_text, nested_text, attribute)
        }
        spec = json.loads(text)
        fields = {
            name: factories[factory_name](*args)
            for name, (factory_name, *args) in spec["fields"].items()
        }
        return cls(spec["container"], fields)


# Default layout of a job card on a result page.
JOB_CARD = Layout(
    container="article.action-buttons",
    fields={
        "title": first_text("h3.title span.noctitle"),
        "date": first_text("ul.list-unstyled li.date"),
        "business": first_text("ul.list-unstyled li.business"),
        "location_parts": all_text("ul.list-unstyled li.location"),
        "salary": first_text("ul.list-unstyled li.salary"),
        "href": attribute("a.resultJobItem", "href"),
    },
)
