"""Tokenize one HTML page into tags and text. This is the per-page helper behind the extraction jobs.

Snapshots come from a browser, which has already repaired them, so no tags are implied: an unclosed
element ends with its parent or with the page. The tokenizer is a single regular expression,
because parsing pages is the largest cost of ingestion.
"""

import re
from collections.abc import Iterator
from html import unescape
from html.entities import html5

OPEN, CLOSE, EMPTY, OTHER = range(4)

# The HTML elements that never have content or an end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Matches up to a tag's closing bracket, ignoring brackets inside quoted values.
_REST_OF_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
# Matches a whole script or style element, a tag, a comment or a declaration. Any of them may be truncated.
_MARKUP = re.compile(
    rf"""<(
        (?i:script)(?=[\s/>]){_REST_OF_TAG}>.*?(?:</(?i:script)(?=[\s/>])[^>]*+>|\Z)
      | (?i:style)(?=[\s/>]){_REST_OF_TAG}>.*?(?:</(?i:style)(?=[\s/>])[^>]*+>|\Z)
      | /?[A-Za-z]{_REST_OF_TAG}>?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_TAG = re.compile(rf"(/?)([A-Za-z][^\s/>]*+)({_REST_OF_TAG})>", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""", re.ASCII)
_CLASS_TOKEN = re.compile(r"[^ \t\n\f\r]+")
_ENTITY = re.compile(r"&(#\w+;?|\w++;|\w++(?!=))", re.ASCII)
# Eight significant digits already exceed the Unicode range, so any further digits can be dropped.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def decode_text(text: str) -> str:
    """Decode character references. Those outside the Unicode range become U+FFFD, regardless of length."""
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def tokens(html: str) -> Iterator[tuple[str, str]]:
    """Iterate over each tag, comment or whole script of a page, paired with the undecoded text that follows it."""
    parts = _MARKUP.split(html)
    return zip(parts[1::2], parts[2::2], strict=True)


def parse_tag(markup: str) -> tuple[int, str, str]:
    """Return a token's kind, lower-case tag name and raw attribute text."""
    tag = _TAG.match(markup)
    if tag is None:
        return OTHER, "", ""
    slash, name, attr_text = tag.groups()
    name = name.lower()
    if slash:
        return CLOSE, name, ""
    if (
        name in _VOID_ELEMENTS
        or name in ("script", "style")
        or (attr_text[-1:] == "/" and _SELF_CLOSING.search(attr_text))
    ):
        return EMPTY, name, attr_text
    return OPEN, name, attr_text


def _decode_entity(entity: re.Match) -> str:
    # In a URL, '&copy=1' and '&region' are query parameters, not the entities '&copy' and '&reg'.
    return (
        decode_text(entity[0])
        if entity[1] in html5 or entity[1][0] == "#"
        else entity[0]
    )


def parse_attributes(text: str) -> dict[str, str]:
    """Return decoded attribute values keyed by lower-case name. For duplicate names, the first value is kept."""
    attributes = {}
    for name, double_quoted, single_quoted, unquoted in reversed(
        _ATTRIBUTE.findall(text)
    ):
        value = double_quoted or single_quoted or unquoted
        attributes[name.lower()] = (
            _ENTITY.sub(_decode_entity, value) if "&" in value else value
        )
    return attributes


def class_tokens(attributes: dict[str, str]) -> list[str]:
    """Return the names in an element's class attribute."""
    return _CLASS_TOKEN.findall(attributes.get("class", ""))
