"""Strict parsing of untyped JSON objects.

On its own, `from_json` parses the number 5 and the string "5" to the same text and ignores trailing
content after the first value. To detect both cases, every JSON string, including keys, gets a
one-letter prefix, and the payload is wrapped in an envelope that ends with an unprefixed sentinel key.
A payload cannot forge that key, so it is reached only after exactly one complete value.
"""

from collections.abc import Iterable

_STRING_PREFIX = "s"
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'unreadable')"
)


def parse_envelope(payload: str, keys: Iterable[str]) -> str:
    """Parse a payload's top-level `keys` for the functions below. Duplicate keys take their last value."""
    prefixed_payload = f"""regexp_replace({payload}, r'{_JSON_STRING_PATTERN}', '"{_STRING_PREFIX}$1')"""
    envelope = f"""concat('{{"parts":[', {prefixed_payload}, ',{{"closed":true}}]}}')"""
    fields = ", ".join(f"{_STRING_PREFIX}{key}: string" for key in keys)
    schema = f"parts array<struct<{fields}, closed: boolean>>, unreadable string"
    return f"from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})"


def is_single_json_object(envelope: str) -> str:
    """Check whether the payload was exactly one well-formed JSON object."""
    payload = f"get({envelope}.parts, 0)"
    sentinel = f"get({envelope}.parts, 1)"
    return f"({envelope}.unreadable IS NULL AND {payload} IS NOT NULL AND {sentinel}.closed IS NOT NULL)"


def _get_value(envelope: str, key: str) -> str:
    return f"get({envelope}.parts, 0).{_STRING_PREFIX}{key}"


def get_string_value(envelope: str, key: str) -> str:
    """Return the key's value if it is a JSON string, otherwise null."""
    value = _get_value(envelope, key)
    return f"IF(startswith({value}, '{_STRING_PREFIX}'), substr({value}, 2), NULL)"


def is_non_string_value(envelope: str, key: str) -> str:
    """Check whether the key's value is a number, boolean, array or object."""
    return f"coalesce(NOT startswith({_get_value(envelope, key)}, '{_STRING_PREFIX}'), false)"
