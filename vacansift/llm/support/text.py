"""Spark SQL expression builders for word counts and letter case. Only ASCII whitespace is recognized."""

from string import ascii_lowercase, ascii_uppercase

WHITESPACE = r"' \t\n\u000B\u000C\r'"
_WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"


def word_count(text: str) -> str:
    """Return a SQL expression that counts whitespace-separated words (0 for null)."""
    return f"bigint(coalesce(regexp_count({text}, {_WORD_PATTERN}), 0))"


def lower_ascii(text: str) -> str:
    """Return a SQL expression that lowercases A-Z and leaves all other characters unchanged."""
    translate_expr = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF(octet_length({text}) = length({text}), lower({text}), {translate_expr})"


def has_letter(text: str) -> str:
    """Return a SQL predicate for whether the text contains any Unicode letter (false for null)."""
    return rf"coalesce({text} RLIKE r'\p{{L}}', false)"
