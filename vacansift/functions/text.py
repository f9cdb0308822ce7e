"""Whitespace normalization, boilerplate removal, tokenization and character n-grams."""

# Whitespace is Unicode White_Space plus U+001C to U+001F: the 29 characters matched by `str.isspace`.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]+"
_WHITESPACE_LITERAL = (
    "'" + "".join(f"\\u{ord(character):04x}" for character in _WHITESPACE) + "'"
)


def strip(text: str) -> str:
    """Remove leading and trailing whitespace."""
    return f"btrim({text}, {_WHITESPACE_LITERAL})"


def collapse_whitespace(text: str) -> str:
    """Strip the text and replace each inner run of whitespace with a single space."""
    return f"trim(regexp_replace({text}, r'{_WHITESPACE_PATTERN}', ' '))"


def fold(text: str) -> str:
    """Normalize text for grouping and comparison by collapsing whitespace and lowercasing."""
    return f"lower({collapse_whitespace(text)})"


def is_empty(text: str) -> str:
    """Check whether the text is null or empty."""
    return f"(coalesce({text}, '') = '')"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only whitespace."""
    return is_empty(strip(text))


def clean_title(title: str, phrase: str) -> str:
    """Run one cleaning pass: collapse whitespace, remove every occurrence of the literal `phrase`, and trim.

    This is not idempotent: a removal can leave a double space or create a new occurrence of the phrase.
    """
    return f"trim(replace({collapse_whitespace(title)}, {phrase}, ''))"


def tokenize_words(text: str) -> str:
    """Split the text into lowercase tokens of letters and decimal digits, preserving order."""
    return rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{Nd}}]+', 0)"


def trigrams(text: str) -> str:
    """Return the distinct character trigrams (three consecutive code points)."""
    return f"array_distinct(regexp_extract_all({text}, '(?s)(?=(...)).', 1))"


def padded_trigrams(text: str) -> str:
    """Return trigrams of the space-padded text, so that the first and last characters are not underweighted."""
    return trigrams(f"concat(' ', {text}, ' ')")


def jaccard(left: str, right: str) -> str:
    """Compute the Jaccard similarity (intersection over union) of two arrays, or null if both are empty."""
    return f"try_divide(array_size(array_intersect({left}, {right})), array_size(array_union({left}, {right})))"
