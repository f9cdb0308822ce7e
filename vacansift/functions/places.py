"""Build locations from their text parts, and split them into town and region."""

from vacansift.functions.text import strip

UNSPECIFIED_LOCATION = "Not specified"


def has_no_parts(parts: str) -> str:
    """Check whether the array of parts is null or has no non-null elements."""
    return f"(array_max({parts}) IS NULL)"


def join_location(parts: str) -> str:
    """Join the parts with spaces and strip the result, or return `UNSPECIFIED_LOCATION` if there are none.

    Blank parts produce an empty string rather than the default, and inner whitespace is preserved.
    """
    joined = strip(f"array_join({parts}, ' ')")
    return f"IF({has_no_parts(parts)}, '{UNSPECIFIED_LOCATION}', {joined})"


def extract_region(collapsed: str) -> str:
    """Extract the two-letter region code from a location like 'Town (XY)', or null if there is none."""
    return (
        rf"nullif(regexp_extract(right({collapsed}, 5), r'^.\(([A-Z][A-Z])\)', 1), '')"
    )


def classify_location(collapsed: str) -> str:
    """Classify a location as 'unspecified', 'town_region' or 'other'."""
    return f"""CASE
        WHEN coalesce({collapsed}, '') IN ('', '{UNSPECIFIED_LOCATION}') THEN 'unspecified'
        WHEN {extract_region(collapsed)} IS NOT NULL THEN 'town_region'
        ELSE 'other' END"""


def extract_town(collapsed: str) -> str:
    """Return the location without its region code, or null if the location is unspecified."""
    return f"""CASE {classify_location(collapsed)}
        WHEN 'town_region' THEN rtrim(left({collapsed}, length({collapsed}) - 4))
        WHEN 'other' THEN {collapsed} END"""
