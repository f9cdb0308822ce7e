"""Generic Spark SQL helpers used to compose other expressions."""

from collections.abc import Iterable, Mapping


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct from the columns. Structs are compared field by field."""
    return f"struct({', '.join(columns)})"


def join_matching_codes(conditions: Mapping[str, str]) -> str:
    """Return the codes whose conditions are true, comma-separated and in order, or null if none match."""
    codes = ", ".join(
        f"IF({condition}, '{code}', NULL)" for code, condition in conditions.items()
    )
    return f"nullif(concat_ws(',', {codes}), '')"


def changed_fields(old: str, new: str, fields: Iterable[str]) -> str:
    """List the fields that differ between two structs, in `join_matching_codes` format. Comparison is null-safe."""
    return join_matching_codes(
        {field: f"{old}.{field} IS DISTINCT FROM {new}.{field}" for field in fields}
    )


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`. The value is evaluated once, and only if this branch is reached."""
    return f"transform(array({value}), {name} -> {body})[0]"
