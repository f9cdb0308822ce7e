"""Mine recurring message templates from crawler logs, without a predefined list.

Values with a recognisable format are masked first. The masked lines are then generalised: when a
shared prefix is followed by many different tokens, the remainder is replaced with a wildcard.
The threshold uses relative frequencies rather than counts, so it works for logs of any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacansift.functions.text import collapse_whitespace
from vacansift.operators.joins import lookup_join
from vacansift.operators.prefixes import code_points, elements, prefix_hash
from vacansift.operators.relational import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
)
from vacansift.sources.scratch import materialize, materialize_as_parquet

# (regex, placeholder) pairs, applied in order. The first matches the value of a quoted key.
_MASK_RULES = (
    (r'(?<=[\x27"]: )(?:\x27(?:[^\x27\\]|\\.?)*+\x27?|"(?:[^"\\]|\\.?)*+"?)', "<text>"),
    (r'\b[A-Za-z][A-Za-z0-9+.-]{0,15}://[^\s\x27"]*+', "<url>"),
    (r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)*+", "<email>"),
    (r"(?<![\w.-])[\w-]++(?:\.[\w-]++){2,}+", "<host>"),
    (r"\b0x\p{XDigit}*+|\b(?=\p{XDigit}*\d)\p{XDigit}{8,}+\b", "<hex>"),
    (r"\d++(?:[.,:-]\d++)*+", "<number>"),
)
_GROUP_COLUMNS = ("logger", "level", "part")
_AGGREGATIONS = {
    "lines": "sum(lines)",
    "first_seen": "min(first_seen)",
    "last_seen": "max(last_seen)",
    "example": "min_by(example, struct(-lines, example))",
}


def _mask_variables(line_expr: str) -> str:
    for pattern, placeholder in _MASK_RULES:
        line_expr = f"regexp_replace({line_expr}, r'{pattern}', '{placeholder}')"
    return line_expr


def _aggregate_masked_lines(records: DataFrame) -> DataFrame:
    """Split messages into lines, mask their variables and aggregate by masked line."""
    lines = records.selectExpr(
        "*", r"posexplode(split(message, '\n')) AS (position, line)"
    )
    masked = with_columns_no_pushdown(
        lines,
        part="IF(position = 0, 'first', 'continuation')",
        shape=_mask_variables(collapse_whitespace("line")),
    )
    return aggregate(
        masked.filter("shape != ''"),
        [*_GROUP_COLUMNS, "shape"],
        lines="count(*)",
        first_seen="min(logged_at)",
        last_seen="max(logged_at)",
        example="min(line)",
    )


def _generalize_patterns(patterns: DataFrame, max_perplexity: float) -> DataFrame:
    """Replace each pattern's suffix with a wildcard once next-token perplexity exceeds `max_perplexity`."""
    group_columns_sql = ", ".join(_GROUP_COLUMNS)
    patterns = with_columns(
        patterns,
        shape_id=f"xxhash64({group_columns_sql}, shape)",
        origin=f"xxhash64({group_columns_sql})",
    )
    tokens = elements(
        patterns, "shape_id", "split(shape, ' ')", keep=["origin", "lines"]
    )
    transitions = with_columns(
        tokens, opening=f"origin ^ {prefix_hash('shape_id')}", word="element"
    )
    transitions = transitions.filter("position > 0 AND word IS NOT NULL")
    perplexity_expr = "sum(lines) / exp(sum(lines * ln(lines)) / sum(lines))"
    perplexities = aggregate(
        aggregate(transitions, ["opening", "word"], lines="sum(lines)"),
        ["opening"],
        choices=perplexity_expr,
    )
    wildcard_prefixes = materialize_as_parquet(
        perplexities.filter(f"choices > {max_perplexity}D").select("opening")
    )
    wildcard_positions = aggregate(
        lookup_join(transitions, wildcard_prefixes, ["opening"]),
        ["shape_id"],
        cut="min(position)",
    )
    joined = patterns.join(wildcard_positions, "shape_id", "left")
    templated = with_columns(
        joined, template="coalesce(substring_index(shape, ' ', cut) || ' <*>', shape)"
    )
    return aggregate(templated, [*_GROUP_COLUMNS, "template"], **_AGGREGATIONS)


def _merge_truncated_templates(templates: DataFrame, min_ratio: int) -> DataFrame:
    """Merge a template into a longer one that starts with it and is at least `min_ratio` times as frequent."""
    group_columns_sql = ", ".join(_GROUP_COLUMNS)
    keyed = with_columns(
        templates,
        template_id=f"xxhash64({group_columns_sql}, template)",
        origin=f"xxhash64({group_columns_sql})",
    )
    characters = elements(
        keyed, "template_id", code_points("template"), keep=["origin", "lines"]
    )
    prefixes = with_columns(characters, key=f"origin ^ {prefix_hash('template_id')}")
    template_struct = "struct(lines, template_id)"
    prefix_matches = aggregate(
        prefixes,
        ["key"],
        part=f"max(IF(remaining = 0, {template_struct}, NULL))",
        whole=f"max({template_struct})",
    )
    truncated = prefix_matches.filter(f"whole.lines >= {min_ratio:d} * part.lines")
    truncated = materialize_as_parquet(
        truncated.selectExpr("part.template_id", "whole.template_id AS whole_id")
    )
    merge_targets = lookup_join(
        truncated,
        keyed.selectExpr("template_id AS whole_id", "template AS whole"),
        ["whole_id"],
    )
    matched = keyed.join(merge_targets, "template_id", "left")
    remapped = with_columns(
        matched,
        template="coalesce(whole, template)",
        cut_off="IF(whole IS NULL, 0, lines)",
    )
    return aggregate(
        remapped, [*_GROUP_COLUMNS, "template"], cut_off="sum(cut_off)", **_AGGREGATIONS
    )


def mine_templates(
    records: DataFrame, max_perplexity: float = 4.5, min_merge_ratio: int = 10
) -> DataFrame:
    """Return one row per line template found in the records from `parse_log`.

    `part` distinguishes a message's first line from its continuation lines. Every non-blank line maps
    to exactly one template: `share` is the template's fraction of all `lines`, and `cut_off` is its
    number of truncated lines. A new kind of failure appears as a template with a recent `first_seen`.
    """
    patterns = materialize(_aggregate_masked_lines(records))
    templates = _merge_truncated_templates(
        materialize(_generalize_patterns(patterns, max_perplexity)), min_merge_ratio
    )
    share = (F.col("lines") / patterns.selectExpr("sum(lines)").scalar()).alias("share")
    return templates.select(
        *_GROUP_COLUMNS,
        "template",
        "lines",
        share,
        "cut_off",
        "first_seen",
        "last_seen",
        "example",
    )
