"""Detect licences by looking up digests of canonical text, following the SPDX matching guidelines.

The canonical form ignores case, punctuation, whitespace, list numbers and copyright lines, and
normalises spelling variants. Only a complete segment can match: a whole document, a paragraph, a
line, or a range of lines that forms a full licence text, such as the header of a source file.
Prose that only mentions or disclaims a licence therefore does not match.
"""

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from vacansift.llm.license_digests import LONG_LICENSE_DIGESTS
from vacansift.llm.license_texts import EQUIVALENT_SPELLINGS, iter_license_texts
from vacansift.llm.support.arrays import decode_texts
from vacansift.llm.support.rows import (
    ROW_KEY,
    AliasedFrame,
    join_on_row_key,
    with_row_key,
)
from vacansift.operators.joins import lookup_join
from vacansift.operators.relational import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
)
from vacansift.sources.scratch import materialize_as_parquet

# Matches a copyright line with a year or holder, but not a wrapped sentence that continues with "copyright notice".
_COPYRIGHT_LINE_PATTERN = re.compile(
    r"\W*?(?:copyright\s*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\s*\d{4})"
)
_LIST_NUMBER_PATTERN = re.compile(r"\W*(?:\d{1,2}|[a-z]|[ivx]{1,4})[.)]\s+(?=\S)")
_NON_ALPHANUMERIC_PATTERN = re.compile(r"[\W_]+")
_ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_ALL_RIGHTS_RESERVED = "allrightsreserved"
# Minimum canonical length of a full licence text (as opposed to a notice), and the prefix length used to index it.
_WORDING_LETTERS, _OPENING_LETTERS = 100, 20
_MAX_LICENSE_TEXTS = 1_000_000
_DIGEST_SCHEMA = "license string, length int, opening string, digest binary"
_SEGMENT_SCHEMA = "_id bigint, _variant bigint, first_line int, last_line int, whole boolean, digest binary"


def canonicalize_text(text: str) -> str:
    """Normalise a text to its canonical form, which contains only letters and digits."""
    return _join_lines(
        [_canonicalize_line(line) for line in _split_normalized_lines(text)]
    )


def describe(text: str) -> tuple[int, str, str]:
    """Return the length, prefix and hex digest of a licence text's canonical form, for use in lookups."""
    canonical = canonicalize_text(text)
    return (
        len(canonical),
        canonical[:_OPENING_LETTERS],
        xxhash.xxh3_128_hexdigest(canonical.encode()),
    )


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder of text files named after their licences, such as `MIT` or `Apache-2.0.txt`."""
    files_df = spark.read.text(folder, wholetext=True)
    return files_df.selectExpr(
        "regexp_replace(_metadata.file_name, '[.]txt$', '') AS license", "value AS text"
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each text's segments against a `catalogue` of `license` and `text`, by default the built-in one.

    Adds `licenses` (sorted and distinct), `license_matches` (zero-based `first_line` and `last_line`, and
    `license`) and `is_license_text` (the whole text matches). Matches nested in a longer match are dropped, and
    a text listed under several licences matches all of them. Null or empty texts never match, nor do catalogue
    entries with a null field or no words. Each row is matched on its own text, regardless of its id.
    """
    digests_df = materialize_as_parquet(
        (
            _load_builtin_digests(docs.sparkSession)
            if catalogue is None
            else _compute_digests(catalogue)
        ).distinct()
    )
    # Only segments of these lengths can match. The size of the collected set is bounded by the longest entry's length.
    lengths = frozenset(digests_df.selectExpr("collect_set(length)").first()[0]) - {0}

    aliased = AliasedFrame(docs)
    keyed_df = with_row_key(aliased.frame)
    texts_df = keyed_df.selectExpr(*ROW_KEY, "binary(text) AS text")
    segments_df = texts_df.mapInArrow(
        partial(_hash_segments, lengths, _index_lengths_by_prefix(digests_df)),
        _SEGMENT_SCHEMA,
    )
    hits_df = lookup_join(
        materialize_as_parquet(segments_df),
        digests_df.select("digest", "license"),
        ["digest"],
    )
    matches_expr = "sort_array(collect_set(struct(first_line, last_line, license)))"
    matches_df = aggregate(
        hits_df, ROW_KEY, _all=matches_expr, is_license_text="bool_or(whole)"
    )
    matches_df = with_columns_no_pushdown(
        matches_df, _long="filter(_all, hit -> hit.first_line < hit.last_line)"
    )
    encloses = "other.first_line <= hit.first_line AND hit.last_line <= other.last_line"
    is_longer = "other.last_line - other.first_line > hit.last_line - hit.first_line"
    matches_df = with_columns(
        matches_df,
        _matches=f"filter(_all, hit -> NOT exists(_long, other -> {encloses} AND {is_longer}))",
    )

    joined_df = join_on_row_key(
        keyed_df, materialize_as_parquet(matches_df.drop("_all", "_long"))
    )
    joined_df = with_columns(
        joined_df,
        license_matches="coalesce(_matches, array())",
        is_license_text="is_license_text <=> true",
    )
    result_df = with_columns(
        joined_df, licenses="sort_array(array_distinct(license_matches.license))"
    )
    return aliased.restore(result_df, "licenses", "license_matches", "is_license_text")


def _compute_digests(catalogue: DataFrame) -> DataFrame:
    entries_df = catalogue.filter("license IS NOT NULL").selectExpr(
        "license", "binary(text) AS text"
    )
    return entries_df.mapInArrow(_hash_catalogue_entries, _DIGEST_SCHEMA)


def _load_builtin_digests(spark: SparkSession) -> DataFrame:
    """Return digests of the short licences and common notices, plus the precomputed digests of the long licences."""
    digest_rows = [(name, *describe(text)) for name, text in iter_license_texts()]
    return spark.createDataFrame(
        pa.table(_build_digest_batch([*digest_rows, *LONG_LICENSE_DIGESTS]))
    )


def _index_lengths_by_prefix(digests_df: DataFrame) -> dict[str, list[int]]:
    """Map each prefix to the lengths of the full licence texts that start with it."""
    prefix_lengths_df = (
        digests_df.filter(f"length >= {_WORDING_LETTERS}")
        .select("opening", "length")
        .distinct()
    )
    if (num_entries := prefix_lengths_df.count()) > _MAX_LICENSE_TEXTS:
        raise ValueError(
            f"{num_entries} different wordings are too many for a catalogue of licences"
        )
    return dict(
        aggregate(
            prefix_lengths_df, ["opening"], lengths="collect_list(length)"
        ).collect()
    )


def _split_normalized_lines(text: str) -> list[str]:
    return (
        unicodedata.normalize("NFKC", text).casefold().replace("&", "and").split("\n")
    )


def _canonicalize_line(line: str) -> str:
    list_marker = _LIST_NUMBER_PATTERN.match(line)
    canonical = (
        line[list_marker.end() if list_marker else 0 :]
        .encode()
        .translate(None, _ASCII_NON_ALPHANUMERIC)
        .decode()
    )
    if not canonical.isascii() and not canonical.isalnum():
        canonical = _NON_ALPHANUMERIC_PATTERN.sub("", canonical)
    if _COPYRIGHT_LINE_PATTERN.match(line):
        return _ALL_RIGHTS_RESERVED if canonical.endswith(_ALL_RIGHTS_RESERVED) else ""
    return canonical


def _join_lines(lines: list[str]) -> str:
    # When other text is present, drop "all rights reserved" lines as part of the copyright notice.
    joined = "".join(line for line in lines if line != _ALL_RIGHTS_RESERVED) or max(
        lines
    )
    for variant, spelling in EQUIVALENT_SPELLINGS.items():
        joined = joined.replace(variant, spelling)
    return joined


def _find_candidate_ranges(
    lines: list[str], wordings: Mapping[str, Sequence[int]]
) -> Iterator[tuple[int, int]]:
    """Yield the shortest (first, last) line ranges that start with a licence text's prefix and reach its length."""
    line_numbers = [
        i for i, line in enumerate(lines) if line and line != _ALL_RIGHTS_RESERVED
    ]
    joined = "".join(lines[i] for i in line_numbers)
    end_offsets = list(accumulate(len(lines[i]) for i in line_numbers))

    def canonical_length(start: int, end: int) -> int:
        return len(_join_lines([joined[start:end]]))

    for first, start in enumerate([0, *end_offsets][:-1]):
        # Spelling normalisation never halves a text's length, so scanning twice as many characters is enough.
        prefix = _join_lines([joined[start : start + 2 * _OPENING_LETTERS]])[
            :_OPENING_LETTERS
        ]
        for length in wordings.get(prefix, ()):
            upper_bound = bisect_left(end_offsets, start + 2 * length)
            last = bisect_left(
                end_offsets,
                length,
                first,
                upper_bound,
                key=partial(canonical_length, start),
            )
            if last < upper_bound:
                yield line_numbers[first], line_numbers[last]


def _iter_segments(
    text: str, wordings: Mapping[str, Sequence[int]]
) -> Iterator[tuple[int, int, bool, str]]:
    """Yield each segment's first and last line, whether it spans the whole text, and its canonical form."""
    raw_lines = _split_normalized_lines(text)
    lines = [_canonicalize_line(line) for line in raw_lines]
    non_empty_idx = [i for i, line in enumerate(lines) if line]
    spans = {(i, i) for i in non_empty_idx} | set(
        zip(non_empty_idx[:1], non_empty_idx[-1:], strict=True)
    )
    is_blank = [
        not (line or _COPYRIGHT_LINE_PATTERN.match(raw_line))
        for line, raw_line in zip(lines, raw_lines, strict=True)
    ]
    for _, paragraph in groupby(range(len(lines)), is_blank.__getitem__):
        if line_numbers := [i for i in paragraph if lines[i]]:
            spans.add((line_numbers[0], line_numbers[-1]))
    for first, last in spans.union(_find_candidate_ranges(lines, wordings)):
        yield first, last, (first, last) == (
            non_empty_idx[0],
            non_empty_idx[-1],
        ), _join_lines(lines[first : last + 1])


def _build_digest_batch(
    digest_rows: Sequence[tuple[str, int, str, str]],
) -> pa.RecordBatch:
    schema = {
        "license": "string",
        "length": "int32",
        "opening": "string",
        "digest": "binary",
    }
    rows = [(*fields, bytes.fromhex(digest)) for *fields, digest in digest_rows]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _hash_catalogue_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = zip(
            batch["license"].to_pylist(), decode_texts(batch["text"]), strict=True
        )
        yield _build_digest_batch([(name, *describe(text)) for name, text in entries])


def _hash_segments(
    lengths: frozenset[int],
    wordings: Mapping[str, Sequence[int]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = {
        "row": "int32",
        "first_line": "int32",
        "last_line": "int32",
        "whole": "bool",
        "digest": "binary",
    }
    for batch in batches:
        segments = [
            (
                row_index,
                first,
                last,
                is_whole_text,
                xxhash.xxh3_128_digest(canonical.encode()),
            )
            for row_index, text in enumerate(decode_texts(batch["text"]))
            for first, last, is_whole_text, canonical in _iter_segments(text, wordings)
            if len(canonical) in lengths
        ]
        row_indices, *columns = pa.array(segments, pa.struct(schema)).flatten()
        yield pa.record_batch(
            [*batch.select(ROW_KEY).take(row_indices).columns, *columns],
            [*ROW_KEY, *list(schema)[1:]],
        )
