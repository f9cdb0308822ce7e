"""Brute-force reference implementations of the corpus operators in pure Python."""

import re
from collections import defaultdict
from hashlib import sha256
from itertools import combinations, groupby
from math import inf


def sha256_hex(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def positions_to_spans(positions: set[int]) -> list[dict]:
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [{"start": run[0][1], "stop": run[-1][1] + 1} for run in runs]


def _find_duplicate_positions(
    rows: list[dict], sequences: list, window_size: int
) -> list[set[int]]:
    doc_ids = [inf if row["doc_id"] is None else row["doc_id"] for row in rows]
    min_id_by_window = {}
    for doc_id, sequence in zip(doc_ids, sequences, strict=True):
        for start in range(len(sequence) - window_size + 1):
            window = sequence[start : start + window_size]
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, inf))
    return [
        {
            position
            for start in range(len(sequence) - window_size + 1)
            if min_id_by_window[sequence[start : start + window_size]] < doc_id
            for position in range(start, start + window_size)
        }
        for doc_id, sequence in zip(doc_ids, sequences, strict=True)
    ]


def expected_byte_dedup(rows: list[dict], window_size: int) -> list[dict]:
    texts = [(row["text"] or "").encode() for row in rows]
    return [
        row
        | {
            "n_bytes": len(text),
            "n_removed": len(removed),
            "removed_spans": positions_to_spans(removed),
        }
        | {
            "kept_bytes": bytes(
                byte for position, byte in enumerate(text) if position not in removed
            )
        }
        for row, text, removed in zip(
            rows,
            texts,
            _find_duplicate_positions(rows, texts, window_size),
            strict=True,
        )
    ]


def expected_window_dedup(rows: list[dict], window_size: int) -> list[dict]:
    texts = [tuple(split_words(row["text"])) for row in rows]
    return [
        row
        | {
            "n_words": len(text),
            "n_removed": len(removed),
            "removed_spans": positions_to_spans(removed),
        }
        | {
            "kept_text": " ".join(
                word for position, word in enumerate(text) if position not in removed
            )
        }
        for row, text, removed in zip(
            rows,
            texts,
            _find_duplicate_positions(rows, texts, window_size),
            strict=True,
        )
    ]


def expected_line_dedup(rows: list[dict], min_documents: int) -> list[dict]:
    def normalize_line(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    docs_by_line = defaultdict(set)
    for row in rows:
        for line in filter(normalize_line, (row["text"] or "").split("\n")):
            docs_by_line[normalize_line(line)].add((row["doc_id"], row["text"]))
    results = []
    for row in rows:
        lines = (row["text"] or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(docs_by_line[normalize_line(line)]) < min_documents
        ]
        results.append(
            row
            | {
                "n_lines": len(lines),
                "n_dropped": len(lines) - len(kept_lines),
                "kept_text": "\n".join(kept_lines),
            }
        )
    return results


def expected_near_duplicate_groups(
    rows: list[dict], shingle_size: int, threshold_percent: int = 80
) -> list[dict]:
    def build_shingles(text):
        words = split_words(lower_ascii(text))
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size, 0) + 1)
        } - {()}

    doc_shingles = [(row["doc_id"], build_shingles(row["text"])) for row in rows]
    component_ids = {doc_id: doc_id for doc_id, _ in doc_shingles}
    for (a, set_a), (b, set_b) in combinations(
        [pair for pair in doc_shingles if pair[0] is not None and pair[1]], 2
    ):
        passes_size_filter = 100 * min(
            len(set_a), len(set_b)
        ) >= threshold_percent * max(len(set_a), len(set_b))
        if (
            passes_size_filter
            and component_ids[a] != component_ids[b]
            and 100 * len(set_a & set_b) >= threshold_percent * len(set_a | set_b)
        ):
            merged = component_ids[a], component_ids[b]
            component_ids = {
                doc_id: min(merged) if label in merged else label
                for doc_id, label in component_ids.items()
            }
    return [
        row
        | {
            "n_shingles": len(shingles),
            "component_id": component_ids[doc_id],
            "kept": doc_id == component_ids[doc_id],
        }
        for row, (doc_id, shingles) in zip(rows, doc_shingles, strict=True)
    ]


def expected_contamination(
    rows: list[dict], benchmark_items: list[dict], window_size: int
) -> list[dict]:
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram = defaultdict(set)
    for item in benchmark_items:
        if tokens := tokenize(item["text"]):
            for start in range(max(len(tokens) - window_size, 0) + 1):
                item_ids_by_ngram[tokens[start : start + window_size]].add(
                    item["item_id"]
                )
    results = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for row in rows:
        tokens = tokenize(row["text"])
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[tokens[start : start + size]] - {None}
        counts = {
            "n_words": len(tokens),
            "n_hit": len(hit_positions),
            "contaminated": bool(hit_positions),
        }
        results.append(
            row
            | counts
            | {
                "hit_spans": positions_to_spans(hit_positions),
                "item_ids": sorted(item_ids),
            }
        )
    return results
