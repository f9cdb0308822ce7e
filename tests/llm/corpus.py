"""Small test corpora. All text is synthetic."""

from collections import Counter
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.tables import collect_rows

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})
SYLLABLES = {
    "aa": ["th", "er", "on", "an", "ing", "wh", "ed", "ly"],
    "bb": ["sch", "ung", "ein", "ü", "keit", "pf", "ge", "ß"],
    "cc": ["eau", "é", "oi", "que", "ç", "ment", "aux", "è"],
    "dd": ["ция", "ов", "при", "ый", "сть", "же"],
}
BENCHMARK_QUESTION = (
    "Which of these twelve made up words will the careful reader find again"
)

# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMNS = [
    "_id",
    "_variant",
    "_bundle",
    "_slice",
    "_salt",
    "_carried_0",
    "_rows",
    "node",
    "size",
    "a.b",
    "it`s",
]


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.getrandbits(32):x}"
    return " ".join(words)


def make_documents(texts) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Build documents with exact and near duplicates, shared passages and lines, nulls and other edge cases."""
    rng = Random(7)
    languages = list(SYLLABLES) * 15
    texts = [
        "\n".join(generate_text(rng, rng.randint(3, 30), lang) for _ in range(4))
        for lang in languages
    ]
    shared_passage = generate_text(rng, 70)
    labelled = list(zip(texts, languages, strict=True))
    labelled += [(texts[0], "aa")] * 25 + [
        (apply_random_edits(rng, texts[4], i % 9), "aa") for i in range(30)
    ]
    labelled += [
        (f"{generate_text(rng, 2 + n)} {shared_passage}\n Subscribe NOW \t", "aa")
        for n in range(20)
    ]
    labelled += [
        (
            f"{texts[8]} {BENCHMARK_QUESTION.upper()}? {generate_text(rng, 9)}\nsubscribe now",
            "aa",
        )
    ]
    labelled += [
        (generate_text(rng, 30_000) + shared_passage, "aa"),
        ("ab " * 400, None),
        ("ab " * 90, None),
        ("z" * 300, None),
    ]
    labelled += [
        (text, None)
        for text in (
            None,
            None,
            "",
            " \t\r\n\x0b\x0c",
            "12 + 34",
            "one",
            "ONE",
            "z" * 50,
        )
    ]
    labelled += [
        (text, "bb")
        for text in (
            "É é\xa0b\x1fc\x85d",
            "\x00" * 70,
            "\x00" * 60 + "🍳" * 40,
            "🍳" * 30,
        )
    ]
    rng.shuffle(labelled)
    sources = ["web", "web", "books", "Zines", "é", None]
    rows = [
        {
            "doc_id": 3 * i - 40,
            "text": text,
            "lang": lang,
            "source": rng.choice(sources),
        }
        for i, (text, lang) in enumerate(labelled)
    ]
    base_rows = [row for row in rows if row["text"] in texts[10:]]
    rows += [base_rows[0]] * 3 + [
        base_rows[1] | {"text": base_rows[2]["text"]},
        base_rows[3] | {"doc_id": (1 << 62)},
    ]
    rows += [base_rows[4] | {"doc_id": None}] + [
        base_rows[5] | {"doc_id": None, "text": generate_text(rng, 40)}
    ] * 2
    return [*rows, dict.fromkeys(DOCUMENT_SCHEMA.names)]


def make_edge_case_benchmark() -> list[dict]:
    texts = [
        BENCHMARK_QUESTION,
        f"Now: {BENCHMARK_QUESTION}",
        "ab " * 12,
        "Subscribe, now!",
        "one",
        None,
        "",
        "?!",
        "no such words at all",
    ]
    items = [{"item_id": 4 * i + 2, "text": text} for i, text in enumerate(texts)]
    return [*items, items[0], {"item_id": None, "text": "12 34"}]


def documents(spark, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)).coalesce(
        3
    )


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.select(
        "*",
        *(
            F.lit(f"my {name}").alias(name)
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
        ),
    )


def count_rows_by(rows, *columns: str) -> Counter:
    """Count the rows for each combination of values in `columns`."""
    return Counter(repr([row[name] for name in columns]) for row in collect_rows(rows))


def assert_annotated_rows(
    result: DataFrame, expected: list[dict], clashing: bool = True
) -> None:
    """Assert that `result` has the expected rows and columns and, if `clashing`, preserves `CONFLICTING_COLUMNS`."""
    rows = collect_rows(result)
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert count_rows_by(rows, *expected[0]) == count_rows_by(expected, *expected[0])
    assert not clashing or all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
    )
