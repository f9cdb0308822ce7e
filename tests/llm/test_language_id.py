from itertools import combinations
from random import Random
from statistics import mean

import numpy as np
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    assert_annotated_rows,
    documents,
    make_documents,
    generate_text,
    count_rows_by,
)
from tests.support.tables import read_rows, collect_rows
from vacansift.llm import queries
from vacansift.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from vacansift.llm.tables import read_documents
from vacansift.operators.relational import with_columns


@pytest.fixture(scope="module")
def model(spark, odd_dir):
    return fit_language_model(read_documents(spark, odd_dir))


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    masked_lang = "IF(crc32(string(doc_id)) % 3 = 1, 'secret', lang)"
    with_columns(read_documents(spark, sample_dir), lang=masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }

    rows = collect_rows(queries.languages(spark, str(tmp_path)))

    assert (
        mean(
            row["lang_pred"] == true_labels[row["doc_id"]]
            for row in rows
            if row["held_out"]
        )
        >= 0.98
    )
    assert mean(row["ambiguous"] for row in rows) < 0.01
    assert count_rows_by(rows, "doc_id", "score") == count_rows_by(
        queries.languages(spark, sample_dir), "doc_id", "score"
    )


def test_edge_cases_get_valid_predictions(odd, odd_rows, model):
    result = identify_languages(odd("score", "Ambiguous"), model)

    assert_annotated_rows(result, odd_rows)
    for row in collect_rows(result):
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES
            assert 0.25 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["ambiguous"]) == (
                "und",
                0,
                False,
            )


def test_scores_full_text_and_flags_unknown_script_as_ambiguous(spark, model):
    rng = Random(9)
    texts = [
        f"{generate_text(rng, 3000, 'aa')} {generate_text(rng, 20_000, 'cc')}",
        generate_text(rng, 4, "dd"),
        "水",
    ]

    mixed, short, unknown = (
        identify_languages(documents(spark, make_documents(texts)), model)
        .orderBy("doc_id")
        .collect()
    )

    assert (mixed.lang_pred, mixed.runner_up, short.lang_pred) == ("cc", "aa", "dd")
    assert [row.ambiguous for row in (mixed, short, unknown)] == [False, False, True]


def test_random_codewords_separate_many_similar_languages(spark):
    rng = Random(10)
    syllable_pool = [consonant + vowel for consonant in "ptkmns" for vowel in "aeiou"]
    syllables = {f"l{i}": rng.sample(syllable_pool, 12) for i in range(12)}

    def make_text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(40))

    def make_docs(docs_per_lang):
        return documents(
            spark,
            [
                {"lang": lang, "text": make_text(lang)}
                for lang in list(syllables) * docs_per_lang
            ],
        )

    predictions = identify_languages(make_docs(10), fit_language_model(make_docs(20)))
    assert predictions.filter("lang_pred != lang").count() <= 2


@pytest.mark.parametrize(
    ("lang", "verdict"), [(None, ("und", 0, False)), ("aa", ("aa", 1, False))]
)
def test_fewer_than_two_languages(spark, lang, verdict):
    docs = documents(spark, [{"doc_id": 1, "text": "some words", "lang": lang}])
    result = identify_languages(docs, fit_language_model(docs))
    assert result.select("lang_pred", "score", "ambiguous").first() == verdict


@pytest.mark.parametrize(("languages", "corrected"), [(4, 1), (6, 7), (40, 7)])
def test_codeword_hamming_distance_allows_error_correction(languages, corrected):
    assert (
        min(
            (left != right).sum()
            for left, right in combinations(build_codewords(languages), 2)
        )
        > 2 * corrected
    )


def test_decoding_downweights_unreliable_bits():
    codewords = np.array([[1.0, 1, 1], [-1, -1, -1]])
    margins = np.array([[1.0, -1, -1]])

    def decode(*bit_weights):
        return (
            LanguageModel(
                ["a", "b"], codewords, np.empty(0), np.array([bit_weights, bit_weights])
            )
            .distances(margins)
            .argmin()
        )

    assert (decode(1 / 3, 1 / 3, 1 / 3), decode(0.8, 0.1, 0.1)) == (1, 0)
