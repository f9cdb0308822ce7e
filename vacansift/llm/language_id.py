"""Identify languages with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword of signed bits. For each bit, a logistic regression on hashed byte
n-grams separates the languages with +1 from those with -1. A text is assigned the language whose
codeword is nearest under loss-weighted decoding (Escalera, Pujol and Radeva, 2010), so the prediction
tolerates a few misclassified bits.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacansift.llm.support.arrays import decode_texts
from vacansift.llm.support.rows import AliasedFrame
from vacansift.llm.support.text import has_letter
from vacansift.operators.joins import lookup_join
from vacansift.operators.relational import aggregate, with_columns_no_pushdown
from vacansift.sources.scratch import materialize_as_parquet

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 1000

_FEATURE_BITS = 16
_NGRAM_SIZES = (2, 3, 4)
_CHUNK_BYTES = 1 << 13
# Pseudo-count of neutral n-grams added to each text, to prevent overconfident predictions on very short texts.
_SMOOTHING_NGRAMS = 12
_EPOCHS = 2
_BATCH_EXAMPLES = 128
_LEARNING_RATE = 1.0
# Training examples are truncated to these lengths round-robin, so the model also learns from short texts.
_EXAMPLE_CHARS = (160, 160, 60, 20)
# Treat every ASCII character other than a lowercase letter as a word separator.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).islower() else 32 for byte in range(256)
)
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, runner_up: string, margin: double>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `codewords` and `trust` (the decoding weights) have one row per language; `weights` has one column per bit.
    """

    languages: Sequence[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the logistic loss of each text against each language's codeword, weighted by `trust`."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        return (
            positive_loss @ (self.trust * (self.codewords > 0)).T
            + negative_loss @ (self.trust * (self.codewords < 0)).T
        )


def fit_language_model(
    labelled_docs: DataFrame, sample_rows: int = 4000, max_examples: int = 16_000
) -> LanguageModel:
    """Fit a model on the `text` and `lang` of about `sample_rows` rows, sampled evenly across languages.

    Each sampled text is split into examples of up to 160 characters, and at most `max_examples` are
    collected to the driver. Rows with no label or no letters are ignored, and examples are deduplicated.
    If there are no usable rows, the model has no languages.
    """
    labelled_df = AliasedFrame(labelled_docs, ["text", "lang"]).frame.where(
        "lang IS NOT NULL"
    )
    counts_df = materialize_as_parquet(
        aggregate(labelled_df, ["lang"], _rows="count(*)")
    )
    if (num_languages := counts_df.count()) > MAX_LANGUAGES:
        raise ValueError(f"{num_languages} different labels are too many for languages")
    sample_filter = (
        f"pmod(xxhash64(text), _rows) < {ceil(sample_rows / max(num_languages, 1))}"
    )
    sample_df = lookup_join(
        labelled_df.select("lang", "text"), counts_df, ["lang"]
    ).where(sample_filter)
    chunks_expr = rf"regexp_extract_all(text, r'(?s).{{1,{max(_EXAMPLE_CHARS)}}}', 0)"
    examples_df = (
        sample_df.selectExpr("lang", f"explode({chunks_expr}) AS text")
        .where(has_letter("text"))
        .distinct()
    )
    training_table = (
        examples_df.orderBy(F.xxhash64("text"), "lang", "text")
        .limit(max_examples)
        .toArrow()
    )
    return _fit(
        decode_texts(training_table["text"]), training_table["lang"].to_pylist()
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Predict each row's language from its full `text`, ignoring other columns. Requires no shuffle.

    Adds `lang_pred`, `score` (confidence normalised over all languages, 0 to 1), `runner_up`, `margin` (the
    runner-up's codeword distance minus the best one) and `ambiguous` (the margin is below `min_margin`).
    Ties resolve to the language that sorts first and are ambiguous. If the text is null or has no letters,
    or the model has no languages, the prediction is 'und' with score 0 and is not ambiguous.
    """
    aliased = AliasedFrame(docs, ["text"])
    # The model is small enough to broadcast: at most 100 classifiers with 65,536 weights each.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return _predict(broadcast_model.value, texts)

    prediction = F.arrow_udf(predict, _PREDICTION_SCHEMA)(
        F.expr(f"IF({has_letter('text')}, text, NULL)")
    )
    fields = {
        name: f"_verdict.{name}"
        for name in ("lang_pred", "score", "runner_up", "margin")
    }
    fields["ambiguous"] = f"coalesce(_verdict.margin < {float(min_margin)!r}D, false)"
    return aliased.restore(
        with_columns_no_pushdown(
            aliased.frame.withColumn("_verdict", prediction), **fields
        ),
        *fields,
    )


def filter_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows whose text has letters and an unambiguous language, without adding columns."""
    aliased = AliasedFrame(docs, ["text"])
    return aliased.restore(
        identify_languages(aliased.frame.where(has_letter("text")), model).where(
            "NOT ambiguous"
        )
    )


def build_codewords(num_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: an exhaustive code for up to six, else the best of 100 random codes."""
    if num_languages <= 6:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2.0 - 1
    rng = np.random.default_rng(0)
    num_bits = ceil(10 * log2(num_languages))
    balanced_code = np.tile(np.arange(num_languages)[:, None] % 2 * 2.0 - 1, num_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _extract_byte_windows(text: str) -> np.ndarray:
    """Return sliding four-byte windows over the text's lowercased words."""
    data = np.frombuffer(
        f" {text.lower()} ".encode().translate(_LETTER_TRANSLATION_TABLE), np.uint8
    )
    padded = b" " + data[1:][(data[1:] != 32) | (data[:-1] != 32)].tobytes() + b"  "
    return np.ndarray(len(padded) - 3, "<u4", padded, strides=1)


def _hash_ngram_features(windows: np.ndarray) -> np.ndarray:
    ngrams = windows.copy() & np.array(
        [[(1 << 8 * length) - 1] for length in _NGRAM_SIZES], np.uint32
    )
    return (ngrams.ravel() * np.uint32(0x9E3779B1)) >> np.uint32(32 - _FEATURE_BITS)


def _compute_margins(weights: np.ndarray, text: str) -> np.ndarray:
    """Return each classifier's margin: the smoothed mean weight of the text's n-grams."""
    windows = _extract_byte_windows(text)
    total = np.zeros(weights.shape[1])
    for start in range(0, len(windows), _CHUNK_BYTES):
        features = _hash_ngram_features(windows[start : start + _CHUNK_BYTES])
        total += np.ones(len(features), np.float32) @ weights.take(features, axis=0)
    return total / (len(_NGRAM_SIZES) * len(windows) + _SMOOTHING_NGRAMS)


def _fit(texts: Iterable[str], labels: Sequence[str]) -> LanguageModel:
    """Train all bit classifiers with AdaGrad, then derive decoding weights from their per-language accuracy."""
    languages, classes, counts = np.unique(
        np.array(labels, object), return_inverse=True, return_counts=True
    )
    codewords = build_codewords(len(languages))
    weights = np.zeros((1 << _FEATURE_BITS, codewords.shape[1]), np.float32)
    if len(languages) < 2:
        return LanguageModel(
            list(languages), codewords, weights, np.zeros_like(codewords)
        )

    truncated_texts = (
        text[: _EXAMPLE_CHARS[i % len(_EXAMPLE_CHARS)]] for i, text in enumerate(texts)
    )
    examples = [
        _hash_ngram_features(_extract_byte_windows(text)) for text in truncated_texts
    ]
    sample_weights = (len(classes) / len(languages) / counts)[classes, None]
    squared_grad_sums = np.full(weights.shape, 1e-3)
    correct_counts = np.ones(codewords.shape)
    batches = np.array_split(
        np.arange(len(examples)), ceil(len(examples) / _BATCH_EXAMPLES)
    )
    # Run more epochs on small samples so that every model gets enough gradient steps.
    for batch in batches * max(_EPOCHS, 100 // len(batches)):
        sizes = np.array([len(examples[i]) for i in batch])
        features = np.concatenate([examples[i] for i in batch])
        example_ids = np.repeat(range(len(batch)), sizes)
        scale = 1 / (sizes[:, None] + _SMOOTHING_NGRAMS)
        targets = codewords[classes[batch]]
        signed_margins = (
            targets * scale * _sums(example_ids, weights[features], len(batch))
        )
        weighted_residuals = (
            targets
            * scale
            * sample_weights[batch]
            * np.exp(-np.logaddexp(0, signed_margins))
        )
        active_features, inverse = np.unique(features, return_inverse=True)
        gradient = _sums(inverse, weighted_residuals[example_ids], len(active_features))
        squared_grad_sums[active_features] += gradient**2
        weights[active_features] += (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[active_features])
        )
        correct_counts += _sums(classes[batch], signed_margins > 0, len(languages))
    return LanguageModel(
        list(languages),
        codewords,
        weights,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def _sums(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T]
    )


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    valid_idx = np.flatnonzero(texts.is_valid())
    best = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
    runner_up = np.full(len(texts), None)
    score = np.zeros(len(texts))
    margin = np.full(len(texts), np.nan)
    if len(valid_idx) and model.languages:
        distances = model.distances(
            np.array(
                [
                    _compute_margins(model.weights, text)
                    for text in decode_texts(texts)
                    if text
                ]
            )
        )
        ranked = np.array(model.languages, object)[
            np.argsort(distances, axis=1, kind="stable")
        ]
        deltas = np.sort(distances, axis=1) - distances.min(axis=1, keepdims=True)
        # With uniform decoding weights, distance times the number of bits is the codeword's negative log-likelihood.
        best[valid_idx], score[valid_idx] = ranked[:, 0], 1 / np.exp(
            -deltas * model.codewords.shape[1]
        ).sum(axis=1)
        if len(model.languages) > 1:
            runner_up[valid_idx], margin[valid_idx] = ranked[:, 1], deltas[:, 1]
    fields = [
        pa.array(best, pa.string()),
        score,
        pa.array(runner_up, pa.string()),
        pa.array(margin, from_pandas=True),
    ]
    return pa.StructArray.from_arrays(
        fields, ["lang_pred", "score", "runner_up", "margin"]
    )
