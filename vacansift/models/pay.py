"""Estimate annual pay from a posting's title, employer and location.

Seniority, occupation and region affect pay multiplicatively, so this is a ridge regression on log pay.
All terms are feature-hashed with no minimum frequency, and no training postings are dropped.
As in Huber regression, the influence of outliers is bounded: each label is clipped to a range around
the median for its title. For rare titles, the prediction of an initial fit replaces that median.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from vacansift.analytics.duplicates import normalize_employer_name
from vacansift.analytics.market import current_postings, with_pay_columns
from vacansift.functions.places import extract_region
from vacansift.functions.text import collapse_whitespace, fold, tokenize_words
from vacansift.models.training import EvaluationResult, fit_and_save, report_metrics
from vacansift.operators.joins import lookup_join
from vacansift.operators.relational import aggregate, with_columns
from vacansift.sources.scratch import materialize, materialize_as_parquet

_MAX_SALARY = 1e15
# Maximum deviation of a label from the expected log pay.
_CLIP_TOLERANCE = 0.3
# Wider tolerance for rare titles in the initial fit, where the global median is the only baseline.
_INITIAL_CLIP_TOLERANCE = 2.5
# Minimum number of postings for a title's median to be robust to a single outlier.
_MIN_POSTINGS_FOR_MEDIAN = 3
# The total ridge penalty is fixed, so it stabilizes rare terms and has less effect as the data grows.
_REGULARIZATION_STRENGTH = 8.0
# Most employers have too few postings to be informative. Repeating title and location terms this many times
# reduces their penalty, relative to the employer term, by the square of the count.
_WORK_TERM_COUNT = 7
_MIN_HASH_BITS, _MAX_HASH_BITS = 15, 20
_MAX_ITERATIONS = 30


def _with_terms(postings: DataFrame) -> DataFrame:
    location = f"coalesce({extract_region(collapse_whitespace('location'))}, {fold('location')}, '')"
    employer = f"coalesce({normalize_employer_name('business')}, '')"
    title_tokens = tokenize_words("coalesce(title, '')")
    repeated_terms = f"flatten(array_repeat(array_append(array_distinct({title_tokens}), 'place:' || {location}), {_WORK_TERM_COUNT}))"
    return with_columns(
        postings, terms=f"array_append({repeated_terms}, 'employer:' || {employer})"
    )


def _build_pipeline(row_count: int) -> Pipeline:
    num_features = 1 << min(
        max(row_count.bit_length() + 1, _MIN_HASH_BITS), _MAX_HASH_BITS
    )
    regression = LinearRegression(
        regParam=_REGULARIZATION_STRENGTH / row_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    return Pipeline(
        stages=[
            HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
            regression,
        ]
    )


def _clip_labels(
    train_df: DataFrame, fallback_center: str, fallback_tolerance: float
) -> DataFrame:
    """Clip labels around the title median (`usual`), or to `fallback_center` +/- `fallback_tolerance` for rare titles."""
    center = f"coalesce(usual, {fallback_center})"
    tolerance = f"IF(usual IS NULL, {fallback_tolerance}D, {_CLIP_TOLERANCE}D)"
    return train_df.selectExpr(
        "terms",
        f"greatest(least(label, {center} + {tolerance}), {center} - {tolerance}) AS label",
    )


def predict(model: PipelineModel, postings: DataFrame) -> DataFrame:
    """Add each posting's predicted annual pay as `estimate`."""
    return model.transform(_with_terms(postings)).selectExpr(
        *postings.columns, "exp(prediction) AS estimate"
    )


def estimate_pay(
    documents: DataFrame, test_start_date: date, run_dir: str
) -> EvaluationResult:
    """Train on postings with stated pay dated before `test_start_date`, save the model, and score all postings.

    `role` is the posting's split, 'train' or 'test', or 'unpriced' if its annual pay is null or zero.
    """
    split_expr = f"""CASE WHEN coalesce(annual, 0) = 0 THEN 'unpriced'
        WHEN date < DATE '{test_start_date:%Y-%m-%d}' THEN 'train' ELSE 'test' END"""
    postings_with_pay = with_pay_columns(
        current_postings(documents, "title", "business", "location", "date", "salary")
    )
    postings = materialize(
        postings_with_pay.selectExpr(
            "job_link",
            f"{split_expr} AS role",
            "annual AS stated",
            "title",
            "business",
            "location",
        )
    )
    train_df = _with_terms(postings.filter("role = 'train'")).selectExpr(
        "terms",
        f"coalesce({fold('title')}, '') AS title",
        f"ln(least(stated, {_MAX_SALARY}D)) AS label",
    )
    train_df = materialize_as_parquet(train_df)
    row_count, global_median = aggregate(
        train_df, [], rows="count(*)", typical="percentile_approx(label, 0.5)"
    ).first()
    if not row_count:
        return EvaluationResult(
            postings.selectExpr(
                "job_link", "role", "stated", "double(NULL) AS estimate"
            ),
            {},
        )

    title_medians = aggregate(
        train_df,
        ["title"],
        usual="percentile_approx(label, 0.5, 100)",
        postings="count(*)",
    )
    train_with_medians = lookup_join(
        train_df,
        materialize_as_parquet(
            title_medians.filter(f"postings >= {_MIN_POSTINGS_FOR_MEDIAN}")
        ),
        ["title"],
        "left",
    )
    initial_model = _build_pipeline(row_count).fit(
        _clip_labels(train_with_medians, f"{global_median}D", _INITIAL_CLIP_TOLERANCE)
    )
    model = fit_and_save(
        _build_pipeline(row_count),
        _clip_labels(
            initial_model.transform(train_with_medians), "prediction", _CLIP_TOLERANCE
        ),
        run_dir,
    )
    estimates = predict(model, postings).select(
        "job_link", "role", "stated", "estimate"
    )
    metrics = report_metrics(
        estimates.filter("role = 'test'"),
        run_dir,
        test_postings="count(*)",
        median_relative_error="percentile_approx(abs(estimate - stated) / stated, 0.5)",
    )
    return EvaluationResult(estimates, metrics)
