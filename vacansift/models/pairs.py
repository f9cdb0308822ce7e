"""Predict whether two similar postings advertise the same vacancy, using labelled pairs as training data."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacansift.analytics.duplicates import normalize_employer_name
from vacansift.analytics.market import with_pay_columns
from vacansift.functions.places import UNSPECIFIED_LOCATION
from vacansift.functions.text import fold, jaccard, padded_trigrams, tokenize_words
from vacansift.models.training import EvaluationResult, fit_and_save, report_metrics
from vacansift.operators.joins import lookup_join, repartition_if_small
from vacansift.operators.relational import aggregate, with_columns
from vacansift.sources.scratch import materialize

_COMPARED_COLUMNS = ("title", "date", "business", "location", "salary", "source")

# Every feature is symmetric in `a` and `b`, and null if the value is missing on either side.
_FEATURES = {
    "title_similarity": jaccard("a.title", "b.title"),
    "title_containment": (
        "try_divide(array_size(array_intersect(a.title, b.title)), least(array_size(a.title), array_size(b.title)))"
    ),
    "same_first_word": "int(a.first_word = b.first_word)",
    "employer_similarity": jaccard("a.employer", "b.employer"),
    "same_place": "int(a.place = b.place)",
    "days_apart": "abs(datediff(a.date, b.date))",
    "pay_gap": "abs(ln(a.annual) - ln(b.annual))",
    "same_salary_text": "int(a.salary = b.salary)",
    "same_source": "int(a.source = b.source)",
}
_MISSING_VALUE = -1


def _normalize_side(df: DataFrame, alias: str) -> DataFrame:
    """Replace the compared columns with a struct of their normalized values, named `alias`."""
    normalized_struct = f"""named_struct(
        'title', {padded_trigrams(f"nullif({fold('title')}, '')")},
        'first_word', get({tokenize_words("title")}, 0),
        'employer', {padded_trigrams(f"nullif({normalize_employer_name('business')}, '')")},
        'place', nullif(nullif({fold("location")}, ''), '{UNSPECIFIED_LOCATION.lower()}'),
        'date', date,
        'annual', IF(annual < 1e15, annual, NULL),
        'salary', nullif({fold("salary")}, ''),
        'source', {fold("source")})"""
    passthrough_columns = [
        column for column in df.columns if column not in _COMPARED_COLUMNS
    ]
    return with_pay_columns(df).selectExpr(
        *passthrough_columns, f"{normalized_struct} AS {alias}"
    )


def build_pair_features(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute features for the pairs whose `left_doc_id` and `right_doc_id` both exist in `documents`."""
    joined = repartition_if_small(pairs, "pair_id")
    for alias, join_key in (("a", "left_doc_id"), ("b", "right_doc_id")):
        side_documents = documents.selectExpr(
            f"doc_id AS {join_key}", *_COMPARED_COLUMNS
        )
        joined = _normalize_side(lookup_join(joined, side_documents, [join_key]), alias)
    feature_exprs = {
        name: f"double(coalesce({expr}, {_MISSING_VALUE}))"
        for name, expr in _FEATURES.items()
    }
    return (
        with_columns(joined, **feature_exprs)
        .drop("a", "b")
        .withColumn("features", array_to_vector(F.array(*feature_exprs)))
    )


def _train(train_df: DataFrame, run_dir: str) -> PipelineModel:
    """Fit on deduplicated examples, weighted by count and sorted by value, so IDs cannot affect the model."""
    example_columns = [*_FEATURES, "label"]
    labelled = with_columns(train_df, label="double(same_vacancy)")
    examples = aggregate(
        labelled, example_columns, features="first(features)", weight="count(*)"
    )
    classifier = RandomForestClassifier(
        numTrees=20,
        maxDepth=7,
        minWeightFractionPerNode=0.002,
        weightCol="weight",
        bootstrap=False,
        seed=1,
    )
    return fit_and_save(
        Pipeline(stages=[classifier]),
        materialize(examples.sortWithinPartitions(example_columns)),
        run_dir,
    )


def score_pairs(model: PipelineModel, pair_features: DataFrame) -> DataFrame:
    """Add `score`, the probability that a pair from `build_pair_features` refers to the same vacancy."""
    match_probability = F.coalesce(
        F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0)
    )
    return model.transform(pair_features).select(
        *pair_features.columns, match_probability.alias("score")
    )


def match_posting_pairs(
    documents: DataFrame, labels: DataFrame, run_dir: str
) -> EvaluationResult:
    """Train on the pairs that are not held out, save the model in `run_dir`, and score all pairs.

    With no training pairs, the score falls back to the product of title and employer similarity.
    """
    pair_features = materialize(build_pair_features(labels, documents))
    train_df = pair_features.filter("NOT held_out")
    if train_df.isEmpty():
        scored = with_columns(
            pair_features,
            score="greatest(title_similarity, 0) * greatest(employer_similarity, 0)",
        )
    else:
        scored = score_pairs(_train(train_df, run_dir), pair_features)

    predictions = with_columns(scored, predicted="score >= 0.5")
    true_positives = "count_if(predicted AND same_vacancy)"
    metrics = report_metrics(
        predictions.filter("held_out"),
        run_dir,
        held_out="count(*)",
        accuracy="avg(int(predicted = same_vacancy))",
        precision=f"try_divide({true_positives}, count_if(predicted))",
        recall=f"try_divide({true_positives}, count_if(same_vacancy))",
    )
    return EvaluationResult(
        predictions.select("pair_id", "held_out", "score", "predicted"), metrics
    )
