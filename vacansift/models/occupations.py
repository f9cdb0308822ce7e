"""Classify postings into occupation groups, using hand-labelled postings as training data.

Naive Bayes trains in one pass and is robust to some label noise. Title trigrams make it
tolerant of typos, and tokens from the employer name help identify the industry.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacansift.functions.text import fold, padded_trigrams, tokenize_words
from vacansift.models.training import EvaluationResult, fit_and_save, report_metrics
from vacansift.operators.joins import repartition_if_small
from vacansift.operators.relational import cached, with_columns


def _with_terms(documents: DataFrame) -> DataFrame:
    terms_expr = f"""concat(
        {padded_trigrams("title")},
        transform({tokenize_words("title")}, word -> 'title:' || word),
        transform({tokenize_words("business")}, word -> 'business:' || word))"""
    normalized_columns = {
        name: fold(f"coalesce({name}, '')") for name in ("title", "business")
    }
    return with_columns(with_columns(documents, **normalized_columns), terms=terms_expr)


def _build_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(
                inputCol="occupation", outputCol="label", stringOrderType="alphabetAsc"
            ),
            HashingTF(
                inputCol="terms", outputCol="features", numFeatures=1 << 15, binary=True
            ),
            NaiveBayes(smoothing=0.05),
        ]
    )


def predict(
    model: PipelineModel, documents: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each document's predicted `occupation`, its probability as `confidence`, and `extra_columns`."""
    indexer, hashing_tf, classifier = model.stages
    scored = classifier.transform(hashing_tf.transform(_with_terms(documents)))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="occupation", labels=indexer.labels
    )
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    return label_decoder.transform(scored).select(
        "doc_id", "occupation", confidence, *extra_columns
    )


def classify_occupations(
    documents: DataFrame, labels: DataFrame, run_dir: str
) -> EvaluationResult:
    """Train on the labels that are not held out, save the model in `run_dir`, and classify all documents."""
    texts = repartition_if_small(
        documents.select("doc_id", "title", "business"), "doc_id"
    )
    with cached(texts.join(labels, "doc_id")) as labelled:
        train_df = labelled.filter("NOT held_out")
        if train_df.isEmpty():
            return EvaluationResult(
                texts.selectExpr(
                    "doc_id", "string(NULL) AS occupation", "double(NULL) AS confidence"
                ),
                {},
            )
        model = fit_and_save(_build_pipeline(), _with_terms(train_df), run_dir)
        test_df = labelled.filter("held_out").withColumnRenamed("occupation", "truth")
        test_predictions = predict(model, test_df, "truth")
        metrics = report_metrics(
            test_predictions,
            run_dir,
            held_out="count(*)",
            accuracy="avg(int(occupation = truth))",
        )
    return EvaluationResult(predict(model, texts), metrics)
