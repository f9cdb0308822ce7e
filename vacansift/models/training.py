"""Shared helpers for supervised models: pipeline persistence and metric reporting."""

import json
import logging
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from vacansift.operators.relational import aggregate
from vacansift.sources.files import Folder

log = logging.getLogger(__name__)


class EvaluationResult(NamedTuple):
    """A model's predictions and its metrics on held-out data."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def load_model(run_dir: str) -> PipelineModel:
    """Load the fitted pipeline from a training run's directory."""
    return PipelineModel.load(f"{run_dir}/model")


def fit_and_save(
    pipeline: Pipeline, train_df: DataFrame, run_dir: str
) -> PipelineModel:
    """Fit, save and reload the pipeline, so that predictions come from the persisted model.

    An existing model is never overwritten: use a separate directory for each training run.
    """
    pipeline.fit(train_df).save(f"{run_dir}/model")
    return load_model(run_dir)


def report_metrics(
    predictions: DataFrame, run_dir: str, /, **metric_exprs: str
) -> dict[str, float | None]:
    """Aggregate the `measures`, log them and keep them in the run's `metrics.json`."""
    metrics = aggregate(predictions, [], **metric_exprs).first().asDict()
    Folder(predictions.sparkSession, run_dir).publish_text(
        "metrics.json", json.dumps(metrics)
    )
    log.info("%s: %s", run_dir, metrics)
    return metrics
