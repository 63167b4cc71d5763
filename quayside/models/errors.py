"""Evaluate a model against its baseline on held-out data."""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage

log = logging.getLogger(__name__)


def mean_absolute_errors(
    df: DataFrame, label_col: str, **predictions: Column
) -> dict[str, float | None]:
    """Return the MAE of each named prediction against ``label_col`` (None if ``df`` is empty)."""
    mae_exprs = [
        F.avg(F.abs(pred - F.col(label_col))).alias(name)
        for name, pred in predictions.items()
    ]
    return df.agg(*mae_exprs).first().asDict()


def save_metrics(spark: SparkSession, model_dir: str, **metrics: object) -> None:
    """Save how well a model did as ``figures.json`` in its folder."""
    storage.create_text(
        spark, storage.join(model_dir, "figures.json"), json.dumps(metrics)
    )
    log.info("stored in %s: %s", model_dir, metrics)
