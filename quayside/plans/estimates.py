"""Sketches and forecasts for sizing batches and clusters.

Forecast plans save their model, along with model and baseline metrics, to ``model_folder``, which
defaults to a new directory in the shared folder.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import timestamp_literal
from quayside.jobs import summaries
from quayside.models import arrivals, runs
from quayside.models.errors import mean_absolute_errors, save_metrics
from quayside.operators import sketches
from quayside.plans.export import SAMPLE_SCHEMA, SAMPLE_CHANGES, Export
from quayside.schemas import LEDGER, LISTING, REGISTRY, RUNS, VERSION_KEY
from quayside.storage import join
from quayside.workspace import checkpoint, scratch_path

TRAINING_END = datetime(2024, 1, 22)


def approx_changed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct changed records per file, snapshot and table from stored sketches."""
    export = Export(spark, folder)
    state = export.state()
    summaries.store_key_sketches(state, export[SAMPLE_CHANGES], SAMPLE_SCHEMA.key)
    return summaries.estimate_distinct_keys(state)


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate file size quantiles per feed."""
    return sketches.size_quantiles(Export(spark, folder)[LEDGER])


def approx_hot_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys that account for more than 0.5% of CDC rows and would skew merges."""
    return sketches.hot_keys(Export(spark, folder)[SAMPLE_CHANGES], SAMPLE_SCHEMA.key)


def seen_version_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Check listed versions against a Bloom filter of the ledger to find definitely new ones."""
    export = Export(spark, folder)
    state = export.state()
    summaries.store_version_filter(state)
    return summaries.apply_version_filter(
        state, export[LISTING].select(*VERSION_KEY).distinct()
    )


def _train_test_split(
    features: DataFrame, training_end: datetime
) -> tuple[DataFrame, DataFrame]:
    is_training = F.col("started_at") < timestamp_literal(training_end)
    return checkpoint(features.where(is_training)), checkpoint(
        features.where(~is_training)
    )


def _save_and_reload_model(model: PipelineModel, model_folder: str) -> PipelineModel:
    model.save(join(model_folder, "model"))
    return PipelineModel.load(join(model_folder, "model"))


def predict_run_duration(
    spark: SparkSession,
    folder: str,
    training_end: datetime = TRAINING_END,
    model_folder: str | None = None,
) -> DataFrame:
    """Train on runs started before ``training_end`` and predict the duration of later runs."""
    model_folder = model_folder or scratch_path(spark, "run-duration")
    train_df, test_df = _train_test_split(
        runs.build_duration_features(Export(spark, folder)[RUNS]), training_end
    )
    model = _save_and_reload_model(runs.fit_duration_model(train_df), model_folder)
    predictions = runs.predict_duration(model, test_df)
    median_seconds = F.lit(runs.median_duration_seconds(train_df))
    predicted_seconds = F.col("predicted_seconds")
    errors = mean_absolute_errors(
        predictions, "seconds", model=predicted_seconds, baseline=median_seconds
    )
    save_metrics(
        spark, model_folder, errors=errors, is_constant=runs.is_constant(model)
    )
    actual_seconds = F.col("seconds").alias("actual_seconds")
    return predictions.select(
        "run_id", "load_count", "total_bytes", actual_seconds, "predicted_seconds"
    )


def predict_run_failure(
    spark: SparkSession,
    folder: str,
    training_end: datetime = TRAINING_END,
    model_folder: str | None = None,
) -> DataFrame:
    """Train on runs started before ``training_end`` and predict the failure risk of later runs."""
    model_folder = model_folder or scratch_path(spark, "run-failure")
    train_df, test_df = _train_test_split(
        runs.build_failure_features(Export(spark, folder)[RUNS]), training_end
    )
    model = _save_and_reload_model(runs.fit_failure_model(train_df), model_folder)
    predictions = runs.predict_failure(model, test_df)
    auc_scores = {"model": runs.compute_roc_auc(predictions), "baseline": 0.5}
    save_metrics(
        spark,
        model_folder,
        rightly_ordered=auc_scores,
        is_constant=runs.is_constant(model),
    )
    return predictions.select("run_id", "failed", "risk")


def forecast_change_files(
    spark: SparkSession,
    folder: str,
    training_period: tuple[date, date] = (date(2024, 1, 1), date(2024, 2, 15)),
    horizon: timedelta = timedelta(weeks=2),
    model_folder: str | None = None,
) -> DataFrame:
    """Return forecast and actual daily CDC file counts per table after the training period."""
    export, (training_start, training_end) = Export(spark, folder), training_period
    daily_counts = arrivals.count_daily_change_files(
        export[LISTING], export[REGISTRY], training_start, training_end + horizon
    )
    predictions = checkpoint(arrivals.forecast(checkpoint(daily_counts), training_end))
    errors = mean_absolute_errors(
        predictions,
        "actual_files",
        model=F.col("predicted_files"),
        baseline=F.col("mean_files"),
    )
    save_metrics(
        spark, model_folder or scratch_path(spark, "change-files"), errors=errors
    )
    return predictions.drop("mean_files")
