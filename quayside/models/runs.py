"""Train models on past runs to predict a batch's duration and failure probability.

Both models use only features from the run's envelope, so they can score a batch before dispatch.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import evaluate_once, coalesce_zero
from quayside.functions.messages import parse_entries, parse_envelope
from quayside.functions.times import seconds_between
from quayside.schemas import FAILED, SUCCEEDED

log = logging.getLogger(__name__)

_REWEIGHTING_PASSES = 3
_MEGABYTE = 1_000_000


def build_run_features(runs: DataFrame, *states: str) -> DataFrame:
    """Build one row of features and labels for each run in ``states`` that has entries."""
    entries = F.col("entries")
    zero = F.lit(0).cast("bigint")
    total_bytes = F.aggregate(
        entries["load_size"], zero, lambda acc, size: acc + coalesce_zero(size)
    )
    table_names = F.transform(entries["name"], lambda name: F.coalesce(name, F.lit("")))

    def count_where(field: str, predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(entries[field], predicate))

    return (
        runs.where(F.col("run_state").isin(*states))
        .withColumn(
            "entries",
            evaluate_once(parse_entries(parse_envelope(F.col("envelope"))["input"])),
        )
        .where(F.size(entries) > 0)
        .select(
            "run_id",
            "started_at",
            seconds_between(runs["started_at"], runs["stopped_at"])
            .cast("double")
            .alias("seconds"),
            (F.col("run_state") == FAILED).alias("failed"),
            F.size(entries).cast("bigint").alias("load_count"),
            total_bytes.alias("total_bytes"),
            count_where("load_is_cdc", lambda is_cdc: is_cdc).alias("change_loads"),
            count_where("load_size", lambda size: coalesce_zero(size) == 0).alias(
                "empty_loads"
            ),
            count_where("load_s3_key", F.isnull).alias("keyless_loads"),
            F.array_distinct(table_names).alias("table_names"),
        )
        .withColumn("megabytes", F.col("total_bytes") / _MEGABYTE)
    )


def build_duration_features(runs: DataFrame) -> DataFrame:
    """Build features for successful runs with a known duration."""
    return build_run_features(runs.where(F.col("stopped_at").isNotNull()), SUCCEEDED)


def build_failure_features(runs: DataFrame) -> DataFrame:
    """Build features for runs that either succeeded or failed."""
    return build_run_features(runs, SUCCEEDED, FAILED)


def _build_constant_model(output_col: str, value: float) -> PipelineModel:
    """Build a constant fallback model for training data that is too small or too uniform."""
    log.warning(
        "too few or too uniform runs to learn from: %s will always be %s",
        output_col,
        value,
    )
    statement = f"SELECT *, CAST({value!r} AS DOUBLE) AS {output_col} FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])


def is_constant(model: PipelineModel) -> bool:
    """Return whether the model is the fallback that predicts the same value for every run."""
    return isinstance(model.stages[0], SQLTransformer)


def median_duration_seconds(train_df: DataFrame) -> float:
    """Return the approximate median duration, used as the baseline prediction."""
    return train_df.agg(F.percentile_approx("seconds", 0.5)).first()[0] or 0.0


def fit_duration_model(train_df: DataFrame) -> PipelineModel:
    """Fit start-up, per-file and per-megabyte times to the output of ``build_duration_features``.

    A few runs are extreme outliers. Iteratively reweighting by the inverse residual moves the
    least-squares fit towards least absolute error, which limits their influence.
    """
    feature_cols = ["load_count", "megabytes"]
    count, stddev = train_df.agg(F.count("*"), F.stddev_pop("seconds")).first()
    if count <= len(feature_cols) + 1 or not stddev:
        return _build_constant_model("prediction", median_duration_seconds(train_df))
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    regression = LinearRegression(
        labelCol="seconds", weightCol="weight", solver="normal", regParam=1e-6
    )
    assembled = assembler.transform(train_df)
    model = regression.fit(assembled.withColumn("weight", F.lit(1.0)))
    weight = 1 / F.greatest(
        F.abs(F.col("seconds") - F.col("prediction")), F.lit(stddev / 20)
    )
    for _ in range(_REWEIGHTING_PASSES):
        weighted = (
            model.transform(assembled).withColumn("weight", weight).drop("prediction")
        )
        model = regression.fit(weighted)
    return PipelineModel([assembler, model])


def predict_duration(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``, clipped at zero."""
    predicted = F.greatest("prediction", F.lit(0.0)).alias("predicted_seconds")
    return model.transform(features).select(*features.columns, predicted)


def fit_failure_model(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the table and file features from ``build_failure_features``.

    Few tables are failure-prone, so an L1 penalty keeps the other tables' coefficients at zero.
    """
    labelled = train_df.withColumn("label", F.col("failed").cast("double"))
    failure_rate = labelled.agg(F.avg("label")).first()[0] or 0.0
    if failure_rate in (0.0, 1.0):
        return _build_constant_model("risk", failure_rate)
    feature_cols = [
        "tables",
        "load_count",
        "megabytes",
        "change_loads",
        "empty_loads",
        "keyless_loads",
    ]
    stages = [
        CountVectorizer(inputCol="table_names", outputCol="tables"),
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(regParam=0.01, elasticNetParam=1.0, maxIter=30, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(labelled)


def predict_failure(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted probability that the run fails."""
    scored = model.transform(features)
    if "risk" not in scored.columns:
        scored = scored.withColumn("risk", vector_to_array(F.col("probability"))[1])
    return scored.select(*features.columns, "risk")


def compute_roc_auc(scored: DataFrame) -> float | None:
    """Return the ROC AUC of ``risk``, or None unless both classes are present."""
    if scored.agg(F.count_distinct("failed")).first()[0] < 2:
        return None
    labelled = scored.withColumn("label", F.col("failed").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        labelled
    )
