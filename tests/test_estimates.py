"""Validate sketches and samples against exact counts, and models against held-out data."""

import json
import random
from collections import Counter
from datetime import date, timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F

from quayside.jobs import summaries
from quayside.models import arrivals
from quayside.models import runs as run_models
from quayside.operators import row_checks, sketches
from quayside.plans import estimates
from quayside.plans.export import Export
from quayside.schemas import LEDGER, LISTING, REGISTRY, RUNS
from quayside.session import create_local_dataframe
from quayside.sources.state import StateStore
from tests.support import at, entry, frame, load, run, values


@pytest.fixture
def state(spark, tmp_path):
    return StateStore(spark, str(tmp_path / "state"))


def test_stored_sketches_roll_up_to_snapshot_and_table_levels(spark, state):
    df = spark.range(300_000).selectExpr(
        "nullif(id % 100001, 5) AS key",
        "string(id % 2) AS snapshot",
        "string(id % 6) AS identifier",
    )
    for snapshot in "010":
        summaries.store_key_sketches(
            state, df.where(F.col("snapshot") == snapshot), "key"
        )
    exact_df = df.rollup("snapshot", "identifier").agg(
        F.count("key"), F.count_distinct("key")
    )
    approx_df = summaries.estimate_distinct_keys(state)
    assert Counter(values(approx_df, "level")) == {"file": 6, "snapshot": 2, "table": 1}
    for estimate, exact in zip(
        values(approx_df.drop("level")), values(exact_df.fillna("")), strict=True
    ):
        assert estimate == (*exact[:3], pytest.approx(exact[3], rel=0.03))


def test_quantiles_are_observed_sizes_within_rank_tolerance(spark):
    rng = random.Random(6)
    sizes = sorted({int(rng.lognormvariate(14, 2)) for _ in range(20_000)})
    ledger_df = frame(spark, LEDGER, [load(1, "a", size=size) for size in sizes])
    (row,) = sketches.size_quantiles(ledger_df).collect()
    assert (row.load_count, row.max_size) == (len(sizes), sizes[-1])
    for percentile in (50, 90, 99):
        rank = sizes.index(row[f"p{percentile}_size"])
        assert rank / len(sizes) == pytest.approx(percentile / 100, abs=0.005)


def test_quantiles_preserve_bigint_precision(spark):
    loads = [load(1, "a", size=2**53 + offset) for offset in (1, 3, 5)] + [
        load(2, "a__cdc/b", size=7)
    ]
    quantiles_df = sketches.size_quantiles(frame(spark, LEDGER, loads))
    assert values(quantiles_df, "p50_size", "p99_size") == [
        (7, 7),
        (2**53 + 3, 2**53 + 5),
    ]


def test_detects_hot_keys_in_high_cardinality_column(spark):
    hot_sql = "CASE WHEN id % 1000 < 300 THEN -1 WHEN id % 100000 BETWEEN 300 AND 800 THEN -2 "
    rare_sql = "WHEN id % 100000 BETWEEN 1300 AND 1698 THEN -3 ELSE id END"
    df = spark.range(1_000_000).selectExpr(f"{hot_sql}{rare_sql} key")
    actual = values(sketches.hot_keys(df, "key"))
    assert actual == [
        (-2, pytest.approx(5_010, abs=1_000), 1_000_000),
        (-1, pytest.approx(300_000, abs=1_000), 1_000_000),
    ]


def test_version_bloom_filter_is_compact_with_no_false_negatives(
    spark, state, tmp_path
):
    versions_df = spark.range(400_000).select(
        "id",
        F.concat(F.lit("incoming/"), F.col("id") % 1000).alias("s3_key"),
        F.expr("TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id)").alias(
            "s3_modified"
        ),
    )
    versions_df.where("id < 200000").write.parquet(str(tmp_path / "ledger"))
    summaries.store_version_filter(state.adopt({LEDGER: str(tmp_path / "ledger")}))
    matched_df = summaries.apply_version_filter(state.reopen(), versions_df).where(
        "maybe_known"
    )
    assert matched_df.where("id < 200000").count() == 200_000
    assert matched_df.where("id >= 200000").count() < 2_000
    filter_files = tmp_path.glob("state/version_filter/*/*.parquet")
    assert sum(path.stat().st_size for path in filter_files) < 4 * 200_000


def test_sample_is_uniform_deterministic_and_deduplicated(spark):
    df = spark.range(40_000).selectExpr(
        "greatest(id div 50, 400) AS value",
        "'s' AS snapshot",
        "string(id % 50) AS identifier",
    )
    df = df.union(
        spark.sql("VALUES (1, 's', 'few'), (1, 's', 'few'), (NULL, 's', 'few')")
    )
    sample = values(row_checks.sample_per_file(df))
    assert sample == values(row_checks.sample_per_file(df.orderBy(F.rand(1))))
    assert len(set(sample)) == len(sample)
    assert Counter(row[2] for row in sample) == {"few": 2} | dict.fromkeys(
        map(str, range(50)), 20
    )
    assert mean(row[0] for row in sample if row[2] != "few") == pytest.approx(
        599.5, abs=15
    )


def test_duration_model_beats_median_baseline_and_saves_metrics(
    spark, data_dir, tmp_path
):
    export_dir = str(data_dir / "sf0.1")
    rows = estimates.predict_run_duration(
        spark, export_dir, model_folder=str(tmp_path)
    ).collect()
    features_df = run_models.build_duration_features(Export(spark, export_dir)[RUNS])
    median = run_models.median_duration_seconds(
        features_df.where("started_at < '2024-01-22'")
    )
    model_mae = mean(abs(row.predicted_seconds - row.actual_seconds) for row in rows)
    baseline_mae = mean(abs(median - row.actual_seconds) for row in rows)
    assert model_mae < 0.6 * baseline_mae
    assert json.loads((tmp_path / "figures.json").read_text()) == {
        "errors": pytest.approx({"model": model_mae, "baseline": baseline_mae}),
        "is_constant": False,
    }


def test_duration_model_is_robust_to_outliers(spark):
    history = [
        run(
            n,
            "SUCCEEDED",
            *[entry(1, "a")] * (1 + n % 9),
            stopped_at=at(11, 0, seconds),
        )
        for n in range(90)
        for seconds in [(40 + 10 * (n % 9)) * (20 if n % 20 == 0 else 1)]
    ]
    features_df = run_models.build_duration_features(frame(spark, RUNS, history))
    scored_df = run_models.predict_duration(
        run_models.fit_duration_model(features_df), features_df
    )
    for load_count, seconds in values(scored_df, "load_count", "predicted_seconds"):
        assert seconds == pytest.approx(30 + 10 * load_count, abs=5)


def test_failed_runs_get_higher_risk_scores(spark, data_dir):
    rows = estimates.predict_run_failure(spark, str(data_dir / "sf0.1")).collect()
    failed, succeeded = (
        [row.risk for row in rows if row.failed is label] for label in (True, False)
    )
    assert all(0 <= row.risk <= 1 for row in rows)
    assert mean(a > b for a in failed for b in succeeded) > 0.8


def test_model_trained_without_failures_predicts_zero_risk(spark):
    history_df = frame(spark, RUNS, [run(1, "SUCCEEDED", entry(1, "a"))])
    features_df = run_models.build_failure_features(history_df)
    scored_df = run_models.predict_failure(
        run_models.fit_failure_model(features_df), features_df
    )
    assert values(scored_df, "risk") == [0.0]
    assert run_models.compute_roc_auc(scored_df) is None


def test_forecast_beats_per_table_mean_baseline(spark, data_dir):
    export = Export(spark, str(data_dir / "sf0.1"))
    rows = estimates.forecast_change_files(spark, export.folder).collect()
    history_df = arrivals.count_daily_change_files(
        export[LISTING], export[REGISTRY], date(2024, 1, 1), date(2024, 2, 15)
    )
    averages = dict(history_df.groupBy("table_id").avg("actual_files").collect())
    error = sum(abs(row.predicted_files - row.actual_files) for row in rows)
    assert error < 0.8 * sum(
        abs(averages[row.table_id] - row.actual_files) for row in rows
    )


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(42)]

    def run_forecast(future_count):
        train = [(1, day, 10 if day.weekday() > 4 else 100) for day in days[:35]]
        rows = [
            *train,
            *((1, day, future_count) for day in days[35:]),
            *((2, d, 0) for d in days),
        ]
        daily_df = create_local_dataframe(
            spark, rows, "table_id int, day date, actual_files bigint"
        )
        forecast_df = arrivals.forecast(daily_df, days[34])
        return [
            row[2] for row in values(forecast_df, "table_id", "day", "predicted_files")
        ]

    assert run_forecast(0) == pytest.approx(run_forecast(9_999))
    assert run_forecast(0) == pytest.approx([100] * 5 + [10] * 2 + [0] * 7)
