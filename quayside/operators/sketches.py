"""Sketch-based approximations for queries whose exact result would require a full-table shuffle."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import coalesce_zero, quote_identifier
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import exact_percentiles
from quayside.schemas import PARTITION_COLUMNS, VERSION_KEY
from quayside.workspace import checkpoint_with_metrics

# 2^14 registers take at most 16 KiB and give a standard error of 0.8%.
_HLL_LG_K = 14
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000
# Allocating 16 filter bits per load and setting 6 gives a false positive rate of about 0.4%.
_LOADS_PER_WORD = 4
_BITS_PER_LOAD = 6


def build_key_sketches(rows: DataFrame, key: str) -> DataFrame:
    """Return the ``row_count`` and a HyperLogLog ``sketch`` of each partition's non-null keys."""
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(key, _HLL_LG_K).alias("sketch"),
        )
    )


def distinct_key_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct keys per file, snapshot and table from ``build_key_sketches`` output."""
    level = (
        F.when(F.grouping("snapshot") == 1, "table")
        .when(F.grouping("identifier") == 1, "snapshot")
        .otherwise("file")
    )
    return (
        sketches.rollup(*PARTITION_COLUMNS)
        .agg(
            level.alias("level"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_ids"),
        )
        .select("level", *PARTITION_COLUMNS, "row_count", "approx_ids")
        .fillna("")
    )


def size_quantiles(
    ledger: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate file size quantiles per feed. Each estimate is a size observed in that feed.

    The sketch stores doubles, so feeds whose sizes could lose precision use exact percentiles.
    """
    feed_keys = ["table_id", "is_cdc"]
    percentiles_by_name = {f"p{percent}_size": percent for percent in percentiles}
    approx_sizes = F.percentile_approx(
        "s3_size", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    estimates, metrics = checkpoint_with_metrics(
        ledger.groupBy(*feed_keys).agg(
            F.count("*").alias("load_count"),
            F.max("s3_size").alias("max_size"),
            *(
                approx_sizes[index].alias(name)
                for index, name in enumerate(percentiles_by_name)
            ),
            (F.count_if(~F.col("s3_size").between(-(2**53), 2**53)) > 0).alias(
                "is_huge"
            ),
        ),
        huge=F.count_if("is_huge"),
    )
    if metrics["huge"]:
        fallback_feeds = estimates.where("is_huge").drop(*percentiles_by_name)
        fallback_loads = lookup_join(ledger, fallback_feeds, feed_keys, "left_semi")
        exact_sizes = exact_percentiles(
            fallback_loads, feed_keys, "s3_size", **percentiles_by_name
        )
        exact_stats = fallback_feeds.join(exact_sizes.drop("value_count"), feed_keys)
        estimates = estimates.where(~F.col("is_huge")).unionByName(exact_stats)
    return estimates.drop("is_huge")


def hot_keys(rows: DataFrame, key: str, min_fraction: float = 0.005) -> DataFrame:
    """Return every key with a frequency above ``min_fraction``, and none below 80% of it.

    Uses a single-pass frequent-items sketch with a frequency error below ``min_fraction / 10``.
    """
    top_k = math.ceil(2 / min_fraction)
    max_items_tracked = math.ceil(50 / min_fraction)
    frequent_items = F.expr(
        f"approx_top_k({quote_identifier(key)}, {top_k}, {max_items_tracked})"
    )
    return (
        rows.where(F.col(key).isNotNull())
        .agg(frequent_items.alias("frequent"), F.count("*").alias("total_rows"))
        .select(F.inline("frequent").alias(key, "approx_rows"), "total_rows")
        .where(F.col("approx_rows") > F.col("total_rows") * (0.9 * min_fraction))
    )


def bloom_filter_word_count(load_count: int) -> int:
    """Return the number of 64-bit words the Bloom filter needs for ``load_count`` loads."""
    return load_count // _LOADS_PER_WORD + 1


def _bloom_word_and_mask(word_count: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for a version."""
    word_index = F.pmod(F.xxhash64(*VERSION_KEY), F.lit(word_count))
    mask_hash = F.xxhash64(F.lit("bits"), *VERSION_KEY)
    one = F.lit(1).cast("bigint")
    bits = [
        F.call_function(
            "shiftleft", one, F.shiftright(mask_hash, 6 * n).bitwiseAND(63).cast("int")
        )
        for n in range(_BITS_PER_LOAD)
    ]
    return word_index, reduce(lambda left, right: left.bitwiseOR(right), bits)


def build_version_bloom_filter(ledger: DataFrame, word_count: int) -> DataFrame:
    """Build a blocked Bloom filter of ledger versions as a DataFrame of ``word`` and ``bits``.

    As a DataFrame, the filter is built and probed in parallel and need not fit on a single node.
    """
    word_index, mask = _bloom_word_and_mask(word_count)
    return ledger.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))


def probe_version_bloom_filter(
    versions: DataFrame, bloom_filter: DataFrame, word_count: int
) -> DataFrame:
    """Add ``maybe_known``, which is false only for versions definitely absent from the ledger."""
    word_index, mask = _bloom_word_and_mask(word_count)
    has_all_bits = coalesce_zero("bits").bitwiseAND(F.col("_wanted")) == F.col(
        "_wanted"
    )
    return (
        versions.withColumns({"word": word_index, "_wanted": mask})
        .join(bloom_filter, "word", "left")
        .select(*versions.columns, has_all_bits.alias("maybe_known"))
    )
