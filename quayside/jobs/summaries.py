"""Persisted sketches and Bloom filters that answer queries without scanning the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators import sketches
from quayside.schemas import LEDGER, PARTITION_COLUMNS, Table
from quayside.sources.state import StateStore

KEY_SKETCHES = Table(
    "key_sketches",
    {
        **dict.fromkeys(PARTITION_COLUMNS, "string"),
        "row_count": "bigint",
        "sketch": "binary",
    },
    key=PARTITION_COLUMNS,
)
VERSION_FILTER = Table(
    "version_filter", dict.fromkeys(("word", "bits", "words"), "bigint")
)


def store_key_sketches(state: StateStore, df: DataFrame, key_column: str) -> None:
    """Upsert a key sketch for each partition in ``df``, leaving other partitions unchanged."""
    state.commit(upsert={KEY_SKETCHES: sketches.build_key_sketches(df, key_column)})


def estimate_distinct_keys(state: StateStore) -> DataFrame:
    return sketches.distinct_key_estimates(state.read(KEY_SKETCHES))


def store_version_filter(state: StateStore) -> None:
    """Store a Bloom filter of the ledger's versions, using about three bytes per load."""
    ledger = state.read(LEDGER)
    num_words = sketches.bloom_filter_word_count(ledger.count())
    bloom_filter = sketches.build_version_bloom_filter(
        ledger, num_words
    ).sortWithinPartitions("word")
    state.commit(
        replace={VERSION_FILTER: bloom_filter.withColumn("words", F.lit(num_words))}
    )


def apply_version_filter(state: StateStore, versions: DataFrame) -> DataFrame:
    """Add a ``maybe_known`` column using only the stored Bloom filter."""
    if not state.has(VERSION_FILTER):
        raise LookupError(f"no version filter is stored in {state.root}")
    bloom_filter = state.read(VERSION_FILTER)
    (num_words,) = bloom_filter.select("words").first() or (1,)
    return sketches.probe_version_bloom_filter(versions, bloom_filter, num_words)
