"""Link 64-bit fingerprints within a small Hamming distance by joining on one-wildcard signatures.

When split into ``max_distance // 2 + 1`` segments, two such fingerprints have a segment that
differs in at most one bit, and so matches once that bit is a wildcard (Zhang et al., "HmSearch",
SSDBM 2013). The segments are twice as long as exact matching would allow, which keeps false
positives rare.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.steps import checkpoint_step

BITS = 64
MAX_HAMMING_DISTANCE = 6


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 16
) -> DataFrame:
    """Return edges that connect all distinct ``fingerprint`` values within ``max_distance``.

    Candidate pairs come from a self-join on signature and are then verified. A signature shared by
    more than ``max_bucket_size`` fingerprints would produce quadratically many pairs, so those are
    linked through common neighbours instead, which yields the same connected components.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_bits must be between 0 and {MAX_HAMMING_DISTANCE}")
    masks = F.array(
        *(
            F.lit(_to_signed_long(mask)).cast("long")
            for mask in signature_masks(max_distance)
        )
    )
    signature = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    index = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    index = index.select("fingerprint", signature.alias("signature"))
    bucket_sizes = checkpoint_step(
        index.groupBy("signature").count().where(F.col("count") > 1)
    )
    candidates = checkpoint_step(index.join(bucket_sizes, "signature"))

    small_buckets = candidates.where(F.col("count") <= max_bucket_size)
    pairs = small_buckets.join(
        small_buckets.select("signature", F.col("fingerprint").alias("other")),
        "signature",
    )
    skewed = (
        candidates.where(F.col("count") > max_bucket_size)
        .select("fingerprint")
        .distinct()
    )
    edges = pairs.where(F.col("fingerprint") > F.col("other")).select(
        "fingerprint", "other"
    )
    edges = edges.union(_link_via_midpoints(skewed, max_distance))
    return edges.where(_hamming_distance("fingerprint", "other") <= max_distance)


def signature_masks(max_distance: int) -> list[int]:
    """Return each signature's bitmask: one segment with its wildcard bit cleared.

    For an even ``max_distance`` the last segment needs no wildcard: if every other segment differs
    in two bits, they already account for the full distance.
    """
    num_segments = max_distance // 2 + 1
    masks = []
    for low, high in itertools.pairwise(
        BITS * i // num_segments for i in range(num_segments + 1)
    ):
        segment_mask = (1 << high) - (1 << low)
        if high == BITS and max_distance % 2 == 0:
            masks.append(segment_mask)
        else:
            masks += [segment_mask ^ (1 << bit) for bit in range(low, high)]
    return masks


def _link_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints at a cost linear in their number, however densely they are clustered.

    Two fingerprints within ``max_distance`` have a midpoint at most half that distance from one of
    them. Every fingerprint around a midpoint is linked to the smallest one within that half radius.
    """
    midpoints = fingerprints.withColumns(
        {"midpoint": F.col("fingerprint"), "bit": F.lit(BITS)}
    )
    for _ in range((max_distance + 1) // 2):
        # Flip bits from high to low; -1 means no flip.
        lower_bits = F.sequence(F.lit(-1), F.greatest(F.col("bit") - 1, F.lit(-1)))
        midpoints = midpoints.withColumn("bit", F.explode(lower_bits))
        midpoints = midpoints.withColumn(
            "midpoint", F.expr("midpoint ^ if(bit < 0, 0L, 1L << bit)")
        )
    within_radius = midpoints.where(
        _hamming_distance("fingerprint", "midpoint") <= max_distance // 2
    )
    representatives = checkpoint_step(
        within_radius.groupBy("midpoint").agg(F.min("fingerprint").alias("other"))
    )
    edges = midpoints.join(representatives, "midpoint").where(
        F.col("fingerprint") != F.col("other")
    )
    return edges.select("fingerprint", "other")


def _hamming_distance(left: str, right: str) -> Column:
    return F.bit_count(F.col(left).bitwiseXOR(F.col(right)))


def _to_signed_long(unsigned: int) -> int:
    return unsigned - (unsigned >> (BITS - 1) << BITS)
