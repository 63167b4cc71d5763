"""Sample training excerpts for the language identification model.

Each language has the same number of hash buckets (the ``lot`` column), and the text with the lowest
hash in each bucket is selected. For a large language only very low hashes are likely to be chosen,
so the first scan filters out the rest. Shuffle size then depends on the sample, not the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.documents import sanitized_text
from quayside.session import create_local_dataframe

LETTER_PATTERN = r"\p{L}"
MAX_LANGUAGES = 512

_LEAST_HASH, _HASHES = -(2**63), 2**64


def sample_excerpts(
    labelled_df: DataFrame, max_documents: int, max_chars: int, bids_per_lot: int = 16
) -> dict[str, list[str]]:
    """Return excerpts by ``lang`` from up to ``max_documents`` texts that contain a letter.

    Each excerpt has at most ``max_chars`` characters. The first scan keeps about ``bids_per_lot``
    candidates per bucket. If a bucket gets none, for example because of heavy duplication, a second
    scan considers all of its texts, so the sample does not depend on ``bids_per_lot``.
    """
    df = labelled_df.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    df = df.where(F.col("lang").isNotNull())
    lang_counts = dict(df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(lang_counts) > min(MAX_LANGUAGES, max_documents):
        raise ValueError(
            f"over {MAX_LANGUAGES} languages, or more than the sample has rows"
        )
    if not lang_counts:
        return {}

    num_buckets = max_documents // len(lang_counts)
    text_hash = F.xxhash64("text")
    num_candidates = bids_per_lot * num_buckets
    df = df.withColumn("lot", F.pmod(text_hash, F.lit(num_buckets)))
    thresholds = [
        _LEAST_HASH + min(_HASHES * num_candidates // count, _HASHES - 1)
        for count in lang_counts.values()
    ]
    threshold = F.map_from_arrays(F.lit(list(lang_counts)), F.lit(thresholds))[
        F.col("lang")
    ]
    sampled = _winners(df.where(text_hash <= threshold), max_chars)

    prefiltered_langs = (
        lang for lang, count in lang_counts.items() if count > num_candidates
    )
    empty_buckets = [
        (lang, bucket)
        for lang in prefiltered_langs
        for bucket in range(num_buckets)
        if (lang, bucket) not in sampled
    ]
    if empty_buckets:
        empty_buckets_df = F.broadcast(
            create_local_dataframe(
                df.sparkSession, empty_buckets, "lang string, lot long"
            )
        )
        sampled |= _winners(
            df.join(empty_buckets_df, ["lang", "lot"], "left_semi"), max_chars
        )

    excerpts: dict[str, list[str]] = {}
    for (lang, _), excerpt in sorted(sampled.items()):
        excerpts.setdefault(lang, []).append(excerpt)
    return excerpts


def _winners(df: DataFrame, max_chars: int) -> dict[tuple[str, int], str]:
    """Excerpt the lowest-hash text per language and bucket, starting at a hash-derived offset."""
    num_starts = F.greatest(F.length("text") - max_chars, F.lit(0)) + 1
    excerpt = F.substr("text", 1 + F.pmod(F.hash("text"), num_starts), F.lit(max_chars))
    candidate = F.struct(F.xxhash64("text"), excerpt.alias("excerpt"))
    candidates_df = df.where(F.col("text").rlike(LETTER_PATTERN)).select(
        "lang", "lot", candidate.alias("bid")
    )
    selected_df = candidates_df.groupBy("lang", "lot").agg(F.min("bid")["excerpt"])
    return {(lang, bucket): text for lang, bucket, text in selected_df.collect()}
