"""Count tokens without materializing token ids.

When a tokenizer file is loaded, BPE runs once on every vocabulary entry to find those that encode
to a single token. Tasks count these pre-tokens as one token and run BPE only on the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import apply_in_slices
from quayside.llm.documents import sanitized_text, with_struct_fields
from quayside.llm.tokens.vocabulary import Vocabulary


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 2048
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` columns for each document's full text.

    Null or empty texts have zero bytes and tokens. Exactly ``limit`` tokens is within the limit.
    """
    counts = F.struct(
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        apply_in_slices(vocabulary.count, sanitized_text(), "long").alias("n_tokens"),
    )
    return with_struct_fields(docs, counts).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
