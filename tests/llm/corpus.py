"""Small test datasets. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "It's  DON'T\t we'll 'tis\r\n\r\n x ",
    "café café İΣ ß ÿ x  y\x85z\x1c\x00",
    "日本語のテキスト 😀😀 1234 ١٢٣",
    "a<|endoftext|> b <|startoftext|><|ENDOFTEXT|>",
    "a" * 20_001,
    " " * 3_000 + "x",
    "word " * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "result",
    "line",
    "lines",
    "line_no",
    "place",
    "key",
    "keys",
    "cell",
    "cells",
    "chars",
    "first",
    "group",
    "count",
    "document",
    "identity",
    "fingerprint",
    "_repeats",
    "masked",
    "cut",
    "lot",
    "down",
    "across",
    "buckets",
    "rank",
    "query_id",
    "score",
    "lang_pred",
    "ids",
    "spans",
    "shard",
    "slot",
    "offset",
    "length",
    "n_tokens",
    "a.b",
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of ID, text and optional language."""
    records = [
        (i, text, *(lang or [None]), None, text and len(text) or 0)
        for i, text, *lang in rows
    ]
    return create_local_dataframe(spark, records, DOCUMENT_SCHEMA)


def edge_case_rows() -> list[tuple]:
    """Return the edge-case texts, plus a null ID, a duplicate ID and duplicate rows."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "same id"),
        (-7, "twice"),
        (-7, "twice"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne tu ra so vi"
) -> str:
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
