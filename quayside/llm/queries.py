"""Queries that run each operator with its production settings, given ``(spark, folder)``.

The folder contains the Parquet tables ``documents`` and ``embeddings``. Where an operator's output
is large, the query returns digests instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import line_dedup, packing, sharding, simhash
from quayside.llm.documents import ensure_min_partitions
from quayside.llm.language import identify
from quayside.llm.pii import tagging
from quayside.llm.pii.patterns import PATTERN_KINDS
from quayside.llm.search.approximate import approximate_neighbours
from quayside.llm.search.exact import exact_top_k
from quayside.llm.tokens import counting, encoding
from quayside.llm.tokens.files import (
    read_tiktoken_ranks,
    read_tokenizer,
    get_vocabulary_path,
)
from quayside.storage import join

NUM_SHARDS = 256
SEQUENCE_LIMITS = packing.SequenceLimits(tokens=1024)
END_OF_DOCUMENT = 2

# Brute-force DuckDB reference SQL for ``deduplicated_lines`` and ``top_inner_products``.
DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
firsts AS (
    SELECT line, length(line) AS chars, line[:9] AS head, line[-9:] AS tail,
           min([doc_id, line_no]) AS place
    FROM lines WHERE regexp_matches(line, '[^ \t-\r]') GROUP BY line),
pairs AS MATERIALIZED (
    SELECT later.line, earlier.line AS other, step,
           list_position([both_chars[1] IS DISTINCT FROM both_chars[2] FOR both_chars IN list_zip(
               string_split(earlier.line, ''), string_split(later.line, ''))], true) AS differs_at
    FROM (SELECT *, unnest([-1, 0, 1]) AS step FROM firsts) later
    JOIN firsts earlier ON earlier.chars = later.chars + step AND earlier.place < later.place
    WHERE least(earlier.chars, later.chars) >= 20
      AND (earlier.head = later.head OR earlier.tail = later.tail)),
near AS (
    SELECT line FROM pairs
    WHERE other[differs_at + (step >= 0)::int:] = line[differs_at + (step <= 0)::int:]),
judged AS (
    SELECT *, place IS NULL OR (place = [doc_id, line_no] AND line NOT IN (FROM near)) AS stays
    FROM lines LEFT JOIN firsts USING (line))
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (stays), '')
       END AS text,
       (count(*) FILTER (NOT stays))::int AS lines_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::double) FOR x IN embedding] AS vector
    FROM embeddings WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])),
scores AS (
    SELECT own.vec_id AS query_id, other.vec_id,
           list_inner_product(own.vector, other.vector)::bigint AS score
    FROM vectors own JOIN vectors other ON own.vec_id % 50 = 0 AND own.vec_id <> other.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::int AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(join(folder, "documents.parquet"))


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(join(folder, "embeddings.parquet"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded bytes."""
    vocabulary = read_tiktoken_ranks(get_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    docs = ensure_min_partitions(read_documents(spark, folder))
    return encoding.encode_and_decode(docs, vocabulary).select(
        "doc_id",
        (F.length("ids") / encoding.PACKED_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 2,048 tokens."""
    vocabulary = read_tokenizer(get_vocabulary_path("word_bpe_49k.json"))
    counts = counting.count_tokens(
        ensure_min_partitions(read_documents(spark, folder)), vocabulary
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a lookup table slot and a shard."""
    return sharding.assign_shards(
        read_documents(spark, folder), sharding.ShardTable.fill(NUM_SHARDS)
    )


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the training sequences and a checksum of its token ids."""
    vocabulary = read_tokenizer(get_vocabulary_path("byte_bpe_50k.json"))
    max_length = SEQUENCE_LIMITS.longest_piece
    chunks = packing.chunk_documents(
        ensure_min_partitions(docs), vocabulary, END_OF_DOCUMENT, max_length
    )
    chunks = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_chunks(chunks, SEQUENCE_LIMITS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the layout of all documents packed into sequences of at most 1,024 tokens."""
    return build_sequence_layout(read_documents(spark, folder))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out of training. False for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_language_model(docs: DataFrame) -> identify.LanguageModel:
    """Train a language identifier on labelled documents that have an id and are not held out."""
    return identify.fit_language_model(
        docs.where(F.col("doc_id").isNotNull() & ~is_held_out())
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    docs = read_documents(spark, folder)
    predictions = identify.identify_languages(
        ensure_min_partitions(docs), train_language_model(docs)
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    deduped = line_dedup.dedup_lines(
        read_documents(spark, folder), count_as="lines_removed"
    )
    return deduped.select("doc_id", "text", "lines_removed")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id among its near duplicates."""
    groups = simhash.near_duplicate_groups(
        ensure_min_partitions(read_documents(spark, folder))
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's pattern matches, and all spans as a string."""

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = ensure_min_partitions(read_documents(spark, folder))
    return tagging.find_personal_data(docs, tagging.default_tagger()).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours for each ``vec_id`` divisible by 20."""
    return approximate_neighbours(
        read_embeddings(spark, folder), F.col("vec_id") % 20 == 0, k=20
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 quantized inner products for each ``vec_id`` divisible by 50."""
    return exact_top_k(read_embeddings(spark, folder), F.col("vec_id") % 50 == 0, k=5)
