"""Encode documents to token ids and decode them back. Neither operation requires a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from quayside.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    apply_in_slices,
    flatten_list_array,
    build_list_array,
)
from quayside.llm.documents import sanitized_text, with_struct_fields
from quayside.llm.tokens.vocabulary import Vocabulary

# Packed ids are little-endian uint32 values, which a trainer can memory-map without parsing.
PACKED_ID_DTYPE = np.dtype("<u4")


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, as an array or as binary if ``packed``.

    Null or empty texts produce no ids. Each text is encoded as one sequence, regardless of length.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return _pack_ids(ids) if packed else ids

    ids = apply_in_slices(
        encode, sanitized_text(), "binary" if packed else "array<int>"
    )
    return with_struct_fields(docs, F.struct(ids.alias("ids")))


def decode_documents(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` column, either packed or an array, into a binary ``decoded`` column.

    The output is binary because a token boundary can fall inside a multi-byte character. Null
    ``ids`` decode to empty bytes, and a null or unknown id decodes to U+FFFD.
    """
    packed = df.schema["ids"].dataType == BinaryType()

    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(_unpack_token_ids(ids) if packed else ids)

    return with_struct_fields(
        df, F.struct(apply_in_slices(decode, F.col("ids"), "binary").alias("decoded"))
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add packed ``ids`` and their ``decoded`` bytes in one pass, for round-trip validation."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _pack_ids(vocabulary.encode(texts))
        decoded = vocabulary.decode(_unpack_token_ids(ids))
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return with_struct_fields(
        docs,
        apply_in_slices(round_trip, sanitized_text(), "ids binary, decoded binary"),
    )


def _pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    values, offsets = flatten_list_array(ids)
    return build_binary_array(values.astype(PACKED_ID_DTYPE), offsets)


def _unpack_token_ids(ids: pa.Array) -> pa.ListArray:
    data, offsets = flatten_binary_array(ids)
    if (offsets % PACKED_ID_DTYPE.itemsize).any():
        raise ValueError(f"packed ids take {PACKED_ID_DTYPE.itemsize} bytes each")
    return build_list_array(
        data.view(PACKED_ID_DTYPE).astype(np.int32), offsets // PACKED_ID_DTYPE.itemsize
    )
