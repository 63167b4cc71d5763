"""A byte-pair vocabulary, as tasks use it on Arrow batches."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    build_list_array,
    lengths_to_offsets,
)
from quayside.llm.tokens.merging import MergeRules
from quayside.llm.tokens.splitting import Splitter, interleave_by_mask

_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class SingleTokenLookup:
    """The pre-tokens that are known to be one token, and so need no merging."""

    def __init__(self, ids: Mapping[bytes, int]) -> None:
        self._pretokens = pa.array(list(ids), pa.binary())
        self._ids = pa.array(list(ids.values()), pa.int32())

    def find(self, pretokens: pa.BinaryArray) -> tuple[np.ndarray, pa.Int32Array]:
        """Marks the pre-tokens that are one token, and gives the ids of these."""
        places = pc.index_in(pretokens, self._pretokens)
        return places.is_valid().to_numpy(zero_copy_only=False), self._ids.take(
            places.drop_null()
        )


def find_single_tokens(candidates: list[bytes], rules: MergeRules) -> dict[bytes, int]:
    """The candidates that merge into a single token, with its id.

    Being in the vocabulary does not prove it: an earlier merge may cut across the two halves that
    a token is made from.
    """
    encoded = rules.apply(pa.array(candidates, pa.binary())).to_pylist()
    return {word: ids[0] for word, ids in zip(candidates, encoded) if len(ids) == 1}


@dataclass(frozen=True)
class Vocabulary:
    """``spellings`` holds the bytes of each token by id. All of it takes a few megabytes."""

    splitter: Splitter
    rules: MergeRules
    whole: SingleTokenLookup
    spellings: pa.BinaryArray

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text."""
        split = self.splitter.split(texts)
        is_whole, whole_ids = self.whole.find(split.pretokens)
        merged = self.rules.apply(split.pretokens.filter(~is_whole))
        single = build_list_array(whole_ids, np.arange(len(whole_ids) + 1))
        return split.joined(interleave_by_mask(is_whole, single, merged))

    def count(self, texts: pa.Array) -> pa.Int64Array:
        """The number of tokens in each text, without laying out its ids."""
        split = self.splitter.split(texts)
        is_whole, _ = self.whole.find(split.pretokens)
        counts = np.ones(len(is_whole), np.int64)
        counts[~is_whole] = self.rules.apply(
            split.pretokens.filter(~is_whole)
        ).value_lengths()
        return pa.array(split.totals(counts))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each list of ids spells. A null or unknown id spells U+FFFD."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        known = pa.array(flat, mask=(flat < 0) | (flat >= len(self.spellings)))
        data, offsets = flatten_binary_array(
            self.spellings.take(known).fill_null(_REPLACEMENT_CHAR_BYTES)
        )
        return build_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
