"""Split texts into pre-tokens, the spans that BPE merges independently.

Running the split regex over every word would cost more than all the merging. Texts are therefore
first chunked at positions where the supported patterns always split, and only the distinct chunks
in a batch are split further. Most chunks are plain words, which are already single pre-tokens.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
)

# Latin-1 letters, which are stable across Unicode versions and under NFC normalization.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class SplitTexts:
    """Texts as lists of chunks, and chunks as lists of indices into the distinct ``pretokens``."""

    pretokens: pa.BinaryArray
    chunks: pa.ListArray
    texts: pa.ListArray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per distinct pre-token) for each text."""
        for groups in (self.chunks, self.texts):
            indices, offsets = flatten_list_array(groups)
            values = np.diff(lengths_to_offsets(values.take(indices))[offsets])
        return values

    def joined(self, parts: pa.ListArray) -> pa.ListArray:
        """Concatenate ``parts`` (one list per distinct pre-token) for each text."""
        for groups in (self.chunks, self.texts):
            indices, offsets = flatten_list_array(groups)
            gathered = parts.take(indices)
            parts = build_list_array(
                gathered.values, gathered.offsets.to_numpy()[offsets]
            )
        return parts


@dataclass(frozen=True)
class Splitter:
    """Pre-tokenizer that calls ``split_chunk`` on each distinct chunk that is not a plain word.

    With ``bare_words``, plain words are lowercased and stripped of their leading space. Texts are
    never chunked between a letter and a following ``protected`` byte, keeping special tokens intact.
    """

    split_chunk: Callable[[str], list[bytes]]
    bare_words: bool = False
    protected: bytes = b""

    def split(self, texts: pa.Array) -> SplitTexts:
        data, offsets = flatten_binary_array(texts)
        chunk_offsets = self._chunk_edges(data, offsets)
        chunks = (
            build_binary_array(data, chunk_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        pretokens = self._split_chunks(chunks.dictionary)
        encoded = pretokens.values.dictionary_encode()
        return SplitTexts(
            encoded.dictionary,
            build_list_array(encoded.indices, pretokens.offsets.to_numpy()),
            build_list_array(chunks.indices, chunk_offsets.searchsorted(offsets)),
        )

    def _chunk_edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets of chunk boundaries.

        Split before a space that ends a whitespace run, and between an ASCII letter and a following
        ASCII non-letter.
        """
        is_letter = (data | 32) - np.uint8(ord("a")) < 26
        is_visible = data > 32
        ends_word = ~is_letter & (data < 128)
        for byte in _WHITESPACE_LEAD_BYTES:
            is_visible &= data != byte
        for byte in set(self.protected):
            ends_word &= data != byte
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ends_word[1:]
        is_boundary[:-2] |= (data[:-1] == 32) & is_visible[1:]
        is_boundary[offsets] = True
        return is_boundary.nonzero()[0]

    def _split_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = chunks.filter(is_plain)
        if self.bare_words:
            words = pc.utf8_lower(pc.ascii_ltrim(words, " "))
        word_pretokens = build_list_array(
            words.cast(pa.binary()), np.arange(len(words) + 1)
        )
        other_pretokens = [
            self.split_chunk(chunk) for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        return interleave_by_mask(
            is_plain, word_pretokens, pa.array(other_pretokens, word_pretokens.type)
        )


def interleave_by_mask(mask: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Interleave two arrays, taking from ``first`` where ``mask`` is true, else from ``second``."""
    positions = np.where(mask, mask.cumsum(), len(first) + (~mask).cumsum())
    return pa.concat_arrays([first, second]).take(positions - 1)
