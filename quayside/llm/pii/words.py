"""Tokenize texts into words, and classify the words and the gaps between them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import build_binary_array, flatten_binary_array, concat_ranges

# Cue words in four languages, which help label the word itself or the words that follow it.
CUES = {
    "none": "",
    "title": "mr mrs ms miss dr prof mme mlle monsieur madame herr frau señor señora sra",
    "greeting": "dear hello hi hey bonjour hallo lieber liebe hola estimado estimada",
    "closing": "regards sincerely cheers thanks cordialement grüße saludos",
    "naming": "name named author signed contact patient nom nombre",
    "account": "user username login handle benutzer utilisateur usuario",
    "credential": (
        "password passwd pwd passphrase secret token key apikey bearer passwort contraseña"
    ),
    "key_prefix": "ghp gho glpat sk xoxb xoxp",
    "numbering": "phone tel mobile fax ssn passport telefon téléphone teléfono",
    "copula": "is was ist est es",
    "anyone": "all colleague customer everyone friend friends madam reader sir team there us world",
    "given_name": (
        "adam ahmed alice amanda andrew anna barbara bob brian carlos carmen charles christopher "
        "daniel david elizabeth emily emma fatima george isabel jacques james jane javier jennifer "
        "jessica john jose josé joseph juan julia jürgen karen kevin klaus laura linda lisa lucia "
        "maria maría marie mary matthew michael miguel mohammed nancy olivia pablo patricia paul "
        "peter philippe pierre priya richard robert sarah sophie stefan steven susan thomas "
        "william wolfgang"
    ),
}

# Order matters: the first pattern that fully matches determines a word's shape or a gap's class.
SHAPES = {
    "plain": r"[^\p{Lu}0-9]+",
    "initial": r"\p{Lu}",
    "capitalized": r"(Ma?c)?\p{Lu}[^\p{Lu}0-9]+",
    "access_key": r"A[KS]IA[0-9A-Z]{16}",
    "capitals": r"[^\p{Ll}0-9]+",
    "mixed_case": r"[^0-9]+",
    "short_number": r"[0-9]{1,3}",
    "four_digits": r"[0-9]{4}",
    "long_number": r"[0-9]+",
    "short_code": r".{1,15}",
    "long_code": r".*",
}
GAPS = {
    "space": r" ",
    "full_stop": r"\. ",
    "comma": r",\s+",
    "line": r"|(?s:.*\n.*)",
    "joiner": r"[-_./+'’]",
    "quoted_value": r"""["']?\s*[:=]\s*["']""",
    "value": r"""["']?\s*[:=]\s*""",
    "at": r".*\s@",
    "other": r".*",
}

# UTF-8 prefixes of punctuation, symbols and emoji, mapped to the character's length in bytes.
_NON_LETTER_PREFIXES = {
    b"\xc2": 2,
    b"\xe2": 3,
    b"\xe3\x80": 3,
    b"\xef\xbc": 3,
    b"\xf0\x9f": 4,
}


def is_one_of(
    class_ids: np.ndarray, classes: Mapping[str, str], *names: str
) -> np.ndarray:
    """Return a mask of the ``class_ids`` whose key in ``classes`` is one of ``names``."""
    return np.array([name in names for name in classes]).take(class_ids)


@dataclass(frozen=True)
class Words:
    """Alphanumeric tokens from a batch of texts, with byte offsets into the concatenated texts.

    Similar words share a ``key``: words that are equal ignoring case, and numbers with the same
    last four digits. Words short enough to match by chance get a key of -1.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    shape: np.ndarray
    cue: np.ndarray
    key: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, offsets = flatten_binary_array(texts)
        start, end = _find_word_boundaries(data, offsets)
        text_ids = np.arange(len(texts), dtype=np.int32).repeat(
            np.diff(start.searchsorted(offsets))
        )
        words = _extract_substrings(data, start, end).dictionary_encode()
        shape = _classify(words.dictionary, SHAPES)

        lowered = pc.utf8_lower(words.dictionary)
        cues = {
            word: i
            for i, cue_words in enumerate(CUES.values())
            for word in cue_words.split()
        }
        cue = pa.array(cues.values(), pa.int8()).take(
            pc.index_in(lowered, pa.array(list(cues)))
        )
        is_number = is_one_of(shape, SHAPES, "four_digits", "long_number")
        normalized = pc.if_else(
            is_number, pc.utf8_slice_codeunits(lowered, -4), lowered
        )
        is_short = pc.utf8_length(lowered).to_numpy() < np.where(
            pc.ascii_is_decimal(lowered), 4, 3
        )
        key = np.where(is_short, -1, normalized.dictionary_encode().indices.to_numpy())
        vocab_ids = words.indices.to_numpy().astype(np.intp)
        attributes = (
            lookup[vocab_ids] for lookup in (shape, cue.fill_null(0).to_numpy(), key)
        )
        return cls(data, offsets, start, end, text_ids, *attributes)

    def beside(
        self, values: np.ndarray, indices: np.ndarray, distance: int
    ) -> np.ndarray:
        """Return ``values[indices + distance]``, or 0 where that falls outside the word's text."""
        neighbours = indices + distance
        in_bounds = (neighbours >= 0) & (neighbours < len(values))
        in_bounds &= self.text.take(neighbours, mode="clip") == self.text[indices]
        return np.where(in_bounds, values.take(neighbours, mode="clip"), 0)

    def gaps_before(self, indices: np.ndarray) -> np.ndarray:
        """Return the class of the gap before each word. ``indices`` must be in ascending order."""
        start = np.maximum(
            self.beside(self.end, indices, -1), self.text_offsets[self.text[indices]]
        )
        return self._gaps(start, self.start[indices])

    def gaps_after(self, indices: np.ndarray) -> np.ndarray:
        end = self.beside(self.start, indices, 1)
        return self._gaps(self.end[indices], np.where(end > 0, end, self.end[indices]))

    def _gaps(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        gaps = _extract_substrings(self.data, start, end).dictionary_encode()
        return _classify(gaps.dictionary, GAPS)[gaps.indices.to_numpy()]


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = ((data | 32) - np.uint8(ord("a")) < 26) | (data - np.uint8(ord("0")) < 10)
    in_word |= data >= 128
    for prefix, length in _NON_LETTER_PREFIXES.items():
        positions = (data == prefix[0]).nonzero()[0]
        positions = positions[data[positions + len(prefix) - 1] == prefix[-1]]
        in_word[concat_ranges(positions, np.full(len(positions), length))] = False
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    return (in_word & is_boundary[:-1]).nonzero()[0], (
        in_word & is_boundary[1:]
    ).nonzero()[0] + 1


def _extract_substrings(
    data: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.StringArray:
    offsets = np.append(np.column_stack([start, end]), len(data))
    return (
        build_binary_array(data, offsets)
        .take(np.arange(0, 2 * len(start), 2))
        .view(pa.string())
    )


def _classify(values: pa.StringArray, patterns: Mapping[str, str]) -> np.ndarray:
    class_ids = np.zeros(len(values), np.int8)
    pending = np.arange(len(values))
    for class_id, pattern in enumerate(patterns.values()):
        matches = pc.match_substring_regex(values, f"^({pattern})$").to_numpy(
            zero_copy_only=False
        )
        class_ids[pending] = class_id
        values = values.filter(~matches)
        pending = pending[~matches]
    return class_ids
