"""Load vocabulary files. Vocabularies are serialized with the tasks, so executors need no files."""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from quayside.llm.tokens.merging import MergeRules
from quayside.llm.tokens.splitting import Splitter
from quayside.llm.tokens.vocabulary import (
    Vocabulary,
    SingleTokenLookup,
    find_single_tokens,
)

# Pre-tokenization patterns for byte-level vocabularies and those with an end-of-word suffix.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizer and pre-tokenizer steps of the two supported tokenizer.json variants.
_BYTE_LEVEL_PIPELINE = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_PIPELINE = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

# This byte never occurs in UTF-8, so it distinguishes special tokens from regular pre-tokens.
_SPECIAL_TOKEN_MARKER = b"\xff"


def get_vocabulary_path(name: str, directory: str | Path | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def read_tiktoken_ranks(path: str | Path) -> Vocabulary:
    """Load a ``.tiktoken`` file as a vocabulary that matches tiktoken without special tokens.

    A token's rank is its id, and any two tokens that concatenate to it merge at that rank. A
    pre-token listed in the file is a single token by definition.
    """
    fields = Path(path).read_bytes().split()
    ids = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }
    merges = [
        (ids[token[:split_index]], ids[token[split_index:]], rank, rank)
        for token, rank in ids.items()
        for split_index in range(1, len(token))
        if token[:split_index] in ids and token[split_index:] in ids
    ]
    byte_ids = [ids[bytes([byte])] for byte in range(256)]
    # This regex engine has the same Unicode tables as tiktoken. Newer tables match more letters.
    pre_tokenizer = Split(Regex(BYTE_LEVEL_PATTERN), "isolated")
    return Vocabulary(
        Splitter(
            lambda chunk: [
                piece.encode() for piece, _ in pre_tokenizer.pre_tokenize_str(chunk)
            ]
        ),
        MergeRules(merges, byte_ids, byte_ids),
        SingleTokenLookup(ids),
        _build_token_bytes_array({rank: token for token, rank in ids.items()}),
    )


def read_tokenizer(path: str | Path) -> Vocabulary:
    """Load a ``tokenizer.json`` file as a vocabulary that matches the tokenizers library.

    Special tokens are never added, but are recognized when they appear in the text. Only byte-level
    BPE and lowercased BPE with an end-of-word suffix are supported; other variants are rejected.
    """
    return _parse_tokenizer(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=4)
def _parse_tokenizer(tokenizer_json: str) -> Vocabulary:
    """Parse a tokenizer config. Cached per process, since finding single tokens takes seconds."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    is_word_pipeline = _uses_word_pipeline(config)
    ids = model["vocab"]
    word_suffix = model["end_of_word_suffix"] or ""

    alphabet = _ByteAlphabet()
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    rules = MergeRules(
        [(ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)],
        [ids[char] for char in alphabet.letters],
        [ids[char + word_suffix] for char in alphabet.letters],
    )
    bytes_by_id = {
        token_id: token.encode() for token, token_id in special_tokens.items()
    }
    special_lookup = {
        _SPECIAL_TOKEN_MARKER + token_bytes: token_id
        for token_id, token_bytes in bytes_by_id.items()
    }
    words = []
    for token in ids.keys() - special_tokens.keys():
        bytes_by_id[ids[token]] = token_bytes = alphabet.to_bytes(
            token.removesuffix(word_suffix)
        )
        if token.endswith(word_suffix) and token_bytes:
            words.append(token_bytes)
            bytes_by_id[ids[token]] += b" " if word_suffix else b""
    return Vocabulary(
        _build_library_splitter(
            Tokenizer.from_str(tokenizer_json), list(special_tokens), is_word_pipeline
        ),
        rules,
        SingleTokenLookup(special_lookup | find_single_tokens(words, rules)),
        _build_token_bytes_array(bytes_by_id),
    )


class _ByteAlphabet:
    """Byte-to-Unicode mapping: visible characters map to themselves, the rest to U+0100 onwards."""

    def __init__(self) -> None:
        substitutes = map(chr, range(256, 512))
        latin1_chars = map(chr, range(256))
        self.letters = [
            c if c.isprintable() and c != " " else next(substitutes)
            for c in latin1_chars
        ]
        self._bytes = {ord(char): byte for byte, char in enumerate(self.letters)}

    def to_bytes(self, token: str) -> bytes:
        return token.translate(self._bytes).encode("latin-1")


def _uses_word_pipeline(config: dict) -> bool:
    """Return whether ``config`` uses the word pipeline rather than the byte-level one.

    Raises ``ValueError`` for anything else, since chunking relies on how these two pipelines split.
    """
    steps = []
    for section, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if config[section]:
            steps += config[section].get(steps_key, [config[section]])
    steps = [
        {key: step[key] for key in step.keys() - {"trim_offsets"}} for step in steps
    ]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        steps not in (_BYTE_LEVEL_PIPELINE, _WORD_PIPELINE)
        or config["model"]["type"] != "BPE"
        or any(map(config["model"].get, unsupported_options))
        or any(
            " " in t["content"] or any(map(t.get, unsupported_flags))
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(
            "only plain byte-level BPE and BPE with word ends are supported"
        )
    return steps == _WORD_PIPELINE


def _build_library_splitter(
    tokenizer: Tokenizer, special_tokens: list[str], is_word_pipeline: bool
) -> Splitter:
    """Build a splitter from the library's own steps, since its Unicode tables define the result."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    alphabet = _ByteAlphabet()
    longest_first = sorted(special_tokens, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )

    def split_chunk(chunk: str) -> list[bytes]:
        pretokens = []
        for index, part in enumerate(special_pattern.split(chunk)):
            if index % 2:
                pretokens.append(_SPECIAL_TOKEN_MARKER + part.encode())
                continue
            part = normalizer.normalize_str(part) if normalizer else part
            pretokens += [
                alphabet.to_bytes(p) for p, _ in pre_tokenizer.pre_tokenize_str(part)
            ]
        return pretokens

    return Splitter(split_chunk, is_word_pipeline, "".join(special_tokens).encode())


def _build_token_bytes_array(bytes_by_id: dict[int, bytes]) -> pa.BinaryArray:
    return pa.array(map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.binary())
