"""Encode text as token ids using a Hugging Face ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import count
from pathlib import Path

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization pattern for byte-level BPE. Merges never cross pre-token boundaries.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A pre-token never continues from non-whitespace into whitespace, so it is safe to split there.
_SAFE_SPLIT_PATTERN = re.compile(r"\S(?=[ \n])")
_CHUNK_CHARS = 100_000


class TextEncoder:
    """Encodes text without adding special tokens, truncating or padding.

    Plain byte-level BPE vocabularies use ``tiktoken``, which produces the same ids about eight times
    as fast. All other tokenizers fall back to the ``tokenizers`` library.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._ranked = _to_tiktoken_encoding(json.loads(definition))

    def encode(self, text: str) -> np.ndarray:
        if self._ranked is None:
            return self._encode_generally(text)
        return np.concatenate(
            [self._encode_passage(chunk) for chunk in _chunk_text(text)], dtype=ID_TYPE
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_passage(self, chunk: str) -> np.ndarray:
        if len(chunk) > 2 * _CHUNK_CHARS:
            # A very long run of whitespace would overflow the stack in tiktoken's regex engine.
            return self._encode_generally(chunk)
        return self._ranked.encode_to_numpy(chunk, allowed_special="all")

    def _encode_generally(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )


def read_tokenizer_json(tokenizer_file: str | None = None) -> str:
    """Read a tokenizer JSON file, defaulting to the byte-level tokenizer in ``$TOKENIZER_DIR``."""
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return path.read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker."""
    return TextEncoder(definition)


def _chunk_text(text: str) -> Iterator[str]:
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + _CHUNK_CHARS):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def _to_tiktoken_encoding(definition: dict) -> Encoding | None:
    """Convert a tokenizer to ``tiktoken``. Return None unless it is plain byte-level BPE with ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return None
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    vocabulary = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    merged_ids = [
        vocabulary["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)) or len(vocabulary) != 256 + len(
        merged_ids
    ):
        return None
    # Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points starting at U+0100.
    remapped_bytes = (
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    )
    to_latin1 = dict(zip(count(0x100), remapped_bytes))
    ranks = {
        token.translate(to_latin1).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
    }
    return Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
