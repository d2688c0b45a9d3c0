"""Encode text as token ids using a ``tokenizers`` JSON definition.

Plain byte-level BPE runs on ``tiktoken`` with the same vocabulary, which produces identical ids
several times faster.
"""

import json
import os
from pathlib import Path

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in the
# vocabulary. The remaining bytes map, in order, to code points starting at 256.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}

# tiktoken takes quadratic time, or overflows its stack, on very long words and whitespace runs.
_MAX_FAST_PATH_RUN_BYTES = 2_000


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class Encoder:
    """Encodes text as token ids without truncating or adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._fast = _to_tiktoken_encoding(json.loads(definition))
        self._general: Tokenizer | None = None

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text`` as a uint32 array."""
        if self._fast and _longest_run_bytes(text) <= _MAX_FAST_PATH_RUN_BYTES:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _to_tiktoken_encoding(definition: dict) -> Encoding | None:
    """Convert plain byte-level BPE with ids in merge order to ``tiktoken``, else return None."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition["added_tokens"]
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition.get("normalizer")
        or model.get("dropout")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        return None
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES), start=256)
    )
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    return Encoding(
        "ranked",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _longest_run_bytes(text: str) -> int:
    """Return the longest gap, in bytes, between spaces followed by non-space printable ASCII."""
    text_bytes = np.frombuffer(f" .{text} .".encode(), np.uint8)
    return np.diff(
        np.flatnonzero((text_bytes[:-1] == 0x20) & (text_bytes[1:] - 0x21 < 0x5E))
    ).max()
