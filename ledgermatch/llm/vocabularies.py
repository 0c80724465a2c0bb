"""Load the vocabulary files of public tokenizers."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Sequence
from pathlib import Path

import tiktoken

# Byte-level BPE pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
PRE_TOKEN_PATTERN = (
    r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)

# The regex engine overflows its stack on about a million whitespace characters followed by more text.
# All but the last character of such a run form one pre-token, so splitting there does not change the tokens.
MAX_UNSPLIT_CHARS = 100_000
BEFORE_LAST_SPACE = re.compile(r"(?<=[^\S\x1c-\x1f])(?=[^\S\x1c-\x1f][\S\x1c-\x1f])")


def resolve_vocabulary_file(path: str | None, default_name: str) -> str:
    """Return `path`, falling back to `default_name` in the `TOKENIZER_DIR` directory."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)


def load_byte_encoding(
    ranks_file: str | None = None, markers: Sequence[str] = ()
) -> tiktoken.Encoding:
    """Load a byte-level BPE encoding from a ranks file. Special tokens in `markers` get the next available ids."""
    lines = (
        Path(resolve_vocabulary_file(ranks_file, "byte_bpe_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    special_tokens = {
        marker: token_id
        for token_id, marker in enumerate(markers, max(ranks.values()) + 1)
    }
    return tiktoken.Encoding(
        "byte_bpe",
        pat_str=PRE_TOKEN_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def encode_plain(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Encode text of any length to token ids, treating special tokens as plain text."""
    if len(text) <= MAX_UNSPLIT_CHARS:
        return encoding.encode_ordinary(text)
    return [
        token_id
        for chunk in BEFORE_LAST_SPACE.split(text)
        for token_id in encoding.encode_ordinary(chunk)
    ]
