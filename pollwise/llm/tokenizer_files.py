"""Reading public tokenizer files."""

from __future__ import annotations

import base64
import os
from pathlib import Path

#: How byte-level vocabularies split a text before merging: contractions,
#: then letters, digits and other signs with one space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in order of rank: lines of a base64 token and its rank."""
    lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    tokens = [b""] * (1 + max(int(rank) for _, rank in lines))
    for token, rank in lines:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens
