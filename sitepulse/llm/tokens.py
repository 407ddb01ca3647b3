"""Public tokenizers, opened from their files inside tasks.

Library functions take the path of a tokenizer file, which every executor
must be able to read. Without one they look in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import json
import os

import tiktoken

#: How byte-level BPE splits a text before it merges: contractions, letters, digits, other marks, white space.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(path: str | None, name: str) -> str:
    """``path``, or the file ``name`` in the folder of tokenizers."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def _spelled_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: itself if printable, else the next free letter from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_tokens(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of a byte-level BPE file: ordinary tokens by their bytes, and special ones by their text."""
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    letters = _spelled_bytes()
    special = {t["content"]: t["id"] for t in held["added_tokens"] if t["special"]}
    ordinary = {t: i for t, i in held["model"]["vocab"].items() if t not in special}
    return {bytes(letters[c] for c in token): i for token, i in ordinary.items()}, special


def byte_encoding(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE file whose ids are in the order of its merges."""
    ranks, special = byte_tokens(path)
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLITS, mergeable_ranks=ranks, special_tokens=special)
