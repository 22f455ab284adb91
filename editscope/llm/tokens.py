"""Token ids of whole texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os

import tiktoken

#: How a text is cut before merging; the pattern published with the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"


def ranks_file(tokenizer_dir: str | None = None) -> str:
    """The rank file in a folder of public tokenizers, by default the one named by TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def load_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """An encoder without special tokens: their strings in a text are ordinary text."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
