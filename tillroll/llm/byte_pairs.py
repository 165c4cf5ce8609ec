"""Byte-level tokenizers read from their JSON files."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import tiktoken

#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes follow from
    U+0100 on in their own order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def byte_level_encoding(path: str | None = None) -> tiktoken.Encoding:
    """The encoding that the tokenizer file ``path`` describes.

    The default is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    Special tokens' names inside a text are ordinary text.  Merges must be numbered in
    the order in which they apply, which lets the ids serve as ranks.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        found = json.load(file)
    letters, special = byte_letters(), {t["content"] for t in found["added_tokens"]}
    vocabulary, merges = found["model"]["vocab"], found["model"]["merges"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    if merged != sorted(merged):
        raise ValueError("merges are not numbered in their order")
    ranks = {bytes(letters[c] for c in piece): i for piece, i in vocabulary.items() if piece not in special}
    return tiktoken.Encoding(path or "byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
