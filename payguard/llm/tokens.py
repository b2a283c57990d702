"""Byte-level BPE inside tasks, with the ids of a `tokenizers` vocabulary file."""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np

#: How byte-level BPE cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: `tiktoken` runs out of stack on white space much longer than this.
LONGEST_SPACE = 10_000


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int], str]:
    """Ids of the byte strings and of the special tokens in a byte-level BPE file whose ids follow its merges, and the file's text.

    Such files write a byte as the character of its number if that is printable, and the n-th other
    byte as character 256 + n.
    """
    with open(path, encoding="utf-8") as file:
        content = file.read()
    model = json.loads(content)
    special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}, special, content


def encoder(ranks: dict[bytes, int], special: dict[str, int], content: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian unsigned 32-bit numbers.

    A special token written in a text gets its own id, as `tokenizers` gives it by default.  Texts with
    very long white space are left to `tokenizers` itself, which is slower and has no such limit.
    """
    import tiktoken
    from tokenizers import Tokenizer

    vocabulary = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    plain = []

    def encode(text: str) -> bytes:
        if max(map(len, re.findall(r"\s{100,}", text)), default=0) <= LONGEST_SPACE:
            ids = vocabulary.encode(text, allowed_special="all")
        else:
            plain[:] = plain or [Tokenizer.from_str(content)]
            ids = plain[0].encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    return encode
