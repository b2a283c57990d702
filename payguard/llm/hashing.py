"""64-bit hashes of words and word shingles, computed with NumPy inside tasks.

A text is lower-cased over A-Z only and cut at the ASCII white space bytes 0x20 and 0x09-0x0D, so
every other character, accented letters and non-breaking spaces included, belongs to a word.
"""

from __future__ import annotations

import hashlib

import numpy as np

SHINGLE_WORDS = 5

_SPACES = bytes([0x20, *range(0x09, 0x0E)])
_IN_WORD = bytes(0 if b in _SPACES else 1 for b in range(256))
#: Masks that keep the first 0 to 8 bytes of a little-endian 64-bit load.
_KEEP = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the public splitmix64 finaliser)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and line number (counting from 0 at each line feed) of every word, in text order."""
    raw = (text or "").encode("utf-8", "replace").lower()
    inside = np.frombuffer(b"\0" + raw.translate(_IN_WORD) + b"\0", dtype=np.int8)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[0::2], edges[1::2] - edges[0::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    loads = np.ndarray((len(raw) + 1,), dtype="<u8", buffer=raw + bytes(8), strides=(1,))
    total = lengths.astype(np.uint64) * _STEP
    total ^= loads[starts] & _KEEP[np.minimum(lengths, 8)]
    longer, done = np.flatnonzero(lengths > 8), 8
    while len(longer):
        part = mix(total[longer]) ^ (loads[starts[longer] + done] & _KEEP[np.minimum(lengths[longer] - done, 8)])
        total[longer] = part
        done += 8
        longer = longer[lengths[longer] > done]
    feeds = np.flatnonzero(np.frombuffer(raw, dtype=np.uint8) == 10)
    return mix(total), np.searchsorted(feeds, starts)


def runs(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every `size` consecutive words, in text order; fewer words make one shingle."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    total = hashes[:count] + np.uint64(size)
    for k in range(1, size):
        total *= _STEP
        total += hashes[k:k + count]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def digest(tokens: np.ndarray) -> int:
    """Signed 64-bit digest of a sorted token set: equal sets, and only they, share it."""
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)
