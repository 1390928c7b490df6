"""Vectorised word hashing of whole texts with numpy.

A text is handled as its UTF-8 bytes. A 256-entry table says which bytes
belong to words, and each word gets a 64-bit polynomial hash computed for all
words at once, so no Python object is made per word. Values are the same in
every process.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)


def byte_table(is_member) -> np.ndarray:
    """Boolean table over the 256 byte values."""
    return np.fromiter((is_member(b) for b in range(256)), dtype=bool, count=256)


#: Bytes outside ASCII white space (space and U+0009 to U+000D).
NOT_SPACE = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = byte_table(lambda b: b >= 0x80 or chr(b).isalnum())


def text_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes of ``text``; NULL counts as empty."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def word_spans(data: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the maximal runs of member bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = members[data]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans follow one another and are not empty."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    longest = int((ends - starts).max())
    powers = np.full(longest, _MULTIPLIER, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):  # blocks of about a megabyte keep the temporary arrays small
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES)))
        lengths = ends[first:last] - starts[first:last]
        begins = np.cumsum(lengths) - lengths
        within = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
        chosen = data[np.repeat(starts[first:last], lengths) + within]
        out[first:last] = np.add.reduceat(_BYTE_VALUES[chosen] * powers[within], begins)
        first = last
    return mix(out)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive word hashes, in order; empty when there are fewer."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        total = total * _MULTIPLIER + words[k : k + count]
    return mix(total)
