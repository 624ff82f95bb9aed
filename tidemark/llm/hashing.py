"""Vectorised 64-bit hashes of many slices of one array at a time.

A polynomial prefix sum gives the hash of any slice from two lookups, so the words of a text, and
then the runs of words, are hashed without a Python loop. All arithmetic wraps at 2**64.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Bytes hashed at a time; longer texts are cut at white space.
BLOCK = 1 << 17

_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse from 0 to n at least, kept for the next call."""
    if not _tables or len(_tables[0][0]) <= n:
        size = 1 << max(12, n.bit_length())
        _tables[0] = tuple(
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, base, np.uint64))])
            for base in (_BASE, _INVERSE)
        )
    return _tables[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit values whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SliceHashes:
    """Hashes of slices of one array; equal slices get equal hashes anywhere, in any array."""

    def __init__(self, values: np.ndarray):
        power, self.inverse = _powers(len(values))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of ``values[start:end]`` for every pair."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of ``values[start:end]`` for every pair; equal slices get equal hashes anywhere."""
    return SliceHashes(values).of(starts, ends)


#: A random-looking value for each byte.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _block_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True, append=True))
    return slice_hashes(_BYTE_VALUES[data], edges[::2], edges[1::2]), edges[::2]


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first byte's position of each word of a UTF-8 text.

    Words are parted by ASCII white space. A text is hashed block by block.
    """
    data = np.frombuffer(text, np.uint8)
    parts, start = [], 0
    while start < len(data) or not parts:
        end = start + BLOCK
        while end < len(data) and not (gap := _IS_SPACE[data[end : end + BLOCK]]).any():
            end += BLOCK
        end = end + int(gap.argmax()) if end < len(data) else len(data)
        hashes, starts = _block_words(data[start:end])
        parts.append((hashes, starts + start))
        start = end
    return tuple(np.concatenate(x) for x in zip(*parts))


def document_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of several texts in a row, and the bounds of each text's words among them."""
    hashes, starts = word_hashes(b" ".join(texts))
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, offsets)


def document_shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``size`` words of each text, and the bounds of each text's runs.

    A text of fewer words has one run, all of it; a text without words has none.
    """
    n = np.diff(bounds)
    runs = np.where(n >= size, n - size + 1, n > 0)
    ends = np.cumsum(runs)
    starts = np.arange(runs.sum()) + np.repeat(bounds[:-1] - (ends - runs), runs)
    hashes = slice_hashes(words, starts, np.minimum(starts + size, np.repeat(bounds[1:], runs)))
    return hashes, np.concatenate([[0], ends])


def portions(texts: list[bytes], limit: int = BLOCK):
    """Slices of a list of texts that hold about ``limit`` bytes each, a longer text alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
