"""Word shingles of whole texts as 64-bit hashes, computed with numpy.

Words are runs of characters other than ASCII white space, compared with A-Z in
lower case.  A text's shingles are its runs of ``width`` words; a shorter text
is one shingle, a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WIDTH = 5
BLOCK_BYTES = 1 << 20

_random = np.random.default_rng(20240630)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        step = np.uint64(pow(base, done, 2**64))
        out[done:2 * done] = out[:min(done, n - done)] * step
        done *= 2
    return out


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    up = _powers(_BASE, 1 << 16)
    down = _powers(_BASE_INVERSE, 1 << 16)

    @classmethod
    def reach(cls, n: int) -> None:
        if n > len(cls.up):
            size = 1 << (n - 1).bit_length()
            cls.up, cls.down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)


def word_hashes(data: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of every word in a block of UTF-8 bytes."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    _Powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * _Powers.up[:len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _Powers.down[starts])


def text_shingles(texts: list[str | None], width: int = WIDTH) -> Iterator[np.ndarray]:
    """The shingle hashes of each text, in text order and with repeats."""
    block: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        block.append(data)
        size += len(data) + 1
        if size >= BLOCK_BYTES:
            yield from _block_shingles(block, width)
            block, size = [], 0
    yield from _block_shingles(block, width)


def word_runs(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Hashes of all runs of ``width`` successive words."""
    runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for place in range(width):
        runs += words[place:place + len(runs)] * _PLACES[place]
    return mix(runs)


def _block_shingles(block: list[bytes], width: int) -> Iterator[np.ndarray]:
    if not block:
        return
    starts, words = word_hashes(np.frombuffer(b"\n".join(block), np.uint8))
    ends = np.cumsum([len(data) + 1 for data in block])
    bounds = np.concatenate(([0], np.searchsorted(starts, ends)))
    runs = word_runs(words, width)
    for first, last in zip(bounds[:-1], bounds[1:]):
        n = last - first
        if n >= width:
            yield runs[first:last - width + 1]
        elif n:
            short = (words[first:last] * _PLACES[:n]).sum(dtype=np.uint64) + np.uint64(n)
            yield mix(np.array([short], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
