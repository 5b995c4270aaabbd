"""Vectorised word splitting and hashing of Arrow text columns.

Words are maximal stretches of bytes other than space, tab, line feed,
vertical tab, form feed and carriage return, with A-Z lower-cased.  A word's
hash comes from prefix sums of a polynomial in the bytes, so that a block of
texts takes a fixed number of array operations whatever its word count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2^64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 4096)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``p`` with ``p[j] - p[i]`` the polynomial of bytes i..j-1, still scaled by base^i."""
    up, _ = powers(len(data))
    p = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up, out=p[1:])
    return p


def span_hashes(p: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Position-independent hashes of the byte spans, from their prefix hashes."""
    _, down = powers(len(p))
    return mix((p[stop] - p[start]) * down[start])


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes, null as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def blocks(texts: list[bytes], size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes together; a longer text is a range of its own."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield first, i
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, first, start, stop)`` of all words in one block of texts.

    Text ``i`` has the words ``first[i]`` to ``first[i + 1]``; ``start`` and
    ``stop`` are their places in the texts joined by line feeds.
    """
    data = _LOWER[np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)]
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[1:] = ~_SPACE[data]
    edge = np.diff(inside)
    start, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return span_hashes(prefix_hashes(data), start, stop), np.searchsorted(start, begins), start, stop


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole sequence as one shingle, and a text
    without words an empty set.
    """
    for a, b in blocks(texts):
        h, first, _, _ = words(texts[a:b])
        factors = [mix(np.array([k + 1], dtype=np.uint64))[0] | np.uint64(1) for k in range(width)]
        n = max(len(h) - width + 1, 0)
        joined = np.zeros(n, dtype=np.uint64)
        for k, f in enumerate(factors):
            joined += h[k : n + k] * f
        joined = mix(joined)
        for i in range(b - a):
            lo, hi = first[i], first[i + 1]
            if hi - lo >= width:
                yield np.unique(joined[lo : hi - width + 1])
            elif hi > lo:
                few = np.uint64(hi - lo)
                for k in range(lo, hi):
                    few = mix((np.array([few], dtype=np.uint64) ^ h[k]) * factors[0])[0]
                yield np.array([few], dtype=np.uint64)
            else:
                yield np.zeros(0, dtype=np.uint64)
