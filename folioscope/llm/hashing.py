"""Vectorised 64-bit hashes of the words and word shingles of one text."""

from __future__ import annotations

import numpy as np

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: All ASCII bytes but letters and digits, for words without punctuation.
IS_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective mixer of unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _multipliers(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_BY_POSITION = _multipliers(4096)


def word_hashes(text: bytes, between: np.ndarray = IS_SPACE) -> np.ndarray:
    """One hash per word of UTF-8 ``text``, A-Z lower-cased; ``between`` marks the bytes that separate words."""
    raw = np.frombuffer(text.lower(), np.uint8)
    inside = ~between[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    longest = int(lengths.max())
    by_position = _BY_POSITION if longest <= len(_BY_POSITION) else _multipliers(longest)
    letters = raw[inside].astype(np.uint64) + np.uint64(1)
    firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    letters *= by_position[place]
    return mix(np.add.reduceat(letters, firsts))


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """The distinct hashes of ``width``-word shingles, sorted.

    A text with fewer words counts as one shingle of all of them; one without
    words has none.
    """
    words = word_hashes(text or b"")
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    joined = np.full(n, width, np.uint64)
    for i in range(width):
        joined = joined * np.uint64(0xD6E8FEB86659FD93) + words[i:i + n]
    return np.unique(mix(joined))
