"""Texts as sequences of hashed five-word shingles.

A word is a run of characters without white space. In scripts that put no spaces
between words, each character with its marks is a word of its own.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit integers evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


# Thai, Lao, Tibetan, Burmese, Khmer, Tai scripts, Javanese, Balinese, Japanese kana, Bopomofo and Chinese characters.
UNSPACED = (
    (0x0E00, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0x3005, 0x3007),
    (0x3040, 0x312F), (0x31A0, 0x31BF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA980, 0xA9FF),
    (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF),
)


@lru_cache(1)
def _kinds() -> np.ndarray:
    """For each code point: 0 for white space, 2 for letters and digits, 1 for all others.

    In scripts without spaces, letters and digits are 3, and marks on them 4.
    """
    points = [chr(i) for i in range(0x110000)]
    spaces, letters = (np.fromiter(map(test, points), np.int8, len(points)) for test in (str.isspace, str.isalnum))
    kinds = 1 - spaces + letters
    for first, last in UNSPACED:
        part = kinds[first : last + 1]
        part[part == 2] = 3
        part[[unicodedata.category(x)[0] == "M" for x in points[first : last + 1]]] = 4
    return kinds


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points, which of them count in a word's hash, and where each word or run of punctuation begins and ends."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.int32)
    kinds = np.zeros(len(codes) + 2, np.int8)
    _kinds().take(codes, out=kinds[1:-1], mode="clip")
    inside = kinds > 0
    if kinds.max() > 2:
        before, after = kinds[:-1], kinds[1:]
        parted = inside[:-1] & inside[1:] & ((after == 3) | ((before > 2) & (after < 3)))
        begins = np.flatnonzero((~inside[:-1] & inside[1:]) | parted)
        ends = np.flatnonzero((inside[:-1] & ~inside[1:]) | parted)
    else:
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        begins, ends = edges[::2], edges[1::2]
    return codes, kinds[1:-1] > 1, begins, ends


def word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where the words with a letter or digit begin and end."""
    _, kept, begins, ends = _words(text)
    if not len(begins):
        return begins, ends
    found = np.logical_or.reduceat(kept, begins)
    return begins[found], ends[found]


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word, of its letters and digits without case; 0 for a run that has none."""
    codes, kept, begins, _ = _words((text or "").lower())
    hashes = np.zeros(len(begins), np.uint64)
    if kept.any():
        sizes = np.add.reduceat(kept, begins, dtype=np.int64)
        found = sizes > 0
        sizes = sizes[found]
        first = np.cumsum(sizes) - sizes
        place = np.arange(first[-1] + sizes[-1]) - np.repeat(first, sizes)
        weights = mix(np.arange(1, sizes.max() + 1, dtype=np.uint64)) | np.uint64(1)
        sums = np.add.reduceat(codes[kept].astype(np.uint64) * weights[place], first)
        hashes[found] = mix(sums) | np.uint64(1)
    return hashes


def shingles(words: np.ndarray) -> np.ndarray:
    """The shingle that begins at each word; one for a text of fewer than five words, none for an empty one."""
    size = min(WORDS, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    joined = words[:n].copy()
    for i in range(1, size):
        joined = joined * _STEP + words[i : i + n]
    return mix(joined)
