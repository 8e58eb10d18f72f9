"""Texts as arrays of lower-case letters, for work on character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np

# Long texts are taken in blocks of this many characters, so that memory stays bounded.
BLOCK = 1 << 20


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def letter_blocks(text: str | None, overlap: int) -> Iterator[np.ndarray]:
    """Code points of the lower-case text with a space for all that isn't a letter.

    Blocks share `overlap` characters, so that each n-gram of `overlap` + 1
    characters lies in exactly one block. The text gets a space at both ends.
    """
    text = f" {(text or '').lower()} "
    for at in range(0, max(1, len(text) - overlap), BLOCK):
        codes = np.frombuffer(text[at : at + BLOCK + overlap].encode("utf-32-le", "replace"), "<u4")
        yield np.where(_is_letter()[codes], codes, np.uint32(32))
