"""Five-word shingles of many texts at once, as 64-bit hashes in NumPy arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

WIDTH = 5
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
# Letters and digits only; all bytes of characters beyond ASCII count as letters.
ALPHANUMERIC = np.ones(256, dtype=bool)
ALPHANUMERIC[:128] = [chr(c).isalnum() for c in range(128)]
_BYTE_CODES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = pow(int(_BASE), -1, 1 << 64)


@lru_cache(maxsize=2)
def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, without what exceeds 64 bits."""
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]), dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array, in_word: np.ndarray = _IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the texts, A to Z taken as a to z, and how many words each text has.

    Words are runs of the bytes that ``in_word`` marks: by default those other
    than space and the control characters 9 to 13, which never occur inside a
    UTF-8 character.  Null texts have none.
    """
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    data = _LOWER[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    inside = in_word[data]
    starting = inside.copy()
    starting[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starting[first] = inside[first]  # a text's first word doesn't continue the text before it
    starts = np.flatnonzero(starting)
    if len(starts) == 0:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    # A word's bytes count by their place in it: by their place in the data, taken back by that of the word's start.
    codes = np.where(in_word, _BYTE_CODES, np.uint64(0))[data]
    size = (len(data) >> 20) + 1 << 20
    codes *= powers(int(_BASE), size)[:len(data)]
    hashes = np.add.reduceat(codes, starts) * powers(_INVERSE, size)[starts]
    counts = np.diff(np.searchsorted(starts, offsets))
    return mixed(hashes), counts


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, one text after the other, and the number of each text's.

    A text of fewer words than a shingle has one, made of all its words; a
    text without words has none.
    """
    words, counts = word_hashes(texts)
    if len(words) == 0:
        return words, counts
    text_of = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    left = np.repeat(first + counts, counts) - np.arange(len(words))  # words from here to the end of the text
    rolled = np.zeros(len(words), np.uint64)
    for k in range(WIDTH):
        part = np.where(left > k, np.concatenate([words[k:], np.zeros(k, np.uint64)]), np.uint64(0))
        rolled = mixed(rolled * _BASE + part + np.uint64(1))
    whole = (left >= WIDTH) | ((np.arange(len(words)) == first[text_of]) & (counts[text_of] < WIDTH))
    text_of, rolled = text_of[whole], rolled[whole]
    order = np.lexsort((rolled, text_of))
    text_of, rolled = text_of[order], rolled[order]
    new = np.ones(len(rolled), bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (text_of[1:] != text_of[:-1])
    return rolled[new], np.bincount(text_of[new], minlength=len(counts))
