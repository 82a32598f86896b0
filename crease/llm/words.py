"""Words and word shingles of whole texts, as UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import xxhash

WHITE_SPACE = b" \t\n\x0b\x0c\r"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

SHINGLE_WORDS = 5
MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xBF58476D1CE4E5B9)


class WordHashes(dict):
    """64-bit hashes of words, kept for words seen before; emptied when it holds ``most`` words."""

    def __init__(self, most: int = 500_000):
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX_2
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, hashes: WordHashes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles of a text.

    A-Z count as a-z and words end at ASCII white space. A text of fewer
    words has one shingle, its whole word sequence; one without words has none.
    """
    words = hashes.of((text or "").encode().translate(LOWER).split())
    if not len(words):
        return words
    span = min(width, len(words))
    last = len(words) - span + 1
    rolled = np.full(last, span, np.uint64)
    for k in range(span):
        rolled = mixed(rolled * MIX + words[k : k + last])
    return np.unique(rolled)
