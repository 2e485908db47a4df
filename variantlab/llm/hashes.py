"""64-bit hashes of words and of runs of words, as NumPy arrays."""

from __future__ import annotations

import numpy as np
import xxhash


class _WordHashes(dict):
    """Hashes of words, remembered up to 200,000 words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_WORDS = _WordHashes()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    return (values ^ values >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive words, put together from halves."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    found, done, power, width = np.full(count, length, np.uint64), 0, hashes, 1
    while True:
        if length & width:
            found = mixed(found + power[done : done + count])
            done += width
        width *= 2
        if width > length:
            return found
        power = mixed(mixed(power[: len(power) - width // 2]) + power[width // 2 :])
