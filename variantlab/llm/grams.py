"""Hashed words and character n-grams of a text, as NumPy arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_POWERS = np.cumprod(np.full(64, 0x01000193, np.uint32), dtype=np.uint32)
_SPREAD = np.uint32(2654435769)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes * _SPREAD) >> np.uint32(32 - bits)


def char_grams(codes: np.ndarray, length: int, bits: int) -> np.ndarray:
    """The bucket of every run of ``length`` characters."""
    if len(codes) < length:
        return np.empty(0, np.uint32)
    hashes = np.full(len(codes) - length + 1, length, np.uint32)
    for k in range(length):
        hashes = hashes * _POWERS[0] ^ codes[k : len(codes) - length + 1 + k]
    return _bucket(hashes ^ hashes >> np.uint32(15), bits)


def word_grams(codes: np.ndarray, bits: int) -> np.ndarray:
    """The bucket of every word and of every two neighbouring words.

    Word pairs combine by exclusive or, so a word that follows itself falls into the same
    bucket whatever the word: repetition is a feature of its own.
    """
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1]))) if len(codes) else np.empty(0, np.int64)
    if not len(starts):
        return np.empty(0, np.uint32)
    place = np.arange(len(codes)) - np.repeat(np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(codes)]))))
    parts = np.where(blank, np.uint32(0), codes * _POWERS[place % 64])
    words = np.add.reduceat(parts, starts, dtype=np.uint32)
    return _bucket(np.concatenate((words, words[1:] ^ words[:-1] ^ np.uint32(0x5BD1E995))), bits)


def sampled(key: Column, rate: float) -> Column:
    """True for a fixed, pseudo-random ``rate`` of the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("sample"), key), 11) < int(min(1.0, rate) * (1 << 53))
