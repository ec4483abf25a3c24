"""Word splitting and hashing shared by the text operators.

A word is a longest run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """The UTF-8 words of ``text``; none for null."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def hash_words(words: Iterable[bytes], n: int) -> np.ndarray:
    """One 64-bit hash a word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive words, by its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done = hashes, 1  # runs of ``done`` words; doubled while that fits, then topped up
    power = int(MULTIPLIER)
    while done * 2 <= width:
        out = out[: len(out) - done] * np.uint64(power) + out[done:]
        done, power = done * 2, power * power % 2**64
    while done < width:
        out = out[: len(out) - 1] * MULTIPLIER + hashes[done : done + len(out) - 1]
        done += 1
    return mix(out[:n])
