"""Vectorised 64-bit fingerprints of stretches of text, computed inside tasks.

A polynomial over the bytes (modulo 2**64, with a random value per byte) is
summed once per text; the fingerprint of any stretch then costs one subtraction
and one multiplication.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_UPPER = bytes(range(65, 91))
_SPACES = b"\t\n\x0b\x0c\r"
# A-Z to a-z, and every ASCII white space to a blank.
_FOLD = bytes.maketrans(_UPPER + _SPACES, _UPPER.lower() + b" " * len(_SPACES))

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse, kept for the next text."""
    global _powers
    if len(_powers[0]) <= n:
        size = 1 << (n + 1).bit_length()
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        if size > 1 << 22:  # of one very long text: don't keep it
            return made[0], made[1]
        _powers = made[0], made[1]
    return _powers


class Fingerprints:
    """Fingerprints of the stretches of an array of bytes or 64-bit hashes; ``stream`` picks an independent function."""

    def __init__(self, values: np.ndarray, stream: int = 0):
        powers, self._inverse = _powers_to(len(values))
        salt = np.uint64(stream << 32)
        if values.dtype == np.uint8:
            spread = mix(np.arange(1, 257, dtype=np.uint64) + salt)[values]
        else:
            spread = mix(values + salt)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(spread * powers[:len(values)], out=self._sums[1:])

    def of(self, starts, ends) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def utf8(text: str | None) -> bytes:
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word: runs without ASCII white space, A-Z read as a-z."""
    values = np.frombuffer(utf8(text).translate(_FOLD), np.uint8)
    solid = np.zeros(len(values) + 2, bool)
    solid[1:-1] = values != 32
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return Fingerprints(values).of(edges[::2], edges[1::2])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes, sorted, of every run of ``size`` words; of a shorter text, of all its words as one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = words[:len(words) - size + 1]
    for i in range(1, size):
        runs = mix(runs + np.uint64(_BASE)) + words[i:len(words) - size + 1 + i]
    return np.unique(mix(runs))
