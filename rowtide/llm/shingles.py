"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = pow(int(BASE), -1, 2**64)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (a splitmix step)."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


STEP = 4096


@lru_cache(maxsize=2)
def _tables(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to 4095 of ``base`` modulo 2**64, and those of its 4096th power."""
    made = []
    for b in (base, pow(base, STEP, 2**64)):
        factors = np.full(STEP * (1 if b == base else 16), b, np.uint64)
        factors[0] = 1
        made.append(np.multiply.accumulate(factors))
    return tuple(made)


def powers(exponents: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Powers of an odd number modulo 2**64, or of its inverse, from two small tables (exponents below 2**28)."""
    low, high = _tables(INVERSE if inverse else int(BASE))
    return low[exponents % STEP] * high[exponents // STEP]


def prefix_sums(data: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Sums from which ``between`` takes the hash of any part of ``data``; ``letters`` gives each byte's value."""
    low, high = _tables(int(BASE))
    factors = np.multiply.outer(high[: len(data) // STEP + 1], low).ravel()[: len(data)] if len(data) > STEP else low[: len(data)]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * factors, out=sums[1:])
    return sums


def between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for data with these prefix sums."""
    return mix((sums[ends] - sums[starts]) * powers(starts, inverse=True))


def substring_hashes(data: np.ndarray, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]``; ``letters`` gives each byte's value."""
    return between(prefix_sums(data, letters), starts, ends)


@dataclass
class Shingles:
    """Distinct shingle hashes, sorted by text and value, and how many each text has."""

    owner: np.ndarray
    value: np.ndarray
    counts: np.ndarray


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word and the text it belongs to.

    Words are runs of bytes other than space and the control characters from
    tab to carriage return; A-Z count as a-z.
    """
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
    ends_of_texts = np.cumsum([len(e) + 1 for e in encoded])
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    letters = mix(np.arange(256, dtype=np.uint64), 3)
    letters[65:91] = letters[97:123]
    return substring_hashes(data, letters, starts, ends), np.searchsorted(ends_of_texts, starts, "right")


def shingle_sets(texts: list[str], words: int) -> Shingles:
    """The distinct shingles of ``words`` words of each text; of a shorter text, all its words as one."""
    hashes, owner = word_hashes(texts)
    n = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(n) - n
    at = np.arange(len(hashes))
    whole = at + words <= (first + n)[owner]
    short = (n > 0) & (n < words)
    keep = whole | (short[owner] & (at == first[owner]))
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        inside = at + i < (first + n)[owner]
        total += np.where(inside, padded[i : i + len(hashes)], np.uint64(0)) * mix(np.array([i + 1], np.uint64), 11)[0]
    value, owner = mix(total[keep], words), owner[keep]
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return Shingles(owner[new], value[new], np.bincount(owner[new], minlength=len(texts)))
