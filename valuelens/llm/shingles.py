"""Hashes of words and word shingles for many texts at once.

Words are runs of anything but ASCII white space, with A-Z in lower case.  All
texts of a batch are hashed as one array, so the cost per word does not depend
on how the words are spread over texts.  With ``bare`` words, ASCII punctuation
separates words like white space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np

#: Bytes of text hashed at a time; bounds memory only.
BYTES_AT_ONCE = 500_000

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


@lru_cache(maxsize=2)
def _byte_tables(bare: bool) -> tuple[np.ndarray, np.ndarray]:
    """Whether a byte separates words, and a random number for each other byte."""
    space = np.zeros(256, dtype=bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    if bare:
        space[[ord(c) for c in punctuation]] = True
    value = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    value[65:91] = value[97:123]
    value[space] = 0
    return space, value


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    n = 2 * BYTES_AT_ONCE
    ones = [np.full(n, b, dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    for each in ones:
        each[0] = 1
    return np.multiply.accumulate(ones[0]), np.multiply.accumulate(ones[1])


def mixed(hashed: np.ndarray) -> np.ndarray:
    """The hashes with every bit depending on every bit."""
    hashed = (hashed ^ (hashed >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    hashed = (hashed ^ (hashed >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return hashed ^ (hashed >> np.uint64(33))


def _word_hashes_of(data: np.ndarray, bare: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word; words are short next to the powers."""
    space, value = _byte_tables(bare)
    power, inverse = _powers()
    blank = space[data]
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    if not starts.size:
        return np.zeros(0, dtype=np.uint64), starts
    sums = np.add.reduceat(value[data] * power[: data.size], starts)
    return mixed(sums * inverse[starts]), starts


def word_hashes(texts: list[str], bare: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each text's words begin.

    The second array has one more entry than there are texts.
    """
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    bounds = np.concatenate([[0], np.cumsum([len(e) + 1 for e in encoded])])
    data = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
    limit = 2 * BYTES_AT_ONCE
    if data.size <= limit:
        hashed, starts = _word_hashes_of(data, bare)
    else:  # one very long text: cut at white space, or word by word if it has none
        space, _ = _byte_tables(bare)
        parts, at = [], 0
        while at < data.size:
            end = min(at + limit, data.size)
            if end < data.size:
                gaps = np.flatnonzero(space[data[at:end]])
                if not gaps.size:
                    rest = np.flatnonzero(space[data[end:]])
                    end += int(rest[0])
                    whole = np.array([hash_of_long_word(data[at:end], bare)], dtype=np.uint64)
                    parts.append((whole, np.array([at])))
                    at = end
                    continue
                end = at + int(gaps[-1]) + 1
            hashed, starts = _word_hashes_of(data[at:end], bare)
            parts.append((hashed, starts + at))
            at = end
        hashed, starts = (np.concatenate(x) for x in zip(*parts))
    return hashed, np.searchsorted(starts, bounds)


def hash_of_long_word(data: np.ndarray, bare: bool) -> int:
    """A word longer than the table of powers, hashed block by block."""
    _, value = _byte_tables(bare)
    power, _ = _powers()
    total = 0
    for at in range(0, data.size, power.size):
        block = value[data[at : at + power.size]]
        total = (total * _BASE + int((block * power[: block.size]).sum(dtype=np.uint64))) & _MASK
    return total


def shingle_hashes(texts: list[str], words: int, bare: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, and where each text's begin.

    A text with fewer words gives its whole word sequence as one shingle, a
    text without words none.
    """
    hashed, first = word_hashes(texts, bare)
    counts = np.diff(first)
    n = max(0, hashed.size - words + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(words):
        runs = runs * np.uint64(_BASE) + hashed[k : k + n]
    runs = mixed(runs)
    inside = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(inside)])
    places = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], inside)
    short = np.flatnonzero((counts > 0) & (counts < words))
    places[begins[short]] = 0
    found = runs[places] if n else np.zeros(places.size, dtype=np.uint64)
    for i in short.tolist():
        whole = 0
        for h in hashed[first[i] : first[i + 1]].tolist():
            whole = (whole * _BASE + h + 1) & _MASK
        found[begins[i]] = mixed(np.array([whole], dtype=np.uint64))[0]
    return found, begins


def text_blocks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in lists of bounded length; null is the empty text."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size * 2 >= BYTES_AT_ONCE:
            yield block
            block, size = [], 0
    if block:
        yield block
