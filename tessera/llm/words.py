"""Hashing the words of many texts at once with numpy.

Jobs on word sequences (repeated passages, shingles, benchmark windows) run
inside Arrow batches. These helpers turn a list of UTF-8 texts into one array
of 64-bit word hashes plus the offsets of each text, a few megabytes of text
at a time, so that memory stays bounded whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 2 << 20

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))

#: Words are runs of anything but space, tab, line breaks, vertical tab and form feed.
SPACED = bytes.maketrans(bytes(range(9, 14)), b" " * 5)
#: The same with A-Z in lower case.
SPACED_LOWER = bytes.maketrans(bytes(range(9, 14)) + _UPPER, b" " * 5 + _LOWER)
#: Words are runs of ASCII digits, letters (lower-cased) and any non-ASCII character.
ALPHANUMERIC_LOWER = bytes(
    b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)

_LETTER = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWER = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def chunks(texts: list[bytes] | list[str], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``limit`` bytes or characters; a longer text gets a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def _pieces(data: bytes, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of ``data`` cut at spaces."""
    at = 0
    while at < len(data):
        end = len(data)
        if end - at > limit:
            end = data.rfind(b" ", at, at + limit) + 1 or data.find(b" ", at + limit) + 1 or end
        yield at, end
        at = end


def hash_words(texts: list[bytes], table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of ``texts`` in order, and where each text's words begin (one more entry than texts).

    ``table`` maps every byte to itself, to its lower-case form or, outside words, to a space.
    """
    data = b" ".join(texts).translate(table)
    hashes, starts = [], []
    for low, high in _pieces(data, 2 * CHUNK_BYTES):
        part = np.frombuffer(data, np.uint8, high - low, low)
        inside = part != 32
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        if not len(edges):
            continue
        lengths = edges[1::2] - edges[::2]
        first = np.cumsum(lengths) - lengths
        letters = _LETTER[part[inside]]
        place = np.arange(len(letters), dtype=np.int64) - np.repeat(first, lengths)
        hashes.append(mix(np.add.reduceat(letters * _POWER[place & 4095], first) + lengths.astype(np.uint64)))
        starts.append(edges[::2] + low)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def owners(offsets: np.ndarray) -> np.ndarray:
    """The number of the text that each word belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by its first word; runs may cross texts."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total *= _STEP
        total += words[k : k + n]
    return mix(total)


def within(offsets: np.ndarray, size: int) -> np.ndarray:
    """First words of the runs of ``size`` words that lie in one text."""
    owner = owners(offsets)
    return np.flatnonzero(owner[: max(0, len(owner) - size + 1)] == owner[size - 1 :])


def covered(starts: np.ndarray, size, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a run of ``size`` words that begins at one of ``starts``."""
    change = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(starts + size, minlength=n + 1)[: n + 1]
    return np.cumsum(change[:n]) > 0
