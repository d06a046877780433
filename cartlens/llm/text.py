"""Words and word shingles of whole texts as numpy arrays of 64-bit hashes.

Words are runs of anything but ASCII white space, with A-Z lower-cased unless
the caller asks for the letters as they are. ``bytes.lower`` does exactly that
on UTF-8 and leaves other letters alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_SHIFT = np.uint64(32)
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_CHUNK_BYTES = 1 << 18


def chunks(texts: Iterable[str | None], lower: bool = True,
           size: int = _CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts joined as bytes, lower-cased or not, each followed by a line break, and where each ends.

    A chunk holds about ``size`` bytes, or one text that is longer.
    """
    parts: list[bytes] = []
    held = 0
    for text in texts:
        raw = (text or "").encode("utf-8", "replace") + b"\n"
        raw = raw.lower() if lower else raw
        if parts and held + len(raw) > size:
            yield _joined(parts)
            parts, held = [], 0
        parts.append(raw)
        held += len(raw)
    if parts:
        yield _joined(parts)


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts])


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a chunk begins and ends."""
    change = np.flatnonzero(np.diff(_WHITE[raw], prepend=True, append=True))
    return change[::2], change[1::2]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def chunk_word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each word: a polynomial over its bytes, mixed."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP, np.uint64))
    first = np.cumsum(lengths) - lengths
    inside = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    letters = raw[inside + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(letters * powers[inside], first))


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The hashes of the words of each text, in order."""
    for raw, text_ends in chunks(texts):
        starts, ends = word_bounds(raw)
        hashes = chunk_word_hashes(raw, starts, ends)
        yield from np.split(hashes, np.searchsorted(starts, text_ends[:-1]))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words, in order."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, size, np.uint64)
    for offset in range(size):
        total = total * _STEP + hashes[offset:offset + count]
    return mix(total)


def shingle_sets(texts: Iterable[str | None], size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text of fewer than ``size`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    for hashes in word_hashes(texts):
        yield np.unique(window_hashes(hashes, min(size, max(1, len(hashes)))))
