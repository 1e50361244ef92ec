"""Hashing the words of many texts at once with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All of these are single bytes in UTF-8, so texts are
cut and hashed as bytes, without a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
WINDOW = 1 << 21  # bytes hashed at a time, which bounds the memory for long texts


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stream_of(n: int, seed: int) -> np.ndarray:
    """n fixed pseudo-random 64-bit numbers."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15))


BYTE_KEYS = stream_of(256, 1 << 20)
LOWER_KEYS = BYTE_KEYS.copy()
LOWER_KEYS[65:91] = BYTE_KEYS[97:123]  # A-Z hash like a-z


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and each text's bounds; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(texts: pa.Array, lower: bool = True, separators: np.ndarray = SEPARATORS) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words of ``texts`` in order, and the bounds of
    each text's words among them. ``lower`` lower-cases A-Z first; ``separators``
    marks the byte values that end a word."""
    raw, bounds = text_bytes(texts)
    hashes, starts = [], []
    at = 0
    while at < len(raw):
        end = window_end(raw, at, separators)
        first, h = _hash_window(raw[at:end], bounds, at, LOWER_KEYS if lower else BYTE_KEYS, separators)
        hashes.append(h)
        starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def window_end(raw: np.ndarray, at: int, separators: np.ndarray = SEPARATORS) -> int:
    """Where a window that begins at ``at`` ends: after a separator, so that no word is cut."""
    end = min(at + WINDOW, len(raw))
    while end < len(raw):
        cuts = np.flatnonzero(separators[raw[end : end + WINDOW]])
        if len(cuts):
            return end + int(cuts[0]) + 1
        end = min(end + WINDOW, len(raw))
    return end


def _hash_window(raw: np.ndarray, bounds: np.ndarray, at: int, keys: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = ~separators[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = bounds[(bounds >= at) & (bounds < at + len(raw))] - at
    begins[cuts] = inside[cuts]  # a text's first word begins there, whatever the text before ends with
    places = np.flatnonzero(inside)
    begins = begins[places]
    if not len(places):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(begins)
    sizes = np.diff(np.append(first, len(places)))
    within = np.arange(len(places)) - np.repeat(first, sizes)
    values = keys[raw[places]] * (stream_of(int(sizes.max()), 0) | np.uint64(1))[within]
    return places[first], mix(np.add.reduceat(values, first) + sizes.astype(np.uint64))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    weights = stream_of(size, 1 << 24) | np.uint64(1)
    total = hashes[:n] * weights[0]
    for i in range(1, size):
        total += hashes[i : i + n] * weights[i]
    return mix(total)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word runs. Fewer
    words count as one run; a text without words has an empty set."""
    hashes, bounds = word_hashes(texts)
    runs = shingles(hashes, size)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        elif b > a:
            yield shingles(hashes[a:b], b - a)
        else:
            yield hashes[a:b]


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most about ``most`` bytes of ``column``, one row at least.
    After each batch, memory that Arrow no longer uses goes back to the system."""
    for batch in batches:
        sizes = np.cumsum(np.asarray(pc.binary_length(batch[column]).fill_null(0).cast(pa.int64())))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + most, "right")))
            yield batch.slice(at, end - at)
            at = end
        pa.default_memory_pool().release_unused()
