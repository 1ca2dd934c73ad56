"""Vectorised text kernels: flat byte buffers, words, rolling hashes, minima.

Every function works on many documents at once: the texts of an Arrow batch
lie in one byte buffer with an offset per document, and numpy passes over the
whole buffer replace loops over words. Nothing here depends on Spark.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Separator bytes of plain whitespace-delimited words: space, tab to carriage return.
WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])

_SYMBOLS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
# Only some C libraries keep freed memory, and offer this to give it back.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def row_runs(column: pa.Array, max_bytes: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """(first row, row after the last) for runs of strings of about max_bytes; a longer string is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    first = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
        yield first, last
        first = last


def text_slices(column: pa.Array, max_bytes: int = 1 << 19) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets) for runs of texts of about max_bytes.

    NULL texts count as empty. A longer text comes whole, in a run of its own.
    Hashes take many times the room of their text, so runs are short.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    for first, last in row_runs(column, max_bytes):
        texts = pc.fill_null(column.slice(first, last - first), "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + last - first + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
        yield first, last, data[offsets[0]: offsets[-1]], offsets - offsets[0]
    # Workers live on: what the batch took goes back to the system.
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (splitmix64's finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(name: str, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        step = np.full(max(n, 1 << 16), _BASE if name == "up" else _BASE_INVERSE, np.uint64)
        step[0] = 1
        _powers[name] = np.cumprod(step)
    return _powers[name][:n]


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes (mod 2^64) of symbols[start:end] for many spans at once."""
    n = len(symbols)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(symbols * _power_table("up", n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table("down", n + 1)[starts])


def byte_symbols(data: np.ndarray) -> np.ndarray:
    return _SYMBOLS[data]


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and per-document word offsets of maximal runs of non-separator bytes."""
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    inside = table[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z; every other byte as it is."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start indices of all windows of `width` symbols inside one document, and window offsets per document."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    at = np.concatenate([[0], np.cumsum(counts)])
    return np.arange(at[-1]) + np.repeat(offsets[:-1] - at[:-1], counts), at


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values (len(values) - width + 1 of them)."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:]) if len(values) > span else values[:0]
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest and len(values) > rest else values if not rest else values[:0]


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Boolean mask of length n, true inside any of the spans."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0


# Separator bytes of words made of ASCII letters, digits and any non-ASCII character.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def beginnings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: int) -> np.ndarray:
    """End of the first `letters` UTF-8 characters of each span, at most the span's own end."""
    characters = np.flatnonzero((data & 0xC0) != 0x80)
    after = np.searchsorted(characters, starts) + letters
    at = np.append(characters, len(data))[np.minimum(after, len(characters))]
    return np.minimum(at, ends)


def winnowed(symbols: np.ndarray, offsets: np.ndarray, width: int, gram: int, largest: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, owner, fingerprint) of every window of `width` symbols inside one document.

    The fingerprint is the smallest (or largest) hash of the `gram`-symbol
    grams inside, so equal windows have equal fingerprints and neighbours
    mostly share one.
    """
    starts, at = window_starts(offsets, width)
    gram = min(gram, width)
    every = np.arange(max(0, len(symbols) - gram + 1))
    hashes = span_hashes(symbols, every, every + gram)
    least = sliding_min(~hashes if largest else hashes, width - gram + 1)
    # Windows of different widths have nothing in common.
    return starts, np.repeat(np.arange(len(offsets) - 1), np.diff(at)), least[starts] ^ np.uint64(width)


def chosen_grams(symbols: np.ndarray, width: int, gram: int) -> np.ndarray:
    """Hashes of all grams that are the smallest of some window, once per place (as winnowed() names them)."""
    every = np.arange(max(0, len(symbols) - gram + 1))
    hashes = span_hashes(symbols, every, every + gram)
    span = width - gram + 1
    least = sliding_min(hashes, span)
    if not len(least):
        return least
    # A gram is some window's smallest when the largest minimum around it is its own hash.
    edge = np.zeros(span - 1, np.uint64)
    highest = ~sliding_min(~np.concatenate([edge, least, edge]), span)
    return hashes[highest == hashes] ^ np.uint64(width)
