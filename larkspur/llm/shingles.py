"""Hashes of words and of runs of words, for whole batches of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd 64-bit base, its inverse modulo 2^64, and the multipliers of the final mixing.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIX_1, MIX_2 = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def mix(x: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over 64 bits (in place)."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(MIX_1)
    x ^= x >> np.uint64(27)
    x *= np.uint64(MIX_2)
    x ^= x >> np.uint64(31)
    return x


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 to base^(n-1) modulo 2^64, kept for the next call."""
    kept = _POWERS.get(base)
    if kept is None or len(kept) < n:
        kept = np.full(max(1 << 16, 2 * n), base, np.uint64)
        kept[0] = 1
        _POWERS[base] = kept = np.cumprod(kept, dtype=np.uint64)
    return kept[:n]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``codes`` (non-negative numbers), which
    depends on the span's content alone. Differences of running sums give all
    of them in one pass."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(codes) + 1)[starts])


_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each begins (and the last
    ends); a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words (runs without ASCII white space) start and end in ``codes``, and
    where each text's words begin among them."""
    inside = ~_SPACE[codes]
    breaks = np.zeros(len(codes) + 1, bool)
    breaks[offsets] = True
    starts = np.flatnonzero(inside & (breaks[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (breaks[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A to Z made small, and where each text's words begin in them."""
    codes, offsets = text_bytes(texts)
    starts, ends, begins = word_spans(codes, offsets)
    return span_hashes(_SMALL[codes], starts, ends), begins


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Each text's distinct runs of ``width`` words as sorted hashes. A text with
    fewer words has one run, all of them; a text without words has none."""
    hashes, begins = words(texts)
    weights = powers(BASE, width + 1)[1:]
    runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        runs += hashes[k:k + len(runs)] * weights[k]
    runs = mix(runs)
    out = []
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(runs[a:b - width + 1]))
        elif b > a:
            out.append(mix((hashes[a:b] * weights[:b - a]).sum(keepdims=True)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
