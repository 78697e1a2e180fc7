"""Hashed word shingles of whole texts, computed with numpy on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WIDTH = 5
#: ASCII letters in lower case, everything else as it is; and the bytes that separate words.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BYTE = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each text starts (one more entry for the end); null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of the batch with about ``max_bytes`` of text each; a longer text is a part of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def _powers(step: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, step, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, lower-cased in ASCII, and the number of words before each text.

    A word's hash is a polynomial in its bytes, read from one running sum over the batch.
    """
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.r_[False, inside[:-1]] if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.r_[inside[1:], False] if len(data) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    powers = _powers(_STEP, len(data) + 1)
    inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[LOWER[data]] * powers[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(inverse, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def byte_run_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(_STEP, len(data)), out=sums[1:])
    inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
    n = len(data) - width + 1
    return mix((sums[width:] - sums[:n]) * _powers(inverse, n))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = WIDTH) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words than ``width`` has one shingle of all."""
    words, firsts = word_hashes(data, offsets)
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        rolled = mix(rolled + words[i : i + len(rolled)])
    sets = []
    for start, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if end - start >= width:
            found = np.sort(rolled[start : end - width + 1])
            sets.append(found[np.r_[True, found[1:] != found[:-1]]])
        else:
            whole = np.full(min(end - start, 1), end - start, np.uint64)
            for word in words[start:end]:
                whole = mix(whole + word)
            sets.append(whole)
    return sets
