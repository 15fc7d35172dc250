"""Words of many texts at once, as numpy arrays over the texts' joined bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are taken apart at once; a longer text is one piece of its own.
PIECE = 8 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def small_batches(batches: Iterator[pa.RecordBatch], column: int, size: int = PIECE) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts in ``column`` have about ``size`` bytes each time."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with a newline after each, and where each text starts.  Null counts as empty."""
    data = "".join(f"{x or ''}\n" for x in texts.to_pylist()).encode()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    return np.frombuffer(data, np.uint8), np.cumsum(sizes) - sizes


def spans(data: np.ndarray, spaces: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word: a run of bytes that are not among ``spaces``."""
    inside = np.ones(256, bool)
    inside[list(spaces)] = False
    edges = np.flatnonzero(np.diff(inside[data], prepend=False, append=False))
    return edges[::2], edges[1::2]


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of two; their order matters."""
    x = (a ^ (a >> _SHIFT)) * _MIX + b
    x = (x ^ (x >> _SHIFT)) * _MIX
    return x ^ (x >> _SHIFT)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word, taken in steps of eight bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from every place on
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    left = ends - starts
    hashes = mixed(left.astype(np.uint64), np.uint64(seed))
    hashes = mixed(hashes, eight[starts] & masks[np.minimum(left, 8)])
    rest, at = np.flatnonzero(left > 8), 8
    while rest.size:
        more = left[rest] - at
        hashes[rest] = mixed(hashes[rest], eight[starts[rest] + at] & masks[np.minimum(more, 8)])
        rest, at = rest[more > 8], at + 8
    return hashes


def summed(hashes: np.ndarray, weights: np.ndarray, check: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The place of one occurrence of each hash, and the sum of its weights.

    With ``check``, a second hash, occurrences that differ in it are never added up.
    """
    if not len(hashes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    order = np.argsort(hashes)
    own = hashes[order]
    new = own[1:] != own[:-1]
    if check is not None:
        own = check[order]
        new |= own[1:] != own[:-1]
    first = np.concatenate([[0], np.flatnonzero(new) + 1])
    return order[first], np.add.reduceat(weights[order], first)
