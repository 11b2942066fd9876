"""Word, shingle and character n-gram hashes of whole Arrow batches, in numpy.

All functions work on one byte buffer that holds the texts of a batch, each
followed by a separator, so a batch costs a few vector passes and no per-word
Python.  Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``; these
bytes never occur inside a longer UTF-8 character.  Hashes have 64 bits.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.random.default_rng(21).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(sizes: list[int], limit: int = 250_000) -> Iterator[tuple[int, int]]:
    """Ranges of values whose sizes add up to about ``limit``, which bounds the
    memory that a batch needs; a larger value gets a range of its own."""
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and held + size > limit:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def release_memory() -> None:
    """Give unused memory back to the system.  Python workers outlive their tasks,
    and an executor's workers share its memory with its JVM."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def parts_of(batch: pa.RecordBatch, column: int | str) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Slices of a batch, with the values of a string or list column.  Afterwards
    memory that earlier batches needed goes back to the system."""
    values = batch.column(column)
    measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    for a, b in slices(measure(values).fill_null(0).to_pylist()):
        part = batch.slice(a, b - a)
        yield part, part.column(column).to_pylist()
    release_memory()


def joined(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one lower-cased (A-Z) UTF-8 buffer with a space before the
    first and after each, and the offset at which each text starts, plus the end."""
    parts = [(text or "").encode("utf-8", "surrogatepass").lower() for text in texts]
    starts = np.ones(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=starts[1:])
    starts[1:] += 1
    return np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8), starts


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the buffer, and for each text the index of its
    first word, plus the end."""
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    first, last = edges[0::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    raw = (sums[last] - sums[first]) * _powers(_INVERSE, len(data))[first]
    return mix(raw), np.searchsorted(first, starts)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Each text's set of five-word shingles as sorted distinct hashes.  A text
    with one to four words has one shingle, its whole word sequence; a text
    without words has none."""
    words, bounds = word_hashes(*joined(texts))
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    full = sum((padded[k : k + len(words)] * _PLACES[k] for k in range(SHINGLE_WORDS)), np.zeros(len(words), np.uint64))
    full = mix(full)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= SHINGLE_WORDS:
            found = np.sort(full[a : b - SHINGLE_WORDS + 1])
            out.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif b > a:
            whole = (words[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([whole], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def subwords(texts: list[str | None], sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of every word and of every ``sizes``-byte piece of a word,
    where a word's ends count as one more byte each, and the offset at which
    each text's buckets start, plus the end."""
    data, starts = joined([(text or "").lower() for text in texts])
    space = _SPACE[data]
    seen = np.concatenate([[0], np.cumsum(space)])
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.where(space, _VALUES[32], _VALUES[data]) * _powers(_BASE, len(data)), out=sums[1:])
    back = _powers(_INVERSE, len(data))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    places, found = [edges[0::2]], [mix((sums[edges[1::2]] - sums[edges[0::2]]) * back[edges[0::2]])]
    for n in sizes:
        at = np.arange(max(0, len(data) - n + 1))
        at = at[seen[at + n - 1] == seen[at + 1]]
        places.append(at)
        found.append(mix((sums[at + n] - sums[at]) * back[at] + np.uint64(n)))
    where = np.searchsorted(starts - 1, np.concatenate(places), side="right") - 1
    order = np.argsort(where, kind="stable")
    hashed = (np.concatenate(found) % np.uint64(buckets)).astype(np.int32)[order]
    return hashed, np.concatenate([[0], np.cumsum(np.bincount(where, minlength=len(texts)))])
