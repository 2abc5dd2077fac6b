"""Words of whole texts as numpy arrays, read straight from Arrow string buffers.

A word is a run of bytes other than the ASCII white space ``\\x20 \\x09-\\x0D``. Words, lines and
shingles are carried as 64-bit hashes, so one pass over a batch costs a few vector operations per
byte and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19  # texts are worked on in slices of about this size, so that memory stays bounded

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, kept between slices and grown on demand."""

    up = _powers(_BASE, 1)
    down = _powers(_INVERSE, 1)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) <= n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_INVERSE, n)


@dataclass
class Texts:
    """A slice of texts: all their bytes in ``data``; text i holds ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Texts:
        """A-Z as a-z; all other characters stay."""
        return Texts(self.first, _LOWER[self.data], self.offsets)

    def prefix_hashes(self) -> np.ndarray:
        _Powers.reach(len(self.data))
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * _Powers.up[: len(self.data)], out=out[1:])
        return out

    def words(self) -> Words:
        """Every word with its text, its first byte, the byte after its last, and its hash."""
        edge = np.ones(len(self.data) + 1, bool)
        np.take(_SPACE, self.data, out=edge[:-1])
        inside = ~edge
        starts_text = np.zeros(len(self.data) + 1, bool)
        starts_text[self.offsets] = True
        begins = inside[:-1] & (np.concatenate(([True], edge[:-2])) | starts_text[:-1]) if len(self.data) else inside[:0]
        ends = inside[:-1] & (edge[1:] | starts_text[1:]) if len(self.data) else inside[:0]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        bounds = np.searchsorted(start, self.offsets)
        return Words(start, end, self.hash_spans(start, end), bounds)

    def hash_spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span, wherever in the slice it lies."""
        prefix = self.prefix_hashes()
        return mix((prefix[end] - prefix[start]) * _Powers.down[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """The words of a slice; those of text i are ``bounds[i]:bounds[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(index of the first word, hash) of every run of ``width`` words inside one text."""
        first = within(self.bounds, width)
        return first, combine(self.hash, first, width)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(text, hash) of every shingle; a text of fewer words has all its words as one shingle."""
        first, hashes = self.windows(width)
        owner = np.searchsorted(self.bounds, first, side="right") - 1
        counts = self.counts()
        owners, values = [owner], [hashes]
        for n in range(1, width):
            few = np.flatnonzero(counts == n)
            if len(few):
                owners.append(few)
                values.append(combine(self.hash, self.bounds[few], n))
        return np.concatenate(owners), np.concatenate(values)


def within(bounds: np.ndarray, width: int) -> np.ndarray:
    """First indices of all runs of ``width`` neighbours that stay inside one text."""
    total = int(bounds[-1])
    fits = np.ones(total, bool)
    for back in range(1, width):
        last = bounds[1:] - back
        fits[last[last >= bounds[:-1]]] = False
    return np.flatnonzero(fits)


def combine(hashes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """One hash for the ``width`` hashes that begin at each index of ``first``."""
    out = np.full(len(first), np.uint64(width), np.uint64)
    for i in range(width):
        out = mix(out * _BASE + hashes[first + i])
    return out


def distinct(owner: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each owner 0..n-1 in rising order, and the owners' bounds in them."""
    order = np.argsort(owner, kind="stable")
    owner, values = owner[order], values[order]
    bounds = np.searchsorted(owner, np.arange(n + 1))
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        values[low:high].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[keep], np.searchsorted(owner[keep], np.arange(n + 1))


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Whole texts of a string column in slices of about ``limit`` bytes; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    everything = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1)
        own = offsets[low : high + 1]
        yield Texts(low, everything[own[0] : own[-1]], own - own[0])
        low = high


def lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and each row's bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values, kind))


@dataclass
class Lines:
    """The ``\\n``-split lines of a slice that hold a word; those of text i are ``bounds[i]:bounds[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first_word: np.ndarray
    last_word: np.ndarray
    bounds: np.ndarray


def lines(texts: Texts, words: Words) -> Lines:
    breaks = np.flatnonzero(texts.data == 10)
    start = np.union1d(texts.offsets[:-1], breaks + 1)
    start = start[start < len(texts.data)]
    end = np.full(len(start), len(texts.data))
    end[:-1] = start[1:]
    broken = texts.data[end - 1] == 10
    first = np.searchsorted(words.start, start)
    last = np.searchsorted(words.start, end)
    full = last > first
    start, end = start[full], (end - broken)[full]
    return Lines(start, end, first[full], last[full], np.searchsorted(start, texts.offsets))


def repeated(words: Words, width: int) -> np.ndarray:
    """Whether each word lies in a run of ``width`` words that occurs twice or more in its text."""
    first, key = words.windows(width)
    owner = np.searchsorted(words.bounds, first, side="right").astype(np.uint64)
    key = mix(key + owner * _BASE)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(change, first[twice], 1)
    np.add.at(change, first[twice] + width, -1)
    return np.cumsum(change[:-1]) > 0


def sums(flags: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` over spans."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[end] - total[start]


def byte_class(pattern: str) -> np.ndarray:
    """A table that marks the given ASCII characters."""
    table = np.zeros(256, bool)
    table[np.frombuffer(pattern.encode("ascii"), np.uint8)] = True
    return table


CODE_POINT = (np.arange(256) & 0xC0) != 0x80  # bytes that begin a character
SPACE = _SPACE
