"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The codebooks are the means of the parts assigned to them, in whole numbers, so that every run gives the same codes.
Between rounds each part keeps its entry with an upper bound on the distance to it, its next closest entries with a lower
bound each, and one outer bound for all others. Entries move little from round to round. While the upper bound stays
below the lower ones, no distance is computed. Otherwise the listed entries are compared in whole numbers, and all
entries only if the outer bound is reached too. The number of listed entries shrinks to what the round before needed.

Vectors that are null, hold a null or non-finite component, or differ in length from the vector with the smallest id take
no part. Repeated rows count each time. With fewer vectors than entries, there are as many entries as vectors. An empty
table gives an empty result. Components must stay below 8,192 in size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineledger.llm.tables import Versions, sources
from lineledger.operators.joins import bounded_broadcast

LARGEST = 1 << 25
UP, DOWN = 1 + 1e-12, 1 - 1e-12
FEW = 0.1  # of the parts in doubt may need more entries than are listed


def whole_vectors(vectors: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding",
                  label_col: str = "label") -> DataFrame:
    """vec_id, label and the components times ``scale``, rounded down, of vectors without null or non-finite components."""
    finite = F.forall(vectors[vector_col], lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    numbers = F.transform(vectors[vector_col], lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(finite).select(vectors[id_col].alias("vec_id"), vectors[label_col].alias("label"), numbers.alias("numbers"))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long lists as rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


@dataclass
class Kept:
    """What each part of each vector keeps between rounds; the first of ``near`` is its entry."""

    near: np.ndarray
    upper: np.ndarray
    lower: np.ndarray
    outer: np.ndarray

    def packed(self) -> tuple[pa.Array, pa.Array]:
        # Bounds are stored in half the width and widened by one step, so that they stay bounds.
        upper = np.nextafter(self.upper.astype(np.float32), np.float32(np.inf))[..., None]
        below = np.nextafter(np.concatenate([self.lower, self.outer[..., None]], -1).astype(np.float32), np.float32(-np.inf))
        bounds = np.concatenate([upper, below], -1)
        return (pa.array([r.tobytes() for r in self.near.astype(np.uint8)], pa.binary()),
                pa.array([r.tobytes() for r in bounds], pa.binary()))

    @classmethod
    def unpacked(cls, near: pa.Array, bounds: pa.Array, parts: int, listed: int) -> Kept:
        """The kept state with at most ``listed`` entries besides the assigned one."""
        n = len(near)
        entries = np.frombuffer(b"".join(near.to_pylist()), dtype=np.uint8).reshape(n, parts, -1).astype(np.int64)
        values = np.frombuffer(b"".join(bounds.to_pylist()), dtype=np.float32).reshape(n, parts, -1).astype(np.float64)
        return cls(entries[..., :listed + 1], values[..., 0], values[..., 1:listed + 1], values[..., listed + 1:].min(-1))


def _ordered(points: np.ndarray, entries: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries by their distance, ties by number, and the squared distances in that order."""
    squares = ((points[:, None, :] - entries) ** 2).sum(-1)
    order = np.lexsort((np.broadcast_to(numbers, squares.shape), squares))
    return np.take_along_axis(np.broadcast_to(numbers, squares.shape), order, 1), np.take_along_axis(squares, order, 1)


def first_round(points: np.ndarray, book: np.ndarray, listed: int) -> Kept:
    """Compare every part with all entries. ``points``: vectors x parts x width; ``book``: parts x entries x width."""
    n, parts, _ = points.shape
    kept = Kept(np.zeros((n, parts, listed + 1), np.int64), np.zeros((n, parts)), np.zeros((n, parts, listed)), np.zeros((n, parts)))
    for part in range(parts):
        _compare_all(points, book, kept, np.arange(n), part)
    return kept


def _compare_all(points: np.ndarray, book: np.ndarray, kept: Kept, rows: np.ndarray, part: int) -> np.ndarray:
    listed = kept.lower.shape[-1]
    near, squares = _ordered(points[rows, part], book[part][None], np.arange(book.shape[1])[None])
    far = np.sqrt(squares)
    kept.near[rows, part] = near[:, :listed + 1]
    kept.upper[rows, part] = far[:, 0] * UP
    kept.lower[rows, part] = far[:, 1:listed + 1] * DOWN
    kept.outer[rows, part] = far[:, listed + 1] * DOWN if far.shape[1] > listed + 1 else np.inf
    return far


def next_round(points: np.ndarray, book: np.ndarray, kept: Kept, moved: np.ndarray) -> np.ndarray:
    """Bring ``kept`` up to date with a ``book`` whose entries have ``moved`` (parts x entries) at most that far.

    Returns how many parts in doubt had 0, 1, 2 ... other entries within their upper bound.
    """
    parts, entries, _ = book.shape
    part = np.arange(parts)[None, :, None]
    shift = moved[part, kept.near]
    kept.upper += shift[..., 0]
    kept.lower -= shift[..., 1:]
    kept.outer -= moved.max(1)
    row, at = np.nonzero(kept.upper >= np.minimum(kept.lower.min(-1, initial=np.inf), kept.outer))
    needs = np.zeros(entries, dtype=np.int64)
    if not len(row):
        return needs
    within = (kept.lower[row, at] <= kept.upper[row, at][:, None]).sum(-1)
    numbers = kept.near[row, at]
    near, squares = _ordered(points[row, at], book[at[:, None], numbers], numbers)
    far = np.sqrt(squares)
    sure = far[:, 0] * UP < kept.outer[row, at]
    kept.near[row, at], kept.upper[row, at], kept.lower[row, at] = near, far[:, 0] * UP, far[:, 1:] * DOWN
    needs += np.bincount(within[sure], minlength=entries)
    for p in range(parts):
        rows = row[~sure & (at == p)]
        if len(rows):
            before = kept.upper[rows, p]
            far = _compare_all(points, book, kept, rows, p)
            needs += np.bincount((far[:, 1:] <= before[:, None]).sum(-1), minlength=entries)
    return needs


@dataclass
class Codebooks:
    """Entries of each part (parts x entries x width) and the codes of all vectors under them."""

    entries: np.ndarray
    codes: DataFrame

    def digest(self) -> str:
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def coded(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> Codebooks:
    """Learn codebooks from all of ``vectors`` (vec_id, label, numbers) and encode them.

    ``codes`` has vec_id, label, code (one byte for each part) and error, the squared distances summed over the parts.
    """
    spark = vectors.sparkSession
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "numbers").select("numbers").limit(entries).collect()
    types = vectors.schema
    kinds = f"vec_id {types['vec_id'].dataType.simpleString()}, label {types['label'].dataType.simpleString()}"
    if not first:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), spark.createDataFrame([], f"{kinds}, code binary, error long"))
    size = len(first[0].numbers)
    if not size or size % parts:
        raise ValueError(f"vectors of length {size} can't be cut into {parts} equal parts")
    width = size // parts
    alike = [r.numbers for r in first if len(r.numbers) == size]
    book = np.array(alike, dtype=np.int64).reshape(len(alike), parts, width).transpose(1, 0, 2)
    count = book.shape[1]
    listed = min(max(1, count // 4), count - 1)
    state = vectors.where(F.size("numbers") == size)
    held, moved = Versions(spark, "vector-codes"), None
    schema = f"{kinds}, numbers array<long>, near binary, bounds binary, sums array<long>"

    def assigned(batches: Iterator[pa.RecordBatch], book: np.ndarray, moved: np.ndarray | None, listed: int,
                 last: bool) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(book), np.zeros(book.shape[:2], dtype=np.int64)
        needs, empty = np.zeros(count, dtype=np.int64), None
        for batch in batches:
            if not len(batch):
                continue
            points = matrix(batch.column("numbers")).astype(np.int64).reshape(len(batch), parts, width)
            if np.abs(points).max() >= LARGEST:
                raise ValueError("a vector has a component that is too large")
            if moved is None:
                kept = first_round(points, book, listed)
            else:
                kept = Kept.unpacked(batch.column("near"), batch.column("bounds"), parts, listed)
                needs += next_round(points, book, kept, moved)
            entry = kept.near[..., 0]
            if last:
                error = ((points - book[np.arange(parts)[None], entry]) ** 2).sum((1, 2))
                code = pa.array([r.tobytes() for r in entry.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), code, pa.array(error)],
                                                 ["vec_id", "label", "code", "error"])
                continue
            for part in range(parts):
                np.add.at(sums[part], entry[:, part], points[:, part])
                counts[part] += np.bincount(entry[:, part], minlength=count)
            names = ["vec_id", "label", "numbers", "near", "bounds", "sums"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:3]), *kept.packed(),
                                              pa.nulls(len(batch), pa.list_(pa.int64()))], names)
            empty = [pa.nulls(1, batch.column(c).type) for c in names[:3]] + [pa.nulls(1, pa.binary())] * 2
        if empty:
            totals = np.concatenate([sums.ravel(), counts.ravel(), needs])
            yield pa.RecordBatch.from_arrays([*empty, pa.array([totals], pa.list_(pa.int64()))], names)

    for _ in range(rounds):
        step = state.mapInArrow(lambda b, k=book, m=moved, s=listed: assigned(b, k, m, s, False), schema)
        written = held.following(step)
        found = (written.where("sums is not null").select(F.posexplode("sums").alias("at", "sum")).groupBy("at").agg(F.sum("sum").alias("sum"))
                 .orderBy("at").collect())
        totals = np.array([r.sum for r in found], dtype=np.int64)
        sums, counts, needs = np.split(totals, [book.size, book.size + parts * count])
        counts = counts.reshape(parts, count, 1)
        after = np.where(counts > 0, sums.reshape(book.shape) // np.maximum(counts, 1), book)
        moved, book = np.sqrt(((after - book) ** 2).sum(-1)) * UP, after
        if needs.sum():
            enough = int(np.searchsorted(np.cumsum(needs), (1 - FEW) * needs.sum()))
            listed = min(listed, max(1, enough))
        state = written.where("sums is null").drop("sums")
    final = state.mapInArrow(lambda b, k=book, m=moved, s=listed: assigned(b, k, m, s, True), f"{kinds}, code binary, error long")
    return Codebooks(book, final)


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code and error of each embedding, the error summed over its label, and a digest of the codebooks."""
    found = coded(whole_vectors(spark.read.parquet(sources(sf_dir, "embeddings")), 4096))
    sums = found.codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    joined = found.codes.join(bounded_broadcast(sums), F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(found.digest()).alias("codebooks_sha256"))
