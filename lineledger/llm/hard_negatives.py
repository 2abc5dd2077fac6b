"""Hard negatives: for an anchor and each of its best positives, the closest vectors of other labels in a score window.

Scores are inner products of whole-number vectors. Each half of a vector has its own codebook, and the two nearest entries
form the vector's cell. The score of any vector in a cell is at most the sum of two half scores, each raised by the radius
of its entry. An anchor visits cells in falling order of this bound, which a heap over both sorted halves gives, and stops
once no cell ahead can still change one of its windows. The results therefore equal a comparison with all vectors.

The visit goes in two steps: the first cells give each window a score to beat, then follow all cells whose bound reaches
it. Cells are put together to regions of about ``REGION`` vectors, and larger cells are split. Each region meets each pack
of anchors once, so that neither many copies of one vector nor a large label ends up in a single task. The codebooks are
learned from ``SAMPLE`` vectors at most; all vectors are indexed.

Vectors without an id or a label take no part, nor do those that ``whole_vectors`` leaves out or that differ in length
from most of the sample. Rows that share an anchor's id are neither its positives nor its negatives, and repeated anchors
count once. An empty table gives an empty result. Components must stay below 2 ** 21 in size.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineledger.llm.tables import saved
from lineledger.llm.vector_codes import matrix

SAMPLE = 5_000
CELL = 4_096
MOST_ENTRIES = 256
REGION = 16_384
PACK = 100_000
FIRST = 1_024
BLOCK = 4_000_000
LARGEST = 1 << 21
ANY = 1 << 62
FOUND = "anchor_id long, at int, neighbour long, score long"


def learn_halves(sample: np.ndarray, entries: int, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """A codebook for each half of the vectors in ``sample``."""
    books = []
    for half in np.array_split(sample, 2, axis=1):
        book = half[np.linspace(0, len(half) - 1, entries).astype(int)]
        for _ in range(rounds):
            near = _nearest(half, book)[0]
            counts = np.bincount(near, minlength=entries)
            sums = np.zeros_like(book)
            np.add.at(sums, near, half)
            book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
        books.append(book)
    return books[0], books[1]


def _nearest(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    near = ((book ** 2).sum(1) - 2 * points @ book.T).argmin(1)
    return near, np.sqrt(((points - book[near]) ** 2).sum(1))


def best_cells(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Pairs of places in falling order of ``first[i] + second[j]``."""
    one, two = np.argsort(-first), np.argsort(-second)
    heap = [(-(first[one[0]] + second[two[0]]), 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(one[i]), int(two[j])
        if j + 1 < len(two):
            heapq.heappush(heap, (-(first[one[i]] + second[two[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(one):
            heapq.heappush(heap, (-(first[one[i + 1]] + second[two[0]]), i + 1, 0))


@dataclass
class Cells:
    """The codebooks, and for each cell its number of vectors and its regions; all bounded by ``MOST_ENTRIES``."""

    books: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray
    region: np.ndarray
    pieces: np.ndarray

    def visits(self, anchor: np.ndarray, least: float, opening: bool) -> Iterator[int]:
        """The cells an anchor sees first, until they hold ``FIRST`` vectors; or those after them that can reach ``least``."""
        halves = np.array_split(anchor, 2)
        # Scores are whole numbers, so one more makes up for rounding.
        one, two = (h @ b.T + np.linalg.norm(h) * r + 1 for h, b, r in zip(halves, self.books, self.radii))
        seen = 0
        for bound, i, j in best_cells(one, two):
            if bound < least:
                return
            cell = i * len(two) + j
            if (seen < FIRST) == opening and self.sizes[cell]:
                yield cell
            seen += self.sizes[cell]
            if opening and seen >= FIRST:
                return


def indexed(vectors: DataFrame) -> tuple[DataFrame, Cells] | None:
    """``vectors`` (vec_id, label, numbers) with their region and cell, and the index over them; None if there are none."""
    rows = vectors.count()
    sample = [r.numbers for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("numbers").limit(SAMPLE).collect()]
    if not sample or not max(map(len, sample)):
        return None
    size = Counter(map(len, sample)).most_common(1)[0][0]
    sample = np.array([s for s in sample if len(s) == size], dtype=np.float64)
    entries = min(len(sample), max(4, min(MOST_ENTRIES, int(np.ceil(np.sqrt(rows / CELL))))))
    books = learn_halves(sample, entries)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points = matrix(batch.column("numbers")).astype(np.float64)
            if np.abs(points).max() >= LARGEST:
                raise ValueError("a vector has a component that is too large")
            (one, far), (two, wide) = (_nearest(h, b) for h, b in zip(np.array_split(points, 2, axis=1), books))
            numbers = pa.array([p.tobytes() for p in points.astype(np.int32)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), numbers, pa.array(one * entries + two),
                                              pa.array(far), pa.array(wide)], ["vec_id", "label", "numbers", "cell", "far", "wide"])

    schema = "vec_id long, label long, numbers binary, cell long, far double, wide double"
    index = saved(vectors.where(F.size("numbers") == size).mapInArrow(placed, schema), "vector-cells")
    found = index.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("far"), F.max("wide").alias("wide")).collect()
    sizes, radii = np.zeros(entries * entries, dtype=np.int64), np.zeros((2, entries))
    for r in found:
        sizes[r["cell"]] = r["n"]
        one, two = divmod(r["cell"], entries)
        radii[0, one], radii[1, two] = max(radii[0, one], r["far"]), max(radii[1, two], r["wide"])
    pieces = np.maximum(1, -(-sizes // REGION))
    region, last, room = np.zeros_like(sizes), -1, 0
    for cell, n in enumerate(sizes):
        if pieces[cell] > 1 or n > room:
            region[cell], room = last + 1, REGION - n if pieces[cell] == 1 else 0
            last += pieces[cell]
        else:
            region[cell], room = last, room - n
    cells = Cells(books, (radii[0], radii[1]), sizes, region, pieces)
    place = index.sparkSession.createDataFrame([(i, int(region[i]), int(pieces[i])) for i in np.flatnonzero(sizes).tolist()],
                                               "cell long, first long, pieces long")
    spread = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("pieces"))
    return index.join(F.broadcast(place), "cell").select("vec_id", "label", "numbers", "cell", spread.alias("region")), cells


def _region_search(wanted: int, same: bool):
    """For each window of each anchor, the ``wanted`` best vectors of one region that have the same or another label."""
    def search(key, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            rows = rows.sort_by("vec_id")
            ids, labels, cells = (rows[c].to_numpy() for c in ("vec_id", "label", "cell"))
            points = np.frombuffer(b"".join(rows["numbers"].to_pylist()), dtype=np.int32).reshape(len(rows), -1).astype(np.float64)
            own, own_labels = anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy()
            asked = [np.frombuffer(c, dtype=np.int64) for c in anchors["cells"].to_pylist()]
            least, high = (np.array(anchors[c].to_pylist(), dtype=np.float64) for c in ("least", "high"))
            by_cell = defaultdict(list)
            for anchor, visited in enumerate(asked):
                for cell in visited.tolist():
                    by_cell[cell].append(anchor)
            numbers = anchors["numbers"].to_pylist()
            for cell, visitors in by_cell.items():
                at = np.flatnonzero(cells == cell)
                if not len(at):
                    continue
                step = max(1, BLOCK // len(at))
                for start in range(0, len(visitors), step):
                    some = np.array(visitors[start:start + step])
                    vectors = np.frombuffer(b"".join([numbers[i] for i in some]), dtype=np.int32).reshape(len(some), -1)
                    scores = vectors.astype(np.float64) @ points[at].T
                    fits = ((own_labels[some][:, None] == labels[at][None]) == same) & (own[some][:, None] != ids[at][None])
                    for window in range(least.shape[1]):
                        found.append(_best(scores, fits, some, at, window, least, high, wanted))
        parts = [np.concatenate(p) for p in zip(*found)] if found else [np.empty(0, np.int64)] * 4
        anchor, window, place, score = parts
        # Of each window, only the best of the whole region go on.
        order = np.lexsort((place, -score, window, anchor))
        anchor, window, place, score = (p[order] for p in (anchor, window, place, score))
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1])])[:len(anchor)]
        begin = np.maximum.accumulate(np.where(new, np.arange(len(anchor)), 0))
        keep = np.arange(len(anchor)) - begin < wanted
        anchor, window, place, score = (p[keep] for p in (anchor, window, place, score))
        return pa.table({"anchor_id": own[anchor] if found else anchor, "at": window.astype(np.int32),
                         "neighbour": ids[place] if found else place, "score": score.astype(np.int64)})
    return search


def _best(scores: np.ndarray, fits: np.ndarray, some: np.ndarray, at: np.ndarray, window: int, least: np.ndarray,
          high: np.ndarray, wanted: int) -> tuple[np.ndarray, ...]:
    """Scores in the window that may be among the ``wanted`` best; raises ``least`` to the lowest of these."""
    inside = fits & (scores >= least[some, window][:, None]) & (scores <= high[some, window][:, None])
    many = np.flatnonzero(inside.sum(1) > wanted)
    if len(many):
        low = np.partition(np.where(inside[many], scores[many], -np.inf), -wanted, axis=1)[:, -wanted]
        least[some[many], window] = low
        inside[many] &= scores[many] >= low[:, None]
        # Where scores tie, the first by id are enough: rows are in order of their ids.
        tied = np.flatnonzero(inside[many].sum(1) > 2 * wanted)
        for r in many[tied]:
            hits = np.flatnonzero(inside[r])
            order = hits[np.argsort(-scores[r, hits], kind="stable")]
            inside[r, order[wanted:]] = False
    row, column = np.nonzero(inside)
    return some[row], np.full(len(row), window), at[column], scores[row, column]


def _ranked(found: DataFrame, wanted: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "at").orderBy(F.desc("score"), "neighbour")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def nearest_in_windows(anchors: DataFrame, index: DataFrame, cells: Cells, wanted: int, same: bool) -> DataFrame:
    """The ``wanted`` best vectors for each window of each anchor: anchor_id, at (number of the window), neighbour, score, rank.

    ``anchors`` has anchor_id, label, numbers (as in the index), and the windows' bounds as arrays ``low`` and ``high``.
    """
    packs = max(1, -(-anchors.count() // PACK))
    asks = ("region long, pack long, anchor_id long, label long, numbers binary, least array<long>, high array<long>, cells binary")

    def requests(batches: Iterator[pa.RecordBatch], opening: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                regions = defaultdict(list)
                vector = np.frombuffer(r["numbers"], dtype=np.int32).astype(np.float64)
                for cell in cells.visits(vector, min(r["least"], default=ANY), opening):
                    for piece in range(cells.pieces[cell]):
                        regions[int(cells.region[cell]) + piece].append(cell)
                rows += [{"region": region, "pack": r["anchor_id"] % packs, "anchor_id": r["anchor_id"], "label": r["label"],
                          "numbers": r["numbers"], "least": r["least"], "high": r["high"],
                          "cells": np.array(found, dtype=np.int64).tobytes()} for region, found in regions.items()]
            kinds = [pa.int64()] * 4 + [pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip([c.split()[0] for c in asks.split(", ")], kinds))))

    blocks = index.withColumn("pack", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(packs - 1).cast("long"))))

    def visit(asking: DataFrame, opening: bool) -> DataFrame:
        asked = asking.repartition("anchor_id").mapInArrow(lambda b: requests(b, opening), asks)
        pairs = asked.groupBy("region", "pack").cogroup(blocks.groupBy("region", "pack"))
        return pairs.applyInArrow(_region_search(wanted, same), FOUND)

    start = anchors.withColumn("least", F.col("low"))
    opened = saved(_ranked(visit(start, True), wanted).drop("rank"), "first-neighbours")
    full = (_ranked(opened, wanted).where(F.col("rank") == wanted).groupBy("anchor_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("at", "score"))).alias("_full")))
    beat = F.transform("low", lambda low, at: F.coalesce(F.try_element_at("_full", at), low))
    rest = anchors.join(full, "anchor_id", "left").withColumn("least", beat).drop("_full")
    return _ranked(opened.unionByName(visit(rest, False)), wanted)


def _hundredth(number: Column) -> Column:
    """A hundredth of a whole number, rounded down."""
    return F.call_function("div", number - F.pmod(number, F.lit(100)), F.lit(100))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95) -> DataFrame:
    """The best ``negatives`` for each anchor and each of its best ``positives``.

    ``vectors`` has vec_id (long), label (a whole number) and numbers (array of long). Negatives have another label and a score of
    ``least`` to ``most`` percent of the positive's. Higher scores come first, then smaller ids.
    """
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    labelled = vectors.where("vec_id is not null and label is not null").select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "numbers")
    built = indexed(labelled)
    if built is None:
        return vectors.sparkSession.createDataFrame([], schema)
    index, cells = built
    anchors = saved(index.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "numbers").dropDuplicates(["anchor_id"]), "anchors")
    whole = anchors.withColumns({"low": F.array(F.lit(-ANY)), "high": F.array(F.lit(ANY))})
    near = saved(nearest_in_windows(whole, index, cells, positives, True), "positives")
    near = near.select("anchor_id", (F.col("rank") - 1).alias("at"), F.col("neighbour").alias("positive_id"), F.col("score").alias("positive_score"))
    score = F.col("positive_score")
    bounds = near.withColumns({"low": -_hundredth(-least * score), "high": _hundredth(most * score)})
    windows = bounds.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("at", "low", "high"))).alias("w"))
    asked = anchors.join(windows, "anchor_id").select("anchor_id", "label", "numbers", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    found = nearest_in_windows(asked, index, cells, negatives, False)
    return found.join(near, ["anchor_id", "at"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("neighbour").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
