"""Exact n-gram Jaccard join with PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Two sets of sizes a and b with Jaccard similarity of at least s differ in at most
``k = (1 - s) / (1 + s) * (a + b)`` elements. Sizes are cut into bands, each with the k of its
largest sets. The domain of shingles is cut into groups of three partitions; with enough groups, one of them
holds at most one of the differences, so both sets agree on two of its three partitions. Every such
pair of partitions gives one signature, and similar sets share at least one.

The steps:

1. Documents with equal sets become one class, so that copies are compared once.
2. A class goes on only if some of its smallest shingle hashes occur in another class. A similar
   pair fails this with a probability below 1e-6, so it costs no links in practice and spares
   most of a corpus the signatures.
3. Classes that share a signature are put together under one of them, their pivot: the class whose
   signatures are shared most. A pivot's group is compared inside one task, which gives no more links
   than connect what is similar. Similar sets share one of their rarest shingles, so only
   these are looked up.
4. A group too large for one task is compared with its pivot first, one comparison for each member.
   Two members x and y that are still apart may yet be similar. They differ
   exactly where their differences from the pivot differ (what x adds, then what it lacks). Short
   differences are kept whole and settle it on the spot. Of long ones, the first elements tell which
   pairs may be similar, and these are compared in full: first only as many as could hold together
   what looks alike, then all pairs that are still apart.
5. Connected components over the verified links give each document its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineledger.llm import words as W
from lineledger.llm.graph import connected_components
from lineledger.llm.tables import id_and_text, saved, sources, working_tables

SKETCH = 16  # smallest shingle hashes of a class that are looked up in other classes
PAIRS = ((0, 1), (0, 2), (1, 2))  # of the three partitions of a group
BYTES = 5  # kept of a shingle's hash when sets are compared
GROUP_ROWS = 10_000  # members of a pivot's group beyond which its shingles are split over several tasks
GROUP_SHINGLES = 5_000_000  # of all members together, beyond which one task doesn't hold a group
BROADCAST_IDS = 1_000_000  # 16 MB; with more, texts are shuffled by their id
LEAST_PAIRS = 100_000  # pairs that are compared at once, however few classes there are
MOST_PARTS = 16  # in which pairs are compared, one after the other
BAND_GROWTH = 1.6  # ratio of the sizes at which two neighbouring bands begin


def _sets(width: int, text: pa.Array) -> Iterator[tuple[W.Texts, np.ndarray, np.ndarray, np.ndarray]]:
    """Each slice with its texts' distinct shingles, their bounds, and a hash of every set."""
    for part in W.slices(text):
        owner, values = part.lowered().words().shingles(width)
        values, bounds = W.distinct(owner, values, len(part))
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(W.mix(values), out=total[1:])
        yield part, values, bounds, W.mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def _profiles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, values, bounds, key in _sets(width, batch["text"]):
                size = np.diff(bounds)
                inside = np.arange(len(values)) - np.repeat(bounds[:-1], size)
                short = np.concatenate(([0], np.cumsum(np.minimum(size, SKETCH))))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(part.first, len(part)),
                    pa.array(size.astype(np.int64)), pa.array(key.view(np.int64)),
                    W.lists(values[inside < SKETCH].view(np.int64), short, pa.int64()),
                ], ["doc_id", "n_shingles", "set_id", "sketch"])
    return run


def _packed(values: np.ndarray) -> bytes:
    """The upper bytes of hashes."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, 8 - BYTES :].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // BYTES, 8), np.uint8)
    out[:, 8 - BYTES :] = np.frombuffer(packed, np.uint8).reshape(-1, BYTES)
    return out.view(np.uint64).ravel()


def _classes(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = np.asarray(batch["wanted"]).view(np.uint64)
            for part, values, bounds, key in _sets(width, batch["text"]):
                own = np.flatnonzero(key == wanted[part.first : part.first + len(part)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(key[own].view(np.int64)), pa.array([_packed(values[bounds[i] : bounds[i + 1]]) for i in own], pa.binary()),
                ], ["set_id", "shingles"])
    return run


def signatures(sizes: np.ndarray, bounds: np.ndarray, values: np.ndarray, similarity: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """(set, signature) for sets given as flat values with bounds.

    A set signs in its own band and in the next if a similar set there may be the larger one. Two empty partitions say
    nothing, but long sets of all kinds have some. So there are ``spare`` groups more than needed: similar sets then
    agree in more than ``spare`` groups, and only sets with empty pairs in as many groups sign those.
    """
    owners, out = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    low, band = 1, 0
    largest = int(sizes.max(initial=0)) * similarity.denominator // similarity.numerator
    while low <= largest:
        high = max(low + 1, int(low * BAND_GROWTH))
        differ = int((1 - similarity) / (1 + similarity) * 2 * (high - 1))
        joins = (sizes < high) & (sizes * similarity.denominator >= low * similarity.numerator) & (sizes > 0)
        if differ and joins.any():
            chosen = np.flatnonzero(joins)
            take = np.repeat(joins, np.diff(bounds))
            spare = differ // 24 + 1
            groups = differ // 2 + 1 + spare
            cells = np.zeros((len(chosen), groups * 3), np.uint64)
            at = np.repeat(np.arange(len(chosen)), np.diff(bounds)[chosen])
            np.add.at(cells, (at, (W.mix(values[take]) % np.uint64(groups * 3)).astype(np.int64)),
                      W.mix(values[take] + np.uint64(1)))
            cells = cells.reshape(len(chosen), groups, 3)
            empty = np.stack([(cells[:, :, i] == 0) & (cells[:, :, j] == 0) for i, j in PAIRS], axis=2)
            signs = ~empty | (empty.any(axis=2).sum(axis=1) > spare)[:, None, None]
            cells = W.mix(cells)
            label = np.arange(groups * 3, dtype=np.uint64).reshape(groups, 3) + np.uint64(band << 40)
            pairs = np.stack([cells[:, :, i] * np.uint64(3) + cells[:, :, j] for i, j in PAIRS], axis=2)
            out.append(W.mix(pairs + W.mix(label))[signs])
            owners.append(np.repeat(chosen, signs.sum(axis=(1, 2))))
        low, band = high, band + 1
    return np.concatenate(owners), np.concatenate(out)


def _signed(similarity: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                sets = [_unpacked(x) for x in part["shingles"].to_pylist()]
                sizes = np.array([len(x) for x in sets])
                owner, signature = signatures(sizes, np.concatenate(([0], np.cumsum(sizes))), np.concatenate(sets), similarity)
                yield pa.RecordBatch.from_arrays([
                    pa.array(signature.view(np.int64)), pa.array(np.asarray(part["set_id"])[owner]), pa.array(sizes[owner], pa.int32()),
                ], ["signature", "set_id", "size"])
    return run


def _shared_elsewhere(profiles: DataFrame) -> DataFrame:
    """Classes of which a quarter of the sketch or more occurs in another class."""
    classes = profiles.where("n_shingles > 0").groupBy("set_id").agg(F.first("sketch").alias("sketch"))
    each = classes.select("set_id", F.size("sketch").alias("n"), F.explode("sketch").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1")
    return (each.join(common, "shingle").groupBy("set_id").agg(F.count(F.lit(1)).alias("common"), F.max("n").alias("n"))
            .where("common * 4 >= n").select("set_id"))


def _differences(pairs: DataFrame, classes: DataFrame, similarity: Fraction) -> DataFrame:
    """Pairs (x, y) with the size of x, in how many shingles they differ, these shingles, and whether they link.

    Of sets that differ in more than the size of x, only the first are kept: as many as a set similar to x must share some of.
    """
    reach = (1 - similarity) * (1 + 1 / similarity) / (1 + similarity)  # most differences to a larger set, by size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, apart, linked, first = [], [], [], []
            for one, other in zip(batch["of_x"], batch["of_y"], strict=True):
                left, right = _unpacked(one.as_py()), _unpacked(other.as_py())
                more, less = np.setdiff1d(left, right, assume_unique=True), np.setdiff1d(right, left, assume_unique=True)
                size.append(len(left))
                apart.append(len(more) + len(less))
                linked.append(similarity.denominator * (len(left) - len(more)) >= similarity.numerator * (len(left) + len(less)))
                difference = np.concatenate((more, less)).view(np.int64)
                first.append(difference if len(difference) <= len(left) else difference[: int(reach * len(left)) + 1])
            ends = np.concatenate(([0], np.cumsum([len(x) for x in first])))
            yield pa.RecordBatch.from_arrays([
                batch["x"], batch["y"], pa.array(size, pa.int32()), pa.array(apart, pa.int32()), pa.array(linked, pa.bool_()),
                W.lists(np.concatenate([*first, np.zeros(0, np.int64)]), ends, pa.int64())], ["x", "y", "size", "apart", "linked", "difference"])

    left = classes.select(F.col("set_id").alias("x"), F.col("shingles").alias("of_x"))
    right = classes.select(F.col("set_id").alias("y"), F.col("shingles").alias("of_y"))
    return pairs.join(left, "x").join(right, "y").select("x", "y", "of_x", "of_y").mapInArrow(
        run, "x long, y long, size int, apart int, linked boolean, difference array<long>")


def _spans(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The values of all spans, one after the other."""
    n = end - begin
    return values[np.arange(n.sum()) + np.repeat(begin - np.cumsum(n) + n, n)]


class Rarest:
    """The holders of each element that have it among their rarest: as many as leave too few others for a similar set."""

    def __init__(self, element: np.ndarray, owner: np.ndarray, bounds: np.ndarray, similarity: Fraction):
        size = np.diff(bounds)
        element = element[np.lexsort((element, owner))]
        self.count = size + (-size * similarity.numerator) // similarity.denominator + 1
        self.element, self.bounds = element, bounds
        first = np.arange(len(element)) - bounds[owner] < self.count[owner]
        order = np.argsort(element[first], kind="stable")
        self.holder = owner[first][order]
        self.begin = np.searchsorted(element[first][order], np.arange(element.max(initial=0) + 2))

    def of(self, x: int) -> np.ndarray:
        return self.element[self.bounds[x] : self.bounds[x] + self.count[x]]


def spanning_links(values: np.ndarray, bounds: np.ndarray, similarity: Fraction) -> list[tuple[int, int]]:
    """Links that connect all similar sets, given as flat values with bounds; fewer than there are sets.

    Of two similar sets, each has one of their common elements among its rarest, so beyond the first set only holders of these are compared.
    """
    size, n = np.diff(bounds), len(bounds) - 1
    owner = np.repeat(np.arange(n), size)
    _, element, holders = np.unique(values, return_inverse=True, return_counts=True)
    rank = np.empty(len(holders), np.int32)
    rank[np.argsort(holders, kind="stable")] = np.arange(len(holders), dtype=np.int32)
    element = rank[element]
    own, component, links, rare = np.zeros(len(holders), np.uint8), np.arange(n), [], None
    for x in range(n):
        apart = component[x + 1 :] != component[x]
        if x and apart.any():
            rare = rare or Rarest(element, owner, bounds, similarity)
            near = np.zeros(n, bool)
            near[_spans(rare.holder, rare.begin[rare.of(x)], rare.begin[rare.of(x) + 1])] = True
            apart &= near[x + 1 :]
        other = x + 1 + np.flatnonzero(apart)
        small, large = np.minimum(size[other], size[x]), np.maximum(size[other], size[x])
        other = other[small * similarity.denominator >= large * similarity.numerator]
        if not len(other):
            continue
        own[element[bounds[x] : bounds[x + 1]]] = 1
        starts = np.cumsum(size[other]) - size[other]
        shared = np.add.reduceat(own[_spans(element, bounds[other], bounds[other + 1])], starts, dtype=np.int64)
        own[element[bounds[x] : bounds[x + 1]]] = 0
        linked = other[shared * similarity.denominator >= (size[x] + size[other] - shared) * similarity.numerator]
        joined, first = np.unique(component[linked], return_index=True)
        links += [(x, y) for y in linked[first].tolist()]
        component[np.isin(component, joined)] = component[x]
    return links


def _by_group(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[pa.Table]:
    """The rows of each group in one table. They come sorted by group; the last group of a batch waits for the next."""
    kept: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        key = np.stack([np.asarray(batch[name]).astype(np.int64) for name in names], axis=1)
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist(), len(key)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if high > low:
                if kept and tuple(key[low]) != last:
                    yield pa.Table.from_batches(kept)
                    kept = []
                kept.append(batch.slice(low, high - low))
                last = tuple(key[low])
    if kept:
        yield pa.Table.from_batches(kept)


def _compared(pairs: DataFrame, classes: DataFrame, similarity: Fraction) -> DataFrame:
    """Links (x, y) that connect the similar members x of each group y; a group is held by one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _by_group(batches, "y"):
            x = group["x"].to_numpy()
            pivot_first = np.argsort(x != group["y"].to_numpy(), kind="stable")
            sets = group["shingles"].take(pa.array(pivot_first)).to_pylist()
            bounds = np.concatenate(([0], np.cumsum([len(s) // BYTES for s in sets])))
            links = np.array(spanning_links(_unpacked(b"".join(sets)), bounds, similarity), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(x[pivot_first[links[:, 0]]]), pa.array(x[pivot_first[links[:, 1]]])], ["x", "y"])

    return (pairs.join(classes.withColumnRenamed("set_id", "x"), "x").select("y", "x", "shingles")
            .repartition("y").sortWithinPartitions("y").mapInArrow(run, "x long, y long"))


def _in_parts(pairs: DataFrame, classes: DataFrame) -> list[DataFrame]:
    """``pairs`` cut by y, so that comparing one part ships about half as many whole sets as there are classes.

    A class may be in many pairs. If all were compared at once, its copies would fill the disks.
    """
    parts = min(MOST_PARTS, 1 + pairs.count() // max(LEAST_PAIRS, classes.count() // 2))
    return [pairs.where(F.pmod(F.xxhash64("y"), F.lit(parts)) == i) for i in range(parts)]


class Unions:
    """Disjoint sets over 0, 1, 2 ..., to begin with those that share a label."""

    def __init__(self, labels: np.ndarray):
        first, inverse = np.unique(labels, return_index=True, return_inverse=True)[1:]
        self.parent = first[inverse].tolist()

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def join(self, x: int, y: int) -> bool:
        """Whether the two were apart until now."""
        x, y = self.find(x), self.find(y)
        self.parent[x] = y
        return x != y

    def all(self) -> np.ndarray:
        return np.array([self.find(x) for x in range(len(self.parent))])


class Group:
    """The members of a pivot's group, by what is seen of their differences from the pivot.

    ``owner`` and ``shingle`` list it: in one common order, the first of each member's differences. Two members differ
    exactly where their differences do, so if all of both is seen, their similarity follows. Otherwise, a shared shingle that
    isn't seen in both is unseen in the member whose list ends first, which bounds the similarity from above.
    """

    def __init__(self, size: np.ndarray, apart: np.ndarray, component: np.ndarray, owner: np.ndarray, shingle: np.ndarray, similarity: Fraction):
        self.size, self.apart, self.similarity = size, apart, similarity
        self.unions = Unions(component)
        order = np.lexsort((shingle, owner))
        self.owner, self.shingle = owner[order], shingle[order]
        self.begin = np.searchsorted(self.owner, np.arange(len(size) + 1))
        self.unseen = apart - np.diff(self.begin)

    def judged(self, x: np.ndarray, y: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether pairs with so many shared shingles may be similar, and whether that is certain."""
        unseen = np.maximum(self.unseen[x], self.unseen[y])
        both, differ = self.size[x] + self.size[y], self.apart[x] + self.apart[y] - 2 * (shared + unseen)
        similar = self.similarity.denominator * (both - differ) >= self.similarity.numerator * (both + differ)
        return similar, similar & (self.unseen[x] == 0) & (self.unseen[y] == 0)

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Members of different components that follow each other among the holders of a shingle, the most frequent pairs first."""
        order = np.lexsort((self.owner, self.shingle))
        owner, shingle, component = self.owner[order], self.shingle[order], self.unions.all()
        near = np.flatnonzero((shingle[1:] == shingle[:-1]) & (component[owner[1:]] != component[owner[:-1]]))
        pairs, counts = np.unique(owner[near] * len(self.size) + owner[near + 1], return_counts=True)
        pairs = pairs[np.argsort(-counts, kind="stable")]
        return pairs // len(self.size), pairs % len(self.size)

    def opening(self) -> Iterator[tuple[int, int, bool]]:
        """Links and likely links (x, y, certain) that hold together what is alike: fewer than there are members."""
        supposed = Unions(self.unions.all())
        for x, y in zip(*(p.tolist() for p in self.neighbours())):
            if supposed.find(x) == supposed.find(y):
                continue
            one, other = (self.shingle[self.begin[m]:self.begin[m + 1]] for m in (x, y))
            shared = len(np.intersect1d(one, other, assume_unique=True))
            likely, certain = self.judged(np.array([x]), np.array([y]), np.array([shared]))
            if likely[0]:
                supposed.join(x, y)
                yield x, y, bool(certain[0])

    def rest(self) -> Iterator[tuple[int, int, bool]]:
        """All other pairs of members in different components that are or may be similar; of the certain ones, those that join two."""
        component = self.unions.all()
        order = np.lexsort((component[self.owner], self.shingle))
        owner, shingle = self.owner[order], self.shingle[order]
        at = np.arange(len(owner))
        ends = np.flatnonzero(np.concatenate([(shingle[1:] != shingle[:-1]) | (component[owner[1:]] != component[owner[:-1]]), [True]])) + 1
        # The holders of a shingle stand by component: those after the own component are the partners.
        partners = np.searchsorted(shingle, shingle, "right") - ends[np.searchsorted(ends, at, "right")]
        first = ends[np.searchsorted(ends, at, "right")]
        # A pair's shingles must be counted together, so members are taken whole, each with the partners of a higher component.
        by_owner = np.flatnonzero(partners)[np.argsort(owner[partners > 0], kind="stable")]
        work, start = np.cumsum(partners[by_owner]), 0
        while start < len(by_owner):
            stop = max(start + 1, int(np.searchsorted(work, (work[start - 1] if start else 0) + 2_000_000)))
            stop = int(np.searchsorted(owner[by_owner], owner[by_owner[stop - 1]], "right"))
            own = by_owner[start:stop]
            n = partners[own]
            other = owner[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[own], n)]
            pairs, shared = np.unique(np.repeat(owner[own], n) * len(self.size) + other, return_counts=True)
            x, y = pairs // len(self.size), pairs % len(self.size)
            likely, certain = self.judged(x, y, shared)
            for one, two, sure in zip(x[likely].tolist(), y[likely].tolist(), certain[likely].tolist()):
                if self.unions.join(one, two) if sure else self.unions.find(one) != self.unions.find(two):
                    yield one, two, sure
            start = stop


def _apart(compared: DataFrame, components: DataFrame, similarity: Fraction, opening: bool) -> DataFrame:
    """Pairs (x, y, certain) of a pivot's group in different components that are or may be similar."""
    def pairs(table: pa.Table) -> pa.RecordBatch:
        read = lambda name: table[name].to_numpy().astype(np.int64)
        sets = [np.asarray(x.values) for x in table["difference"]]
        x = read("x")
        group = Group(read("size"), read("apart"), read("component"), np.repeat(np.arange(len(x)), [len(s) for s in sets]), np.concatenate(sets), similarity)
        found = np.array(list(group.opening() if opening else group.rest()), dtype=np.int64).reshape(-1, 3)
        left, right = x[found[:, 0]], x[found[:, 1]]
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(left, right)), pa.array(np.maximum(left, right)), pa.array(found[:, 2] == 1)],
                                          ["x", "y", "certain"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _by_group(batches, "y", "part"):
            yield pairs(group.combine_chunks())

    members = (compared.join(components.withColumnRenamed("node", "x"), "x", "left")
               .withColumn("component", F.coalesce("component", "x")))
    groups = (members.groupBy("y").agg(F.min("component").alias("_a"), F.max("component").alias("_b"), F.count(F.lit(1)).alias("_n"))
              .where("_a != _b").select("y", (F.floor(F.col("_n") / GROUP_ROWS) + 1).alias("parts")))
    rows = (members.join(groups, "y").withColumn("part", F.explode(F.sequence(F.lit(0), (F.col("parts") - 1).cast("int"))))
            .select("y", "part", "x", "size", "apart", "component",
                    F.filter("difference", lambda s: F.pmod(F.shiftrightunsigned(s, 24), F.col("parts")) == F.col("part")).alias("difference"))
            .where("size(difference) > 0"))
    return rows.repartition("y", "part").sortWithinPartitions("y", "part").mapInArrow(run, "x long, y long, certain boolean").distinct()


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` after more ``links``; only these, drawn between components, are searched for connections."""
    of = {end: components.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")) for end in ("x", "y")}
    between = links.join(of["x"], "x", "left").join(of["y"], "y", "left").select(F.coalesce("of_x", "x").alias("x"), F.coalesce("of_y", "y").alias("y"))
    joined = connected_components(between.where("x != y").distinct(), "x", "y")
    known = components.unionByName(joined.select("node", F.col("node").alias("component"))).distinct()
    names = joined.select(F.col("node").alias("component"), F.col("component").alias("_name"))
    return known.join(names, "component", "left").select("node", F.coalesce("_name", "component").alias("component"))


def _with_large_groups(components: DataFrame, pairs: DataFrame, classes: DataFrame, similarity: Fraction) -> DataFrame:
    """``components`` after the links in groups that no single task could hold."""
    with working_tables(pairs.sparkSession) as working:
        compared = [working(_differences(part, classes, similarity), "differences") for part in _in_parts(pairs.where("x != y"), classes)]
        components = saved(_merged(components, reduce(DataFrame.unionByName, compared).where("linked").select("x", "y")), "components")
        for opening in (True, False):
            found = reduce(DataFrame.unionByName, [working(_apart(part, components, similarity, opening), "found") for part in compared])
            checked = [working(_differences(part, classes, similarity).where("linked").select("x", "y"), "links")
                       for part in _in_parts(found.where("not certain").select("x", "y").distinct(), classes)]
            more = reduce(DataFrame.unionByName, checked, found.where("certain").select("x", "y"))
            if not more.isEmpty():
                components = saved(_merged(components, more), "components")
    return components


def _components(docs: DataFrame, profiles: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """(node, component) for the classes that are similar to another."""
    with working_tables(docs.sparkSession) as working:
        alive = working(_shared_elsewhere(profiles), "alive")
        chosen = (profiles.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("chosen")).join(alive, "set_id")
                  .select("chosen", F.col("set_id").alias("wanted")))
        if alive.count() <= BROADCAST_IDS:
            chosen = F.broadcast(chosen)
        classes = working(docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["chosen"])).select("wanted", "text")
                          .mapInArrow(_classes(width), "set_id long, shingles binary"), "classes")

        signed = classes.mapInArrow(_signed(similarity), "signature long, set_id long, size int")
        common = signed.groupBy("signature").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1")
        shared = working(signed.join(common, "signature"), "shared")
        weight = shared.groupBy("set_id").agg(F.sum("classes").alias("weight"))
        pivots = shared.join(weight, "set_id").groupBy("signature").agg(F.max(F.struct("weight", "set_id"))["set_id"].alias("y"))
        pairs = working(shared.join(pivots, "signature").select(F.col("set_id").alias("x"), "y", "size").distinct(), "pairs")

        large = working(pairs.groupBy("y").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles"))
                        .where((F.col("n") > GROUP_ROWS) | (F.col("shingles") > GROUP_SHINGLES)).select("y"), "large")
        links = [working(_compared(part, classes, similarity), "links") for part in _in_parts(pairs.join(large, "y", "left_anti"), classes)]
        components = connected_components(reduce(DataFrame.unionByName, links), "x", "y")
        return components if large.isEmpty() else _with_large_groups(components, pairs.join(large, "y", "left_semi"), classes, similarity)


def similar_groups(docs: DataFrame, width: int = 5, similarity: Fraction = Fraction(4, 5),
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, set_id, component_id) for every row of ``docs``.

    Texts are lower-cased (A-Z) and cut at ASCII white space. A text's set holds its distinct shingles
    of ``width`` words, or its whole word sequence if it has fewer. Two texts link when the
    Jaccard similarity of their sets is at least ``similarity``; ``component_id`` is the smallest doc_id
    reachable by links. Texts that are null or without words have no shingles and link with nothing:
    they keep their own doc_id. Repeated rows are copies of each other. A null doc_id takes part
    like any other row but names no component. Other columns are ignored; an empty table gives an
    empty result.
    """
    docs = id_and_text(docs, id_col, text_col)
    kind = dict(docs.dtypes)["doc_id"]
    profiles = saved(docs.mapInArrow(_profiles(width), f"doc_id {kind}, n_shingles long, set_id long, sketch array<long>"), "profiles")
    components = _components(docs, profiles, width, similarity)
    group = profiles.groupBy("set_id").agg(F.min("doc_id").alias("least")).join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = group.groupBy("component").agg(F.min("least").alias("component_id"))
    of_set = group.join(named, "component").select("set_id", "component_id")
    return (profiles.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id")
            .select("doc_id", "n_shingles", "set_id",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85% alike."""
    return similar_groups(spark.read.parquet(sources(sf_dir, "documents")), 4, Fraction(85, 100)).select("doc_id", "n_shingles", "component_id")
