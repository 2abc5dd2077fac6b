"""Passages that repeat across documents, exactly or nearly, by collinear chaining.

1. Of every six neighbouring runs of six words, the one with the smallest hash is a seed. Two texts that share
   eleven words in a row share a seed there, and one seed is enough for them to be compared.
2. Each seed is matched with the smallest doc_id that has it, and with the smallest that also has the words after it,
   nearly as many as a passage needs. So common lines that many documents hold don't hide who shares a whole passage,
   and a passage in n documents still gives at most two matches for each seed and document.
3. The matches of two documents are chained: both positions must rise, and gaps cost by their length. A Fenwick tree
   gives the best predecessor (Abouelhoda and Ohlebusch, 2005).
4. Chains are aligned word by word along their diagonals and extended at both ends.
5. An aligned part counts if it is long enough by itself. Those that touch, from one source or several, make one passage.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineledger.llm import words as W
from lineledger.llm.tables import id_and_text, saved, sources, working_tables

RUN = 6  # words of a seed
WINDOW = 6  # neighbouring runs of which one is a seed
BRIDGE = 40  # words between two matches on one diagonal that are taken as one fragment
GAP_COST = 0.2  # of each word that a chain skips on either side
MARGIN = 60  # words beyond a chain in which its alignment may go on
MISMATCH = 2  # equal words that make up for a different one
DROP = 20  # loss of score at which a part ends


def seeds(words: W.Words, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word in it, hash, hash of the ``reach`` words from there, whether the text has that many) of a slice's seeds.

    Where a few words come again and again, the same seed follows itself closely. Its second, third ... place then
    counts as another seed, so that two such stretches match in step.
    """
    first, key = words.windows(RUN)
    owner = np.searchsorted(words.bounds, first, side="right") - 1
    chosen = np.zeros(len(key), bool)
    if len(key) >= WINDOW:
        least = np.lib.stride_tricks.sliding_window_view(key, WINDOW).min(axis=1)
        least[owner[: len(least)] != owner[WINDOW - 1 :]] = 0
        around = np.concatenate((np.zeros(WINDOW - 1, np.uint64), least, np.zeros(WINDOW - 1, np.uint64)))
        chosen = np.lib.stride_tricks.sliding_window_view(around, WINDOW).max(axis=1) == key
    bounds = np.searchsorted(owner, np.arange(len(words.bounds)))
    for i in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < WINDOW)):
        chosen[bounds[i] + key[bounds[i] : bounds[i + 1]].argmin()] = True
    taken = np.flatnonzero(chosen)
    owner, start, key = owner[taken], first[taken], key[taken]
    at, whole = start - words.bounds[owner], start + reach <= words.bounds[owner + 1]
    stretch = np.zeros(len(at), np.uint64)
    stretch[whole] = W.combine(words.hash, start[whole], reach)
    order = np.lexsort((at, W.mix(key + owner.astype(np.uint64))))
    again = np.zeros(len(at), bool)
    again[1:] = (key[order][1:] == key[order][:-1]) & (owner[order][1:] == owner[order][:-1]) & (np.diff(at[order]) <= 4 * WINDOW)
    place = np.arange(len(at))
    rank = np.zeros(len(at), np.uint64)
    rank[order] = place - np.maximum.accumulate(np.where(again, 0, place))
    return owner, at, np.where(rank > 0, W.mix(key + rank), key), stretch, whole


def _seeded(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch["text"]):
            owner, at, key, stretch, whole = seeds(part.lowered().words(), reach)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(owner + part.first)), pa.array(at.astype(np.int32)), pa.array(key.view(np.int64)),
                pa.array(stretch.astype(np.uint32).view(np.int32), mask=~whole)], ["doc_id", "at", "seed", "stretch"])


def chains(start: list[int], source: list[int], length: list[int]) -> list[list[int]]:
    """Disjoint chains of fragments, best first, each as rising indices. Fragments come by rising start.

    A chain's score is its fragments' words less what its gaps cost. The tree holds, by where fragments end in the
    source, the best score so far with the cost up to there given back; so one prefix maximum finds the predecessor.
    """
    n = len(start)
    ends = sorted(source[i] + length[i] for i in range(n))
    tree: list[tuple[float, int]] = [(0.0, -1)] * (n + 1)
    score, before = [0.0] * n, [-1] * n
    closing = sorted(range(n), key=lambda i: start[i] + length[i])
    closed = 0
    for i in range(n):
        while closed < n and start[closing[closed]] + length[closing[closed]] <= start[i]:
            j = closing[closed]
            closed += 1
            value = (score[j] + GAP_COST * (start[j] + source[j] + 2 * length[j]), j)
            k = bisect_right(ends, source[j] + length[j])
            while k <= n:
                tree[k] = max(tree[k], value)
                k += k & -k
        best, k = (0.0, -1), bisect_right(ends, source[i])
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - GAP_COST * (start[i] + source[i])
        score[i] = length[i] + max(0.0, gain)
        before[i] = best[1] if gain > 0 else -1
    out, used = [], [False] * n
    for i in sorted(range(n), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of matches that come sorted by document, source and position; the last pair of a batch waits for the next."""
    def flush(table: pa.Table) -> pa.RecordBatch:
        doc, other = (table[c].combine_chunks().dictionary_encode() for c in ("doc_id", "source_id"))
        doc, other = (np.asarray((x if isinstance(x, pa.DictionaryArray) else x.chunk(0)).indices) for x in (doc, other))
        at, there = (table[c].to_numpy().astype(np.int64) for c in ("at", "source_at"))
        pair = np.concatenate(([True], (doc[1:] != doc[:-1]) | (other[1:] != other[:-1])))
        new = pair.copy()
        new[1:] |= (np.diff(at - there) != 0) | (np.diff(at) > BRIDGE)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        start, source, length = at[first], there[first], at[last] - at[first] + RUN
        groups = np.append(np.flatnonzero(pair[first]), len(first))
        row, parts = [], []
        for low, high in zip(groups[:-1].tolist(), groups[1:].tolist(), strict=True):
            own = [x[low:high].tolist() for x in (start, source, length)]
            for chain in chains(*own) if high - low > 1 else [[0]]:
                row.append(first[low])
                parts.append([x[i] for i in chain for x in own])
        keys = table.select(["doc_id", "source_id"]).take(pa.array(np.array(row, np.int64))).combine_chunks()
        return pa.RecordBatch.from_arrays([*[c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in keys.columns],
                                           pa.array(parts, pa.list_(pa.int32()))], ["doc_id", "source_id", "parts"])

    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = [batch[c][batch.num_rows - 1] for c in ("doc_id", "source_id")]
        same = np.logical_and(*[np.asarray(pc.equal(batch[c], k)) for c, k in zip(("doc_id", "source_id"), key, strict=True)])
        cut = batch.num_rows - int(same.sum())
        if cut:
            yield flush(pa.Table.from_batches([*kept, batch.slice(0, cut)]))
            kept = []
        elif kept and [kept[-1][c][kept[-1].num_rows - 1] for c in ("doc_id", "source_id")] != key:
            yield flush(pa.Table.from_batches(kept))
            kept = []
        kept.append(batch.slice(cut))
    if kept:
        yield flush(pa.Table.from_batches(kept))


def _in_turn(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts of a column without those that equal the one before, and the bounds of each one's rows."""
    new = np.ones(len(column), bool)
    new[1:] = ~np.asarray(pc.equal(column.slice(1), column.slice(0, max(0, len(column) - 1))).fill_null(False))
    first = np.flatnonzero(new)
    return column.take(pa.array(first)), np.append(first, len(column))


def _source_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The source's words around each chain, as hashes."""
    for batch in batches:
        parts = batch["parts"].to_pylist()
        begins, cut = [], []
        column, rows = _in_turn(batch["text"])
        for texts in W.slices(column):
            words = texts.lowered().words()
            for i in range(len(texts)):
                own = words.hash[words.bounds[i] : words.bounds[i + 1]].astype(np.uint32).view(np.int32)
                for chain in parts[rows[texts.first + i] : rows[texts.first + i + 1]]:
                    low = max(0, min(chain[1::3]) - MARGIN)
                    begins.append(low)
                    cut.append(own[low : chain[-2] + chain[-1] + MARGIN])
        ends = np.concatenate(([0], np.cumsum([len(x) for x in cut])))
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], batch["source_id"], batch["parts"], pa.array(begins, pa.int32()),
            W.lists(np.concatenate([*cut, np.zeros(0, np.int32)]), ends, pa.int32())], ["doc_id", "source_id", "parts", "begins", "there"])


def diagonal(here: np.ndarray, there: np.ndarray, low: int, high: int, shift: int) -> np.ndarray:
    """Whether words ``low`` to ``high`` equal those ``shift`` places further on in the source; false beyond its ends."""
    out = np.zeros(max(0, high - low), bool)
    first, last = max(low, -shift, 0), min(high, len(here), len(there) - shift)
    if first < last:
        out[first - low : last - low] = here[first:last] == there[first + shift : last + shift]
    return out


def alike(same: np.ndarray, mismatch: float) -> list[tuple[int, int]]:
    """(begin, end) of the stretches in which equal words outweigh different ones. ``same`` ends with false."""
    found = []
    edges = np.flatnonzero(np.diff(np.concatenate(([False], same))))
    first = best_end = last = score = best = 0
    for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        score -= mismatch * (begin - last) if best else 0
        if best and (score < 0 or score < best - DROP):
            found.append((first, best_end))
            best = 0
        if not best:
            first, score = begin, 0
        score += end - begin
        last = end
        if score > best:
            best, best_end = score, end
    return [*found, (first, best_end)] if best else found


def align(here: np.ndarray, there: np.ndarray, parts: list[int], similarity: float) -> list[tuple[int, int, int, float]]:
    """(first word, number, first word in the source, share of equal words) of the parts of a chain that are alike.

    ``parts`` holds start, source start and length of each fragment. Words are compared along the fragments'
    diagonals; between two fragments the change of diagonal is put where most words are equal. The aligned words are
    then cut where different ones outweigh what came before, and once more, strictly, where too few are equal.
    """
    starts, shifts, ends = parts[::3], [b - a for a, b in zip(parts[::3], parts[1::3], strict=True)], [a + n for a, n in zip(parts[::3], parts[2::3], strict=True)]
    low, high = max(0, starts[0] - MARGIN), min(len(here), ends[-1] + MARGIN)
    equal, turns, at = [], [low], low
    for k in range(1, len(starts)):
        left = diagonal(here, there, ends[k - 1], starts[k], shifts[k - 1])
        right = diagonal(here, there, ends[k - 1], starts[k], shifts[k])
        gain = np.concatenate(([0], np.cumsum(left.astype(int) - right)))
        turn = ends[k - 1] + int(gain.argmax())
        equal.append(diagonal(here, there, at, turn, shifts[k - 1]))
        turns.append(turn)
        at = turn
    same = np.concatenate([*equal, diagonal(here, there, at, high, shifts[-1]), [False]])
    strict = min(similarity / max(1 - similarity, 1e-9), DROP + 1)
    found = []
    for a, b in alike(same, MISMATCH):
        again = same[a:b].mean() < similarity
        found += [(a + x, a + y) for x, y in alike(np.append(same[a:b], False), strict)] if again else [(a, b)]
    return [(low + a, b - a, low + a + shifts[bisect_right(turns, low + a) - 1], float(same[a:b].mean())) for a, b in found if b - a >= 2 * RUN]


def _aligned(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts, begins = batch["parts"].to_pylist(), np.asarray(batch["begins"])
        found, row = [], []
        column, rows = _in_turn(batch["text"])
        for texts in W.slices(column):
            words = texts.lowered().words()
            for i in range(len(texts)):
                own = words.hash[words.bounds[i] : words.bounds[i + 1]].astype(np.uint32).view(np.int32)
                for k in range(rows[texts.first + i], rows[texts.first + i + 1]):
                    low = int(begins[k])
                    chain = [x - low if n % 3 == 1 else x for n, x in enumerate(parts[k])]
                    for first, count, source, same in align(own, np.asarray(batch["there"][k].values), chain, similarity):
                        found.append((first, count, source + low, same))
                        row.append(k)
        first, count, source, same = zip(*found, strict=True) if found else ((), (), (), ())
        row = pa.array(row, pa.int64())
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"].take(row), batch["source_id"].take(row), pa.array(first, pa.int32()), pa.array(count, pa.int32()), pa.array(source, pa.int32()),
            pa.array(same, pa.float64())], ["doc_id", "source_id", "first_word", "n_words", "source_word", "similarity"])


def repeated_passages(docs: DataFrame, least_words: int = 50, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of ``least_words`` words or more that a document with a smaller doc_id has too.

    One row for each aligned part: doc_id, source_id, first_word, n_words, source_word (where it begins in
    the source), similarity (share of equal words), and passage_word and passage_words of the passage it
    belongs to. Texts are lower-cased and cut at ASCII white space. Null and empty texts repeat nothing. Rows with
    a null doc_id take no part, and rows with the same doc_id are not held against each other. Other columns
    are ignored.
    """
    docs = id_and_text(docs, id_col, text_col).where("doc_id is not null")
    kind = dict(docs.dtypes)["doc_id"]
    reach = max(RUN, least_words - WINDOW + 1)  # a seed begins among the first WINDOW words of every exact repeat
    found = docs.mapInArrow(lambda batches: _seeded(batches, reach), f"doc_id {kind}, at int, seed long, stretch int")
    # Seeds are many and most are in one document only, so they are shuffled once.
    same = Window.partitionBy("seed")
    shared = found.withColumns({"source_id": F.min("doc_id").over(same), "_last": F.max("doc_id").over(same)}).where("source_id < _last").drop("_last")
    with working_tables(docs.sparkSession) as working:
        rows = working(shared, "seeds")
        origin = rows.where("doc_id = source_id").groupBy("seed").agg(F.min("at").alias("source_at"))
        whole = rows.where("stretch is not null")
        holder = (whole.groupBy("seed", "stretch").agg(F.min(F.struct("doc_id", "at")).alias("_first"), F.max("doc_id").alias("_last"))
                  .where("_first.doc_id < _last").select("seed", "stretch", "_first"))
        further = (whole.join(holder, ["seed", "stretch"]).where("doc_id > _first.doc_id and _first.doc_id > source_id")
                   .select("doc_id", F.col("_first.doc_id").alias("source_id"), "at", F.col("_first.at").alias("source_at")))
        matches = rows.where("doc_id > source_id").join(origin, "seed").select("doc_id", "source_id", "at", "source_at").unionByName(further)
        chained = working(matches.repartition("doc_id").sortWithinPartitions("doc_id", "source_id", "at", "source_at")
                        .mapInArrow(_chained, f"doc_id {kind}, source_id {kind}, parts array<int>"), "chains")
        # Texts are shuffled by source and then by document; written in between, the disk holds only one of the two.
        cut = working(chained.join(docs.select(F.col("doc_id").alias("source_id"), "text"), "source_id").select("doc_id", "source_id", "parts", "text")
                      .mapInArrow(_source_words, f"doc_id {kind}, source_id {kind}, parts array<int>, begins int, there array<int>"), "source-words")
        parts = saved(cut.join(docs, "doc_id").mapInArrow(
            lambda batches: _aligned(batches, similarity), f"doc_id {kind}, source_id {kind}, first_word int, n_words int, source_word int, similarity double")
            .where((F.col("similarity") >= similarity) & (F.col("n_words") >= least_words)).distinct(), "parts")

    order = Window.partitionBy("doc_id").orderBy("first_word", "n_words", "source_id", "source_word")
    before = F.max(F.col("first_word") + F.col("n_words")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    passage = Window.partitionBy("doc_id", "_passage")
    begins = F.min("first_word").over(passage)
    return (parts.withColumn("_new", F.coalesce((F.col("first_word") > before + 2).cast("int"), F.lit(0)))
            .withColumn("_passage", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumns({"passage_word": begins, "passage_words": F.max(F.col("first_word") + F.col("n_words")).over(passage) - begins})
            .drop("_new", "_passage"))


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the given passages (doc_id, passage_word, passage_words) cut out of the texts.

    Texts that lose all their words go; those that had none stay. All columns are kept.
    """
    spans = (passages.select("doc_id", "passage_word", "passage_words").distinct().groupBy(F.col("doc_id").alias("_owner"))
             .agg(F.array_sort(F.collect_list(F.array("passage_word", F.col("passage_word") + F.col("passage_words")))).alias("_spans")))

    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, out = batch["_spans"].to_pylist(), []
            for texts in W.slices(batch[text_col]):
                words = texts.words()
                for i in range(len(texts)):
                    own = texts.data[texts.offsets[i] : texts.offsets[i + 1]]
                    keep, low, count = np.ones(len(own), bool), words.bounds[i], words.bounds[i + 1] - words.bounds[i]
                    for first, end in spans[texts.first + i] or ():
                        end = min(end, count)
                        if first < end:
                            stop = words.start[low + end] if end < count else texts.offsets[i + 1]
                            keep[words.start[low + first] - texts.offsets[i] : stop - texts.offsets[i]] = False
                    gone = spans[texts.first + i] and W.SPACE[own[keep]].all()
                    out.append(None if gone else own[keep].tobytes().decode())
            result = [pa.array(out, pa.string()) if name == text_col else batch[name] for name in names]
            yield pa.RecordBatch.from_arrays(result, names).filter(pa.array([x is not None for x in out], pa.bool_()))

    joined = docs.join(spans, docs[id_col] == spans["_owner"], "left").select(*names, "_spans")
    return (joined.where("_spans is null").select(names)
            .unionByName(joined.where("_spans is not null").mapInArrow(cut, docs.schema)))


def repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return repeated_passages(spark.read.parquet(sources(sf_dir, "documents")))
