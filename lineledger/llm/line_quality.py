"""Document quality from a linear-chain conditional random field over lines.

Every line with a word is good or bad. A line's score depends on its own features and on those of the lines
before and after it; a transition weight ties neighbours together. Forward-backward gives each line's
probability of being good. Their mean, weighted by length, is the document's quality, which a logistic curve
turns into the probability of a good label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineledger.llm import words as W
from lineledger.llm.tables import id_and_text, sources

OWN = 9  # features of a line itself; those of both neighbours and a constant follow
_SYMBOLS = W.byte_class("#*$%&|<>~^_=+{}[]\\")
_UPPER = W.byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = W.byte_class("0123456789")
_MARKS = W.byte_class("!?;:")
_STOPS = W.byte_class(".!?")


def line_features(part: W.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, length in characters, bounds of each text) of the lines of a slice."""
    words = part.words()
    rows = W.lines(part, words)
    n = len(rows.start)
    share = lambda flags: W.sums(flags, rows.start, rows.end)
    length = share(W.CODE_POINT[part.data] & ~W.SPACE[part.data]).astype(np.float64)
    count = (rows.last_word - rows.first_word).astype(np.float64)
    owner = np.repeat(np.arange(len(part)), np.diff(rows.bounds))
    key = W.mix(part.hash_spans(rows.start, rows.end) + owner.astype(np.uint64))
    _, back, times = np.unique(key, return_inverse=True, return_counts=True)
    own = np.stack([
        share(_SYMBOLS[part.data]) / length * 10, share(_UPPER[part.data]) / length * 4,
        share(_DIGITS[part.data]) / length * 10, share(_MARKS[part.data]) / length * 10,
        np.minimum(length / count, 20) / 10, np.minimum(count, 20) / 20,
        W.sums(W.repeated(words, 8), rows.first_word, rows.last_word) / count,
        times[back] > 1, _STOPS[part.data[words.end[rows.last_word - 1] - 1]] if n else np.zeros(0),
    ], axis=1).astype(np.float64)
    out = np.zeros((n, 3 * OWN + 1))
    out[:, :OWN], out[:, -1] = own, 1
    if n > 1:
        same = (owner[1:] == owner[:-1])[:, None]
        out[1:, OWN : 2 * OWN] = own[:-1] * same
        out[:-1, 2 * OWN : 3 * OWN] = own[1:] * same
    return out, length, rows.bounds


@dataclass(frozen=True)
class LineField:
    """Weights of the field (a good line's score above a bad one's; ``stay``: two equal neighbours) and of the curve."""

    weights: np.ndarray
    stay: float
    slope: float = 1.0
    offset: float = 0.0

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each line, the probability that it is good, and that it equals the line before it.

        In log odds, a message over one step is ``m -> log((e^(m+stay) + 1) / (e^m + e^stay))``. All texts advance
        together, the longest last.
        """
        own = np.clip(features @ self.weights, -30, 30)
        ahead, behind = np.zeros(len(own)), np.zeros(len(own))
        pass_on = lambda m: np.logaddexp(m + self.stay, 0) - np.logaddexp(m, self.stay)
        size = np.diff(bounds)
        texts = np.argsort(-size, kind="stable")
        alive = np.searchsorted(-size[texts], -np.arange(1, size.max(initial=0)), side="left")
        for step, n in enumerate(alive, 1):
            first, last = bounds[texts[:n]], bounds[texts[:n] + 1] - 1
            ahead[first + step] = pass_on(ahead[first + step - 1] + own[first + step - 1])
            behind[last - step] = pass_on(behind[last - step + 1] + own[last - step + 1])
        good = 1 / (1 + np.exp(-np.clip(own + ahead + behind, -40, 40)))
        equal = np.zeros(len(own))
        if len(own) > 1:
            left, right = ahead[:-1] + own[:-1], own[1:] + behind[1:]
            both = np.logaddexp(left + right, 0) + self.stay
            equal[1:] = 1 / (1 + np.exp(np.clip(np.logaddexp(left, right) - both, -40, 40)))
        equal[bounds[:-1][size > 0]] = 0
        return good, equal

    def quality(self, features: np.ndarray, length: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The length-weighted share of good lines of each text; 0 without lines."""
        good, _ = self.marginals(features, bounds)
        total = np.concatenate(([0], np.cumsum(length)))
        part = np.concatenate(([0], np.cumsum(length * good)))
        return (part[bounds[1:]] - part[bounds[:-1]]) / np.maximum(total[bounds[1:]] - total[bounds[:-1]], 1)

    def score(self, features: np.ndarray, length: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        value = 1 / (1 + np.exp(-np.clip(self.slope * self.quality(features, length, bounds) + self.offset, -40, 40)))
        return np.where(np.diff(bounds) > 0, value, 0.0)


def train(features: np.ndarray, length: np.ndarray, bounds: np.ndarray, good: np.ndarray, steps: int = 150) -> LineField:
    """Fit the field by gradient ascent (Adam) on its likelihood, each line taking its text's label.

    Texts count alike whatever their length, and so do the two labels. Then fit the curve on the texts' labels.
    """
    size = np.diff(bounds)
    target = np.repeat(good, size).astype(np.float64)
    even = 0.5 / np.maximum([(~good).sum(), good.sum()], 1)
    weight = np.repeat(even[good.astype(int)], size) * length / np.maximum(np.add.reduceat(np.append(length, 0), bounds[:-1]).repeat(size), 1)
    inner = np.ones(len(length), bool)
    inner[bounds[:-1][size > 0]] = False
    values, first, second = np.zeros(features.shape[1] + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        field = LineField(values[:-1], float(values[-1]))
        likely, equal = field.marginals(features, bounds)
        slope = np.append(features.T @ (weight * (target - likely)), (weight * inner) @ (1 - equal)) - 1e-4 * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values = values + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        values[-1] = np.clip(values[-1], 0, 3)
    field = LineField(values[:-1], float(values[-1]))
    x = np.stack([field.quality(features, length, bounds), np.ones(len(good))], axis=1)
    curve = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (good - p) - 1e-2 * curve)
        curve = curve + np.clip(step, -5, 5)
    return LineField(values[:-1], float(values[-1]), float(curve[0]), float(curve[1]))


def _featurised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch["text"]):
            features, length, bounds = line_features(part)
            yield pa.RecordBatch.from_arrays([
                batch["good"].slice(part.first, len(part)),
                W.lists(np.hstack([features, length[:, None]]).astype(np.float32).ravel(), bounds * (features.shape[1] + 1), pa.float32()),
            ], ["good", "lines"])


def fit(docs: DataFrame, labels: DataFrame, may_learn: Column, training_rows: int = 6_000, training_lines: int = 200_000) -> LineField:
    """Train on at most ``training_rows`` labelled documents, taken by the hash of their id.

    ``may_learn`` says of a doc_id whether it may be learned from. ``training_lines`` bounds what reaches the
    driver: documents beyond it are left out of the training, whole.
    """
    known = (labels.where("doc_id is not null and quality is not null").where(may_learn).groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("_most")).where("quality = _most")
             .select("doc_id", (F.col("quality") == 1).alias("good")))
    total = known.count()
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * min(1.0, training_rows / max(total, 1)))
    rows = (docs.where(chosen).where(may_learn).join(known.where(chosen), "doc_id").select("good", "text")
            .mapInArrow(_featurised, "good boolean, lines array<float>").where("size(lines) > 0"))
    width = 3 * OWN + 2
    running = rows.select("good", "lines", (F.size("lines") / width).alias("n")).orderBy("n", F.xxhash64("lines")).toArrow() if total else None
    if running is None or not running.num_rows:
        return LineField(np.zeros(width - 1), 0.0)
    ends = np.cumsum(running["n"].to_numpy())
    running = running.slice(0, max(1, int(np.searchsorted(ends, training_lines, side="right"))))
    flat = np.concatenate([np.asarray(c.values)[c.offsets[0].as_py(): c.offsets[-1].as_py()] for c in running["lines"].chunks]).reshape(-1, width).astype(np.float64)
    bounds = np.concatenate(([0], np.cumsum(running["n"].to_numpy()))).astype(np.int64)
    return train(flat[:, :-1], flat[:, -1], bounds, np.asarray(running["good"].to_numpy(), bool))


def scored(docs: DataFrame, field: LineField) -> DataFrame:
    """(doc_id, score) of every row: the probability of a good label; 0 for texts without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(part.first, len(part)), pa.array(field.score(*line_features(part)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality; a quarter of the ids, chosen by their checksum, is never learned from.

    A null doc_id is scored but not held out and never learned from.
    """
    docs = id_and_text(spark.read.parquet(sources(sf_dir, "documents")), "doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    field = fit(docs, spark.read.parquet(sources(sf_dir, "labels")), ~held_out)
    return scored(docs, field).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
