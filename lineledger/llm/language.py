"""Language identification with averaged subword embeddings (in the manner of fastText).

A text's runs of three and four bytes are hashed to embeddings, which are averaged and given to a linear
softmax. Embeddings and softmax are trained together by stochastic gradient descent. Because averaging and the
output layer are both linear, a trained model folds into one table of scores per hashed subword, which is all that
prediction reads. Temperature and rejection threshold are set on part of the training rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineledger.llm import words as W
from lineledger.llm.tables import sources

BUCKETS = 1 << 15
UNKNOWN = "und"
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[: 65][~np.isin(np.arange(65), [39])] = 32  # digits, white space and most punctuation part words
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def subwords(part: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of every subword, bounds of each text). Runs that cross from one text to the next are left out."""
    b = _FOLD[part.data]
    found, at = [], []
    for width, seed in ((3, 0x9E3779B1), (4, 0x85EBCA6B)):
        n = len(b) - width + 1
        if n <= 0:
            continue
        key = np.full(n, seed, np.uint32)
        for i in range(width):
            key = (key ^ b[i : i + n]) * np.uint32(0x01000193)
        keep = np.ones(n, bool)
        for back in range(1, width):
            crossing = part.offsets[1:-1] - back
            keep[crossing[(crossing >= 0) & (crossing < n)]] = False
        found.append((key >> np.uint32(17))[keep].astype(np.int64))
        at.append(np.flatnonzero(keep))
    if not found:
        return np.zeros(0, np.int64), np.zeros(len(part) + 1, np.int64)
    place = np.concatenate(at)
    order = np.argsort(place, kind="stable")
    return np.concatenate(found)[order], np.searchsorted(place[order], part.offsets)


def has_letters(part: W.Texts) -> np.ndarray:
    """Whether each text has a letter of any script."""
    low, high = part.offsets[:-1], part.offsets[1:]
    out = W.sums(_LETTER[part.data], low, high) > 0
    for i in np.flatnonzero(~out & (W.sums(part.data >= 128, low, high) > 0)):
        out[i] = any(c.isalpha() for c in part.data[low[i] : high[i]].tobytes().decode())
    return out


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    table: np.ndarray  # score of each language by subword
    temperature: float = 1.0
    least: float = 0.0  # probability below which a prediction is not accepted

    def probabilities(self, part: W.Texts) -> np.ndarray:
        ids, bounds = subwords(part)
        mean = np.zeros((len(part), len(self.languages)))
        for i in np.flatnonzero(np.diff(bounds)):
            counts = np.bincount(ids[bounds[i] : bounds[i + 1]], minlength=BUCKETS)
            used = np.flatnonzero(counts)
            mean[i] = counts[used] @ self.table[used] / counts.sum()
        return softmax(mean / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(ids: list[np.ndarray], counts: list[np.ndarray], label: np.ndarray, languages: tuple[str, ...],
          size: int = 8, epochs: int = 12, rate: float = 1.0, seed: int = 5) -> LanguageModel:
    """Stochastic gradient descent on texts given as subwords with counts; a fifth of them calibrates."""
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(label))
    held, own = np.split(order, [len(order) // 5])
    own = own if len(own) else order
    embedding = draw.normal(0, 0.1, (BUCKETS, size))
    output = draw.normal(0, 0.1, (size, len(languages)))
    share = np.bincount(label[own], minlength=len(languages)) / len(own)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(draw.permutation(own), max(1, len(own) // 16)):
            part = np.concatenate([ids[i] for i in batch])
            weight = np.concatenate([counts[i] / counts[i].sum() for i in batch])
            text = np.repeat(np.arange(len(batch)), [len(ids[i]) for i in batch])
            mean = np.zeros((len(batch), size))
            for k in range(size):
                mean[:, k] = np.bincount(text, weight * embedding[part, k], len(batch))
            wrong = softmax(mean @ output)
            wrong[np.arange(len(batch)), label[batch]] -= 1
            wrong /= len(languages) * share[label[batch]][:, None]  # languages count alike
            back = wrong @ output.T
            output -= step * mean.T @ wrong / len(batch)
            for k in range(size):
                np.subtract.at(embedding[:, k], part, 20 * step / len(batch) * weight * back[text, k])
    table = embedding @ output
    check = held if len(held) else own
    scores = np.stack([counts[i] @ table[ids[i]] / counts[i].sum() for i in check])
    loss = {t: -np.log(softmax(scores / t)[np.arange(len(check)), label[check]] + 1e-12).mean() for t in np.geomspace(0.05, 5, 25)}
    temperature = float(min(loss, key=loss.get))
    chance = softmax(scores / temperature)
    right = chance.argmax(axis=1) == label[check]
    best = chance.max(axis=1)
    least = next((t for t in np.linspace(0, 0.95, 20) if right[best >= t].mean() >= 0.99), 0.95) if right.any() else 0.95
    return LanguageModel(languages, table, temperature, float(least))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch["text"]):
            ids, bounds = subwords(part)
            pairs = [np.unique(ids[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            ends = np.concatenate(([0], np.cumsum([len(x) for x, _ in pairs])))
            yield pa.RecordBatch.from_arrays([
                batch["lang"].slice(part.first, len(part)),
                W.lists(np.concatenate([x for x, _ in pairs]).astype(np.int32), ends, pa.int32()),
                W.lists(np.concatenate([c for _, c in pairs]).astype(np.int32), ends, pa.int32()),
            ], ["lang", "ids", "counts"])


def fit(docs: DataFrame, may_learn: Column, training_rows: int = 2_000) -> LanguageModel:
    """Train on at most about ``training_rows`` texts with a known language, taken by the hash of their id.

    ``docs``: doc_id, text, lang. Without any such text the model knows no language.
    """
    known = docs.where("lang is not null and text is not null and doc_id is not null").where(may_learn)
    total = known.select("doc_id").count()
    rate = int(1e6 * min(1.0, training_rows / max(total, 1)))
    rows = (known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < rate).select("lang", "text")
            .mapInArrow(_counted, "lang string, ids array<int>, counts array<int>").where("size(ids) > 0")
            .toArrow())
    languages = tuple(sorted(set(rows["lang"].to_pylist())))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0)))
    label = np.array([languages.index(x) for x in rows["lang"].to_pylist()])
    read = lambda name: [np.asarray(x.values) for x in rows[name]]
    return train(read("ids"), read("counts"), label, languages)


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) of every row.

    Null texts and texts without a letter are ``und`` with a score of 0. ``score`` is the calibrated
    probability of the predicted language; ``accepted`` is false below the model's rejection threshold.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for part in W.slices(batch["text"]):
                known = has_letters(part) & bool(model.languages)
                chance = model.probabilities(part) if model.languages else np.zeros((len(part), 1))
                score = np.where(known, chance.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(part.first, len(part)),
                    pa.array(names[np.where(known, chance.argmax(axis=1), len(names) - 1)], pa.string()),
                    pa.array(score), pa.array(known & (score >= model.least)),
                ], ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double, accepted boolean")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language; a third of the ids, chosen by their checksum, is never learned from.

    A null doc_id gets a prediction but is not held out and never learned from.
    """
    docs = spark.read.parquet(sources(sf_dir, "documents")).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return identified(docs, fit(docs, ~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
