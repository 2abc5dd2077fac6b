"""Training batches from length buckets that waste as little padding as possible.

A dynamic program over the global histogram of sequence lengths finds the bucket boundaries that minimise padding.
Inside a bucket, sequences in random order fill batches of a fixed token budget. A token is a word, or a token of
the tokenizer that is given.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineledger.llm import words as W
from lineledger.llm.tables import id_and_text, numbered, saved, sources

BLOCK_ROWS = 100_000  # sequences of a bucket that one task puts in order


@cache
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _lengths(texts: pa.Array, definition: str | None) -> np.ndarray:
    if definition is None:
        return np.concatenate([part.words().counts() for part in W.slices(texts)] or [np.zeros(0, np.int64)])
    return np.array([len(_tokenizer(definition).encode(x or "", add_special_tokens=False).ids) for x in texts.to_pylist()], np.int64)


def sequences(docs: DataFrame, context: int, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, piece, first_token, n_tokens): texts cut into sequences of ``context`` tokens and a rest.

    A text without tokens gives one sequence of none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = _lengths(batch["text"], tokenizer)
            pieces = np.maximum(1, -(-length // context))
            owner = np.repeat(np.arange(len(length)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(piece * context),
                pa.array(np.minimum(context, length[owner] - piece * context).astype(np.int32)),
            ], ["doc_id", "piece", "first_token", "n_tokens"])

    return docs.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, first_token long, n_tokens int")


def best_boundaries(counts: dict[int, int], buckets: int) -> list[int]:
    """The upper lengths of at most ``buckets`` buckets with the least padding for this histogram.

    Padding all lengths from i+1 to j up to length j costs ``j * count - tokens``; the table of best costs grows by
    one bucket at a time.
    """
    lengths = np.array(sorted(n for n in counts if n > 0), np.int64)
    if not len(lengths):
        return []
    number = np.concatenate(([0.0], np.cumsum([counts[n] for n in lengths.tolist()])))
    tokens = np.concatenate(([0.0], np.cumsum([counts[n] * n for n in lengths.tolist()])))
    best = np.full(len(lengths) + 1, np.inf)
    best[0] = 0
    cuts = []
    for _ in range(min(buckets, len(lengths))):
        now, cut = best.copy(), np.arange(len(lengths) + 1)
        for j in range(1, len(lengths) + 1):
            cost = best[:j] + lengths[j - 1] * (number[j] - number[:j]) - (tokens[j] - tokens[:j])
            if (low := cost.min()) < now[j]:
                now[j], cut[j] = low, int(cost.argmin())
        best = now
        cuts.append(cut)
    out, j = [], len(lengths)
    for cut in reversed(cuts):
        if j and cut[j] != j:
            out.append(int(lengths[j - 1]))
            j = int(cut[j])
    return out[::-1]


def packed(docs: DataFrame, context: int = 2048, batch_tokens: int = 65_536, buckets: int = 12, tokenizer: str | None = None,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every sequence of every text with its bucket and batch.

    doc_id, piece, first_token and n_tokens say which part of a text it is; padded_tokens is the length of
    its bucket; batch and place are its batch in that bucket and its row there. A batch holds
    ``batch_tokens // padded_tokens`` sequences, one at least, and only the last of a bucket may hold fewer. Texts
    longer than ``context`` tokens become several sequences. Null and empty texts stay as rows without a batch.
    Repeated rows are packed as they come; other columns are ignored. ``tokenizer`` is the JSON definition
    of a Hugging Face tokenizer; without it, tokens are words.
    """
    docs = id_and_text(docs, id_col, text_col)
    rows = saved(sequences(docs, context, tokenizer).withColumn("_row", F.monotonically_increasing_id()), "sequences")
    counts = {r["n_tokens"]: r["count"] for r in rows.groupBy("n_tokens").count().collect()}  # `context` values at most
    ends = best_boundaries(counts, buckets)
    bucket = F.lit(None).cast("int")
    for end in reversed(ends):
        bucket = F.when(F.col("n_tokens") <= end, end).otherwise(bucket)
    rows = rows.withColumn("padded_tokens", F.when(F.col("n_tokens") > 0, bucket))
    chance = F.shiftrightunsigned(F.xxhash64("_row", F.lit(3)), 11) / F.lit(float(1 << 53))
    placed = numbered(rows.where("padded_tokens is not null"), ["padded_tokens"], chance, sum(counts.values()) // BLOCK_ROWS + 1, "_slot")
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_tokens")))
    placed = placed.withColumns({"batch": F.floor(F.col("_slot") / room), "place": (F.col("_slot") % room).cast("int")})
    names = ["doc_id", "piece", "first_token", "n_tokens", "padded_tokens", "batch", "place"]
    without = rows.where("padded_tokens is null").withColumns({"batch": F.lit(None).cast("long"), "place": F.lit(None).cast("int")})
    return placed.select(names).unionByName(without.select(names))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as sequences of up to 2,048 words in batches of 65,536."""
    return packed(spark.read.parquet(sources(sf_dir, "documents")))
