"""A uniform shuffle into shards of exact sizes.

How many rows each input partition sends to each shard is drawn from the law that a uniform permutation of the
whole table would follow: a hypergeometric matrix whose rows sum to the partitions' sizes and whose columns sum to the
shards' sizes. Each partition then permutes its own rows and deals them out by its counts, and each shard permutes
what it got. Only the matrix is drawn centrally: one number for each partition and shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineledger.llm.tables import id_and_text, numbered, saved, sources

BLOCK_ROWS = 100_000  # rows of a shard that one task puts in order


def hypergeometric(draw: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` draws without replacement are good, for populations of any size.

    By inversion over twelve standard deviations around the mode, with weights from the ratios of neighbouring
    probabilities.
    """
    low, high = max(0, taken - bad), min(taken, good)
    if low == high:
        return low
    total = good + bad
    mode = (taken + 1) * (good + 1) // (total + 2)
    spread = 12 * int((taken * good / total * bad / total * (total - taken) / max(total - 1, 1)) ** 0.5) + 24
    k = np.arange(max(low, mode - spread), min(high, mode + spread) + 1, dtype=np.float64)
    ratio = np.log(good - k[:-1]) + np.log(taken - k[:-1]) - np.log(k[1:]) - np.log(bad - taken + k[1:])
    weight = np.concatenate(([0.0], np.cumsum(ratio)))
    weight = np.cumsum(np.exp(weight - weight.max()))
    return int(k[min(np.searchsorted(weight, draw.random() * weight[-1], side="right"), len(k) - 1)])


def communication_matrix(sent: list[int], received: list[int], seed: int) -> np.ndarray:
    """A random matrix with row sums ``sent`` and column sums ``received``, as a uniform permutation gives it."""
    draw = np.random.default_rng(seed)
    left = list(received)
    out = np.zeros((len(sent), len(received)), np.int64)
    for i, rows in enumerate(sent):
        rest = sum(left)
        for j in range(len(left)):
            rest -= left[j]
            out[i, j] = hypergeometric(draw, left[j], rest, rows)
            rows -= int(out[i, j])
            left[j] -= int(out[i, j])
    return out


def shuffled_shards(rows: DataFrame, shards: int, seed: int = 11) -> DataFrame:
    """``rows`` with shard (0 to ``shards`` - 1) and slot (its place in the shard, gapless from 0).

    Every order of the rows over all shards and slots is equally likely; shard sizes differ by one at most. Any
    columns may be null or repeat; an empty table gives an empty result. The names part, row, shard
    and slot are taken by this function.
    """
    rows = saved(rows.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "shards")
    sent = rows.groupBy("part").count().orderBy("part").collect()
    total = sum(r["count"] for r in sent)
    sizes = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = communication_matrix([r["count"] for r in sent], sizes, seed)
    bounds = rows.sparkSession.createDataFrame(
        [(r["part"], [int(x) for x in np.cumsum(line)]) for r, line in zip(sent, matrix, strict=True)], "part int, ends array<long>")
    own_order = Window.partitionBy("part").orderBy(F.xxhash64("row", F.lit(seed)), "row")
    dealt = (rows.withColumn("_rank", F.row_number().over(own_order) - 1).join(bounds, "part")
             .withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("_rank")))).drop("_rank", "ends", "part"))
    chance = F.shiftrightunsigned(F.xxhash64("row", F.lit(seed + 1)), 11) / F.lit(float(1 << 53))
    return numbered(dealt, ["shard"], chance, total // shards // BLOCK_ROWS + 1, "slot").drop("row")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of row counts at most one apart, in random order."""
    docs = id_and_text(spark.read.parquet(sources(sf_dir, "documents")), "doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffled_shards(rows, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
