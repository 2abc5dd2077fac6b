"""Intermediate results as Parquet in the shared work folder, so that lost executors cost no rework."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineledger.sources.store import work_root


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a query's shuffle files at its end; a result that was written never needs them again."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)


def _written(df: DataFrame, name: str) -> str:
    path = f"{work_root(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    with _shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return path


def _removed(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back."""
    return df.sparkSession.read.parquet(_written(df, name))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``saved`` for tables that only the steps inside read; their folders go at the end."""
    made: list[str] = []

    def save(df: DataFrame, name: str) -> DataFrame:
        made.append(_written(df, name))
        return spark.read.parquet(made[-1])

    try:
        yield save
    finally:
        for path in made:
            _removed(spark, path)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns that an operator works on, under fixed names, whatever else ``docs`` has."""
    return docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))


def sources(folder: str, name: str) -> str:
    """The path of a table in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def numbered(df: DataFrame, groups: list[str], order: Column, blocks: int, out: str) -> DataFrame:
    """Number the rows of each group 0, 1, 2 ... by ``order`` (a double in [0, 1)), without gaps.

    Each group is cut into ``blocks`` ranges of ``order``. Rows are numbered inside their range and
    moved up by the counts of the ranges before it, so no task needs a whole group.
    """
    df = df.withColumn("_at", order).withColumn("_block", F.floor(F.col("_at") * blocks).cast("int"))
    sizes = df.groupBy(*groups, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*groups, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*groups, "_block").orderBy("_at", *[c for c in df.columns if c not in (*groups, "_at", "_block")])
    return (df.withColumn("_rank", F.row_number().over(inside) - 1)
            .join(starts, [*groups, "_block"])
            .withColumn(out, (F.col("_start") + F.col("_rank")).cast("long"))
            .drop("_at", "_block", "_rank", "_start"))


class Versions:
    """Successive versions of one intermediate table; a version goes once the next one is completely written."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._name, self._path = spark, name, None

    def following(self, df: DataFrame) -> DataFrame:
        """Write ``df``, which may read the version before, and read it back."""
        before, self._path = self._path, _written(df, self._name)
        if before:
            _removed(self._spark, before)
        return self._spark.read.parquet(self._path)
