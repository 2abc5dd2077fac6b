"""Stable table names that outlive the session.

A release lists the folders that make up each named table at one moment. It is one small file, so it appears whole or not
at all, and all its tables change together. Readers ask for a name and get the newest release; while tables are being
written, that is still the one before. The folders of earlier releases stay in place.
"""

from __future__ import annotations

import datetime as _dt
import json
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineledger.sources.store import work_root

SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("columns", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("released_at", T.TimestampType()),
])


@dataclass(frozen=True)
class Part:
    """One folder of a table: which ``unit`` of it, where, and with how many rows."""

    unit: str
    path: str
    row_count: int


@dataclass
class Table:
    """A named table: its columns, as Spark writes a schema in JSON, and its parts."""

    columns: str
    parts: list[Part]


class Releases:
    """The published tables of one ``space`` under the shared work folder."""

    def __init__(self, spark: SparkSession, space: str = "current", root: str | None = None):
        self.spark = spark
        self.root = f"{root or work_root(spark)}/lineledger/published/{space}"

    def newest(self) -> tuple[int, str, dict[str, Table]]:
        """Number, note and tables of the newest release; 0, an empty note and no tables before the first."""
        try:
            log = self.spark.read.schema(T.StructType([*SCHEMA.fields, T.StructField("release", T.LongType())])).parquet(f"{self.root}/log")
            number = log.agg(F.max("release")).first()[0]
        except AnalysisException:
            number = None
        if number is None:
            return 0, "", {}
        rows = log.where(F.col("release") == number).orderBy("table_name", "unit").collect()
        tables: dict[str, Table] = {}
        for r in rows:
            tables.setdefault(r["table_name"], Table(r["columns"], [])).parts.append(Part(r["unit"], r["path"], r["row_count"]))
        return number, rows[0]["note"], tables

    def publish(self, tables: dict[str, Table], note: str = "") -> bool:
        """Make ``tables`` the newest release, unless it is the newest already. Two writers can't take the same number."""
        number, last_note, last = self.newest()
        if (last_note, last) == (note, {name: Table(t.columns, sorted(t.parts, key=lambda p: p.unit)) for name, t in sorted(tables.items())}):
            return False
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(name, p.unit, p.path, p.row_count, t.columns, note, now) for name, t in tables.items() for p in t.parts]
        self.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/log/release={number + 1}")
        return True

    def read(self, name: str) -> DataFrame:
        """The published table of that name."""
        tables = self.newest()[2]
        if name not in tables:
            raise KeyError(f"no table is published as {name!r}; there are {sorted(tables)}")
        return self.read_parts(tables[name])

    def read_parts(self, table: Table) -> DataFrame:
        return self.spark.read.schema(T.StructType.fromJson(json.loads(table.columns))).parquet(*[p.path for p in table.parts])

    def as_views(self) -> list[str]:
        """Make every published name known to the session's SQL; returns the names."""
        tables = self.newest()[2]
        for name, table in tables.items():
            self.read_parts(table).createOrReplaceTempView(name)
        return sorted(tables)


def published(spark: SparkSession, name: str) -> DataFrame:
    """The current table of that name, whichever session built it and when."""
    return Releases(spark).read(name)
