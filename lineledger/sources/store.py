"""Versioned Parquet tables under a shared work folder.

Each write goes to a fresh folder ``<root>/<table>/run=<run_id>``. Only after the
Spark write job has committed is a row appended to the commit log ``<root>/_log``;
readers take the newest logged version. So a table is replaced only by a complete
new version, a job stopped part-way can simply be started again, and nothing is
ever deleted (abandoned attempts are left for an operator to clean up).
"""

from __future__ import annotations

import datetime as _dt
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder every executor can reach "
        "(for example an HDFS or object-store path)"
    )


class TableStore:
    """Named Parquet tables with atomic replacement through an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._latest: dict[str, tuple[str, int]] | None = None
        # Table versions go to distinct folders, but appends to the one commit log must not overlap.
        self._log_lock = threading.Lock()

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def _load_log(self) -> dict[str, tuple[str, int]]:
        if self._latest is None:
            self._read_log()
        return self._latest

    def _read_log(self) -> None:
        if self._latest is None:
            try:
                rows = (
                    self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
                    .groupBy("table_name")
                    .agg(F.max_by(F.struct("path", "row_count"), F.struct("committed_at", "run_id")).alias("v"))
                    .collect()
                )
                self._latest = {r.table_name: (r.v.path, r.v.row_count) for r in rows}
            except AnalysisException:
                self._latest = {}

    def exists(self, name: str) -> bool:
        return name in self._load_log()

    def row_count(self, name: str) -> int:
        return self._load_log()[name][1]

    def path(self, name: str) -> str:
        return self._load_log()[name][0]

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise KeyError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame, run_id: str | None = None,
              partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``name`` and commit it; return the written table."""
        run_id = run_id or new_run_id()
        path = f"{self.root}/{name}/run={run_id}"
        rows = Observation(f"rows_{name}")
        writer = df.observe(rows, F.count(F.lit(1)).alias("n")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        count = int(rows.get["n"])
        written = self.spark.read.parquet(path)
        entry = self.spark.createDataFrame(
            [(name, run_id, path, count, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))],
            LOG_SCHEMA,
        )
        with self._log_lock:
            self._load_log()
            entry.coalesce(1).write.mode("append").parquet(self.log_path)
            self._latest[name] = (path, count)
        return written


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
