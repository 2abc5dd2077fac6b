"""Bronze: the raw export as landed, with clean column names and audit columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineledger.functions.names import normalize_names

DEFAULT_BATCH_ID = "day1_initial"


def spread(df: DataFrame, min_partitions: int) -> DataFrame:
    """Round-robin a scan that yields fewer splits than ``min_partitions`` (e.g. one big
    single-row-group export file) so the cleaning work uses every core. A landing folder
    with many files already has enough splits and is left as it is (no extra shuffle)."""
    if df.rdd.getNumPartitions() < min_partitions:
        return df.repartition(min_partitions)
    return df


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned snake_case name (collisions get _1, _2, ...)."""
    return df.toDF(*normalize_names(df.columns))


def add_audit(df: DataFrame, batch_id: str = DEFAULT_BATCH_ID,
              ingest_ts: _dt.datetime | None = None) -> DataFrame:
    """Append ``_ingest_ts`` (one timestamp for the whole run; UTC if it names no zone) and ``_batch_id``."""
    if ingest_ts is not None and ingest_ts.tzinfo is None:
        ingest_ts = ingest_ts.replace(tzinfo=_dt.timezone.utc)
    ts = F.lit(ingest_ts).cast("timestamp") if ingest_ts is not None else F.current_timestamp()
    return df.withColumns({"_ingest_ts": ts, "_batch_id": F.lit(batch_id)})


def bronze(raw: DataFrame, batch_id: str = DEFAULT_BATCH_ID,
           ingest_ts: _dt.datetime | None = None) -> DataFrame:
    """One row per raw row, values and types unchanged, names cleaned, audit columns appended."""
    return add_audit(normalize_columns(raw), batch_id, ingest_ts)
