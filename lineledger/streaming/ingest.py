"""Incremental Bronze ingest: new raw files are appended as they land, exactly once.

The file source records which files each micro-batch took (offsets in the checkpoint) and
the Parquet file sink commits every batch through its own metadata log, so a query stopped
at any point and started again with the same checkpoint resumes where it stopped: no row is
lost and none is written twice. Lateness plays no part - every arriving row is kept.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lineledger.functions.names import normalize_names
from lineledger.sources.store import work_root


def bronze_stream(spark: SparkSession, landing_dir: str, pattern: str = "order_lines_raw*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of raw lines with clean names and per-micro-batch audit columns.

    New export files land in ``landing_dir``; only files, and folders of part
    files, whose names match ``pattern`` are taken.

    ``current_timestamp()`` is fixed per micro-batch in Structured Streaming, so every row of a
    batch carries the same ``_ingest_ts`` and a ``_batch_id`` derived from it.
    """
    landed = f"{landing_dir.rstrip('/')}/{pattern}"
    reader = spark.readStream.schema(spark.read.parquet(landed).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(landed)
    named = raw.toDF(*normalize_names(raw.columns))
    ts = F.current_timestamp()
    return named.withColumns({
        "_ingest_ts": ts,
        "_batch_id": F.concat(F.lit("stream-"), F.date_format(ts, "yyyyMMdd'T'HHmmss.SSSSSS")),
    })


def start_bronze_stream(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                        pattern: str = "order_lines_raw*.parquet", available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending raw lines to the Bronze Parquet folder ``target``."""
    writer = (
        bronze_stream(spark, landing_dir, pattern, max_files_per_trigger).writeStream
        .format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(target)


def bronze_ingest_stream(spark: SparkSession, source_dir: str, target: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int = 1000) -> DataFrame:
    """Run the incremental ingest over everything that has landed, then return the Bronze table.

    The default locations depend only on the landing folder (under the shared work folder), so
    a later call - after a stop or after new export files landed - resumes from the recorded
    offsets and appends only what is new. A large backlog is taken in micro-batches of at most
    ``max_files_per_trigger`` files.
    """
    landing = source_dir.rstrip("/")
    base = f"{work_root(spark)}/lineledger/stream-{hashlib.sha1(landing.encode()).hexdigest()[:16]}"
    target = target or f"{base}/bronze"
    checkpoint = checkpoint or f"{base}/checkpoint"
    query = start_bronze_stream(spark, landing, target, checkpoint, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return spark.read.parquet(target)
