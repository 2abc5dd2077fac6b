"""Incremental Bronze ingest: exactly once across restarts and new files."""

import os
import tempfile

from lineledger.streaming.ingest import start_bronze_stream
from tests.support import line, write_source


def land(spark, lines, landing, name):
    """Write rows as one export file ``name`` in the landing folder."""
    tmp = write_source(spark, tempfile.mkdtemp(prefix="export-"), lines)
    folder = os.path.join(tmp, "order_lines_raw.parquet")
    part = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, part), os.path.join(landing, name))


def test_stream_appends_each_row_once(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    lines = [line(i, i, 1, "2016-01-01", "Same Day", 1, 1, 10, 0, 10, 1, 0) for i in range(1, 6)]
    lines.append(dict(lines[0]))  # an exact repeat stays a repeat
    land(spark, lines, landing, "order_lines_raw.parquet")
    target, ckpt = os.path.join(out, "t"), os.path.join(out, "c")
    start_bronze_stream(spark, landing, target, ckpt).awaitTermination()
    start_bronze_stream(spark, landing, target, ckpt).awaitTermination()  # restart: nothing new
    assert spark.read.parquet(target).count() == 6
    # a new export file lands later and is picked up once
    land(spark, [line(99, 99, 2, "2015-01-01", "First Class", 1, 1, 5, 0, 5, 1, 1)], landing,
         "order_lines_raw-2.parquet")
    start_bronze_stream(spark, landing, target, ckpt).awaitTermination()
    bronze = spark.read.parquet(target)
    assert bronze.count() == 7
    assert bronze.filter("order_item_id = 1").count() == 2
    batches = bronze.groupBy("_batch_id").agg({"_ingest_ts": "count"}).count()
    assert batches == 2
    assert bronze.select("_batch_id", "_ingest_ts").distinct().count() == 2
