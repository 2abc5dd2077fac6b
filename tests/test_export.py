"""CSV hand-off round trip (values made up for the test)."""

import datetime as dt
import os
import tempfile

from lineledger.sources.files import export_csv, read_csv


def test_round_trip_keeps_blanks_nulls_spaces_and_keys(spark):
    schema = "k string, n bigint, d date, ts timestamp, x double, s string"
    data = [("-6414398782282335679", 9007199254740993, dt.date(2017, 1, 1), dt.datetime(2017, 1, 2, 3, 4, 5),
             0.1 + 0.2, " lead and trail "),
            ("", None, None, None, None, None),
            ("a,\"b\"\nc", -1, dt.date(2015, 12, 31), None, 1e-7, "")]
    df = spark.createDataFrame(data, schema)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    export_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_a_large_file_without_line_breaks_in_cells_is_read_by_many_tasks(spark, tmp_path):
    from lineledger.sources.files import read_csv
    table = spark.range(20_000).selectExpr("id", "concat('row ', id) AS label").coalesce(1)
    table.write.option("header", True).csv(f"{tmp_path}/one")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        whole, split = (read_csv(spark, f"{tmp_path}/one", table.schema, multi_line=m) for m in (True, False))
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 3
        assert split.count() == 20_000 and split.exceptAll(whole).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_checksum_tells_near_values_apart(spark):
    from lineledger.plans.layers import _checksum
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", "", 0.0), ("a", "\u0000", 0.0), ("a", None, -0.0), ("a", None, None)]
    sums = [_checksum(spark.createDataFrame([r], "x string, y string, z double")) for r in rows]
    assert len(set(sums)) == len(rows)
    turned = [_checksum(spark.createDataFrame(some, "x string, y string, z double")) for some in (rows, rows[::-1])]
    assert turned[0] == turned[1]
