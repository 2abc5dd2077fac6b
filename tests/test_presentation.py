"""Result-level operators on small made-up results."""

import pytest
from pyspark.sql import functions as F

from lineledger.operators.presentation import group_average, having, kpi_status, top_n, trend, with_rank


def test_top_n_keeps_ties_and_ranks_by_another_measure(spark):
    df = spark.createDataFrame([("a", 10.0, 1.0), ("b", 9.0, 2.0), ("c", 9.0, 3.0), ("d", 1.0, 4.0), (None, 5.0, 5.0)],
                               "m string, sales double, margin double")
    kept = sorted((r.m or "") for r in top_n(df, "m", "sales", 2).collect())
    assert kept == ["a", "b", "c"]
    assert {r.m for r in top_n(df, "m", "margin", 1).collect()} == {None}


def test_ranks_and_having(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 5.0), ("c", 3.0), ("d", None)], "m string, v double")
    gaps = {r.m: r.r for r in with_rank(df, "v", "r", blank_as_zero=True).collect()}
    dense = {r.m: r.r for r in with_rank(df, "v", "r", dense=True, blank_as_zero=True).collect()}
    assert gaps == {"a": 1, "b": 1, "c": 3, "d": 4}
    assert dense == {"a": 1, "b": 1, "c": 2, "d": 3}
    assert having(with_rank(df, "v", "r"), F.col("r") <= 1).count() == 2


def test_benchmark_and_trend(spark):
    df = spark.createDataFrame([("2017-01", 1.0), ("2017-02", 3.0), ("2017-03", 5.0)], "ym string, v double")
    rows = trend(group_average(df, "v", "avg"), "ym", "v").orderBy("t").collect()
    assert [r.avg for r in rows] == [3.0] * 3
    assert [r.trend_value for r in rows] == pytest.approx([1.0, 3.0, 5.0])


def test_status_rules(spark):
    df = spark.createDataFrame([(0.44, 0.12, 0.12, -1.0, 0.64), (0.45, 0.125, 0.1201, 0.0, 0.65),
                                (0.60, 0.10, 0.09, None, None)],
                               "late_rate double, effective_discount_rate double, cts_pct double, "
                               "net_commercial_margin double, returning_pct double")
    cols = ["late_rate", "effective_discount_rate", "cts_pct", "net_commercial_margin", "returning_pct"]
    got = [tuple(r) for r in df.select(*[kpi_status(c) for c in cols]).collect()]
    assert got == [("ok", "warn", "warn", "alert", "alert"), ("warn", "alert", "alert", "ok", "ok"),
                   ("alert", "warn", "warn", None, None)]
