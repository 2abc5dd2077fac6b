"""Column functions on small made-up values, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lineledger.functions import (canonical_country_key, canonical_key, clean_column_name, discount_band,
                                  normalize_names, parse_timestamp, standardize, surrogate_key)
from lineledger.operators.measures import base_rebate, blank_add


def one(spark, expr, data, schema="v string"):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr.alias("o")).collect()]


def test_clean_names():
    assert clean_column_name("Days for shipping (real)") == "days_for_shipping_real"
    assert normalize_names(["A-B", "a b"]) == ["a_b", "a_b_1"]
    assert normalize_names(["a", "a", "a_1"]) == ["a", "a_1", "a_1_1"]
    assert normalize_names(["x", "x_1", "x"]) == ["x", "x_1", "x_2"]
    names = normalize_names(["  Order/Date  ", "order-date", "order__date", "Ünïcode"])
    assert names == ["order_date", "order_date_1", "order_date_2", "ncode"]
    assert len(set(names)) == len(names)


def test_parse_timestamp(spark):
    data = [("1/2/2017 3:04",), ("01/02/2017 03:04",), ("junk",), ("",), (None,), ("2/30/2016 08:00",),
            (" 1/2/2017 3:04",), ("2016-02-30 08:00",), ("13/1/2017 1:00",)]
    got = one(spark, parse_timestamp(F.col("v")), data)
    assert got[:2] == [dt.datetime(2017, 1, 2, 3, 4)] * 2
    assert got[2:] == [None] * 7


def test_standardize_and_keys(spark):
    got = one(spark, standardize(F.col("v")), [("South of  USA ",), (None,), ("\tA \t b",)])
    assert got == ["South of USA", None, "A b"]
    keys = one(spark, canonical_key(F.col("v")), [("M�xico",), ("São Paulo",), ("a .",), (None,), ("straße",)])
    assert keys == ["MXICO", "SÃO PAULO", "A ", None, "STRASSE"]
    zips = one(spark, canonical_key(F.col("v"), null_as_empty=True), [(None,), ("0123",)])
    assert zips == ["", "0123"]
    countries = one(spark, canonical_country_key(F.col("v")),
                    [("EE. UU.",), ("united states",), ("Estados Unidos",), ("estados unidos",)])
    assert countries == ["USA", "UNITED STATES", "USA", "ESTADOS UNIDOS"]


def test_surrogate_key_golden(spark):
    df = spark.createDataFrame([("USCA", "WEST OF USA", "STANDARD CLASS"), ("a", None, "b"), ("a", "b", None)],
                               "m string, r string, s string")
    keys = [r[0] for r in df.select(surrogate_key(F.col("m"), F.col("r"), F.col("s"))).collect()]
    assert keys[0] == "-6414398782282335679"
    assert keys[1] != keys[2]


def test_discount_band(spark):
    data = [(0.0,), (0.05,), (0.0501,), (0.25,), (0.26,), (-0.01,), (None,), (0.05000000074505806,)]
    got = one(spark, discount_band(F.col("v")), data, "v double")
    assert got == [1, 2, 3, 6, None, None, None, 2]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2017, 1, 1),)], "d date")
    r = df.select(F.dayofweek("d").alias("dow"), F.weekofyear("d").alias("wk")).first()
    assert (r.dow, r.wk) == (1, 52)


def test_rebate_tiers(spark):
    got = one(spark, base_rebate(F.col("v")), [(1_000_000.0,), (1_000_001.0,), (5_000_000.0,), (5_000_001.0,)],
              "v double")
    assert got == pytest.approx([10_000.0, 30_000.03, 150_000.0, 250_000.05])


def test_blank_add(spark):
    df = spark.createDataFrame([(1.0, None), (None, None)], "a double, b double")
    assert [r[0] for r in df.select(blank_add(F.col("a"), F.col("b"))).collect()] == [1.0, None]
