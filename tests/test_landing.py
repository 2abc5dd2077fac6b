"""New export files reach every build job, in one session, and slicers combine (lines made up for the test)."""

import os
import tempfile

import pytest

from lineledger.plans import analysis, layers
from lineledger.plans.warehouse import require_utc
from lineledger.streaming.ingest import bronze_ingest_stream
from tests.support import line, write_source


def lines(*ids, market="Europe"):
    return [line(i, i, i, "2016-05-01", "Same Day", 1, 1, 100, 0, 100, 10, 1, market=market) for i in ids]


def test_jobs_include_files_that_land_later(spark):
    source = write_source(spark, tempfile.mkdtemp(prefix="landing-"), lines(1, 2))
    landed = os.path.join(source, "order_lines_raw.parquet")
    assert layers.bronze_ingest(spark, source).count() == 2
    assert bronze_ingest_stream(spark, source).count() == 2
    assert {r.table_name: r.row_count for r in layers.gold_star_build(spark, source).collect()}["fact_sales"] == 2

    more = write_source(spark, tempfile.mkdtemp(prefix="more-"), lines(3, 4, 5))
    spark.read.parquet(os.path.join(more, "order_lines_raw.parquet")).write.mode("append").parquet(landed)
    assert layers.bronze_ingest(spark, source).count() == 5
    assert bronze_ingest_stream(spark, source).count() == 5
    assert {r.table_name: r.row_count for r in layers.gold_star_build(spark, source).collect()}["fact_sales"] == 5
    assert {r.market: r.net_sales for r in analysis.sliced_summary(spark, source).collect()} == {"Europe": 500.0}


def test_include_and_exclude_lists_both_hold(spark):
    rows = lines(1) + lines(2, market="LATAM") + lines(3, market="USCA")
    source = write_source(spark, tempfile.mkdtemp(prefix="slices-"), rows)
    seen = lambda **lists: {r.market for r in analysis.sliced_summary(spark, source, **lists).collect()}
    assert seen(market_include=("Europe", "LATAM"), market_exclude=("LATAM",)) == {"Europe"}
    assert seen(year_exclude=()) == {"Europe", "LATAM", "USCA"}
    assert seen(year_include=(2016,), year_exclude=(2016,)) == set()
    assert seen(market_include=()) == set()


def test_other_session_zones_are_refused(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    with pytest.raises(RuntimeError, match="UTC"):
        require_utc(session)
