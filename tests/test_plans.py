"""Plan shape: no Python UDFs, no cartesian products over fact rows, partition-independent results."""

import pytest
from pyspark.sql import functions as F

from lineledger.operators.bronze import normalize_columns
from lineledger.operators.silver import silver
from lineledger.plans import analysis, periods, reports
from tests.support import data_dir

QUERIES = [reports.executive_kpis, reports.discount_leakage, analysis.sales_measures, analysis.revenue_at_risk,
           periods.late_rate_rolling_3m, reports.operations_matrix]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_no_python_udf_or_cartesian(spark, fn):
    text = plan_text(fn(spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_results_do_not_depend_on_partitioning(spark):
    src = data_dir("sf0.01")
    base = sorted(map(tuple, analysis.revenue_at_risk(spark, src).collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(map(tuple, analysis.revenue_at_risk(spark, src).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(base) == len(other)
    for a, b in zip(base, other):
        assert a[0] == b[0]
        assert a[1:] == pytest.approx(b[1:])


def test_report_filter_and_pruning_reach_the_fact_scan(spark):
    text = plan_text(reports.executive_kpis(spark, data_dir("sf0.01")))
    fact_scans = [line for line in text.splitlines() if "FileScan parquet" in line and "order_date_key" in line]
    assert fact_scans
    for scan in fact_scans:
        assert "PushedFilters: [Or(IsNull(order_date_key)" in scan
        read_schema = scan.split("ReadSchema: ")[1]
        assert "customer_id" not in read_schema and "_batch_id" not in read_schema


def test_silver_joins_nothing_but_broadcast_corrections(spark):
    src = data_dir("sf0.01")
    text = plan_text(silver(normalize_columns(spark.read.parquet(f"{src}/order_lines_raw.parquet")).withColumns(
        {"_ingest_ts": F.current_timestamp(), "_batch_id": F.lit("b")}), spark.read.parquet(f"{src}/text_fixes.parquet")))
    assert text.count("BroadcastHashJoin") == 4 and "SortMergeJoin" not in text and "ShuffledHashJoin" not in text
