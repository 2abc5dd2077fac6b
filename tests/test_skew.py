"""A landing where one customer, product and market hold a third of all lines (made up for the test)."""

import tempfile

import pytest

from lineledger.plans import analysis, periods, reports
from lineledger.plans.reference_sql import reference_sql
from tests.support import assert_same_rows, duckdb_rows, line, write_source

MODES = ["Same Day", "First Class", "Second Class", "Standard Class"]
MARKETS = ["Europe", "LATAM", "USCA", "Africa", "Pacific Asia"]


@pytest.fixture(scope="module")
def source(spark):
    lines = []
    for i in range(1, 601):
        hot = i % 3 == 0
        order = i // 2 + 1
        lines.append(line(i, order, 1 if hot else 10 + order % 40, f"2017-{1 + i % 12:02d}-{1 + i % 27:02d}",
                          MODES[i % 4], 1 if hot else 2 + i % 5, 1 + i % 5, 10.0 * (1 + i % 7), float(i % 3),
                          10.0 * (1 + i % 7) - i % 3, float(i % 11 - 3), i % 2,
                          market="USCA" if hot else MARKETS[order % 5]))
    return write_source(spark, tempfile.mkdtemp(prefix="skew-"), lines)


QUERIES = {
    "sales_measures": analysis.sales_measures,
    "revenue_at_risk": analysis.revenue_at_risk,
    "cost_to_serve": analysis.cost_to_serve,
    "customer_measures": analysis.customer_measures,
    "operations_matrix": reports.operations_matrix,
    "late_rate_rolling_3m": periods.late_rate_rolling_3m,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_hot_keys_do_not_change_results(spark, source, name):
    df = QUERIES[name](spark, source)
    cols, expected = duckdb_rows(reference_sql(name), source)
    assert_same_rows(df.columns, [tuple(r) for r in df.collect()], cols, expected)
