"""Window measures: the generic period star against the dedicated monthly queries."""

import pytest

from lineledger.operators.measures import Want
from lineledger.operators.periods import over_period
from lineledger.plans import periods
from lineledger.plans.analysis import star_of
from tests.support import data_dir


def by_month(rows, key, value):
    return {r[key]: r[value] for r in rows}


@pytest.fixture(scope="module")
def src():
    return data_dir("sf0.01")


def test_rolling_3m_late_rate_matches(spark, src):
    generic = over_period(star_of(spark, src), "rolling_3m", want=Want(sales=False, fulfilment=True)).collect()
    dedicated = periods.late_rate_rolling_3m(spark, src).collect()
    g = by_month(generic, "period_month", "late_rate")
    d = by_month(dedicated, "year_month", "late_rate_3m")
    assert set(g) <= set(d)
    for m, v in g.items():
        assert v == pytest.approx(d[m])


def test_ytd_and_r12_match(spark, src):
    star = star_of(spark, src)
    comp = {r.year_month: r for r in periods.period_comparison_monthly(spark, src).collect()}
    for period, net, orders in (("ytd", "net_sales_ytd", "orders_ytd"), ("rolling_12m", "net_sales_r12m", "orders_r12m")):
        for r in over_period(star, period).collect():
            assert r.net_sales == pytest.approx(comp[r.period_month][net])
            assert r.orders == comp[r.period_month][orders]


def test_last_year(spark, src):
    star = star_of(spark, src)
    comp = {r.year_month: r for r in periods.period_comparison_monthly(spark, src).collect()}
    for r in over_period(star, "last_year").collect():
        assert r.net_sales == pytest.approx(comp[r.period_month].net_sales_ly)
