"""Hand-computed measure cases on a four-line star (values made up for the test)."""

import tempfile

import pytest

from lineledger.operators.measures import Scenario, Slicer, Want, summarize
from lineledger.plans import analysis, reports
from lineledger.plans.warehouse import Warehouse
from tests.support import line, write_source

SD, FC, STD = "Same Day", "First Class", "Standard Class"


@pytest.fixture(scope="module")
def source(spark):
    folder = tempfile.mkdtemp(prefix="four-lines-")
    lines = [
        line(1, 10, 1, "2016-01-10", SD, 1, 2, 100, 5, 95, 30, 1),
        line(2, 10, 1, "2016-01-10", SD, 2, 1, 200, 0, 200, 50, 0),
        line(3, 11, 1, "2017-02-05", STD, 1, 4, 400, 100, 300, -20, 0),
        line(4, 12, 2, "2017-03-01", FC, 1, 5, 500, 50, 450, 90, 1),
    ]
    return write_source(spark, folder, lines)


def star(spark, source):
    return Warehouse.open(spark, source).star()


ALL = Want(fulfilment=True, at_risk=True, freight=True)


def test_total(spark, source):
    r = summarize(star(spark, source), [], want=ALL).first()
    assert r.net_sales == pytest.approx(1045)
    assert r.handling_cost == pytest.approx(13.5)
    assert r.freight_cost == pytest.approx(55)
    assert r.moq_penalty == 0
    assert r.revenue_at_risk_late_sla == pytest.approx(745)
    assert r.rebate_accrual == pytest.approx(10.45)
    assert r.true_net_profit == pytest.approx(48.70)
    assert r.late_rate == pytest.approx(2 / 3)
    assert r.on_time_rate == pytest.approx(2 / 3)


def test_by_category_is_not_additive(spark, source):
    rows = {r.category_id: r for r in summarize(star(spark, source), ["category_id"], want=ALL).collect()}
    x, y = rows[1], rows[2]
    assert (x.net_sales, x.handling_cost, x.freight_cost) == pytest.approx((845, 13, 47))
    assert x.revenue_at_risk_late_sla == pytest.approx(545)
    assert x.rebate_accrual == pytest.approx(8.45)
    assert x.true_net_profit == pytest.approx(15.20)
    assert (y.net_sales, y.handling_cost, y.freight_cost) == pytest.approx((200, 3, 8))
    assert y.revenue_at_risk_late_sla is None
    assert y.true_net_profit == pytest.approx(37.0)


def test_scenario(spark, source):
    r = summarize(star(spark, source), [], scenario=Scenario(0.25, 5, 0.01), want=ALL).first()
    assert r.freight_cost == pytest.approx(68.75)
    assert r.moq_penalty == pytest.approx(75)
    assert r.rebate_accrual == pytest.approx(20.90)
    assert r.true_net_profit == pytest.approx(-50.50)


def test_scenario_grid_row_matches_summary(spark, source):
    grid = analysis.scenario_grid(spark, source)
    assert grid.count() == 2541
    r = grid.filter("surcharge = 0.25 AND moq = 5 AND rebate_shift = 0.01").first()
    assert r.true_net_profit == pytest.approx(-50.50)


def test_customers_2017(spark, source):
    r = analysis.customer_measures(spark, source, year=2017).first()
    assert (r.active_customers, r.new_customers, r.returning_customers) == (2, 1, 1)
    assert r.returning_pct == pytest.approx(0.5)


def test_cohort_retention(spark, source):
    rows = reports.cohort_retention(spark, source, year=2017).collect()
    jan16 = [r for r in rows if not r.is_total and str(r.cohort_month) == "2016-01-01"][0]
    assert jan16.retention == pytest.approx(1.0)
    mar17 = [r for r in rows if not r.is_total and str(r.cohort_month) == "2017-03-01"][0]
    assert mar17.retention is None


def test_report_filter_keeps_undated_lines(spark, source):
    s = summarize(star(spark, source), [], slicers=[Slicer("year", exclude=(2016,))], want=Want()).first()
    assert s.net_sales == pytest.approx(750)


def test_waterfall_running_total(spark, source):
    rows = reports.margin_waterfall(spark, source).orderBy("sort_order").collect()
    assert [r.bucket for r in rows] == ["Gross Revenue", "Discounts", "Cost to Serve", "SLA Penalties", "Rebates"]
    assert rows[-1].running_total == pytest.approx(1200 - 155 - 68.5 - 22.35 - 10.45)


def test_band_slicer_filters_sales_only(spark, source):
    band = [Slicer("discount_band_label", include=("0% (No Discount)",))]
    r = summarize(star(spark, source), [], slicers=band, want=Want(fulfilment=True)).first()
    assert r.net_sales == pytest.approx(200)
    assert r.fulfilment_orders == 3


def test_levels_match_separate_summaries(spark, source):
    from lineledger.operators.measures import summarize_levels
    levels = [["category_id", "shipping_mode"], ["category_id"], []]
    together = summarize_levels(star(spark, source), levels, want=ALL).collect()
    for i, by in enumerate(levels):
        alone = {tuple(r[b] for b in by): r for r in summarize(star(spark, source), by, want=ALL).collect()}
        mine = {tuple(r[b] for b in by): r for r in together if r._level == i}
        assert set(mine) == set(alone)
        for k, r in mine.items():
            for m in ("net_sales", "handling_cost", "revenue_at_risk_late_sla", "fulfilment_orders", "late_rate"):
                assert r[m] == pytest.approx(alone[k][m]), (by, k, m)
