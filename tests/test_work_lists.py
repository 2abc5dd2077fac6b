"""Customers at risk, rebate exposure, repeated lines and spelling candidates (all lines made up for the tests)."""

import datetime as dt
import tempfile

import pytest

from lineledger.plans import analysis, enrichment, retention, stewardship
from tests.support import data_dir, line, write_source


def item(number, order, customer, date, net=10, profit=1, **extra):
    return line(number, order, customer, date, "Same Day", 1, 1, net, 0, net, profit, 0, **extra)


def test_customers_with_fewer_orders_than_a_year_ago(spark):
    rows = [
        item(1, 1, 1, "2015-07-01", 10), item(2, 2, 1, "2016-06-30", 20), item(3, 3, 1, "2016-07-01", 5),
        item(4, 4, 2, "2016-01-01", 30), item(5, 5, 3, "2016-02-01", 12),
        item(6, 6, 4, "2017-06-30", 9),  # a new customer
        item(7, 7, 5, "2015-06-30", 99),  # gone for more than two years
    ]
    source = write_source(spark, tempfile.mkdtemp(prefix="risk-"), rows)
    found = {r.customer_id: tuple(r)[2:] for r in retention.customers_at_risk(spark, source).collect()}
    assert found == {
        1: (2, 1, 30.0, 5.0, dt.date(2016, 7, 1), 1), 2: (1, 0, 30.0, None, dt.date(2016, 1, 1), 1),
        3: (1, 0, 12.0, None, dt.date(2016, 2, 1), 3)}
    assert retention.customers_at_risk(spark, source, dt.date(2014, 1, 1)).count() == 0


def test_channels_are_compared_with_their_own_last_year(spark):
    rows = [item(1, 1, 1, "2016-04-01", 60, market="Africa"), item(2, 2, 1, "2016-06-30", 40), item(3, 3, 1, "2016-07-01", 99),
            item(4, 4, 1, "2016-03-31", 99), item(5, 5, 1, "2017-04-01", 60, market="Africa"), item(6, 6, 1, "2017-06-30", 120),
            item(7, 7, 1, "2017-05-01", 20, market="LATAM")]
    source = write_source(spark, tempfile.mkdtemp(prefix="channels-"), rows)
    found = {r.market: tuple(r)[4:] for r in retention.underperforming_channels(spark, source).collect()}
    assert found == {"Africa": (60.0, 60.0, 120.0, 60.0, 1), "LATAM": (0.0, 20.0, 0.0, -20.0, 2), "Europe": (40.0, 120.0, 80.0, -40.0, 3)}
    early = retention.underperforming_channels(spark, source, dt.date(2016, 6, 30)).collect()
    assert early and {(r.expected_net_sales, r.shortfall, r.shortfall_rank) for r in early} == {(None, None, None)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_contract_rebates_of_markets_add_up_to_those_of_customers(spark, sf):
    markets = enrichment.customer_rebate_exposure(spark, data_dir(sf)).collect()
    customers = enrichment.rebate_by_contract_tier(spark, data_dir(sf)).agg({"rebate_amount": "sum"}).first()[0]
    assert sum(r.contract_rebate for r in markets) == pytest.approx(customers)
    report = {r.market: r.rebate_accrual for r in analysis.rebate_and_true_profit(spark, data_dir(sf)).collect()}
    assert {r.market: r.report_rebate for r in markets} == pytest.approx(report)


def test_repeated_lines_name_what_differs(spark):
    rows = [item(1, 1, 1, "2016-01-01", 10, 2)] * 3 + [
        item(2, 2, 1, "2016-01-01", 4, -1), item(2, 2, 1, "2016-01-01", 6, -1, order_status="CLOSED", product_image=None),
        item(3, 3, 1, "2016-01-01")]
    source = write_source(spark, tempfile.mkdtemp(prefix="repeats-"), rows)
    found = {r.order_item_id: r for r in stewardship.repeated_lines(spark, source).collect()}
    assert set(found) == {1, 2}
    assert tuple(found[1])[1:] == (3, 1, [], 20.0, 4.0)
    assert (found[2].row_count, found[2].versions, found[2].extra_net_sales, found[2].extra_profit) == (2, 2, 5.0, -1.0)
    assert {"order_status", "product_image", "order_item_total"} <= set(found[2].differing_columns)
    assert "market" not in found[2].differing_columns and found[2].differing_columns == sorted(found[2].differing_columns)


def test_garbled_names_are_given_all_known_names_that_fit(spark):
    rows = [item(1, 1, 1, "2016-01-01", order_country="Canad�", order_city="M�laga"),
            item(2, 2, 1, "2016-01-01", order_country="Canadá"), item(3, 3, 1, "2016-01-01", order_country="Canadá"),
            item(4, 4, 1, "2016-01-01", order_country="Canade"), item(5, 5, 1, "2016-01-01", order_country="Panamá")]
    source = write_source(spark, tempfile.mkdtemp(prefix="names-"), rows, fixes=[("country", "Can�da", "Canada")])
    found = {tuple(r) for r in stewardship.text_fix_candidates(spark, source).collect()}
    assert found == {("country", "Canad�", "Canadá", 1, 2), ("country", "Canad�", "Canade", 1, 1),
                     ("country", "Canad�", "Canada", 1, 0), ("city", "M�laga", None, 1, None)}
