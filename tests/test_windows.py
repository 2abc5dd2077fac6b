"""Calendar windows against counts by hand, on a calendar that ends in mid-month."""

import datetime as dt

import pytest

from lineledger.operators.windows import CUSTOMERS, DELIVERY, SALES, period_values
from lineledger.plans.analysis import star_of
from tests.support import line, write_source

PERIODS = {
    "current": lambda days, end: days,
    "mtd": lambda days, end: {d for d in span(end.replace(day=1), end)},
    "ytd": lambda days, end: {d for d in span(end.replace(month=1, day=1), end)},
    "last_year": lambda days, end: {a_year_before(d) for d in days},
    "rolling_12m": lambda days, end: {d for d in span(a_year_before(end + dt.timedelta(1)), end)},
}


def span(first, last):
    return [first + dt.timedelta(i) for i in range((last - first).days + 1)]


def a_year_before(day):
    return day.replace(year=day.year - 1, day=28 if (day.month, day.day) == (2, 29) else day.day)


# Made up: order, customer, day, late. Order 1 has lines on two days, customer 10 orders twice on 2016-02-29.
LINES = [(1, 10, "2015-02-28", 1), (1, 10, "2015-03-20", 0), (2, 10, "2016-02-29", 0), (3, 10, "2016-02-29", 1), (4, 20, "2016-02-28", 1),
         (5, 20, "2016-12-31", 0), (6, 30, "2017-01-01", 0), (7, 20, "2017-02-15", 1), (7, 20, "2017-02-16", 1), (8, 10, "2017-02-16", 0)]


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    rows = [line(i, order, customer, day, "First Class", 1, 2, 10.0 + i, 1.0, 9.0 + i, 2.0, late)
            for i, (order, customer, day, late) in enumerate(LINES)]
    return star_of(spark, write_source(spark, str(tmp_path_factory.mktemp("windows")), rows))


def test_each_window_counts_exactly_its_days(star):
    lines = [(i, o, c, dt.date.fromisoformat(d), late) for i, (o, c, d, late) in enumerate(LINES)]
    first = {c: min(x[3] for x in lines if x[2] == c) for _, _, c, _, _ in lines}
    calendar = span(dt.date(2015, 2, 28), dt.date(2017, 2, 16))
    rows = period_values(star, [*SALES, *CUSTOMERS, *DELIVERY], "week").collect()
    assert len(rows) == 5 * len({d - dt.timedelta(d.weekday()) for d in calendar})
    for r in rows:
        days = [d for d in calendar if 0 <= (d - r.start).days < 7]
        inside = set(PERIODS[r.period](days, days[-1]))
        held = [x for x in lines if x[3] in inside]
        orders = {c: {x[1] for x in held if x[2] == c} for c in {x[2] for x in held}}
        new = sum(first[c] in inside for c in orders)
        expected = [sum(9.0 + x[0] for x in held) or None, len({x[1] for x in held}) or None, len(orders) or None,
                    sum(len(o) > 1 for o in orders.values()) or None, new or None, len(orders) - new,
                    len({x[1] for x in held if x[4]}) or None, len({x[1] for x in held if not x[4]}) or None]
        assert [r.net_sales, r.orders, r.active_customers, r.repeat_customers, r.new_customers, r.returning_customers, r.late_orders,
                r.on_time_orders] == expected, (r.period, r.start)


def test_a_month_is_compared_with_the_whole_month_a_year_before(star):
    rows = {(r.period, str(r.start)): r for r in period_values(star, ["orders"], "month", ["current", "last_year", "rolling_12m"]).collect()}
    assert rows["current", "2017-02-01"].orders == 2 and rows["last_year", "2017-02-01"].orders == 3
    assert rows["rolling_12m", "2017-02-01"].orders == 7


def test_unknown_measures_are_named(star):
    with pytest.raises(ValueError, match="mood"):
        period_values(star, ["mood"], "week")


def test_a_late_line_without_a_known_variance_counts_as_no_days(spark, tmp_path):
    rows = [line(i, i, 1, "2017-03-01", "First Class", 1, 1, 10.0, 0.0, 10.0, 1.0, 1) for i in (1, 2)]
    rows[1]["days_for_shipping_real"] = None
    values = period_values(star_of(spark, write_source(spark, str(tmp_path / "landed"), rows)), ["avg_late_days", "avg_variance"], "month", ["current"])
    assert [(r.avg_late_days, r.avg_variance) for r in values.collect()] == [(1.0, 2.0)]
