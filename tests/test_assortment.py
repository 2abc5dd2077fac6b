"""Product pairs and causes of changed sales (all lines made up for the tests)."""

import tempfile

from lineledger.plans import assortment
from tests.support import line, write_source


def item(number, order, product, date="2017-03-01", qty=1, gross=10, discount=0, **extra):
    return line(number, order, 1, date, "Same Day", 1, qty, gross, discount, gross - discount, 1, 0, product_card_id=product,
                order_item_cardprod_id=product, **extra)


def test_pairs_count_orders_not_lines(spark):
    rows = [item(1, 1, 7), item(2, 1, 5), item(2, 1, 5), item(3, 2, 7), item(4, 2, 5), item(5, 3, 7), item(6, 4, 9)]
    source = write_source(spark, tempfile.mkdtemp(prefix="pairs-"), rows)
    assert [tuple(r) for r in assortment.bought_together(spark, source).collect()] == [(5, 7, 2, 2, 3, 2 * 4 / 6)]


def test_effects_add_up_to_the_change(spark):
    rows = [
        item(1, 1, 7, "2016-05-01", 2, 20, 2), item(2, 2, 7, "2017-05-01", 3, 36, 6),
        item(3, 3, 8, "2016-12-31", 1, 5), item(4, 4, 9, "2017-01-01", 1, 11),
        item(5, 5, 7, "2015-12-31", 9, 90), item(6, 6, 7, "2018-01-01", 9, 90),
        item(7, 7, 8, "2016-02-01", 1, 4, market="Africa")]
    source = write_source(spark, tempfile.mkdtemp(prefix="drivers-"), rows)
    found = {r.market: tuple(r)[2:] for r in assortment.sales_change_drivers(spark, source).collect()}
    # Product 7: 2 units at 10 less 1 became 3 units at 12 less 2. Product 8 went, 9 came.
    assert found == {"Europe": (23.0, 41.0, 9.0, 6.0, -3.0, 6.0), "Africa": (4.0, 0.0, 0.0, 0.0, 0.0, -4.0)}
    assert found["Europe"][1] - found["Europe"][0] == sum(found["Europe"][2:])
