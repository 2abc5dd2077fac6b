"""Silver cleaning on hand-made lines with odd values (all made up for the test)."""

import datetime as dt
import tempfile

import pytest

from lineledger.operators.silver import silver
from lineledger.operators.star import channel_key, geo_key
from lineledger.plans import checks, layers
from lineledger.plans.warehouse import Warehouse
from tests.support import line, write_source


@pytest.fixture(scope="module")
def source(spark):
    folder = tempfile.mkdtemp(prefix="silver-")
    lines = [
        line(1, 1, 1, "2017-01-02", "Same Day", 1, 1, 10, 0, 10, 1, 0, order_country="M�xico",
             order_city="  San   Jos� ", customer_country="Estados Unidos", market=" Europe "),
        line(2, 2, 2, "2017-01-03", "First Class", 1, 1, 10, 0, 10, 1, 0, order_country="Per�",
             customer_country="estados  unidos", customer_zipcode=None, order_date_dateorders="N/A"),
        line(3, 3, 3, "2017-01-04", " Second  Class", 1, 1, 10, 0, 10, 1, 0, order_country="EE. UU.",
             order_date_dateorders="02/29/2016 08:00", shipping_date_dateorders="2/30/2016 08:00"),
        line(3, 3, 3, "2017-01-04", " Second  Class", 1, 1, 10, 0, 10, 1, 0, order_country="EE. UU.",
             order_date_dateorders="02/29/2016 08:00", shipping_date_dateorders="2/30/2016 08:00"),
    ]
    fixes = [("country", "M�xico", "Mexico"), ("city", "San Jos�", "San José")]
    return write_source(spark, folder, lines, fixes=fixes)


def rows_by_id(df):
    return {r.order_item_id: r for r in df.collect()}


def test_rows_survive_and_repeats_stay(spark, source):
    r = checks.layer_count_reconcile(spark, source).first()
    assert r.raw_rows == 4 and r.all_equal


def test_times(spark, source):
    t = rows_by_id(layers.parse_order_times(spark, source))
    assert t[1].order_ts == dt.datetime(2017, 1, 2, 10, 0)
    assert t[2].order_ts is None and t[2].order_ts_raw == "N/A"
    assert t[3].order_date == dt.date(2016, 2, 29) and t[3].ship_ts is None


def test_standardise_repair_and_keys(spark, source):
    std = rows_by_id(layers.standardize_text(spark, source))
    assert std[1].market_std == "Europe" and std[1].order_city_std == "San Jos�"
    assert std[3].shipping_mode_std == "Second Class"
    fixed = rows_by_id(layers.apply_text_fixes(spark, source))
    assert fixed[1].order_country_clean == "Mexico" and fixed[1].order_city_clean == "San José"
    assert fixed[1].order_city_clean_key == "SAN JOSÉ"
    assert fixed[2].order_country_clean == "Per�" and fixed[2].order_country_clean_key == "PER"
    keys = rows_by_id(layers.location_keys(spark, source))
    assert keys[1].customer_country_key == "USA"
    assert keys[2].customer_country_key == "ESTADOS UNIDOS"
    assert keys[3].order_country_key == "USA"
    assert keys[2].customer_zipcode_key == ""


def test_validation_report(spark, source):
    v = layers.silver_validation(spark, source).first()
    assert (v.raw_rows, v.silver_rows, v.null_order_ts, v.null_ship_ts) == (4, 4, 1, 2)
    assert v.distinct_order_items == 3
    assert v.corrupt_before == 2 and v.corrupt_after == 1


def test_texts_are_worked_out_once_per_spelling(spark, source):
    # Made-up lines: missing texts, and one city that stands in two countries.
    texts = {"market": [None, " Europe ", "Europe"], "order_country": ["M�xico", None, "EE. UU."], "order_city": ["San Jos�", "San Jos�", None]}
    lines = [line(i, i, i, "2017-01-02", "Same Day", 1, 1, 10, 0, 10, 1, 0, **{c: t[i % 3] for c, t in texts.items()}) for i in range(9)]
    fixes = [("country", "M�xico", "Mexico"), ("city", "San Jos�", "San José")]
    w = Warehouse(spark, write_source(spark, tempfile.mkdtemp(prefix="spellings-"), lines, fixes=fixes), root=tempfile.mkdtemp(prefix="spellings-"))
    each = silver(w.rows("bronze"), w.table("text_fixes"))
    assert w.row_count("order_place_spellings") == 3
    for small in (True, False):
        known = {name: (table, small) for name, (table, _) in w.known_spellings().items()}
        found = silver(w.rows("bronze"), w.table("text_fixes"), known)
        assert found.columns == each.columns and found.count() == 9
        assert found.exceptAll(each).isEmpty() and each.exceptAll(found).isEmpty()
    # No text of a line is searched for the keys of a fact.
    assert "regexp_replace" not in w.rows("silver").select(geo_key(), channel_key())._jdf.queryExecution().optimizedPlan().toString()
