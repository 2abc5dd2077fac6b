"""Keyed upsert of spelling corrections (rows made up for the test)."""

from lineledger.operators.corrections import upsert

SCHEMA = "field string, bad_value string, good_value string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_updates_inserts_and_quarantines(spark):
    target = spark.createDataFrame([("city", "Par�s", "Paris"), ("country", "Per�", "Peru"),
                                    ("city", "Lim�", "Lima")], SCHEMA)
    updates = spark.createDataFrame([
        ("city", "Par�s", "París"),        # update
        ("city", "Par�s", "París"),        # exact repeat, counts once
        ("city", "Quit�", "Quito"),        # insert
        ("country", "Per�", "Perú"),       # conflicting key ...
        ("country", "Per�", "Peru!"),      # ... both rows rejected
        ("city", "Lim� ", "Lima2"),        # trailing space: a different key
    ], SCHEMA)
    merged, quarantine = upsert(target, updates)
    assert rows(merged) == sorted([
        ("city", "Par�s", "París"), ("country", "Per�", "Peru"), ("city", "Lim�", "Lima"),
        ("city", "Quit�", "Quito"), ("city", "Lim� ", "Lima2"),
    ])
    assert rows(quarantine) == sorted([("country", "Per�", "Perú"), ("country", "Per�", "Peru!")])
    again, _ = upsert(merged, updates)
    assert rows(again) == rows(merged)
