"""Tables kept up to date line by line equal a full build, however lines, corrections and stops are spread."""

import json
import os
import random

import pytest

from lineledger.plans.warehouse import Warehouse
from lineledger.schemas import GOLD_TABLES
from lineledger.sources.releases import Part, Releases, Table
from lineledger.streaming.refresh import LiveTables, incremental_refresh, live_tables, take_new_lines
from tests.support import line, write_source

PLACES = ["M�xico", "Per�", "Francia", "EE. UU.", " Espa�a ", None]
FIXES = [("country", "M�xico", "Mexico"), ("city", "Bogot�", "Bogota")]
UPDATES = [("country", "Per�", "Peru"), ("country", "M�xico", "México"), ("city", "San Jos�", "San José"), ("city", "San Jos�", "San Jose"),
           ("city", "Le�n", "León")]


def made_up_lines():
    rng = random.Random(4)
    rows = []
    for i in range(60):
        row = line(i, i // 2, rng.randint(1, 9), f"2017-0{rng.randint(1, 3)}-{rng.randint(1, 28):02d}",
                   rng.choice(["Same Day", " First  Class"]), rng.randint(1, 3), rng.randint(1, 5), 20.0, 1.0, 19.0, 3.0, i % 2,
                   order_country=rng.choice(PLACES), order_city=rng.choice(["Paris", "Bogot�", "San Jos�", "Le�n"]),
                   customer_city=rng.choice(["Le�n", "New York"]), customer_segment=rng.choice(["Consumer", "Corporate"]))
        rows.append(row)
    rows[7]["order_date_dateorders"] = "N/A"
    return rows + [dict(rows[0]), dict(rows[0], order_status="CLOSED")]


def land(spark, lines, landing, name):
    """Write rows as one more export file in the landing folder."""
    folder = os.path.join(write_source(spark, os.path.join(landing, f"export-{name}"), lines), "order_lines_raw.parquet")
    part = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
    os.rename(os.path.join(folder, part), os.path.join(landing, f"order_lines_raw-{name}.parquet"))


def rows_of(df):
    return sorted(map(str, df.drop("_ingest_ts", "_batch_id").collect()))


@pytest.fixture(scope="module")
def full(spark, tmp_path_factory):
    source = write_source(spark, str(tmp_path_factory.mktemp("full")), made_up_lines(), FIXES, UPDATES)
    w = Warehouse(spark, source)
    return {name: rows_of(w.table(name)) for name in ["silver", *GOLD_TABLES]}


@pytest.mark.parametrize("corrections_after", [0, 1])
def test_any_split_and_order_gives_the_tables_of_a_full_build(spark, tmp_path, full, corrections_after):
    fixes, updates = (spark.createDataFrame(rows, "field string, bad_value string, good_value string") for rows in (FIXES, UPDATES))
    lines, landing = made_up_lines(), str(tmp_path)
    random.Random(corrections_after).shuffle(lines)
    for step, part in enumerate((lines[:5], lines[5:])):
        # A new object each time, as after a stop.
        live = LiveTables(spark, f"test-{tmp_path.name}", fixes)
        if step == corrections_after:
            live.correct(updates)
        land(spark, part, landing, str(step))
        take_new_lines(live, landing)
    live.correct(updates)
    assert {name: rows_of(live.table(name)) for name in full} == full
    before = live.releases.newest()
    take_new_lines(live, landing)
    live.correct(updates)
    assert live.releases.newest() == before


def test_a_stop_leaves_the_last_complete_state_and_the_batch_is_taken_once(spark, tmp_path, monkeypatch, full):
    source = write_source(spark, str(tmp_path), made_up_lines()[:30], FIXES, UPDATES)
    live = live_tables(spark, source)
    take_new_lines(live, source)
    assert live.table("fact_sales").count() == 30
    land(spark, made_up_lines()[30:], source, "more")
    monkeypatch.setattr(LiveTables, "_release", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(Exception, match="stopped"):
        take_new_lines(live, source)
    assert live.table("fact_sales").count() == 30
    monkeypatch.undo()
    take_new_lines(live, source)
    # The same batch again, as when a stop comes between the release and the stream's own record.
    live.take(live.table("bronze"), json.loads(live.releases.newest()[1])["batch"])
    live.correct(spark.read.parquet(f"{source}/text_fix_updates.parquet"))
    assert {name: rows_of(live.table(name)) for name in full} == full


def test_a_refresh_repairs_new_lines_as_it_takes_them(spark, tmp_path, full):
    source = write_source(spark, str(tmp_path), made_up_lines(), FIXES, UPDATES)
    incremental_refresh(spark, source)
    live = live_tables(spark, source)
    for name in ("silver", "fact_sales", "fact_fulfilment"):
        assert len(os.listdir(f"{live.root}/{name}")) == 1, name
    assert {name: rows_of(live.table(name)) for name in full} == full


def test_corrections_rewrite_only_units_that_hold_a_changed_spelling(spark, tmp_path):
    lines = [line(i, i, i, f"2017-0{i}-05", "Same Day", 1, 1, 10.0, 0.0, 10.0, 1.0, 0, order_country=c, customer_city=t)
             for i, (c, t) in enumerate([("Per�", "Lima"), ("Francia", "Le�n"), ("Francia", "Lima")], 1)]
    source = write_source(spark, str(tmp_path), lines, FIXES, UPDATES)
    live = live_tables(spark, source)
    take_new_lines(live, source)

    def paths():
        return {name: {p.unit: p.path for p in live.releases.newest()[2][name].parts} for name in ("silver", "fact_sales", "fact_order_item")}

    before = paths()
    live.correct(spark.read.parquet(f"{source}/text_fix_updates.parquet"))
    after = paths()
    moved = {name: sorted(u for u in before[name] if before[name][u] != after[name][u]) for name in before}
    assert moved == {"silver": ["0/201701", "0/201702"], "fact_sales": ["0/201701"], "fact_order_item": []}
    year = live.table("fact_sales", (201702, 201703))
    assert year.count() == 2 and all("order_month=201701" not in f for f in year.inputFiles())


def test_a_later_session_reads_by_name_and_never_sees_a_half_built_version(spark, tmp_path):
    def version(n):
        path = f"{tmp_path}/v{n}"
        spark.range(n).write.parquet(path)
        return path

    columns = spark.range(1).schema.json()
    first = version(3)
    assert Releases(spark, "names", str(tmp_path)).publish({"sales": Table(columns, [Part("", first, 3)]), "late": Table(columns, [Part("", first, 3)])})
    later = Releases(spark.newSession(), "names", str(tmp_path))
    second = version(5)
    assert later.read("sales").count() == 3
    # A release that was cut off has a folder, but no file in it yet.
    os.makedirs(f"{tmp_path}/lineledger/published/names/log/release=2/_temporary")
    assert later.read("sales").count() == 3
    os.removedirs(f"{tmp_path}/lineledger/published/names/log/release=2/_temporary")
    both = {"sales": Table(columns, [Part("a", first, 3), Part("b", second, 5)]), "late": Table(columns, [Part("", second, 5)])}
    assert Releases(spark, "names", str(tmp_path)).publish(both) and not Releases(spark, "names", str(tmp_path)).publish(both)
    assert later.read("sales").count() == 8 and later.as_views() == ["late", "sales"]
    with pytest.raises(KeyError, match="stock"):
        later.read("stock")
