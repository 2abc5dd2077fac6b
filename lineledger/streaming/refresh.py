"""Order lines and spelling corrections carried through Bronze, Silver and Gold as they arrive.

New lines come in micro-batches. Silver and the line facts are kept in units of one batch and one order month, and a batch
only adds units. Dimensions need no old lines either: for each spelling of a member's attributes, the line that would win
is kept, with its time and id. A batch merges its own winners by maximum, in whatever order batches arrive.

An index tells which units hold which spelling of a place. When corrections arrive, only the units that hold a changed
spelling are written anew, and the rest stay where they are.

Each step ends with one release of all tables. Its note says which batch was last, so a batch that comes again after a stop
is not taken twice, and readers see a step whole or not at all.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineledger.functions.times import parse_timestamp
from lineledger.operators import star
from lineledger.operators.corrections import upsert
from lineledger.operators.silver import REPAIRED, silver, with_repairs
from lineledger.sources.files import read_source
from lineledger.sources.releases import Part, Releases, Table
from lineledger.sources.store import new_run_id, work_root
from lineledger.streaming.ingest import bronze_stream

CUSTOMER = ["customer_id", "customer_segment", "customer_zipcode_std", "customer_zipcode_key", "latitude", "longitude",
            *[f"customer_{c}_{form}" for c in ("country", "state", "city") for form in ("std", "key")]]
PRODUCT = ["product_card_id", "product_name", "product_category_id", "category_id", "department_id", "catalog_price", "product_description",
           "product_status"]
PLACE = [f"order_{c}_{form}" for c in ("country", "state", "city") for form in ("std", "key")]
CHANNEL = [f"{c}_{form}" for c in ("market", "order_region", "shipping_mode") for form in ("std", "key")]
# Winning lines kept for each dimension: their table, and the columns that make lines alike.
WINNERS = {"winning_customers": CUSTOMER, "winning_products": PRODUCT, "winning_places": PLACE, "winning_channels": CHANNEL,
           "winning_categories": ["category_id", "category_name"], "winning_departments": ["department_id", "department_name"]}
FACTS = {"fact_sales": star.fact_sales, "fact_fulfilment": star.fact_fulfilment, "fact_order_item": star.fact_order_item}
PLACED_FACTS = ["fact_sales", "fact_fulfilment"]
UNIT = ["batch", "order_month"]


def winners(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Of lines alike in ``columns``, the latest: highest order time (NULL last), then highest id."""
    best = F.max(F.struct("order_ts", "order_item_id"))
    return lines.groupBy(*columns).agg(best.alias("w")).select(*columns, "w.*")


class LiveTables:
    """The tables of one stream of order lines, always as of the newest release."""

    def __init__(self, spark: SparkSession, space: str, first_fixes: DataFrame):
        self.spark, self.first_fixes = spark, first_fixes
        self.releases = Releases(spark, space)
        self.root = f"{work_root(spark)}/lineledger/live/{space}"

    def table(self, name: str, months: tuple[int, int] | None = None) -> DataFrame:
        """The newest complete state of a table; of a fact, only the folders of order ``months`` (201701 to 201712) if given."""
        if months is None:
            return self.releases.read(name)
        table = self.releases.newest()[2][name]
        held = [p for p in table.parts if months[0] <= int(p.unit.split("/")[1]) <= months[1]]
        return self.releases.read_parts(Table(table.columns, held or table.parts)).where(F.lit(bool(held)))

    def _write(self, name: str, df: DataFrame, run: str, units: bool = False) -> Table:
        """Write ``df`` as one part, or as one part for each of its units."""
        path = f"{self.root}/{name}/run={run}"
        if not units:
            df.write.parquet(path)
            return Table(df.schema.json(), [Part(run, path, self.spark.read.parquet(path).count())])
        df.write.partitionBy(*UNIT).parquet(path)
        table = Table(df.drop(*UNIT).schema.json(), [Part("", path, 0)])
        counts = self._units(name, table).groupBy(*UNIT).count().collect()
        units = [Part(f"{r['batch']}/{r['order_month']}", f"{path}/batch={r['batch']}/order_month={r['order_month']}", r["count"]) for r in counts]
        return Table(table.columns, units or table.parts)

    def _write_all(self, tables: dict[str, DataFrame], run: str, units: bool = False) -> dict[str, Table]:
        with ThreadPoolExecutor(max_workers=8) as pool:
            return dict(zip(tables, pool.map(lambda name: self._write(name, tables[name], run, units), tables)))

    def _units(self, name: str, table: Table) -> DataFrame:
        """The rows of ``table``, each with its unit."""
        schema = T.StructType.fromJson(json.loads(table.columns))
        for column in UNIT:
            schema = schema.add(column, T.IntegerType())
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*[p.path for p in table.parts])

    def take(self, lines: DataFrame, batch: int) -> None:
        """Add one micro-batch of Bronze lines to every table; nothing happens if it was added before."""
        _, note, tables = self.releases.newest()
        state = json.loads(note) if note else {"batch": -1}
        if batch <= state["batch"]:
            return
        run = new_run_id()
        added = {"bronze": self._write("bronze", lines, run)}
        bronze = self.releases.read_parts(added["bronze"])
        if "text_fixes" not in tables:
            tables["text_fixes"] = self._write("text_fixes", self.first_fixes.distinct(), run)
        fixes = self.releases.read_parts(tables["text_fixes"])
        # Lines of a month come together, and a large month is still written by several tasks. They move before the many
        # forms of their texts are added.
        together = bronze.withColumn("_month", _month(parse_timestamp(F.col("order_date_dateorders")))).hint("rebalance", "_month")
        rows = silver(together, fixes).withColumns({"batch": F.lit(batch), "order_month": _month(F.col("order_date"))})
        added |= {"silver": self._write("silver", rows, run, units=True)}
        cleaned = self._units("silver", added["silver"])
        added |= self._write_all({name: fact(cleaned, UNIT) for name, fact in FACTS.items()}, run, units=True)
        added["places"] = self._write("places", _places(cleaned), run)
        for name, table in added.items():
            tables[name] = Table(table.columns, [*(tables[name].parts if name in tables else []), *table.parts])
        new = {name: self._winning(name, bronze, cleaned) for name in WINNERS}
        new |= {"first_orders": cleaned.select("customer_id", star.date_key(F.col("order_date"), "bigint").alias("order_date_key")),
                "date_range": cleaned.select("order_date", "ship_date")}
        for name, rows in new.items():
            if name in tables:
                new[name] = rows.unionByName(self.releases.read_parts(tables[name]))
        merged = {name: winners(new[name], columns) for name, columns in WINNERS.items()}
        merged["first_orders"] = new["first_orders"].groupBy("customer_id").agg(F.min("order_date_key").alias("order_date_key"))
        merged["date_range"] = new["date_range"].agg(*[F.struct(*[f(c).alias(c) for c in ("order_date", "ship_date")]).alias(f.__name__)
                                                       for f in (F.min, F.max)]).select(F.inline(F.array("min", "max")))
        tables |= self._write_all(merged, run)
        self._release(tables, run, {"batch": batch})

    @staticmethod
    def _winning(name: str, bronze: DataFrame, cleaned: DataFrame) -> DataFrame:
        """The lines to choose winners from; labels of categories and departments are only in Bronze."""
        columns = WINNERS[name]
        if "category_name" in columns or "department_name" in columns:
            typed = bronze.withColumns({columns[0]: F.col(columns[0]).try_cast("bigint"), "order_item_id": F.col("order_item_id").try_cast("bigint"),
                                        "order_ts": parse_timestamp(F.col("order_date_dateorders"))})
            return typed.select(*columns, "order_ts", "order_item_id")
        return cleaned.select(*columns, "order_ts", "order_item_id")

    def correct(self, updates: DataFrame) -> None:
        """Merge a batch of corrections and repair the lines that hold a spelling it changes."""
        _, note, tables = self.releases.newest()
        if not note:
            fixes = self._write("text_fixes", upsert(self.first_fixes, updates)[0], new_run_id())
            self.releases.publish({"text_fixes": fixes}, json.dumps({"batch": -1}))
            return
        before = self.releases.read_parts(tables["text_fixes"])
        after = upsert(before, updates)[0]
        changed = after.exceptAll(before).unionByName(before.exceptAll(after)).select("field", "bad_value").distinct()
        if changed.isEmpty():
            return
        if "silver" not in tables:
            self.releases.publish({"text_fixes": self._write("text_fixes", after, new_run_id())}, note)
            return
        run = new_run_id()
        tables["text_fixes"] = self._write("text_fixes", after, run)
        fixes = self.releases.read_parts(tables["text_fixes"])
        held = self.releases.read_parts(tables["places"]).join(changed, ["field", "bad_value"], "left_semi")
        found = held.groupBy(*UNIT).agg(F.max("ordered").alias("ordered")).collect()
        units = {f"{r['batch']}/{r['order_month']}": r["ordered"] for r in found}
        if units:
            cleaned = self._units("silver", self._those(tables["silver"], units))
            bare = cleaned.drop(*[f"{c}_{form}" for c in REPAIRED for form in ("clean", "clean_key")])
            self._replace(tables, "silver", self._write("silver", with_repairs(bare, fixes).select(*cleaned.columns), run, units=True))
            placed = [u for u, ordered in units.items() if ordered]
            if placed:
                cleaned = self._units("silver", self._those(tables["silver"], placed))
                for name, table in self._write_all({name: FACTS[name](cleaned, UNIT) for name in PLACED_FACTS}, run, units=True).items():
                    self._replace(tables, name, table)
        self._release(tables, run, json.loads(note), only=["dim_customer", "dim_geo"])

    @staticmethod
    def _those(table: Table, units: Iterable[str]) -> Table:
        return Table(table.columns, [p for p in table.parts if p.unit in units])

    @staticmethod
    def _replace(tables: dict[str, Table], name: str, anew: Table) -> None:
        units = {p.unit for p in anew.parts}
        tables[name] = Table(tables[name].columns, [*(p for p in tables[name].parts if p.unit not in units), *anew.parts])

    def _release(self, tables: dict[str, Table], run: str, state: dict, only: Iterable[str] = ()) -> None:
        """Derive the dimensions, or ``only`` some, from the winning lines and the corrections, and publish all tables."""
        now = {name: self.releases.read_parts(tables[name]) for name in (*WINNERS, "first_orders", "date_range", "text_fixes")}
        customers = with_repairs(now["winning_customers"], now["text_fixes"], ["customer_country", "customer_city"])
        places = with_repairs(now["winning_places"], now["text_fixes"], ["order_country", "order_city"])
        dims = {
            "dim_date": star.dim_date(now["date_range"]), "dim_customer": star.dim_customer(customers),
            "dim_product": star.dim_product(now["winning_products"]),
            "dim_category": star.latest_per_key(now["winning_categories"], "category_id", {"category_name": "category_name"}),
            "dim_department": star.latest_per_key(now["winning_departments"], "department_id", {"department_name": "department_name"}),
            "dim_geo": star.dim_geo(places),
            "dim_channel": star.dim_channel(now["winning_channels"]), "dim_discount_band": star.dim_discount_band(self.spark),
        }
        dims["dim_market"] = star.dim_market(dims["dim_channel"])
        dims["customer_cohorts"] = star.customer_cohorts(dims["dim_customer"], now["first_orders"])
        chosen = {name: dim for name, dim in dims.items() if not only or name in only}
        self.releases.publish(tables | self._write_all(chosen, run), json.dumps(state))


def _month(time: Column) -> Column:
    """The month as a number like 201701; 0 for lines without a time."""
    return F.coalesce(F.year(time) * 100 + F.month(time), F.lit(0))


def _places(cleaned: DataFrame) -> DataFrame:
    """Which spellings of countries and cities each unit holds, and whether an order goes there, not only a customer lives there."""
    spelled: list[Column] = [F.struct(F.lit(field).alias("field"), F.col(f"{c}_std").alias("bad_value"), F.lit(c.startswith("order")).alias("ordered"))
                             for c, field in REPAIRED.items()]
    return cleaned.select(*UNIT, F.explode(F.array(*spelled)).alias("p")).select(*UNIT, "p.*").distinct()


def live_tables(spark: SparkSession, source_dir: str) -> LiveTables:
    """The incrementally kept tables of the lines that land in ``source_dir``."""
    landing = source_dir.rstrip("/")
    return LiveTables(spark, f"lines-{hashlib.sha1(landing.encode()).hexdigest()[:16]}", read_source(spark, landing, "text_fixes"))


def take_new_lines(live: LiveTables, landing_dir: str, pattern: str = "order_lines_raw*.parquet", max_files_per_trigger: int = 1000) -> None:
    """Take all lines that have landed since the last call, in micro-batches of so many files."""
    stream = bronze_stream(live.spark, landing_dir, pattern, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(live.take).option("checkpointLocation", f"{live.root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take newly landed lines and corrections into all tables; the sales fact without its audit columns."""
    live = live_tables(spark, source_dir)
    # Corrections come first, so that new lines are repaired as they are taken and not written twice.
    live.correct(read_source(spark, source_dir, "text_fix_updates"))
    take_new_lines(live, source_dir.rstrip("/"))
    return live.table("fact_sales").drop("_ingest_ts", "_batch_id")
