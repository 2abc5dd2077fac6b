"""The layered tables (Bronze, Silver, Gold, enriched) built from one source folder.

A ``Warehouse`` knows how to build every table from the landed inputs and writes each
one once to the shared work folder (``spark.checkpoint.dir``), under a folder named by a
fingerprint of the inputs. Tables are built on first use and then read back as Parquet, so
every report query scans columnar files with pruning and pushdown instead of recomputing the
cleaning chain. A table that only others are built from need not be written: its rows are
derived as they are read, with the columns that are wanted. A refresh stopped part-way resumes: complete
tables are kept, the rest are built again.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineledger import __version__
from lineledger.operators import bronze as bronze_ops
from lineledger.operators import enrich, star
from lineledger.operators.corrections import upsert
from lineledger.operators.measures import Star
from lineledger.operators.silver import SPELLINGS, spellings, typed_lines
from lineledger.operators.silver import silver as silver_chain
from lineledger.schemas import ENRICHED_TABLES, GOLD_TABLES, assert_contract, has_contract
from lineledger.sources.files import read_source
from lineledger.sources.store import TableStore, work_root

INPUTS = ["order_lines_raw", "text_fixes", "text_fix_updates"]


def _code_identity() -> str:
    """Hash of the library's own source files, so tables built by other code are never reused."""
    package = Path(__file__).resolve().parents[1]
    digest = hashlib.sha1()
    for path in sorted(package.rglob("*")):
        if path.suffix in (".py", ".sql") and path.is_file():
            digest.update(path.relative_to(package).as_posix().encode())
            digest.update(path.read_bytes())
    return digest.hexdigest()[:16]


CODE_IDENTITY = _code_identity()


def _builders() -> dict[str, Callable[["Warehouse"], DataFrame]]:
    return {
        "bronze": lambda w: bronze_ops.bronze(
            bronze_ops.spread(w.source("order_lines_raw"), w.spark.sparkContext.defaultParallelism),
            w.batch_id, w.ingest_ts),
        "text_fixes": lambda w: upsert(w.source("text_fixes"), w.source("text_fix_updates"))[0],
        "text_fixes_quarantine": lambda w: upsert(w.source("text_fixes"), w.source("text_fix_updates"))[1],
        **{name: lambda w, columns=columns: spellings(w.rows("bronze"), w.table("text_fixes"), columns) for name, columns in SPELLINGS.items()},
        "silver": lambda w: silver_chain(w.rows("bronze"), w.table("text_fixes"), w.known_spellings()),
        "dim_date": lambda w: star.dim_date(w.typed_rows()),
        "dim_customer": lambda w: star.dim_customer(w.rows("silver")),
        "dim_product": lambda w: star.dim_product(w.typed_rows()),
        "dim_category": lambda w: star.dim_category(w.rows("bronze")),
        "dim_department": lambda w: star.dim_department(w.rows("bronze")),
        "dim_geo": lambda w: star.dim_geo(w.rows("silver")),
        "dim_channel": lambda w: star.dim_channel(w.rows("silver")),
        "dim_discount_band": lambda w: star.dim_discount_band(w.spark),
        "dim_market": lambda w: star.dim_market(w.table("dim_channel")),
        "fact_sales": lambda w: star.by_order_date(star.fact_sales(w.rows("silver"))),
        "fact_fulfilment": lambda w: star.by_order_date(star.fact_fulfilment(w.rows("silver"))),
        "fact_order_item": lambda w: star.by_order_date(star.fact_order_item(w.typed_rows())),
        "customer_cohorts": lambda w: star.customer_cohorts(w.table("dim_customer"), w.table("fact_sales")),
        "product_physicals": lambda w: enrich.product_physicals(w.table("dim_product")),
        "fulfilment_logistics": lambda w: enrich.fulfilment_logistics(w.table("fact_fulfilment"), w.table("dim_date")),
        "sales_margin": lambda w: enrich.line_margin(w.rows("silver"), w.table("dim_date")),
        "contract_terms": lambda w: enrich.contract_terms(w.spark),
    }


BUILDERS = _builders()
SILVER_TABLES = ["bronze", "text_fixes", "text_fixes_quarantine", "silver"]
# A combination of spellings with its forms takes a few hundred bytes.
BROADCAST_SPELLINGS = 500_000
ALL_TABLES = SILVER_TABLES + GOLD_TABLES + ENRICHED_TABLES

_OPEN: dict[tuple[int, str, str], "Warehouse"] = {}


def require_utc(spark: SparkSession) -> None:
    """Order times are local times without a zone; another session zone would shift those that it skips."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone.upper().removeprefix("ETC/") not in ("UTC", "GMT", "Z", "UCT", "ZULU", "UNIVERSAL", "+00:00", "+0", "GMT+0", "GMT0"):
        raise RuntimeError(f"spark.sql.session.timeZone is {zone}: set it to UTC")


class Warehouse:
    """Build-on-first-use access to every layer derived from ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None,
                 batch_id: str = bronze_ops.DEFAULT_BATCH_ID, ingest_ts: _dt.datetime | None = None,
                 source_format: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.source_format = source_format
        self.batch_id = batch_id
        self._ingest_ts: _dt.datetime | None = ingest_ts
        self._fixed_ts = ingest_ts is not None
        require_utc(spark)
        self.inputs = self.fingerprint()
        self.root = root or f"{work_root(spark)}/lineledger/{self.inputs}"
        self.store = TableStore(spark, self.root)
        self._frames: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._guard = threading.Lock()

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str, recheck: bool = False) -> "Warehouse":
        """The shared warehouse of ``source_dir`` for this session (built lazily, reused).

        With ``recheck``, as in every build job, inputs that changed since start a new warehouse; reports then
        read that one too.
        """
        key = (id(spark), spark.sparkContext.applicationId, source_dir.rstrip("/"))
        if key not in _OPEN or (recheck and _OPEN[key].inputs != _OPEN[key].fingerprint()):
            _OPEN[key] = cls(spark, source_dir)
        return _OPEN[key]

    def fingerprint(self) -> str:
        """Identity of the inputs (every file's path, size and modification time), the batch id,
        explicit audit values and the code (version and source hash).

        One metadata-only job: the binary-file source does not read file contents unless they are
        selected, and the per-file hashes are summed on the executors.
        """
        paths = [f"{self.source_dir}/{name}.{self.source_format}" for name in INPUTS]
        files = (
            self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
            .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("h").alias("h")).first()
        )
        parts = {"version": __version__, "code": CODE_IDENTITY, "batch": self.batch_id, "source": self.source_dir,
                 "ingest_ts": self._ingest_ts.isoformat() if self._fixed_ts else None,
                 "files": [files.n, str(files.h)]}
        return hashlib.sha1(json.dumps(parts, sort_keys=True).encode()).hexdigest()[:16]

    @property
    def ingest_ts(self) -> _dt.datetime:
        """One time for all tables, kept with them, as a later session may build the rest."""
        with self._guard:
            if self._ingest_ts is None:
                if not self.store.exists("ingest_time"):
                    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
                    self.store.write("ingest_time", self.spark.createDataFrame([(now.isoformat(),)], "ingest_ts string"))
                self._ingest_ts = _dt.datetime.fromisoformat(self.store.read("ingest_time").first().ingest_ts)
            return self._ingest_ts

    def _lock(self, name: str) -> threading.Lock:
        with self._guard:
            return self._locks.setdefault(name, threading.Lock())

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name, self.source_format)

    def ensure(self, name: str) -> int:
        """Build and commit ``name`` unless a complete version exists; return its row count.

        Safe to call from several threads: one thread builds a table, the others wait for it.
        """
        if not self.store.exists(name):
            with self._lock(name):
                if not self.store.exists(name):
                    df = BUILDERS[name](self)
                    if has_contract(name):
                        assert_contract(name, df.schema)
                    self.store.write(name, df)
                    with self._guard:
                        self._frames.pop(name, None)
        return self.store.row_count(name)

    def table(self, name: str) -> DataFrame:
        with self._guard:
            cached = self._frames.get(name)
        if cached is None:
            self.ensure(name)
            cached = self.store.read(name)
            with self._guard:
                self._frames[name] = cached
        return cached

    def rows(self, name: str) -> DataFrame:
        """The rows of ``name`` to build another table from: read back if they are written, else derived as they are read.

        Then a table works out only the columns that it takes, and no wide table is written on its way.
        """
        return self.table(name) if self.store.exists(name) else BUILDERS[name](self)

    def typed_rows(self) -> DataFrame:
        """As ``rows("silver")``, for tables that take none of the derived texts."""
        return self.table("silver") if self.store.exists("silver") else typed_lines(self.rows("bronze"))

    def known_spellings(self) -> dict[str, tuple[DataFrame, bool]]:
        return {name: (self.table(name), self.row_count(name) <= BROADCAST_SPELLINGS) for name in SPELLINGS}

    def row_count(self, name: str) -> int:
        return self.ensure(name)

    def build(self, names: list[str], parallel: int = 8) -> list[tuple[str, int]]:
        """Ensure every table of ``names``; independent tables are written concurrently.

        Each Spark job of a small table uses few tasks, so running several at once keeps the
        cluster busy; dependencies are respected because a builder waits for its inputs.
        If Silver is wanted too, it is written first, and the others are built from it.
        """
        if "silver" in names:
            self.ensure("silver")
        if parallel <= 1 or len(names) <= 1:
            return [(n, self.ensure(n)) for n in names]
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            counts = list(pool.map(self.ensure, names))
        return list(zip(names, counts))

    def star(self) -> Star:
        return Star(self.table, self.row_count)
