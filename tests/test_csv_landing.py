"""A header-CSV landing gives the same star as a Parquet landing."""

import os
import tempfile

from lineledger.plans.warehouse import Warehouse
from lineledger.sources.files import export_csv
from tests.support import data_dir


def test_csv_landing_matches_parquet(spark):
    src = data_dir("sf0.001")
    landing = tempfile.mkdtemp(prefix="csv-landing-")
    for name in ("order_lines_raw", "text_fixes", "text_fix_updates"):
        export_csv(spark.read.parquet(os.path.join(src, f"{name}.parquet")), os.path.join(landing, f"{name}.csv"))
    from_csv = Warehouse(spark, landing, root=tempfile.mkdtemp(prefix="csv-wh-"), source_format="csv")
    from_parquet = Warehouse(spark, src, root=tempfile.mkdtemp(prefix="pq-wh-"))
    for name in ("fact_sales", "fact_fulfilment", "dim_category", "dim_channel", "dim_customer"):
        a = from_csv.table(name).drop("_ingest_ts", "_batch_id")
        b = from_parquet.table(name).drop("_ingest_ts", "_batch_id")
        assert a.schema == b.schema, name
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
