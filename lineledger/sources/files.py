"""Source tables and CSV hand-off files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_source(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Scan one landed table ``<source_dir>/<name>.<fmt>``.

    ``fmt="csv"`` reads a UTF-8, comma-separated, double-quoted export with a header line, every
    cell as text (no schema inference): header names are cleaned in Bronze and values are typed
    in Silver, where a cell that does not fit becomes NULL. Cells may hold line breaks, so one task reads a whole file;
    for exports without any, set ``multi_line`` to False, and large files are read by many tasks.
    """
    path = f"{source_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
                .option("encoding", "UTF-8").option("inferSchema", False).csv(path))
    raise ValueError(f"unsupported source format {fmt!r}")


def export_csv(df: DataFrame, path: str) -> None:
    """Header CSV for warehouse hand-off: ISO dates and timestamps, empty cell for NULL.

    Every column is rendered to text by Spark first, so 64-bit keys stay exact and
    doubles keep their shortest round-trip text.
    """
    as_text = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(field.dataType, T.TimestampType):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        else:
            c = c.cast("string")
        as_text.append(c.alias(field.name))
    (
        df.select(*as_text).write.mode("errorifexists")
        .option("header", True).option("escape", '"').option("quoteAll", False)
        .option("emptyValue", '""').option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


# Stands in for a quoted empty cell while reading, so it is told apart from an empty (NULL) cell.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read a header CSV as text, match headers by trimmed lower-case name, cast by ``schema``.

    An empty cell is NULL and a quoted empty cell ("") an empty string. Cells that do not cast
    become NULL (``try_cast``); keys and zips declared as strings stay text. ``multi_line`` is as in ``read_source``.
    """
    raw = (
        spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
        .option("emptyValue", _EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8").option("inferSchema", False).csv(path)
    )
    by_name = {c.strip().lower(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        src = by_name.get(field.name.strip().lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.col(f"`{src}`")
        text = F.when(text == _EMPTY_MARK, F.lit("")).otherwise(text)
        if isinstance(field.dataType, T.TimestampType):
            parsed = F.try_to_timestamp(text)
        else:
            parsed = text.try_cast(field.dataType)
        cols.append(parsed.alias(field.name))
    return raw.select(*cols)
