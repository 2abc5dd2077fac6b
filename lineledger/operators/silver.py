"""Silver: typed, PII-free, standardised and text-repaired order lines (same rows as Bronze)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineledger.functions.text import canonical_country_key, canonical_key, standardize
from lineledger.functions.times import parse_timestamp
from lineledger.operators.joins import bounded_broadcast

# Bronze column -> (Silver column, Spark type). Personal data (names, street, e-mail,
# password) is left out on purpose and never reaches Silver.
CONTRACT = [
    ("order_item_id", "order_item_id", "bigint"),
    ("order_id", "order_id", "bigint"),
    ("customer_id", "customer_id", "bigint"),
    ("product_card_id", "product_card_id", "bigint"),
    ("category_id", "category_id", "bigint"),
    ("department_id", "department_id", "bigint"),
    ("product_category_id", "product_category_id", "bigint"),
    ("sales", "gross_sales", "double"),
    ("order_item_total", "net_sales", "double"),
    ("order_item_discount", "discount_amount", "double"),
    ("order_item_discount_rate", "discount_rate", "double"),
    ("order_profit_per_order", "profit", "double"),
    ("order_item_quantity", "quantity", "int"),
    ("order_item_product_price", "unit_price", "double"),
    ("product_price", "catalog_price", "double"),
    ("days_for_shipping_real", "days_for_shipping_real", "int"),
    ("days_for_shipment_scheduled", "days_for_shipment_scheduled", "int"),
    ("late_delivery_risk", "late_delivery_risk", "int"),
    ("delivery_status", "delivery_status", "string"),
    ("shipping_mode", "shipping_mode", "string"),
    ("order_status", "order_status", "string"),
    ("market", "market", "string"),
    ("order_region", "order_region", "string"),
    ("order_country", "order_country", "string"),
    ("order_state", "order_state", "string"),
    ("order_city", "order_city", "string"),
    ("order_zipcode", "order_zipcode", "string"),
    ("customer_segment", "customer_segment", "string"),
    ("customer_country", "customer_country", "string"),
    ("customer_state", "customer_state", "string"),
    ("customer_city", "customer_city", "string"),
    ("customer_zipcode", "customer_zipcode", "string"),
    ("latitude", "latitude", "double"),
    ("longitude", "longitude", "double"),
    ("product_name", "product_name", "string"),
    ("product_description", "product_description", "string"),
    ("product_status", "product_status", "bigint"),
]

# Text columns that get a whitespace-standardised *_std form and a canonical *_key form.
STANDARDISED = [
    "market", "order_region", "shipping_mode", "order_country", "order_state", "order_city",
    "customer_country", "customer_state", "customer_city",
]
ZIPS = ["order_zipcode", "customer_zipcode"]
KEYED = [
    "market", "order_region", "shipping_mode", "order_country", "order_state", "order_city",
    "order_zipcode", "customer_country", "customer_state", "customer_city", "customer_zipcode",
]
COUNTRIES = ["order_country", "customer_country"]
REPAIRED = {"order_country": "country", "order_city": "city",
            "customer_country": "country", "customer_city": "city"}
# Texts that come together. There are far fewer combinations of their spellings than lines.
SPELLINGS = {
    "channel_spellings": ["market", "order_region", "shipping_mode"],
    "order_place_spellings": ["order_country", "order_state", "order_city"],
    "customer_place_spellings": ["customer_country", "customer_state", "customer_city"],
}


def parse_times(df: DataFrame, order_col: str = "order_date_dateorders",
                ship_col: str = "shipping_date_dateorders") -> DataFrame:
    """Keep raw time texts and add parsed timestamps and calendar dates."""
    order_ts = parse_timestamp(F.col(order_col))
    ship_ts = parse_timestamp(F.col(ship_col))
    return df.withColumns({
        "order_ts_raw": F.col(order_col), "ship_ts_raw": F.col(ship_col),
        "order_ts": order_ts, "ship_ts": ship_ts,
    }).withColumns({"order_date": F.to_date("order_ts"), "ship_date": F.to_date("ship_ts")})


def typed_lines(bronze: DataFrame) -> DataFrame:
    """Silver v1: contract casts and renames, parsed times, lateness flag; no personal data.

    Casts are ``try_cast``: a cell that does not fit its type (a text landing) becomes NULL
    instead of failing the job.
    """
    timed = parse_times(bronze)
    cols = [F.col(src).try_cast(t).alias(dst) for src, dst, t in CONTRACT]
    late = F.when(F.col("days_for_shipping_real") > F.col("days_for_shipment_scheduled"), 1).otherwise(0)
    return (
        timed.select(
            *cols[:7],
            "order_ts_raw", "order_ts", "order_date", "ship_ts_raw", "ship_ts", "ship_date",
            *cols[7:], "_ingest_ts", "_batch_id",
        )
        .withColumn("is_late_by_days", late.cast("int"))
    )


def corrections_by_field(corrections: DataFrame) -> dict[str, DataFrame]:
    """The corrections of each field, one row per spelling (columns ``_bad`` and ``_good``), ready to be broadcast."""
    # Grouped by spelling alone, so that Spark leaves the join out for readers that take no repaired place.
    return {field: bounded_broadcast(corrections.where(F.col("field") == field).groupBy(F.col("bad_value").alias("_bad"))
                                     .agg(F.max("good_value").alias("_good")))
            for field in sorted(set(REPAIRED.values()))}


def _key(column: str, text: Column) -> Column:
    """The matching key of a text of ``column``; zips keep an empty key where they are missing."""
    if column in COUNTRIES:
        return canonical_country_key(text)
    return canonical_key(text, null_as_empty=column in ZIPS)


def with_keys(lines: DataFrame, columns: list[str] = KEYED) -> DataFrame:
    """Silver v2: ``*_std`` and ``*_key`` forms of text columns, computed in place."""
    out = lines.withColumns({f"{c}_std": F.col(c) if c in ZIPS else standardize(F.col(c)) for c in columns})
    return out.withColumns({f"{c}_key": _key(c, F.col(f"{c}_std")) for c in columns})


def with_repairs(lines: DataFrame, corrections: DataFrame, columns: list[str] = list(REPAIRED)) -> DataFrame:
    """Silver v3: ``*_clean`` places, repaired by the corrections of their field, and their ``*_clean_key``.

    The corrections are the only thing joined to the lines. They are a hand-kept list, and broadcast while they stay one.
    """
    fixes, out = corrections_by_field(corrections), lines
    for c in columns:
        fix = fixes[REPAIRED[c]].select(F.col("_bad").alias(f"_bad_{c}"), F.col("_good").alias(f"_good_{c}"))
        out = out.join(fix, F.col(f"{c}_std") == F.col(f"_bad_{c}"), "left")
    out = out.withColumns({f"{c}_clean": F.coalesce(f"_good_{c}", f"{c}_std") for c in columns})
    # An unrepaired place has its key already.
    out = out.withColumns({f"{c}_clean_key": F.when(F.col(f"_good_{c}").isNull(), F.col(f"{c}_key")).otherwise(_key(c, F.col(f"{c}_clean")))
                           for c in columns})
    return out.drop(*[f"_{side}_{c}" for side in ("bad", "good") for c in columns])


def spellings(bronze: DataFrame, corrections: DataFrame, columns: list[str]) -> DataFrame:
    """Each combination of texts that lines hold in ``columns``, with its standardised, keyed and repaired forms."""
    found = typed_lines(bronze).select(*columns).distinct()
    return with_repairs(with_keys(found, columns), corrections, [c for c in columns if c in REPAIRED])


def with_known_forms(lines: DataFrame, known: DataFrame, columns: list[str], small: bool) -> DataFrame:
    """The forms of the texts in ``columns``, looked up in their ``spellings``; these are broadcast if ``small``."""
    forms = [c for c in known.columns if c not in columns]
    # Missing texts are equal inside a struct. Grouped by it, so that Spark leaves the join out for readers that take no form.
    one = known.groupBy(F.struct(*columns).alias("_texts")).agg(*[F.first(c).alias(c) for c in forms])
    return lines.join(F.broadcast(one) if small else one, F.struct(*columns) == F.col("_texts"), "left").drop("_texts")


def silver(bronze: DataFrame, corrections: DataFrame, known: dict[str, tuple[DataFrame, bool]] | None = None) -> DataFrame:
    """The whole Silver chain as one lazy plan: v1 types, then v2 standardised and v3 repaired texts.

    ``known`` may give the ``spellings`` of these lines for each entry of ``SPELLINGS``, and whether they are small. Then the forms
    are looked up, which costs a line far less than working them out.
    """
    typed = typed_lines(bronze)
    derived = ([f"{c}_std" for c in STANDARDISED] + [f"{z}_std" for z in ZIPS] + [f"{c}_key" for c in KEYED]
               + [f"{c}_clean" for c in REPAIRED] + [f"{c}_clean_key" for c in REPAIRED])
    if known is None:
        return with_repairs(with_keys(typed), corrections).select(*typed.columns, *derived)
    lines = with_keys(typed, ZIPS)
    for name, columns in SPELLINGS.items():
        lines = with_known_forms(lines, known[name][0], columns, small=known[name][1])
    return lines.select(*typed.columns, *derived)
