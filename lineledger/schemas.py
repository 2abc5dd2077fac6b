"""Column contracts of the written Gold and enriched tables (names and Spark types)."""

from __future__ import annotations

from pyspark.sql import types as T

_DDL = {
    "dim_date": "date_key int, date date, year int, quarter int, month int, day int, year_month string, "
                "month_sort int, month_name string, quarter_label string, week_of_year int, day_name string, "
                "day_of_week int",
    "dim_customer": "customer_id bigint, customer_segment string, customer_country string, customer_state string, "
                    "customer_city string, customer_zipcode string, latitude double, longitude double, "
                    "customer_country_key string, customer_state_key string, customer_city_key string, "
                    "customer_zipcode_key string",
    "dim_product": "product_card_id bigint, product_name string, product_category_id bigint, category_id bigint, "
                   "department_id bigint, catalog_price double, product_description string, product_status bigint",
    "dim_category": "category_id bigint, category_name string",
    "dim_department": "department_id bigint, department_name string",
    "dim_geo": "geo_key string, country string, state string, city string",
    "dim_channel": "channel_key string, market string, order_region string, shipping_mode string, "
                   "market_key string, order_region_key string, shipping_mode_key string",
    "dim_discount_band": "discount_band_key int, discount_band_label string, rate_min double, rate_max double",
    "dim_market": "market string",
    "fact_sales": "order_item_id bigint, order_id bigint, customer_id bigint, product_card_id bigint, "
                  "category_id bigint, department_id bigint, order_date_key bigint, geo_key string, "
                  "channel_key string, discount_band_key bigint, quantity bigint, gross_sales double, "
                  "net_sales double, discount_amount double, discount_rate double, profit double, "
                  "unit_price double, order_status string, _ingest_ts timestamp, _batch_id string",
    "fact_fulfilment": "order_item_id bigint, order_id bigint, customer_id bigint, product_card_id bigint, "
                       "category_id bigint, department_id bigint, order_date_key bigint, ship_date_key bigint, "
                       "geo_key string, channel_key string, days_for_shipping_real bigint, "
                       "days_for_shipment_scheduled bigint, shipping_days_variance bigint, "
                       "late_delivery_risk bigint, is_late_by_days bigint, delivery_status string, "
                       "shipping_mode string, order_status string, order_zipcode string, "
                       "_ingest_ts timestamp, _batch_id string",
    "fact_order_item": "order_item_id bigint, order_id bigint, customer_id bigint, product_card_id bigint, "
                       "category_id bigint, department_id bigint, order_date_key int, ship_date_key int, "
                       "gross_sales double, net_sales double, discount_amount double, discount_rate double, "
                       "profit double, quantity int, unit_price double, days_for_shipping_real int, "
                       "days_for_shipment_scheduled int, late_delivery_risk int, is_late_by_days int, "
                       "delivery_status string, shipping_mode string, order_status string, market string, "
                       "order_region string, order_country string, order_state string, order_city string, "
                       "order_zipcode string, _ingest_ts timestamp, _batch_id string",
    "customer_cohorts": "customer_id bigint, first_purchase_date date, first_order_date_key int, "
                        "cohort_month date, first_purchase_year_month string, first_purchase_year_month_sort int",
    "product_physicals": "product_card_id bigint, unit_weight_kg double, unit_volume_m3 double, storage_type string",
    "fulfilment_logistics": "order_item_id bigint, delivery_type string, base_freight_cost double, "
                            "fuel_surcharge double, warehouse_handling_fee double, total_logistics_cost double, "
                            "sla_target_days int, sla_penalty_pct_per_day double, order_date date, ship_date date, "
                            "expected_delivery_date date, actual_delivery_date date, pipeline_status string",
    "sales_margin": "order_item_id bigint, order_date date, is_promotional int, delivery_type string, "
                    "base_freight_cost double, fuel_surcharge double, warehouse_handling_fee double, "
                    "gross_revenue double, base_fuel_cost double, cost_to_serve_amount double, net_margin double",
    "contract_terms": "customer_segment string, tier_label string, annual_spend_min_usd int, "
                      "annual_spend_max_usd int, rebate_pct double, payment_terms_days int, "
                      "sla_service_level_target_pct double, sla_penalty_pct_per_day double, grace_period_hours int",
}

GOLD_TABLES = [
    "dim_date", "dim_customer", "dim_product", "dim_category", "dim_department", "dim_geo", "dim_channel",
    "dim_discount_band", "dim_market", "fact_sales", "fact_fulfilment", "fact_order_item", "customer_cohorts",
]
ENRICHED_TABLES = ["product_physicals", "fulfilment_logistics", "sales_margin", "contract_terms"]
HASH_KEYS = {"geo_key", "channel_key"}


_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
    "date": T.DateType(), "timestamp": T.TimestampType(), "boolean": T.BooleanType(),
}


def contract(name: str) -> T.StructType:
    fields = []
    for item in _DDL[name].split(","):
        col, typ = item.split()
        fields.append(T.StructField(col, _TYPES[typ]))
    return T.StructType(fields)


def has_contract(name: str) -> bool:
    return name in _DDL


def schema_differences(name: str, schema: T.StructType) -> list[tuple[str, str | None, str | None, str]]:
    """(column, expected type, actual type, status) for every column of the contract or the schema."""
    expected = {f.name: f.dataType.simpleString() for f in contract(name).fields}
    actual = {f.name: f.dataType.simpleString() for f in schema.fields}
    rows = []
    for col in list(expected) + [c for c in actual if c not in expected]:
        e, a = expected.get(col), actual.get(col)
        if e is None:
            status = "unexpected"
        elif a is None:
            status = "missing"
        elif e != a:
            status = "type_mismatch"
        else:
            status = "ok"
        rows.append((col, e, a, status))
    return rows


def assert_contract(name: str, schema: T.StructType) -> None:
    """Fail when a table's schema differs from its contract (hash keys must be strings)."""
    bad = [r for r in schema_differences(name, schema) if r[3] != "ok"]
    if bad:
        raise ValueError(f"{name} does not match its contract: {bad}")
