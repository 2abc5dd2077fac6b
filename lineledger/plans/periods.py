"""Calendar-window queries: rolling late rate, monthly period comparison, daily to-date sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lineledger.operators import periods, windows
from lineledger.plans.analysis import star_of


def late_rate_rolling_3m(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly late rate next to the rate recomputed over the three months ending that month."""
    return periods.monthly_late_rates(star_of(spark, source_dir)).select("year_month", "late_rate", "late_rate_3m")


def late_rate_by_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late rate per order region and month next to its three-month rate: where lateness starts before a market shows it."""
    return periods.regional_late_rates(star_of(spark, source_dir))


def period_comparison_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net sales and orders with YTD, last year, YoY % and rolling twelve months."""
    return periods.monthly_comparison(star_of(spark, source_dir))


def net_sales_to_date_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net sales with month-to-date and year-to-date running values."""
    return periods.daily_to_date(star_of(spark, source_dir))


def period_measures(spark: SparkSession, source_dir: str,
                    measures: tuple[str, ...] = ("net_sales", "gross_margin_pct", "orders", "active_customers", "late_rate")) -> DataFrame:
    """Weekly values of any sales, customer or delivery measure with month, year and twelve months to date and a year earlier."""
    return windows.weekly_periods(star_of(spark, source_dir), measures)
