"""Result-level operators for report datasets: top-N, having, benchmarks, trends, status labels.

They all run on aggregated results (one row per group member), never on lines, so a window
over the whole result is bounded by the number of members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Warn / alert thresholds per measure: (warn at or above, alert at or above, alert only strictly above).
THRESHOLDS = {
    "late_rate": (0.45, 0.60, False),
    "effective_discount_rate": (0.10, 0.125, False),
    "cts_pct": (0.09, 0.12, True),
}
# Measures that alert below a floor (else ok).
ALERT_BELOW = {"returning_pct": 0.65, "net_commercial_margin": 0.0, "net_commercial_margin_pct": 0.0}
# Measures that alert when positive (else ok).
ALERT_ABOVE_ZERO = ("avg_variance", "revenue_at_risk_late_sla", "moq_penalty")


def status(value: Column, warn: float, alert: float, alert_strict: bool = False) -> Column:
    """'alert' / 'warn' / 'ok' by thresholds; NULL value gives NULL."""
    is_alert = value > alert if alert_strict else value >= alert
    return F.when(value.isNull(), None).when(is_alert, "alert").when(value >= warn, "warn").otherwise("ok")


def kpi_status(measure: str, value: Column | None = None) -> Column:
    """The report's status label for ``measure`` (rules above); NULL value gives NULL."""
    v = F.col(measure) if value is None else value
    if measure in THRESHOLDS:
        return status(v, *THRESHOLDS[measure])
    if measure in ALERT_BELOW:
        return F.when(v.isNull(), None).when(v < ALERT_BELOW[measure], "alert").otherwise("ok")
    if measure in ALERT_ABOVE_ZERO:
        return F.when(v.isNull(), None).when(v > 0, "alert").otherwise("ok")
    raise ValueError(f"no status rule for {measure!r}")


def top_n(df: DataFrame, member: str, measure: str, n: int) -> DataFrame:
    """Rows whose ``member`` ranks within the best ``n`` by ``measure`` (descending, gaps for ties,
    so more than n members when tied at the cut). The ranking measure need not be shown."""
    ranked = df.select(member, measure).withColumn(
        "_rank", F.rank().over(Window.orderBy(F.col(measure).desc_nulls_last())))
    keep = ranked.filter(F.col("_rank") <= n).select(member)
    return df.join(F.broadcast(keep), df[member].eqNullSafe(keep[member]), "left_semi")


def with_rank(df: DataFrame, measure: str, name: str, dense: bool = False, partition_by: tuple = (),
              blank_as_zero: bool = False) -> DataFrame:
    """Add a rank by ``measure`` descending (dense or with gaps), optionally within partitions."""
    v = F.coalesce(F.col(measure), F.lit(0.0)) if blank_as_zero else F.col(measure)
    w = Window.partitionBy(*partition_by).orderBy(v.desc_nulls_last())
    r = F.dense_rank() if dense else F.rank()
    return df.withColumn(name, r.over(w).cast("int"))


def having(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Filter groups by a measure condition, after aggregation."""
    return df.filter(predicate)


def group_average(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Plain (unweighted) mean of ``measure`` over all result rows, as a benchmark column."""
    return df.withColumn(name, F.avg(measure).over(Window.partitionBy()))


def trend(df: DataFrame, order_by: str, measure: str, index: str = "t", name: str = "trend_value") -> DataFrame:
    """Least-squares line through the result rows: ``index`` = 1, 2, ... by ``order_by``."""
    whole = Window.partitionBy()
    t = df.withColumn(index, F.row_number().over(Window.orderBy(order_by)).cast("int"))
    y, x = F.col(measure), F.col(index).cast("double")
    return t.withColumn(name, F.regr_intercept(y, x).over(whole) + F.regr_slope(y, x).over(whole) * x)


def sort_result(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Order a small aggregated result for presentation (bands, steps, ranks by their sort key)."""
    return df.orderBy(*keys)
