"""Business measures over the star, evaluated per group.

Design
------
Most measures are non-additive (distinct counts, handling cost, tiered rebates, revenue at
risk), so each is computed from the lines at its own grouping. The plan for a grouping
``by`` is an **order-level rollup**:

1. attach only the labels the query names (left joins to dimensions; small dimensions are
   broadcast after a size check, large ones are shuffle-joined);
2. aggregate each fact on its own to one row per (group, order_id) - partial aggregation runs
   map-side and order_id spreads even a hot group across all tasks;
3. full-outer join the two order-level results on (group, order_id) - both sides are already
   hash-partitioned on exactly those keys, so the join adds no shuffle and never pairs
   sales lines with delivery lines;
4. a final, small aggregation per group gives sums, distinct order counts, late-order counts
   and revenue at risk (orders with a late line in the same group).

Group labels may be NULL (no dimension match); they are carried as non-null text keys during
the join so NULL groups match each other, then restored.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineledger.functions.arith import nullif_zero, safe_div

# label -> (dimension, fact foreign key, dimension key, dimension column)
LABELS: dict[str, tuple[str, str, str, str]] = {
    "market": ("dim_channel", "channel_key", "channel_key", "market"),
    "order_region": ("dim_channel", "channel_key", "channel_key", "order_region"),
    "shipping_mode": ("dim_channel", "channel_key", "channel_key", "shipping_mode"),
    "year": ("dim_date", "order_date_key", "date_key", "year"),
    "month": ("dim_date", "order_date_key", "date_key", "month"),
    "year_month": ("dim_date", "order_date_key", "date_key", "year_month"),
    "month_sort": ("dim_date", "order_date_key", "date_key", "month_sort"),
    "date": ("dim_date", "order_date_key", "date_key", "date"),
    "ship_year_month": ("dim_date", "ship_date_key", "date_key", "year_month"),
    "ship_month_sort": ("dim_date", "ship_date_key", "date_key", "month_sort"),
    "category_name": ("dim_category", "category_id", "category_id", "category_name"),
    "department_name": ("dim_department", "department_id", "department_id", "department_name"),
    "product_name": ("dim_product", "product_card_id", "product_card_id", "product_name"),
    "customer_segment": ("dim_customer", "customer_id", "customer_id", "customer_segment"),
    "country": ("dim_geo", "geo_key", "geo_key", "country"),
    "state": ("dim_geo", "geo_key", "geo_key", "state"),
    "city": ("dim_geo", "geo_key", "geo_key", "city"),
    "discount_band_label": ("dim_discount_band", "discount_band_key", "discount_band_key", "discount_band_label"),
}
# Labels that are fact columns themselves.
FACT_LABELS = {"category_id", "department_id", "product_card_id", "customer_id", "discount_band_key"}
# Dimensions that relate to one fact only.
SALES_ONLY = {"dim_discount_band"}

# Freight rate per unit by the channel's shipping mode; any other mode 1.5.
FREIGHT_RATES = {"Same Day": 8.0, "First Class": 5.0, "Second Class": 3.0}
FREIGHT_RATE_DEFAULT = 1.5
HANDLING_PER_ORDER = 2.50
HANDLING_PER_UNIT = 0.50
MOQ_PENALTY_PER_LINE = 25.0
SLA_PENALTY_RATE = 0.03
# Retailer rebate tiers: (net sales strictly above, rate); below every threshold 1%.
REBATE_TIERS = [(5_000_000, 0.05), (1_000_000, 0.03)]
REBATE_BASE_RATE = 0.01
REPORT_EXCLUDED_YEAR = 2018


@dataclass(frozen=True)
class Scenario:
    """What-if parameters: freight surcharge share, minimum order quantity, rebate shift."""

    surcharge: float = 0.0
    moq: int = 0
    rebate_shift: float = 0.0


@dataclass(frozen=True)
class Slicer:
    """Keep lines whose label is in ``include``, if given, and not in ``exclude`` (which keeps NULL labels)."""

    label: str
    include: tuple | None = None
    exclude: tuple | None = None

    def relates_to(self, fact: str) -> bool:
        """A slicer filters only the facts its dimension relates to."""
        if self.label in FACT_LABELS:
            return True
        return fact == "fact_sales" or LABELS[self.label][0] not in SALES_ONLY

    def date_key_condition(self) -> Column | None:
        """The same year slicer stated on the fact's yyyyMMdd key, so Parquet can skip row groups.

        Equivalent to the label filter because the calendar holds every date a key can name.
        """
        if self.label != "year" or (self.include is None and self.exclude is None):
            return None
        key = F.col(LABELS["year"][1])

        def within(years: tuple) -> Column:
            out = F.lit(False)
            for y in years:
                out = out | key.between(int(y) * 10000 + 101, int(y) * 10000 + 1231)
            return out

        kept = F.lit(True) if self.include is None else within(self.include)
        return kept & (key.isNull() | ~within(self.exclude)) if self.exclude else kept

    def condition(self) -> Column:
        c = F.col(self.label)
        kept = F.lit(True) if self.include is None else c.isin(*self.include)
        return kept & (c.isNull() | ~c.isin(*self.exclude)) if self.exclude else kept


REPORT_FILTER = (Slicer("year", exclude=(REPORT_EXCLUDED_YEAR,)),)


class Star:
    """Read access to the Gold tables with label attachment and slicing.

    ``table`` returns a table's DataFrame by name; ``row_count`` gives a table's committed
    size, used to decide broadcasts without scanning.
    """

    def __init__(self, table: Callable[[str], DataFrame], row_count: Callable[[str], int],
                 broadcast_rows: int = 2_000_000):
        self._table = table
        self._row_count = row_count
        self.broadcast_rows = broadcast_rows

    def table(self, name: str) -> DataFrame:
        return self._table(name)

    def dim(self, name: str) -> DataFrame:
        df = self._table(name)
        return F.broadcast(df) if self._row_count(name) <= self.broadcast_rows else df

    def lines(self, fact: str, labels: Iterable[str] = (), slicers: Iterable[Slicer] = (),
              columns: Iterable[str] | None = None) -> DataFrame:
        """Fact lines with the named labels attached (left joins) and the slicers applied.

        Slicers on a dimension unrelated to ``fact`` (the discount band for deliveries) leave it
        unfiltered; grouping it by such a label is an error.
        """
        slicers = [s for s in slicers if s.relates_to(fact)]
        labels = list(labels)
        # A year slicer is stated exactly on the fact's date key, so unless the year is also a
        # grouping label the calendar need not be joined just to filter.
        key_only = [s for s in slicers if s.date_key_condition() is not None and s.label not in labels]
        label_slicers = [s for s in slicers if s not in key_only]
        needed = list(dict.fromkeys([*labels, *[s.label for s in label_slicers]]))
        df = self._table(fact)
        if columns is not None:
            fks = {LABELS[l][1] for l in needed if l in LABELS} | {l for l in needed if l in FACT_LABELS}
            fks |= {LABELS[s.label][1] for s in key_only}
            df = df.select(*dict.fromkeys([*columns, *sorted(fks)]))
        by_join: dict[tuple[str, str, str], list[tuple[str, str]]] = {}
        for label in needed:
            if label in FACT_LABELS:
                continue
            dim, fk, pk, col = LABELS[label]
            if fact != "fact_sales" and dim in SALES_ONLY:
                raise ValueError(f"{label} does not relate to {fact}")
            by_join.setdefault((dim, fk, pk), []).append((col, label))
        for (dim, fk, pk), cols in by_join.items():
            d = self.dim(dim)
            key_type = dict(df.dtypes)[fk]
            right = d.select(F.col(pk).cast(key_type).alias(fk), *[F.col(c).alias(l) for c, l in cols])
            df = df.join(right, fk, "left")
        for s in key_only:
            df = df.filter(s.date_key_condition())
        for s in label_slicers:
            key_filter = s.date_key_condition()
            if key_filter is not None:
                df = df.filter(key_filter)
            df = df.filter(s.condition())
        return df


def _gkeys(by: list[str]) -> list[Column]:
    # Non-null text join keys so that NULL labels form one group on both sides.
    return [F.coalesce(F.col(b).cast("string"), F.lit("\u0000")).alias(f"_g{i}") for i, b in enumerate(by)]


def blank_add(*parts: Column) -> Column:
    """Sum where a NULL part counts as 0, NULL only when every part is NULL."""
    any_value = F.lit(False)
    for p in parts:
        any_value = any_value | p.isNotNull()
    total = sum((F.coalesce(p, F.lit(0.0)) for p in parts[1:]), F.coalesce(parts[0], F.lit(0.0)))
    return F.when(any_value, total)


def freight_rate(mode: Column) -> Column:
    expr = None
    for m, r in FREIGHT_RATES.items():
        expr = F.when(mode == m, F.lit(r)) if expr is None else expr.when(mode == m, F.lit(r))
    return expr.otherwise(F.lit(FREIGHT_RATE_DEFAULT))


def base_rebate(net: Column) -> Column:
    expr = None
    for threshold, rate in REBATE_TIERS:
        expr = F.when(net > threshold, net * rate) if expr is None else expr.when(net > threshold, net * rate)
    return expr.otherwise(net * REBATE_BASE_RATE)


def days_late(variance: Column) -> Column:
    """Days after the schedule; 0 if early, and also if the variance is unknown, since no delay is on record."""
    return F.greatest(variance, F.lit(0))


@dataclass
class Want:
    """Which families of measures a query needs (only those are computed)."""

    sales: bool = True
    fulfilment: bool = False
    at_risk: bool = False
    freight: bool = False


def _sales_order_level(star: Star, by: list[str], slicers, scenario: Scenario, want: Want) -> DataFrame:
    labels = list(by) + (["shipping_mode"] if want.freight and "shipping_mode" not in by else [])
    cols = ["order_id", "net_sales", "gross_sales", "profit", "quantity", "discount_amount", "discount_rate"]
    lines = star.lines("fact_sales", labels, slicers, columns=cols)
    q = F.col("quantity")
    aggs = [
        F.sum("net_sales").alias("net_sales"),
        F.sum("gross_sales").alias("gross_sales"),
        F.sum("profit").alias("profit"),
        F.sum("quantity").alias("quantity"),
        F.sum("discount_amount").alias("discount_amount"),
        F.sum("discount_rate").alias("_rate_sum"),
        F.count("discount_rate").alias("_rate_n"),
    ]
    if want.freight:
        aggs.append(F.sum(q * freight_rate(F.col("shipping_mode"))).alias("_freight_units"))
    if scenario.moq > 0:
        aggs.append(F.count_if(q < F.lit(scenario.moq)).alias("_moq_lines"))
    return lines.groupBy(*_gkeys(by), *by, "order_id").agg(*aggs).withColumn("_in_sales", F.lit(True))


def _fulfilment_order_level(star: Star, by: list[str], slicers) -> DataFrame:
    cols = ["order_id", "late_delivery_risk", "days_for_shipping_real", "days_for_shipment_scheduled",
            "shipping_days_variance"]
    lines = star.lines("fact_fulfilment", by, slicers, columns=cols)
    late = F.col("late_delivery_risk") == 1
    depth = days_late(F.col("shipping_days_variance"))
    aggs = [
        F.max(late).alias("_has_late"),
        F.max(F.col("late_delivery_risk") == 0).alias("_has_on_time"),
        F.max(depth >= 3).alias("_has_late3"),
        F.sum("days_for_shipping_real").alias("_real_sum"),
        F.count("days_for_shipping_real").alias("_real_n"),
        F.sum("days_for_shipment_scheduled").alias("_sched_sum"),
        F.count("days_for_shipment_scheduled").alias("_sched_n"),
        F.sum("shipping_days_variance").alias("_var_sum"),
        F.count("shipping_days_variance").alias("_var_n"),
        F.sum(F.when(late, depth)).alias("_depth_sum"),
        F.count(F.when(late, depth)).alias("_depth_n"),
    ]
    labels = [F.col(b).alias(f"_f_{b}") for b in by]
    return lines.groupBy(*_gkeys(by), *labels, "order_id").agg(*aggs).withColumn("_in_ful", F.lit(True))


# Order-level parts and how they combine when order-level rows are rolled up to a coarser group.
_SUM_PARTS = ["net_sales", "gross_sales", "profit", "quantity", "discount_amount", "_rate_sum", "_rate_n",
              "_freight_units", "_moq_lines", "_real_sum", "_real_n", "_sched_sum", "_sched_n", "_var_sum",
              "_var_n", "_depth_sum", "_depth_n"]
_FLAG_PARTS = ["_in_sales", "_in_ful", "_has_late", "_has_on_time", "_has_late3"]


def order_level(star: Star, by: list[str], slicers, scenario: Scenario, want: Want) -> tuple[DataFrame, bool, bool]:
    """One row per (group, order_id) with both facts' partial measures; also says which facts took part."""
    gk = [f"_g{i}" for i in range(len(by))]
    use_ful = want.fulfilment or want.at_risk
    s = _sales_order_level(star, by, slicers, scenario, want) if want.sales else None
    f = _fulfilment_order_level(star, by, slicers) if use_ful else None
    if s is not None and f is not None:
        joined = s.join(f, gk + ["order_id"], "full_outer")
        labels = [F.coalesce(F.col(b), F.col(f"_f_{b}")).alias(b) for b in by]
    elif s is not None:
        joined, labels = s, [F.col(b) for b in by]
    else:
        joined, labels = f, [F.col(f"_f_{b}").alias(b) for b in by]
    parts = [c for c in joined.columns if c in _SUM_PARTS or c in _FLAG_PARTS]
    return joined.select(*gk, "order_id", *labels, *parts), s is not None, f is not None


def finish(orders: DataFrame, by: list[str], scenario: Scenario, want: Want, has_sales: bool,
           has_ful: bool, group_cols: list[str] | None = None) -> DataFrame:
    """Per-group measures from order-level rows (grouped by ``group_cols``, default the label keys)."""
    gk = group_cols if group_cols is not None else [f"_g{i}" for i in range(len(by))]
    # Labels follow from their keys, so grouping by both keeps the aggregation hash-based; rolled-up levels lack some.
    labels = by if group_cols is None else []
    aggs = [F.max(b).alias(b) for b in by if b not in labels]
    if has_sales:
        aggs += [
            F.sum("gross_sales").alias("gross_sales"),
            F.sum("net_sales").alias("net_sales"),
            F.sum("profit").alias("profit"),
            F.sum("quantity").alias("quantity"),
            F.sum("discount_amount").alias("discount_amount"),
            nullif_zero(F.count_if(F.col("_in_sales"))).alias("orders"),
            safe_div(F.sum("_rate_sum"), F.sum("_rate_n")).alias("avg_discount_rate"),
        ]
        if want.freight:
            aggs.append(F.sum("_freight_units").alias("_freight_units"))
        if scenario.moq > 0:
            aggs.append(F.sum("_moq_lines").alias("_moq_lines"))
    if has_ful:
        aggs += [
            nullif_zero(F.count_if(F.col("_in_ful"))).alias("fulfilment_orders"),
            nullif_zero(F.count_if(F.col("_has_late"))).alias("late_orders"),
            nullif_zero(F.count_if(F.col("_has_on_time"))).alias("on_time_orders"),
            nullif_zero(F.count_if(F.col("_has_late3"))).alias("_late3_orders"),
            safe_div(F.sum("_real_sum"), F.sum("_real_n")).alias("avg_days_real"),
            safe_div(F.sum("_sched_sum"), F.sum("_sched_n")).alias("avg_days_scheduled"),
            safe_div(F.sum("_var_sum"), F.sum("_var_n")).alias("avg_variance"),
            safe_div(F.sum("_depth_sum"), F.sum("_depth_n")).alias("avg_late_days"),
        ]
        if has_sales and want.at_risk:
            aggs.append(F.sum(F.when(F.col("_has_late") & F.col("_in_sales"), F.col("net_sales")))
                        .alias("revenue_at_risk_late_sla"))
    keep = [c for c in gk if not c.startswith("_g")]
    out = orders.groupBy(*labels, *gk).agg(*aggs) if aggs else orders.select(*labels, *gk).distinct()
    out = out.drop(*[c for c in gk if c not in keep])
    return derive(out, scenario, want, has_sales=has_sales, has_ful=has_ful)


def summarize(star: Star, by: Iterable[str] = (), slicers: Iterable[Slicer] = (),
              scenario: Scenario = Scenario(), want: Want | None = None) -> DataFrame:
    """Measures per group of ``by`` labels under ``slicers`` and ``scenario``.

    Output columns: the labels, then (as requested by ``want``) gross_sales, net_sales, profit,
    quantity, discount_amount, orders, effective_discount_rate, avg_discount_rate,
    gross_margin_pct, aov, avg_unit_price, profit_per_order, units_per_order, handling_cost,
    freight_cost, moq_penalty, total_cts, cts_pct, net_commercial_margin,
    net_commercial_margin_pct, base_rebate, rebate_accrual, fulfilment_orders, late_orders,
    on_time_orders, late_rate, on_time_rate, avg_days_real, avg_days_scheduled, avg_variance,
    shipping_gap, avg_late_days, pct_orders_late_3plus, revenue_at_risk_est,
    revenue_at_risk_late_sla, sla_penalty, true_net_profit.
    """
    by = list(by)
    want = want or Want()
    orders, has_sales, has_ful = order_level(star, by, list(slicers), scenario, want)
    return finish(orders, by, scenario, want, has_sales, has_ful)


def sales_sums(star: Star, by: Iterable[str] = (), slicers: Iterable[Slicer] = ()) -> DataFrame:
    """Additive sales measures per group, and the rates and the rebate that follow from them.

    Sums need no order-level step: lines are added up per group before anything is shuffled.
    """
    by, sums = list(by), ["gross_sales", "net_sales", "profit", "quantity", "discount_amount"]
    out = star.lines("fact_sales", by, slicers, columns=sums).groupBy(*by).agg(*[F.sum(c).alias(c) for c in sums])
    return out.select("*", safe_div(F.col("discount_amount"), F.col("gross_sales")).alias("effective_discount_rate"),
                      safe_div(F.col("profit"), F.col("net_sales")).alias("gross_margin_pct"),
                      base_rebate(F.col("net_sales")).alias("rebate_accrual"))


def summarize_levels(star: Star, levels: list[list[str]], slicers: Iterable[Slicer] = (),
                     scenario: Scenario = Scenario(), want: Want | None = None) -> DataFrame:
    """``summarize`` at several nested groupings (e.g. detail, subtotal, total) from one pass.

    The facts are read and rolled up to (finest group, order) once. One grouping-sets
    aggregation then re-groups those order-level rows to (level, group, order) for every level
    at once, and a second gives the per-group measures - which keeps distinct orders and
    order-matched revenue at risk exact at every level. The result has a ``_level`` column (the
    index into ``levels``); labels outside a row's level are NULL.
    """
    want = want or Want()
    finest = list(dict.fromkeys(l for level in levels for l in level))
    orders, has_sales, has_ful = order_level(star, finest, list(slicers), scenario, want)
    gk = [f"_g{i}" for i in range(len(finest))]
    keys = gk + ["order_id"]
    sets = [[F.col(f"_g{finest.index(l)}") for l in level] + [F.col("order_id")] for level in levels]
    parts = [c for c in orders.columns if c in _SUM_PARTS or c in _FLAG_PARTS]
    aggs = [F.max(b).alias(b) for b in finest]
    aggs += [(F.sum(c) if c in _SUM_PARTS else F.max(c)).alias(c) for c in parts]
    rolled = orders.groupingSets(sets, *[F.col(k) for k in keys]).agg(*aggs, F.grouping_id().alias("_gid"))
    # grouping_id sets a bit (first key = highest bit) for every key left out of the set.
    level_of_gid = F.lit(None).cast("int")
    for i, level in enumerate(levels):
        kept = {f"_g{finest.index(l)}" for l in level} | {"order_id"}
        gid = sum(1 << (len(keys) - 1 - j) for j, k in enumerate(keys) if k not in kept)
        level_of_gid = F.when(F.col("_gid") == gid, F.lit(i)).otherwise(level_of_gid)
    rolled = rolled.withColumn("_level", level_of_gid).drop("_gid")
    out = finish(rolled, finest, scenario, want, has_sales, has_ful, group_cols=["_level", *gk])
    labels = {}
    for b in finest:
        holding = [i for i, level in enumerate(levels) if b in level]
        labels[b] = F.when(F.col("_level").isin(*holding), F.col(b)) if holding else F.lit(None).cast("string")
    return out.withColumns(labels)


def derive(df: DataFrame, scenario: Scenario, want: Want, has_sales: bool, has_ful: bool) -> DataFrame:
    """Formula measures on top of the per-group aggregates, composed into one projection."""
    c = F.col
    cols: dict[str, Column] = {}
    if has_sales:
        handling = blank_add(c("orders") * HANDLING_PER_ORDER, c("quantity") * HANDLING_PER_UNIT)
        moq = ((c("_moq_lines") * MOQ_PENALTY_PER_LINE).cast("double") if scenario.moq > 0 else F.lit(0.0))
        freight = (c("_freight_units") * (1.0 + scenario.surcharge) if want.freight
                   else F.lit(None).cast("double"))
        total = blank_add(handling, freight, moq)
        ncm = c("profit") - total
        rebate = base_rebate(c("net_sales"))
        accrual = rebate + c("net_sales") * scenario.rebate_shift
        cols.update({
            "effective_discount_rate": safe_div(c("discount_amount"), c("gross_sales")),
            "gross_margin_pct": safe_div(c("profit"), c("net_sales")),
            "aov": safe_div(c("net_sales"), c("orders")),
            "avg_unit_price": safe_div(c("net_sales"), c("quantity")),
            "profit_per_order": safe_div(c("profit"), c("orders")),
            "units_per_order": safe_div(c("quantity"), c("orders")),
            "handling_cost": handling,
            "moq_penalty": moq,
            "freight_cost": freight,
            "base_rebate": rebate,
            "total_cts": total,
            "rebate_accrual": accrual,
            "cts_pct": safe_div(total, c("net_sales")),
            "net_commercial_margin": ncm,
            "net_commercial_margin_pct": safe_div(ncm, c("net_sales")),
        })
    if has_ful:
        late_rate = safe_div(c("late_orders"), c("fulfilment_orders"))
        cols.update({
            "late_rate": late_rate,
            "on_time_rate": safe_div(c("on_time_orders"), c("fulfilment_orders")),
            "shipping_gap": c("avg_days_real") - c("avg_days_scheduled"),
            "pct_orders_late_3plus": safe_div(c("_late3_orders"), c("fulfilment_orders")),
        })
        if has_sales:
            cols["revenue_at_risk_est"] = c("net_sales") * late_rate
            if want.at_risk:
                penalty = c("revenue_at_risk_late_sla") * SLA_PENALTY_RATE
                cols["sla_penalty"] = penalty
                cols["true_net_profit"] = (cols["net_commercial_margin"]
                                           - F.coalesce(penalty, F.lit(0.0)) - cols["rebate_accrual"])
    return df.select("*", *[e.alias(n) for n, e in cols.items()])


def distinct_count(star: Star, fact: str, column: str, by: Iterable[str], slicers: Iterable[Slicer] = (),
                   name: str | None = None) -> DataFrame:
    """Exact distinct count of a fact column per group (NULL when the group has none)."""
    by = list(by)
    lines = star.lines(fact, by, slicers, columns=[column])
    return lines.groupBy(*by).agg(nullif_zero(F.count_distinct(column)).alias(name or f"distinct_{column}"))


def join_groups(left: DataFrame, right: DataFrame, by: list[str], how: str = "left") -> DataFrame:
    """Join two per-group results on their labels, NULL labels matching each other."""
    if not by:
        return left.crossJoin(right) if how != "full_outer" else left.crossJoin(right)
    r = right.select(*[F.col(b).alias(f"_r_{b}") for b in by], *[c for c in right.columns if c not in by])
    cond = None
    for b in by:
        e = left[b].eqNullSafe(r[f"_r_{b}"])
        cond = e if cond is None else cond & e
    out = left.join(r, cond, how)
    if how == "full_outer":
        out = out.withColumns({b: F.coalesce(F.col(b), F.col(f"_r_{b}")) for b in by})
    return out.drop(*[f"_r_{b}" for b in by])
