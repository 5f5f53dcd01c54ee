"""Semantic metric layer: metric-by-dimension requests over a modelled table.

A request names one metric (or a list of metrics), at most one dimension,
optional equality / membership filters and an optional inclusive date range,
and is answered by one filtered aggregation. Names may be aliases; an alias
applies only when its target is of the requested kind, and output columns
take the resolved names. Unknown names raise ``ValueError`` listing the
choices. Filters are passed as literals, never pasted into SQL text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SemanticModel:
    """A modelled table: metric and dimension expressions plus aliases."""

    name: str
    metrics: Mapping[str, Callable[[], Column]]
    dimensions: Mapping[str, Callable[[], Column]]
    aliases: Mapping[str, str] = field(default_factory=dict)
    date_column: str | None = None

    def resolve(self, name: str, kind: str) -> str:
        pool = self.metrics if kind == "metric" else self.dimensions
        if name in pool:
            return name
        target = self.aliases.get(name)
        if target is not None and target in pool:
            return target
        choices = sorted(pool) + sorted(a for a, t in self.aliases.items() if t in pool)
        raise ValueError(f"Unknown {kind} {name!r} for model {self.name!r}; choose one of: {', '.join(choices)}")


def _col(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


SALES_MODEL = SemanticModel(
    name="sales",
    metrics={
        "total_net_sales": lambda: F.sum("net_sales_amount"),
        "total_gross_sales": lambda: F.sum("gross_sales_amount"),
        "total_quantity": lambda: F.sum("quantity"),
        "total_gst": lambda: F.sum("gst_amount"),
        "total_delivery_charges": lambda: F.sum("delivery_charges"),
        "total_discount_amount": lambda: F.sum("discount_amount"),
        "total_revenue": lambda: F.sum("total_amount"),
        "average_discount": lambda: F.avg("discount_percentage"),
        "average_order_value": lambda: F.avg("total_amount"),
        "transaction_count": lambda: F.count_distinct("transaction_id"),
    },
    dimensions={
        "sale_size_category": _col("sale_size_category"),
        "month": lambda: F.date_format("transaction_date", "yyyy-MM"),
        "year": lambda: F.year("transaction_date"),
        "quarter": lambda: F.concat_ws(
            "-", F.year("transaction_date").cast("string"), F.quarter("transaction_date").cast("string")
        ),
        "transaction_date": _col("transaction_date"),
        "customer_id": _col("customer_id"),
        "product_sku": _col("product_sku"),
        "coupon_status": _col("coupon_status"),
    },
    aliases={"customer_type": "customer_id", "product": "product_sku", "date": "transaction_date"},
    date_column="transaction_date",
)

CUSTOMER_MODEL = SemanticModel(
    name="customers",
    metrics={
        "total_customers": lambda: F.count_distinct("customer_id"),
        "avg_revenue_per_customer": lambda: F.avg("total_revenue"),
        "customer_profitability": lambda: F.avg("total_revenue"),
        "avg_order_count": lambda: F.avg("total_orders"),
        "avg_days_since_purchase": lambda: F.avg("days_since_last_purchase"),
        "total_customer_revenue": lambda: F.sum("total_revenue"),
    },
    dimensions={
        "segment_name": _col("segment_name"),
        "segment_id": _col("segment_id"),
        "activity_status": _col("activity_status"),
        "location": _col("location"),
        "gender": _col("gender"),
        "customer_tenure_months": _col("customer_tenure_months"),
    },
    aliases={
        "customer_type": "segment_name",
        "customer_segment": "segment_name",
        "customer_category": "segment_name",
        "profitability": "avg_revenue_per_customer",
        "revenue": "total_customer_revenue",
    },
    # The customer fact carries no business date; date ranges do not apply.
    date_column=None,
)

PRODUCT_MODEL = SemanticModel(
    name="products",
    metrics={
        "product_count": lambda: F.count_distinct("product_sku"),
        "avg_gst_rate": lambda: F.avg("gst_rate"),
    },
    dimensions={
        "product_group": _col("product_group"),
        "product_category": _col("product_category"),
        "product_sku": _col("product_sku"),
        "product_description": _col("product_description"),
    },
    aliases={"product_type": "product_group", "category": "product_category", "product": "product_sku"},
    date_column=None,
)

PRICE_MODEL = SemanticModel(
    name="prices",
    metrics={
        "avg_price": lambda: F.avg("price"),
        "max_price": lambda: F.max("price"),
        "min_price": lambda: F.min("price"),
        "current_price": lambda: F.max_by("price", F.struct("event_timestamp", "kafka_partition", "kafka_offset")),
        "price_records": lambda: F.count(F.lit(1)),
        "price_volatility": lambda: F.stddev_samp("change_24h"),
        "avg_change": lambda: F.avg("change_24h"),
        "max_change": lambda: F.max("change_24h"),
        "min_change": lambda: F.min("change_24h"),
    },
    dimensions={
        "volatility_category": _col("volatility_category"),
        "price_date": _col("price_date"),
        "price_hour": _col("price_hour"),
        "day_of_week": _col("day_of_week"),
        "source": _col("source"),
        "date": lambda: F.to_date("event_timestamp"),
        "hour": lambda: F.hour("event_timestamp"),
    },
    aliases={
        "bitcoin_price": "avg_price",
        "btc_price": "avg_price",
        "price": "avg_price",
        "change": "avg_change",
        "daily_change": "avg_change",
        "volatility": "volatility_category",
        "date": "price_date",
        "time": "price_hour",
    },
    date_column="event_timestamp",
)

MODELS = {m.name: m for m in (SALES_MODEL, CUSTOMER_MODEL, PRODUCT_MODEL, PRICE_MODEL)}


def apply_filters(
    df: DataFrame,
    filters: Mapping[str, object] | None = None,
    date_column: str | None = None,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
) -> DataFrame:
    """AND of the filters: a scalar means ``=``, a list means ``IN`` (an empty
    list matches nothing). The date range is inclusive and needs both bounds."""
    cond = F.lit(True)
    for column, value in (filters or {}).items():
        if isinstance(value, (list, tuple, set, frozenset)):
            values = list(value)
            cond = cond & (F.col(column).isin(values) if values else F.lit(False))
        else:
            cond = cond & (F.col(column) == F.lit(value))
    if (start_date is None) != (end_date is None):
        raise ValueError("A date range needs both start_date and end_date")
    if start_date is not None and date_column is not None:
        col_type = dict(df.dtypes)[date_column]
        lo = F.lit(str(start_date)).cast(col_type)
        hi = F.lit(str(end_date)).cast(col_type)
        cond = cond & F.col(date_column).between(lo, hi)
    return df.where(cond)


def metric_query(
    df: DataFrame,
    model: SemanticModel,
    metric: str | Sequence[str],
    group_by: str | None = None,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    filters: Mapping[str, object] | None = None,
    limit: int | None = None,
    order_by_metric: bool = False,
) -> DataFrame:
    """Answer a metric request over ``df`` modelled by ``model``.

    Results are ordered by the dimension ascending, or, with
    ``order_by_metric``, by the first metric descending with the dimension as
    tie-breaker. ``limit`` 0 or None means no limit. NULL dimension values
    form their own group.
    """
    names = [metric] if isinstance(metric, str) else list(metric)
    resolved = [model.resolve(m, "metric") for m in names]
    filtered = apply_filters(df, filters, model.date_column, start_date, end_date)
    aggs = [model.metrics[m]().alias(m) for m in resolved]
    if group_by is None:
        return filtered.agg(*aggs)
    dim = model.resolve(group_by, "dimension")
    out = filtered.groupBy(model.dimensions[dim]().alias(dim)).agg(*aggs)
    if order_by_metric:
        out = out.orderBy(F.col(resolved[0]).desc_nulls_last(), F.col(dim).asc_nulls_first())
    else:
        out = out.orderBy(F.col(dim).asc_nulls_first())
    if limit:
        out = out.limit(int(limit))
    return out


def month_range(month: str) -> tuple[dt.date, dt.date]:
    """``YYYY-MM`` to its first day and the first day of the next month."""
    year, mon = (int(p) for p in month.split("-"))
    start = dt.date(year, mon, 1)
    end = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return start, end


def sales_query(
    sales: DataFrame,
    metric: str | Sequence[str],
    group_by: str | None = None,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    month: str | None = None,
    filters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Sales request with an optional ``YYYY-MM`` month, read as the half-open
    range [first day, first day of next month). A complete date range
    overrides the month."""
    if month and start_date is None and end_date is None:
        lo, hi = month_range(month)
        sales = sales.where((F.col("transaction_date") >= F.lit(lo)) & (F.col("transaction_date") < F.lit(hi)))
    return metric_query(sales, SALES_MODEL, metric, group_by, start_date, end_date, filters)
