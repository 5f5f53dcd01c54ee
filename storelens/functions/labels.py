"""Business labels computed from a single column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tenure segments of the customer dimension, in order of tenure.
TENURE_SEGMENTS = ["New Customer", "Developing Customer", "Established Customer", "Loyal Customer"]

# Activity classes by days since the last purchase.
ACTIVITY_STATUSES = ["Active", "Recent", "Dormant", "Inactive"]

# Product groups and the product categories each one covers.
PRODUCT_GROUPS = {
    "Technology": ["Nest-USA", "Nest-Canada", "Nest", "Google", "Android", "Waze"],
    "Fashion & Apparel": ["Apparel", "Accessories", "Headgear"],
    "Bags & Storage": ["Bags", "Backpacks", "More Bags"],
    "Lifestyle & Home": ["Drinkware", "Bottles", "Housewares", "Lifestyle"],
    "Office & Stationery": ["Office", "Notebooks & Journals"],
    "Gifts & Entertainment": ["Fun", "Gift Cards"],
}
OTHER_GROUP = "Other"

# Segment names of the customer clustering and their ids.
SEGMENT_NAMES = {
    0: "Big Spenders",
    1: "At-Risk (Lapsing)",
    2: "Occasional Shoppers",
    3: "Champions (VIPs)",
    4: "Loyal Customers",
}

# Volatility classes of a price tick by absolute 24h change.
VOLATILITY_CLASSES = ["HIGH_VOLATILITY", "MEDIUM_VOLATILITY", "LOW_VOLATILITY"]

# Length classes of a news headline by word count.
HEADLINE_CLASSES = ["DETAILED", "MODERATE", "BRIEF"]

# Source classes of a news outlet.
SOURCE_CLASSES = ["BROADCAST", "WIRE_SERVICE", "OTHER"]

# Sale size classes by gross amount.
SALE_SIZES = ["Small", "Medium", "Large", "Extra Large"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tenure_segment(months: Column | str) -> Column:
    """<6 New, 6-12 Developing, 13-24 Established, else (NULL too) Loyal."""
    m = _c(months)
    return (
        F.when(m < 6, "New Customer")
        .when(m.between(6, 12), "Developing Customer")
        .when(m.between(13, 24), "Established Customer")
        .otherwise("Loyal Customer")
    )


def tenure_years(months: Column | str) -> Column:
    """Tenure in years to one decimal, half away from zero."""
    return F.round(_c(months).cast("decimal(20,0)") / F.lit(12), 1).cast("double")


def activity_status(days_since_last: Column | str) -> Column:
    """<=30 Active, <=90 Recent, <=180 Dormant, else (NULL too) Inactive."""
    d = _c(days_since_last)
    return (
        F.when(d <= 30, "Active")
        .when(d <= 90, "Recent")
        .when(d <= 180, "Dormant")
        .otherwise("Inactive")
    )


def product_group(category: Column | str) -> Column:
    """Group of an exactly spelled category; anything else is ``Other``."""
    c = _c(category)
    expr = None
    for group, cats in PRODUCT_GROUPS.items():
        expr = F.when(c.isin(cats), group) if expr is None else expr.when(c.isin(cats), group)
    return expr.otherwise(OTHER_GROUP)


def sale_size(gross: Column | str) -> Column:
    """<50 Small, 50..200 Medium, 201..500 Large, else Extra Large.

    Amounts strictly between 200 and 201, and NULL, are Extra Large.
    """
    g = _c(gross)
    return (
        F.when(g < 50, "Small")
        .when(g.between(50, 200), "Medium")
        .when(g.between(201, 500), "Large")
        .otherwise("Extra Large")
    )


def volatility(change_24h: Column | str) -> Column:
    a = F.abs(_c(change_24h))
    return (
        F.when(a >= 5, "HIGH_VOLATILITY")
        .when(a >= 2, "MEDIUM_VOLATILITY")
        .otherwise("LOW_VOLATILITY")
    )


def headline_length(word_count: Column | str) -> Column:
    w = _c(word_count)
    return F.when(w >= 10, "DETAILED").when(w >= 5, "MODERATE").otherwise("BRIEF")


def source_category(source_name: Column | str) -> Column:
    u = F.upper(_c(source_name))
    return (
        F.when(u.contains("BBC") | u.contains("CNN"), "BROADCAST")
        .when(u.contains("REUTERS"), "WIRE_SERVICE")
        .otherwise("OTHER")
    )


def mentions_any(cols: list[str], terms: list[str]) -> Column:
    """True when any column, upper-cased, contains any term; never NULL."""
    expr = F.lit(False)
    for c in cols:
        for t in terms:
            expr = expr | F.coalesce(F.upper(F.col(c)).contains(t.upper()), F.lit(False))
    return expr
