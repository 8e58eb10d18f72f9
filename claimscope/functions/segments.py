"""Segment labels derived from a sale: price band, lifecycle stage, calendar keys.

Two families of labels exist because the SQL analyses and the report set
define them differently:

* SQL bands put a null price in the top band and a negative price in the
  lowest; report bands give both a null band.
* The exact lifecycle stage compares calendar dates (`add_months`, so month
  ends clamp); the report stage counts calendar months and ignores the day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# List-price band edges, in currency units; a price on an edge goes to the upper band.
PRICE_EDGES = (500, 1000, 1500)

# Band labels of the business analyses, lowest band first.
BUSINESS_BAND_LABELS = ("Under $500", "$500-$999", "$1,000-$1,499", "$1,500+")

# Band labels of the risk analyses and reports, lowest band first.
RISK_BAND_LABELS = ("Under 500", "500-999", "1000-1499", "1500+")

# Lifecycle stage labels, earliest first, and their month edges.
STAGE_LABELS = ("0-6 Months", "6-12 Months", "12-18 Months", "18+ Months")
STAGE_MONTHS = (6, 12, 18)


def price_band_sql(price: Column, labels=RISK_BAND_LABELS, edges=PRICE_EDGES) -> Column:
    """Band of a list price, SQL style: a null price lands in the top band."""
    expr = F.when(price < edges[0], F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(price < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def price_band_report(price: Column, labels=RISK_BAND_LABELS, edges=PRICE_EDGES) -> Column:
    """Band of a list price, report style: bins [0,500), [500,1000), …; negative or null price gives null."""
    expr = F.when(price.isNull() | (price < 0), F.lit(None).cast("string"))
    lows = (0,) + tuple(edges)
    for low, label in zip(lows[1:], labels[:-1]):
        expr = expr.when(price < low, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def band_order(band: Column, labels) -> Column:
    """Ordinal of a band label (lowest band first); unknown labels last."""
    expr = F.when(band == labels[0], F.lit(0))
    for i, label in enumerate(labels[1:], start=1):
        expr = expr.when(band == label, F.lit(i))
    return expr.otherwise(F.lit(len(labels)))


def stage_exact(sale_date: Column, launch_date: Column, months=STAGE_MONTHS, labels=STAGE_LABELS) -> Column:
    """Lifecycle stage from dates: first `m` with sale_date < launch + m months, else the last stage.

    Null unless both dates are present and the sale is on or after launch.
    """
    expr = F.when(sale_date.isNull() | launch_date.isNull() | (sale_date < launch_date), F.lit(None).cast("string"))
    for m, label in zip(months, labels):
        expr = expr.when(sale_date < F.add_months(launch_date, m), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def months_since_launch(sale_date: Column, launch_date: Column) -> Column:
    """Calendar months from launch to sale, ignoring the day: 12 × Δyear + Δmonth."""
    return (F.year(sale_date) - F.year(launch_date)) * 12 + (F.month(sale_date) - F.month(launch_date))


def stage_calendar(months_ago: Column, months=STAGE_MONTHS, labels=STAGE_LABELS) -> Column:
    """Report lifecycle stage from calendar months: [-1,6), [6,12), [12,18), [18,∞); otherwise null."""
    expr = F.when(months_ago.isNull() | (months_ago < -1), F.lit(None).cast("string"))
    for m, label in zip(months, labels):
        expr = expr.when(months_ago < m, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def stage_order(stage: Column, labels=STAGE_LABELS) -> Column:
    """Ordinal of a lifecycle stage label, earliest first; unknown labels last."""
    return band_order(stage, labels)


def day_lag(later: Column, earlier: Column) -> Column:
    """Whole days from `earlier` to `later` (signed), null if either is null."""
    return F.datediff(later, earlier)
