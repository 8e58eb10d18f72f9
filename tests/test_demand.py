"""The demand forecast beats repeating last year's units, on several half-years."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimscope.operators.demand import store_category_demand_forecast
from claimscope.operators.exposure import sales_with_categories
from claimscope.tables import read_tables


@pytest.mark.parametrize("last_day", ["2022-06-30", "2022-12-31", "2023-12-31"])
def test_forecast_is_better_than_last_years_units(spark, sf001, last_day):
    tables = read_tables(spark, sf001)
    month = F.trunc("sale_date", "month").alias("sales_month")
    sold = sales_with_categories(tables).groupBy("store_id", "category_name", month).agg(F.sum("quantity").alias("units"))
    actual = {(r.store_id, r.category_name, r.sales_month): r.units or 0 for r in sold.collect()}
    forecast = store_category_demand_forecast(tables, last_day=last_day).collect()
    pairs = {(r.store_id, r.category_name) for r in forecast}
    stores = {r.store_id for r in tables.stores.collect()}
    assert pairs == {(s, c) for s, c, m in actual if str(m) <= last_day and s in stores}
    assert len(forecast) == 6 * len(pairs) and all(r.forecast_units >= 0 for r in forecast)
    error = naive = 0
    for r in forecast:
        units = actual.get((r.store_id, r.category_name, r.sales_month), 0)
        error += (r.forecast_units - units) ** 2
        naive += (actual.get((r.store_id, r.category_name, r.sales_month.replace(year=r.sales_month.year - 1)), 0) - units) ** 2
    assert error < 0.8 * naive


def test_odd_and_empty_tables(spark, odd_dir):
    tables = read_tables(spark, odd_dir)
    rows = store_category_demand_forecast(tables).collect()
    assert rows and all(r.forecast_units >= 0 for r in rows)
    tables.sales = tables.sales.limit(0)
    assert store_category_demand_forecast(tables).count() == 0
