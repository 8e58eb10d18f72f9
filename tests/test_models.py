"""Models: credibility against DuckDB, the GLM against a direct Newton fit, held-out checks for the rest."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from claimscope.operators import models
from claimscope.tables import read_tables
from tests.oracle import assert_matches_oracle


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_tables(spark, sf001)


def test_credibility_matches_oracle(tables, sf001):
    assert_matches_oracle(
        models.credibility_product_rates(tables), sf001, models.oracle("credibility_product_rates"), tol=1e-9
    )


def test_credibility_on_odd_tables(spark, odd_dir):
    df = models.credibility_product_rates(read_tables(spark, odd_dir))
    assert_matches_oracle(df, odd_dir, models.oracle("credibility_product_rates"), tol=1e-9)


def _newton_poisson(X, y, offset, iters=100):
    beta = np.zeros(X.shape[1])
    beta[0] = math.log(y.sum() / np.exp(offset).sum())
    for _ in range(iters):
        mu = np.exp(X @ beta + offset)
        step = np.linalg.solve(X.T @ (X * mu[:, None]), X.T @ (y - mu))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def _raw_cells(folder):
    """Units and claims per category and price band, counted from the files."""
    rows = duckdb.sql(f"""
        WITH units AS (
            SELECT DISTINCT sale_id, category_name, CASE WHEN price < 500 THEN 0 WHEN price < 1000 THEN 1 WHEN price < 1500 THEN 2 ELSE 3 END AS band
            FROM '{folder}/retail_sales.parquet' LEFT JOIN '{folder}/products.parquet' USING (product_id)
            LEFT JOIN '{folder}/categories.parquet' USING (category_id)
        ), filed AS (SELECT sale_id, count(DISTINCT claim_id) AS n FROM '{folder}/warranty_claims.parquet' GROUP BY sale_id)
        SELECT category_name, count(*), coalesce(sum(n), 0) FROM units LEFT JOIN filed USING (sale_id) GROUP BY category_name, band
    """)
    return sorted((name or "", units, int(claims)) for name, units, claims in rows.fetchall())


def test_cells_count_each_sales_claims(spark, sf001, odd_dir):
    """A claim id that names several sales counts for each of them."""
    for folder in (sf001, odd_dir):
        cells = models.frequency_cells(read_tables(spark, folder)).collect()
        found = {}
        for c in cells:
            found.setdefault(c.category_name or "", []).append((c.units, c.claims))
        raw = {}
        for name, units, claims in _raw_cells(folder):
            raw.setdefault(name, []).append((units, claims))
        named = {k: sorted(v) for k, v in found.items() if k}
        assert named == {k: sorted(v) for k, v in raw.items() if k}


def test_every_sale_of_the_period_is_scored(spark, odd_dir):
    """Also sale ids that have another row before the period."""
    scored = [r.sale_id for r in models.claim_propensity_model(spark, odd_dir).collect()]
    due = duckdb.sql(f"SELECT DISTINCT sale_id FROM '{odd_dir}/retail_sales.parquet' WHERE sale_date BETWEEN '2023-01-01' AND '2023-09-30'")
    assert sorted(scored) == sorted(r[0] for r in due.fetchall())


def test_glm_matches_direct_fit(tables):
    """Relativities equal a Newton-Raphson Poisson fit on the same cells."""
    out = {(r.term, r.level): r for r in models.claim_frequency_glm(tables).collect()}
    cells = models.frequency_cells(tables).collect()
    factors = models.GLM_FACTORS
    levels = {}
    for f in factors:
        agg: dict = {}
        for c in cells:
            u, k = agg.get(c[f], (0, 0))
            agg[c[f]] = (u + c.units, k + c.claims)
        levels[f] = agg
    kept = {f: sorted((lv for lv, (u, k) in levels[f].items() if k > 0), key=lambda lv: (-levels[f][lv][0], lv)) for f in factors}
    base = {f: kept[f][0] for f in factors}
    dummies = [(f, lv) for f in factors for lv in kept[f] if lv != base[f]]
    rows = [c for c in cells if all(c[f] in kept[f] for f in factors)]
    X = np.array([[1.0] + [1.0 if c[f] == lv else 0.0 for f, lv in dummies] for c in rows])
    y = np.array([float(c.claims) for c in rows])
    off = np.log(np.array([float(c.units) for c in rows]))
    beta = _newton_poisson(X, y, off)
    assert out[("intercept", None)].coefficient == pytest.approx(beta[0], abs=1e-6)
    for (f, lv), b in zip(dummies, beta[1:]):
        assert out[(f, lv)].coefficient == pytest.approx(b, abs=1e-6)
        assert out[(f, lv)].relativity == pytest.approx(math.exp(b), rel=1e-6)
    for f in factors:
        assert out[(f, base[f])].coefficient == 0.0
        for lv, (u, k) in levels[f].items():
            if k == 0:
                assert out[(f, lv)].coefficient is None


def _auc(labels, scores):
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    s = np.asarray(scores)[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = np.asarray(labels) == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_propensity_scores_held_out_sales(tables):
    scored = models.claim_propensity_model(tables)
    labels = models.propensity_features(tables, "2023-01-01", "2023-09-30").select("sale_id", "label", "sale_date")
    rows = (
        scored.join(labels, "sale_id")
        .where(F.col("sale_date").between(F.lit("2023-01-01").cast("date"), F.lit("2023-09-30").cast("date")))
        .select("sale_id", "claim_probability", "label")
        .collect()
    )
    ids = [r.sale_id for r in rows]
    assert len(ids) == len(set(ids)) == scored.count()
    p = np.array([r.claim_probability for r in rows])
    y = np.array([r.label for r in rows])
    assert ((p >= 0) & (p <= 1)).all()
    assert _auc(y, p) >= 0.55
    assert abs(p.mean() - y.mean()) <= 0.2 * y.mean()


def test_forecast_backtest(tables):
    """Forecasting from data cut six months early comes close to the claims actually filed."""
    filed = {r.claim_month: r.claims_filed for r in models.monthly_claims_filed(tables).collect()}
    months = sorted(m for m in filed if m <= datetime.date(2024, 9, 1))
    cut = months[-13]
    fc = models.monthly_claims_forecast(tables, as_of=cut.replace(day=28), horizon=6).collect()
    assert len(fc) == 6
    assert [r.forecast_month for r in fc] == months[-12:-6]
    actual = sum(filed[r.forecast_month] for r in fc)
    expected = sum(r.expected_claims for r in fc)
    assert abs(expected - actual) <= 0.25 * actual
    assert all(r.expected_claims >= 0 for r in fc)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_development_triangle_matches_oracle(spark, request, folder):
    path = request.getfixturevalue(folder)
    df = models.claim_development_triangle(read_tables(spark, path))
    assert_matches_oracle(df, path, models.oracle("claim_development_triangle"), ordered=True)


def test_development_triangle_adds_up(tables):
    """Cumulative counts end at the sum of new claims, and the oldest month runs to the last claim month."""
    tri = models.claim_development_triangle(tables)
    last = tri.groupBy("sale_month").agg(
        F.max("cumulative_claims").alias("cum"), F.sum("new_claims").alias("total"), F.count("*").alias("cells")
    )
    assert last.where(F.col("cum") != F.col("total")).count() == 0
    first_month, cells = last.orderBy("sale_month").select("sale_month", "cells").first()
    end = tables.claims.where(F.col("claim_date") <= F.current_date()).agg(F.max("claim_date")).first()[0]
    assert cells == (end.year - first_month.year) * 12 + end.month - first_month.month + 1
