"""Approximate answers checked against exact counts computed by DuckDB."""

import os

import pytest

from cohortlens.operators.reference_sql import SALE_MONTHS_CTE, month_gap_sql
from cohortlens.plans import approx_jobs
from tests.oracle import duck_rows


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _within(est, exact):
    if exact < 100:
        return est == exact
    return abs(est - exact) <= 0.15 * exact


def _share_close(pairs):
    good = sum(1 for est, exact in pairs if exact < 100 and est == exact or exact >= 100 and abs(est - exact) <= 0.05 * exact)
    return good >= 0.95 * len(pairs)


def test_monthly_active_estimates(spark, tables_dir):
    _, exact = duck_rows(
        tables_dir,
        f"WITH {SALE_MONTHS_CTE} SELECT order_month, count(DISTINCT customer_id), count(*) FROM sale_months "
        "WHERE order_month IS NOT NULL GROUP BY 1",
    )
    got = {r.order_month: (r.active_clients_est, r.lines) for r in approx_jobs.approx_monthly_active_clients(spark, tables_dir).collect()}
    assert set(got) == {m for m, _, _ in exact}
    pairs = [(got[m][0], n) for m, n, _ in exact]
    assert all(_within(e, x) for e, x in pairs) and _share_close(pairs)
    assert all(got[m][1] == lines for m, _, lines in exact)


def test_cohort_active_estimates(spark, tables_dir):
    sql = f"""
    WITH {SALE_MONTHS_CTE},
    d AS (SELECT * FROM sale_months WHERE customer_id IS NOT NULL AND order_month IS NOT NULL),
    a AS (SELECT customer_id, min(order_month) AS am FROM d GROUP BY 1)
    SELECT a.am, {month_gap_sql('d.order_month', 'a.am')} AS idx, count(DISTINCT d.customer_id),
           (SELECT count(*) FROM a a2 WHERE a2.am = a.am)
    FROM d JOIN a USING (customer_id) GROUP BY 1, 2
    """
    _, exact = duck_rows(tables_dir, sql)
    got = {(r.acquisition_month, r.month_index): r for r in approx_jobs.approx_cohort_active_clients(spark, tables_dir).collect()}
    assert set(got) == {(m, i) for m, i, _, _ in exact}
    active = [(got[(m, i)].active_clients_est, n) for m, i, n, _ in exact]
    sizes = [(got[(m, i)].cohort_size_est, s) for m, i, _, s in exact]
    assert all(_within(e, x) for e, x in active + sizes)
    assert _share_close(active) and _share_close(sizes)


def test_ltv_quantiles(spark, tables_dir):
    sql = f"""
    WITH {SALE_MONTHS_CTE}
    SELECT min(order_month) AS am, sum(sales) AS ltv FROM sale_months WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING sum(sales) IS NOT NULL
    """
    _, rows = duck_rows(tables_dir, sql)
    by_cohort = {}
    for am, ltv in rows:
        by_cohort.setdefault(am, []).append(ltv)
    out = approx_jobs.approx_ltv_quantiles(spark, tables_dir).collect()
    assert {r.acquisition_month for r in out} == set(by_cohort)
    for r in out:
        values = sorted(by_cohort[r.acquisition_month])
        assert r.customers == len(values)
        for p, v in ((0.5, r.ltv_p50), (0.9, r.ltv_p90), (0.99, r.ltv_p99)):
            assert v in values
            share = sum(1 for x in values if x <= v) / len(values)
            below = sum(1 for x in values if x < v) / len(values)
            # Nearest-rank: v covers p, and nothing smaller does (within the allowed slack).
            assert share >= p - 0.01 and below <= p + 0.01


def test_heavy_customers(spark, tables_dir):
    _, rows = duck_rows(tables_dir, "SELECT customer_id, count(*) FROM order_lines WHERE customer_id IS NOT NULL GROUP BY 1")
    n = sum(c for _, c in rows)
    exact = dict(rows)
    got = {r.customer_id: r.lines_est for r in approx_jobs.approx_heavy_customers(spark, tables_dir).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    for c, est in got.items():
        assert exact[c] >= 0.009 * n
        assert exact[c] - 0.001 * n <= est <= exact[c]


def test_sampled_report_is_reproducible(spark, tables_dir):
    a = approx_jobs.sampled_cohort_report(spark, tables_dir).collect()
    b = approx_jobs.sampled_cohort_report(spark, tables_dir).collect()
    assert a == b and len(a) > 0
