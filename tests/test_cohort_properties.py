"""Properties of the cohort results that need no reference SQL."""

import os
from collections import defaultdict

import pytest

from cohortlens.operators import churn
from cohortlens.plans import account_jobs, cohort_jobs
from tests.conftest import order_lines_rows
from tests.oracle import duck_rows


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_retention_projection(spark, tables_dir):
    proj = cohort_jobs.cohort_retention_projection(spark, tables_dir).collect()
    matrix = {(r.acquisition_month, r.month_index): r.retention_rate
              for r in cohort_jobs.cohort_retention_matrix(spark, tables_dir).collect()}
    by_cohort = defaultdict(dict)
    for r in proj:
        by_cohort[r.acquisition_month][r.month_index] = r
    # g(k): mean ratio over cohorts observed at k with a positive previous point.
    g = {}
    for k in range(1, 25):
        ratios = [matrix[(c, k)] / matrix[(c, k - 1)] for (c, i) in matrix if i == k and matrix[(c, k - 1)] > 0]
        g[k] = sum(ratios) / len(ratios) if ratios else 0.0
    for c, rows in by_cohort.items():
        assert sorted(rows) == list(range(25))
        for k in range(25):
            r = rows[k]
            if (c, k) in matrix:
                assert not r.projected and r.retention == pytest.approx(matrix[(c, k)])
            else:
                assert r.projected and r.retention == pytest.approx(rows[k - 1].retention * g[k])


def test_identity_groups_brute_force(spark, tables_dir):
    got = {r.customer_id: (r.group_id, r.group_size) for r in account_jobs.account_identity_groups(spark, tables_dir).collect()}
    norm = "lower(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"
    _, pairs = duck_rows(
        tables_dir,
        f"SELECT customer_id, {norm.format(c='customer_name')} FROM accounts "
        f"UNION SELECT customer_id, {norm.format(c='customer_name')} FROM order_lines WHERE customer_id IS NOT NULL",
    )
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = defaultdict(list)
    for cid, name in pairs:
        find(cid)
        if name is not None:
            by_name[name].append(cid)
    for ids in by_name.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for cid in parent:
        groups[find(cid)].append(cid)
    expected = {cid: (min(ids), len(ids)) for ids in groups.values() for cid in ids}
    assert got == expected


def test_rounding_half_away_from_zero(spark):
    # 160 customers buy in January, 137 of them again in February: churn 23/160 = 14.375%.
    rows = [(i, i, "1/5/2020", "1.00") for i in range(160)] + [(1000 + i, i, "2/5/2020", "1.00") for i in range(137)]
    jan = churn.monthly_churn(order_lines_rows(spark, rows)).orderBy("order_month").first()
    assert str(jan.churn_rate_pct) == "14.38"


def test_more_returns_than_customers(spark):
    rows = [(1, 1, "1/5/2020", "1.00"), (1, 1, "1/5/2020", "1.00"), (1, 1, "1/5/2020", "1.00"), (2, 1, "2/5/2020", "1.00")]
    lines = order_lines_rows(spark, rows)
    jan_rows = churn.monthly_returns_by_row(lines).orderBy("order_month").first()
    jan_churn = churn.monthly_churn(lines).orderBy("order_month").first()
    assert (jan_rows.active_clients, jan_rows.returned_rows) == (1, 3)
    assert (jan_churn.active_clients, jan_churn.clients_returned_next_month) == (1, 1)
