"""Monthly churn against sets of customers per month, built in plain Python."""

import os
import re
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from cohortlens.plans import cohort_jobs


def sorted_rows(rows):
    rows = rows if isinstance(rows, list) else [tuple(r) for r in rows.collect()]
    return sorted(rows, key=str)


def month_of_text(text):
    found = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", (text or "").strip(" "))
    if found:
        month, day, year = map(int, found.groups())
        try:
            return date(year, month, day).replace(day=1)
        except ValueError:
            pass
    return None


def churn_by_sets(tables_dir):
    buyers = defaultdict(set)
    table = pq.read_table(f"{tables_dir}/order_lines.parquet", columns=["customer_id", "order_date"])
    for customer, text in zip(*(c.to_pylist() for c in table.columns)):
        buyers[month_of_text(text)].add(customer)
    rows = []
    for month, active in buyers.items():
        following = month and date(month.year + month.month // 12, month.month % 12 + 1, 1)
        back = len((active & buyers.get(following, set())) - {None}) if month else 0
        lost = len(active) - back
        share = (Decimal(100 * lost) / len(active)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        rows.append((month, len(active), back, lost, share))
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_monthly_churn(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    expected = churn_by_sets(tables_dir)
    assert sorted_rows(cohort_jobs.monthly_churn(spark, tables_dir)) == sorted_rows(expected)
    latest = max(r[0] for r in expected if r[0])
    observable = [r for r in expected if r[0] and r[0] < latest]
    assert sorted_rows(cohort_jobs.monthly_churn_observable(spark, tables_dir)) == sorted_rows(observable)
