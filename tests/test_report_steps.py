"""The intermediate results that build up to the cohort report, and the date steps before them."""

import os
from datetime import date

import pytest

from cohortlens.operators import churn, enrich, prepare
from cohortlens.plans import prepare_jobs
from cohortlens.sources import read_table
from tests.oracle import assert_matches

DATE_CASES = [
    (prepare_jobs.parse_order_date, prepare.PARSE_ORDER_DATE_SQL),
    (prepare_jobs.null_date_count, prepare.NULL_DATE_COUNT_SQL),
    (prepare_jobs.derive_order_month, prepare.DERIVE_ORDER_MONTH_SQL),
]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", DATE_CASES, ids=[c[0].__name__ for c in DATE_CASES])
def test_date_steps_match_sql(spark, data_root, name, job, sql):
    tables = os.path.join(data_root, name)
    assert_matches(job(spark, tables), tables, sql)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_order_acquisition_matches_sql(spark, data_root, name):
    tables = os.path.join(data_root, name)
    lines = read_table(spark, tables, "order_lines")
    assert_matches(enrich.order_acquisition(lines), tables, enrich.ORDER_ACQUISITION_SQL)


JAN, FEB, MAR, DEC = (date(2020, m, 1) for m in (1, 2, 3, 12))


def test_returns_by_hand(core_lines, null_lines):
    rows = lambda df: sorted((r.customer_id or 0, str(r.current_month), str(r.next_month), r.returned_next_month) for r in churn.returned_next_month(df).collect())
    assert rows(core_lines) == [
        (1, "2020-01-01", "2020-02-01", 1), (1, "2020-01-01", "2020-02-01", 1), (1, "2020-02-01", "2020-03-01", 0),
        (1, "2020-04-01", "2020-05-01", 0), (1, "2021-02-01", "2021-03-01", 0), (2, "2020-01-01", "2020-02-01", 0),
        (2, "2020-04-01", "2020-05-01", 0), (3, "2020-01-01", "2020-02-01", 0), (4, "2020-02-01", "2020-03-01", 1),
        (4, "2020-03-01", "2020-04-01", 0), (5, "2020-12-01", "2021-01-01", 1), (5, "2021-01-01", "2021-02-01", 0),
    ]
    # A missing customer never returns, and an undated line has no next month.
    assert rows(null_lines) == [
        (0, "2020-03-01", "2020-04-01", 0), (0, "2020-04-01", "2020-05-01", 0), (1, "2020-01-01", "2020-02-01", 0),
        (1, "None", "None", 0), (2, "2020-01-01", "2020-02-01", 0),
    ]
