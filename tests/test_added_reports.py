"""Calendar-filled cohort report, churn by account segment and net revenue retention on hand-built sales."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from cohortlens.operators import revenue
from cohortlens.sources import ACCOUNTS_SCHEMA


def test_net_revenue_retention(core_lines):
    got = {r.order_month: r for r in revenue.monthly_net_revenue_retention(core_lines).collect()}
    # Only months whose year-earlier base exists and that are not after the latest sale month.
    assert sorted(got) == [date(2021, 1, 1), date(2021, 2, 1)]
    jan = got[date(2021, 1, 1)]
    assert (jan.base_customers, jan.retained_customers) == (3, 0)
    assert jan.base_revenue == Decimal("360.00") and jan.retained_revenue == Decimal("0.00")
    assert jan.net_revenue_retention == 0.0
    feb = got[date(2021, 2, 1)]
    assert (feb.base_customers, feb.retained_customers) == (2, 1)
    assert feb.net_revenue_retention == pytest.approx(5 / 90)


def test_segment_churn(spark, core_lines):
    created = datetime(2019, 1, 1)
    accounts = spark.createDataFrame(
        [
            (1, "Acme", "Tech", "SMB ", "DE", " EMEA", "active", created, created),
            (2, "Brightline", "Retail", "SMB", "FR", "EMEA", "active", created, created),
        ],
        ACCOUNTS_SCHEMA,
    )
    got = {
        (r.segment, r.region, r.order_month): r
        for r in revenue.segment_churn_by_month(core_lines, accounts).collect()
    }
    jan, feb = date(2020, 1, 1), date(2020, 2, 1)
    smb_jan = got[("SMB", "EMEA", jan)]
    assert (smb_jan.active_clients, smb_jan.clients_returned_next_month, smb_jan.churn_rate_pct) == (
        2,
        1,
        Decimal("50.00"),
    )
    # Customers missing from the master form the NULL segment.
    assert got[(None, None, jan)].churn_rate_pct == Decimal("100.00")
    assert got[(None, None, feb)].clients_returned_next_month == 1
    # The latest month (February 2021) is not reported.
    assert all(m < date(2021, 2, 1) for (_, _, m) in got)
