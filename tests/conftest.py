"""Shared fixtures: one local Spark session and small hand-built sales tables."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from cohortlens.sources import ORDER_LINES_SCHEMA


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table exports."""
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("cohortlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="cohortlens-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def order_lines_rows(spark, rows, **extra_defaults):
    """Build an order_lines frame from (row_id, customer_id, order_date, sales) tuples.

    Columns not given are NULL, except the ones the table promises to fill.
    ``rows`` may also hold dicts for full control over every column.
    """
    names = [f.name for f in ORDER_LINES_SCHEMA.fields]
    out = []
    for r in rows:
        if isinstance(r, dict):
            d = dict(r)
        else:
            row_id, customer_id, order_date, sales = r
            d = {"row_id": row_id, "customer_id": customer_id, "order_date": order_date, "sales": sales}
        if isinstance(d.get("sales"), (int, float, str)):
            d["sales"] = Decimal(str(d["sales"]))
        d.setdefault("order_id", f"ORD-{d['row_id']}")
        for k, v in extra_defaults.items():
            d.setdefault(k, v)
        out.append(tuple(d.get(n) for n in names))
    return spark.createDataFrame(out, ORDER_LINES_SCHEMA)


# Core-semantics sales: ties, a leap day, a skipped month, refunds and year ends.
CORE_ROWS = [
    (1, 1, "01/05/2020", "100.00"),
    (2, 1, "01/05/2020", "50.00"),
    (3, 1, "02/29/2020", "30.00"),
    (4, 1, "04/10/2020", "20.00"),
    (5, 1, "02/01/2021", "5.00"),
    (6, 2, "1/31/2020", "200.00"),
    (7, 2, "04/01/2020", "40.00"),
    (8, 3, "01/15/2020", "10.00"),
    (9, 4, "02/01/2020", "60.00"),
    (10, 4, "03/31/2020", "-15.00"),
    (11, 5, "12/31/2020", "80.00"),
    (12, 5, "01/01/2021", "25.00"),
]

# Sales with a missing date, a missing amount and a missing customer.
NULL_ROWS = [
    (1, 1, "01/10/2020", "10.00"),
    (2, 1, None, "5.00"),
    (3, 2, "01/20/2020", None),
    (4, None, "03/05/2020", "7.00"),
    (5, None, "04/05/2020", "3.00"),
]


@pytest.fixture
def core_lines(spark):
    return order_lines_rows(spark, CORE_ROWS)


@pytest.fixture
def null_lines(spark):
    return order_lines_rows(spark, [(a, b, c, d) for a, b, c, d in NULL_ROWS])
