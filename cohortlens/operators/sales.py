"""Shared sale-line frames: parsed dates and the customer-month table.

Every cohort, churn and lifetime-value result in the package is derived from
``customer_months`` - one row per customer and sale month - rather than from
raw lines.  The grouping runs with map-side partial aggregation, so even a
customer holding a third of all lines reaches the shuffle as at most one row
per month per map task, and the per-customer windows that follow see at most
one row per calendar month.  No per-customer task ever holds raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_index, month_of, sale_date

# Rows with a NULL customer_id act as one customer: Spark's grouping and window
# partitioning put all NULL keys in one group, which is the behaviour we want.


def with_sale_month(lines: DataFrame, text_col: str = "order_date") -> DataFrame:
    """Add ``sale_date`` (lenient parse of the order-date text) and ``order_month``."""
    return lines.withColumn("sale_date", sale_date(text_col)).withColumn("order_month", month_of("sale_date"))


def customer_months(lines: DataFrame) -> DataFrame:
    """One row per (customer_id, order_month) over all lines, NULLs as values.

    Columns: customer_id, order_month, monthly_sales (sum, NULLs skipped), lines.
    """
    return (
        with_sale_month(lines.select("customer_id", "order_date", "sales"))
        .groupBy("customer_id", "order_month")
        .agg(F.sum("sales").alias("monthly_sales"), F.count(F.lit(1)).alias("lines"))
    )


def customer_month_ltv(lines: DataFrame) -> DataFrame:
    """Customer months of ``lines`` with cohort, month index and running LTV (see ``with_running_ltv``)."""
    return with_running_ltv(customer_months(lines))


def with_running_ltv(cm: DataFrame) -> DataFrame:
    """Customer months with the customer's cohort, month index and running LTV.

    ``acquisition_month`` is the customer's earliest sale month, ``cumulative_ltv``
    the sum of monthly sales up to and including the month (a NULL month sorts
    last, so it carries the customer's total).  One window, partitioned by
    customer over at most one row per calendar month.
    """
    by_customer = (
        Window.partitionBy("customer_id")
        .orderBy(F.asc_nulls_last("order_month"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        cm.withColumn("acquisition_month", F.min("order_month").over(by_customer))
        .withColumn("cumulative_ltv", F.sum("monthly_sales").over(by_customer))
        .withColumn("month_index", month_index("order_month", "acquisition_month"))
    )


def customer_totals(lines: DataFrame) -> DataFrame:
    """One row per customer: ltv (sum of sales), acquisition_month, lines, first/last sale date."""
    return (
        with_sale_month(lines.select("customer_id", "order_date", "sales"))
        .groupBy("customer_id")
        .agg(
            F.sum("sales").alias("ltv"),
            F.min("order_month").alias("acquisition_month"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def known_customer_months(lines: DataFrame) -> DataFrame:
    """Customer months of lines with a known customer and a valid date (no cohort columns)."""
    return (
        with_sale_month(lines.select("customer_id", "order_date", "sales"))
        .where(F.col("customer_id").isNotNull() & F.col("order_month").isNotNull())
        .groupBy("customer_id", "order_month")
        .agg(F.sum("sales").alias("monthly_sales"), F.count(F.lit(1)).alias("lines"))
    )


def dated_customer_months(lines: DataFrame) -> DataFrame:
    """Customer months restricted to known customers and valid dates, with cohort and index.

    The base of the retention, survival and reactivation reports, which ignore
    lines without a customer or a valid date.
    """
    cm = known_customer_months(lines)
    whole = Window.partitionBy("customer_id")
    return cm.withColumn("acquisition_month", F.min("order_month").over(whole)).withColumn(
        "month_index", month_index("order_month", "acquisition_month")
    )
