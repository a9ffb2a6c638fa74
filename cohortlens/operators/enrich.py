"""Row-level enrichment: each sale with its customer's cohort, its order rank and the month before.

These are the only results that keep one row per sale line and need the
customer's other lines, so they use the skew-proof sequencing operator
instead of a per-customer window (see ``operators.sequence``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_of
from cohortlens.operators.reference_sql import SALE_MONTHS_CTE
from cohortlens.operators.sales import with_sale_month
from cohortlens.operators.sequence import sequence_within_groups

ENRICHED_COLUMNS = ["row_id", "customer_id", "order_date", "order_month", "acquisition_month", "order_rank", "sales"]


def _sequenced(lines: DataFrame, *carried: str) -> DataFrame:
    """Lines in order within their customer, with the ``carried`` columns; others need not be moved and sorted."""
    dated = with_sale_month(lines.select("row_id", "customer_id", "order_date", *carried)).drop("order_date")
    return sequence_within_groups(
        dated,
        group="customer_id",
        order=[("sale_date", True), ("row_id", True)],
        first_of="sale_date",
        previous_of="order_month",
    )


def enriched_sales(lines: DataFrame) -> DataFrame:
    """Each sale with its month, its customer's acquisition month and its order rank.

    ``order_rank`` numbers a customer's lines 1..n by sale date (missing dates
    last), ties broken by ``row_id``; ``acquisition_month`` is the month of
    the customer's earliest sale date.  Rows with a NULL customer_id are one
    customer.
    """
    return _sequenced(lines, "sales").select(
        "row_id",
        "customer_id",
        F.col("sale_date").alias("order_date"),
        "order_month",
        month_of("seq_first").alias("acquisition_month"),
        F.col("seq_rank").alias("order_rank"),
        "sales",
    )


def enriched_view(lines: DataFrame) -> DataFrame:
    """``enriched_sales`` without the amount: the cohort and rank columns only."""
    return enriched_sales(lines).drop("sales")


def order_acquisition(lines: DataFrame) -> DataFrame:
    """Each sale tagged with its customer's first sale date and month and its order rank.

    The same numbering as ``enriched_sales``; ``acquisition_date`` is the
    customer's earliest valid sale date.
    """
    return _sequenced(lines).select(
        "row_id",
        "customer_id",
        F.col("sale_date").alias("order_date"),
        "order_month",
        F.col("seq_first").alias("acquisition_date"),
        month_of("seq_first").alias("acquisition_month"),
        F.col("seq_rank").alias("order_rank"),
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under a stable view name, replacing an earlier definition, and read it back."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def previous_order_month(lines: DataFrame) -> DataFrame:
    """Per sale, the month of the same customer's preceding sale (NULL for the first).

    Lines are ordered by month with missing months last; lines of one month
    are neighbours, so later lines of a month report that same month.  The
    result is sorted by customer and month, missing ones last.
    """
    return _sequenced(lines).select("customer_id", "order_month", F.col("seq_previous").alias("previous_month"))


ENRICHED_SALES_SQL = f"""
WITH {SALE_MONTHS_CTE}
SELECT row_id, customer_id, sale_date AS order_date, order_month,
       date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::DATE AS acquisition_month,
       row_number() OVER (PARTITION BY customer_id ORDER BY sale_date ASC NULLS LAST, row_id) AS order_rank,
       sales
FROM sale_months
"""

ENRICHED_VIEW_SQL = f"""
WITH {SALE_MONTHS_CTE}
SELECT row_id, customer_id, sale_date AS order_date, order_month,
       date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::DATE AS acquisition_month,
       row_number() OVER (PARTITION BY customer_id ORDER BY sale_date ASC NULLS LAST, row_id) AS order_rank
FROM sale_months
"""

ORDER_ACQUISITION_SQL = f"""
WITH {SALE_MONTHS_CTE}
SELECT row_id, customer_id, sale_date AS order_date, order_month,
       min(sale_date) OVER (PARTITION BY customer_id) AS acquisition_date,
       date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::DATE AS acquisition_month,
       row_number() OVER (PARTITION BY customer_id ORDER BY sale_date ASC NULLS LAST, row_id) AS order_rank
FROM sale_months
"""

PREVIOUS_ORDER_MONTH_SQL = f"""
WITH {SALE_MONTHS_CTE}
SELECT customer_id, order_month,
       lag(order_month) OVER (PARTITION BY customer_id ORDER BY order_month ASC NULLS LAST, sale_date, row_id)
           AS previous_month
FROM sale_months
ORDER BY customer_id ASC NULLS LAST, order_month ASC NULLS LAST
"""
