"""Calendar-month churn: who bought this month and again the next calendar month.

The monthly results work on distinct customer months.  "Returned" means the
customer also has a sale in the literal next calendar month, found with a
``lead`` over the customer's months (at most one row per calendar month per
customer), not with a self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.reference_sql import SALE_MONTHS_CTE
from cohortlens.operators.sales import customer_months, with_sale_month


def rounded_pct(part: str, whole: str) -> Column:
    """round(100 * part / whole, 2) for non-negative counts, halves away from zero.

    Computed exactly on integers - floor((20000 * part + whole) / (2 * whole))
    hundredths - so no floating-point or decimal-scale rounding can move a half.
    """
    hundredths = F.expr(f"({part} * 20000 + {whole}) div (2 * {whole})")
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")


def returns_by_customer_month(lines: DataFrame) -> DataFrame:
    """Customer months flagged ``returned`` when the same known customer buys the next calendar month."""
    return flag_returns(customer_months(lines))


def flag_returns(cm: DataFrame) -> DataFrame:
    """Flag each row of a customer-month table ``returned`` as in ``returns_by_customer_month``."""
    by_customer = Window.partitionBy("customer_id").orderBy(F.asc_nulls_last("order_month"))
    nxt = F.lead("order_month").over(by_customer)
    returned = (
        F.col("customer_id").isNotNull()
        & F.col("order_month").isNotNull()
        & F.coalesce(nxt == F.add_months("order_month", 1), F.lit(False))
    )
    return cm.withColumn("returned", returned)


def monthly_churn(lines: DataFrame, observable_only: bool = False) -> DataFrame:
    """Per month: active customers, those returning next month, the difference and its percentage.

    With ``observable_only`` undated lines are ignored and the latest month,
    whose next month has no data yet, gives no row.
    """
    return monthly_churn_from_months(customer_months(lines), observable_only)


def monthly_churn_from_months(cm: DataFrame, observable_only: bool = False) -> DataFrame:
    """``monthly_churn`` over an already reduced customer-month table."""
    cm = flag_returns(cm)
    if observable_only:
        cm = cm.where(F.col("order_month").isNotNull())
    out = (
        cm.groupBy("order_month")
        .agg(F.count(F.lit(1)).alias("active_clients"), F.sum(F.col("returned").cast("long")).alias("clients_returned_next_month"))
        .withColumn("churn_clients", F.col("active_clients") - F.col("clients_returned_next_month"))
        .withColumn("churn_rate_pct", rounded_pct("churn_clients", "active_clients"))
    )
    if observable_only:
        # One row per calendar month, so a window over the whole result stays
        # small and the latest month needs no second pass over the lines.
        latest = F.max("order_month").over(Window.partitionBy())
        out = out.withColumn("_latest", latest).where(F.col("order_month") < F.col("_latest")).drop("_latest")
    return out


def monthly_returns_by_row(lines: DataFrame) -> DataFrame:
    """Per month: distinct known buyers, and the sale rows whose customer returns next month.

    ``returned_rows`` counts rows (repeats included) and so may exceed
    ``active_clients``; it is the customer-month line count times the flag.
    """
    return returns_by_customer_month(lines).groupBy("order_month").agg(
        F.count("customer_id").alias("active_clients"),
        F.sum(F.when(F.col("returned"), F.col("lines")).otherwise(F.lit(0))).cast("long").alias("returned_rows"),
    )


def distinct_customer_months(lines: DataFrame) -> DataFrame:
    """Distinct (customer_id, order_month) pairs, NULLs kept as values."""
    return customer_months(lines).select("customer_id", "order_month")


def next_calendar_month(lines: DataFrame) -> DataFrame:
    """Per sale row: its month and the calendar month after it."""
    return with_sale_month(lines).select(
        "customer_id", "order_month", F.add_months("order_month", 1).alias("next_month")
    )


def returned_next_month(lines: DataFrame) -> DataFrame:
    """Per sale row: 1 if its (known) customer also buys in the next calendar month, else 0.

    The flag is computed once per customer month and joined back to the rows
    on (customer_id, order_month).  Both keys may be NULL, so the join uses a
    null-safe key; a customer holding a large share of rows is split across
    tasks by adaptive skew-join handling, since the other side has one row
    per key.
    """
    flags = returns_by_customer_month(lines).select(
        F.col("customer_id").alias("f_customer"), F.col("order_month").alias("f_month"), "returned"
    )
    rows = with_sale_month(lines.select("customer_id", "order_date"))
    joined = rows.join(
        flags,
        F.col("customer_id").eqNullSafe(F.col("f_customer")) & F.col("order_month").eqNullSafe(F.col("f_month")),
        "left",
    )
    return joined.select(
        "customer_id",
        F.col("order_month").alias("current_month"),
        F.add_months("order_month", 1).alias("next_month"),
        F.coalesce(F.col("returned"), F.lit(False)).cast("int").alias("returned_next_month"),
    )


MONTHLY_RETURNS_BY_ROW_SQL = f"""
WITH {SALE_MONTHS_CTE},
pairs AS (SELECT DISTINCT customer_id, order_month FROM sale_months WHERE customer_id IS NOT NULL)
SELECT s.order_month, count(DISTINCT s.customer_id)::BIGINT AS active_clients,
       sum(CASE WHEN EXISTS (SELECT 1 FROM pairs q WHERE q.customer_id = s.customer_id
                             AND q.order_month = (s.order_month + INTERVAL 1 MONTH)::DATE) THEN 1 ELSE 0 END)::BIGINT
           AS returned_rows
FROM sale_months s GROUP BY s.order_month ORDER BY s.order_month ASC NULLS LAST
"""

CUSTOMER_MONTHS_SQL = f"""
WITH {SALE_MONTHS_CTE}
SELECT DISTINCT customer_id, order_month FROM sale_months
ORDER BY customer_id ASC NULLS LAST, order_month ASC NULLS LAST
"""

NEXT_CALENDAR_MONTH_SQL = f"""
WITH {SALE_MONTHS_CTE}
SELECT customer_id, order_month, (order_month + INTERVAL 1 MONTH)::DATE AS next_month FROM sale_months
"""
