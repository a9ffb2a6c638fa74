"""Historical lifetime value: the plain sum of a customer's past sales.

No margin, discounting or forecast is applied.  Totals are exact decimal sums
(money is ``decimal(18,2)``), so results never depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.reference_sql import SALE_MONTHS_CTE
from cohortlens.operators.sales import customer_month_ltv, customer_months, customer_totals


def customer_ltv(lines: DataFrame) -> DataFrame:
    """Total sales per customer (NULL customer_id is one customer), highest first, NULL first."""
    return (
        lines.groupBy("customer_id")
        .agg(F.sum("sales").cast("decimal(28,2)").alias("ltv"))
        .orderBy(F.desc_nulls_first("ltv"))
    )


def customer_ltv_from_months(cm: DataFrame) -> DataFrame:
    """``customer_ltv`` over a customer-month table: the sum of a customer's monthly sums."""
    return (
        cm.groupBy("customer_id")
        .agg(F.sum("monthly_sales").cast("decimal(28,2)").alias("ltv"))
        .orderBy(F.desc_nulls_first("ltv"))
    )


def customer_ltv_by_cohort(lines: DataFrame) -> DataFrame:
    """Each customer's total sales beside their acquisition month; best first within a cohort."""
    return (
        customer_totals(lines)
        .select("customer_id", "acquisition_month", F.col("ltv").cast("decimal(28,2)").alias("ltv"))
        .orderBy(F.asc_nulls_last("acquisition_month"), F.desc_nulls_first("ltv"))
    )


def cohort_ltv_summary(lines: DataFrame) -> DataFrame:
    """Per cohort: mean and total customer LTV and the number of customers (NULL-LTV ones included)."""
    return _summarize_cohorts(customer_totals(lines))


def cohort_ltv_summary_from_months(cm: DataFrame) -> DataFrame:
    """``cohort_ltv_summary`` over a customer-month table (the cohort is the earliest month)."""
    totals = cm.groupBy("customer_id").agg(
        F.sum("monthly_sales").alias("ltv"), F.min("order_month").alias("acquisition_month")
    )
    return _summarize_cohorts(totals)


def _summarize_cohorts(totals: DataFrame) -> DataFrame:
    return (
        totals.groupBy("acquisition_month")
        .agg(
            F.try_divide(F.sum("ltv").cast("double"), F.count("ltv").cast("double")).alias("avg_ltv_per_cohort"),
            F.sum("ltv").cast("decimal(38,2)").alias("total_ltv_per_cohort"),
            F.count(F.lit(1)).alias("client_in_cohort"),
        )
        .orderBy(F.asc_nulls_last("acquisition_month"))
    )


def customer_monthly_sales(lines: DataFrame) -> DataFrame:
    """Sales per customer and sale month (NULL customer and NULL month each one value)."""
    return (
        customer_months(lines)
        .select("customer_id", "order_month", F.col("monthly_sales").cast("decimal(28,2)").alias("monthly_sales"))
        .orderBy(F.asc_nulls_last("customer_id"), F.asc_nulls_last("order_month"))
    )


def customer_cumulative_ltv(lines: DataFrame) -> DataFrame:
    """Running LTV of each customer at each month they bought (NULL month last)."""
    return (
        customer_month_ltv(lines)
        .select(
            "customer_id",
            "order_month",
            F.col("monthly_sales").cast("decimal(28,2)").alias("monthly_sales"),
            F.col("cumulative_ltv").cast("decimal(38,2)").alias("cumulative_ltv"),
        )
        .orderBy(F.asc_nulls_last("customer_id"), F.asc_nulls_last("order_month"))
    )


CUSTOMER_LTV_SQL = """
SELECT customer_id, sum(sales)::DECIMAL(28,2) AS ltv FROM order_lines
GROUP BY customer_id ORDER BY ltv DESC NULLS FIRST
"""

CUSTOMER_LTV_BY_COHORT_SQL = f"""
WITH {SALE_MONTHS_CTE}
SELECT customer_id, min(order_month) AS acquisition_month, sum(sales)::DECIMAL(28,2) AS ltv
FROM sale_months GROUP BY customer_id
ORDER BY acquisition_month ASC NULLS LAST, ltv DESC NULLS FIRST
"""

COHORT_LTV_SUMMARY_SQL = f"""
SELECT acquisition_month, sum(ltv)::DOUBLE / nullif(count(ltv), 0) AS avg_ltv_per_cohort,
       sum(ltv)::DECIMAL(38,2) AS total_ltv_per_cohort, count(*)::BIGINT AS client_in_cohort
FROM ({CUSTOMER_LTV_BY_COHORT_SQL}) c
GROUP BY acquisition_month ORDER BY acquisition_month ASC NULLS LAST
"""

CUSTOMER_MONTHLY_SALES_SQL = f"""
WITH {SALE_MONTHS_CTE}
SELECT customer_id, order_month, sum(sales)::DECIMAL(28,2) AS monthly_sales
FROM sale_months GROUP BY customer_id, order_month
ORDER BY customer_id ASC NULLS LAST, order_month ASC NULLS LAST
"""

CUSTOMER_CUMULATIVE_LTV_SQL = f"""
WITH {SALE_MONTHS_CTE},
cm AS (SELECT customer_id, order_month, sum(sales) AS monthly_sales FROM sale_months GROUP BY ALL)
SELECT customer_id, order_month, monthly_sales::DECIMAL(28,2) AS monthly_sales,
       sum(monthly_sales) OVER (PARTITION BY customer_id ORDER BY order_month ASC NULLS LAST
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38,2) AS cumulative_ltv
FROM cm ORDER BY customer_id ASC NULLS LAST, order_month ASC NULLS LAST
"""
