"""Jobs for the cohort, churn and lifetime-value results over ``order_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import churn, cohorts, ltv
from cohortlens.operators.sales import customer_months as reduce_to_customer_months
from cohortlens.plans.io import build_table, output_location
from cohortlens.sources import read_table

SUITE_REPORTS = ("cohort_report", "monthly_churn", "customer_ltv", "cohort_ltv_summary")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def cohort_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the cohort-by-month report, store it as a table and return it.

    ``output_dir`` itself is the table.  A rerun after a stop builds it whole, and
    a rerun after a finished run returns it as it is.
    """
    report = cohorts.cohort_report(_lines(spark, tables_dir))
    return cohorts.sort_by_cohort(build_table(report, output_location(spark, "cohort_report", output_dir)))


def cohort_cumulative_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.sort_by_cohort(cohorts.cohort_cumulative_ltv(_lines(spark, tables_dir)))


def cohort_active_ltv_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.sort_by_cohort(cohorts.cohort_active_ltv_sum(_lines(spark, tables_dir)))


def cohort_retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.sort_by_cohort(cohorts.cohort_retention_matrix(_lines(spark, tables_dir)))


def cohort_individual_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.sort_by_cohort(cohorts.cohort_individual_churn(_lines(spark, tables_dir)))


def cohort_revenue_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.sort_by_cohort(cohorts.cohort_revenue_retention(_lines(spark, tables_dir)))


def customer_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.sort_by_cohort(cohorts.customer_survival_curve(_lines(spark, tables_dir)), "k")


def cohort_retention_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.sort_by_cohort(cohorts.cohort_retention_projection(_lines(spark, tables_dir)))


def monthly_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.monthly_churn(_lines(spark, tables_dir)).orderBy("order_month")


def monthly_churn_observable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.monthly_churn(_lines(spark, tables_dir), observable_only=True).orderBy("order_month")


def monthly_returns_by_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.monthly_returns_by_row(_lines(spark, tables_dir)).orderBy(F.asc_nulls_last("order_month"))


def customer_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.distinct_customer_months(_lines(spark, tables_dir)).orderBy(
        F.asc_nulls_last("customer_id"), F.asc_nulls_last("order_month")
    )


def next_calendar_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.next_calendar_month(_lines(spark, tables_dir))


def returned_next_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.returned_next_month(_lines(spark, tables_dir))


def customer_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ltv.customer_ltv(_lines(spark, tables_dir))


def customer_ltv_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ltv.customer_ltv_by_cohort(_lines(spark, tables_dir))


def cohort_ltv_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ltv.cohort_ltv_summary(_lines(spark, tables_dir))


def customer_cumulative_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ltv.customer_cumulative_ltv(_lines(spark, tables_dir))


def customer_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ltv.customer_monthly_sales(_lines(spark, tables_dir))


def cohort_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.sort_by_cohort(cohorts.cohort_monthly_sales(_lines(spark, tables_dir)))


def cohort_active_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.sort_by_cohort(cohorts.cohort_active_clients(_lines(spark, tables_dir)), "order_month")


def cohort_sales_and_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.sort_by_cohort(cohorts.cohort_sales_and_activity(_lines(spark, tables_dir)))


def cohort_next_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.sort_by_cohort(cohorts.cohort_next_active(_lines(spark, tables_dir)))


def cohort_churn_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.sort_by_cohort(cohorts.cohort_churn_retention(_lines(spark, tables_dir)))


def cohort_active_ltv_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.sort_by_cohort(cohorts.cohort_active_ltv_avg(_lines(spark, tables_dir)))


def cohort_report_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.sort_by_cohort(cohorts.cohort_report_calendar(_lines(spark, tables_dir)))


def suite_reports(months: DataFrame) -> dict[str, DataFrame]:
    """The suite's reports, each derived from a customer-month table alone."""
    return {
        "cohort_report": cohorts.cohort_report_from_months(months),
        "monthly_churn": churn.monthly_churn_from_months(months),
        "customer_ltv": ltv.customer_ltv_from_months(months),
        "cohort_ltv_summary": ltv.cohort_ltv_summary_from_months(months),
    }


def run_cohort_suite(
    spark: SparkSession, lines: DataFrame, output_dir: str | None = None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Scan the sale lines once and store the headline reports derived from that one scan.

    The lines are reduced to the customer-month table (one row per customer
    and sale month, with map-side partial aggregation), which is written to
    ``<out>/customer_months`` and read back.  The cohort report, monthly
    churn, customer LTV and cohort LTV summary are then computed from the
    stored table and written beside it.  The raw lines are read by one job
    only, and the written table also ends their lineage: a lost executor
    while the reports run recomputes from the stored customer months, never
    from the lines.

    Returns one row per stored table (``output``, ``rows``) and the stored
    tables by name.
    """
    base = output_location(spark, "cohort_suite", output_dir)
    months = reduce_to_customer_months(lines)
    stored_months = build_table(months, f"{base}/customer_months")
    derived = suite_reports(stored_months)
    stored = {"customer_months": stored_months}
    for name in SUITE_REPORTS:
        stored[name] = build_table(derived[name], f"{base}/{name}")
    counts = None
    for name, table in stored.items():
        row = table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts, stored


def cohort_suite(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    return run_cohort_suite(spark, _lines(spark, tables_dir), output_dir)[0]
