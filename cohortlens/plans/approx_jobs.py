"""Jobs for the approximate and sampled answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import approx
from cohortlens.operators.cohorts import sort_by_cohort
from cohortlens.sources import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def approx_monthly_active_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_monthly_active_clients(_lines(spark, tables_dir)).orderBy("order_month")


def approx_cohort_active_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_by_cohort(approx.approx_cohort_active_clients(_lines(spark, tables_dir)))


def approx_ltv_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_ltv_quantiles(_lines(spark, tables_dir))


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_customers(_lines(spark, tables_dir))


def sampled_cohort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_by_cohort(approx.sampled_cohort_report(_lines(spark, tables_dir)))
