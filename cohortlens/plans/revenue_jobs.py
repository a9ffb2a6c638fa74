"""Jobs for revenue, segment and customer-profile reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import revenue
from cohortlens.sources import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def region_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.region_monthly_revenue(_t(spark, tables_dir, "order_lines"))


def revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_by_product(_t(spark, tables_dir, "order_lines"), _t(spark, tables_dir, "products"))


def customer_order_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.customer_order_stats(_t(spark, tables_dir, "order_lines"))


def ltv_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.ltv_by_segment(_t(spark, tables_dir, "order_lines"), _t(spark, tables_dir, "accounts"))


def cohort_retention_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.cohort_retention_by_segment(_t(spark, tables_dir, "order_lines"), _t(spark, tables_dir, "accounts"))


def product_mix_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.product_mix_by_cohort(_t(spark, tables_dir, "order_lines"), _t(spark, tables_dir, "products"))


def purchase_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.purchase_intervals(_t(spark, tables_dir, "order_lines"))


def customer_reactivations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.customer_reactivations(_t(spark, tables_dir, "order_lines"))


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.rfm_scores(_t(spark, tables_dir, "order_lines"))


def segment_churn_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.segment_churn_by_month(
        _t(spark, tables_dir, "order_lines"), _t(spark, tables_dir, "accounts")
    ).orderBy(F.asc_nulls_last("segment"), F.asc_nulls_last("region"), "order_month")


def monthly_net_revenue_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_net_revenue_retention(_t(spark, tables_dir, "order_lines")).orderBy("order_month")
