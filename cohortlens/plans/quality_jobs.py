"""Jobs for repeats, rule violations, lateness and key skew in the sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import quality
from cohortlens.plans.io import build_table, output_location, report
from cohortlens.sources import read_table


def run_order_lines_dedup(
    spark: SparkSession, lines: DataFrame, output_dir: str | None = None
) -> tuple[DataFrame, dict[str, int]]:
    """Store one copy of each line; report rows read and rows dropped."""
    path = output_location(spark, "order_lines_dedup", output_dir)
    deduped = quality.drop_exact_repeats(lines)
    stored = build_table(deduped, path)
    read_n, kept_n = lines.count(), stored.count()
    return stored, report("order_lines_dedup", rows_read=read_n, rows_dropped=read_n - kept_n)


def order_lines_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_order_lines_dedup(spark, read_table(spark, tables_dir, "order_lines"))[0]


def run_order_line_validation(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write the violations table and a per-rule summary beside it; return both."""
    base = output_location(spark, "order_line_validation", output_dir)
    violations = quality.line_violations(
        read_table(spark, tables_dir, "order_lines"),
        read_table(spark, tables_dir, "accounts"),
        read_table(spark, tables_dir, "products"),
    )
    stored = build_table(violations, f"{base}/violations")
    summary = quality.violation_summary(stored)
    return stored, build_table(summary, f"{base}/summary")


def order_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_order_line_validation(spark, tables_dir)[0]


def late_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_load_report(read_table(spark, tables_dir, "order_lines"))


def top_customers_by_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.top_customers_by_lines(read_table(spark, tables_dir, "order_lines")).orderBy("rank")


def unmatched_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_customers(
        read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "accounts")
    )


def customer_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.customer_name_mismatch(
        read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "accounts")
    ).orderBy("customer_id", F.asc_nulls_last("customer_name"))
