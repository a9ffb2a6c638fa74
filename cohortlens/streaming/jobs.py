"""Streaming jobs over the sale lines and the account change feed.

Each ``run_*`` function processes everything available in its source and
stops (``availableNow``); calling it again with the same ``output_dir``
resumes from the saved progress, so new files are processed exactly once.
The ``stream_*`` functions run a job over a table export and return its
result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_of, sale_date
from cohortlens.operators.cohorts import REPORT_COLUMNS, cohort_report_from_months
from cohortlens.operators.prepare import date_text_outcome
from cohortlens.plans.account_jobs import create_account_table, current_accounts, merge_account_changes
from cohortlens.plans.io import output_location
from cohortlens.sources import read_table
from cohortlens.streaming.sources import StreamSource, read_batches, read_stream, run_available, write_batch
from cohortlens.streaming.tables import is_committed, path_exists, read_keyed, upsert_by_key

CLEAN_COLUMNS = ["row_id", "customer_id", "order_date_clean", "order_month", "sales", "loaded_at"]
DEDUP_COLUMNS = ["row_id", "order_id", "order_date", "customer_id", "product", "sales", "loaded_at"]


def _lines(spark: SparkSession, tables_dir: str) -> StreamSource:
    return StreamSource.table_export(spark, tables_dir, "order_lines")


# --- sale-date cleaning -------------------------------------------------------


def run_sales_clean(spark: SparkSession, source: StreamSource, output_dir: str) -> None:
    """Split streamed lines into clean rows and quarantined rows, each batch written once."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        outcome = date_text_outcome()
        clean = (
            batch.where(outcome == "clean")
            .withColumn("order_date_clean", sale_date("order_date"))
            .withColumn("order_month", month_of("order_date_clean"))
            .select(*CLEAN_COLUMNS)
        )
        quarantine = batch.where(outcome != "clean").withColumn("reason", outcome)
        write_batch(clean, f"{output_dir}/clean", batch_id)
        write_batch(quarantine, f"{output_dir}/quarantine", batch_id)

    run_available(read_stream(spark, source).writeStream.foreachBatch(each_batch), f"{output_dir}/_progress")


def stream_sales_clean(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_location(spark, "stream_sales_clean", output_dir)
    run_sales_clean(spark, _lines(spark, tables_dir), out)
    return read_batches(spark, f"{out}/clean").select(*CLEAN_COLUMNS)


# --- re-load removal ----------------------------------------------------------


def run_dedup_lines(
    spark: SparkSession, source: StreamSource, output_dir: str, forget_after: str | None = None
) -> None:
    """Emit each row_id once; seen ids live in the stream's state store across restarts.

    By default every seen id is kept, so a repeat is dropped however late it
    arrives; the state then grows with the number of distinct ids.  With
    ``forget_after`` (an interval such as ``"90 days"``) an id is kept only
    until the ``loaded_at`` watermark has passed its first arrival by that
    much: the state stays bounded, and a repeat loaded later than that is
    emitted again.
    """
    stream = read_stream(spark, source)
    if forget_after is None:
        deduped = stream.dropDuplicates(["row_id"])
    else:
        deduped = (
            stream.withColumn("_arrival", F.col("loaded_at").cast("timestamp"))
            .withWatermark("_arrival", forget_after)
            .dropDuplicatesWithinWatermark(["row_id"])
        )
    deduped = deduped.select(*DEDUP_COLUMNS)
    run_available(deduped.writeStream.format("parquet").option("path", f"{output_dir}/lines"), f"{output_dir}/_progress")


def stream_dedup_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_location(spark, "stream_dedup_lines", output_dir)
    run_dedup_lines(spark, _lines(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/lines")


# --- late arrivals ------------------------------------------------------------


def late_lines(lines: DataFrame, min_lag_days: int = 30) -> DataFrame:
    """Lines with a valid date loaded at least ``min_lag_days`` after the sale day began."""
    dated = lines.withColumn("sale_date", sale_date("order_date")).withColumn(
        "lag_days", F.datediff(F.to_date("loaded_at"), F.col("sale_date")).cast("long")
    )
    return dated.where(F.col("sale_date").isNotNull() & (F.col("lag_days") >= min_lag_days)).select(
        "row_id", "customer_id", "sale_date", "loaded_at", "lag_days", "sales"
    )


def run_late_lines(spark: SparkSession, source: StreamSource, output_dir: str) -> None:
    late = late_lines(read_stream(spark, source))
    run_available(late.writeStream.format("parquet").option("path", f"{output_dir}/late"), f"{output_dir}/_progress")


def stream_late_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_location(spark, "stream_late_lines", output_dir)
    run_late_lines(spark, _lines(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/late")


# --- first purchase events ----------------------------------------------------


def run_first_purchase(spark: SparkSession, source: StreamSource, output_dir: str) -> None:
    """One event per customer for its first arriving line (smallest loaded_at, then row_id)."""
    events_path = f"{output_dir}/events"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        firsts = (
            batch.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min(F.struct("loaded_at", "row_id", "customer_name")).alias("f"))
            .select("customer_id", "f.row_id", "f.loaded_at", "f.customer_name")
        )
        if path_exists(spark, events_path):
            # With a schema, a folder that holds no finished file yet is an empty table.
            events = spark.read.schema("customer_id long, batch_id long").parquet(events_path)
            seen = events.where(F.col("batch_id") < batch_id).select("customer_id")
            firsts = firsts.join(seen, "customer_id", "left_anti")
        write_batch(firsts, events_path, batch_id)

    run_available(read_stream(spark, source).writeStream.foreachBatch(each_batch), f"{output_dir}/_progress")


def stream_first_purchase(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_location(spark, "stream_first_purchase", output_dir)
    run_first_purchase(spark, _lines(spark, tables_dir), out)
    return read_batches(spark, f"{out}/events").select("customer_id", "row_id", "loaded_at", "customer_name")


# --- running aggregates kept in the state store ------------------------------


def _customer_month_state(spark: SparkSession, source: StreamSource) -> DataFrame:
    """Streaming customer-month aggregate: the state every cohort stream derives from."""
    lines = read_stream(spark, source).withColumn("order_month", month_of(sale_date("order_date")))
    return lines.groupBy("customer_id", "order_month").agg(
        F.sum("sales").alias("monthly_sales"), F.count(F.lit(1)).alias("lines")
    )


def _replace_result(result: DataFrame, path: str) -> None:
    result.write.mode("overwrite").parquet(path)


def run_monthly_activity(spark: SparkSession, source: StreamSource, output_dir: str) -> None:
    """Lines, sales and distinct buyers per sale month, including late lines of old months."""
    state = _customer_month_state(spark, source)

    def each_batch(snapshot: DataFrame, batch_id: int) -> None:
        result = (
            snapshot.where(F.col("order_month").isNotNull())
            .groupBy("order_month")
            .agg(
                F.sum("lines").cast("long").alias("lines"),
                F.sum("monthly_sales").cast("decimal(28,2)").alias("sales_total"),
                F.count("customer_id").alias("active_clients"),
            )
        )
        _replace_result(result, f"{output_dir}/result")

    run_available(state.writeStream.outputMode("complete").foreachBatch(each_batch), f"{output_dir}/_progress")


def stream_monthly_activity(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_location(spark, "stream_monthly_activity", output_dir)
    run_monthly_activity(spark, _lines(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/result")


def run_cohort_report(spark: SparkSession, source: StreamSource, output_dir: str) -> None:
    """Recompute the cohort report from the customer-month state after every batch.

    A late line with an earlier date changes its customer's cohort in the
    state, and the replaced report reflects it.
    """
    state = _customer_month_state(spark, source)

    def each_batch(snapshot: DataFrame, batch_id: int) -> None:
        _replace_result(cohort_report_from_months(snapshot), f"{output_dir}/report")

    run_available(state.writeStream.outputMode("complete").foreachBatch(each_batch), f"{output_dir}/_progress")


def stream_cohort_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_location(spark, "stream_cohort_report", output_dir)
    run_cohort_report(spark, _lines(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/report").select(*REPORT_COLUMNS)


def run_cohort_sizes(spark: SparkSession, source: StreamSource, output_dir: str) -> None:
    """New customers per acquisition month, kept current as earlier sales arrive late."""
    dated = (
        read_stream(spark, source)
        .withColumn("order_month", month_of(sale_date("order_date")))
        .where(F.col("customer_id").isNotNull() & F.col("order_month").isNotNull())
    )
    firsts = dated.groupBy("customer_id").agg(F.min("order_month").alias("acquisition_month"))

    def each_batch(snapshot: DataFrame, batch_id: int) -> None:
        result = snapshot.groupBy("acquisition_month").agg(F.count(F.lit(1)).alias("new_customers"))
        _replace_result(result, f"{output_dir}/result")

    run_available(firsts.writeStream.outputMode("complete").foreachBatch(each_batch), f"{output_dir}/_progress")


def stream_cohort_sizes(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_location(spark, "stream_cohort_sizes", output_dir)
    run_cohort_sizes(spark, _lines(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/result")


def run_customer_ltv(spark: SparkSession, source: StreamSource, output_dir: str) -> None:
    """Per-customer LTV, lines and last load time, upserted into a keyed table.

    The state store keeps running totals; each batch emits only the customers
    it changed (update mode), and only their hash buckets are rewritten.
    """
    totals = read_stream(spark, source).groupBy("customer_id").agg(
        F.sum("sales").cast("decimal(28,2)").alias("ltv"),
        F.count(F.lit(1)).alias("lines"),
        F.max("loaded_at").alias("last_loaded_at"),
    )

    def each_batch(updates: DataFrame, batch_id: int) -> None:
        upsert_by_key(spark, f"{output_dir}/ltv", updates, "customer_id")

    run_available(totals.writeStream.outputMode("update").foreachBatch(each_batch), f"{output_dir}/_progress")


def stream_customer_ltv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_location(spark, "stream_customer_ltv", output_dir)
    run_customer_ltv(spark, _lines(spark, tables_dir), out)
    return read_keyed(spark, f"{out}/ltv").select("customer_id", "ltv", "lines", "last_loaded_at")


# --- windows with a lateness allowance ---------------------------------------


def run_daily_revenue(spark: SparkSession, source: StreamSource, output_dir: str, allowed_lateness: str = "7 days") -> None:
    """Daily revenue windows by sale date, closed once the watermark passes them.

    The watermark trails the latest sale time seen by ``allowed_lateness``;
    lines for a day whose window has already closed are dropped, and each
    closed window is appended once.  Days are counted in UTC throughout, so the
    session's time zone does not shift them.
    """
    midnight = F.timestamp_seconds(F.unix_date(sale_date("order_date")).cast("long") * 86400)
    dated = (
        read_stream(spark, source)
        .withColumn("sale_time", midnight)
        .where(F.col("sale_time").isNotNull())
        .withWatermark("sale_time", allowed_lateness)
    )
    daily = dated.groupBy(F.window("sale_time", "1 day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").cast("decimal(28,2)").alias("sales_total")
    )
    day = F.date_from_unix_date((F.unix_seconds("window.start") / 86400).cast("int"))
    flat = daily.select(day.alias("sale_day"), "lines", "sales_total")
    run_available(
        flat.writeStream.outputMode("append").format("parquet").option("path", f"{output_dir}/daily"),
        f"{output_dir}/_progress",
    )


def stream_daily_revenue_watermark(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_location(spark, "stream_daily_revenue_watermark", output_dir)
    run_daily_revenue(spark, _lines(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/daily")


# --- account change feed ------------------------------------------------------


def run_account_upsert(spark: SparkSession, source: StreamSource, table_path: str, output_dir: str) -> None:
    """Merge each batch of streamed account changes into the account table at ``table_path``."""

    def each_batch(changes: DataFrame, batch_id: int) -> None:
        merge_account_changes(spark, table_path, changes)

    run_available(read_stream(spark, source).writeStream.foreachBatch(each_batch), f"{output_dir}/_progress")


def stream_account_upsert(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_location(spark, "stream_account_upsert", output_dir)
    table = f"{out}/accounts"
    if not is_committed(spark, table):
        create_account_table(read_table(spark, tables_dir, "accounts"), table)
    run_account_upsert(spark, StreamSource.table_export(spark, tables_dir, "account_updates"), table, out)
    return current_accounts(spark, table)
