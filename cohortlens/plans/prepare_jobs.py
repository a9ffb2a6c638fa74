"""Jobs that inspect the raw sales table and clean its dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import enrich, prepare, quality
from cohortlens.plans.io import build_table, output_location, read_back, report, write_table
from cohortlens.functions.dates import sale_date
from cohortlens.sources import read_table, table_path

CLEAN_OUTPUT_COLUMNS = ["row_id", "order_date", "customer_id", "sales", "order_date_clean", "order_month"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.table_preview(_lines(spark, tables_dir))


def schema_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns and types of order_lines as stored in its files."""
    stored = spark.read.parquet(table_path(tables_dir, "order_lines"))
    return prepare.schema_describe(spark, stored)


def schema_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = spark.read.parquet(table_path(tables_dir, "order_lines"))
    return prepare.schema_column_names(spark, stored)


def distinct_dates_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.distinct_dates_sample(_lines(spark, tables_dir))


def distinct_dates_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.distinct_dates_sorted(_lines(spark, tables_dir))


def date_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.date_quality_report(_lines(spark, tables_dir))


def parse_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.parse_order_date(_lines(spark, tables_dir))


def null_date_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.null_date_count(_lines(spark, tables_dir))


def derive_order_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.derive_order_month(_lines(spark, tables_dir))


def run_sales_date_backfill(
    spark: SparkSession, lines: DataFrame, output_dir: str | None = None, strict: bool = True
) -> tuple[DataFrame, dict[str, int]]:
    """Parse every row's date, store the cleaned table and read it back.

    Any invalid non-NULL date text fails the job, which then leaves no table,
    unless ``strict`` is off: the text then stays, without a clean date.  After a successful write the NULL-date count is taken
    from the stored table with a one-column scan.
    """
    cleaned = prepare.backfill_sale_dates(lines, strict)
    path = output_location(spark, "sales_date_backfill", output_dir)
    write_table(cleaned, path)
    stored = read_back(spark, path, like=cleaned)
    counts = report("sales_date_backfill", null_order_date_clean=stored.where(F.col("order_date_clean").isNull()).count())
    return stored.select(*CLEAN_OUTPUT_COLUMNS), counts


def sales_date_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean dates of all lines of a raw export, whose unreadable texts are accepted."""
    return run_sales_date_backfill(spark, _lines(spark, tables_dir), strict=False)[0]


def run_backfill_order_date(spark: SparkSession, lines: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Add the leniently parsed sale date to every row, store the table and read it back.

    Unreadable date texts become NULL dates (``null_date_count`` counts them);
    every input row is written.
    """
    dated = lines.withColumn("order_date_clean", sale_date("order_date"))
    stored = build_table(dated, output_location(spark, "backfill_order_date", output_dir))
    return stored.select("row_id", "order_date", "order_date_clean")


def backfill_order_date(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    return run_backfill_order_date(spark, _lines(spark, tables_dir), output_dir)


def run_backfill_order_month(spark: SparkSession, lines: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Add the clean date and its month to every row in one pass, store the table and read it back.

    The month is derived from the date in the same projection, so the table is
    written once rather than once per added column.
    """
    dated = prepare.backfill_sale_dates(lines, strict=False)
    stored = build_table(dated, output_location(spark, "backfill_order_month", output_dir))
    return stored.select("row_id", "order_date_clean", "order_month")


def backfill_order_month(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    return run_backfill_order_month(spark, _lines(spark, tables_dir), output_dir)


def run_sales_date_quarantine(
    spark: SparkSession, lines: DataFrame, output_dir: str | None = None
) -> tuple[DataFrame, dict[str, int]]:
    """Leniently clean dates: clean rows to ``<out>/clean``, invalid-date rows to ``<out>/quarantine``.

    The quarantine write reads only ``row_id`` and ``order_date``.
    """
    base = output_location(spark, "sales_date_quarantine", output_dir)
    clean, quarantine = prepare.split_sale_dates(lines)
    stored_clean = build_table(clean, f"{base}/clean")
    stored_quarantine = build_table(quarantine, f"{base}/quarantine")
    tallies = stored_clean.agg(
        F.count(F.lit(1)).alias("clean"), F.count_if(F.col("order_date_clean").isNull()).alias("missing")
    ).first()
    counts = report(
        "sales_date_quarantine",
        clean=tallies["clean"],
        missing_date=tallies["missing"],
        quarantined=stored_quarantine.count(),
    )
    return stored_quarantine, counts


def sales_date_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_sales_date_quarantine(spark, _lines(spark, tables_dir))[0]


def enriched_sales(spark: SparkSession, tables_dir: str, view_name: str = "enriched_sales") -> DataFrame:
    """Publish the enriched sale view under ``view_name`` (replacing it) and return it."""
    return enrich.publish_view(enrich.enriched_sales(_lines(spark, tables_dir)), view_name)


def enriched_view(spark: SparkSession, tables_dir: str, view_name: str = "enriched_sales") -> DataFrame:
    """Publish the enriched sale view without amounts under ``view_name`` and return it."""
    return enrich.publish_view(enrich.enriched_view(_lines(spark, tables_dir)), view_name)


def order_acquisition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.order_acquisition(_lines(spark, tables_dir))


def previous_order_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale's month and the one before, sorted by customer and month, as the operator leaves them."""
    return enrich.previous_order_month(_lines(spark, tables_dir))


def run_clean_sales_partitioned(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Write deduplicated, date-cleaned lines into ``target`` partitioned by sale month.

    Exact repeats are removed and lines whose non-NULL date text does not
    parse are left out.  Only the month partitions present in ``lines`` are
    replaced (dynamic partition overwrite), so rerunning with the same lines
    leaves the folder's content unchanged and new lines rewrite only their
    months.  Lines with no date go to the partition for a missing month.
    Returns lines written per partition of this run.
    """
    clean, _ = prepare.split_sale_dates(quality.drop_exact_repeats(lines))
    (
        clean.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_month")
        .parquet(target)
    )
    months = clean.select("order_month").distinct()
    stored = spark.read.parquet(target)
    return (
        stored.join(months, stored.order_month.eqNullSafe(months.order_month), "left_semi")
        .groupBy("order_month")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def clean_sales_partitioned(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    target = output_location(spark, "clean_sales_partitioned", output_dir)
    return run_clean_sales_partitioned(spark, _lines(spark, tables_dir), target)
