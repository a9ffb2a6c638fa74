"""First look at the raw sales table and cleaning of its order dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortlens.functions.dates import SALE_DATE_FORMAT, SALE_DATE_TEXT_PATTERN, month_of, sale_date, strict_sale_date

SCHEMA_ROWS = StructType([StructField("column_name", StringType(), False), StructField("data_type", StringType(), False)])


def table_preview(lines: DataFrame, n: int = 50) -> DataFrame:
    """Any ``n`` rows with every column unchanged."""
    return lines.limit(n)


def schema_describe(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Name and Spark simple-string type of each column (metadata only; no rows are read)."""
    return spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in df.schema.fields], SCHEMA_ROWS)


def schema_column_names(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column names of the table after both date backfills (added columns last)."""
    names = backfill_sale_dates(df, strict=False).columns
    return spark.createDataFrame([(c,) for c in names], "column_name string")


def distinct_dates_sample(lines: DataFrame, n: int = 50) -> DataFrame:
    """Up to ``n`` distinct raw order-date texts, exactly as stored."""
    return lines.select("order_date").distinct().limit(n)


def distinct_dates_sorted(lines: DataFrame, n: int = 400) -> DataFrame:
    """The first ``n`` distinct raw order-date texts in binary (UTF-8 byte) order, NULL last."""
    return lines.select("order_date").distinct().orderBy(F.asc_nulls_last("order_date")).limit(n)


def parse_order_date(lines: DataFrame) -> DataFrame:
    """Every row's raw order-date text beside its lenient parse, to check the conversion."""
    return lines.select("row_id", "order_date", sale_date("order_date").alias("converted_date"))


def null_date_count(lines: DataFrame) -> DataFrame:
    """One row: the number of lines left without a clean date (missing or unreadable text)."""
    return lines.agg(F.count_if(sale_date("order_date").isNull()).alias("null_count"))


def derive_order_month(lines: DataFrame) -> DataFrame:
    """Every row's customer, clean date and the first day of that date's month."""
    dated = lines.select("row_id", "customer_id", sale_date("order_date").alias("order_date"))
    return dated.withColumn("order_month", month_of("order_date"))


def backfill_sale_dates(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Add ``order_date_clean`` and ``order_month`` to every row.

    Strict parsing makes the job fail on the first invalid non-NULL date text;
    lenient parsing leaves such dates NULL.
    """
    parse = strict_sale_date if strict else sale_date
    return lines.withColumn("order_date_clean", parse("order_date")).withColumn(
        "order_month", month_of("order_date_clean")
    )


def date_text_outcome(text: str = "order_date"):
    """'clean' for NULL or valid text, 'empty' for blank text, else 'invalid_date'."""
    raw = F.col(text)
    return (
        F.when(raw.isNull() | sale_date(raw).isNotNull(), F.lit("clean"))
        .when(F.trim(raw) == "", F.lit("empty"))
        .otherwise(F.lit("invalid_date"))
    )


def split_sale_dates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lenient cleaning: (clean rows with parsed date and month, quarantined rows with a reason)."""
    outcome = date_text_outcome()
    clean = backfill_sale_dates(lines.where(outcome == "clean"), strict=False)
    quarantine = lines.where(outcome != "clean").select("row_id", "order_date", outcome.alias("reason"))
    return clean, quarantine


def date_quality(text: str = "order_date"):
    """Quality class of an order-date text: null, empty, valid, valid_trimmed or invalid."""
    raw = F.col(text)
    valid_as_stored = raw.rlike(SALE_DATE_TEXT_PATTERN) & F.try_to_date(raw, SALE_DATE_FORMAT).isNotNull()
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(raw.rlike(r"^\s*$"), F.lit("empty"))
        .when(valid_as_stored, F.lit("valid"))
        .when(sale_date(raw).isNotNull(), F.lit("valid_trimmed"))
        .otherwise(F.lit("invalid"))
    )


def date_quality_report(lines: DataFrame) -> DataFrame:
    """Rows and distinct texts per date-quality class (NULL counts as one distinct text)."""
    return (
        lines.select(date_quality().alias("quality"), "order_date")
        .groupBy("quality")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            (F.count_distinct("order_date") + F.max(F.col("order_date").isNull().cast("long"))).alias(
                "distinct_values"
            ),
        )
    )


_VALID_TEXT = "regexp_full_match(trim(order_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')"
_PARSED = f"CASE WHEN {_VALID_TEXT} THEN try_strptime(trim(order_date), '%m/%d/%Y')::DATE END"

DATE_QUALITY_REPORT_SQL = f"""
WITH classed AS (
    SELECT order_date,
           CASE WHEN order_date IS NULL THEN 'null'
                WHEN regexp_full_match(order_date, '\\s*') THEN 'empty'
                WHEN regexp_full_match(order_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                     AND try_strptime(order_date, '%m/%d/%Y') IS NOT NULL THEN 'valid'
                WHEN {_PARSED} IS NOT NULL THEN 'valid_trimmed'
                ELSE 'invalid' END AS quality
    FROM order_lines
)
SELECT quality, count(*)::BIGINT AS row_count,
       (count(DISTINCT order_date) + max(CASE WHEN order_date IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values
FROM classed GROUP BY quality
"""

SALES_DATE_QUARANTINE_SQL = f"""
SELECT row_id, order_date,
       CASE WHEN trim(order_date) = '' THEN 'empty' ELSE 'invalid_date' END AS reason
FROM order_lines
WHERE order_date IS NOT NULL AND ({_PARSED}) IS NULL
"""

PARSE_ORDER_DATE_SQL = f"""
SELECT row_id, order_date, {_PARSED} AS converted_date FROM order_lines
"""

NULL_DATE_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS null_count FROM order_lines WHERE ({_PARSED}) IS NULL
"""

DERIVE_ORDER_MONTH_SQL = f"""
SELECT row_id, customer_id, {_PARSED} AS order_date,
       date_trunc('month', {_PARSED})::DATE AS order_month
FROM order_lines
"""

DISTINCT_DATES_SORTED_SQL = """
SELECT order_date FROM (SELECT DISTINCT order_date FROM order_lines)
ORDER BY order_date ASC NULLS LAST LIMIT 400
"""

BACKFILL_ORDER_DATE_SQL = f"""
SELECT row_id, order_date, {_PARSED} AS order_date_clean FROM order_lines
"""

BACKFILL_ORDER_MONTH_SQL = f"""
SELECT row_id, {_PARSED} AS order_date_clean, date_trunc('month', {_PARSED})::DATE AS order_month
FROM order_lines
"""
