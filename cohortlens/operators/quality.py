"""Data-quality jobs over raw sale lines: repeats, rule violations, lateness, key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import sale_date
from cohortlens.functions.text import normalize_name
from cohortlens.operators.catalog import catalogue_keys
from cohortlens.operators.reference_sql import SALE_MONTHS_CTE

VALIDATION_RULES = [
    "missing_date",
    "bad_date",
    "date_key_mismatch",
    "missing_customer",
    "unknown_customer",
    "missing_sales",
    "unknown_product",
    "bad_quantity",
    "bad_discount",
]


def drop_exact_repeats(lines: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column; rows differing anywhere are all kept."""
    return lines.dropDuplicates()


def line_violations(lines: DataFrame, accounts: DataFrame, products: DataFrame) -> DataFrame:
    """One row per distinct (row_id, rule) a line breaks.

    The account lookup is an existence join on customer_id against the
    account ids; the catalogue lookup matches normalised product names and is
    broadcast after a size check.
    """
    account_ids = accounts.select(F.col("customer_id").alias("known_customer")).distinct()
    catalogue = catalogue_keys(products).select("product_key", F.lit(True).alias("known_product")).distinct()
    parsed = sale_date("order_date")
    flagged = (
        lines.select("row_id", "order_date", "date_key", "customer_id", "sales", "product", "quantity", "discount")
        .withColumn("sale_date", parsed)
        .withColumn("product_key", normalize_name("product"))
        .join(account_ids, F.col("customer_id") == F.col("known_customer"), "left")
        .join(catalogue, "product_key", "left")
    )
    checks = {
        "missing_date": F.col("order_date").isNull(),
        "bad_date": F.col("order_date").isNotNull() & F.col("sale_date").isNull(),
        "date_key_mismatch": F.col("date_key").isNotNull()
        & F.col("sale_date").isNotNull()
        & (F.col("date_key") != F.date_format("sale_date", "yyyyMMdd").cast("int")),
        "missing_customer": F.col("customer_id").isNull(),
        "unknown_customer": F.col("customer_id").isNotNull() & F.col("known_customer").isNull(),
        "missing_sales": F.col("sales").isNull(),
        "unknown_product": F.col("known_product").isNull(),
        "bad_quantity": F.col("quantity").isNull() | (F.col("quantity") < 1),
        "bad_discount": F.col("discount").isNull() | (F.col("discount") < 0) | (F.col("discount") > 1),
    }
    rules = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    return (
        flagged.select("row_id", F.explode(F.array_compact(rules)).alias("rule"))
        .dropDuplicates(["row_id", "rule"])
    )


def violation_summary(violations: DataFrame) -> DataFrame:
    """Lines per rule."""
    return violations.groupBy("rule").agg(F.count(F.lit(1)).alias("lines"))


def late_load_report(lines: DataFrame) -> DataFrame:
    """Lines, sales and worst lag per (sale month, lateness band), for lines with a valid date."""
    dated = lines.select("order_date", "loaded_at", "sales").withColumn("sale_date", sale_date("order_date"))
    lag = F.datediff(F.to_date("loaded_at"), F.col("sale_date")).cast("long")
    band = F.when(F.col("lag_days") < 3, "0-2").when(F.col("lag_days") < 30, "3-29").otherwise("30+")
    return (
        dated.where(F.col("sale_date").isNotNull())
        .withColumn("lag_days", lag)
        .withColumn("order_month", F.trunc("sale_date", "month"))
        .withColumn("band", band)
        .groupBy("order_month", "band")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales").cast("decimal(28,2)").alias("sales_total"),
            F.max("lag_days").alias("max_lag_days"),
        )
    )


def top_customers_by_lines(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the most lines, with their share of lines and sales.

    Per-customer counts come from a partial aggregation; the top ``n`` is a
    bounded top-k, and the totals are scalar subqueries.
    """
    known = lines.where(F.col("customer_id").isNotNull())
    per_customer = known.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").cast("decimal(28,2)").alias("sales_total")
    )
    totals = per_customer.agg(F.sum("lines").alias("n"), F.sum("sales_total").alias("s"))
    total_lines = totals.select("n").scalar()
    total_sales = totals.select("s").scalar()
    top = per_customer.orderBy(F.desc("lines"), F.asc("customer_id")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("lines"), F.asc("customer_id"))))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "customer_id",
        "lines",
        "sales_total",
        (F.col("lines").cast("double") / total_lines.cast("double")).alias("line_share"),
        F.when(total_sales != 0, F.col("sales_total").cast("double") / total_sales.cast("double")).alias("sales_share"),
    )


def unmatched_customers(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Line customers absent from the account master, with their lines, sales and first load time.

    Lines are reduced to one row per customer before the anti-join, so a hot
    customer never reaches the join as raw lines.
    """
    per_customer = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales").cast("decimal(28,2)").alias("total_sales"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
    )
    return per_customer.join(accounts.select("customer_id"), "customer_id", "left_anti")


def customer_name_mismatch(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """(customer_id, typed name) pairs whose normalised name differs from the account's."""
    typed = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "customer_name")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    master = accounts.select("customer_id", F.col("customer_name").alias("account_name"))
    return (
        typed.join(master, "customer_id")
        .where(~normalize_name("customer_name").eqNullSafe(normalize_name("account_name")))
        .select("customer_id", "customer_name", "account_name", "lines")
    )


ORDER_LINES_DEDUP_SQL = "SELECT DISTINCT * FROM order_lines"

_NORM_PRODUCT = "lower(regexp_replace(regexp_replace(product, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"
_NORM_CATALOGUE = "lower(regexp_replace(regexp_replace(product_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"

ORDER_LINE_VALIDATION_SQL = f"""
WITH {SALE_MONTHS_CTE},
v AS (
    SELECT row_id, 'missing_date' AS rule FROM sale_lines WHERE order_date IS NULL
    UNION SELECT row_id, 'bad_date' FROM sale_lines WHERE order_date IS NOT NULL AND sale_date IS NULL
    UNION SELECT row_id, 'date_key_mismatch' FROM sale_lines
          WHERE date_key IS NOT NULL AND sale_date IS NOT NULL AND date_key <> strftime(sale_date, '%Y%m%d')::INTEGER
    UNION SELECT row_id, 'missing_customer' FROM sale_lines WHERE customer_id IS NULL
    UNION SELECT row_id, 'unknown_customer' FROM sale_lines
          WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts)
    UNION SELECT row_id, 'missing_sales' FROM sale_lines WHERE sales IS NULL
    UNION SELECT row_id, 'unknown_product' FROM sale_lines
          WHERE product IS NULL OR {_NORM_PRODUCT} NOT IN (SELECT {_NORM_CATALOGUE} FROM products)
    UNION SELECT row_id, 'bad_quantity' FROM sale_lines WHERE quantity IS NULL OR quantity < 1
    UNION SELECT row_id, 'bad_discount' FROM sale_lines WHERE discount IS NULL OR discount < 0 OR discount > 1
)
SELECT row_id, rule FROM v
"""

LATE_LOAD_REPORT_SQL = f"""
WITH {SALE_MONTHS_CTE},
d AS (
    SELECT order_month, sales, date_diff('day', sale_date, loaded_at::DATE)::BIGINT AS lag_days
    FROM sale_months WHERE sale_date IS NOT NULL
)
SELECT order_month, CASE WHEN lag_days < 3 THEN '0-2' WHEN lag_days < 30 THEN '3-29' ELSE '30+' END AS band,
       count(*)::BIGINT AS lines, sum(sales)::DECIMAL(28,2) AS sales_total, max(lag_days)::BIGINT AS max_lag_days
FROM d GROUP BY ALL
"""

TOP_CUSTOMERS_BY_LINES_SQL = """
WITH known AS (SELECT * FROM order_lines WHERE customer_id IS NOT NULL),
per AS (SELECT customer_id, count(*) AS lines, sum(sales) AS sales_total FROM known GROUP BY customer_id),
tot AS (SELECT count(*) AS n, sum(sales) AS s FROM known)
SELECT (row_number() OVER (ORDER BY lines DESC, customer_id))::INTEGER AS rank, customer_id, lines::BIGINT AS lines,
       sales_total::DECIMAL(28,2) AS sales_total, lines::DOUBLE / tot.n AS line_share,
       CASE WHEN tot.s <> 0 THEN sales_total::DOUBLE / tot.s::DOUBLE END AS sales_share
FROM per, tot ORDER BY lines DESC, customer_id LIMIT 20
"""

UNMATCHED_CUSTOMERS_SQL = """
SELECT customer_id, count(*)::BIGINT AS lines, sum(sales)::DECIMAL(28,2) AS total_sales, min(loaded_at) AS first_loaded_at
FROM order_lines
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts)
GROUP BY customer_id
"""

_NORM_LINE_NAME = "lower(regexp_replace(regexp_replace(l.customer_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"
_NORM_ACCOUNT_NAME = "lower(regexp_replace(regexp_replace(a.customer_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"

CUSTOMER_NAME_MISMATCH_SQL = f"""
SELECT l.customer_id, l.customer_name, any_value(a.customer_name) AS account_name, count(*)::BIGINT AS lines
FROM order_lines l JOIN accounts a ON l.customer_id = a.customer_id
WHERE {_NORM_LINE_NAME} IS DISTINCT FROM {_NORM_ACCOUNT_NAME}
GROUP BY l.customer_id, l.customer_name
"""
