"""Revenue and customer-profile reports: by region, product, segment and behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_index
from cohortlens.operators.catalog import with_catalogue_product
from cohortlens.operators.reference_sql import SALE_MONTHS_CTE, month_gap_sql
from cohortlens.operators.churn import returns_by_customer_month, rounded_pct
from cohortlens.operators.sales import customer_totals, dated_customer_months, known_customer_months, with_sale_month


def region_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Sales, distinct orders and distinct buyers per (region, month), plus one total row per region.

    Both levels come from one grouping-sets aggregation over a single scan.
    """
    dated = with_sale_month(lines.select("region", "order_date", "order_id", "customer_id", "sales"))
    return (
        dated.groupingSets([["region", "order_month"], ["region"]], "region", "order_month")
        .agg(
            F.grouping("order_month").alias("g_month"),
            F.sum("sales").cast("decimal(28,2)").alias("sales_total"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("buyers"),
        )
        .select("region", "order_month", (F.col("g_month") == 1).alias("is_total"), "sales_total", "orders", "buyers")
    )


def revenue_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, sales and distinct buyers per (catalogue product, month)."""
    dated = with_sale_month(lines.select("product", "order_date", "customer_id", "sales"))
    return (
        with_catalogue_product(dated, products)
        .groupBy("product_id", "order_month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales").cast("decimal(28,2)").alias("sales_total"),
            F.count_distinct("customer_id").alias("buyers"),
        )
    )


def customer_order_stats(lines: DataFrame) -> DataFrame:
    """One profile row per known customer: first/last sale, orders, lines, active months, spend, refunds.

    The distinct counts are planned by Spark as a two-level aggregation (first
    by customer and the distinct value), so a customer with a huge number of
    orders is spread across tasks by order id.
    """
    dated = with_sale_month(
        lines.where(F.col("customer_id").isNotNull()).select("customer_id", "order_date", "order_id", "sales")
    )
    return (
        dated.groupBy("customer_id")
        .agg(
            F.min("sale_date").alias("first_order_date"),
            F.max("sale_date").alias("last_order_date"),
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_month").alias("active_months"),
            F.sum("sales").cast("decimal(28,2)").alias("total_sales"),
            F.count_if(F.col("sales") < 0).alias("refund_lines"),
        )
        .withColumn(
            "avg_order_value", F.try_divide(F.col("total_sales").cast("double"), F.col("orders").cast("double"))
        )
        .select(
            "customer_id",
            "first_order_date",
            "last_order_date",
            "orders",
            "lines",
            "active_months",
            "total_sales",
            "avg_order_value",
            "refund_lines",
        )
    )


def account_attributes(accounts: DataFrame) -> DataFrame:
    """Trimmed segment and industry per account id."""
    return accounts.select(
        "customer_id", F.trim("segment").alias("segment"), F.trim("industry").alias("industry")
    )


def ltv_by_segment(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customer LTV summarised per (segment, industry) of the account master."""
    ltv = (
        customer_totals(lines.where(F.col("customer_id").isNotNull()))
        .where(F.col("ltv").isNotNull())
        .select("customer_id", "ltv")
    )
    return (
        ltv.join(account_attributes(accounts), "customer_id", "left")
        .groupBy("segment", "industry")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("ltv").cast("decimal(38,2)").alias("total_ltv"),
            F.max("ltv").cast("decimal(28,2)").alias("max_ltv"),
        )
        .withColumn("avg_ltv", F.col("total_ltv").cast("double") / F.col("customers").cast("double"))
        .select("segment", "industry", "customers", "total_ltv", "avg_ltv", "max_ltv")
    )


def cohort_retention_by_segment(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cohort activity split by account segment (NULL segment is its own group)."""
    dcm = dated_customer_months(lines).join(
        account_attributes(accounts).select("customer_id", "segment"), "customer_id", "left"
    )
    sizes = (
        dcm.where(F.col("month_index") == 0)
        .groupBy("segment", "acquisition_month")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )
    activity = dcm.groupBy("segment", "acquisition_month", "month_index").agg(
        F.count(F.lit(1)).alias("active_clients"), F.sum("monthly_sales").cast("decimal(28,2)").alias("sales_total")
    )
    return (
        activity.join(sizes, [activity.segment.eqNullSafe(sizes.segment), activity.acquisition_month == sizes.acquisition_month])
        .select(
            activity.segment,
            activity.acquisition_month,
            "month_index",
            "cohort_size",
            "active_clients",
            "sales_total",
            (F.col("active_clients").cast("double") / F.col("cohort_size").cast("double")).alias("retention_rate"),
        )
    )


def segment_churn_by_month(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Calendar-month churn split by the account master's segment and region.

    The same customer months and "buys again the next calendar month" flag as
    the monthly churn report, for known customers and valid dates; customers
    missing from the master form the NULL segment and region.  The latest
    month is left out, since its next month has no data yet.  The flag is set
    on customer months first, so the join to the master sees at most one row
    per customer and calendar month.
    """
    flagged = returns_by_customer_month(lines).where(
        F.col("customer_id").isNotNull() & F.col("order_month").isNotNull()
    )
    latest = flagged.agg(F.max("order_month")).scalar()
    attrs = accounts.select("customer_id", F.trim("segment").alias("segment"), F.trim("region").alias("region"))
    return (
        flagged.where(F.col("order_month") < latest)
        .join(attrs, "customer_id", "left")
        .groupBy("segment", "region", "order_month")
        .agg(
            F.count(F.lit(1)).alias("active_clients"),
            F.sum(F.col("returned").cast("long")).alias("clients_returned_next_month"),
        )
        .withColumn("churn_clients", F.col("active_clients") - F.col("clients_returned_next_month"))
        .withColumn("churn_rate_pct", rounded_pct("churn_clients", "active_clients"))
    )


def monthly_net_revenue_retention(lines: DataFrame, lag_months: int = 12) -> DataFrame:
    """Per month, what the customers who bought ``lag_months`` earlier spend now, against what they spent then.

    The base of month M is every known customer with a dated sale in month
    M - lag; ``retained_revenue`` is the same customers' sales in M (refunds
    included, 0 when none returned), ``net_revenue_retention`` the ratio, NULL
    unless the base revenue is positive.  Months after the latest sale month
    are not reported.  Both join sides are customer months, at most one row
    per customer and calendar month, so a customer with many lines stays small.
    """
    cm = known_customer_months(lines)
    latest = cm.agg(F.max("order_month")).scalar()
    base = cm.select(
        "customer_id",
        F.add_months("order_month", lag_months).alias("order_month"),
        F.col("monthly_sales").alias("base_sales"),
    ).where(F.col("order_month") <= latest)
    now = cm.select("customer_id", "order_month", F.col("monthly_sales").alias("now_sales"), F.lit(1).alias("bought"))
    base_revenue = F.sum("base_sales")
    retained_revenue = F.coalesce(F.sum("now_sales"), F.lit(0))
    return (
        base.join(now, ["customer_id", "order_month"], "left")
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("base_customers"),
            F.count("bought").alias("retained_customers"),
            base_revenue.cast("decimal(28,2)").alias("base_revenue"),
            retained_revenue.cast("decimal(28,2)").alias("retained_revenue"),
            F.when(base_revenue > 0, retained_revenue.cast("double") / base_revenue.cast("double")).alias(
                "net_revenue_retention"
            ),
        )
    )


def product_mix_by_cohort(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Share of each cohort's lifetime revenue by product family.

    Lines are first reduced to (customer, family) totals, then joined to the
    per-customer cohort - both sides are per-customer sized, so a hot
    customer never reaches a join as raw lines.
    """
    known = lines.where(F.col("customer_id").isNotNull())
    per_family = (
        with_catalogue_product(known.select("customer_id", "product", "sales"), products)
        .groupBy("customer_id", F.col("product_family").alias("family"))
        .agg(F.sum("sales").alias("sales"))
    )
    cohort = customer_totals(known).select("customer_id", "acquisition_month")
    mix = (
        per_family.join(cohort, "customer_id")
        .groupBy("acquisition_month", "family")
        .agg(F.sum("sales").cast("decimal(28,2)").alias("sales_total"))
    )
    cohort_total = F.sum("sales_total").over(Window.partitionBy("acquisition_month"))
    return mix.withColumn(
        "share", F.when(cohort_total != 0, F.col("sales_total").cast("double") / cohort_total.cast("double"))
    )


def purchase_intervals(lines: DataFrame) -> DataFrame:
    """Per customer with two or more distinct sale dates: gap count, median and largest gap in days.

    Works on distinct (customer, date) pairs, at most one per calendar day per customer.
    """
    days = (
        with_sale_month(lines.select("customer_id", "order_date"))
        .where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
        .select("customer_id", "sale_date")
        .distinct()
    )
    by_customer = Window.partitionBy("customer_id").orderBy("sale_date")
    gaps = days.withColumn("gap", F.datediff("sale_date", F.lag("sale_date").over(by_customer))).where(
        F.col("gap").isNotNull()
    )
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.median("gap").cast("double").alias("median_gap_days"),
        F.max("gap").cast("long").alias("max_gap_days"),
    )


def customer_reactivations(lines: DataFrame, min_gap_months: int = 4) -> DataFrame:
    """Per month, customers buying again after ``min_gap_months - 1`` or more empty months."""
    dcm = dated_customer_months(lines)
    by_customer = Window.partitionBy("customer_id").orderBy("order_month")
    gap = month_index("order_month", F.lag("order_month").over(by_customer))
    return (
        dcm.withColumn("gap_months", gap)
        .where(F.col("gap_months") >= min_gap_months)
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("reactivated"),
            F.sum("monthly_sales").cast("decimal(28,2)").alias("revenue"),
            F.avg("gap_months").alias("avg_gap_months"),
        )
    )


def _score(rank_col: Column, n: Column) -> Column:
    return (F.lit(1) + F.floor(F.lit(5) * (rank_col - 1) / n)).cast("int")


def rfm_scores(lines: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 for every known customer with a valid date.

    Each score ranks customers from the worst value (ties share the smallest
    rank) and maps rank r of n to 1 + floor(5 (r - 1) / n).  The three
    measures are stacked into one (measure, value) column pair and ranked in a
    single distributed pass (``stacked_value_ranks``); no global window over
    all customers is ever formed.  Recency is ranked on the day number of the
    customer's last sale (older is worse), and the ranking also yields each
    measure's row count (n) and largest value (the latest sale day), so the
    lines are scanned once, with no scalar subquery and no join back to the
    per-customer measures.
    """
    dated = with_sale_month(
        lines.where(F.col("customer_id").isNotNull()).select("customer_id", "order_date", "order_id", "sales")
    ).where(F.col("sale_date").isNotNull())
    measures = dated.groupBy("customer_id").agg(
        F.unix_date(F.max("sale_date")).alias("last_day"),
        F.count_distinct("order_id").alias("frequency"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(28,2)").alias("monetary"),
    )
    # Ascending order of ``value`` runs from worst to best for every measure.
    stacked = measures.select(
        "customer_id",
        F.explode(
            F.array(
                F.struct(F.lit("r").alias("measure"), F.col("last_day").cast("decimal(38,2)").alias("value")),
                F.struct(F.lit("f").alias("measure"), F.col("frequency").cast("decimal(38,2)").alias("value")),
                F.struct(F.lit("m").alias("measure"), F.col("monetary").cast("decimal(38,2)").alias("value")),
            )
        ).alias("mv"),
    ).select("customer_id", "mv.measure", "mv.value")
    ranks = stacked_value_ranks(stacked.select("measure", "value"))
    ranked = stacked.join(ranks, ["measure", "value"])

    def of(measure: str, value: Column) -> Column:
        return F.max(F.when(F.col("measure") == measure, value))

    scores = {m: of(m, _score(F.col("value_rank"), F.col("measure_rows"))).alias(f"{m}_score") for m in "rfm"}
    return ranked.groupBy("customer_id").agg(
        of("r", F.col("measure_max") - F.col("value")).cast("long").alias("recency_days"),
        of("f", F.col("value")).cast("long").alias("frequency"),
        of("m", F.col("value")).cast("decimal(28,2)").alias("monetary"),
        scores["r"],
        scores["f"],
        scores["m"],
    )


def stacked_value_ranks(values: DataFrame) -> DataFrame:
    """Rank of each distinct (measure, value) among the rows of its measure, ties sharing the smallest rank.

    Counts per distinct pair (a partial aggregation) are range-partitioned on
    (measure, value); each partition's running counts plus the totals of the
    same measure in earlier partitions (one row per partition and measure, a
    bound fixed by configuration) give ``1 + rows ordered before the value``.
    The same small table gives each measure's row count (``measure_rows``)
    and largest value (``measure_max``).
    """
    spark = values.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        values.groupBy("measure", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .repartitionByRange(n_parts, "measure", "value")
        .withColumn("pid", F.spark_partition_id())
    )
    within = Window.partitionBy("pid", "measure").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("before_in_part", F.coalesce(F.sum("n").over(within), F.lit(0)))
    part_totals = counts.groupBy("pid", "measure").agg(F.sum("n").alias("part_n"), F.max("value").alias("part_max"))
    earlier = Window.partitionBy("measure").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("measure")
    offsets = part_totals.select(
        "pid",
        "measure",
        F.coalesce(F.sum("part_n").over(earlier), F.lit(0)).alias("before_part"),
        F.sum("part_n").over(whole).alias("measure_rows"),
        F.max("part_max").over(whole).alias("measure_max"),
    )
    return (
        local.join(F.broadcast(offsets), ["pid", "measure"])  # at most partitions x measures rows
        .select(
            "measure",
            "value",
            (F.col("before_part") + F.col("before_in_part") + 1).alias("value_rank"),
            "measure_rows",
            "measure_max",
        )
    )


_DATED = f"""WITH {SALE_MONTHS_CTE}"""

REGION_MONTHLY_REVENUE_SQL = f"""
{_DATED}
SELECT region, order_month, false AS is_total, sum(sales)::DECIMAL(28,2) AS sales_total,
       count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS buyers
FROM sale_months GROUP BY region, order_month
UNION ALL
SELECT region, NULL::DATE, true, sum(sales)::DECIMAL(28,2), count(DISTINCT order_id)::BIGINT,
       count(DISTINCT customer_id)::BIGINT
FROM sale_months GROUP BY region
"""

_NORM = "lower(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"

REVENUE_BY_PRODUCT_SQL = f"""
{_DATED}
SELECT p.product_id, s.order_month, count(*)::BIGINT AS lines, sum(s.sales)::DECIMAL(28,2) AS sales_total,
       count(DISTINCT s.customer_id)::BIGINT AS buyers
FROM sale_months s LEFT JOIN products p ON {_NORM.format(c='s.product')} = {_NORM.format(c='p.product_name')}
GROUP BY p.product_id, s.order_month
"""

CUSTOMER_ORDER_STATS_SQL = f"""
{_DATED}
SELECT customer_id, min(sale_date) AS first_order_date, max(sale_date) AS last_order_date,
       count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS lines,
       count(DISTINCT order_month)::BIGINT AS active_months, sum(sales)::DECIMAL(28,2) AS total_sales,
       sum(sales)::DOUBLE / nullif(count(DISTINCT order_id), 0) AS avg_order_value,
       count(*) FILTER (WHERE sales < 0)::BIGINT AS refund_lines
FROM sale_months WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

LTV_BY_SEGMENT_SQL = """
WITH ltv AS (
    SELECT customer_id, sum(sales) AS ltv FROM order_lines WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING sum(sales) IS NOT NULL
)
SELECT trim(a.segment) AS segment, trim(a.industry) AS industry, count(*)::BIGINT AS customers,
       sum(l.ltv)::DECIMAL(38,2) AS total_ltv, sum(l.ltv)::DOUBLE / count(*) AS avg_ltv,
       max(l.ltv)::DECIMAL(28,2) AS max_ltv
FROM ltv l LEFT JOIN accounts a USING (customer_id)
GROUP BY trim(a.segment), trim(a.industry)
"""

COHORT_RETENTION_BY_SEGMENT_SQL = f"""
WITH {SALE_MONTHS_CTE},
d AS (SELECT * FROM sale_months WHERE customer_id IS NOT NULL AND order_month IS NOT NULL),
acq AS (SELECT customer_id, min(order_month) AS acquisition_month FROM d GROUP BY customer_id),
seg AS (SELECT acq.*, trim(a.segment) AS segment FROM acq LEFT JOIN accounts a USING (customer_id)),
sizes AS (SELECT segment, acquisition_month, count(*) AS cohort_size FROM seg GROUP BY ALL),
act AS (
    SELECT seg.segment, seg.acquisition_month, {month_gap_sql('d.order_month', 'seg.acquisition_month')} AS month_index,
           count(DISTINCT d.customer_id) AS active_clients, sum(d.sales) AS sales_total
    FROM d JOIN seg USING (customer_id) GROUP BY ALL
)
SELECT act.segment, act.acquisition_month, act.month_index, sizes.cohort_size::BIGINT AS cohort_size,
       act.active_clients::BIGINT AS active_clients, act.sales_total::DECIMAL(28,2) AS sales_total,
       act.active_clients::DOUBLE / sizes.cohort_size AS retention_rate
FROM act JOIN sizes ON act.segment IS NOT DISTINCT FROM sizes.segment AND act.acquisition_month = sizes.acquisition_month
"""

PRODUCT_MIX_BY_COHORT_SQL = f"""
WITH {SALE_MONTHS_CTE},
k AS (SELECT * FROM sale_months WHERE customer_id IS NOT NULL),
acq AS (SELECT customer_id, min(order_month) AS acquisition_month FROM k GROUP BY customer_id),
mix AS (
    SELECT acq.acquisition_month, p.family, sum(k.sales) AS sales_total
    FROM k JOIN acq USING (customer_id)
    LEFT JOIN products p ON {_NORM.format(c='k.product')} = {_NORM.format(c='p.product_name')}
    GROUP BY ALL
)
SELECT acquisition_month, family, sales_total::DECIMAL(28,2) AS sales_total,
       CASE WHEN sum(sales_total) OVER (PARTITION BY acquisition_month) <> 0
            THEN sales_total::DOUBLE / (sum(sales_total) OVER (PARTITION BY acquisition_month))::DOUBLE END AS share
FROM mix
"""

PURCHASE_INTERVALS_SQL = f"""
WITH {SALE_MONTHS_CTE},
days AS (SELECT DISTINCT customer_id, sale_date FROM sale_months WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
g AS (
    SELECT customer_id, date_diff('day', lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date), sale_date) AS gap
    FROM days
)
SELECT customer_id, count(*)::BIGINT AS gaps, median(gap)::DOUBLE AS median_gap_days, max(gap)::BIGINT AS max_gap_days
FROM g WHERE gap IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_REACTIVATIONS_SQL = f"""
WITH {SALE_MONTHS_CTE},
cm AS (
    SELECT customer_id, order_month, sum(sales) AS s FROM sale_months
    WHERE customer_id IS NOT NULL AND order_month IS NOT NULL GROUP BY ALL
),
g AS (
    SELECT *, {month_gap_sql('order_month', 'lag(order_month) OVER (PARTITION BY customer_id ORDER BY order_month)')} AS gap
    FROM cm
)
SELECT order_month, count(*)::BIGINT AS reactivated, sum(s)::DECIMAL(28,2) AS revenue, avg(gap)::DOUBLE AS avg_gap_months
FROM g WHERE gap >= 4 GROUP BY order_month
"""

RFM_SCORES_SQL = f"""
WITH {SALE_MONTHS_CTE},
d AS (SELECT * FROM sale_months WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
m AS (
    SELECT customer_id, date_diff('day', max(sale_date), (SELECT max(sale_date) FROM d))::BIGINT AS recency_days,
           count(DISTINCT order_id)::BIGINT AS frequency, coalesce(sum(sales), 0)::DECIMAL(28,2) AS monetary
    FROM d GROUP BY customer_id
),
r AS (
    SELECT *, rank() OVER (ORDER BY recency_days DESC) AS rr, rank() OVER (ORDER BY frequency) AS fr,
           rank() OVER (ORDER BY monetary) AS mr, count(*) OVER () AS n
    FROM m
)
SELECT customer_id, recency_days, frequency, monetary,
       (1 + floor(5 * (rr - 1) / n))::INTEGER AS r_score, (1 + floor(5 * (fr - 1) / n))::INTEGER AS f_score,
       (1 + floor(5 * (mr - 1) / n))::INTEGER AS m_score
FROM r
"""

SEGMENT_CHURN_BY_MONTH_SQL = f"""
WITH {SALE_MONTHS_CTE},
pairs AS (
    SELECT DISTINCT customer_id, order_month FROM sale_months
    WHERE customer_id IS NOT NULL AND order_month IS NOT NULL
),
flagged AS (
    SELECT p.*, EXISTS (SELECT 1 FROM pairs q WHERE q.customer_id = p.customer_id
                        AND q.order_month = (p.order_month + INTERVAL 1 MONTH)::DATE) AS returned
    FROM pairs p
),
agg AS (
    SELECT trim(a.segment) AS segment, trim(a.region) AS region, f.order_month,
           count(*)::BIGINT AS active_clients,
           sum(CASE WHEN f.returned THEN 1 ELSE 0 END)::BIGINT AS clients_returned_next_month
    FROM flagged f LEFT JOIN accounts a ON a.customer_id = f.customer_id
    WHERE f.order_month < (SELECT max(order_month) FROM pairs)
    GROUP BY trim(a.segment), trim(a.region), f.order_month
)
SELECT *, active_clients - clients_returned_next_month AS churn_clients,
       (((active_clients - clients_returned_next_month) * 20000 + active_clients) // (2 * active_clients) / 100.0)
           ::DECIMAL(5,2) AS churn_rate_pct
FROM agg
"""

MONTHLY_NET_REVENUE_RETENTION_SQL = f"""
WITH {SALE_MONTHS_CTE},
cm AS (
    SELECT customer_id, order_month, sum(sales) AS monthly_sales FROM sale_months
    WHERE customer_id IS NOT NULL AND order_month IS NOT NULL GROUP BY customer_id, order_month
)
SELECT (b.order_month + INTERVAL 12 MONTH)::DATE AS order_month,
       count(*)::BIGINT AS base_customers,
       count(r.customer_id)::BIGINT AS retained_customers,
       sum(b.monthly_sales)::DECIMAL(28,2) AS base_revenue,
       coalesce(sum(r.monthly_sales), 0)::DECIMAL(28,2) AS retained_revenue,
       CASE WHEN sum(b.monthly_sales) > 0
            THEN coalesce(sum(r.monthly_sales), 0)::DOUBLE / sum(b.monthly_sales)::DOUBLE END AS net_revenue_retention
FROM cm b LEFT JOIN cm r
  ON r.customer_id = b.customer_id AND r.order_month = (b.order_month + INTERVAL 12 MONTH)::DATE
WHERE (b.order_month + INTERVAL 12 MONTH)::DATE <= (SELECT max(order_month) FROM cm)
GROUP BY 1
"""
