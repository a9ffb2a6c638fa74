"""Which products customers take up one after the other, and what became of them."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.catalog import with_catalogue_product
from cohortlens.operators.reference_sql import SALE_MONTHS_CTE
from cohortlens.operators.sales import with_sale_month
from cohortlens.session import ensure_checkpoint_dir


def product_days(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``customer_id, product_id, sale_date`` of lines that have all three."""
    dated = with_sale_month(lines.select("customer_id", "product", "order_date"))
    return with_catalogue_product(dated, products).select("customer_id", "product_id", "sale_date").dropna()


def product_cross_sell(lines: DataFrame, products: DataFrame) -> DataFrame:
    """For every ordered pair of products, how many buyers of the first later start with the other.

    A customer starts with a product on the earliest date they buy it.  Lines are first reduced to
    these starts, at most one per customer and catalogue entry, and only starts that follow each other
    make a pair.
    """
    starts = product_days(lines, products).groupBy("customer_id", "product_id").agg(F.min("sale_date").alias("start"))
    own = starts.groupBy("customer_id").agg(F.collect_list(F.struct("product_id", "start")).alias("starts"))
    pairs = (
        own.select(F.explode("starts").alias("a"), "starts").select("a", F.explode("starts").alias("b"))
        .where("b.start > a.start or b.product_id = a.product_id")
        .groupBy(F.col("a.product_id").alias("first_product_id"), F.col("b.product_id").alias("next_product_id"))
        .agg(F.count("*").alias("buyers"), F.avg(F.datediff("b.start", "a.start")).alias("days"))
    )
    # Every pair of catalogue entries has a row; a product beside itself counts all its buyers.
    entries = products.agg(F.collect_set("product_id").alias("ids"))
    catalogue = entries.select(F.explode("ids").alias("first_product_id"), "ids").select(
        "first_product_id", F.explode("ids").alias("next_product_id")
    )
    buyers = F.coalesce("buyers", F.lit(0))
    itself = F.col("first_product_id") == F.col("next_product_id")
    return (
        catalogue.join(pairs, ["first_product_id", "next_product_id"], "left")
        .withColumn("first_buyers", F.max(F.when(itself, buyers)).over(Window.partitionBy("first_product_id")))
        .where(~itself)
        .select(
            "first_product_id", "next_product_id", "first_buyers", buyers.alias("later_buyers"),
            F.try_divide(buyers.cast("double"), F.col("first_buyers")).alias("share"), F.col("days").alias("avg_days"),
        )
    )


def purchase_sequences(lines: DataFrame, products: DataFrame, percent: int = 5) -> DataFrame:
    """Product sequences that at least ``percent`` of all customers follow over time, and how often each leads on.

    A customer follows a sequence if they bought its products in that order, each on a later day; other
    purchases may lie between.  A day's products are one step of a customer's history, so a customer
    has at most one step per calendar day.  Histories are checkpointed, as they are counted and then
    read several times while sequences are sought.
    """
    days = product_days(lines, products).groupBy("customer_id", "sale_date").agg(F.collect_set("product_id").alias("bought"))
    histories = days.groupBy("customer_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("sale_date", "bought"))), lambda d: d.bought).alias("sequence")
    )
    ensure_checkpoint_dir(lines.sparkSession)
    histories = histories.select("sequence").checkpoint()
    clients = histories.count()
    # The share is only a first sieve, as it is rounded; counts decide below.
    miner = PrefixSpan(minSupport=max(0.0, percent / 100 - 1e-9), maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = (
        miner.findFrequentSequentialPatterns(histories)
        .where(F.forall("sequence", lambda step: F.size(step) == 1)).where(100 * F.col("freq") >= percent * clients)
        .select(F.flatten("sequence").alias("product_ids"), F.col("freq").alias("clients"))
    )
    # Each sequence stands beside those that lead on from it, so that the costly search runs only once.
    shorter = F.slice("product_ids", F.lit(1), F.size("product_ids") - 1)
    itself = F.col("led") == F.col("product_ids")
    return (
        found.withColumn("led", F.explode(F.array("product_ids", shorter)))
        .withColumn("led_clients", F.max(F.when(itself, F.col("clients"))).over(Window.partitionBy("led")))
        .where(~itself)
        .select(
            "product_ids", "clients", (F.col("clients") / F.lit(clients)).alias("share"),
            (F.col("clients") / F.col("led_clients")).alias("next_share"),
        )
    )


def cancellation_reasons(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Per stated reason: cancellations, the sales of the twelve months before, and customers who bought again.

    An account cancels in a month if any record says so; its reason is the one recorded last.  Sales
    are summed by customer and month before they meet the cancellations, in order of time.
    """
    reason = F.nullif(F.lower(F.trim("reason")), F.lit(""))
    stated = F.struct(F.col("recorded_at").alias("at"), reason.alias("reason"))
    month = F.trunc("label_month", "month").alias("month")
    cancelled = labels.where("cancelled = 1").groupBy("customer_id", month).agg(
        F.max(F.when(reason.isNotNull(), F.col("recorded_at"))).alias("at"),
        F.collect_set(F.when(reason.isNotNull(), stated)).alias("stated"),
    ).select(
        "customer_id", "month", F.lit(True).alias("cancels"),
        F.array_min(F.transform(F.filter("stated", lambda s: s.at == F.col("at")), lambda s: s.reason)).alias("reason"),
    )
    once = lines.select("row_id", "customer_id", "order_date", "sales").dropDuplicates(["row_id"])
    sold = (
        with_sale_month(once).where("customer_id is not null and order_month is not null")
        .groupBy("customer_id", F.col("order_month").alias("month")).agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"))
    )
    number = F.year("month") * 12 + F.month("month")
    timeline = Window.partitionBy("customer_id").orderBy("number")
    merged = cancelled.unionByName(sold, allowMissingColumns=True).withColumn("number", number)
    return (
        merged.withColumn("prior", F.sum("sales").over(timeline.rangeBetween(-12, -1)))
        .withColumn("again", F.count("sales").over(timeline.rangeBetween(1, Window.unboundedFollowing)) > 0)
        .where("cancels").groupBy("reason")
        .agg(
            F.count("*").alias("cancellations"),
            F.coalesce(F.sum("prior"), F.lit(0)).cast("decimal(38,2)").alias("prior_sales"),
            F.count_if("again").alias("won_back"),
        )
    )


def first_discount_retention(lines: DataFrame, accounts: DataFrame, days: int = 365) -> DataFrame:
    """Per segment, whether customers won with a discount come back within a year as often as others.

    Shares are compared between customers who first bought in the same month and with as many lines;
    these differences are averaged, with most weight where both kinds are many.
    """
    once = with_sale_month(lines.select("row_id", "customer_id", "order_date", "discount").dropDuplicates(["row_id"]))
    per_day = (
        once.where("customer_id is not null and sale_date is not null").groupBy("customer_id", "sale_date")
        .agg(F.count("*").alias("lines"), F.max(F.col("discount") > 0).alias("discounted"))
    )
    first = F.min(F.struct("sale_date", "lines", "discounted"))
    customers = (
        per_day.withColumn("next_date", F.lead("sale_date").over(Window.partitionBy("customer_id").orderBy("sale_date")))
        .groupBy("customer_id")
        .agg(first.alias("first"), F.min("next_date").alias("second"), F.max("sale_date").alias("last"))
    )
    kind = customers.join(accounts.select("customer_id", F.trim("segment").alias("segment")), "customer_id", "left").select(
        "segment", F.col("first.sale_date").alias("day"), "first.lines", "first.discounted",
        (F.datediff("second", "first.sale_date") <= days).alias("returned"), "last",
    )
    # Counts per segment and first day; the latest sale date of all is known only now, from few rows.
    counts = kind.groupBy("segment", "day", "lines").agg(
        F.max("last").alias("last"),
        F.count_if("discounted").alias("d"), F.count_if(F.expr("discounted and returned")).alias("d_back"),
        F.count_if(F.expr("not discounted")).alias("f"), F.count_if(F.expr("not discounted and returned")).alias("f_back"),
    )
    sums = [F.sum(c).alias(c) for c in ("d", "d_back", "f", "f_back")]
    latest = F.max("last").over(Window.partitionBy())
    groups = (
        counts.withColumn("latest", latest).where(F.datediff("latest", "day") >= days)
        .groupBy("segment", F.trunc("day", "month").alias("month"), "lines").agg(*sums)
    )
    weight = F.expr("if(d > 0 and f > 0, d * f / (d + f), 0)")
    difference = F.expr("if(d > 0 and f > 0, d_back / d - f_back / f, 0)")
    return (
        groups.withColumn("weight", weight).withColumn("weighted", weight * difference).groupBy("segment")
        .agg(*sums, F.try_divide(F.sum("weighted"), F.sum("weight")).alias("adjusted_difference"))
        .select(
            "segment", F.col("d").alias("discounted_clients"), F.col("d_back").alias("discounted_returned"),
            F.col("f").alias("full_price_clients"), F.col("f_back").alias("full_price_returned"), "adjusted_difference",
        )
    )


_PRODUCT_DAYS = f"""{SALE_MONTHS_CTE},
names AS (
    SELECT lower(trim(regexp_replace(product_name, '\\s+', ' ', 'g'))) AS name, min(product_id) AS product_id
    FROM products GROUP BY 1
),
bought AS (
    SELECT DISTINCT customer_id, product_id, sale_date
    FROM sale_lines JOIN names ON name = lower(trim(regexp_replace(product, '\\s+', ' ', 'g')))
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
)"""

PRODUCT_CROSS_SELL_SQL = f"""
WITH {_PRODUCT_DAYS},
starts AS (SELECT customer_id, product_id, min(sale_date) AS start FROM bought GROUP BY ALL)
SELECT a.product_id AS first_product_id, b.product_id AS next_product_id, count(s.start) AS first_buyers,
       count(t.start) AS later_buyers, count(t.start) / nullif(count(s.start), 0) AS share,
       avg(t.start - s.start) AS avg_days
FROM products a JOIN products b ON a.product_id <> b.product_id
LEFT JOIN starts s ON s.product_id = a.product_id
LEFT JOIN starts t ON t.customer_id = s.customer_id AND t.product_id = b.product_id AND t.start > s.start
GROUP BY a.product_id, b.product_id
"""

PURCHASE_SEQUENCES_SQL = f"""
WITH RECURSIVE {_PRODUCT_DAYS},
everyone AS (SELECT count(DISTINCT customer_id) AS n FROM bought),
steps AS (SELECT DISTINCT product_id FROM bought),
-- The day on which each customer first completes a sequence; sequences that too few follow are not extended.
followed AS (
    SELECT [product_id] AS ids, customer_id, min(sale_date) AS done, count(*) OVER (PARTITION BY product_id) AS clients
    FROM bought GROUP BY product_id, customer_id
    UNION ALL
    SELECT ids, customer_id, done, count(*) OVER (PARTITION BY ids) AS clients FROM (
        SELECT list_append(f.ids, b.product_id) AS ids, f.customer_id, min(b.sale_date) AS done
        FROM followed f JOIN bought b ON b.customer_id = f.customer_id AND b.sale_date > f.done, everyone
        WHERE 100 * f.clients >= 5 * everyone.n
        GROUP BY 1, 2
    )
),
found AS (SELECT DISTINCT ids, clients FROM followed, everyone WHERE 100 * clients >= 5 * n)
SELECT f.ids AS product_ids, f.clients, f.clients / n AS share, f.clients / p.clients AS next_share
FROM everyone, found f LEFT JOIN found p ON p.ids = f.ids[:-2] AND len(f.ids) > 1
"""

CANCELLATION_REASONS_SQL = f"""
WITH {SALE_MONTHS_CTE},
stated AS (
    SELECT customer_id, date_trunc('month', label_month)::DATE AS m, recorded_at, nullif(lower(trim(reason)), '') AS reason
    FROM churn_labels WHERE cancelled = 1
),
cancelled AS (
    SELECT DISTINCT customer_id, m, (SELECT reason FROM stated r WHERE r.customer_id = s.customer_id AND r.m = s.m
                                     AND r.reason IS NOT NULL ORDER BY recorded_at DESC, reason LIMIT 1) AS reason
    FROM stated s
),
sold AS (SELECT DISTINCT row_id, customer_id, order_month, sales FROM sale_months WHERE order_month IS NOT NULL),
each AS (
    SELECT c.customer_id, c.m, c.reason,
           sum(s.sales) FILTER (s.order_month < c.m AND s.order_month >= c.m - INTERVAL 12 MONTH) AS prior,
           bool_or(s.order_month > c.m) AS again
    FROM cancelled c LEFT JOIN sold s USING (customer_id) GROUP BY ALL
)
SELECT reason, count(*) AS cancellations, coalesce(sum(prior), 0)::DECIMAL(38,2) AS prior_sales, count_if(again) AS won_back
FROM each GROUP BY reason
"""

FIRST_DISCOUNT_RETENTION_SQL = f"""
WITH {SALE_MONTHS_CTE},
sold AS (SELECT DISTINCT row_id, customer_id, sale_date, discount FROM sale_lines WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
firsts AS (SELECT customer_id, min(sale_date) AS day FROM sold GROUP BY ALL),
customers AS (
    SELECT f.customer_id, date_trunc('month', day) AS month, count_if(sale_date = day) AS lines,
           bool_or(sale_date = day AND discount > 0) AS won, bool_or(sale_date > day AND sale_date <= day + 365) AS back
    FROM firsts f JOIN sold USING (customer_id) WHERE (SELECT max(sale_date) FROM sold) - day >= 365 GROUP BY f.customer_id, day
),
kinds AS (SELECT c.*, trim(a.segment) AS segment FROM customers c LEFT JOIN accounts a USING (customer_id)),
cells AS (
    SELECT segment, count_if(won) AS d, count_if(NOT won) AS f, count_if(won AND back) / nullif(d, 0) - count_if(NOT won AND back) / nullif(f, 0) AS diff
    FROM kinds GROUP BY segment, month, lines
),
means AS (SELECT segment, sum(diff * d * f / (d + f)) / sum(d * f / (d + f)) AS mean FROM cells WHERE diff IS NOT NULL GROUP BY segment)
SELECT k.segment, count_if(won) AS discounted_clients, count_if(won AND back) AS discounted_returned,
       count_if(NOT won) AS full_price_clients, count_if(NOT won AND back) AS full_price_returned, any_value(mean) AS adjusted_difference
FROM kinds k LEFT JOIN means m ON m.segment IS NOT DISTINCT FROM k.segment GROUP BY k.segment
"""
