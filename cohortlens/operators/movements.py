"""What changes from month to month: restated churn, the revenue bridge, and how labels agree with purchases.

All results start from customer months, so a customer with very many lines is one row per month
before any window or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.churn import rounded_pct
from cohortlens.operators.reference_sql import SALE_MONTHS_CTE
from cohortlens.operators.sales import known_customer_months, with_sale_month


def in_months(value: Column) -> Column:
    """A window function over each customer's months in order."""
    return value.over(Window.partitionBy("customer_id").orderBy("order_month"))


def monthly_churn_restatement(lines: DataFrame) -> DataFrame:
    """Per month, churn as it could first be reported beside churn from all lines.

    A month's churn can first be reported when the next month is over, from the lines loaded by then.
    The earliest load time of a customer month tells whether the month was known in time, so both
    figures come from one pass.
    """
    known = (
        with_sale_month(lines.select("customer_id", "order_date", "loaded_at")).where("order_month is not null")
        .groupBy("customer_id", "order_month").agg(F.min("loaded_at").alias("known_at"))
    )
    follows = F.col("customer_id").isNotNull() & (in_months(F.lead("order_month")) == F.add_months("order_month", 1))
    reportable = F.add_months("order_month", 2).cast("timestamp_ntz")
    flags = known.select(
        "order_month",
        (F.col("known_at") < reportable).alias("first"),
        F.coalesce(follows, F.lit(False)).alias("stayed_now"),
        F.coalesce(follows & (in_months(F.lead("known_at")) < reportable), F.lit(False)).alias("stayed_first"),
    )
    counts = flags.groupBy("order_month").agg(
        F.count_if("first").alias("active_clients_first"),
        F.count_if(F.expr("first and not stayed_first")).alias("churn_clients_first"),
        F.count("*").alias("active_clients_now"),
        F.count_if(F.expr("not stayed_now")).alias("churn_clients_now"),
    )
    rate = lambda of: F.when(
        F.col(f"active_clients_{of}") > 0, rounded_pct(f"churn_clients_{of}", f"greatest(active_clients_{of}, 1)")
    )
    return counts.select(
        "order_month",
        "active_clients_first", "churn_clients_first", rate("first").alias("churn_rate_pct_first"),
        "active_clients_now", "churn_clients_now", rate("now").alias("churn_rate_pct_now"),
    )


BRIDGE_PARTS = ["new_revenue", "returning_revenue", "expansion", "contraction", "lost", "closing"]


def monthly_revenue_bridge(lines: DataFrame) -> DataFrame:
    """Per calendar month, how revenue moved from the month before: by new, returning, growing, shrinking and lost customers.

    A customer month counts in its own month and, if the customer does not buy again at once, as lost
    in the next.  Opening revenue plus all movements gives closing revenue.  Months in which nobody
    bought are filled in after the months are summed up, when there is one row per month.
    """
    revenue = (
        with_sale_month(lines.select("customer_id", "order_date", "sales")).where("order_month is not null")
        .groupBy("customer_id", "order_month").agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("revenue"))
        .withColumn("before", in_months(F.lag("order_month")))
        .withColumn("base", in_months(F.lag("revenue")))
        .withColumn("after", in_months(F.lead("order_month")))
        .withColumn("stays", F.coalesce(F.col("before") == F.add_months("order_month", -1), F.lit(False)))
    )
    now, change = F.col("revenue"), F.col("revenue") - F.col("base")
    bought = {
        "new_revenue": F.when(F.col("before").isNull(), now),
        "returning_revenue": F.when(F.col("before").isNotNull() & ~F.col("stays"), now),
        "expansion": F.when(F.col("stays") & (change > 0), change),
        "contraction": F.when(F.col("stays") & (change < 0), -change),
        "closing": now,
    }
    gone = F.coalesce(F.col("after") != F.add_months("order_month", 1), F.lit(True))

    def movement(month: Column, buys: bool, parts: dict[str, Column]) -> Column:
        amounts = [parts.get(p, F.lit(None)).cast("decimal(38,2)").alias(p) for p in BRIDGE_PARTS]
        return F.struct(month.alias("month"), F.lit(buys).alias("buys"), *amounts)

    both = F.array(
        movement(F.col("order_month"), True, bought),
        F.when(gone, movement(F.add_months("order_month", 1), False, {"lost": now})),
    )
    monthly = (
        revenue.select(F.explode(F.array_compact(both)).alias("m")).select("m.*")
        .groupBy("month").agg(F.max("buys").alias("buys"), *(F.sum(p).alias(p) for p in BRIDGE_PARTS))
    )
    # From here on there is one row per calendar month.
    in_order = Window.partitionBy().orderBy("month")
    last = F.max(F.when(F.col("buys"), F.col("month"))).over(Window.partitionBy())
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), F.col("month"))
    filled = (
        monthly.withColumn("last", last).where("month <= last").withColumn("until", until)
        .withColumn("order_month", F.explode(F.expr("sequence(month, until, interval 1 month)")))
    )
    amount = lambda part: F.coalesce(F.when(F.col("order_month") == F.col("month"), F.col(part)), F.lit(0)).cast("decimal(38,2)")
    amounts = filled.select("order_month", *(amount(p).alias(p) for p in BRIDGE_PARTS))
    opening = F.lag("closing", 1, 0).over(Window.partitionBy().orderBy("order_month")).cast("decimal(38,2)")
    return amounts.select("order_month", opening.alias("opening"), *BRIDGE_PARTS)


def churn_label_agreement(lines: DataFrame, labels: DataFrame, sources: DataFrame) -> DataFrame:
    """Per label month, labelled cancellations beside customers who stopped buying.

    Records that disagree about an account and month are weighed by who entered them (1 if unknown);
    a tie counts as cancelled.  Records, their sources and customers who stopped are laid under each
    other and grouped, so nothing is joined.
    """
    record = ["customer_id", "label_month", "recorded_at"]
    says = lambda value: (F.col("cancelled") == value).alias(f"says_{value}")
    weighed = (
        labels.select(*record, says(1), says(0))
        .unionByName(sources.select(*record, "weight"), allowMissingColumns=True)
        .groupBy(*record).agg(F.max("says_1").alias("says_1"), F.max("says_0").alias("says_0"), F.max("weight").alias("weight"))
        .where("says_1 is not null")
    )
    weight = F.coalesce("weight", F.lit(1)).cast("long")
    votes = weighed.select(
        "customer_id", "label_month",
        F.when(F.col("says_1"), weight).otherwise(0).alias("for"), F.when(F.col("says_0"), weight).otherwise(0).alias("against"),
    )
    buys_on = F.coalesce(in_months(F.lead("order_month")) == F.add_months("order_month", 1), F.lit(False))
    stops = (
        known_customer_months(lines).withColumn("buys_on", buys_on).where("not buys_on")
        .select("customer_id", F.add_months("order_month", 1).alias("label_month"), F.lit(True).alias("stopped"))
    )
    accounts = (
        votes.unionByName(stops, allowMissingColumns=True).groupBy("customer_id", "label_month")
        .agg(F.sum("for").alias("for"), F.sum("against").alias("against"), F.coalesce(F.max("stopped"), F.lit(False)).alias("stopped"))
        .withColumn("labelled", F.col("for").isNotNull())
        .withColumn("cancelled", F.expr("labelled and for >= against"))
    )
    return (
        accounts.groupBy("label_month")
        .agg(
            F.count_if("stopped").alias("stopped_clients"),
            F.count_if("labelled").alias("labelled_clients"),
            F.count_if("cancelled").alias("cancelled_clients"),
            F.count_if(F.expr("labelled and stopped")).alias("labelled_stopped"),
            F.count_if(F.expr("cancelled and stopped")).alias("agreed"),
        )
        .where("labelled_clients > 0")
        .withColumn("precision", F.try_divide(F.col("agreed").cast("double"), F.col("labelled_stopped")))
        .withColumn("recall", F.try_divide(F.col("agreed").cast("double"), F.col("cancelled_clients")))
    )


_PCT = "((({part}) * 20000 + {whole}) // (2 * {whole}) / 100.0)::DECIMAL(5,2)"

MONTHLY_CHURN_RESTATEMENT_SQL = f"""
WITH {SALE_MONTHS_CTE},
cut AS (SELECT DISTINCT order_month AS m, (order_month + INTERVAL 2 MONTH)::TIMESTAMP AS until FROM sale_months WHERE order_month IS NOT NULL),
seen AS (
    SELECT c.m, coalesce(s.customer_id::VARCHAR, 'none') AS who,
           bool_or(s.order_month = c.m) AS now, bool_or(s.order_month = c.m AND s.loaded_at < c.until) AS first,
           bool_or(s.order_month > c.m AND s.customer_id IS NOT NULL) AS on_now,
           bool_or(s.order_month > c.m AND s.customer_id IS NOT NULL AND s.loaded_at < c.until) AS on_first
    FROM cut c JOIN sale_months s ON s.order_month IN (c.m, c.m + INTERVAL 1 MONTH)
    GROUP BY ALL
),
n AS (
    SELECT m AS order_month, count_if(first) AS a1, count_if(first AND NOT on_first) AS c1,
           count_if(now) AS a2, count_if(now AND NOT on_now) AS c2
    FROM seen GROUP BY m
)
SELECT order_month, a1 AS active_clients_first, c1 AS churn_clients_first,
       CASE WHEN a1 > 0 THEN {_PCT.format(part="c1", whole="a1")} END AS churn_rate_pct_first,
       a2 AS active_clients_now, c2 AS churn_clients_now, {_PCT.format(part="c2", whole="a2")} AS churn_rate_pct_now
FROM n
"""

MONTHLY_REVENUE_BRIDGE_SQL = f"""
WITH {SALE_MONTHS_CTE},
dated AS (SELECT coalesce(customer_id::VARCHAR, 'none') AS who, order_month AS m, coalesce(sales, 0) AS sales FROM sale_months WHERE order_month IS NOT NULL),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM dated),
firsts AS (SELECT who, min(m) AS first FROM dated GROUP BY who),
pairs AS (
    SELECT s.m, d.who, f.first, sum(d.sales) FILTER (d.m = s.m) AS now, sum(d.sales) FILTER (d.m < s.m) AS base
    FROM months s JOIN dated d ON d.m IN (s.m, s.m - INTERVAL 1 MONTH) JOIN firsts f USING (who)
    GROUP BY ALL
)
SELECT s.m AS order_month,
       coalesce(sum(base), 0)::DECIMAL(38,2) AS opening,
       coalesce(sum(now) FILTER (first = s.m), 0)::DECIMAL(38,2) AS new_revenue,
       coalesce(sum(now) FILTER (first < s.m AND base IS NULL), 0)::DECIMAL(38,2) AS returning_revenue,
       coalesce(sum(now - base) FILTER (now > base), 0)::DECIMAL(38,2) AS expansion,
       coalesce(sum(base - now) FILTER (now < base), 0)::DECIMAL(38,2) AS contraction,
       coalesce(sum(base) FILTER (now IS NULL), 0)::DECIMAL(38,2) AS lost,
       coalesce(sum(now), 0)::DECIMAL(38,2) AS closing
FROM months s LEFT JOIN pairs p ON p.m = s.m GROUP BY s.m
"""

CHURN_LABEL_AGREEMENT_SQL = f"""
WITH {SALE_MONTHS_CTE},
bought AS (SELECT DISTINCT customer_id, order_month FROM sale_months WHERE customer_id IS NOT NULL AND order_month IS NOT NULL),
stopped AS (
    SELECT customer_id, (order_month + INTERVAL 1 MONTH)::DATE AS label_month FROM bought
    EXCEPT SELECT customer_id, order_month FROM bought
),
records AS (SELECT DISTINCT customer_id, label_month, recorded_at, cancelled FROM churn_labels),
weights AS (SELECT customer_id, label_month, recorded_at, max(weight) AS weight FROM label_sources GROUP BY ALL),
labelled AS (
    SELECT customer_id, label_month, sum(coalesce(weight, 1) * (2 * cancelled - 1)) >= 0 AS cancelled
    FROM records LEFT JOIN weights USING (customer_id, label_month, recorded_at) GROUP BY ALL
),
n AS (
    SELECT label_month, count(*) AS labelled_clients, count_if(cancelled) AS cancelled_clients,
           count(s.customer_id) AS labelled_stopped, count_if(cancelled AND s.customer_id IS NOT NULL) AS agreed
    FROM labelled LEFT JOIN stopped s USING (customer_id, label_month) GROUP BY ALL
)
SELECT label_month, (SELECT count(*) FROM stopped s WHERE s.label_month = n.label_month) AS stopped_clients,
       labelled_clients, cancelled_clients, labelled_stopped, agreed,
       agreed / nullif(labelled_stopped, 0) AS precision, agreed / nullif(cancelled_clients, 0) AS recall
FROM n
"""
