"""Approximate answers whose cost does not grow with the number of distinct keys.

* Distinct buyers use HyperLogLog sketches (``hll_sketch_agg``): a few KB per
  group whatever the number of customers, mergeable across partitions and
  batches, and unaffected by repeated rows.
* LTV quantiles use ``percentile_approx`` (a Greenwald-Khanna summary), which
  returns values that occur in the data.
* Heavy customers use per-partition Misra-Gries summaries: each partition
  keeps at most ``k`` counters, undercounting any key by at most
  (partition rows) / (k + 1); summed over partitions the error is at most
  N / (k + 1), so no per-customer table is ever built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cohortlens.operators.cohorts import REPORT_COLUMNS, cohort_report
from cohortlens.operators.sales import customer_totals, dated_customer_months, with_sale_month

# log2 of the HLL sketch's bucket count: 2^14 buckets, relative standard error about 0.8%.
HLL_LG_K = 14


def approx_distinct(col: str):
    """Estimated number of distinct non-NULL values of ``col`` (HLL sketch)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))


def approx_monthly_active_clients(lines: DataFrame) -> DataFrame:
    """Per sale month: estimated distinct buyers and the exact line count."""
    dated = with_sale_month(lines.select("customer_id", "order_date")).where(F.col("order_month").isNotNull())
    return dated.groupBy("order_month").agg(
        approx_distinct("customer_id").cast("long").alias("active_clients_est"), F.count(F.lit(1)).alias("lines")
    )


def approx_cohort_active_clients(lines: DataFrame) -> DataFrame:
    """Per (cohort, month index): estimated active customers, estimated cohort size and their ratio.

    The cohort of each customer is exact (it comes from the customer-month
    table); only the counting of customers is sketched.
    """
    dcm = dated_customer_months(lines)
    active = dcm.groupBy("acquisition_month", "month_index").agg(
        approx_distinct("customer_id").cast("long").alias("active_clients_est")
    )
    sizes = (
        dcm.where(F.col("month_index") == 0)
        .groupBy("acquisition_month")
        .agg(approx_distinct("customer_id").cast("long").alias("cohort_size_est"))
    )
    return active.join(sizes, "acquisition_month").withColumn(
        "retention_est", F.col("active_clients_est").cast("double") / F.col("cohort_size_est").cast("double")
    )


def approx_ltv_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of customer LTV per acquisition cohort."""
    ltv = customer_totals(lines.where(F.col("customer_id").isNotNull())).where(F.col("ltv").isNotNull())
    q = F.percentile_approx("ltv", [0.5, 0.9, 0.99], accuracy)
    return (
        ltv.groupBy("acquisition_month")
        .agg(F.count(F.lit(1)).alias("customers"), q.alias("q"))
        .select(
            "acquisition_month",
            "customers",
            F.col("q")[0].cast("decimal(28,2)").alias("ltv_p50"),
            F.col("q")[1].cast("decimal(28,2)").alias("ltv_p90"),
            F.col("q")[2].cast("decimal(28,2)").alias("ltv_p99"),
        )
    )


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        for pdf in batches:
            part = pdf["customer_id"].value_counts()
            counts = part if counts is None else counts.add(part, fill_value=0)
            if len(counts) > 4 * k:
                counts = _trim(counts, k)
        if counts is not None and len(counts):
            counts = _trim(counts, k)
            yield pd.DataFrame({"customer_id": counts.index.astype(np.int64), "count": counts.to_numpy(np.int64)})

    return summarize


def _trim(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most ``k`` counters, lowering all by the (k+1)-th largest count (Misra-Gries reduction)."""
    if len(counts) <= k:
        return counts
    threshold = np.partition(counts.to_numpy(), len(counts) - k - 1)[len(counts) - k - 1]
    reduced = counts - threshold
    return reduced[reduced > 0]


def approx_heavy_customers(lines: DataFrame, min_share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Customers holding at least ``min_share`` of the lines with a known customer.

    With ``counters`` = k, each estimate is within N / (k + 1) below the true
    count; reporting estimates of at least ``min_share`` minus that slack
    finds every customer at or above the share, and only customers close to it.
    """
    known = lines.select("customer_id").where(F.col("customer_id").isNotNull())
    total = known.agg(F.count(F.lit(1))).scalar()
    schema = StructType([StructField("customer_id", LongType()), StructField("count", LongType())])
    summaries = known.mapInPandas(_misra_gries(counters), schema)
    merged = summaries.groupBy("customer_id").agg(F.sum("count").alias("lines_est"))
    slack = 1.0 / (counters + 1)
    return merged.where(F.col("lines_est") >= (min_share - slack) * total).select(
        "customer_id", "lines_est", (F.col("lines_est").cast("double") / total.cast("double")).alias("share_est")
    )


def sample_customers(lines: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """All lines of a reproducible pseudo-random sample of customers.

    A customer is in the sample when a seeded hash of its id falls below
    ``fraction``; every line of a sampled customer is kept, so per-customer
    results on the sample are exact.  NULL customer ids are treated as one id.
    """
    h = F.xxhash64(F.coalesce(F.col("customer_id").cast("string"), F.lit("<null>")), F.lit(seed))
    return lines.where(F.pmod(h, F.lit(1_000_000)) < F.lit(int(round(fraction * 1_000_000))))


def sampled_cohort_report(lines: DataFrame, fraction: float = 0.25, seed: int = 17) -> DataFrame:
    """The cohort report computed on a customer sample, counts scaled back up by 1 / ``fraction``.

    Rates, averages and month indexes need no scaling; sales and customer
    counts are divided by the sampling fraction to estimate full-data values.
    """
    report = cohort_report(sample_customers(lines, fraction, seed))
    scale = 1.0 / fraction
    scaled = {
        "cohort_monthly_sales": (F.col("cohort_monthly_sales") * F.lit(scale)).cast("decimal(28,2)"),
        "cohort_cumulative_ltv": (F.col("cohort_cumulative_ltv") * F.lit(scale)).cast("decimal(38,2)"),
        "active_clients": F.round(F.col("active_clients") * scale).cast("long"),
        "next_month_active_clients": F.round(F.col("next_month_active_clients") * scale).cast("long"),
        "churn": F.round(F.col("churn") * scale).cast("long"),
    }
    return report.select(*[scaled.get(c, F.col(c)).alias(c) for c in REPORT_COLUMNS]).withColumn(
        "sample_fraction", F.lit(fraction)
    )
