import os

from pyspark.sql import functions as F

from cohortlens.plans import prepare_jobs
from cohortlens.sources import read_table
from tests.oracle import assert_matches

CLEAN_BY_MONTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines),
p AS (
    SELECT *, CASE WHEN regexp_full_match(trim(order_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   THEN try_strptime(trim(order_date), '%m/%d/%Y')::DATE END AS sale_date FROM d
)
SELECT date_trunc('month', sale_date)::DATE AS order_month, count(*)::BIGINT AS lines FROM p
WHERE order_date IS NULL OR sale_date IS NOT NULL GROUP BY 1
"""


def _snapshot(folder):
    out = {}
    for root, _, files in os.walk(folder):
        for f in files:
            if f.endswith(".parquet"):
                out.setdefault(os.path.relpath(root, folder), []).append(f)
    return out


def test_partitioned_write_and_rerun(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    lines = read_table(spark, tables, "order_lines")
    target = str(tmp_path / "clean")
    first = prepare_jobs.run_clean_sales_partitioned(spark, lines, target)
    assert_matches(first, tables, CLEAN_BY_MONTH_SQL)
    stored = spark.read.parquet(target)
    assert stored.count() == sum(r.lines for r in first.collect())
    # A rerun with the same lines leaves the same content.
    before = sorted(map(tuple, stored.select("row_id", "order_month").collect()))
    prepare_jobs.run_clean_sales_partitioned(spark, lines, target)
    assert sorted(map(tuple, spark.read.parquet(target).select("row_id", "order_month").collect())) == before
    # New lines for one month rewrite only that month's partition.
    snap = _snapshot(target)
    one_month = lines.where(F.col("order_date").rlike(r"^0?1/[0-9]+/2024$"))
    assert one_month.count() > 0
    prepare_jobs.run_clean_sales_partitioned(spark, one_month, target)
    after = _snapshot(target)
    changed = {k for k in set(snap) | set(after) if snap.get(k) != after.get(k)}
    assert changed == {"order_month=2024-01-01"}
