"""Streaming jobs: fed in several files across a restart, they must equal the batch answers."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from cohortlens.operators.reference_sql import SALE_MONTHS_CTE
from cohortlens.streaming import jobs
from cohortlens.streaming.sources import StreamSource, read_batches
from cohortlens.streaming.tables import read_keyed
from cohortlens.sources import read_table
from cohortlens.sources.tables import SCHEMAS
from tests.conftest import order_lines_rows
from tests.oracle import assert_matches


@pytest.fixture(scope="module")
def staged(spark, data_root):
    """order_lines of the odd copy cut into four arrival files by load time, plus account changes."""
    tables = os.path.join(data_root, "odd")
    lines = read_table(spark, tables, "order_lines")
    root = tempfile.mkdtemp(prefix="cohortlens-stream-")
    ranked = lines.withColumn("part", F.ntile(4).over(Window.orderBy("loaded_at", "row_id")))
    for i in range(1, 5):
        ranked.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{root}/stage/lines_{i}")
    changes = read_table(spark, tables, "account_updates")
    halves = changes.randomSplit([0.5, 0.5], seed=3)
    for i, part in enumerate(halves, 1):
        part.coalesce(1).write.parquet(f"{root}/stage/changes_{i}")
    return tables, root


def _feed(root, name, upto, prefix):
    """Move staged files 1..upto into the landing folder (new names, as an arriving file would get)."""
    landing = f"{root}/{name}/landing"
    os.makedirs(landing, exist_ok=True)
    for i in range(1, upto + 1):
        src_dir = f"{root}/stage/{prefix}_{i}"
        for f in sorted(os.listdir(src_dir)):
            if f.endswith(".parquet"):
                target = f"{landing}/{prefix}_{i}.parquet"
                if not os.path.exists(target):
                    os.link(f"{src_dir}/{f}", target)
    return landing


def _run_twice(spark, root, name, run):
    """Run a line stream on the first two arrival files, stop, then resume with all four."""
    out = f"{root}/{name}/out"
    for upto in (2, 4):
        landing = _feed(root, name, upto, "lines")
        run(spark, StreamSource(landing, "order_lines", "lines_*.parquet", max_files_per_trigger=1), out)
    return out


def test_sales_clean_resumes_without_loss(spark, staged):
    tables, root = staged
    out = _run_twice(spark, root, "clean", jobs.run_sales_clean)
    clean = read_batches(spark, f"{out}/clean")
    quarantine = read_batches(spark, f"{out}/quarantine")
    total = read_table(spark, tables, "order_lines").count()
    assert clean.count() + quarantine.count() == total
    expected = f"""WITH {SALE_MONTHS_CTE}
        SELECT row_id, customer_id, sale_date AS order_date_clean, order_month, sales, loaded_at FROM sale_months
        WHERE order_date IS NULL OR sale_date IS NOT NULL"""
    assert_matches(clean.select(*jobs.CLEAN_COLUMNS), tables, expected)


def test_dedup_lines(spark, staged):
    tables, root = staged
    out = _run_twice(spark, root, "dedup", jobs.run_dedup_lines)
    got = spark.read.parquet(f"{out}/lines")
    assert_matches(got, tables, "SELECT DISTINCT row_id, order_id, order_date, customer_id, product, sales, loaded_at FROM order_lines")


def test_dedup_lines_with_bounded_state(spark, staged):
    tables, root = staged

    def bounded(spark, source, out):
        jobs.run_dedup_lines(spark, source, out, forget_after="36500 days")

    out = _run_twice(spark, root, "dedup_bounded", bounded)
    got = spark.read.parquet(f"{out}/lines")
    assert_matches(got, tables, "SELECT DISTINCT row_id, order_id, order_date, customer_id, product, sales, loaded_at FROM order_lines")


def _repeat_feed(spark, root):
    """Three arrival files (made-up rows): id 1 on Jan 1, again on Mar 1 after ids 2 and 3."""
    arrivals = [
        [(1, "2020-01-01"), (2, "2020-01-10")],
        [(3, "2020-02-01")],
        [(1, "2020-03-01")],
    ]
    for i, rows in enumerate(arrivals, 1):
        made = [
            {"row_id": r, "customer_id": 7, "order_date": "1/1/2020", "sales": "1.00",
             "loaded_at": dt.datetime.fromisoformat(day)}
            for r, day in rows
        ]
        order_lines_rows(spark, made).coalesce(1).write.parquet(f"{root}/stage/lines_{i}")


@pytest.mark.parametrize("forget_after, expected_ids", [(None, [1, 2, 3]), ("1 day", [1, 1, 2, 3])])
def test_dedup_forgets_ids_only_when_asked(spark, forget_after, expected_ids):
    root = tempfile.mkdtemp(prefix="cohortlens-repeats-")
    _repeat_feed(spark, root)
    out = f"{root}/run/out"
    for upto in (1, 2, 3):
        landing = _feed(root, "run", upto, "lines")
        source = StreamSource(landing, "order_lines", "lines_*.parquet", max_files_per_trigger=1)
        jobs.run_dedup_lines(spark, source, out, forget_after=forget_after)
    got = sorted(r.row_id for r in spark.read.parquet(f"{out}/lines").collect())
    assert got == expected_ids


def test_late_lines(spark, staged):
    tables, root = staged
    out = _run_twice(spark, root, "late", jobs.run_late_lines)
    expected = f"""WITH {SALE_MONTHS_CTE}
        SELECT row_id, customer_id, sale_date, loaded_at, date_diff('day', sale_date, loaded_at::DATE)::BIGINT AS lag_days,
               sales FROM sale_months WHERE sale_date IS NOT NULL AND date_diff('day', sale_date, loaded_at::DATE) >= 30"""
    assert_matches(spark.read.parquet(f"{out}/late"), tables, expected)


def test_first_purchase(spark, staged):
    tables, root = staged
    out = _run_twice(spark, root, "first", jobs.run_first_purchase)
    got = read_batches(spark, f"{out}/events").select("customer_id", "row_id", "loaded_at", "customer_name")
    expected = """SELECT customer_id, arg_min(row_id, (loaded_at, row_id)) AS row_id, min(loaded_at) AS loaded_at,
                  arg_min(customer_name, (loaded_at, row_id)) AS customer_name
                  FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id"""
    assert_matches(got, tables, expected)


def test_monthly_activity(spark, staged):
    tables, root = staged
    out = _run_twice(spark, root, "activity", jobs.run_monthly_activity)
    expected = f"""WITH {SALE_MONTHS_CTE}
        SELECT order_month, count(*)::BIGINT AS lines, sum(sales)::DECIMAL(28,2) AS sales_total,
               count(DISTINCT customer_id)::BIGINT AS active_clients
        FROM sale_months WHERE order_month IS NOT NULL GROUP BY order_month"""
    assert_matches(spark.read.parquet(f"{out}/result"), tables, expected)


def test_cohort_sizes(spark, staged):
    tables, root = staged
    out = _run_twice(spark, root, "sizes", jobs.run_cohort_sizes)
    expected = f"""WITH {SALE_MONTHS_CTE}
        SELECT acquisition_month, count(*)::BIGINT AS new_customers FROM (
            SELECT customer_id, min(order_month) AS acquisition_month FROM sale_months
            WHERE customer_id IS NOT NULL AND order_month IS NOT NULL GROUP BY customer_id) GROUP BY 1"""
    assert_matches(spark.read.parquet(f"{out}/result"), tables, expected)


def test_customer_ltv(spark, staged):
    tables, root = staged
    out = _run_twice(spark, root, "ltv", jobs.run_customer_ltv)
    expected = """SELECT customer_id, sum(sales)::DECIMAL(28,2) AS ltv, count(*)::BIGINT AS lines, max(loaded_at) AS last_loaded_at
                  FROM order_lines GROUP BY customer_id"""
    assert_matches(read_keyed(spark, f"{out}/ltv").select("customer_id", "ltv", "lines", "last_loaded_at"), tables, expected)


def test_daily_revenue_windows_close(spark, staged):
    tables, root = staged
    out = _run_twice(spark, root, "daily", jobs.run_daily_revenue)
    daily = spark.read.parquet(f"{out}/daily")
    rows = daily.collect()
    assert rows and len({r.sale_day for r in rows}) == len(rows)
    assert sum(r.lines for r in rows) <= read_table(spark, tables, "order_lines").count()


@pytest.fixture(scope="module")
def in_folders(spark):
    """Made-up sales, an account and a change of it, each table exported as a folder of files."""
    root = tempfile.mkdtemp(prefix="cohortlens-folders-")
    made = [
        {"row_id": i, "customer_id": i % 3, "customer_name": f"c{i % 3}", "order_date": f"{1 + i % 4}/1/2020",
         "sales": "2.00", "loaded_at": dt.datetime(2020, 6, 1 + i)}
        for i in range(12)
    ]
    order_lines_rows(spark, made).repartition(4).write.parquet(f"{root}/order_lines.parquet")
    day = dt.datetime(2020, 1, 1)
    account = (1, "old", None, None, None, "EMEA", "active", day, day)
    change = (1, 1, "update", dt.datetime(2020, 2, 1), "new", None, None, None, "EMEA")
    for table, row in ("accounts", account), ("account_updates", change):
        spark.createDataFrame([row], SCHEMAS[table]).write.parquet(f"{root}/{table}.parquet")
    return root


def test_account_changes_are_read_from_a_folder(spark, in_folders):
    assert [r.customer_name for r in jobs.stream_account_upsert(spark, in_folders).collect()] == ["new"]


@pytest.mark.parametrize("name, rows", [
    ("stream_cohort_report", 4),
    ("stream_cohort_sizes", 1),
    ("stream_customer_ltv", 3),
    ("stream_daily_revenue_watermark", 3),
    ("stream_dedup_lines", 12),
    ("stream_first_purchase", 3),
    ("stream_late_lines", 12),
    ("stream_monthly_activity", 4),
    ("stream_sales_clean", 12),
])
def test_streams_read_every_file_of_an_export(spark, in_folders, name, rows):
    assert getattr(jobs, name)(spark, in_folders).count() == rows
