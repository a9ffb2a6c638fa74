"""Order ranks and previous months, including groups cut across many partitions."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import enrich
from cohortlens.plans import prepare_jobs
from cohortlens.sources import read_table
from tests.conftest import order_lines_rows
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_enriched_sales_matches_sql(spark, data_root, name):
    tables = os.path.join(data_root, name)
    lines = read_table(spark, tables, "order_lines")
    assert_matches(enrich.enriched_sales(lines), tables, enrich.ENRICHED_SALES_SQL)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_view_without_amounts_matches_sql(spark, data_root, name):
    tables = os.path.join(data_root, name)
    lines = read_table(spark, tables, "order_lines")
    published = enrich.publish_view(enrich.enriched_view(lines), "enriched_view_test")
    assert "sales" not in published.columns
    assert_matches(published, tables, enrich.ENRICHED_VIEW_SQL)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_previous_order_month_matches_sql(spark, data_root, name):
    tables = os.path.join(data_root, name)
    lines = read_table(spark, tables, "order_lines")
    assert_matches(enrich.previous_order_month(lines), tables, enrich.PREVIOUS_ORDER_MONTH_SQL)


def test_hot_customer_spanning_partitions(spark):
    # One customer owns most lines, so range partitioning must cut it into many pieces.
    rows = [(i, 7 if i % 5 else i % 3, f"{1 + i % 12}/{1 + i % 28}/{2019 + i % 3}", "1.00") for i in range(1, 3001)]
    rows += [(5000, None, None, "2.00"), (5001, None, "1/1/2020", "2.00"), (5001, None, "1/1/2020", "2.00")]
    lines = order_lines_rows(spark, rows)
    out = enrich.enriched_sales(lines.repartition(13))
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {(r.customer_id, r.order_rank): r for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    hot = sorted(r.order_rank for (c, _), r in got.items() if c == 7)
    assert hot == list(range(1, len(hot) + 1))
    # Ranks follow (date, row_id) order within the customer.
    ordered = sorted((r.order_date, r.row_id, r.order_rank) for (c, _), r in got.items() if c == 7)
    assert [x[2] for x in ordered] == list(range(1, len(ordered) + 1))
    assert {r.acquisition_month for (c, _), r in got.items() if c == 7} == {min(x[0] for x in ordered).replace(day=1)}
    nulls = sorted(r.order_rank for (c, _), r in got.items() if c is None)
    assert nulls == [1, 2, 3]


def test_view_is_replaced(spark, core_lines):
    first = enrich.publish_view(enrich.enriched_sales(core_lines), "enriched_sales_test")
    assert first.count() == 12
    again = enrich.publish_view(enrich.enriched_sales(core_lines.where(F.col("customer_id") == 1)), "enriched_sales_test")
    assert again.count() == 5


def test_enrichment_never_windows_raw_lines_by_customer(spark, data_root):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "order_lines")
    plan = enrich.enriched_sales(lines)._jdf.queryExecution().executedPlan().toString()
    # The only windows run over per-partition statistics, never over lines partitioned by customer.
    assert "hashpartitioning(customer_id" not in plan
    assert "rangepartitioning(_seq_group_null" in plan and "MapInPandas" in plan


def test_ranks_across_many_partitions_and_small_batches(spark):
    # Made-up lines: one customer owns four fifths of them, so with 40 range partitions and
    # 7-row Arrow batches its run crosses many partition and batch boundaries.
    rows = [(i, 7 if i % 5 else i % 4, f"{1 + i % 12}/{1 + i % 28}/{2019 + i % 3}", "1.00") for i in range(1, 2001)]
    rows += [(3000, None, None, "2.00"), (3001, None, "1/1/2020", "2.00"), (3002, 7, "bad", "1.00")]
    lines = order_lines_rows(spark, rows)
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        enriched = enrich.enriched_sales(lines).collect()
        previous = enrich.previous_order_month(lines).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    def parse(text):
        try:
            m, d, y = (int(x) for x in text.split("/"))
            return dt.date(y, m, d)
        except (AttributeError, ValueError):
            return None

    by_customer = {}
    for row_id, customer, text, _ in rows:
        by_customer.setdefault(customer, []).append((parse(text), row_id))
    want_rank, want_prev = {}, []
    for customer, items in by_customer.items():
        items.sort(key=lambda x: (x[0] is None, x[0] or dt.date.min, x[1]))
        months = [d.replace(day=1) if d else None for d, _ in items]
        for rank, (_, row_id) in enumerate(items, 1):
            want_rank[row_id] = rank
        want_prev += [(customer, m, months[i - 1] if i else None) for i, m in enumerate(months)]
    assert {r.row_id: r.order_rank for r in enriched} == want_rank
    key = lambda t: (t[0] is None, t[0] or 0, t[1] is None, t[1] or dt.date.min, t[2] is None, t[2] or dt.date.min)
    got_prev = sorted(((r.customer_id, r.order_month, r.previous_month) for r in previous), key=key)
    assert got_prev == sorted(want_prev, key=key)


def test_previous_month_moves_no_amounts_or_texts(spark, core_lines, tmp_path):
    core_lines.write.parquet(str(tmp_path / "lines"))
    plan = enrich.previous_order_month(spark.read.parquet(str(tmp_path / "lines")))._jdf.queryExecution().executedPlan().toString()
    assert "sales" not in plan
    moved = next(line for line in plan.splitlines() if "MapInArrow" in line)
    assert "sale_date" in moved and "order_date" not in moved


def test_large_customer_ids_stay_exact_beside_missing_ones(spark):
    large = 2**53 + 1
    lines = order_lines_rows(spark, [
        (1, large, "1/5/2024", None), (2, None, "2/5/2024", "1.50"), (3, large, "3/5/2024", "2.25"), (3, large, "3/5/2024", "2.25"),
        (4, large, "soon", "1.00"), (5, large - 1, None, "1.00"),
    ]).coalesce(1)
    found = enrich.previous_order_month(lines).collect()
    jan, feb, mar = (dt.date(2024, m, 1) for m in (1, 2, 3))
    assert {tuple(r) for r in found} == {
        (large, jan, None), (None, feb, None), (large, mar, jan), (large, mar, mar), (large, None, mar), (large - 1, None, None)
    }
    assert len(found) == 6 and enrich.previous_order_month(lines.where("false")).collect() == []
    amounts = enrich.enriched_sales(lines).where("row_id = 3").select("customer_id", "order_rank", "sales").collect()
    assert sorted((r[0], r[1], str(r[2])) for r in amounts) == [(large, 2, "2.25"), (large, 3, "2.25")]


def test_previous_month_job_sorts_the_lines_once(spark, tmp_path):
    # One customer owns most lines and is cut across partitions.
    rows = [(i, 7 if i % 5 else i % 11 or None, f"{1 + i % 12}/{1 + i % 28}/{2019 + i % 3}" if i % 13 else None, "1.00") for i in range(2000)]
    order_lines_rows(spark, rows).repartition(5).write.parquet(str(tmp_path / "order_lines.parquet"))
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        made = prepare_jobs.previous_order_month(spark, str(tmp_path))
        # Both readings of the ranged lines show their exchange; a third one would sort the result again.
        assert made._jdf.queryExecution().executedPlan().toString().count("rangepartitioning") == 2
        found = [(r.customer_id is None, r.customer_id, r.order_month is None, r.order_month) for r in made.collect()]
        made.write.parquet(str(tmp_path / "written"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(found) == 2000 and found == sorted(found, key=lambda r: (r[0], r[1] or 0, r[2], r[3] or dt.date.min))
    files = sorted((tmp_path / "written").glob("*.parquet"))
    written = [(r["customer_id"], r["order_month"]) for f in files for r in pq.read_table(f).to_pylist()]
    assert written == [(r[1], r[3]) for r in found]
