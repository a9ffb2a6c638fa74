"""Reruns into the same folder, long chains of account names, and days in other time zones."""

import pytest
from cohortlens.plans import account_jobs, cohort_jobs, prepare_jobs
from cohortlens.streaming import jobs


@pytest.fixture
def tables_dir(data_root):
    return f"{data_root}/sf0.001"


def test_cohort_report_can_be_rerun_into_its_folder(spark, tables_dir, tmp_path):
    (tmp_path / "report-0" / "_temporary").mkdir(parents=True)  # as a stopped run leaves it
    first = cohort_jobs.cohort_report(spark, tables_dir, str(tmp_path / "report"))
    second = cohort_jobs.cohort_report(spark, tables_dir, str(tmp_path / "report"))
    assert first.collect() == second.collect() != []
    assert sorted(map(str, spark.read.parquet(str(tmp_path / "report")).collect())) == sorted(map(str, first.collect()))


@pytest.mark.parametrize("job", [account_jobs.account_history, prepare_jobs.backfill_order_date])
def test_jobs_can_be_rerun_into_their_folder(spark, tables_dir, tmp_path, job):
    first, second = (job(spark, tables_dir, str(tmp_path / "table")).count() for _ in range(2))
    assert first == second > 0


def test_first_purchases_go_on_after_a_half_written_batch(spark, tables_dir, tmp_path):
    (tmp_path / "events" / "batch_id=0" / "_temporary" / "0").mkdir(parents=True)
    found = jobs.stream_first_purchase(spark, tables_dir, str(tmp_path))
    assert found.count() == found.select("customer_id").distinct().count() > 0


def test_daily_revenue_is_the_same_in_every_time_zone(spark, tables_dir):
    before, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = jobs.stream_daily_revenue_watermark(spark, tables_dir).collect()
            found.append({(r.sale_day, r.lines, r.sales_total) for r in rows})
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] and found[0] == found[1] == found[2]
