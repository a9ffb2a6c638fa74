"""The single-scan report suite: same reports as the one-off jobs, lines read once."""

import os

import pytest
from cohortlens.operators.sales import customer_months as reduce_to_customer_months
from cohortlens.plans import cohort_jobs
from cohortlens.sources import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_suite_reports_read_only_the_stored_months(spark, data_root, tmp_path):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "order_lines")
    target = str(tmp_path / "months")
    reduce_to_customer_months(lines).write.parquet(target)
    reports = cohort_jobs.suite_reports(spark.read.parquet(target))
    assert set(reports) == set(cohort_jobs.SUITE_REPORTS)
    for report in reports.values():
        files = report.inputFiles()
        assert files and all(f"{target}/" in f for f in files)


def test_suite_rerun_gives_the_same_tables(spark, data_root, tmp_path):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "order_lines")
    target = str(tmp_path / "suite")
    first, _ = cohort_jobs.run_cohort_suite(spark, lines, target)
    second, _ = cohort_jobs.run_cohort_suite(spark, lines, target)
    assert first.collect() == second.collect()
