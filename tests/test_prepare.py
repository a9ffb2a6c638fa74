import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortlens.operators import prepare
from cohortlens.plans import prepare_jobs
from cohortlens.sources import read_table
from tests.conftest import order_lines_rows
from tests.oracle import assert_matches, duck_rows

PARSE_CASES = [
    ("01/05/2020", dt.date(2020, 1, 5)),
    ("1/5/2020", dt.date(2020, 1, 5)),
    (" 1/5/2020 ", dt.date(2020, 1, 5)),
    ("02/29/2020", dt.date(2020, 2, 29)),
    (None, None),
]
BAD_TEXTS = ["02/29/2021", "13/01/2020", "2020-01-05", "n/a", "01-05-2020", "1/5/20", "1/5/2020 10:30", "", "001/5/2020"]


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_strict_parse_accepts_valid(spark):
    lines = order_lines_rows(spark, [(i, 1, t, "1.00") for i, (t, _) in enumerate(PARSE_CASES)])
    got = {r.row_id: r.order_date_clean for r in prepare.backfill_sale_dates(lines).collect()}
    assert got == {i: want for i, (_, want) in enumerate(PARSE_CASES)}


@pytest.mark.parametrize("text", BAD_TEXTS)
def test_strict_backfill_fails_and_writes_nothing(spark, tmp_path, text):
    lines = order_lines_rows(spark, [(1, 1, "1/5/2020", "1.00"), (2, 1, text, "2.00")])
    target = str(tmp_path / "out")
    with pytest.raises(PySparkException):
        prepare_jobs.run_sales_date_backfill(spark, lines, target)
    assert not os.path.exists(target) or not [f for f in os.listdir(target) if f.endswith(".parquet")]


def test_backfill_round_trip(spark, tmp_path):
    lines = order_lines_rows(spark, [(1, 1, "1/5/2020", "1.00"), (2, None, None, None), (2, None, None, None)])
    out, counts = prepare_jobs.run_sales_date_backfill(spark, lines, str(tmp_path / "t"))
    assert counts == {"null_order_date_clean": 2}
    assert out.columns == prepare_jobs.CLEAN_OUTPUT_COLUMNS
    assert sorted((r.row_id, r.order_month) for r in out.collect()) == [(1, dt.date(2020, 1, 1)), (2, None), (2, None)]


def test_quarantine_matches_sql_and_counts_add_up(spark, tables_dir, tmp_path):
    lines = read_table(spark, tables_dir, "order_lines")
    quarantine, counts = prepare_jobs.run_sales_date_quarantine(spark, lines, str(tmp_path / "q"))
    assert_matches(quarantine, tables_dir, prepare.SALES_DATE_QUARANTINE_SQL)
    assert counts["clean"] + counts["quarantined"] == lines.count()


def test_date_quality_matches_sql(spark, tables_dir):
    assert_matches(prepare_jobs.date_quality_report(spark, tables_dir), tables_dir, prepare.DATE_QUALITY_REPORT_SQL)


def test_distinct_dates_sorted(spark, tables_dir):
    out = prepare_jobs.distinct_dates_sorted(spark, tables_dir)
    assert_matches(out, tables_dir, prepare.DISTINCT_DATES_SORTED_SQL, ordered_by=["order_date"])


def test_distinct_dates_sample(spark, tables_dir):
    out = [r.order_date for r in prepare_jobs.distinct_dates_sample(spark, tables_dir).collect()]
    _, all_values = duck_rows(tables_dir, "SELECT DISTINCT order_date FROM order_lines")
    assert len(out) == min(50, len(all_values)) and len(set(out)) == len(out)
    assert set(out) <= {v[0] for v in all_values}


def test_preview_rows_are_input_rows(spark, tables_dir):
    preview = prepare_jobs.table_preview(spark, tables_dir)
    lines = read_table(spark, tables_dir, "order_lines")
    assert preview.count() == 50
    assert preview.subtract(lines).count() == 0


def test_schema_reports(spark, tables_dir):
    described = {r.column_name: r.data_type for r in prepare_jobs.schema_describe(spark, tables_dir).collect()}
    assert described["sales"] == "decimal(18,2)" and described["loaded_at"] == "timestamp_ntz"
    assert described["row_id"] == "bigint" and described["quantity"] == "int"
    names = [r.column_name for r in prepare_jobs.schema_column_names(spark, tables_dir).collect()]
    assert names[-2:] == ["order_date_clean", "order_month"] and len(names) == len(described) + 2


def test_empty_input(spark):
    empty = order_lines_rows(spark, [])
    assert prepare.date_quality_report(empty).count() == 0
    assert prepare.schema_describe(spark, empty).count() == 21
    assert prepare.backfill_sale_dates(empty).where(F.col("order_date_clean").isNull()).count() == 0


def test_lenient_date_backfill_matches_sql(spark, tables_dir, tmp_path):
    lines = read_table(spark, tables_dir, "order_lines")
    out = prepare_jobs.run_backfill_order_date(spark, lines, str(tmp_path / "d"))
    assert out.count() == lines.count()
    assert_matches(out, tables_dir, prepare.BACKFILL_ORDER_DATE_SQL)


def test_month_backfill_matches_sql(spark, tables_dir, tmp_path):
    lines = read_table(spark, tables_dir, "order_lines")
    out = prepare_jobs.run_backfill_order_month(spark, lines, str(tmp_path / "m"))
    assert_matches(out, tables_dir, prepare.BACKFILL_ORDER_MONTH_SQL)


def test_lenient_backfill_keeps_bad_texts_as_null(spark, tmp_path):
    lines = order_lines_rows(spark, [(1, 1, "1/5/2020", "1.00"), (2, 1, "n/a", "2.00"), (3, 1, None, "3.00")])
    out = prepare_jobs.run_backfill_order_month(spark, lines, str(tmp_path / "m"))
    got = sorted((r.row_id, r.order_date_clean, r.order_month) for r in out.collect())
    assert got == [(1, dt.date(2020, 1, 5), dt.date(2020, 1, 1)), (2, None, None), (3, None, None)]


def test_backfill_keeps_an_existing_table(spark, tmp_path):
    lines = order_lines_rows(spark, [(1, 1, "1/5/2020", "1.00")])
    target = str(tmp_path / "d")
    first = prepare_jobs.run_backfill_order_date(spark, lines, target).collect()
    assert prepare_jobs.run_backfill_order_date(spark, lines.where("false"), target).collect() == first != []
