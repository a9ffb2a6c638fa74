"""Monthly movements, purchase journeys and recovered dates on hand-built sales with known results."""

from datetime import date, datetime
from decimal import Decimal

from cohortlens.operators import journeys, movements
from cohortlens.sources import  CHURN_LABELS_SCHEMA, LABEL_SOURCES_SCHEMA, PRODUCTS_SCHEMA
from tests.conftest import order_lines_rows


def day(text: str) -> datetime:
    return datetime.fromisoformat(text)


def catalogue(spark, *names: str):
    return spark.createDataFrame([(i, n, "f", "flat", None, None) for i, n in enumerate(names, 1)], PRODUCTS_SCHEMA)


def test_bridge_balances_and_fills_empty_months(core_lines):
    rows = {r.order_month: r for r in movements.monthly_revenue_bridge(core_lines).collect()}
    assert sorted(rows) == [date(2020 + m // 12, m % 12 + 1, 1) for m in range(14)]
    for r in rows.values():
        assert r.opening + r.new_revenue + r.returning_revenue + r.expansion - r.contraction - r.lost == r.closing
    feb = rows[date(2020, 2, 1)]
    assert (feb.opening, feb.new_revenue, feb.contraction, feb.lost, feb.closing) == (360, 60, 120, 210, 90)
    assert rows[date(2020, 4, 1)].returning_revenue == 60 and rows[date(2020, 6, 1)].closing == 0


def test_bridge_of_no_sales_is_empty(core_lines):
    assert movements.monthly_revenue_bridge(core_lines.where("false")).collect() == []


def test_restated_churn_counts_a_late_line_only_now(spark):
    at = {"loaded_at": day("2024-02-10")}
    lines = order_lines_rows(spark, [
        {"row_id": 1, "customer_id": 1, "order_date": "1/5/2024", **at},
        {"row_id": 2, "customer_id": 2, "order_date": "1/6/2024", **at},
        {"row_id": 3, "customer_id": 1, "order_date": "2/5/2024", **at},
        {"row_id": 4, "customer_id": 2, "order_date": "2/6/2024", "loaded_at": day("2024-03-01")},
        {"row_id": 5, "customer_id": 3, "order_date": "1/7/2024", "loaded_at": day("2024-05-01")},
    ])
    jan = movements.monthly_churn_restatement(lines).where("order_month = '2024-01-01'").first()
    assert tuple(jan)[1:] == (2, 1, Decimal("50.00"), 3, 1, Decimal("33.33"))


def test_labels_that_disagree_are_weighed(spark):
    lines = order_lines_rows(spark, [(1, 1, "1/5/2024", 1), (2, 2, "1/5/2024", 1), (3, 3, "1/5/2024", 1)])
    feb, early, late = date(2024, 2, 1), day("2024-02-02"), day("2024-02-03")
    labels = [(1, feb, 1, early, None), (1, feb, 0, late, None), (2, feb, 1, early, None), (2, feb, 0, late, None)]
    sources = [(1, feb, late, "system", "s", 4), (2, feb, early, "system", "s", 4), (2, feb, early, "system", "s", 4)]
    found = movements.churn_label_agreement(
        lines, spark.createDataFrame(labels, CHURN_LABELS_SCHEMA), spark.createDataFrame(sources, LABEL_SOURCES_SCHEMA)
    )
    assert [tuple(r) for r in found.collect()] == [(feb, 3, 2, 1, 2, 1, 0.5, 1.0)]


def test_cross_sell_counts_later_starts_only(spark):
    bought = [(1, "A", "1/1/2024"), (1, "B", "1/11/2024"), (1, "A", "2/1/2024"), (2, "A", "1/1/2024"), (2, "B", "1/1/2024")]
    lines = order_lines_rows(spark, [
        {"row_id": i, "customer_id": c, "product": p, "order_date": d} for i, (c, p, d) in enumerate(bought)
    ])
    found = {(r[0], r[1]): tuple(r)[2:] for r in journeys.product_cross_sell(lines, catalogue(spark, "a", "b", "c")).collect()}
    assert found[1, 2] == (2, 1, 0.5, 10.0) and found[2, 1] == (2, 0, 0.0, None)
    assert found[3, 1] == (0, 0, None, None) and len(found) == 6


def test_sequences_may_repeat_a_product(spark):
    days = ["1/1/2024", "1/2/2024", "1/3/2024"]
    lines = order_lines_rows(spark, [
        {"row_id": i, "customer_id": 1, "product": p, "order_date": d} for i, (p, d) in enumerate(zip("ABA", days))
    ])
    found = {tuple(r.product_ids): (r.clients, r.share, r.next_share) for r in journeys.purchase_sequences(lines, catalogue(spark, "A", "B")).collect()}
    assert set(found) == {(1,), (2,), (1, 2), (2, 1), (1, 1), (1, 2, 1)}
    assert found[1, 2, 1] == (1, 1.0, 1.0) and found[1,] == (1, 1.0, None)


def test_sequences_leave_out_lines_without_customer_date_or_known_product(spark):
    bought = [
        (1, "A", "1/1/2024"), (1, "b ", "1/2/2024"), (2, "A", "1/1/2024"), (2, "B", "1/1/2024"),
        (None, "A", "1/1/2024"), (3, None, "1/1/2024"), (3, "C", "1/1/2024"), (3, "A", None), (3, "A", "soon"),
    ]
    lines = order_lines_rows(spark, [
        {"row_id": i, "customer_id": c, "product": p, "order_date": d} for i, (c, p, d) in enumerate(bought)
    ] * 2)
    products = catalogue(spark, "A", "B")
    found = {tuple(r.product_ids): tuple(r)[1:] for r in journeys.purchase_sequences(lines, products).collect()}
    assert found == {(1,): (2, 1.0, None), (2,): (2, 1.0, None), (1, 2): (1, 0.5, 0.5)}
    assert journeys.purchase_sequences(lines.where("false"), products).collect() == []


def test_sequences_read_the_lines_and_are_sought_once(spark):
    lines = order_lines_rows(spark, [
        {"row_id": i, "customer_id": i % 3, "product": "AB"[i % 2], "order_date": f"1/{i + 1}/2024"} for i in range(12)
    ])
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    found = journeys.purchase_sequences(lines.mapInArrow(counted, lines.schema), catalogue(spark, "A", "B"))
    assert found.count() > 0 and read.value == 12
    assert found._jdf.queryExecution().sparkPlan().toString().count("Scan ExistingRDD") == 1
