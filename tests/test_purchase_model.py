"""The probabilistic lifetime-value model: histories, fits and expectations."""

import math
import os

import numpy as np
import pytest

from cohortlens.operators import purchase_model as pm
from tests.conftest import order_lines_rows


def test_history_by_hand(spark):
    rows = [
        (1, 7, "1/1/2024", "100"), (2, 7, "1/11/2024", "30"), (2, 7, "1/11/2024", "30"), (3, 7, " 1/11/2024 ", None),
        (4, 7, "1/31/2024", "-10"), (5, 8, "3/1/2024", "5"), (6, 8, "n/a", "5"), (7, None, "12/1/2025", "5"), (8, 8, None, "1"),
    ]
    found = pm.with_ages(pm.purchase_history(order_lines_rows(spark, rows))).orderBy("customer_id").collect()
    assert [tuple(r) for r in found] == [(7, 2, 30, 60, 10.0), (8, 0, 0, 0, None)]


def test_log_gamma():
    at = np.array([1e-3, 0.3, 1.0, 2.5, 40.0, 1e5])
    assert pm.log_gamma(at) == pytest.approx([math.lgamma(x) for x in at], rel=1e-12, abs=1e-11)


@pytest.mark.parametrize("a, b", [(0.3, 0.7), (0.5, 4.0), (1.0, 1.0), (3.0, 20.0)])
def test_nodes_give_the_moments_of_a_beta_distribution(a, b):
    places, weights = pm.beta_nodes(a, b)
    assert [weights.sum(), weights @ places] == pytest.approx([1, a / (a + b)])
    assert weights @ places**2 == pytest.approx(a * (a + 1) / ((a + b) * (a + b + 1)))


def test_expected_purchases_match_the_closed_form():
    model, times, age, span = pm.PurchaseModel(0.8, 0.5, 1.7, 3.0), 4, 2.0, 1.0
    z, term, total = span / (model.alpha + age + span), 1.0, 0.0
    for k in range(400):  # the hypergeometric series
        total += term
        term *= (model.r + times + k) * (model.b + times + k) / (model.a + model.b + times - 1 + k) / (k + 1) * z
    shrunk = ((model.alpha + age) / (model.alpha + age + span)) ** (model.r + times)
    closed = (model.a + model.b + times - 1) / (model.a - 1) * (1 - shrunk * total)
    assert pm.expected_purchases(model, np.array([times]), np.array([age]), span)[0] == pytest.approx(closed)


def simulated(n, true, spend):
    """Made-up customers who follow the model exactly."""
    draw = np.random.default_rng(5)
    rows = []
    for i in range(n):
        rate, leaves = draw.gamma(true.r, 1 / true.alpha), draw.beta(true.a, true.b)
        age = draw.uniform(1, 5)
        at, last, times = 0.0, 0.0, 0
        while True:
            at += draw.exponential(1 / rate)
            if at > age:
                break
            last, times = at, times + 1
            if draw.random() < leaves:
                break
        scale = draw.gamma(spend.q, 1 / spend.gamma)
        day_sales = float(draw.gamma(spend.p * times, 1 / scale) / times) if times else None
        rows.append((i, times, round(365 * last), round(365 * age), day_sales))
    return rows


def test_fits_find_the_parameters_of_simulated_customers(spark):
    true, spend = pm.PurchaseModel(1.5, 0.5, 1.0, 4.0), pm.SpendModel(4.0, 5.0, 200.0)
    schema = "customer_id long, frequency long, recency_days long, age_days long, avg_day_sales double"
    customers = spark.createDataFrame(simulated(20_000, true, spend), schema)
    assert np.log(pm.fit_purchases(customers)) == pytest.approx(np.log(true), abs=0.2)
    assert np.log(pm.fit_spend(customers)) == pytest.approx(np.log(spend), abs=0.2)
    assert pm.fit_purchases(customers.limit(0)) is None and pm.fit_spend(customers.limit(0)) is None


def test_no_dated_sales_give_no_rows(spark):
    history = pm.purchase_history(order_lines_rows(spark, [(1, 1, "n/a", "5"), (2, None, "1/1/2024", "5")]))
    assert pm.predict(pm.with_ages(history), None, None).isEmpty()
