"""Probabilistic lifetime value: how often customers will buy, how much, and whether they have left.

Purchases follow the BG/NBD model: a customer buys at a rate of their own and may leave for good after any
purchase, with a chance of their own.  What they spend follows the gamma-gamma model.  Both are fitted
by maximum likelihood.  Every step of a fit is one pass over the stored customers that brings back a single
row of sums, so no customer leaves the executors and nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.sales import with_sale_month

YEAR = 365  # days; the fits measure time in years
HORIZON_DAYS = 365
MAX_PASSES = 200
STEEPEST = 1e-9  # slope of the mean log-likelihood at which a fit has ended
LONGEST_STEP = 2.0  # in logarithms of the parameters
NODES = 64  # of the integral over the chance to leave

# Log-likelihood of every customer, given the parameters and the customers' columns.
Likelihood = Callable[..., np.ndarray]


class PurchaseModel(NamedTuple):
    """Rates are gamma(r, alpha) and chances to leave beta(a, b) distributed over the customers."""

    r: float
    alpha: float
    a: float
    b: float


class SpendModel(NamedTuple):
    """A day's sales are gamma(p, v) distributed, and v is gamma(q, gamma) distributed over the customers."""

    p: float
    q: float
    gamma: float

    def mean(self) -> float | None:
        """The population's mean sales of a day; the model has none if q is 1 or less."""
        return self.p * self.gamma / (self.q - 1) if self.q > 1 else None


def purchase_history(lines: DataFrame) -> DataFrame:
    """One row per customer: distinct sale dates after the first, first and last date, mean sales of the later dates.

    Copies of a line count once; lines without customer or date are ignored; NULL sales are 0.
    """
    sold = with_sale_month(lines.select("row_id", "customer_id", "order_date", "sales"))
    days = (
        sold.where("customer_id is not null and sale_date is not null").dropDuplicates(["row_id"])
        .groupBy("customer_id", "sale_date").agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"))
    )
    later = F.sum("sales") - F.min_by("sales", "sale_date")
    return days.groupBy("customer_id").agg(
        (F.count("*") - 1).alias("frequency"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.try_divide(later.cast("double"), F.count("*") - 1).alias("avg_day_sales"),
    )


def log_gamma(z: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function right of zero, for complex numbers near the real line too."""
    product = 1.0
    for k in range(8):
        product = product * (z + k)
    z = z + 8
    series = (1 / 12 - (1 / 360 - (1 / 1260 - (1 / 1680 - 1 / 1188 / z**2) / z**2) / z**2) / z**2) / z
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + series - np.log(product)


def odds_of_having_left(r, alpha, a, b, frequency, recency, age) -> np.ndarray:
    """Logarithm of the odds; customers with one purchase date cannot have left."""
    again = np.maximum(frequency, 1)
    odds = np.log(a / (b + again - 1)) + (r + again) * np.log((alpha + age) / (alpha + recency))
    return np.where(frequency > 0, odds, -np.inf)


def purchase_likelihood(r, alpha, a, b, frequency, recency, age) -> np.ndarray:
    """Log-likelihood of purchase dates under the BG/NBD model."""
    left = odds_of_having_left(r, alpha, a, b, frequency, recency, age)
    larger = left.real > 0
    either = np.where(larger, left, 0) + np.log1p(np.exp(np.where(larger, -left, left)))
    stayed = log_gamma(b + frequency) - log_gamma(b) + log_gamma(a + b) - log_gamma(a + b + frequency)
    rate = log_gamma(r + frequency) - log_gamma(r) + r * np.log(alpha) - (r + frequency) * np.log(alpha + age)
    return rate + stayed + either


def spend_likelihood(p, q, gamma, frequency, spend) -> np.ndarray:
    """Log-likelihood of the mean sales of so many dates under the gamma-gamma model."""
    shape, total = p * frequency, frequency * spend
    parts = log_gamma(shape + q) - log_gamma(shape) - log_gamma(q)
    return parts + q * np.log(gamma) + shape * np.log(total) - (shape + q) * np.log(gamma + total) - np.log(spend)


def fit(rows: DataFrame, likelihood: Likelihood, parameters: int) -> np.ndarray | None:
    """The positive parameters that make ``rows`` likeliest, or None without rows.

    Each pass sums value, slope and curvature over all rows.  Slopes come from a tiny imaginary step, which
    is exact; the curvature, from differences of slopes, only steers the way.
    """
    tiny, near = 1e-20, 1e-4

    def look(logs: np.ndarray) -> tuple[float, np.ndarray, np.ndarray] | None:
        points = [logs, *(logs + near * unit for unit in np.eye(parameters))]

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                columns = [batch[c].to_numpy(float) for c in batch]
                found = [
                    likelihood(*np.exp(point + 1j * tiny * unit), *columns).sum()
                    for point in points for unit in np.eye(parameters)
                ]
                yield pd.DataFrame([[len(batch), found[0].real, *(x.imag / tiny for x in found)]])

        names = [f"s{i}" for i in range(2 + len(points) * parameters)]
        total = rows.mapInPandas(sums, ", ".join(f"{n} double" for n in names)).agg(*(F.sum(n) for n in names)).first()
        if not total[0]:
            return None
        slopes = np.array(total[2:]).reshape(len(points), parameters) / total[0]
        curvature = (slopes[1:] - slopes[0]) / near
        return total[1] / total[0], slopes[0], (curvature + curvature.T) / 2

    logs, longest = np.zeros(parameters), LONGEST_STEP
    here = look(logs)
    if here is None:
        return None
    for _ in range(MAX_PASSES):
        value, slope, curvature = here
        if np.abs(slope).max() < STEEPEST:
            break
        bends, ways = np.linalg.eigh(curvature)
        step = ways @ (ways.T @ slope / np.maximum(np.abs(bends), 1e-12))
        step *= min(1.0, longest / np.abs(step).max())
        there = look(logs + step)
        if np.isfinite(there[0]) and there[0] >= value - 1e-13 * abs(value):
            logs, here, longest = logs + step, there, min(LONGEST_STEP, 2 * longest)
        elif np.abs(step).max() < 1e-9:
            break
        else:
            longest = np.abs(step).max() / 4
    return np.exp(logs)


def fit_purchases(customers: DataFrame) -> PurchaseModel | None:
    """Fit the BG/NBD model to ``frequency, recency_days, age_days``; None without customers."""
    years = [(F.col(c) / YEAR).alias(c) for c in ("recency_days", "age_days")]
    found = fit(customers.select("frequency", *years), purchase_likelihood, 4)
    return None if found is None else PurchaseModel(*found.tolist())


def fit_spend(customers: DataFrame) -> SpendModel | None:
    """Fit the gamma-gamma model to customers who came back and spent more than they returned."""
    spent = customers.where("frequency > 0 and avg_day_sales > 0").select("frequency", "avg_day_sales")
    unit = spent.agg(F.avg("avg_day_sales")).first()[0] or 1.0
    found = fit(spent.withColumn("avg_day_sales", F.col("avg_day_sales") / unit), spend_likelihood, 3)
    return None if found is None else SpendModel(float(found[0]), float(found[1]), float(found[2] * unit))


def beta_nodes(a: float, b: float) -> tuple[np.ndarray, np.ndarray]:
    """Places and weights whose weighted sums are means under a beta(a, b) distribution (Gauss-Jacobi)."""
    k = np.arange(1, NODES)
    s = 2 * k + a + b - 2
    middle = np.concatenate([[a / (a + b)], 0.5 + (a - b) * (a + b - 2) / (2 * s * (s + 2))])
    # The general term divides zero by zero for the first pair if a + b is 1.
    beside = k * (k + a - 1) * (k + b - 1) * (k + a + b - 2) / np.where(k == 1, 1, s**2 * (s + 1) * (s - 1))
    beside[0] = a * b / ((a + b) ** 2 * (a + b + 1))
    places, vectors = np.linalg.eigh(np.diag(middle) + np.diag(np.sqrt(beside), 1) + np.diag(np.sqrt(beside), -1))
    return np.clip(places, 1e-300, 1), vectors[0] ** 2


def expected_purchases(model: PurchaseModel, frequency: np.ndarray, age: np.ndarray, span: float) -> np.ndarray:
    """Expected purchase dates within ``span`` of customers who have not left; times in years.

    Given a rate and a chance p to leave, they are (1 - exp(-rate * p * span)) / p; this is the mean over both.
    """
    found = np.empty(len(frequency))
    for times in np.unique(frequency):
        rows = frequency == times
        chance, weight = beta_nodes(model.a, model.b + times)
        growth = np.log1p(np.outer(span / (model.alpha + age[rows]), chance))
        found[rows] = -np.expm1(-(model.r + times) * growth) @ (weight / chance)
    return found


def predict(customers: DataFrame, purchases: PurchaseModel | None, spend: SpendModel | None) -> DataFrame:
    """Add to each customer the chance to be active, and purchases and sales over the next year.

    Customers outside the spend model get its population mean, which is NULL if the model has none.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            frequency, recency, age = (batch[c].to_numpy(float) for c in ("frequency", "recency_days", "age_days"))
            left = odds_of_having_left(*purchases, frequency, recency / YEAR, age / YEAR)
            alive = np.exp(-np.logaddexp(0, left))
            yield batch.assign(
                p_alive=alive,
                expected_purchases=alive * expected_purchases(purchases, frequency, age / YEAR, HORIZON_DAYS / YEAR),
            )

    columns = "customer_id long, frequency long, recency_days long, age_days long, avg_day_sales double"
    scored = customers.select("customer_id", "frequency", "recency_days", "age_days", "avg_day_sales").mapInPandas(
        score, f"{columns}, p_alive double, expected_purchases double"
    )
    p, q, gamma = spend or (0.0, 0.0, 0.0)
    own = (gamma + F.col("frequency") * F.col("avg_day_sales")) * p / (p * F.col("frequency") + q - 1)
    fitted = F.expr(f"frequency > 0 and avg_day_sales > 0 and {p!r}D * frequency + {q!r}D > 1")
    sales = F.when(fitted, own).otherwise(F.lit(spend and spend.mean()).cast("double"))
    return scored.withColumn("expected_day_sales", sales).withColumn(
        "expected_ltv", F.col("expected_purchases") * F.col("expected_day_sales")
    )


def with_ages(history: DataFrame) -> DataFrame:
    """Purchase histories with the days from first to last date, and from first to the latest date of all."""
    latest = history.agg(F.max("last_date")).first()[0]
    return history.select(
        "customer_id", "frequency",
        F.datediff("last_date", "first_date").cast("long").alias("recency_days"),
        F.datediff(F.lit(latest).cast("date"), "first_date").cast("long").alias("age_days"),
        "avg_day_sales",
    )
