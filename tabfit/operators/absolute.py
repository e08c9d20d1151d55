"""Regression of the median: the coefficients with the smallest mean absolute error.

Least squares with each row weighted by the inverse of its last error approaches this fit, pass by pass. A bounded sample of rows gives the
start on Spark's driver. Every pass after that covers all rows: each task adds up its weighted products, so one small matrix per pass
reaches the driver, and passes go on until the error over all rows stops falling.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tabfit.operators.moments import LinearFit
from tabfit.operators.sampling import keyed_sample

#: An error this small, as a share of the mean absolute error, no longer raises a row's weight.
FLOOR = 1e-4


def _step(x: np.ndarray, y: np.ndarray, beta: np.ndarray, floor: float) -> tuple[np.ndarray, float]:
    """Weighted products of ``(x, y)``, and the sum of absolute errors, for the coefficients ``beta``."""
    error = np.abs(y - x @ beta)
    rows = np.column_stack([x, y])
    return rows.T @ (rows / np.maximum(error, floor)[:, None]), float(error.sum())


def _solve(products: np.ndarray) -> np.ndarray:
    scale = np.sqrt(np.maximum(np.diag(products)[:-1], np.finfo(float).tiny))
    return np.linalg.lstsq(products[:-1, :-1] / np.outer(scale, scale), products[:-1, -1] / scale, rcond=1e-12)[0] / scale


def fit_sample(x: np.ndarray, y: np.ndarray, passes: int = 2000) -> tuple[np.ndarray, float]:
    """Coefficients with the smallest mean absolute error over rows in memory, and that error."""
    beta = best = np.linalg.lstsq(x, y, rcond=None)[0]
    error = least = float(np.abs(y - x @ beta).mean())
    floor, still = max(error, 1e-12), 0
    for _ in range(passes):
        beta = _solve(_step(x, y, beta, floor)[0])
        error = float(np.abs(y - x @ beta).mean())
        still = still + 1 if error > least * (1 - 1e-7) else 0
        if error < least:
            best, least = beta, error
        if still >= 5:
            if floor <= 1e-9 * max(least, 1e-6):
                break
            floor, still = floor / 10, 0
    return best, least


def fit_median(df: DataFrame, label: str, features: Sequence[str], key: str, sample: int = 20_000, passes: int = 30, tolerance: float = 1e-5) -> tuple[LinearFit, float] | None:
    """The linear fit with the smallest mean absolute error, and that error over all rows; ``None`` without rows.

    About ``sample`` rows, drawn by a hash of ``key``, give the start. If they are all rows, they give the result as well. The columns must hold no NULL or NaN.
    """
    values = df.select(key, *[F.col(c).cast("double").alias(f"__x{i}") for i, c in enumerate([*features, label])])
    names = values.columns[1:]
    about = values.agg(F.count(F.lit(1)), *[F.avg(c) for c in names], *[F.stddev_pop(c) for c in names]).first()
    rows = about[0]
    if not rows:
        return None
    centre, scale = np.array(about[1 : len(names) + 1], float), np.array(about[len(names) + 1 :], float)
    scale[scale <= 1e-12 * np.abs(centre)] = 1.0
    scale[-1] = 1.0

    def shaped(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        z = (batch[names].to_numpy(float) - centre) / scale
        return np.column_stack([np.ones(len(z)), z[:, :-1]]), z[:, -1]

    part = values if rows <= sample else keyed_sample(values, sample / rows, 24, key)
    beta, error = fit_sample(*shaped(part.toPandas()))
    floor = max(FLOOR * error, 1e-9)

    def over_all(beta: np.ndarray, floor: float) -> tuple[np.ndarray, float]:
        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts = [_step(*shaped(batch), beta, floor) for batch in batches if len(batch)]
            if parts:
                yield pd.DataFrame({"sums": [np.append(sum(p for p, _ in parts).ravel(), sum(e for _, e in parts))]})

        size = len(names) + 1
        total = values.mapInPandas(add_up, "sums array<double>").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(size * size + 1)])).first()[0]
        return np.array(total[:-1]).reshape(size, size), total[-1] / rows

    products, error = over_all(beta, floor)
    best, least, still = beta, error, 0
    while rows > sample and passes and still < 2:
        products, error = over_all(beta := _solve(products), floor)
        still = still + 1 if error > least * (1 - tolerance) else 0
        if error < least:
            best, least = beta, error
        passes -= 1
    slopes = best[1:] / scale[:-1]
    return LinearFit(float(centre[-1] + best[0] - slopes @ centre[:-1]), slopes), least
