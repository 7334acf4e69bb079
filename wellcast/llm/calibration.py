"""Isotonic calibration of raw scores from a bounded histogram."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1000


def isotonic(position: np.ndarray, positives: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing positive rate by pool-adjacent-violators.

    ``position`` is ascending. Each block's rate is smoothed by half a row of
    either class, so that it never reaches 0 or 1. Returns the position of
    each pooled block's weighted centre and its rate, for interpolation.
    """
    blocks: list[list[float]] = []
    for x, p, n in zip(position, positives, totals, strict=True):
        blocks.append([x * n, float(p), float(n)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    centre = np.array([b[0] / b[2] for b in blocks])
    rate = np.array([(b[1] + 0.5) / (b[2] + 1.0) for b in blocks])
    return centre, np.maximum.accumulate(rate)


def fit_isotonic(scored: DataFrame, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """Calibration curve of (raw, label) rows; at most ``BINS`` + 1 sums reach the driver."""
    step = (high - low) / BINS
    rows = (
        scored.withColumn("bin", F.round((F.least(F.greatest("raw", F.lit(low)), F.lit(high)) - low) / step).cast("int"))
        .groupBy("bin")
        .agg(F.sum("label").alias("positives"), F.count("*").alias("total"))
        .orderBy("bin")
        .collect()
    )
    if not rows:
        return np.array([low]), np.array([0.5])
    return isotonic(
        np.array([low + r["bin"] * step for r in rows]),
        np.array([r["positives"] for r in rows]),
        np.array([r["total"] for r in rows]),
    )
