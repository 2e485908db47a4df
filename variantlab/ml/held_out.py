"""Logistic regressions that each leave out one group of rows, fitted together.

Newton's method needs a few sums over the rows: of the losses, of their gradient and of the
weighted cross products of the features. One pass over the rows gives these sums for all
fits at once, each over the rows of the other groups, so a step takes one job however many
groups there are. Only the sums reach the driver: for each fit, the square of the number of features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantlab.session import ship_package


@dataclass
class Fit:
    """A regression on all rows but those of ``group``."""

    group: str
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # of rows with label 0 and 1
    betas: np.ndarray  # intercept first, for standardised features
    step: np.ndarray = field(default_factory=lambda: np.zeros(0))
    loss: float = math.inf
    done: bool = False

    def sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Loss, gradient and cross products of the rows, end to end."""
        z = np.column_stack((np.ones(len(x)), (x - self.mean) / self.scale))
        margin, weight = z @ self.betas, self.weights[y]
        p = 0.5 * (1 + np.tanh(margin / 2))
        loss = weight @ (np.logaddexp(0, margin) - y * margin)
        crossed = (z * (weight * p * (1 - p))[:, None]).T @ z
        return np.concatenate(([loss], z.T @ (weight * (p - y)), crossed.ravel()))

    def advance(self, sums: np.ndarray, tolerance: float) -> None:
        """Take a Newton step, or halve the last one if it went too far."""
        n = len(self.betas)
        penalty = np.concatenate(([0.0], np.ones(n - 1)))
        loss = sums[0] + 0.5 * self.betas @ (penalty * self.betas)
        if loss > self.loss + 1e-9 * abs(self.loss):
            self.step = self.step / 2
            self.betas = self.betas - self.step
            return
        self.loss = loss
        gradient, crossed = sums[1 : n + 1] + penalty * self.betas, sums[n + 1 :].reshape(n, n) + np.diag(penalty)
        self.step = -np.linalg.solve(crossed, gradient)
        self.betas = self.betas + self.step
        self.done = bool(np.abs(self.step).max() < tolerance)

    def probability(self, features: Sequence[str]) -> Column:
        """The probability of label 1 as an expression over the features."""
        slopes = self.betas[1:] / self.scale
        margin = F.lit(float(self.betas[0] - slopes @ self.mean))
        for name, slope in zip(features, slopes.tolist()):
            margin = margin + F.col(name).cast("double") * slope
        return 1 / (1 + F.exp(-margin))


def _starts(rows: DataFrame, group: str, features: Sequence[str], label: str) -> list[Fit]:
    """A fit for each group whose other rows have both labels, with their means and deviations.

    These follow from each group's own count, means and variances, one row for a group and label.
    """
    stats = [f(F.col(c).cast("double")).alias(f"{name}{k}") for k, c in enumerate(features) for name, f in (("m", F.avg), ("v", F.var_pop))]
    found = rows.groupBy(group, label).agg(F.count("*").alias("n"), *stats).collect()
    n = np.array([r["n"] for r in found], float)
    mean, var = (np.array([[r[f"{name}{k}"] for k in range(len(features))] for r in found]).reshape(len(found), len(features)) for name in "mv")
    groups, labels = np.array([r[group] for r in found]), np.array([r[label] for r in found])
    fits = []
    for own in sorted(set(groups)):
        others = groups != own
        sizes = np.array([n[others & (labels == y)].sum() for y in (0, 1)])
        if not sizes.all():
            continue
        share = n[others] / n[others].sum()
        middle = share @ mean[others]
        scale = np.sqrt(share @ (var[others] + (mean[others] - middle) ** 2))
        scale[scale <= 1e-12 * np.maximum(1, np.abs(middle))] = 1.0  # the same value in all rows
        fits.append(Fit(str(own), middle, scale, sizes.sum() / (2 * sizes), np.zeros(len(features) + 1)))
    return fits


def fit_without_each(rows: DataFrame, group: str, features: Sequence[str], label: str,
                     tolerance: float = 1e-8, max_steps: int = 100) -> list[Fit]:
    """For each value of ``group``, the regression on the rows of all other values.

    Features are standardised over those rows, both labels weigh the same, and half the sum of
    squared coefficients is added to the loss, but for the intercept. A group is left out of the
    result if the others lack a label. ``group`` has few values, none null.
    """
    fits = _starts(rows, group, features, label)
    spark = rows.sparkSession
    ship_package(spark)
    data = rows.select(F.col(group).alias("_g"), F.col(label).alias("_y"), *[F.col(c).cast("double") for c in features])
    for _ in range(max_steps):
        left = [fit for fit in fits if not fit.done]
        if not left:
            return fits
        shared = spark.sparkContext.broadcast(left)  # a few numbers for each feature

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals = {}
            for batch in batches:
                x, y = batch[list(features)].to_numpy(float), batch["_y"].to_numpy(int)
                groups = batch["_g"].to_numpy()
                for k, fit in enumerate(shared.value):
                    others = groups != fit.group
                    totals[k] = totals.get(k, 0) + fit.sums(x[others], y[others])
            for k, total in totals.items():
                yield pd.DataFrame({"fit": k, "place": np.arange(len(total)), "total": total})

        sums = data.mapInPandas(add_up, "fit int, place int, total double").groupBy("fit", "place").agg(F.sum("total").alias("total"))
        found = sums.toPandas().sort_values(["fit", "place"])
        for k, total in found.groupby("fit")["total"]:
            left[k].advance(total.to_numpy(), tolerance)
    raise RuntimeError(f"no solution within {max_steps} steps")
