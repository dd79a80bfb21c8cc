"""Orthonormal polynomial and natural-spline bases, fitted once and reusable on new rows.

A basis keeps only a few fitted constants (moments or knots), computed by
aggregates over the training rows, and yields column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.quantiles import exact_quantiles, histogram


@dataclass
class PolyBasis:
    """Degree-2 orthonormal polynomial in one column (as R's ``poly(x, 2)``)."""

    n: int
    mean: float
    m2: float
    m3: float
    m4: float

    def linear(self, x: Column) -> Column:
        return (x - F.lit(self.mean)) / F.lit(math.sqrt(self.n * self.m2))

    def quadratic(self, x: Column) -> Column:
        z = x - F.lit(self.mean)
        denom = math.sqrt(self.n * (self.m4 - self.m3 ** 2 / self.m2 - self.m2 ** 2))
        return (z * z - z * F.lit(self.m3 / self.m2) - F.lit(self.m2)) / F.lit(denom)


def fit_poly_basis(df: DataFrame, col: str) -> PolyBasis:
    """Fit from the non-null values of ``col``; fails with fewer than three distinct values."""
    x = F.col(col).cast("double")
    vals = df.filter(F.col(col).isNotNull())
    if vals.select(col).distinct().limit(3).count() < 3:
        raise ValueError(f"{col} needs at least three distinct values for a quadratic basis")
    mean_row = vals.agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean")).first()
    n, mean = int(mean_row["n"]), float(mean_row["mean"])
    z = x - F.lit(mean)
    mom = vals.agg(F.avg(z * z).alias("m2"), F.avg(z * z * z).alias("m3"), F.avg(z * z * z * z).alias("m4")).first()
    return PolyBasis(n, mean, float(mom["m2"]), float(mom["m3"]), float(mom["m4"]))


@dataclass
class SplineBasis:
    """Natural cubic spline with five knots (boundary knots at the ends).

    Columns are ``x`` and ``d_j - d_4`` for j = 1..3, with
    ``d_j = ((x - k_j)+^3 - (x - k_5)+^3) / (k_5 - k_j)`` on x scaled to 0..1
    (Hastie, Tibshirani and Friedman, section 5.2.1).  The basis spans the
    same function space as other natural-spline parametrisations, so fitted
    values do not depend on the choice.
    """

    knots: list[float]

    def columns(self, x: Column, prefix: str) -> list[Column]:
        lo, hi = self.knots[0], self.knots[-1]
        u = (x - F.lit(lo)) / F.lit(hi - lo)
        k = [(v - lo) / (hi - lo) for v in self.knots]

        def pos3(c: Column) -> Column:
            return F.pow(F.greatest(c, F.lit(0.0)), 3)

        def d(j: int) -> Column:
            return (pos3(u - F.lit(k[j])) - pos3(u - F.lit(k[4]))) / F.lit(k[4] - k[j])

        cols = [u.alias(f"{prefix}1")]
        for j in range(3):
            cols.append((d(j) - d(3)).alias(f"{prefix}{j + 2}"))
        return cols

    def names(self, prefix: str) -> list[str]:
        return [f"{prefix}{i}" for i in range(1, 5)]


def spline_knots(df: DataFrame, col: str) -> list[float]:
    """Minimum, quartiles (interpolated at 1 + p(n - 1)) and maximum of ``col``."""
    vals = df.select(F.lit("x").alias("_g"), F.col(col).cast("double").alias("v"))
    q = exact_quantiles(histogram(vals, ["_g"], "v"), ["_g"], "v",
                        {"k1": 0.0, "k2": 0.25, "k3": 0.5, "k4": 0.75, "k5": 1.0}).first()
    knots = [float(q[f"k{i}"]) for i in range(1, 6)]
    if len(set(knots)) < 5:
        raise ValueError(f"tied spline knots for {col}: {knots}")
    return knots
