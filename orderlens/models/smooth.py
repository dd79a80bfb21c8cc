"""Closed-form fits: simple regression and a LOESS curve."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.stats import t_two_sided_p

RATE_SCHEMA = T.StructType([
    T.StructField("n_rows", T.LongType()), T.StructField("intercept", T.DoubleType()),
    T.StructField("slope", T.DoubleType()), T.StructField("r_squared", T.DoubleType()),
    T.StructField("slope_std_error", T.DoubleType()), T.StructField("slope_p_value", T.DoubleType()),
])


def simple_regression(df: DataFrame, x: str, y: str) -> DataFrame:
    """OLS of y on x from one pass of SQL regression aggregates; one row.

    Every value is null when fewer than three rows remain or x is constant.
    """
    spark = df.sparkSession
    pts = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    r = pts.agg(F.count(F.lit(1)).alias("n"), F.regr_intercept(y, x).alias("a"), F.regr_slope(y, x).alias("b"),
                F.regr_r2(y, x).alias("r2"), F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy")).first()
    n = int(r["n"])
    if n < 3 or not r["sxx"]:
        return spark.createDataFrame([(n, None, None, None, None, None)], RATE_SCHEMA)
    r2 = float(r["r2"]) if r["r2"] is not None else 0.0
    sse = max(float(r["syy"]) * (1.0 - r2), 0.0)
    se = math.sqrt(sse / (n - 2) / float(r["sxx"]))
    tval = float(r["b"]) / se if se > 0 else math.inf
    return spark.createDataFrame([(n, float(r["a"]), float(r["b"]), r2, se, t_two_sided_p(tval, n - 2))],
                                 RATE_SCHEMA)


LOESS_SCHEMA = T.StructType([T.StructField("point_no", T.IntegerType()), T.StructField("x", T.DoubleType()),
                             T.StructField("fitted", T.DoubleType())])


#: Bandwidths tried for each curve point in one pass over the data.
BANDWIDTHS = 256


def _summed(df: DataFrame, width: int, values: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows (x, y) of ``values``, which gives ``width`` numbers for each curve point."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(values(b["x"].to_numpy(), b["y"].to_numpy()) for b in batches if b.num_rows)
        if np.ndim(total):
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat.astype(float))], names=["place", "v"])

    rows = df.mapInArrow(partial, "place long, v double").groupBy("place").agg(F.sum("v").alias("v")).toPandas()
    return rows.sort_values("place")["v"].to_numpy().reshape(-1, width)


def _reaches(points: DataFrame, at: np.ndarray, nearest: int, far: float) -> np.ndarray:
    """Distance from each of ``at`` to its ``nearest``-th point, found by narrowing an interval until it is tight."""
    low, high = np.zeros(len(at)), np.full(len(at), far)
    share = np.arange(BANDWIDTHS) / (BANDWIDTHS - 1)
    while True:
        tried = low[:, None] + (high - low)[:, None] * share

        def within(x: np.ndarray, y: np.ndarray, tried: np.ndarray = tried) -> np.ndarray:
            x = np.sort(x)
            return np.searchsorted(x, at[:, None] + tried, "right") - np.searchsorted(x, at[:, None] - tried, "left")

        enough = _summed(points, BANDWIDTHS, within) >= nearest
        enough[:, -1] = True
        first = enough.argmax(axis=1)
        rows = np.arange(len(at))
        low, high = tried[rows, np.maximum(first - 1, 0)], tried[rows, first]
        if np.all(high - low <= 1e-6 * high):
            return high


def loess_curve(df: DataFrame, x: str, y: str, span: float = 0.75, n_points: int = 80) -> DataFrame:
    """Local quadratic smooth with tricube weights at evenly spaced x values.

    The bandwidth at a curve point reaches its floor(span * n)-th nearest point.  Every
    pass sums over all points at once for all curve points, so the fits are exact and the driver
    holds a few numbers for each.  ``fitted`` is null where no point lies within
    the bandwidth, as when most of them have the curve point's own x.
    """
    spark = df.sparkSession
    points = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    lo, hi, n = points.agg(F.min("x"), F.max("x"), F.count(F.lit(1))).first()
    if not n:
        return spark.createDataFrame([], LOESS_SCHEMA)
    at = np.linspace(lo, hi, n_points)
    reach = _reaches(points, at, max(1, math.floor(span * n)), hi - lo)[:, None]

    def weights(x: np.ndarray) -> np.ndarray:
        near = np.abs(x - at[:, None]) / np.where(reach > 0, reach, 1)
        return np.where((near < 1) & (reach > 0), (1 - np.minimum(near, 1) ** 3) ** 3, 0)

    def spread(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        w, u = weights(x), x - at[:, None]
        return np.column_stack([w.sum(axis=1), (w * u).sum(axis=1), (w * u * u).sum(axis=1)])

    total, first, second = _summed(points, 3, spread).T
    there = total > 0
    mean = first / np.where(there, total, 1)
    scale = np.sqrt(np.maximum(second / np.where(there, total, 1) - mean ** 2, 0))
    scale[scale == 0] = 1

    def moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        w, z = weights(x), (x - at[:, None] - mean[:, None]) / scale[:, None]
        powers = [w * z ** k for k in range(5)]
        return np.column_stack([p.sum(axis=1) for p in (*powers, *(p * y for p in powers[:3]))])

    rows = []
    for i, m in enumerate(_summed(points, 8, moments)):
        fitted = None
        if there[i]:
            terms = np.linalg.lstsq(m[np.add.outer(range(3), range(3))], m[5:], rcond=None)[0]
            fitted = float(terms @ (-mean[i] / scale[i]) ** np.arange(3))
        rows.append((i + 1, float(at[i]), fitted))
    return spark.createDataFrame(rows, LOESS_SCHEMA)
