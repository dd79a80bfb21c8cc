"""Feature profiles and box-plot figures of the model features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.quantiles import exact_quantiles, histogram

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def long_form(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and feature: ``*keep, feature, value`` (value as double)."""
    cast = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in features])
    return cast.unpivot(list(keep), list(features), "feature", "value")


def profile(df: DataFrame, features: Sequence[str], weight: str) -> DataFrame:
    """Per feature: rows, nulls, minimum, exact quartiles, mean and maximum.

    Each row of ``df`` stands for ``weight`` rows with the same values.
    """
    longf = long_form(df, features, keep=[weight])
    quart = exact_quantiles(histogram(longf, ["feature"], "value", weight), ["feature"], "value", QUARTILES)
    n, value = F.col(weight), F.col("value")
    there = F.when(value.isNotNull(), n)
    basic = (longf.groupBy("feature")
             .agg(F.sum(n).alias("n_rows"), F.coalesce(F.sum(F.when(value.isNull(), n)), F.lit(0)).alias("n_null"),
                  F.min(value).alias("min"), (F.sum(value * n) / F.sum(there)).alias("mean"),
                  F.max(value).alias("max")))
    return (basic.join(quart.drop("n"), "feature", "left")
            .select("feature", "n_rows", "n_null", "min", "q1", "median", "q3", "mean", "max"))


def approx_profile(df: DataFrame, features: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """As ``profile``, for rows that stand for themselves, with sketch-based quartiles (rank error about n / accuracy).

    Each quartile is a value present in the column; memory per group is
    bounded by the sketch size instead of the number of distinct values.
    """
    quartiles = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    agg = (long_form(df, features).groupBy("feature")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("value").isNull()).alias("n_null"),
                F.min("value").alias("min"), quartiles.alias("_q"), F.avg("value").alias("mean"),
                F.max("value").alias("max")))
    return agg.select("feature", "n_rows", "n_null", "min",
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(QUARTILES)], "mean", "max")


def box_stats(df: DataFrame, by: str, features: Sequence[str], weight: str) -> DataFrame:
    """Per feature and group: quartiles, whiskers within 1.5 IQR and outlier count.

    Each row of ``df`` stands for ``weight`` rows with the same values.
    """
    longf = long_form(df, features, keep=[by, weight])
    hist = histogram(longf, ["feature", by], "value", weight)
    quart = exact_quantiles(hist, ["feature", by], "value", QUARTILES)
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select("feature", by, "n", "q1", "median", "q3",
                          (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    joined = hist.join(fences, ["feature", by], "inner")
    inside = (F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))
    return (joined.groupBy("feature", by)
            .agg(F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
                 F.first("q3").alias("q3"),
                 F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
                 F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
                 F.coalesce(F.sum(F.when(~inside, F.col("cnt"))), F.lit(0)).cast("long").alias("n_outliers")))
