"""Exact quantiles from value histograms.

Model features are item, supplier or pair attributes repeated over many
lines, so the rows collapse to a small histogram of distinct values (one row
per group and value, with a count) before any ordering is needed.  Quantiles
interpolate linearly between order statistics at position 1 + p(n - 1),
the usual default of statistics packages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.scan import running_sum


def join_on_groups(left: DataFrame, right: DataFrame, groups: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on the group columns with nulls matching nulls (a null group is a group)."""
    renamed = right.select(*[F.col(c).alias(f"_g_{c}") for c in groups],
                           *[c for c in right.columns if c not in groups])
    cond = F.lit(True)
    for c in groups:
        cond = cond & left[c].eqNullSafe(renamed[f"_g_{c}"])
    return left.join(renamed, cond, how).drop(*[f"_g_{c}" for c in groups])


def histogram(df: DataFrame, groups: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """One row per group and distinct non-null value with its count ``cnt``.

    A row stands for ``weight`` equal ones where that column is given.
    """
    count = F.sum(weight) if weight else F.count(F.lit(1))
    return df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(count.alias("cnt"))


def cumulative_counts(hist: DataFrame, groups: Sequence[str], value: str,
                      ranges: int | None = None) -> DataFrame:
    """Add ``_cum`` (rows at or below each value in its group) and ``_before``.

    Each group's values are cut into ``ranges`` contiguous value ranges at
    sketch quantiles, so the running count is a window per range plus the
    totals of earlier ranges: a group with many distinct values spreads over
    many tasks instead of one.  There are as many ranges as shuffle partitions
    unless ``ranges`` is given.
    """
    groups = list(groups)
    if ranges is None:
        ranges = max(2, int(hist.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / ranges for i in range(1, ranges)]
    edges = hist.groupBy(*groups).agg(F.percentile_approx(value, probs, 1000).alias("_edges"))
    v = F.col(value)
    chunked = (join_on_groups(hist, edges, groups)
               .withColumn("_vr", F.size(F.filter("_edges", lambda e: e < v)))
               .drop("_edges"))
    ranked = running_sum(chunked, groups, [v], ["_vr"], "cnt", "_cum")
    return ranked.withColumn("_before", F.col("_cum") - F.col("cnt")).drop("_vr")


def exact_quantiles(hist: DataFrame, groups: Sequence[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """Per group: ``n`` and one column per named probability.

    ``hist`` has one row per group and distinct value with a count ``cnt``.
    """
    groups = list(groups)
    ranked = cumulative_counts(hist, groups, value)
    n = hist.groupBy(*groups).agg(F.sum("cnt").alias("n"))
    out = join_on_groups(ranked, n, groups)
    aggs = [F.first("n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(1.0) + F.lit(float(p)) * (F.col("n") - F.lit(1))
        lo = F.floor(pos)
        hi = F.ceil(pos)
        frac = pos - lo
        v_lo = F.max(F.when((F.col("_before") < lo) & (lo <= F.col("_cum")), F.col(value)))
        v_hi = F.max(F.when((F.col("_before") < hi) & (hi <= F.col("_cum")), F.col(value)))
        f = F.max(frac)
        aggs.append((v_lo + f * (v_hi - v_lo)).alias(name))
    return out.groupBy(*groups).agg(*aggs)
