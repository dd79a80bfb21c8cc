"""Seeded sampling of k rows, overall or per group, uniform or weighted.

Each row gets the key -ln(u)/w, with u a uniform draw hashed from the seed
and the row's key columns and w its weight (1 when unweighted); the k
smallest keys are a weighted sample without replacement (Efraimidis and
Spirakis, 2006).  The draw depends only on the seed and the row, so reruns
and repartitioning pick the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.hashing import uniform


def sample_key(seed, keys: Sequence[str], weight: str | Column | None = None, salt: str = "sample") -> Column:
    """-ln(u)/weight for each row; ``seed`` is an int or a column of seeds."""
    if weight is None:
        w = F.lit(1.0)
    else:
        w = F.col(weight) if isinstance(weight, str) else weight
    return -F.log(uniform(seed, *keys, salt=salt)) / w


def sample_k(df: DataFrame, k: int, keys: Sequence[str], weight: str | None = None, by: Sequence[str] = (),
             seed: int = 42, salt: str = "sample", buckets: int | None = None) -> DataFrame:
    """The k rows with the smallest sample keys, overall or per ``by`` group.

    Rows with a non-positive or null weight are never picked.  Per group,
    the smallest k keys are first taken within hash buckets of each group,
    so a group holding most rows still spreads over many tasks; the final
    ranking sees at most k rows per bucket.
    """
    keys, by = list(keys), list(by)
    scored = df
    if weight:
        scored = scored.filter(F.col(weight) > 0)
    scored = scored.withColumn("_skey", sample_key(seed, keys, weight, salt))
    order = [F.col("_skey"), *[F.col(c) for c in keys]]
    if not by:
        return scored.orderBy(*order).limit(int(k)).drop("_skey")
    if buckets is None:
        buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = scored.withColumn("_sb", F.pmod(F.xxhash64(*[F.col(c) for c in keys]), F.lit(buckets)))
    local = (scored.withColumn("_r", F.row_number().over(Window.partitionBy(*by, "_sb").orderBy(*order)))
             .filter(F.col("_r") <= k))
    final = (local.withColumn("_r", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
             .filter(F.col("_r") <= k))
    return final.drop("_skey", "_sb", "_r")
