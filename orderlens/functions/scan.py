"""Running totals that stay parallel when one key holds a large share of rows.

A window partitioned only by the key would send every row of a hot key to a
single task.  ``running_sum`` splits each key's rows into contiguous chunks
(``chunk_cols`` must be non-decreasing in the sort order), sums within each
chunk with a window over that chunk alone, and adds the total of all earlier
chunks, which comes from a window over one row per chunk.

Key columns may hold nulls (a null key is a group of its own).  They are
carried as a value column with a null flag, so the chunk window and the join
of chunk offsets use the same plain equi-join keys: the rows keep the hash
partitioning of the window and only the small table of chunk offsets moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fill_value(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.NumericType):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit("1970-01-01 00:00:00").cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit("").cast(dtype)


def _with_keys(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add non-null key columns (value, null flag) for ``cols``; return their names."""
    names = []
    for c in cols:
        dtype = df.schema[c].dataType
        df = (df.withColumn(f"_kn_{c}", F.col(c).isNull())
              .withColumn(f"_kv_{c}", F.coalesce(F.col(c), _fill_value(dtype))))
        names += [f"_kn_{c}", f"_kv_{c}"]
    return df, names


def running_sum(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                chunk_cols: Sequence[str], value: str, out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out``, the sum of ``value`` over earlier rows of the same ``by`` key
    (and the row itself when ``inclusive``), in ``order`` order.

    ``chunk_cols`` are columns already on ``df`` that split a key's rows into
    contiguous runs of that order.  Ties in ``order`` must not straddle chunks.
    """
    by, chunk_cols = list(by), list(chunk_cols)
    keyed, by_keys = _with_keys(df, by)
    keyed, chunk_keys = _with_keys(keyed, chunk_cols)
    keys = by_keys + chunk_keys
    frame_end = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = keyed.withColumn("_local", F.coalesce(F.sum(value).over(w_in), F.lit(0)))
    # Chunk totals come from the windowed rows, which are already partitioned by the
    # chunk keys: the aggregate needs no shuffle and shares the window's input.
    totals = local.groupBy(*keys).agg(F.sum(value).alias("_chunk_total"))
    w_chunks = Window.partitionBy(*by_keys).orderBy(*chunk_keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_chunk_total").over(w_chunks), F.lit(0)))
    joined = local.join(offsets.drop("_chunk_total"), keys, "left")
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop("_local", "_offset", *keys)
