"""Streams against batch results: windows, order status and the stock ledger.

Multi-batch runs stream the table split into several files, one file per
micro-batch, and a rerun on the same folders must neither lose nor repeat rows.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from rowcheck import assert_rows_match, rows_of_spark
from orderlens.operators import ledger as LG
from orderlens.streaming import stock_ledger as SL
from orderlens.tables import SCHEMAS, read_table


def _split(spark, folder: str, name: str, parts: int) -> str:
    """The table cut into ``parts`` files in arrival (stored) order, written one after another."""
    out = tempfile.mkdtemp(prefix="orderlens-split-")
    df = read_table(spark, folder, name).withColumn("_r", F.monotonically_increasing_id())
    bounds = df.agg(F.min("_r"), F.max("_r")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = -(-(hi - lo) // parts)
    for i in range(parts):
        part = df.filter((F.col("_r") >= lo + i * step) & (F.col("_r") < lo + (i + 1) * step)).drop("_r")
        part.coalesce(1).write.mode("append").parquet(f"{out}/{name}.parquet")
    return out


def test_late_movements_correct_the_published_balances(spark):
    # Made-up movements of two pairs; those of later runs belong before the earlier ones.
    day, root = dt.datetime(2024, 3, 30), tempfile.mkdtemp(prefix="orderlens-late-")
    stock = spark.createDataFrame([(1, 1, 14, 5, None), (2, 1, 60, 5, None)], SCHEMAS["stock_levels"])
    stock.write.parquet(f"{root}/stock_levels.parquet")
    runs = [[(1, 48, 1, "demand", 3), (2, 50, 1, "restock", 40), (3, 10, 2, "demand", 5)], [(4, 1, 1, "demand", 10), (2, 50, 1, "restock", 40)],
            [(5, 49, 1, "demand", 9), (6, 2, 2, "restock", 9), (7, 90, 1, "demand", 6)], [(8, 60, 1, "lost", 1)]]
    seen = []
    for run in runs:
        rows = [(e, day + dt.timedelta(hours=h), item, 1, kind, n) for e, h, item, kind, n in run]
        seen += rows
        new = spark.createDataFrame(rows, SCHEMAS["stock_movements"]).coalesce(1)
        new.write.mode("append").parquet(f"{root}/stock_movements.parquet")
        got = SL.track_stock(spark, root, root, f"{root}/out")
        want = LG.final_balances(LG.stock_ledger(spark.createDataFrame(seen, SCHEMAS["stock_movements"]), stock))
        assert_rows_match(rows_of_spark(got), rows_of_spark(want.select(*got.columns)))
        assert_rows_match(rows_of_spark(SL.current_balances(spark.read.parquet(f"{root}/out/updates"))), rows_of_spark(got))
    last = spark.read.parquet(f"{root}/out/updates").filter("batch = 2 and item_id = 1")
    assert last.count() == 1


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stock_stream_equals_batch_ledger(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    # The copy with odd rows is not in arrival order (rows up to a year late), so it
    # is streamed as one micro-batch; the regular tables are cut into three.
    source = _split(spark, folder, "stock_movements", 3) if which == "small" else folder
    out = tempfile.mkdtemp(prefix="orderlens-sl-")
    got = rows_of_spark(SL.track_stock(spark, source, folder, out, max_files=1))
    ledger = LG.stock_ledger(read_table(spark, folder, "stock_movements"), read_table(spark, folder, "stock_levels"))
    want = rows_of_spark(LG.final_balances(ledger).select("item_id", "supplier_id", "balance", "movements",
                                                          "last_event_time"))
    assert_rows_match(got, want)
    rerun = rows_of_spark(SL.track_stock(spark, source, folder, out, max_files=1))
    assert_rows_match(rerun, want)
