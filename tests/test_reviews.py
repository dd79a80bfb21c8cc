"""The random pick of shipments: its rows, its repeatability and its even chances."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.operators import replay as RP
from orderlens.plans import reviews as PV
from orderlens.plans import status as PS
from orderlens.tables import read_table


def test_shipping_pick_takes_short_lines_of_open_orders(spark, small_dir):
    rows = PV.shipping_pick(spark, small_dir, k=5).collect()
    live = {r.order_id for r in PS.open_orders(spark, small_dir).collect()}
    assert len({r.order_id for r in rows}) == len(rows) == 5
    assert all(r.order_id in live and r.fulfilled_quantity < r.quantity for r in rows)
    assert sorted(PV.shipping_pick(spark, small_dir, k=5).collect()) == sorted(rows)


def test_restock_replay_does_not_depend_on_chunks(spark, small_dir):
    moves, stock, products = (read_table(spark, small_dir, n) for n in ("stock_movements", "stock_levels", "products"))
    high = stock.withColumn("quantity_on_hand", F.when(F.col("item_id") % 2 == 0, 75).otherwise(F.col("quantity_on_hand")))
    whole, cut = (sorted(RP.restock_lever_replay(RP.chunked_movements(moves, high, products, chunk_rows=n)).collect())
                  for n in (100_000, 4))
    assert whole and whole == cut


def test_restock_replay_of_a_few_movements(spark):
    stock = spark.createDataFrame([(1, 1, 3)], "item_id long, supplier_id long, quantity_on_hand int")
    products = spark.createDataFrame([(1, 0.29)], "item_id long, restock_weight double")
    moves = spark.createDataFrame([(1, 1, 1, "demand", 5), (2, 1, 1, " Restock", 99), (3, 1, 1, "demand", 4), (4, 2, 1, "demand", 1)],
                                  "event_id long, item_id long, supplier_id long, kind string, quantity int")
    moves = moves.withColumn("timestamp", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    rows = RP.restock_lever_replay(RP.chunked_movements(moves, stock, products)).collect()
    # A restock adds 1, 2, 4 and 5 units; the item without a catalogue row is left out.
    assert sorted(tuple(r)[2:] for r in rows) == [(0.5, 9, 5, 2, 0), (1.0, 9, 4, 2, 0), (1.5, 9, 2, 1, 0), (2.0, 9, 2, 1, 1)]
