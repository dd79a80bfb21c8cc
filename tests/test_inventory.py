"""Stock ledger, sampling, routing and allocation: hand-made rows and brute-force checks."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlens.operators import inventory as I
from orderlens.operators import ledger as LG
from orderlens.plans import inventory as PI
from orderlens.tables import STOCK_LEVELS, STOCK_MOVEMENTS, read_table


def _brute_ledger(moves: pd.DataFrame, stock: pd.DataFrame, cap: int = 40) -> dict[int, int]:
    moves = moves.drop_duplicates("event_id").copy()
    moves["kind"] = moves["kind"].str.strip().str.lower()
    moves = moves[moves["kind"].isin(["demand", "restock"]) & moves["quantity"].notna()]
    opening = {(r.item_id, r.supplier_id): (0 if pd.isna(r.quantity_on_hand) else int(r.quantity_on_hand))
               for r in stock.itertuples()}
    bal = {}
    out = {}
    for r in moves.sort_values(["timestamp", "event_id"]).itertuples():
        key = (r.item_id, r.supplier_id)
        b = bal.get(key, opening.get(key, 0))
        q = int(r.quantity)
        b = max(0, b - q) if r.kind == "demand" else max(b, min(cap, b + q))
        bal[key] = b
        out[r.event_id] = b
    return out


def test_ledger_example(spark):
    t0 = dt.datetime(2024, 1, 1)
    moves = spark.createDataFrame(
        [(1, t0, 1, 1, "demand", 25), (2, t0 + dt.timedelta(hours=3), 1, 1, "demand", 3),
         (3, t0 + dt.timedelta(hours=5), 1, 1, " Restock", 57), (4, t0 + dt.timedelta(days=1), 1, 1, "demand", 4),
         (4, t0 + dt.timedelta(days=1), 1, 1, "demand", 4), (5, t0 + dt.timedelta(days=2), 1, 1, "demand", None),
         (6, t0 + dt.timedelta(days=2), 1, 1, "lost", 3)], STOCK_MOVEMENTS)
    stock = spark.createDataFrame([(1, 1, 20, 5, dt.date(2024, 1, 1))], STOCK_LEVELS)
    got = {r.event_id: r.balance_after for r in LG.stock_ledger(moves, stock).collect()}
    assert got == {1: 0, 2: 0, 3: 40, 4: 36}


def test_ledger_above_cap_opening(spark):
    t0 = dt.datetime(2024, 1, 1)
    moves = spark.createDataFrame(
        [(1, t0, 1, 1, "restock", 10), (2, t0 + dt.timedelta(hours=1), 1, 1, "demand", 5),
         (3, t0 + dt.timedelta(hours=2), 1, 1, "restock", 10), (4, t0 + dt.timedelta(hours=3), 1, 1, "demand", 20),
         (5, t0 + dt.timedelta(hours=4), 1, 1, "restock", 50), (6, t0 + dt.timedelta(hours=4), 1, 1, "demand", 1)],
        STOCK_MOVEMENTS)
    stock = spark.createDataFrame([(1, 1, 55, 5, dt.date(2024, 1, 1))], STOCK_LEVELS)
    got = {r.event_id: r.balance_after for r in LG.stock_ledger(moves, stock).collect()}
    assert got == {1: 55, 2: 50, 3: 50, 4: 30, 5: 40, 6: 39}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_ledger_matches_brute_force(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    moves = read_table(spark, folder, "stock_movements")
    stock = read_table(spark, folder, "stock_levels")
    got = {r.event_id: r.balance_after for r in LG.stock_ledger(moves, stock).collect()}
    want = _brute_ledger(moves.toPandas(), stock.toPandas())
    assert got == want
    finals = LG.final_balances(LG.stock_ledger(moves, stock)).collect()
    assert sum(r.movements for r in finals) == len(want)


def test_restock_pick_is_weighted_and_stable(spark, small_dir):
    one = PI.restock_pick(spark, small_dir, k=10, seed=7).collect()
    again = PI.restock_pick(spark, small_dir, k=10, seed=7).collect()
    assert sorted(one) == sorted(again)
    assert len({(r.item_id, r.supplier_id) for r in one}) == len(one)
    seeds = 3000
    cands = spark.createDataFrame([(1, 1, 1.0), (2, 1, 3.0), (3, 1, 6.0)],
                                  "item_id long, supplier_id long, restock_weight double")
    draws = (spark.range(seeds).withColumnRenamed("id", "seed").crossJoin(cands)
             .withColumn("key", I.weighted_sample_key(F.col("seed"), F.col("restock_weight"))))
    first = draws.groupBy("seed").agg(F.min_by("item_id", "key").alias("item_id"))
    counts = {r.item_id: r["count"] for r in first.groupBy("item_id").count().collect()}
    for item, w in [(1, 1.0), (2, 3.0), (3, 6.0)]:
        share = counts.get(item, 0) / seeds
        assert abs(share - w / 10.0) <= 0.1 * (w / 10.0)


def test_assign_suppliers_even_and_deterministic(spark, small_dir):
    a = PI.assign_suppliers(spark, small_dir)
    rows = a.collect()
    again = {(r.order_id, r.item_id): r.supplier_id for r in
             PI.assign_suppliers(spark, small_dir).repartition(3).collect()}
    assert {(r.order_id, r.item_id): r.supplier_id for r in rows} == again
    pairs = PI.eligible_pairs(spark, small_dir).collect()
    eligible = defaultdict(set)
    for p in pairs:
        eligible[p.item_id].add(p.supplier_id)
    for r in rows:
        assert r.supplier_id in eligible[r.item_id]
        assert r.n_eligible == len(eligible[r.item_id])


def test_allocation_laws(spark, small_dir):
    rows = PI.allocate_stock(spark, small_dir).collect()
    stock = {(r.item_id, r.supplier_id): (r.quantity_on_hand or 0)
             for r in read_table(spark, small_dir, "stock_levels").collect()}
    per_pair = defaultdict(int)
    for r in rows:
        assert 0 <= r.allocated <= r.remaining
        per_pair[(r.item_id, r.supplier_id)] += r.allocated
    for key, total in per_pair.items():
        assert total <= stock.get(key, 0)


def test_allocation_hand_made(spark):
    lines = spark.createDataFrame(
        [(1, 10, 1, 1, 3, 0, None), (2, 11, 1, 1, 4, 0, None), (3, 12, 1, 1, 2, 0, None), (4, 13, 2, 1, 3, 0, None)],
        "order_item_id long, order_id long, item_id long, supplier_id long, quantity int, "
        "fulfilled_quantity int, fulfilled_date date")
    orders = spark.createDataFrame(
        [(10, 1, dt.date(2025, 3, 18), "unfulfilled"), (11, 1, dt.date(2025, 3, 19), "partial"),
         (12, 1, dt.date(2025, 3, 20), "unfulfilled"), (13, 1, dt.date(2025, 3, 20), "unfulfilled")],
        "order_id long, customer_id long, order_date date, order_status string")
    stock = spark.createDataFrame([(1, 1, 5, 2, dt.date(2025, 3, 1))], STOCK_LEVELS)
    got = {r.order_item_id: (r.allocated, r.stocked) for r in I.allocate_stock(lines, orders, stock).collect()}
    assert got == {1: (3, True), 2: (2, True), 3: (0, True), 4: (0, False)}


def test_restock_plan_weights(spark):
    stock = spark.createDataFrame([(1, 1, 0, 5, None), (2, 1, 6, 6, None), (3, 1, 4, 5, None), (4, 1, 45, 50, None)],
                                  STOCK_LEVELS)
    items = spark.createDataFrame([(1, 0.19), (2, 2.25), (3, 5.7), (4, 2.3)], "item_id long, restock_weight double")
    got = {r.item_id: r.restock_qty for r in I.restock_plan(stock, items).collect()}
    assert got == {1: 1, 2: 22, 3: 36, 4: 0}


def test_attempts_fail_for_the_first_reason_and_share_stock(spark):
    # Made-up requests: pair (1, 1) has 5 units, pair (2, 1) none, pair (3, 1) has no stock row.
    day = dt.date(2024, 3, 1)
    requests = spark.createDataFrame(
        [(1, 1, 1, 1, 4, 0, day, False), (2, 2, 1, 1, 4, 1, day, False), (3, 3, 1, 1, 2, 0, day, False),
         (4, 4, 2, 1, 1, 0, day, True), (5, 5, 2, 1, 1, 0, day, False), (6, 6, 3, 1, 1, 0, day, True),
         (7, 7, 3, 1, 1, 0, day, False)],
        "order_item_id long, order_id long, item_id long, supplier_id long, requested_qty int, "
        "previously_fulfilled int, order_date date, supplier_failed boolean")
    stock = spark.createDataFrame([(1, 1, 5, 5, day), (2, 1, 0, 5, day)], STOCK_LEVELS)
    items = spark.createDataFrame([(1, 0.5), (2, 0.1)], "item_id long, failure_rate double")
    suppliers = spark.createDataFrame([(1, 0.2)], "supplier_id long, failure_rate double")
    log = I.evaluate_attempts(requests, stock, items, suppliers, F.lit("2024-03-02").cast("timestamp_ntz"))
    assert {r.order_id: (r.newly_fulfilled, r.failure_reason) for r in log.collect()} == {
        1: (4, None), 2: (1, None), 3: (0, "stockout"), 4: (0, "unreliable_supplier"), 5: (0, "stockout"),
        6: (0, "unreliable_supplier"), 7: (0, "no_inventory_entry")}


def test_repeated_snapshot_adds_nothing(spark, small_dir, tmp_path):
    first = PI.inventory_snapshot(spark, small_dir, str(tmp_path / "history")).count()
    PI.inventory_snapshot(spark, small_dir, str(tmp_path / "history"))
    assert spark.read.parquet(str(tmp_path / "history")).count() == first > 0


def test_ledger_small_chunks_match_brute_force(spark, small_dir):
    moves = read_table(spark, small_dir, "stock_movements")
    stock = read_table(spark, small_dir, "stock_levels")
    got = {r.event_id: r.balance_after for r in LG.stock_ledger(moves, stock, chunk_rows=3).collect()}
    assert got == _brute_ledger(moves.toPandas(), stock.toPandas())


@pytest.mark.parametrize("chunk_rows", [1, 7, 100_000])
def test_ledger_of_odd_movements_matches_brute_force(spark, chunk_rows):
    # Made-up movements with equal times, returns, and opening stock above the cap, below zero, null or missing.
    rng, t0 = np.random.default_rng(3), dt.datetime(2024, 1, 1)
    rows = [(i, t0 + dt.timedelta(hours=int(rng.integers(0, 300))), int(rng.integers(1, 8)), 1,
             ["demand", "restock", " Demand"][int(rng.integers(0, 3))], int(rng.integers(0 if i % 7 else -9, 12))) for i in range(900)]
    moves = spark.createDataFrame([r for r in rows if r[2] in (6, 7) or r[5] >= 0], STOCK_MOVEMENTS)
    stock = spark.createDataFrame([(item, 1, on_hand, 5, None) for item, on_hand in
                                   [(1, 95), (2, -4), (3, None), (4, 41), (5, 20), (6, 60)]], STOCK_LEVELS)
    got = {r.event_id: r.balance_after for r in LG.stock_ledger(moves, stock, chunk_rows=chunk_rows).collect()}
    assert got == _brute_ledger(moves.toPandas(), stock.toPandas())


def test_assign_suppliers_spreads_evenly(spark):
    # Made-up requests: 4,000 orders of one item with three eligible suppliers.
    items = spark.createDataFrame([(1, "Toys"), (2, "Food")], "item_id long, category string")
    suppliers = spark.createDataFrame([(10, "Toys"), (11, "Toys"), (12, "Toys"), (13, "Food"), (14, None)],
                                      "supplier_id long, category string")
    requests = spark.range(4000).select(F.col("id").alias("order_id"), F.lit(1).cast("long").alias("item_id"))
    counts = {r.supplier_id: r["count"] for r in
              I.assign_suppliers(requests, items, suppliers).groupBy("supplier_id").count().collect()}
    assert set(counts) == {10, 11, 12}
    for c in counts.values():
        assert abs(c / 4000 - 1 / 3) <= 0.05


def test_sample_k_per_group_matches_brute_force(spark):
    from orderlens.functions.sampling import sample_k, sample_key
    # Made-up rows: three groups, one much larger than the others.
    rows = [(g, i, float(1 + i % 5)) for g, n in ((1, 400), (2, 7), (3, 2)) for i in range(n)]
    df = spark.createDataFrame(rows, "g long, i long, w double")
    got = sample_k(df, 3, ["g", "i"], weight="w", by=["g"], seed=9, buckets=5).collect()
    keyed = df.withColumn("_k", sample_key(9, ["g", "i"], "w")).toPandas()
    want = {(r.g, r.i) for _, r in keyed.sort_values(["_k", "g", "i"]).groupby("g").head(3).iterrows()}
    assert {(r.g, r.i) for r in got} == want
    assert len(got) == 3 + 3 + 2


def test_backlog_counts_shipments_from_the_order_date(spark):
    # One unit logged as shipped a day before its order's date.
    history = spark.sql("""SELECT 1L AS item_id, 2L AS supplier_id, t AS timestamp, 0 AS backlog_unfulfilled_qty
                           FROM VALUES (timestamp_ntz'2024-01-01 12:00:00'), (timestamp_ntz'2024-01-02 12:00:00') AS v(t)""")
    lines = spark.sql("SELECT 7L AS order_id, 1L AS item_id, 2L AS supplier_id, 5 AS quantity")
    orders = spark.sql("SELECT 7L AS order_id, date'2024-01-02' AS order_date")
    log = spark.sql("""SELECT 7L AS order_id, 1L AS item_id, 2L AS supplier_id, true AS success, 1 AS newly_fulfilled,
                              timestamp_ntz'2024-01-01 09:00:00' AS timestamp""")
    rows = I.backlog_history(history, lines, orders, log).orderBy("timestamp").collect()
    assert [r.backlog for r in rows] == [0, 4]
