"""Stock and routing jobs: pairs, lookups, restocking, snapshots, backlog, allocation, ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import inventory as I
from orderlens.operators import ledger as LG
from orderlens.plans.common import commit_with_report, open_tables, output_dir
from orderlens.sources.versioned import append_new_rows, write_version
from orderlens.tables import SNAPSHOT_KEY, STOCK_LEVELS

OPENING_QUANTITY = 20
OPENING_REORDER_POINT = 5
OPENING_DATE = "2024-01-01"


def eligible_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs sharing a category exactly, flagged by whether stocked."""
    t = open_tables(spark, tables_dir)
    return I.eligible_pairs(t.distinct("products"), t.distinct("supplier_master"), t.stock_levels)


ELIGIBLE_PAIRS_SQL = """
SELECT p.item_id, s.supplier_id, p.category,
       EXISTS (SELECT 1 FROM stock_levels k WHERE k.item_id = p.item_id AND k.supplier_id = s.supplier_id)
           AS stocked
FROM (SELECT DISTINCT * FROM products) p JOIN (SELECT DISTINCT * FROM supplier_master) s
  ON p.category = s.category
"""


def supplier_item_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each supplier's ascending list of items in its category."""
    t = open_tables(spark, tables_dir)
    return I.supplier_item_lists(t.distinct("products"), t.supplier_master)


SUPPLIER_ITEM_LISTS_SQL = """
WITH l AS (SELECT s.supplier_id, list(DISTINCT p.item_id ORDER BY p.item_id) AS item_ids
           FROM supplier_master s JOIN products p ON p.category = s.category
           WHERE p.item_id IS NOT NULL GROUP BY s.supplier_id)
SELECT s.supplier_id, coalesce(l.item_ids, []::BIGINT[]) AS item_ids,
       CAST(len(coalesce(l.item_ids, []::BIGINT[])) AS INTEGER) AS n_items
FROM supplier_master s LEFT JOIN l ON s.supplier_id = l.supplier_id
"""


def initial_inventory(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Opening stock (20 units, reorder point 5, dated 2024-01-01) for every eligible pair, written out."""
    t = open_tables(spark, tables_dir)
    pairs = I.eligible_pairs(t.distinct("products"), t.distinct("supplier_master"))
    rows = I.initial_inventory(pairs, OPENING_DATE, OPENING_REORDER_POINT, OPENING_QUANTITY)
    path = write_version(rows, output_dir(spark, "stock-levels", out_dir))
    return spark.read.parquet(path)


INITIAL_INVENTORY_SQL = """
SELECT p.item_id, s.supplier_id, 20 AS quantity_on_hand, 5 AS reorder_point, DATE '2024-01-01' AS last_updated
FROM (SELECT DISTINCT * FROM products) p JOIN (SELECT DISTINCT * FROM supplier_master) s
  ON p.category = s.category
"""


def line_stock_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stock for every short line, a missing stock row kept distinct from zero."""
    t = open_tables(spark, tables_dir)
    short = t.distinct("order_lines").filter(F.col("fulfilled_quantity") < F.col("quantity"))
    return (I.lookup_stock(short.select("order_item_id", "item_id", "supplier_id"), t.stock_levels)
            .select("order_item_id", "item_id", "supplier_id", "stocked", "quantity_on_hand"))


LINE_STOCK_LOOKUP_SQL = """
SELECT l.order_item_id, l.item_id, l.supplier_id, k.item_id IS NOT NULL AS stocked, k.quantity_on_hand
FROM (SELECT DISTINCT * FROM order_lines) l
LEFT JOIN stock_levels k ON l.item_id = k.item_id AND l.supplier_id = k.supplier_id
WHERE l.fulfilled_quantity < l.quantity
"""


def restock_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair at or below its reorder point with the amount a restock would add."""
    t = open_tables(spark, tables_dir)
    return I.restock_plan(t.stock_levels, t.distinct("products"))


RESTOCK_PLAN_SQL = """
SELECT k.item_id, k.supplier_id, k.quantity_on_hand, k.reorder_point, p.restock_weight,
       CAST(CASE WHEN p.restock_weight IS NULL THEN NULL
                 ELSE greatest(0, least(floor(CAST(p.restock_weight AS DECIMAL(12,2)) * 10),
                                        40 - k.quantity_on_hand)) END AS INTEGER) AS restock_qty
FROM stock_levels k JOIN (SELECT DISTINCT * FROM products) p ON k.item_id = p.item_id
WHERE k.quantity_on_hand <= k.reorder_point
"""


def restocked_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    plan = I.restock_plan(t.stock_levels, t.distinct("products"))
    return I.apply_restocks(t.stock_levels, plan, t.as_of())


def restock_apply(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply one restock pass and write the new stock levels as a table version."""
    return commit_with_report(restocked_levels(spark, tables_dir), output_dir(spark, "stock-levels", out_dir),
                              STOCK_LEVELS.names)


RESTOCK_APPLY_SQL = f"""
WITH plan AS ({RESTOCK_PLAN_SQL}), a AS (SELECT max(order_date) AS as_of FROM order_headers)
SELECT k.item_id, k.supplier_id,
       CAST(CASE WHEN plan.restock_qty IS NOT NULL THEN k.quantity_on_hand + plan.restock_qty
                 ELSE k.quantity_on_hand END AS INTEGER) AS quantity_on_hand,
       k.reorder_point,
       CASE WHEN plan.restock_qty IS NOT NULL THEN a.as_of ELSE k.last_updated END AS last_updated,
       plan.restock_qty IS NOT NULL AS restocked
FROM stock_levels k CROSS JOIN a
LEFT JOIN plan ON k.item_id = plan.item_id AND k.supplier_id = plan.supplier_id
"""


def restock_pick(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """k low-stock pairs for the next restock, weighted by restock weight, without replacement."""
    t = open_tables(spark, tables_dir)
    return I.restock_pick(t.stock_levels, t.distinct("products"), k, seed)


def inventory_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One snapshot of every stocked pair at the latest attempt time, appended to the history.

    A repeated run with the same ``out_dir`` appends nothing.
    """
    t = open_tables(spark, tables_dir)
    ts = t.shipment_attempts.select(F.max("timestamp")).scalar()
    snap = I.inventory_snapshot(t.stock_levels, t.distinct("order_lines"), ts)
    path = output_dir(spark, "inventory-history", out_dir)
    append_new_rows(snap, path, SNAPSHOT_KEY)
    return spark.read.parquet(path).filter(F.col("timestamp") == ts)


INVENTORY_SNAPSHOT_SQL = """
WITH b AS (SELECT item_id, supplier_id, sum(quantity - fulfilled_quantity) AS b
           FROM (SELECT DISTINCT * FROM order_lines) WHERE fulfilled_quantity < quantity GROUP BY ALL)
SELECT (SELECT max("timestamp") FROM shipment_attempts) AS "timestamp", k.item_id, k.supplier_id,
       k.quantity_on_hand, CAST(coalesce(b.b, 0) AS BIGINT) AS backlog_unfulfilled_qty
FROM stock_levels k LEFT JOIN b ON k.item_id = b.item_id AND k.supplier_id = b.supplier_id
"""


def backlog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's backlog at every recorded snapshot time, rebuilt from lines and the log."""
    t = open_tables(spark, tables_dir)
    return I.backlog_history(t.distinct("stock_snapshots"), t.distinct("order_lines"),
                             t.distinct("order_headers"), t.distinct("shipment_attempts"))


BACKLOG_HISTORY_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers), l AS (SELECT DISTINCT * FROM order_lines),
s AS (SELECT DISTINCT * FROM stock_snapshots), a AS (SELECT DISTINCT * FROM shipment_attempts WHERE success),
dl AS (SELECT l.*, o.order_date FROM l JOIN o ON l.order_id = o.order_id WHERE o.order_date IS NOT NULL),
tr AS (SELECT order_id, item_id, supplier_id, min(order_date) AS order_date FROM dl GROUP BY ALL),
sa AS (SELECT a.*, tr.order_date FROM a JOIN tr ON a.order_id = tr.order_id AND a.item_id = tr.item_id
       AND a.supplier_id = tr.supplier_id)
SELECT s."timestamp", s.item_id, s.supplier_id,
       CAST(coalesce((SELECT sum(quantity) FROM dl WHERE dl.item_id = s.item_id AND dl.supplier_id = s.supplier_id
                        AND dl.order_date <= CAST(s."timestamp" AS DATE)), 0)
          - coalesce((SELECT sum(newly_fulfilled) FROM sa WHERE sa.item_id = s.item_id
                        AND sa.supplier_id = s.supplier_id AND sa."timestamp" <= s."timestamp"
                        AND sa.order_date <= s."timestamp"), 0) AS BIGINT)
           AS backlog,
       s.backlog_unfulfilled_qty AS recorded_backlog
FROM s
"""


def allocate_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share each pair's stock among open lines of live orders, oldest order first."""
    t = open_tables(spark, tables_dir)
    return I.allocate_stock(t.distinct("order_lines"), t.distinct("order_headers"), t.stock_levels, t.as_of())


ALLOCATE_STOCK_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers), l AS (SELECT DISTINCT * FROM order_lines),
a AS (SELECT max(order_date) AS as_of FROM o),
e AS (SELECT l.order_item_id, l.item_id, l.supplier_id, o.order_date,
             l.quantity - l.fulfilled_quantity AS remaining
      FROM l JOIN o ON l.order_id = o.order_id CROSS JOIN a
      WHERE l.fulfilled_quantity < l.quantity AND o.order_status IN ('unfulfilled', 'partial')
        AND a.as_of - o.order_date < 14),
r AS (SELECT *, coalesce(sum(remaining) OVER (PARTITION BY item_id, supplier_id ORDER BY order_date, order_item_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior FROM e)
SELECT r.order_item_id, r.item_id, r.supplier_id, CAST(r.remaining AS INTEGER) AS remaining,
       k.item_id IS NOT NULL AS stocked,
       CAST(greatest(0, least(r.remaining, coalesce(k.quantity_on_hand, 0) - r.prior)) AS INTEGER) AS allocated
FROM r LEFT JOIN stock_levels k ON r.item_id = k.item_id AND r.supplier_id = k.supplier_id
"""


def assign_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route each ordered (order, item) to one supplier of the item's category, evenly."""
    t = open_tables(spark, tables_dir)
    requests = t.order_lines.select("order_id", "item_id").distinct()
    return I.assign_suppliers(requests, t.distinct("products"), t.distinct("supplier_master"))


def stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's balance after every movement, clamped at zero and at the 40-unit cap."""
    t = open_tables(spark, tables_dir)
    return LG.stock_ledger(t.stock_movements, t.stock_levels)


def stockout_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stockout episodes per pair: runs of consecutive zero-stock snapshots, with recovery time."""
    t = open_tables(spark, tables_dir)
    return I.stockout_episodes(t.distinct("stock_snapshots"))


STOCKOUT_EPISODES_SQL = """
WITH s AS (SELECT DISTINCT * FROM stock_snapshots WHERE quantity_on_hand IS NOT NULL),
m AS (SELECT *, quantity_on_hand = 0 AS z,
             lead("timestamp") OVER (PARTITION BY item_id, supplier_id ORDER BY "timestamp") AS nxt,
             coalesce(lag(quantity_on_hand = 0) OVER (PARTITION BY item_id, supplier_id ORDER BY "timestamp"), false)
                 AS prev_z
      FROM s),
e AS (SELECT *, sum(CASE WHEN z AND NOT prev_z THEN 1 ELSE 0 END)
                OVER (PARTITION BY item_id, supplier_id ORDER BY "timestamp"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM m)
SELECT item_id, supplier_id, CAST(ep AS INTEGER) AS episode_no, min("timestamp") AS start_time,
       max("timestamp") AS end_time, count(*) AS n_snapshots, first(nxt ORDER BY "timestamp" DESC) AS recovered_at
FROM e WHERE z GROUP BY item_id, supplier_id, ep
"""


STOCK_LEDGER_SQL = """
WITH RECURSIVE
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY "timestamp") AS dup
                     FROM stock_movements) WHERE dup = 1),
c AS (SELECT event_id, "timestamp", item_id, supplier_id, lower(trim(kind)) AS kind, quantity FROM m
      WHERE lower(trim(kind)) IN ('demand', 'restock') AND quantity IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY item_id, supplier_id ORDER BY "timestamp", event_id) AS rn FROM c),
op AS (SELECT item_id, supplier_id, coalesce(quantity_on_hand, 0) AS b0 FROM stock_levels),
r AS (
    SELECT o.event_id, o.item_id, o.supplier_id, o.rn,
           CASE WHEN o.kind = 'demand' THEN greatest(0, coalesce(op.b0, 0) - o.quantity)
                ELSE greatest(coalesce(op.b0, 0), least(40, coalesce(op.b0, 0) + o.quantity)) END AS bal
    FROM o LEFT JOIN op ON o.item_id = op.item_id AND o.supplier_id = op.supplier_id
    WHERE o.rn = 1
    UNION ALL
    SELECT o.event_id, o.item_id, o.supplier_id, o.rn,
           CASE WHEN o.kind = 'demand' THEN greatest(0, r.bal - o.quantity)
                ELSE greatest(r.bal, least(40, r.bal + o.quantity)) END
    FROM r JOIN o ON o.item_id = r.item_id AND o.supplier_id = r.supplier_id AND o.rn = r.rn + 1
)
SELECT c.event_id, c.item_id, c.supplier_id, c."timestamp", c.kind, c.quantity,
       CAST(r.bal AS INTEGER) AS balance_after
FROM r JOIN c ON r.event_id = c.event_id
"""
