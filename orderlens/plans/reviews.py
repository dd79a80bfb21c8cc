"""Review jobs: vulnerable pairs, reorder points, outcome trends, status timelines and the next shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import orders as O
from orderlens.operators import replay as RP
from orderlens.operators import reviews as RV
from orderlens.plans.common import materialize, open_tables
from orderlens.plans.inventory import STOCKOUT_EPISODES_SQL


def reorder_point_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag pairs whose reorder point does not cover the demand until stock recovers."""
    t = open_tables(spark, tables_dir)
    return RV.reorder_point_review(t.stock_levels, t.distinct("stock_snapshots"), t.stock_movements)


REORDER_POINT_REVIEW_SQL = f"""
WITH e AS (SELECT item_id, supplier_id, count(*) AS n, avg(date_diff('microsecond', start_time, recovered_at)) / 864e8 AS d
           FROM ({STOCKOUT_EPISODES_SQL}) GROUP BY ALL),
m AS (SELECT DISTINCT event_id, "timestamp" AS ts, item_id, supplier_id, lower(trim(kind)) AS kind, quantity AS q
      FROM stock_movements WHERE lower(trim(kind)) IN ('demand', 'restock') AND quantity IS NOT NULL),
s AS (SELECT nullif(date_diff('microsecond', min(ts), max(ts)), 0) / 864e8 AS days FROM m),
g AS (SELECT item_id, supplier_id, count(*) FILTER (WHERE kind = 'restock') AS r,
             sum(q) FILTER (WHERE kind = 'restock') AS u, sum(q) FILTER (WHERE kind = 'demand') AS dem FROM m GROUP BY ALL),
a AS (SELECT k.item_id, k.supplier_id, k.reorder_point, coalesce(e.n, 0) AS episodes, e.d AS recovery_days,
             coalesce(g.r, 0) AS restocks, CAST(coalesce(g.u, 0) AS BIGINT) AS restocked_units,
             coalesce(g.dem, 0) / s.days AS daily_demand
      FROM stock_levels k CROSS JOIN s LEFT JOIN e USING (item_id, supplier_id) LEFT JOIN g USING (item_id, supplier_id))
SELECT *, CASE WHEN episodes = 0 THEN false ELSE reorder_point < daily_demand * recovery_days END AS too_low FROM a
"""


def restock_lever_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much demand each pair would leave unserved if restocks were half, one and a half times or twice as large."""
    t = open_tables(spark, tables_dir)
    moves = RP.chunked_movements(t.stock_movements, t.stock_levels, t.products)
    return RP.restock_lever_replay(materialize(moves, "chunked-movements"))


RESTOCK_LEVER_REPLAY_SQL = """
WITH RECURSIVE
m AS (SELECT DISTINCT event_id, "timestamp" AS ts, item_id, supplier_id, lower(trim(kind)) = 'demand' AS dem, quantity AS q
      FROM stock_movements WHERE lower(trim(kind)) IN ('demand', 'restock') AND quantity IS NOT NULL),
o AS (SELECT m.item_id, m.supplier_id, f.factor, dem,
             CASE WHEN dem THEN q ELSE CAST(floor(f.tenfold * CAST(restock_weight AS DECIMAL(9, 2))) AS BIGINT) END AS q,
             row_number() OVER (PARTITION BY m.item_id, m.supplier_id, f.factor ORDER BY ts, event_id) AS rn
      FROM m JOIN products USING (item_id) CROSS JOIN (VALUES (0.5, 5), (1.0, 10), (1.5, 15), (2.0, 20)) f(factor, tenfold)),
r AS (SELECT DISTINCT o.item_id, o.supplier_id, o.factor, CAST(0 AS BIGINT) AS rn, CAST(coalesce(quantity_on_hand, 0) AS BIGINT) AS b,
             CAST(0 AS BIGINT) AS lost
      FROM o LEFT JOIN stock_levels USING (item_id, supplier_id)
      UNION ALL
      SELECT o.item_id, o.supplier_id, o.factor, o.rn,
             CASE WHEN dem THEN greatest(0, b - q) ELSE greatest(b, least(40, b + q)) END,
             CASE WHEN dem THEN greatest(0, q - b) ELSE 0 END
      FROM r JOIN o ON o.item_id = r.item_id AND o.supplier_id = r.supplier_id AND o.factor = r.factor AND o.rn = r.rn + 1)
SELECT item_id, supplier_id, CAST(factor AS DOUBLE) AS factor, CAST(coalesce(sum(q) FILTER (WHERE dem), 0) AS BIGINT) AS demanded_units,
       CAST(sum(lost) AS BIGINT) AS lost_units, count(*) FILTER (WHERE lost > 0) AS short_demands,
       CAST(arg_max(b, rn) AS INTEGER) AS final_balance
FROM r JOIN o USING (item_id, supplier_id, factor, rn) GROUP BY ALL
"""


def shipping_pick(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """The next k shipments to attempt: one short line each of k open orders, drawn at random."""
    t = open_tables(spark, tables_dir)
    live = O.open_orders(t.distinct("order_headers"), t.as_of())
    return RV.shipping_pick(live, t.distinct("order_lines"), k, seed)


def vulnerable_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pairs fail more lines than their share, and what stopped the shipments."""
    t = open_tables(spark, tables_dir)
    failures = RV.pair_failures(t.distinct("order_lines"), t.distinct("order_headers"),
                                t.distinct("shipment_attempts"), t.as_of())
    return RV.most_vulnerable(materialize(failures, "pair-failures"))


_CLASSIFIED_CTE = """
o AS (SELECT DISTINCT * FROM order_headers), l AS (SELECT DISTINCT * FROM order_lines),
d AS (SELECT l.*, o.order_date, o.customer_id,
             CASE WHEN fulfilled_quantity = quantity THEN 'Fulfilled'
                  WHEN order_date <= (SELECT max(order_date) - 14 FROM o) THEN 'Failed' ELSE 'Ongoing' END AS outcome
      FROM l LEFT JOIN o USING (order_id))
"""

VULNERABLE_PAIRS_SQL = f"""
WITH {_CLASSIFIED_CTE},
s AS (SELECT * FROM d WHERE outcome <> 'Ongoing'), f AS (SELECT * FROM s WHERE outcome = 'Failed'),
a AS (SELECT DISTINCT * FROM shipment_attempts),
p AS (SELECT item_id, supplier_id, count(*) AS n, count(*) FILTER (WHERE outcome = 'Failed') AS nf,
             coalesce(sum(greatest(0, quantity - fulfilled_quantity)) FILTER (WHERE outcome = 'Failed'), 0) AS lost
      FROM s GROUP BY ALL),
r AS (SELECT item_id, supplier_id, count(*) FILTER (WHERE failure_reason = 'unreliable_supplier') AS r1,
             count(*) FILTER (WHERE failure_reason = 'no_inventory_entry') AS r2,
             count(*) FILTER (WHERE failure_reason = 'stockout') AS r3
      FROM a WHERE (order_id, item_id, supplier_id) IN (SELECT (order_id, item_id, supplier_id) FROM f) GROUP BY ALL),
u AS (SELECT item_id, supplier_id, count(*) AS n FROM f
      WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.order_id = f.order_id AND a.item_id = f.item_id
                          AND a.supplier_id = f.supplier_id) GROUP BY ALL)
SELECT p.item_id, p.supplier_id, p.n AS settled_lines, p.nf AS failed_lines, CAST(p.lost AS BIGINT) AS lost_units,
       coalesce(r1, 0) AS unreliable, coalesce(r2, 0) AS no_stock_row, coalesce(r3, 0) AS stockouts,
       coalesce(u.n, 0) AS untried_lines,
       p.nf - p.n * (SELECT sum(nf) / sum(n) FROM p) AS excess_failures
FROM p LEFT JOIN r ON p.item_id = r.item_id AND p.supplier_id IS NOT DISTINCT FROM r.supplier_id
LEFT JOIN u ON p.item_id = u.item_id AND p.supplier_id IS NOT DISTINCT FROM u.supplier_id
"""


def outcome_trend_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line outcomes by week, month, quarter and year, in total and by supplier, category and region."""
    t = open_tables(spark, tables_dir)
    return RV.outcome_trend(t.distinct("order_lines"), t.distinct("order_headers"), t.products, t.buyers, t.as_of())


OUTCOME_TREND_ROLLUP_SQL = f"""
WITH {_CLASSIFIED_CTE},
v AS (SELECT d.outcome, d.order_date, CAST(d.supplier_id AS VARCHAR) AS supplier, p.category, b.region
      FROM d LEFT JOIN products p USING (item_id) LEFT JOIN buyers b ON d.customer_id = b.customer_id
      WHERE d.order_date IS NOT NULL),
w AS (SELECT outcome, order_date, 'all' AS "grouping", NULL AS group_value FROM v
      UNION ALL SELECT outcome, order_date, 'supplier', supplier FROM v
      UNION ALL SELECT outcome, order_date, 'category', category FROM v
      UNION ALL SELECT outcome, order_date, 'region', region FROM v),
c AS (SELECT grain, CAST(date_trunc(grain, order_date) AS DATE) AS period_start, "grouping", group_value,
             count(*) FILTER (WHERE outcome = 'Fulfilled') AS fulfilled,
             count(*) FILTER (WHERE outcome = 'Failed') AS failed,
             count(*) FILTER (WHERE outcome = 'Ongoing') AS ongoing
      FROM w CROSS JOIN (VALUES ('week'), ('month'), ('quarter'), ('year')) AS g(grain) GROUP BY ALL)
SELECT *, CASE WHEN fulfilled + failed > 0 THEN fulfilled / (fulfilled + failed) END AS fulfilled_share FROM c
"""


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's status timeline, rebuilt from the shipment log."""
    t = open_tables(spark, tables_dir)
    return RV.order_status_history(t.distinct("order_headers"), t.distinct("order_lines"),
                                   t.distinct("shipment_attempts"), t.as_of())


ORDER_STATUS_HISTORY_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, CAST(order_date AS TIMESTAMP) AS t0 FROM order_headers
           WHERE order_date IS NOT NULL),
l AS (SELECT DISTINCT * FROM order_lines),
a AS (SELECT s.order_id, s.item_id, s.supplier_id, s.newly_fulfilled AS u, greatest(s."timestamp", o.t0) AS ts
      FROM (SELECT DISTINCT * FROM shipment_attempts WHERE success) s JOIN o USING (order_id)
      WHERE s."timestamp" < o.t0 + INTERVAL 14 DAY),
t AS (SELECT order_id, t0 AS ts, false AS late FROM o UNION SELECT order_id, ts, false FROM a
      UNION SELECT order_id, t0 + INTERVAL 14 DAY, true FROM o
      WHERE order_date + 14 <= (SELECT max(order_date) FROM order_headers)),
x AS (SELECT t.order_id, t.ts, t.late, l.order_item_id, l.quantity, coalesce(sum(a.u), 0) AS shipped
      FROM t LEFT JOIN l ON t.order_id = l.order_id
      LEFT JOIN a ON a.order_id = l.order_id AND a.item_id = l.item_id AND a.supplier_id = l.supplier_id AND a.ts <= t.ts
      GROUP BY ALL),
c AS (SELECT order_id, ts, late, count(order_item_id) AS n, count(*) FILTER (WHERE shipped = quantity) AS done,
             count(*) FILTER (WHERE shipped <> 0) AS moved FROM x GROUP BY ALL),
s AS (SELECT order_id, ts, CASE WHEN n > 0 AND done = n THEN 'fulfilled'
                                WHEN late AND n > 0 AND moved = 0 THEN 'expired' WHEN late THEN 'partial - expired'
                                WHEN done = 0 THEN 'unfulfilled' ELSE 'partial' END AS status FROM c)
SELECT order_id, ts AS changed_at, status AS order_status FROM s
QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY ts)
"""


def order_blockers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs that keep orders from shipping whole, those that do so alone in most orders first."""
    t = open_tables(spark, tables_dir)
    return RV.order_blockers(t.distinct("order_lines"), t.distinct("order_headers"), t.as_of())


ORDER_BLOCKERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers), x AS (SELECT max(order_date) - 14 AS cutoff FROM o),
d AS (SELECT l.order_id, item_id, supplier_id, quantity, fulfilled_quantity = quantity AS whole,
             fulfilled_quantity <> quantity AND order_date <= cutoff AS failed
      FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN o USING (order_id) CROSS JOIN x),
f AS (SELECT DISTINCT order_id, item_id, supplier_id FROM d WHERE failed),
n AS (SELECT order_id, count(*) = 1 AS alone FROM f GROUP BY order_id),
h AS (SELECT order_id, sum(quantity) FILTER (WHERE whole) AS held FROM d GROUP BY order_id),
p AS (SELECT item_id, supplier_id, count(*) AS blocked_orders, count(*) FILTER (WHERE alone) AS sole_blocks,
             CAST(coalesce(sum(held) FILTER (WHERE alone), 0) AS BIGINT) AS held_units
      FROM f JOIN n USING (order_id) JOIN h USING (order_id) GROUP BY item_id, supplier_id)
SELECT *, sum(sole_blocks) OVER (ORDER BY sole_blocks DESC, blocked_orders DESC, item_id, supplier_id NULLS LAST
                                 ROWS UNBOUNDED PRECEDING) / nullif(sum(sole_blocks) OVER (), 0) AS cumulative_share
FROM p
"""


def customer_impact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which customers failed orders hit, how hard, and how often in a row."""
    t = open_tables(spark, tables_dir)
    return RV.customer_impact(t.distinct("order_headers"), t.distinct("order_lines"), t.products, t.buyers)


CUSTOMER_IMPACT_REPORT_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date, order_status IN ('expired', 'partial - expired') AS failed,
                  order_status = 'fulfilled' AS whole, (coalesce(order_date, DATE '0001-01-01'), order_id) AS place
           FROM order_headers WHERE customer_id IS NOT NULL),
w AS (SELECT customer_id, max(place) AS last FROM o WHERE whole GROUP BY customer_id),
c AS (SELECT customer_id, count(*) AS orders, count(*) FILTER (WHERE failed) AS failed_orders,
             max(order_date) FILTER (WHERE failed) AS last_failed_date,
             count(*) FILTER (WHERE failed AND (last IS NULL OR place > last)) AS failed_in_a_row
      FROM o LEFT JOIN w USING (customer_id) GROUP BY customer_id),
l AS (SELECT customer_id, sum(greatest(quantity - fulfilled_quantity, 0)) AS units,
             sum(greatest(quantity - fulfilled_quantity, 0) * greatest(coalesce(unit_price, 0), 0)) AS value
      FROM (SELECT DISTINCT * FROM order_lines) JOIN o USING (order_id) LEFT JOIN products USING (item_id)
      WHERE failed GROUP BY customer_id)
SELECT customer_id, name, region, orders, failed_orders, CAST(coalesce(units, 0) AS BIGINT) AS lost_units,
       CAST(coalesce(value, 0) AS DECIMAL(38, 2)) AS lost_value, last_failed_date, failed_in_a_row
FROM c LEFT JOIN l USING (customer_id) LEFT JOIN buyers USING (customer_id)
"""
