"""Report jobs: supplier and item reports, frequency tables, outcome counts, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import lines as L
from orderlens.operators import reports as R
from orderlens.plans.common import open_tables


def supplier_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier name: lines in orders that expired wholly or partly."""
    t = open_tables(spark, tables_dir)
    return R.supplier_failure_counts(t.distinct("order_lines"), t.distinct("order_headers"), t.supplier_master)


SUPPLIER_FAILURE_REPORT_SQL = """
SELECT s.name AS supplier_name, count(*) AS failure_count
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN supplier_master s ON l.supplier_id = s.supplier_id
JOIN (SELECT DISTINCT * FROM order_headers) o ON l.order_id = o.order_id
WHERE o.order_status IN ('expired', 'partial - expired')
GROUP BY s.name ORDER BY failure_count DESC, supplier_name NULLS FIRST
"""


def supplier_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier name and order status: the supplier's lines in orders of that status."""
    t = open_tables(spark, tables_dir)
    return R.supplier_status_breakdown(t.distinct("order_lines"), t.distinct("order_headers"),
                                       t.supplier_master)


SUPPLIER_STATUS_REPORT_SQL = """
SELECT s.name AS supplier_name, o.order_status, count(*) AS order_count
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN (SELECT DISTINCT * FROM order_headers) o ON l.order_id = o.order_id
JOIN supplier_master s ON l.supplier_id = s.supplier_id
GROUP BY s.name, o.order_status
ORDER BY supplier_name NULLS FIRST, order_count DESC, order_status NULLS FIRST
"""


def item_fulfillment_rate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item name: mean share of ordered units shipped per line, lowest first."""
    t = open_tables(spark, tables_dir)
    return R.item_fulfillment_rate(t.distinct("order_lines"), t.products)


ITEM_FULFILLMENT_RATE_REPORT_SQL = """
SELECT p.name,
       CAST(round(avg(l.fulfilled_quantity::DOUBLE / nullif(l.quantity, 0)) + 1e-12, 2) AS DECIMAL(10,2))
           AS avg_fulfillment_rate
FROM (SELECT DISTINCT * FROM order_lines) l JOIN products p ON l.item_id = p.item_id
GROUP BY p.name ORDER BY avg_fulfillment_rate ASC NULLS LAST, p.name NULLS FIRST
"""


def frequency_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency tables of supplier category, item category and order status."""
    t = open_tables(spark, tables_dir)
    return R.frequency_tables(t.distinct("supplier_master"), t.distinct("products"),
                              t.distinct("order_headers"))


FREQUENCY_TABLES_SQL = """
WITH s AS (SELECT DISTINCT * FROM supplier_master), p AS (SELECT DISTINCT * FROM products),
o AS (SELECT DISTINCT * FROM order_headers)
SELECT 'supplier_category' AS variable, category AS value, count(*) AS n,
       count(*) / (SELECT count(*) FROM s) AS percent FROM s GROUP BY category
UNION ALL
SELECT 'item_category', category, count(*), count(*) / (SELECT count(*) FROM p) FROM p GROUP BY category
UNION ALL
SELECT 'order_status', order_status, count(*), count(*) / (SELECT count(*) FROM o) FROM o GROUP BY order_status
"""


def attempt_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment attempts per failure reason, successes as their own group."""
    t = open_tables(spark, tables_dir)
    return R.attempt_outcomes(t.distinct("shipment_attempts"))


ATTEMPT_OUTCOME_COUNTS_SQL = """
SELECT failure_reason, failure_reason IS NULL AS successful, count(*) AS attempts
FROM (SELECT DISTINCT * FROM shipment_attempts) GROUP BY failure_reason
ORDER BY attempts DESC
"""


def line_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per outcome: Fulfilled, Failed or Ongoing."""
    t = open_tables(spark, tables_dir)
    return L.line_outcome_counts(t.distinct("order_lines"), t.distinct("order_headers"), as_of=t.as_of())


_CLASSIFIED_CTE = """
o AS (SELECT DISTINCT * FROM order_headers),
l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT max(order_date) - 14 AS cutoff FROM o),
d AS (SELECT l.*, o.order_date, o.order_status,
             CASE WHEN l.fulfilled_quantity = l.quantity THEN 'Fulfilled'
                  WHEN o.order_date <= c.cutoff THEN 'Failed' ELSE 'Ongoing' END AS item_status
      FROM l LEFT JOIN o ON l.order_id = o.order_id CROSS JOIN c)
"""

LINE_OUTCOME_COUNTS_SQL = f"""
WITH {_CLASSIFIED_CTE}
SELECT item_status, count(*) AS n_lines FROM d GROUP BY item_status
"""


def fulfillment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly line outcomes per supplier and the fulfilled share of settled lines."""
    t = open_tables(spark, tables_dir)
    return L.fulfillment_trend(t.distinct("order_lines"), t.distinct("order_headers"), as_of=t.as_of())


FULFILLMENT_TREND_SQL = f"""
WITH {_CLASSIFIED_CTE},
j AS (SELECT * FROM d WHERE order_date IS NOT NULL),
g AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, supplier_id,
             count(*) FILTER (WHERE item_status = 'Fulfilled') AS fulfilled,
             count(*) FILTER (WHERE item_status = 'Failed') AS failed,
             count(*) FILTER (WHERE item_status = 'Ongoing') AS ongoing
      FROM j GROUP BY ALL)
SELECT *, CASE WHEN fulfilled + failed > 0 THEN fulfilled / (fulfilled + failed) END AS fulfilled_share FROM g
"""


def supplier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scorecard row per supplier."""
    t = open_tables(spark, tables_dir)
    return R.supplier_scorecard(t.distinct("supplier_master"), t.distinct("order_lines"),
                                t.distinct("order_headers"), t.distinct("shipment_attempts"),
                                t.distinct("stock_levels"))


SUPPLIER_SCORECARD_SQL = """
WITH s AS (SELECT DISTINCT * FROM supplier_master),
l AS (SELECT DISTINCT * FROM order_lines), o AS (SELECT DISTINCT * FROM order_headers),
a AS (SELECT DISTINCT * FROM shipment_attempts), k AS (SELECT DISTINCT * FROM stock_levels),
la AS (SELECT l.supplier_id, count(*) AS n_lines, sum(quantity) AS units_ordered,
              sum(fulfilled_quantity) AS units_shipped,
              count(*) FILTER (WHERE o.order_status IN ('expired', 'partial - expired')) AS expired_lines
       FROM l LEFT JOIN o ON l.order_id = o.order_id GROUP BY l.supplier_id),
aa AS (SELECT supplier_id, count(*) AS attempts,
              count(*) FILTER (WHERE failure_reason = 'unreliable_supplier') AS unreliable,
              count(*) FILTER (WHERE failure_reason = 'no_inventory_entry') AS no_stock_row,
              count(*) FILTER (WHERE failure_reason = 'stockout') AS stockouts
       FROM a GROUP BY supplier_id),
ka AS (SELECT supplier_id, count(*) AS stocked_pairs,
              count(*) FILTER (WHERE quantity_on_hand = 0) AS empty_pairs FROM k GROUP BY supplier_id)
SELECT s.supplier_id, s.name, coalesce(n_lines, 0) AS n_lines,
       CAST(coalesce(units_ordered, 0) AS BIGINT) AS units_ordered,
       CAST(coalesce(units_shipped, 0) AS BIGINT) AS units_shipped,
       CASE WHEN coalesce(units_ordered, 0) <> 0 THEN units_shipped / units_ordered END AS fill_rate,
       coalesce(expired_lines, 0) AS expired_lines, coalesce(attempts, 0) AS attempts,
       coalesce(unreliable, 0) AS unreliable, coalesce(no_stock_row, 0) AS no_stock_row,
       coalesce(stockouts, 0) AS stockouts, coalesce(stocked_pairs, 0) AS stocked_pairs,
       coalesce(empty_pairs, 0) AS empty_pairs
FROM s LEFT JOIN la USING (supplier_id) LEFT JOIN aa USING (supplier_id) LEFT JOIN ka USING (supplier_id)
"""


def supplier_ship_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier: quartiles and mean of days from order to complete shipment."""
    t = open_tables(spark, tables_dir)
    return R.supplier_ship_latency(t.distinct("order_lines"), t.distinct("order_headers"))


SUPPLIER_SHIP_LATENCY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines), o AS (SELECT DISTINCT * FROM order_headers),
d AS (SELECT l.supplier_id, CAST(l.fulfilled_date - o.order_date AS DOUBLE) AS days
      FROM l JOIN o ON l.order_id = o.order_id
      WHERE l.quantity > 0 AND l.fulfilled_quantity = l.quantity AND l.fulfilled_date IS NOT NULL
        AND o.order_date IS NOT NULL)
SELECT supplier_id, count(*) AS complete_lines, quantile_cont(days, 0.25) AS q1_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.75) AS q3_days, avg(days) AS mean_days,
       max(days) AS max_days
FROM d GROUP BY supplier_id
"""


def supplier_failure_rate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier: observed unreliable-failure share of attempts against the configured rate."""
    t = open_tables(spark, tables_dir)
    return R.supplier_failure_rate_check(t.distinct("supplier_master"), t.distinct("shipment_attempts"))


SUPPLIER_FAILURE_RATE_CHECK_SQL = """
WITH a AS (SELECT DISTINCT * FROM shipment_attempts),
p AS (SELECT supplier_id, count(*) AS attempts,
             count(*) FILTER (WHERE failure_reason = 'unreliable_supplier') AS unreliable
      FROM a GROUP BY supplier_id),
j AS (SELECT s.supplier_id, s.name, coalesce(p.attempts, 0) AS attempts, coalesce(p.unreliable, 0) AS unreliable,
             s.failure_rate AS configured_rate
      FROM supplier_master s LEFT JOIN p ON s.supplier_id = p.supplier_id)
SELECT supplier_id, name, attempts, unreliable,
       CASE WHEN attempts > 0 THEN unreliable / attempts END AS observed_rate, configured_rate,
       CASE WHEN attempts > 0 AND configured_rate * (1 - configured_rate) > 0
            THEN (unreliable / attempts - configured_rate) / sqrt(configured_rate * (1 - configured_rate) / attempts)
       END AS z_score
FROM j
"""
