"""Feature-table jobs: stock summary, settled lines, orders, pairs, profiles and dashboard queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import dashboard as D
from orderlens.operators import features as FE
from orderlens.operators import lines as L
from orderlens.operators import profile as P
from orderlens.plans.common import materialize, open_tables, output_dir
from orderlens.sources.csv_io import write_csv_table
from orderlens.tables import Tables


def line_feature_frame(t: Tables, columns=tuple(FE.LINE_FEATURE_COLUMNS)) -> DataFrame:
    """The settled-line table built from the operational tables (not persisted)."""
    return FE.line_features(t.distinct("order_lines"), t.distinct("order_headers"), t.distinct("products"),
                            t.distinct("supplier_master"), t.distinct("stock_snapshots"), as_of=t.as_of(),
                            columns=columns)


def settled_counts(t: Tables) -> DataFrame:
    """Settled lines counted per pair, outcome and label, with the pair's features."""
    return FE.settled_pair_counts(t.distinct("order_lines"), t.distinct("order_headers"), t.distinct("products"),
                                  t.distinct("supplier_master"), t.distinct("stock_snapshots"), as_of=t.as_of())


def settled_pair_frame(t: Tables) -> DataFrame:
    """The same counts, written once."""
    return materialize(settled_counts(t), "settled-pairs")


def inventory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: mean stock, mean backlog and stockout snapshots."""
    return FE.inventory_summary(open_tables(spark, tables_dir).distinct("stock_snapshots"))


INVENTORY_SUMMARY_SQL = """
SELECT item_id, supplier_id, avg(quantity_on_hand) AS avg_quantity_on_hand,
       avg(backlog_unfulfilled_qty) AS avg_backlog,
       CASE WHEN count(quantity_on_hand) = count(*) THEN count(*) FILTER (WHERE quantity_on_hand = 0) END
           AS stockouts
FROM (SELECT DISTINCT * FROM stock_snapshots) GROUP BY item_id, supplier_id
"""


def pair_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: unshipped units and short lines, whatever the order's status."""
    return L.pair_backlog(open_tables(spark, tables_dir).distinct("order_lines"))


PAIR_BACKLOG_SQL = """
SELECT item_id, supplier_id, CAST(sum(quantity - fulfilled_quantity) AS BIGINT) AS backlog_units,
       count(*) AS short_lines
FROM (SELECT DISTINCT * FROM order_lines) WHERE fulfilled_quantity < quantity GROUP BY item_id, supplier_id
"""


def open_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines shipped short, with the units still to ship."""
    return L.open_lines(open_tables(spark, tables_dir).distinct("order_lines"))


OPEN_LINES_SQL = """
SELECT order_item_id, order_id, item_id, supplier_id, quantity, fulfilled_quantity,
       quantity - fulfilled_quantity AS remaining_qty
FROM (SELECT DISTINCT * FROM order_lines) WHERE fulfilled_quantity < quantity
"""


def line_feature_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the settled-line modelling table."""
    return materialize(line_feature_frame(open_tables(spark, tables_dir)), "line-features", out_dir)


LINE_FEATURES_CTE = f"""
o AS (SELECT DISTINCT * FROM order_headers), l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT max(order_date) - 14 AS cutoff FROM o),
inv AS ({INVENTORY_SUMMARY_SQL}),
d AS (SELECT l.*, o.order_date, o.order_status,
             CASE WHEN l.fulfilled_quantity = l.quantity THEN 'Fulfilled'
                  WHEN o.order_date <= c.cutoff THEN 'Failed' ELSE 'Ongoing' END AS item_status
      FROM l LEFT JOIN o ON l.order_id = o.order_id CROSS JOIN c),
lf AS (SELECT d.order_item_id, d.order_id, d.item_id, d.supplier_id, d.quantity, d.fulfilled_quantity,
              d.order_date, d.order_status, d.item_status, p.unit_price,
              p.failure_rate AS item_failure_rate, p.restock_weight AS item_restock_weight,
              s.failure_rate AS supplier_failure_rate, s.fulfillment_weight AS supplier_fulfillment_weight,
              inv.avg_quantity_on_hand, inv.avg_backlog, inv.stockouts,
              CASE WHEN d.order_status IS NULL THEN NULL WHEN d.order_status = 'fulfilled' THEN 1 ELSE 0 END
                  AS fulfilled_binary
       FROM d LEFT JOIN (SELECT DISTINCT * FROM products) p ON d.item_id = p.item_id
       LEFT JOIN (SELECT DISTINCT * FROM supplier_master) s ON d.supplier_id = s.supplier_id
       LEFT JOIN inv ON d.item_id = inv.item_id AND d.supplier_id = inv.supplier_id
       WHERE d.item_status <> 'Ongoing')
"""

LINE_FEATURE_TABLE_SQL = f"WITH {LINE_FEATURES_CTE} SELECT * FROM lf"


def dashboard_line_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The settled lines with names, categories and customer, written as a table and as headed CSV."""
    base = output_dir(spark, "dashboard-lines", out_dir)
    table = materialize(line_feature_frame(open_tables(spark, tables_dir), FE.LINE_EXPORT_COLUMNS), "lines",
                        f"{base}/parquet")
    write_csv_table(table, f"{base}/csv")
    return table


DASHBOARD_LINE_EXPORT_SQL = f"""
WITH {LINE_FEATURES_CTE}
SELECT lf.order_item_id, lf.order_id, lf.item_id, lf.supplier_id, lf.quantity, lf.fulfilled_quantity,
       l.fulfilled_date, o.customer_id, lf.order_date, lf.order_status, lf.item_status, p.name, p.category,
       lf.unit_price, lf.item_failure_rate, lf.item_restock_weight, s.name AS name_supplier,
       s.category AS category_supplier, lf.supplier_failure_rate, lf.supplier_fulfillment_weight,
       lf.avg_quantity_on_hand, lf.avg_backlog, lf.stockouts, lf.fulfilled_binary
FROM lf JOIN l ON lf.order_item_id = l.order_item_id LEFT JOIN o ON lf.order_id = o.order_id
LEFT JOIN products p ON lf.item_id = p.item_id LEFT JOIN supplier_master s ON lf.supplier_id = s.supplier_id
"""


def order_feature_frame(t: Tables) -> DataFrame:
    return FE.order_features(line_feature_frame(t))


def order_feature_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the order-level modelling table."""
    return materialize(order_feature_frame(open_tables(spark, tables_dir)), "order-features", out_dir)


ORDER_FEATURES_CTE = f"""
{LINE_FEATURES_CTE},
og AS (SELECT order_id, count(*) AS n_items,
              CASE WHEN count(fulfilled_binary) = count(*) THEN sum(fulfilled_binary) END AS n_fulfilled,
              CASE WHEN count(avg_quantity_on_hand) = count(*) THEN avg(avg_quantity_on_hand) END
                  AS avg_quantity_on_hand,
              avg(avg_backlog) AS avg_backlog, coalesce(sum(stockouts), 0) AS total_stockouts,
              min(order_date) AS first_item_date
       FROM lf GROUP BY order_id),
ofe AS (SELECT order_id, n_items, CAST(n_fulfilled AS BIGINT) AS n_fulfilled,
               n_fulfilled / n_items AS percent_fulfilled,
               CASE WHEN n_fulfilled IS NOT NULL THEN CAST(n_fulfilled = n_items AS INTEGER) END AS order_fulfilled,
               avg_quantity_on_hand, avg_backlog, CAST(total_stockouts AS BIGINT) AS total_stockouts,
               first_item_date FROM og)
"""

ORDER_FEATURE_TABLE_SQL = f"WITH {ORDER_FEATURES_CTE} SELECT * FROM ofe"


def pair_feature_frame(t: Tables) -> DataFrame:
    return FE.pair_features(settled_counts(t))


def pair_feature_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the pair table, and export it as headed CSV for the dashboard."""
    base = output_dir(spark, "pair-features", out_dir)
    table = materialize(pair_feature_frame(open_tables(spark, tables_dir)), "pairs", f"{base}/parquet")
    write_csv_table(table, f"{base}/csv")
    return table


PAIR_FEATURES_CTE = f"""
{LINE_FEATURES_CTE},
pf AS (SELECT supplier_id, item_id, avg(CAST(unit_price AS DOUBLE)) AS unit_price,
              avg(item_failure_rate) AS item_failure_rate, avg(item_restock_weight) AS item_restock_weight,
              avg(supplier_failure_rate) AS supplier_failure_rate,
              avg(supplier_fulfillment_weight) AS supplier_fulfillment_weight,
              avg(avg_quantity_on_hand) AS avg_quantity_on_hand, avg(avg_backlog) AS avg_backlog,
              avg(stockouts) AS stockouts, avg(fulfilled_binary) AS avg_fulfilled_rate
       FROM lf GROUP BY supplier_id, item_id)
"""

PAIR_FEATURE_TABLE_SQL = f"WITH {PAIR_FEATURES_CTE} SELECT * FROM pf"


def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of each of the seven model features over the settled lines."""
    return P.profile(settled_pair_frame(open_tables(spark, tables_dir)), FE.SEVEN_FEATURES, "n_lines")


def _profile_sql(source: str) -> str:
    parts = []
    for f in FE.SEVEN_FEATURES:
        v = f"CAST({f} AS DOUBLE)"
        parts.append(f"SELECT '{f}' AS feature, count(*) AS n_rows, count(*) - count({f}) AS n_null, "
                     f"min({v}) AS min, quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.5) AS median, "
                     f"quantile_cont({v}, 0.75) AS q3, avg({v}) AS mean, max({v}) AS max FROM {source}")
    return "\nUNION ALL\n".join(parts)


FEATURE_PROFILE_SQL = f"WITH {LINE_FEATURES_CTE} {_profile_sql('lf')}"


def approx_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartile profile of the seven features, for very large inputs."""
    return P.approx_profile(line_feature_frame(open_tables(spark, tables_dir)), FE.SEVEN_FEATURES)


def feature_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of the seven features by line outcome."""
    return P.box_stats(settled_pair_frame(open_tables(spark, tables_dir)), "item_status", FE.SEVEN_FEATURES,
                       "n_lines")


def _box_sql() -> str:
    parts = []
    for f in FE.SEVEN_FEATURES:
        parts.append(f"SELECT '{f}' AS feature, item_status, CAST({f} AS DOUBLE) AS value FROM lf "
                     f"WHERE {f} IS NOT NULL")
    longf = " UNION ALL ".join(parts)
    return f"""
WITH {LINE_FEATURES_CTE}, lg AS ({longf}),
q AS (SELECT feature, item_status, count(*) AS n, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM lg GROUP BY ALL)
SELECT q.feature, q.item_status, q.n, q.q1, q.median, q.q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN lg USING (feature, item_status)
GROUP BY q.feature, q.item_status, q.n, q.q1, q.median, q.q3
"""


FEATURE_BOX_STATS_SQL = _box_sql()


def scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard scatter of mean stock against fulfilled rate per pair (no filters)."""
    t = open_tables(spark, tables_dir)
    return D.scatter_points(pair_feature_frame(t), t.distinct("products"), t.distinct("supplier_master"))


SCATTER_POINTS_SQL = f"""
WITH {PAIR_FEATURES_CTE}
SELECT pf.supplier_id, pf.item_id, s.name AS supplier_name, p.name AS item_name, p.category AS item_category,
       pf.avg_quantity_on_hand AS x, pf.avg_fulfilled_rate AS y
FROM pf LEFT JOIN products p ON pf.item_id = p.item_id LEFT JOIN supplier_master s ON pf.supplier_id = s.supplier_id
"""


def fulfillment_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drill-down of mean pair fulfilled rate by stock, restock-weight and stockout bands."""
    return D.decompose(pair_feature_frame(open_tables(spark, tables_dir)))


def _band_sql(col: str, edges, labels) -> str:
    whens = " ".join(f"WHEN {col} < {e} THEN '{lab}'" for e, lab in zip(edges, labels))
    return f"CASE WHEN {col} IS NULL THEN 'none' {whens} ELSE '{labels[-1]}' END"


FULFILLMENT_DECOMPOSITION_SQL = f"""
WITH {PAIR_FEATURES_CTE},
b AS (SELECT {_band_sql('avg_quantity_on_hand', (10, 20, 30), ('<10', '10-20', '20-30', '30+'))} AS stock_band,
             {_band_sql('item_restock_weight', (2, 4), ('<2', '2-4', '4+'))} AS weight_band,
             {_band_sql('stockouts', (1, 5), ('<1', '1-5', '5+'))} AS stockout_band,
             avg_fulfilled_rate FROM pf)
SELECT 0 AS level, NULL AS stock_band, NULL AS weight_band, NULL AS stockout_band, count(*) AS n_pairs,
       avg(avg_fulfilled_rate) AS mean_fulfilled_rate FROM b
UNION ALL SELECT 1, stock_band, NULL, NULL, count(*), avg(avg_fulfilled_rate) FROM b GROUP BY stock_band
UNION ALL SELECT 2, stock_band, weight_band, NULL, count(*), avg(avg_fulfilled_rate) FROM b
    GROUP BY stock_band, weight_band
UNION ALL SELECT 3, stock_band, weight_band, stockout_band, count(*), avg(avg_fulfilled_rate) FROM b
    GROUP BY stock_band, weight_band, stockout_band
"""


def pair_kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail cards for the pairs of the best-selling item."""
    t = open_tables(spark, tables_dir)
    selection = D.top_item_pairs(t.distinct("order_lines"))
    return D.pair_kpis(pair_feature_frame(t), t.distinct("products"), t.distinct("supplier_master"), selection)


PAIR_KPI_CARDS_SQL = f"""
WITH {PAIR_FEATURES_CTE},
top AS (SELECT item_id FROM l GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 1)
SELECT pf.supplier_id, pf.item_id, s.name AS supplier_name, p.name AS item_name, pf.item_restock_weight,
       pf.stockouts, pf.avg_quantity_on_hand, pf.avg_fulfilled_rate
FROM pf JOIN top ON pf.item_id = top.item_id
LEFT JOIN products p ON pf.item_id = p.item_id LEFT JOIN supplier_master s ON pf.supplier_id = s.supplier_id
"""
