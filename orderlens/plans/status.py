"""Order-status jobs: cutoff, progress, refresh, expiry, work queues and the headline count.

The SQL constants state each job's result over the same tables in portable
SQL; the test-suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import status as S
from orderlens.operators import orders as O
from orderlens.plans.common import commit_with_report, open_tables, output_dir
from orderlens.tables import ORDER_HEADERS


def cutoff_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The as-of date (latest order date) and the settled-line cutoff 14 days earlier."""
    t = open_tables(spark, tables_dir)
    return O.cutoff_date(t.order_headers)


CUTOFF_DATE_SQL = """
SELECT max(order_date) AS as_of, CAST(max(order_date) - INTERVAL 14 DAY AS DATE) AS cutoff
FROM order_headers
"""


def order_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order with lines: lines with nothing shipped, complete lines, all lines."""
    t = open_tables(spark, tables_dir)
    return O.order_progress(t.distinct("order_lines"))


ORDER_PROGRESS_SQL = """
SELECT order_id, count(*) AS n_lines,
       count(*) FILTER (WHERE fulfilled_quantity = 0) AS n_nothing_shipped,
       count(*) FILTER (WHERE fulfilled_quantity = quantity) AS n_complete
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id
"""

_PROGRESS_CTE = """
o AS (SELECT DISTINCT * FROM order_headers),
l AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT order_id, count(*) AS n,
             sum(CASE WHEN fulfilled_quantity = quantity THEN 1 ELSE 0 END) AS nc,
             sum(CASE WHEN fulfilled_quantity = 0 THEN 1 ELSE 0 END) AS nz
      FROM l GROUP BY order_id),
a AS (SELECT max(order_date) AS as_of FROM o)
"""

_STATUS_CASE = """
CASE WHEN p.n > 0 AND p.nc = p.n THEN 'fulfilled'
     WHEN (a.as_of - o.order_date) >= 14 AND p.n > 0 AND p.nz = p.n THEN 'expired'
     WHEN (a.as_of - o.order_date) >= 14 THEN 'partial - expired'
     WHEN coalesce(p.nc, 0) = 0 THEN 'unfulfilled'
     ELSE 'partial' END
"""


def refreshed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    orders = t.distinct("order_headers")
    return O.derive_order_status(orders, t.distinct("order_lines"), t.as_of())


def refresh_order_status(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute every order's status and write the refreshed orders as a new table version."""
    return commit_with_report(refreshed_status(spark, tables_dir), output_dir(spark, "orders", out_dir),
                              ORDER_HEADERS.names)


REFRESH_ORDER_STATUS_SQL = f"""
WITH {_PROGRESS_CTE}
SELECT o.order_id, o.customer_id, o.order_date, o.order_status AS old_status,
       {_STATUS_CASE} AS order_status
FROM o CROSS JOIN a LEFT JOIN p USING (order_id)
"""


def expire_overdue_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Expire overdue open orders, keep all other statuses, and write the new table version."""
    t = open_tables(spark, tables_dir)
    expired = O.expire_orders(t.distinct("order_headers"), t.distinct("order_lines"), t.as_of())
    report = commit_with_report(expired, output_dir(spark, "orders", out_dir), ORDER_HEADERS.names)
    return report.select("order_id", "order_status", "expired_now")


EXPIRE_OVERDUE_ORDERS_SQL = f"""
WITH {_PROGRESS_CTE}
SELECT o.order_id,
       CASE WHEN o.order_status IN ('unfulfilled', 'partial') AND (a.as_of - o.order_date) >= 14
            THEN CASE WHEN p.n > 0 AND p.nz = p.n THEN 'expired' ELSE 'partial - expired' END
            ELSE o.order_status END AS order_status,
       coalesce(o.order_status IN ('unfulfilled', 'partial') AND (a.as_of - o.order_date) >= 14, false)
           AS expired_now
FROM o CROSS JOIN a LEFT JOIN p USING (order_id)
"""


def open_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders younger than 14 days: the shipping work queue."""
    t = open_tables(spark, tables_dir)
    return O.open_orders(t.distinct("order_headers"), t.as_of())


OPEN_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers), a AS (SELECT max(order_date) AS as_of FROM o)
SELECT order_id, customer_id, order_date, order_status, CAST(a.as_of - order_date AS INTEGER) AS age_days
FROM o CROSS JOIN a
WHERE order_status IN ('unfulfilled', 'partial') AND a.as_of - order_date < 14
"""


def overdue_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders at or past 14 days, due for expiry."""
    t = open_tables(spark, tables_dir)
    return O.overdue_orders(t.distinct("order_headers"), t.as_of())


OVERDUE_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers), a AS (SELECT max(order_date) AS as_of FROM o)
SELECT order_id, customer_id, order_date, order_status, CAST(a.as_of - order_date AS INTEGER) AS age_days
FROM o CROSS JOIN a
WHERE order_status IN ('unfulfilled', 'partial') AND a.as_of - order_date >= 14
"""


def order_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per stored status with their share in percent: the headline count."""
    t = open_tables(spark, tables_dir)
    return O.status_distribution(t.distinct("order_headers"))


_PCT = "CAST(CAST((20000 * c.order_count + tot.n) // (2 * tot.n) AS DECIMAL(18,0)) / 100 AS DECIMAL(5,2))"

ORDER_STATUS_REPORT_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM order_headers),
c AS (SELECT order_status, count(*) AS order_count FROM o GROUP BY order_status),
tot AS (SELECT count(*) AS n FROM o)
SELECT c.order_status, c.order_count, {_PCT} AS percentage_of_orders
FROM c CROSS JOIN tot
ORDER BY percentage_of_orders DESC, order_status NULLS FIRST
"""


def unshipped_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders go partly or wholly unshipped, from statuses recomputed from lines."""
    statuses = refreshed_status(spark, tables_dir)
    report = O.status_distribution(statuses)
    return (report.withColumn("unshipped", F.col("order_status").isin(*S.EXPIRED_STATUSES))
            .orderBy(F.col("order_count").desc(), "order_status"))


UNSHIPPED_ORDER_SUMMARY_SQL = f"""
WITH r AS ({REFRESH_ORDER_STATUS_SQL}),
c AS (SELECT order_status, count(*) AS order_count FROM r GROUP BY order_status),
tot AS (SELECT count(*) AS n FROM r)
SELECT c.order_status, c.order_count, {_PCT} AS percentage_of_orders,
       c.order_status IN ('expired', 'partial - expired') AS unshipped
FROM c CROSS JOIN tot ORDER BY order_count DESC
"""


def order_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per folded outcome: Fulfilled, Failed, Ongoing (Unknown for other values)."""
    t = open_tables(spark, tables_dir)
    return O.order_outcome_counts(t.distinct("order_headers"))


ORDER_OUTCOME_COUNTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers),
f AS (SELECT CASE WHEN order_status = 'fulfilled' THEN 'Fulfilled'
                  WHEN order_status IN ('expired', 'partial - expired') THEN 'Failed'
                  WHEN order_status IN ('unfulfilled', 'partial') THEN 'Ongoing'
                  ELSE 'Unknown' END AS outcome FROM o)
SELECT outcome, count(*) AS n_orders, count(*) / (SELECT count(*) FROM o) AS share
FROM f GROUP BY outcome
"""


def early_expiries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders in an expired status that are younger than the 14-day limit."""
    t = open_tables(spark, tables_dir)
    return O.early_expiries(t.distinct("order_headers"), t.as_of())


EARLY_EXPIRIES_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers), a AS (SELECT max(order_date) AS as_of FROM o)
SELECT order_id, order_date, order_status FROM o CROSS JOIN a
WHERE order_status IN ('expired', 'partial - expired') AND order_date > a.as_of - 14
ORDER BY order_date DESC, order_id
"""
