"""Operational batch steps: CSV ingest, order merges, new orders, shipment replay, the daily cycle.

These functions take the DataFrames (or files) to work on, so the same code
serves a nightly batch over fresh exports and a replay over history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import status as S
from orderlens.operators import inventory as I
from orderlens.operators import orders as O
from orderlens.plans.common import commit_with_report, materialize
from orderlens.sources.csv_io import DATE_FORMATS, read_csv_table
from orderlens.sources.versioned import append_new_rows, read_current, write_version
from orderlens.tables import ORDER_HEADERS, ORDER_LINES, SNAPSHOT_KEY, STOCK_LEVELS, Tables

INGESTED_COLUMNS = ["order_item_id", "order_id", "item_id", "supplier_id", "quantity", "fulfilled_quantity",
                    "fulfilled_date", "order_date", "order_status"]


def ingest_csv_exports(spark: SparkSession, orders_path: str, lines_path: str,
                       date_formats=DATE_FORMATS) -> DataFrame:
    """Typed lines from headed CSV exports, with each line's order date and status.

    Header names are normalised to snake case; an empty field or ``NA`` is
    null; a date parses if it matches any of ``date_formats``.  Every lines
    row is kept, and the order columns come from the distinct order rows.
    """
    orders = read_csv_table(spark, orders_path, ORDER_HEADERS, date_formats).dropDuplicates()
    lines = read_csv_table(spark, lines_path, ORDER_LINES, date_formats)
    return (lines.join(orders.select("order_id", "order_date", "order_status"), "order_id", "left")
            .select(*INGESTED_COLUMNS))


MERGE_COLUMNS = ORDER_HEADERS.names


def merge_orders(current: DataFrame, export: DataFrame) -> DataFrame:
    """Upsert ``export`` into ``current`` by order id, marking each row's action.

    An export row replaces the current row with its id (``updated`` if any
    column differs, nulls compared as values, else ``unchanged``) or is
    ``inserted``; current rows absent from the export stay ``unchanged``.
    """
    cur = current.select(*[F.col(c).alias(f"_c_{c}") for c in MERGE_COLUMNS])
    new = export.select(*MERGE_COLUMNS).withColumn("_in_export", F.lit(True))
    joined = new.join(cur, new["order_id"] == cur["_c_order_id"], "full_outer")
    same = F.lit(True)
    for c in MERGE_COLUMNS[1:]:
        same = same & F.col(c).eqNullSafe(F.col(f"_c_{c}"))
    action = (F.when(F.col("_in_export").isNull(), F.lit("unchanged"))
              .when(F.col("_c_order_id").isNull(), F.lit("inserted"))
              .when(same, F.lit("unchanged"))
              .otherwise(F.lit("updated")))
    pick = [F.when(F.col("_in_export"), F.col(c)).otherwise(F.col(f"_c_{c}")).alias(c) for c in MERGE_COLUMNS]
    return joined.select(*pick, action.alias("action"))


def merge_into_table(spark: SparkSession, base: str, export: DataFrame) -> DataFrame:
    """Merge ``export`` into the current version at ``base`` and commit a new version.

    The new version is complete before it becomes current, so a failed run
    leaves the current version as it was.
    """
    current = read_current(spark, base)
    if current is None:
        current = spark.createDataFrame([], ORDER_HEADERS)
    return commit_with_report(merge_orders(current, export), base, MERGE_COLUMNS)


def new_orders(orders: DataFrame, lines: DataFrame, requests: DataFrame,
                  order_date: Column) -> tuple[DataFrame, DataFrame]:
    """The rows of a batch of new orders: unfulfilled, with nothing shipped.

    ``requests`` has one row per requested line: ``request_id`` (grouping
    the lines of one new order), ``customer_id``, ``item_id``,
    ``supplier_id`` and ``quantity``.  New order ids continue from the
    current maximum order id, new line ids from the current maximum line id.
    Returns the new rows only, as ``(orders, lines)``, to append to the tables.
    """
    max_order = orders.select(F.coalesce(F.max("order_id"), F.lit(0))).scalar()
    max_line = lines.select(F.coalesce(F.max("order_item_id"), F.lit(0))).scalar()
    heads = requests.groupBy("request_id").agg(F.min("customer_id").alias("customer_id"))
    heads = I.new_ids(heads, "order_id", max_order, ["request_id"])
    added = heads.select("order_id", "customer_id", order_date.cast("date").alias("order_date"),
                         F.lit(S.UNFULFILLED).alias("order_status"))
    numbered = I.new_ids(requests.join(heads.select("request_id", "order_id"), "request_id"),
                         "order_item_id", max_line, ["request_id", "item_id", "supplier_id"])
    new_lines = numbered.select("order_item_id", "order_id", "item_id", "supplier_id",
                                F.col("quantity").cast("int").alias("quantity"),
                                F.lit(0).alias("fulfilled_quantity"),
                                F.lit(None).cast("date").alias("fulfilled_date"))
    return added, new_lines


def attempt_open_lines(t: Tables, let_down: DataFrame) -> DataFrame:
    """Turn the short lines of open orders within the shipping limit into one batch of shipment-log rows.

    ``let_down`` holds the ``order_item_id`` of each line whose supplier fails the
    attempt.  The batch is dated the day after the latest order date.
    """
    as_of = t.as_of()
    live = O.open_orders(t.distinct("order_headers"), as_of).select("order_id", "order_date")
    short = t.distinct("order_lines").filter(F.col("fulfilled_quantity") < F.col("quantity")).join(live, "order_id")
    flags = let_down.select("order_item_id").distinct().withColumn("_failed", F.lit(True))
    requests = (short.join(flags, "order_item_id", "left")
                .select("order_item_id", "order_id", "item_id", "supplier_id",
                        F.col("quantity").alias("requested_qty"),
                        F.col("fulfilled_quantity").alias("previously_fulfilled"), "order_date",
                        F.coalesce("_failed", F.lit(False)).alias("supplier_failed")))
    ts = F.to_timestamp(F.date_add(as_of, 1)).cast("timestamp_ntz")
    return I.evaluate_attempts(requests, t.stock_levels, t.distinct("products"), t.distinct("supplier_master"), ts)


LINE_UPDATE_SCHEMA = T.StructType([
    T.StructField("order_item_id", T.LongType()), T.StructField("quantity", T.IntegerType()),
    T.StructField("fulfilled_quantity", T.LongType()), T.StructField("fulfilled_date", T.DateType()),
    T.StructField("over_shipped", T.BooleanType()),
])


def apply_shipment_log(lines: DataFrame, stock: DataFrame, log: DataFrame, out_dir: str) -> DataFrame:
    """Replay successful attempts onto lines and stock, write both, return the line summary.

    Identical repeated attempts count once.  The updated lines go to
    ``<out>/order_lines`` and the updated stock to ``<out>/stock_levels``.
    """
    spark = lines.sparkSession
    new_lines, new_stock = I.apply_shipments(lines, stock, log.dropDuplicates())
    write_version(new_lines, f"{out_dir}/order_lines")
    write_version(new_stock, f"{out_dir}/stock_levels")
    written = read_current(spark, f"{out_dir}/order_lines")
    return written.select("order_item_id", "quantity", F.col("fulfilled_quantity").cast("long"), "fulfilled_date",
                          (F.col("fulfilled_quantity") > F.col("quantity")).alias("over_shipped"))


CYCLE_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("changed", T.LongType()),
])


def end_of_day_cycle(orders: DataFrame, lines: DataFrame, stock: DataFrame, items: DataFrame,
                     log: DataFrame, history_dir: str, as_of: Column, snapshot_time: Column,
                     out_dir: str) -> DataFrame:
    """One operations batch: ship, refresh statuses, expire, restock, snapshot.

    Only orders that the log ships to are refreshed; the expiry step sees to the
    others.  The snapshot is appended to the history at ``history_dir``.  Each other step's result is written as a new table version under ``out_dir``
    and read back, so later steps start from committed data and a lost
    executor never replays a step.  Returns one summary row per step.
    """
    spark = orders.sparkSession
    summary = []

    new_lines, new_stock = I.apply_shipments(lines, stock, log)
    write_version(new_lines, f"{out_dir}/order_lines")
    write_version(new_stock, f"{out_dir}/stock_levels")
    lines1 = read_current(spark, f"{out_dir}/order_lines")
    stock1 = read_current(spark, f"{out_dir}/stock_levels")
    summary.append(("apply_shipments", "order_lines", lines1.count(),
                    lines1.join(lines.select("order_item_id", F.col("fulfilled_quantity").alias("_old")),
                                "order_item_id").filter(F.col("fulfilled_quantity") != F.col("_old")).count()))

    shipped = log.filter("success").select("order_id").distinct().withColumn("_shipped", F.lit(True))
    refreshed = commit_with_report(
        O.derive_order_status(orders, lines1, as_of).join(shipped, "order_id", "left")
        .withColumn("order_status", F.when(F.col("_shipped"), F.col("order_status")).otherwise(F.col("old_status"))),
        f"{out_dir}/orders", MERGE_COLUMNS)
    orders1 = read_current(spark, f"{out_dir}/orders")
    summary.append(("refresh_status", "orders", orders1.count(),
                    refreshed.filter(~F.col("old_status").eqNullSafe(F.col("order_status"))).count()))

    expired = commit_with_report(O.expire_orders(orders1, lines1, as_of), f"{out_dir}/orders", MERGE_COLUMNS)
    orders2 = read_current(spark, f"{out_dir}/orders")
    summary.append(("expire_orders", "orders", orders2.count(), expired.filter("expired_now").count()))

    plan = I.restock_plan(stock1, items)
    restocked = commit_with_report(I.apply_restocks(stock1, plan, as_of), f"{out_dir}/stock_levels",
                                   STOCK_LEVELS.names)
    stock2 = read_current(spark, f"{out_dir}/stock_levels")
    summary.append(("restock", "stock_levels", stock2.count(), restocked.filter("restocked").count()))

    snap = materialize(I.inventory_snapshot(stock2, lines1, snapshot_time), "snapshot")
    append_new_rows(snap, history_dir, SNAPSHOT_KEY)
    summary.append(("snapshot", "inventory_history", spark.read.parquet(history_dir).count(), snap.count()))
    return spark.createDataFrame(summary, CYCLE_SCHEMA)
