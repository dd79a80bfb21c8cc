"""Modelling tables: stock features per pair, settled lines, orders and pairs.

The inventory history is reduced to one row per pair before it meets the
lines (aggregate before join), so the line table joins a pair-sized table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import status as S
from orderlens.operators.lines import classify_lines, line_details, settled_cutoff

# The four item and supplier levers and the three stock features.
LEVERS = ["item_failure_rate", "item_restock_weight", "supplier_failure_rate", "supplier_fulfillment_weight"]
STOCK_FEATURES = ["avg_quantity_on_hand", "avg_backlog", "stockouts"]
SEVEN_FEATURES = LEVERS + STOCK_FEATURES
# The drivers of mean pair stock: the seven features without stock itself.
SIX_DRIVERS = LEVERS + ["avg_backlog", "stockouts"]

LINE_FEATURE_COLUMNS = [
    "order_item_id", "order_id", "item_id", "supplier_id", "quantity", "fulfilled_quantity",
    "order_date", "order_status", "item_status", "unit_price", *SEVEN_FEATURES, "fulfilled_binary",
]

# The same lines for readers: with dates, customer, names and categories.
LINE_EXPORT_COLUMNS = [
    "order_item_id", "order_id", "item_id", "supplier_id", "quantity", "fulfilled_quantity", "fulfilled_date",
    "customer_id", "order_date", "order_status", "item_status", "name", "category", "unit_price",
    "item_failure_rate", "item_restock_weight", "name_supplier", "category_supplier", "supplier_failure_rate",
    "supplier_fulfillment_weight", *STOCK_FEATURES, "fulfilled_binary",
]


def all_present(col: str) -> Column:
    """True when the group has no null in ``col``."""
    return F.count(col) == F.count(F.lit(1))


def inventory_summary(history: DataFrame) -> DataFrame:
    """Per pair: mean stock, mean backlog and stockout snapshots.

    Means ignore nulls; ``stockouts`` is null when any stock reading of the
    pair is missing, since the count would then be unknown.
    """
    return (history.groupBy("item_id", "supplier_id")
            .agg(F.avg("quantity_on_hand").alias("avg_quantity_on_hand"),
                 F.avg("backlog_unfulfilled_qty").alias("avg_backlog"),
                 F.when(all_present("quantity_on_hand"),
                        F.count_if(F.col("quantity_on_hand") == 0)).alias("stockouts")))


def attach_levers(lines: DataFrame, items: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add names, categories, price and the four levers from the item and supplier masters (left joins)."""
    item_cols = items.select("item_id", "name", "category", "unit_price",
                             F.col("failure_rate").alias("item_failure_rate"),
                             F.col("restock_weight").alias("item_restock_weight"))
    supplier_cols = suppliers.select("supplier_id", F.col("name").alias("name_supplier"),
                                     F.col("category").alias("category_supplier"),
                                     F.col("failure_rate").alias("supplier_failure_rate"),
                                     F.col("fulfillment_weight").alias("supplier_fulfillment_weight"))
    return lines.join(item_cols, "item_id", "left").join(supplier_cols, "supplier_id", "left")


def label_fulfilled(df: DataFrame) -> DataFrame:
    """``fulfilled_binary``: 1 when the order's status is fulfilled, null when unknown."""
    return df.withColumn("fulfilled_binary",
                         F.when(F.col("order_status").isNull(), F.lit(None).cast("int"))
                         .otherwise((F.col("order_status") == S.FULFILLED).cast("int")))


def line_features(lines: DataFrame, orders: DataFrame, items: DataFrame, suppliers: DataFrame,
                  history: DataFrame, days: int = S.EXPIRY_DAYS, as_of: Column | None = None,
                  columns: Sequence[str] = tuple(LINE_FEATURE_COLUMNS)) -> DataFrame:
    """The settled-line modelling table, one row per line of finished outcome."""
    classified = classify_lines(line_details(lines, orders), settled_cutoff(orders, days, as_of))
    settled = classified.filter(F.col("item_status") != S.LINE_ONGOING)
    enriched = attach_levers(settled, items, suppliers)
    with_stock = enriched.join(inventory_summary(history), ["item_id", "supplier_id"], "left")
    return label_fulfilled(with_stock).select(*columns)


def settled_pair_counts(lines: DataFrame, orders: DataFrame, items: DataFrame, suppliers: DataFrame,
                        history: DataFrame, days: int = S.EXPIRY_DAYS, as_of: Column | None = None) -> DataFrame:
    """The settled lines as counts: pair, ``item_status``, ``fulfilled_binary``, ``n_lines`` and the features.

    All seven features are constant within a pair.  So statistics and fits
    over lines need only these rows, weighted by ``n_lines``, and the lines are
    counted before anything is joined to them.
    """
    classified = classify_lines(line_details(lines, orders), settled_cutoff(orders, days, as_of))
    counts = (label_fulfilled(classified.filter(F.col("item_status") != S.LINE_ONGOING))
              .groupBy("item_id", "supplier_id", "item_status", "fulfilled_binary")
              .agg(F.count(F.lit(1)).alias("n_lines")))
    return (attach_levers(counts, items, suppliers)
            .join(inventory_summary(history), ["item_id", "supplier_id"], "left")
            .select("item_id", "supplier_id", "item_status", "fulfilled_binary", "n_lines", "unit_price", *SEVEN_FEATURES))


def order_features(final: DataFrame) -> DataFrame:
    """Per order among the settled lines: counts, fulfilled share and stock means."""
    agg = (final.groupBy("order_id")
           .agg(F.count(F.lit(1)).alias("n_items"),
                F.when(all_present("fulfilled_binary"), F.sum("fulfilled_binary").cast("long"))
                .alias("n_fulfilled"),
                F.when(all_present("avg_quantity_on_hand"), F.avg("avg_quantity_on_hand"))
                .alias("avg_quantity_on_hand"),
                F.avg("avg_backlog").alias("avg_backlog"),
                F.coalesce(F.sum("stockouts"), F.lit(0)).cast("long").alias("total_stockouts"),
                F.min("order_date").alias("first_item_date")))
    return agg.select(
        "order_id", "n_items", "n_fulfilled",
        (F.col("n_fulfilled") / F.col("n_items")).alias("percent_fulfilled"),
        F.when(F.col("n_fulfilled").isNotNull(),
               (F.col("n_fulfilled") == F.col("n_items")).cast("int")).alias("order_fulfilled"),
        "avg_quantity_on_hand", "avg_backlog", "total_stockouts", "first_item_date")


PAIR_FEATURE_COLUMNS = ["supplier_id", "item_id", "unit_price", *LEVERS, *STOCK_FEATURES, "avg_fulfilled_rate"]


def pair_features(counts: DataFrame) -> DataFrame:
    """Per pair with a settled line: price, levers, stock features and the share of its lines with a label that shipped whole.

    ``counts`` comes from ``settled_pair_counts``, in which a pair's rows all have the same features.
    """
    same = [F.max(F.col(c).cast("double")).alias(c) for c in ["unit_price", *LEVERS, *STOCK_FEATURES]]
    labelled = F.sum(F.when(F.col("fulfilled_binary").isNotNull(), F.col("n_lines")))
    rate = F.sum(F.col("fulfilled_binary") * F.col("n_lines")) / labelled
    return (counts.groupBy("supplier_id", "item_id").agg(*same, rate.alias("avg_fulfilled_rate"))
            .select(*PAIR_FEATURE_COLUMNS))
