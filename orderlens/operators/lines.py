"""Line-level operators: outcome classification, short lines and backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import status as S
from orderlens.operators.orders import as_of_date


def line_details(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every line with its order's customer, date and stored status (left join)."""
    return lines.join(orders.select("order_id", "customer_id", "order_date", "order_status"), "order_id", "left")


def classify_lines(details: DataFrame, cutoff: Column) -> DataFrame:
    """Add ``item_status``: Fulfilled, Failed (short, dated on or before the cutoff) or Ongoing."""
    return details.withColumn(
        "item_status",
        S.line_status(F.col("fulfilled_quantity"), F.col("quantity"), F.col("order_date"), cutoff))


def settled_cutoff(orders: DataFrame, days: int = S.EXPIRY_DAYS, as_of: Column | None = None) -> Column:
    """Latest order date minus ``days``: lines dated on or before it are settled."""
    return F.date_sub(as_of if as_of is not None else as_of_date(orders), days)


def line_outcome_counts(lines: DataFrame, orders: DataFrame, days: int = S.EXPIRY_DAYS,
                        as_of: Column | None = None) -> DataFrame:
    """Lines per outcome; unknown orders and null dates count as Ongoing."""
    classified = classify_lines(line_details(lines, orders), settled_cutoff(orders, days, as_of))
    return classified.groupBy("item_status").agg(F.count(F.lit(1)).alias("n_lines"))


def open_lines(lines: DataFrame) -> DataFrame:
    """Lines shipped short, with the units still to ship."""
    return (lines.filter(F.col("fulfilled_quantity") < F.col("quantity"))
            .select("order_item_id", "order_id", "item_id", "supplier_id", "quantity",
                    "fulfilled_quantity",
                    (F.col("quantity") - F.col("fulfilled_quantity")).alias("remaining_qty")))


def pair_backlog(lines: DataFrame) -> DataFrame:
    """Per item-supplier pair with a short line: unshipped units and short lines.

    Lines of every order status stay in, expired orders included.  The
    aggregate combines map-side, so a best-selling pair costs one partial row
    per input partition rather than a hot shuffle key.
    """
    short = lines.filter(F.col("fulfilled_quantity") < F.col("quantity"))
    return (short.groupBy("item_id", "supplier_id")
            .agg(F.sum((F.col("quantity") - F.col("fulfilled_quantity")).cast("long")).alias("backlog_units"),
                 F.count(F.lit(1)).alias("short_lines")))


def fulfillment_trend(lines: DataFrame, orders: DataFrame, days: int = S.EXPIRY_DAYS,
                      as_of: Column | None = None) -> DataFrame:
    """Monthly line outcomes per supplier, with the fulfilled share of settled lines."""
    joined = lines.join(orders.select("order_id", "order_date", "order_status")
                        .filter(F.col("order_date").isNotNull()), "order_id", "inner")
    classified = classify_lines(joined, settled_cutoff(orders, days, as_of))
    agg = (classified.groupBy(F.trunc("order_date", "month").alias("month"), "supplier_id")
           .agg(F.count_if(F.col("item_status") == S.LINE_FULFILLED).alias("fulfilled"),
                F.count_if(F.col("item_status") == S.LINE_FAILED).alias("failed"),
                F.count_if(F.col("item_status") == S.LINE_ONGOING).alias("ongoing")))
    settled = F.col("fulfilled") + F.col("failed")
    return agg.withColumn("fulfilled_share",
                          F.when(settled > 0, F.col("fulfilled") / settled))
