"""Order-level operators: the as-of date, progress per order, status rules.

The orders table is keyed by ``order_id`` and its lines by ``order_item_id``.
Every per-order aggregate groups lines by ``order_id``; joining that aggregate
back to the de-duplicated orders reuses the same hash partitioning, so the
status jobs shuffle each fact table once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import status as S


def as_of_date(orders: DataFrame) -> Column:
    """The latest non-null order date, as a lazily evaluated scalar column."""
    return orders.select(F.max("order_date")).scalar()


def cutoff_date(orders: DataFrame, days: int = S.EXPIRY_DAYS) -> DataFrame:
    """One row: the as-of date and the settled-line cutoff ``days`` before it."""
    return (orders.agg(F.max("order_date").alias("as_of"))
            .select("as_of", F.date_sub("as_of", days).alias("cutoff")))


def order_progress(lines: DataFrame) -> DataFrame:
    """Per order with lines: lines with nothing shipped, complete lines, all lines."""
    return (lines.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("fulfilled_quantity") == 0).alias("n_nothing_shipped"),
                 F.count_if(F.col("fulfilled_quantity") == F.col("quantity")).alias("n_complete")))


def _with_progress(orders: DataFrame, lines: DataFrame) -> DataFrame:
    prog = order_progress(lines)
    return orders.join(prog, "order_id", "left")


def _flags():
    n = F.coalesce(F.col("n_lines"), F.lit(0))
    has_lines = n > 0
    all_complete = F.col("n_complete") == F.col("n_lines")
    none_shipped = F.col("n_nothing_shipped") == F.col("n_lines")
    any_complete = F.col("n_complete") > 0
    return has_lines, all_complete, none_shipped, any_complete


def derive_order_status(orders: DataFrame, lines: DataFrame, as_of: Column | None = None,
                        days: int = S.EXPIRY_DAYS) -> DataFrame:
    """Recompute every order's status from its lines and age.

    Returns ``order_id, customer_id, order_date, old_status, order_status``.
    ``orders`` and ``lines`` should already have repeated rows removed.
    Applying the rule to its own output changes nothing.
    """
    as_of = as_of if as_of is not None else as_of_date(orders)
    has_lines, all_complete, none_shipped, any_complete = _flags()
    return (_with_progress(orders, lines)
            .select("order_id", "customer_id", "order_date",
                    F.col("order_status").alias("old_status"),
                    S.derived_status(has_lines, all_complete, none_shipped, any_complete,
                                     S.age_days(F.col("order_date"), as_of), days)
                    .alias("order_status")))


def expire_orders(orders: DataFrame, lines: DataFrame, as_of: Column | None = None,
                  days: int = S.EXPIRY_DAYS) -> DataFrame:
    """Expire overdue open orders; every other order keeps its stored status.

    Returns the orders' columns with the new ``order_status`` and
    ``expired_now``, true exactly for the orders this pass expired.
    """
    as_of = as_of if as_of is not None else as_of_date(orders)
    has_lines, _, none_shipped, _ = _flags()
    overdue = S.is_overdue(F.col("order_status"), F.col("order_date"), as_of, days)
    return (_with_progress(orders, lines)
            .select("order_id", "customer_id", "order_date",
                    F.when(overdue, S.expired_status(has_lines, F.coalesce(none_shipped, F.lit(True))))
                    .otherwise(F.col("order_status")).alias("order_status"),
                    overdue.alias("expired_now")))


def open_orders(orders: DataFrame, as_of: Column | None = None, days: int = S.EXPIRY_DAYS) -> DataFrame:
    """Open orders younger than the limit: the shipping work queue."""
    as_of = as_of if as_of is not None else as_of_date(orders)
    age = S.age_days(F.col("order_date"), as_of)
    return (orders.filter(F.col("order_status").isin(*S.OPEN_STATUSES) & F.col("order_date").isNotNull()
                          & (age < days))
            .select("order_id", "customer_id", "order_date", "order_status", age.alias("age_days")))


def overdue_orders(orders: DataFrame, as_of: Column | None = None, days: int = S.EXPIRY_DAYS) -> DataFrame:
    """Open orders at or past the limit, due for expiry."""
    as_of = as_of if as_of is not None else as_of_date(orders)
    age = S.age_days(F.col("order_date"), as_of)
    return (orders.filter(S.is_overdue(F.col("order_status"), F.col("order_date"), as_of, days))
            .select("order_id", "customer_id", "order_date", "order_status", age.alias("age_days")))


def status_distribution(orders: DataFrame, status_col: str = "order_status") -> DataFrame:
    """Orders per status with their share of all orders in percent (two places).

    The share is exact decimal arithmetic rounded half up; the total is a
    scalar subquery over the same orders.
    """
    counts = orders.groupBy(status_col).agg(F.count(F.lit(1)).alias("order_count"))
    total = orders.select(F.count(F.lit(1))).scalar()
    pct = F.round(F.col("order_count").cast("decimal(20,0)") * F.lit(100)
                  / total.cast("decimal(20,0)"), 2).cast("decimal(5,2)")
    return (counts.select(F.col(status_col).alias("order_status"), "order_count",
                          pct.alias("percentage_of_orders"))
            .orderBy(F.col("percentage_of_orders").desc(), F.col("order_status").asc_nulls_first()))


def order_outcome_counts(orders: DataFrame) -> DataFrame:
    """Orders per folded outcome (Fulfilled, Failed, Ongoing, Unknown) with shares."""
    counts = (orders.groupBy(S.order_outcome(F.col("order_status")).alias("outcome"))
              .agg(F.count(F.lit(1)).alias("n_orders")))
    total = orders.select(F.count(F.lit(1))).scalar()
    return counts.select("outcome", "n_orders", (F.col("n_orders") / total).alias("share"))


def early_expiries(orders: DataFrame, as_of: Column | None = None, days: int = S.EXPIRY_DAYS) -> DataFrame:
    """Orders in an expired status that are younger than the limit, newest first."""
    as_of = as_of if as_of is not None else as_of_date(orders)
    return (orders.filter(F.col("order_status").isin(*S.EXPIRED_STATUSES)
                          & (F.col("order_date") > F.date_sub(as_of, days)))
            .select("order_id", "order_date", "order_status")
            .orderBy(F.col("order_date").desc(), "order_id"))
