"""Order-status vocabulary and the status rule as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five stored order statuses, exactly as written in the orders table.
UNFULFILLED = "unfulfilled"
PARTIAL = "partial"
FULFILLED = "fulfilled"
EXPIRED = "expired"
PARTIAL_EXPIRED = "partial - expired"
STATUSES = (UNFULFILLED, PARTIAL, FULFILLED, EXPIRED, PARTIAL_EXPIRED)
OPEN_STATUSES = (UNFULFILLED, PARTIAL)
EXPIRED_STATUSES = (EXPIRED, PARTIAL_EXPIRED)

# Failure reasons written to the shipment log; null means the attempt shipped.
UNRELIABLE_SUPPLIER = "unreliable_supplier"
NO_INVENTORY_ENTRY = "no_inventory_entry"
STOCKOUT = "stockout"
FAILURE_REASONS = (UNRELIABLE_SUPPLIER, NO_INVENTORY_ENTRY, STOCKOUT)

# Orders at least this many days old are past the shipping limit.
EXPIRY_DAYS = 14

# Line outcomes used by the modelling tables.
LINE_FULFILLED = "Fulfilled"
LINE_FAILED = "Failed"
LINE_ONGOING = "Ongoing"


def age_days(order_date: Column, as_of: Column) -> Column:
    """Whole days between the order date and the as-of date."""
    return F.datediff(as_of, order_date)


def is_overdue(status: Column, order_date: Column, as_of: Column, days: int = EXPIRY_DAYS) -> Column:
    """Open order at or past the limit; a null date is never overdue."""
    return F.coalesce(status.isin(*OPEN_STATUSES) & order_date.isNotNull()
                      & (age_days(order_date, as_of) >= days), F.lit(False))


def derived_status(has_lines: Column, all_complete: Column, none_shipped: Column,
                   any_complete: Column, age: Column, days: int = EXPIRY_DAYS) -> Column:
    """The order status implied by the order's lines and age.

    The first matching rule wins: complete orders are fulfilled whatever their
    age; old orders with lines and nothing shipped are expired; other old
    orders, including those with no lines, are partly expired; younger orders
    are unfulfilled until a line completes, then partial.  A null age never
    counts as old.
    """
    old = F.coalesce(age >= days, F.lit(False))
    return (F.when(has_lines & all_complete, F.lit(FULFILLED))
            .when(old & has_lines & none_shipped, F.lit(EXPIRED))
            .when(old, F.lit(PARTIAL_EXPIRED))
            .when(~F.coalesce(any_complete, F.lit(False)), F.lit(UNFULFILLED))
            .otherwise(F.lit(PARTIAL)))


def expired_status(has_lines: Column, none_shipped: Column) -> Column:
    """Status an overdue open order expires to."""
    return F.when(has_lines & none_shipped, F.lit(EXPIRED)).otherwise(F.lit(PARTIAL_EXPIRED))


def line_status(fulfilled_quantity: Column, quantity: Column, order_date: Column,
                cutoff: Column) -> Column:
    """Fulfilled when fully shipped, Failed when short and dated on or before
    the cutoff, otherwise Ongoing (unknown or null dates included)."""
    return (F.when(fulfilled_quantity == quantity, F.lit(LINE_FULFILLED))
            .when(order_date <= cutoff, F.lit(LINE_FAILED))
            .otherwise(F.lit(LINE_ONGOING)))


def order_outcome(status: Column) -> Column:
    """Fold the five statuses into Fulfilled, Failed and Ongoing (else Unknown)."""
    return (F.when(status == FULFILLED, F.lit("Fulfilled"))
            .when(status.isin(*EXPIRED_STATUSES), F.lit("Failed"))
            .when(status.isin(*OPEN_STATUSES), F.lit("Ongoing"))
            .otherwise(F.lit("Unknown")))
