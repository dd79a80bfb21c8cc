"""Data-quality checks.  Each check returns the offending rows.

The ten business checks follow the operational rules of the order system;
``key_violations``, ``reference_violations`` and ``check_violations`` turn the
schema's key, reference and value constraints into reports, since Parquet
tables do not enforce them.  Those three share the output
``(table_name, rule, row_key)`` plus a detail column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import status as S
from orderlens.operators.orders import early_expiries


def negative_prices(items: DataFrame) -> DataFrame:
    """Items priced below zero (null and zero prices pass)."""
    return items.filter(F.col("unit_price") < 0)


def multi_category_suppliers(stock: DataFrame, items: DataFrame) -> DataFrame:
    """Suppliers whose stocked items span more than one distinct item category."""
    joined = stock.select("item_id", "supplier_id").join(items.select("item_id", "category"), "item_id")
    return (joined.groupBy("supplier_id")
            .agg(F.count_distinct("category").alias("num_categories"))
            .filter(F.col("num_categories") > 1))


def over_shipped_lines(lines: DataFrame) -> DataFrame:
    """Lines that shipped more units than were ordered."""
    return lines.filter(F.col("fulfilled_quantity") > F.col("quantity"))


def undated_shipments(lines: DataFrame) -> DataFrame:
    """Lines with units shipped but no ship date."""
    return lines.filter((F.col("fulfilled_quantity") > 0) & F.col("fulfilled_date").isNull())


def below_reorder_point(stock: DataFrame) -> DataFrame:
    """Alert: stock strictly below the reorder point."""
    return stock.filter(F.col("quantity_on_hand") < F.col("reorder_point"))


def empty_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with no lines."""
    return orders.join(lines.select("order_id"), "order_id", "left_anti")


def category_mismatches(stock: DataFrame, suppliers: DataFrame, items: DataFrame) -> DataFrame:
    """Stocked pairs whose supplier and item categories are both known and differ."""
    joined = (stock.select("item_id", "supplier_id")
              .join(suppliers.select("supplier_id", F.col("category").alias("supplier_category")),
                    "supplier_id")
              .join(items.select("item_id", F.col("category").alias("item_category")), "item_id"))
    return (joined.filter(F.col("supplier_category") != F.col("item_category"))
            .select("supplier_id", "supplier_category", "item_category"))


def false_fulfilled_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Ids of fulfilled orders, once per line shipped short."""
    short = lines.filter(F.col("fulfilled_quantity") < F.col("quantity")).select("order_id")
    return (orders.filter(F.col("order_status") == S.FULFILLED).select("order_id")
            .join(short, "order_id", "inner"))


def false_partial_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Partial orders with lines where nothing shipped or every line is complete."""
    per_order = (lines.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col("fulfilled_quantity") > 0).alias("n_shipped"),
                      F.count_if(F.col("fulfilled_quantity") == F.col("quantity")).alias("n_complete")))
    return (orders.filter(F.col("order_status") == S.PARTIAL).select("order_id")
            .join(per_order, "order_id", "inner")
            .filter((F.col("n_shipped") == 0) | (F.col("n_complete") == F.col("n")))
            .select("order_id"))


def _key_text(cols: Sequence[str]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


# Primary and unique keys of the operational tables.
PRIMARY_KEYS: dict[str, list[list[str]]] = {
    "products": [["item_id"]],
    "supplier_master": [["supplier_id"]],
    "buyers": [["customer_id"]],
    "stock_levels": [["item_id", "supplier_id"]],
    "order_headers": [["order_id"]],
    "order_lines": [["order_item_id"], ["order_id", "item_id", "supplier_id"]],
}

# Keys that are UNIQUE constraints rather than primary keys: nulls are exempt.
UNIQUE_ONLY = {("order_lines", ("order_id", "item_id", "supplier_id"))}


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null or repeated key values, identical rows included.

    Output: ``table_name, key_name, rule, row_key, n_rows``.  A null key is
    reported once per table and key with its row count.
    """
    parts = []
    for table, keys in PRIMARY_KEYS.items():
        df = tables[table]
        for key in keys:
            key_name = "|".join(key)
            any_null = F.lit(False)
            for c in key:
                any_null = any_null | F.col(c).isNull()
            if (table, tuple(key)) not in UNIQUE_ONLY:
                nulls = (df.filter(any_null).agg(F.count(F.lit(1)).alias("n_rows"))
                         .filter(F.col("n_rows") > 0)
                         .select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"),
                                 F.lit("null_key").alias("rule"),
                                 F.lit(None).cast("string").alias("row_key"), "n_rows"))
                parts.append(nulls)
            repeated = (df.filter(~any_null).groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
                        .filter(F.col("n_rows") > 1)
                        .select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"),
                                F.lit("repeated_key").alias("rule"), _key_text(key).alias("row_key"),
                                "n_rows"))
            parts.append(repeated)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("stock_levels", "item_id", "products", "item_id"),
    ("stock_levels", "supplier_id", "supplier_master", "supplier_id"),
    ("order_headers", "customer_id", "buyers", "customer_id"),
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "item_id", "products", "item_id"),
    ("order_lines", "supplier_id", "supplier_master", "supplier_id"),
]

ROW_KEYS: dict[str, list[str]] = {
    "products": ["item_id"],
    "supplier_master": ["supplier_id"],
    "buyers": ["customer_id"],
    "stock_levels": ["item_id", "supplier_id"],
    "order_headers": ["order_id"],
    "order_lines": ["order_item_id"],
}


def reference_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null foreign keys without a parent: ``table_name, fk_column, row_key, missing_value``.

    Rows may be repeated in the tables: copies are dropped among the few orphans, not among all rows.
    """
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        parents = tables[parent].select(F.col(pcol).alias(col)).filter(F.col(col).isNotNull())
        orphans = (tables[child].filter(F.col(col).isNotNull())
                   .join(parents, col, "left_anti")
                   .select(F.lit(child).alias("table_name"), F.lit(col).alias("fk_column"),
                           _key_text(ROW_KEYS[child]).alias("row_key"),
                           F.col(col).cast("long").alias("missing_value")).distinct())
        parts.append(orphans)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_rules(table: str) -> list[tuple[str, Column]]:
    """Value rules per table as (rule name, failing predicate).  A null result passes."""
    if table == "products":
        return [("negative_price", F.col("unit_price") < 0)]
    if table == "stock_levels":
        return [("negative_stock", F.col("quantity_on_hand") < 0),
                ("negative_reorder_point", F.col("reorder_point") < 0)]
    if table == "order_headers":
        return [("unknown_status", ~F.col("order_status").isin(*S.STATUSES))]
    if table == "order_lines":
        return [("negative_quantity", F.col("quantity") < 0),
                ("shipped_out_of_range", (F.col("fulfilled_quantity") < 0)
                 | (F.col("fulfilled_quantity") > F.col("quantity")))]
    return []


def check_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows failing a value rule: ``table_name, rule, row_key``, one scan per table."""
    parts = []
    for table in ("products", "stock_levels", "order_headers", "order_lines"):
        rules = check_rules(table)
        failed = F.filter(F.array(*[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules]),
                          lambda x: x.isNotNull())
        part = (tables[table]
                .select(_key_text(ROW_KEYS[table]).alias("row_key"), failed.alias("rules"))
                .select(F.lit(table).alias("table_name"), F.explode("rules").alias("rule"), "row_key")
                .distinct())
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integrity_check_report(items: DataFrame, stock: DataFrame, suppliers: DataFrame,
                           lines: DataFrame, orders: DataFrame, as_of: Column | None = None) -> DataFrame:
    """How many rows each of the ten business checks returns."""
    checks = [
        (1, "negative_prices", negative_prices(items)),
        (2, "multi_category_suppliers", multi_category_suppliers(stock, items)),
        (3, "over_shipped_lines", over_shipped_lines(lines)),
        (4, "undated_shipments", undated_shipments(lines)),
        (5, "below_reorder_point", below_reorder_point(stock)),
        (6, "empty_orders", empty_orders(orders, lines)),
        (7, "category_mismatches", category_mismatches(stock, suppliers, items)),
        (8, "false_fulfilled_orders", false_fulfilled_orders(orders, lines)),
        (9, "false_partial_orders", false_partial_orders(orders, lines)),
        (10, "early_expiries", early_expiries(orders, as_of)),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("violation_count"))
             .select(F.lit(no).cast("int").alias("check_no"), F.lit(name).alias("check_name"),
                     "violation_count")
             for no, name, df in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shipment_log_reconciliation(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Lines whose shipped units or date disagree with the log, and unmatched log triples.

    The successful attempts are reduced to one row per (order, item,
    supplier) triple before the join, so the join is between two tables of
    line size rather than attempt size.
    """
    triple = ["order_id", "item_id", "supplier_id"]
    logged = (log.filter(F.col("success"))
              .groupBy(*triple)
              .agg(F.sum(F.col("newly_fulfilled").cast("long")).alias("logged_units"),
                   F.to_date(F.max("timestamp")).alias("logged_date")))
    matched = lines.select("order_item_id", *triple, "fulfilled_quantity", "fulfilled_date") \
        .join(logged, triple, "left") \
        .withColumn("logged_units", F.coalesce("logged_units", F.lit(0).cast("long")))
    bad_lines = matched.filter((F.col("fulfilled_quantity").cast("long") != F.col("logged_units"))
                               | ~F.col("fulfilled_date").eqNullSafe(F.col("logged_date")))
    line_triples = lines.select(*triple).filter(
        F.col("order_id").isNotNull() & F.col("item_id").isNotNull() & F.col("supplier_id").isNotNull())
    unmatched = (logged.join(line_triples.distinct(), triple, "left_anti")
                 .select(F.lit(None).cast("long").alias("order_item_id"), *triple,
                         F.lit(None).cast("int").alias("fulfilled_quantity"), "logged_units",
                         F.lit(None).cast("date").alias("fulfilled_date"), "logged_date"))
    cols = ["order_item_id", *triple, "fulfilled_quantity", "logged_units", "fulfilled_date", "logged_date"]
    return bad_lines.select(*cols).unionByName(unmatched.select(*cols))
