"""Status and supplier reports and frequency tables.

Reports group by names as stored, so suppliers or items that share a name
merge into one row; nulls form their own group.  Joins of the large line
table to the dimension tables are equi-joins on the dimension key; the
planner broadcasts a dimension when its measured size allows and falls back
to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import status as S
from orderlens.functions.quantiles import exact_quantiles, histogram, join_on_groups


def supplier_failure_counts(lines: DataFrame, orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier name: lines belonging to orders in either expired status."""
    failed = orders.filter(F.col("order_status").isin(*S.EXPIRED_STATUSES)).select("order_id")
    joined = (lines.select("order_id", "supplier_id")
              .join(failed, "order_id", "inner")
              .join(suppliers.select("supplier_id", F.col("name").alias("supplier_name")),
                    "supplier_id", "inner"))
    return (joined.groupBy("supplier_name").agg(F.count(F.lit(1)).alias("failure_count"))
            .orderBy(F.col("failure_count").desc(), F.col("supplier_name").asc_nulls_first()))


def supplier_status_breakdown(lines: DataFrame, orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier name and order status: the supplier's lines in such orders."""
    joined = (lines.select("order_id", "supplier_id")
              .join(orders.select("order_id", "order_status"), "order_id", "inner")
              .join(suppliers.select("supplier_id", F.col("name").alias("supplier_name")),
                    "supplier_id", "inner"))
    return (joined.groupBy("supplier_name", "order_status").agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.col("supplier_name").asc_nulls_first(), F.col("order_count").desc(),
                     F.col("order_status").asc_nulls_first()))


def item_fulfillment_rate(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Per item name: mean per-line shipped share, rounded half up to two places.

    Zero-quantity lines are left out; the ratio is exact decimal arithmetic,
    so ties round the way a person would round them.
    """
    ratio = F.try_divide(F.col("fulfilled_quantity").cast("decimal(12,0)"),
                         F.nullif(F.col("quantity"), F.lit(0)).cast("decimal(12,0)"))
    joined = lines.join(items.select("item_id", "name"), "item_id", "inner")
    return (joined.groupBy("name")
            .agg(F.round(F.avg(ratio), 2).cast("decimal(10,2)").alias("avg_fulfillment_rate"))
            .orderBy(F.col("avg_fulfillment_rate").asc_nulls_last(), F.col("name").asc_nulls_first()))


def frequency_table(df: DataFrame, column: str, variable: str) -> DataFrame:
    """Rows per value of one column (null included), with the share of all rows.

    The total is a scalar subquery over the same rows, so the shares need no
    single-partition window however many distinct values there are.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.select(F.lit(variable).alias("variable"), "value", "n", (F.col("n") / total).alias("percent"))


def frequency_tables(suppliers: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Frequency tables of supplier category, item category and order status."""
    return (frequency_table(suppliers, "category", "supplier_category")
            .unionByName(frequency_table(items, "category", "item_category"))
            .unionByName(frequency_table(orders, "order_status", "order_status")))


def attempt_outcomes(log: DataFrame) -> DataFrame:
    """Attempts per failure reason; the null reason is the successful group."""
    return (log.groupBy("failure_reason")
            .agg(F.count(F.lit(1)).alias("attempts"))
            .select("failure_reason", F.col("failure_reason").isNull().alias("successful"), "attempts")
            .orderBy(F.col("attempts").desc(), F.col("failure_reason").asc_nulls_first()))


def supplier_scorecard(suppliers: DataFrame, lines: DataFrame, orders: DataFrame,
                       log: DataFrame, stock: DataFrame) -> DataFrame:
    """One row per supplier: lines, fill rate, expired lines, attempts and stockouts.

    Each fact table is reduced to one row per supplier before the joins, so
    the joins run on dimension-sized inputs.
    """
    expired = orders.select("order_id", F.col("order_status").isin(*S.EXPIRED_STATUSES).alias("expired"))
    line_agg = (lines.select("order_id", "supplier_id", "quantity", "fulfilled_quantity")
                .join(expired, "order_id", "left")
                .groupBy("supplier_id")
                .agg(F.count(F.lit(1)).alias("n_lines"),
                     F.sum(F.col("quantity").cast("long")).alias("units_ordered"),
                     F.sum(F.col("fulfilled_quantity").cast("long")).alias("units_shipped"),
                     F.count_if(F.col("expired")).alias("expired_lines")))
    log_agg = (log.groupBy("supplier_id")
               .agg(F.count(F.lit(1)).alias("attempts"),
                    F.count_if(F.col("failure_reason") == S.UNRELIABLE_SUPPLIER).alias("unreliable"),
                    F.count_if(F.col("failure_reason") == S.NO_INVENTORY_ENTRY).alias("no_stock_row"),
                    F.count_if(F.col("failure_reason") == S.STOCKOUT).alias("stockouts")))
    stock_agg = (stock.groupBy("supplier_id")
                 .agg(F.count(F.lit(1)).alias("stocked_pairs"),
                      F.count_if(F.col("quantity_on_hand") == 0).alias("empty_pairs")))
    out = (suppliers.select("supplier_id", "name")
           .join(line_agg, "supplier_id", "left")
           .join(log_agg, "supplier_id", "left")
           .join(stock_agg, "supplier_id", "left"))
    zero = ["n_lines", "units_ordered", "units_shipped", "expired_lines", "attempts", "unreliable",
            "no_stock_row", "stockouts", "stocked_pairs", "empty_pairs"]
    out = out.fillna(0, subset=zero)
    return out.select("supplier_id", "name", "n_lines", "units_ordered", "units_shipped",
                      F.when(F.col("units_ordered") != 0,
                             F.col("units_shipped") / F.col("units_ordered")).alias("fill_rate"),
                      "expired_lines", "attempts", "unreliable", "no_stock_row", "stockouts",
                      "stocked_pairs", "empty_pairs")


def supplier_ship_latency(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per supplier: days from order date to the last shipment of complete lines.

    Complete lines have units ordered, all shipped, and a ship date; lines of
    unknown orders or with a null order date are left out.  Quartiles
    interpolate at 1 + p(n - 1) over the lines' latencies; the latencies are
    whole days, so each supplier's histogram has few distinct values.
    """
    done = (lines.filter((F.col("quantity") > 0) & (F.col("fulfilled_quantity") == F.col("quantity"))
                         & F.col("fulfilled_date").isNotNull())
            .join(orders.select("order_id", "order_date").filter(F.col("order_date").isNotNull()), "order_id")
            .select("supplier_id", F.datediff("fulfilled_date", "order_date").cast("double").alias("days")))
    stats = done.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("complete_lines"),
                                            F.avg("days").alias("mean_days"), F.max("days").alias("max_days"))
    quart = exact_quantiles(histogram(done, ["supplier_id"], "days"), ["supplier_id"], "days",
                            {"q1_days": 0.25, "median_days": 0.5, "q3_days": 0.75})
    return (join_on_groups(stats, quart.drop("n"), ["supplier_id"])
            .select("supplier_id", "complete_lines", "q1_days", "median_days", "q3_days", "mean_days", "max_days"))


def supplier_failure_rate_check(suppliers: DataFrame, log: DataFrame) -> DataFrame:
    """Per supplier: the share of attempts failed as unreliable against the configured rate.

    ``z_score`` is the gap in binomial standard errors, so large values point
    at suppliers whose configured failure rate no longer matches the log.
    The log is reduced to one row per supplier before the join.
    """
    per = (log.groupBy("supplier_id")
           .agg(F.count(F.lit(1)).alias("attempts"),
                F.count_if(F.col("failure_reason") == S.UNRELIABLE_SUPPLIER).alias("unreliable")))
    out = (suppliers.select("supplier_id", "name", F.col("failure_rate").alias("configured_rate"))
           .join(per, "supplier_id", "left")
           .fillna(0, subset=["attempts", "unreliable"]))
    observed = F.when(F.col("attempts") > 0, F.col("unreliable") / F.col("attempts"))
    se = F.sqrt(F.col("configured_rate") * (F.lit(1.0) - F.col("configured_rate")) / F.col("attempts"))
    z = F.when((F.col("attempts") > 0) & (se > 0), (observed - F.col("configured_rate")) / se)
    return out.select("supplier_id", "name", "attempts", "unreliable", observed.alias("observed_rate"),
                      "configured_rate", z.alias("z_score"))
