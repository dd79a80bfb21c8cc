"""Queries behind the fulfilment dashboard: scatter, drill-down and detail cards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.bands import band


def _named(pairs: DataFrame, items: DataFrame, suppliers: DataFrame) -> DataFrame:
    return (pairs.join(items.select("item_id", F.col("name").alias("item_name"),
                                    F.col("category").alias("item_category")), "item_id", "left")
            .join(suppliers.select("supplier_id", F.col("name").alias("supplier_name")), "supplier_id", "left"))


def scatter_points(pairs: DataFrame, items: DataFrame, suppliers: DataFrame,
                   supplier_names: Sequence[str] = (), item_names: Sequence[str] = (),
                   categories: Sequence[str] = ()) -> DataFrame:
    """Mean stock (x) against fulfilled rate (y) per pair, with names, optionally filtered."""
    df = _named(pairs, items, suppliers)
    if supplier_names:
        df = df.filter(F.col("supplier_name").isin(*supplier_names))
    if item_names:
        df = df.filter(F.col("item_name").isin(*item_names))
    if categories:
        df = df.filter(F.col("item_category").isin(*categories))
    return df.select("supplier_id", "item_id", "supplier_name", "item_name", "item_category",
                     F.col("avg_quantity_on_hand").alias("x"), F.col("avg_fulfilled_rate").alias("y"))


def decompose(pairs: DataFrame, stock_edges=(10, 20, 30), weight_edges=(2, 4),
              stockout_edges=(1, 5)) -> DataFrame:
    """Mean pair fulfilled rate at each drill level: stock, then weight, then stockout band."""
    banded = pairs.select(band(F.col("avg_quantity_on_hand"), stock_edges).alias("stock_band"),
                          band(F.col("item_restock_weight"), weight_edges).alias("weight_band"),
                          band(F.col("stockouts"), stockout_edges).alias("stockout_band"),
                          "avg_fulfilled_rate")
    level = (3 - F.grouping("stock_band") - F.grouping("weight_band") - F.grouping("stockout_band"))
    return (banded.rollup("stock_band", "weight_band", "stockout_band")
            .agg(level.cast("int").alias("level"), F.count(F.lit(1)).alias("n_pairs"),
                 F.avg("avg_fulfilled_rate").alias("mean_fulfilled_rate"))
            .select("level", "stock_band", "weight_band", "stockout_band", "n_pairs", "mean_fulfilled_rate"))


def top_item_pairs(lines: DataFrame) -> DataFrame:
    """The (item_id) with the most lines, ties to the lowest id, as a one-row frame."""
    return (lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col("item_id").asc()).limit(1).select("item_id"))


def pair_kpis(pairs: DataFrame, items: DataFrame, suppliers: DataFrame,
              selection: DataFrame) -> DataFrame:
    """Detail cards for the selected pairs present in the pair table.

    ``selection`` has ``supplier_id, item_id`` or only ``item_id``.
    """
    chosen = pairs.join(selection, list(selection.columns), "left_semi")
    return (_named(chosen, items, suppliers)
            .select("supplier_id", "item_id", "supplier_name", "item_name", "item_restock_weight",
                    "stockouts", "avg_quantity_on_hand", "avg_fulfilled_rate"))


def selection_frame(spark, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    schema = T.StructType([T.StructField("supplier_id", T.LongType()), T.StructField("item_id", T.LongType())])
    return spark.createDataFrame([tuple(map(int, p)) for p in pairs], schema)
