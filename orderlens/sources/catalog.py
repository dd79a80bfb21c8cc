"""The six operational tables as typed tables of a Spark SQL database.

``create_tables`` declares the tables (the schema's key, reference and value
constraints are checked by ``operators.quality`` instead, since Parquet
tables do not enforce them), ``reset_tables`` empties or drops them, and
``append_tables`` appends rows in dependency order, parents before children,
keeping only child rows whose parents are present.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.tables import SCHEMAS

OPERATIONAL = ("products", "supplier_master", "buyers", "stock_levels", "order_headers", "order_lines")

# (child, column, parent, parent column) for the references the append step keeps.
REFERENCES = [
    ("stock_levels", "item_id", "products", "item_id"),
    ("stock_levels", "supplier_id", "supplier_master", "supplier_id"),
    ("order_headers", "customer_id", "buyers", "customer_id"),
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "item_id", "products", "item_id"),
    ("order_lines", "supplier_id", "supplier_master", "supplier_id"),
]


def create_tables(spark: SparkSession, database: str, location: str | None = None,
                  tables: Sequence[str] = OPERATIONAL) -> list[str]:
    """Create the database (at ``location`` if given) and its typed Parquet tables."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    made = []
    for name in tables:
        full = f"{database}.{name}"
        if not spark.catalog.tableExists(full):
            spark.catalog.createTable(full, source="parquet", schema=SCHEMAS[name])
        made.append(full)
    return made


def reset_tables(spark: SparkSession, database: str, drop: bool = False,
                 tables: Sequence[str] = OPERATIONAL) -> None:
    """Empty every table (children first), or drop them when ``drop``."""
    for name in reversed(list(tables)):
        full = f"{database}.{name}"
        if drop:
            spark.sql(f"DROP TABLE IF EXISTS {full}")
        elif spark.catalog.tableExists(full):
            spark.sql(f"TRUNCATE TABLE {full}")


def append_tables(spark: SparkSession, database: str, tables: Mapping[str, DataFrame],
                  order: Sequence[str] = OPERATIONAL) -> dict[str, int]:
    """Append each given table after its parents; child rows need their parents present.

    A null reference passes, as in a foreign-key constraint.  Returns the
    rows appended per table.
    """
    appended: dict[str, int] = {}
    for name in order:
        if name not in tables:
            continue
        rows = tables[name].select(*[f.name for f in SCHEMAS[name].fields])
        for child, col, parent, pcol in REFERENCES:
            if child != name:
                continue
            keys = spark.table(f"{database}.{parent}").select(F.col(pcol).alias(col)).distinct()
            rows = (rows.join(keys.withColumn("_ok", F.lit(True)), col, "left")
                    .filter(F.col(col).isNull() | F.col("_ok").isNotNull()).drop("_ok")
                    .select(*[f.name for f in SCHEMAS[name].fields]))
        before = spark.table(f"{database}.{name}").count()
        rows.write.insertInto(f"{database}.{name}")
        spark.catalog.refreshTable(f"{database}.{name}")
        appended[name] = spark.table(f"{database}.{name}").count() - before
    return appended
