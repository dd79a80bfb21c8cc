"""Relational-database access through Spark's JDBC source.

Connection settings come from the environment: ``ORDERLENS_JDBC_URL``,
``ORDERLENS_JDBC_USER``, ``ORDERLENS_JDBC_PASSWORD`` and optionally
``ORDERLENS_JDBC_DRIVER``.  Reads split a numeric key range into parallel
partitions; writes append in batches, parents before children.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

# Load order that respects the foreign keys: parents before children.
LOAD_ORDER = ("products", "supplier_master", "buyers", "stock_levels", "order_headers", "order_lines")


def connection_settings(env: Mapping[str, str] | None = None) -> dict[str, str]:
    env = os.environ if env is None else env
    url = env.get("ORDERLENS_JDBC_URL")
    if not url:
        raise RuntimeError("ORDERLENS_JDBC_URL is not set")
    props = {"url": url}
    for key, var in (("user", "ORDERLENS_JDBC_USER"), ("password", "ORDERLENS_JDBC_PASSWORD"),
                     ("driver", "ORDERLENS_JDBC_DRIVER")):
        if env.get(var):
            props[key] = env[var]
    return props


def read_db_table(spark: SparkSession, table: str, partition_column: str | None = None,
                  num_partitions: int = 8, settings: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table``; with a numeric ``partition_column`` the read is split into ranges.

    The bounds come from a ``min``/``max`` query pushed to the database.
    """
    props = dict(settings or connection_settings())
    reader = spark.read.format("jdbc").options(**props).option("dbtable", table)
    if not partition_column:
        return reader.load()
    bounds = (spark.read.format("jdbc").options(**props)
              .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
              .load().first())
    if bounds is None or bounds[0] is None:
        return reader.load()
    return (reader.option("partitionColumn", partition_column).option("lowerBound", str(bounds[0]))
            .option("upperBound", str(int(bounds[1]) + 1)).option("numPartitions", str(num_partitions))
            .load())


def load_tables(tables: Mapping[str, DataFrame], order: Sequence[str] = LOAD_ORDER,
                settings: Mapping[str, str] | None = None, batch_size: int = 10_000) -> list[str]:
    """Append each table to the database in dependency order; returns the names loaded."""
    props = dict(settings or connection_settings())
    done = []
    for name in order:
        if name in tables:
            (tables[name].write.format("jdbc").options(**props).option("dbtable", name)
             .option("batchsize", str(batch_size)).mode("append").save())
            done.append(name)
    return done
