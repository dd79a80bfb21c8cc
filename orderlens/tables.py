"""Schemas of the operational tables and a loader for a folder of Parquet files.

Four tables are dimensions (``products``, ``supplier_master``, ``buyers`` and
``stock_levels``); five are facts that grow with the business
(``order_headers``, ``order_lines``, ``shipment_attempts``, ``stock_snapshots``
and ``stock_movements``).  Exports may repeat rows; the ``distinct`` views
keep one of each.  ``Tables.as_of`` is the latest order date, read from the
table as exported (repeats do not change a maximum).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRODUCTS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("failure_rate", T.DoubleType()),
    T.StructField("restock_weight", T.DoubleType()),
])

SUPPLIER_MASTER = T.StructType([
    T.StructField("supplier_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("failure_rate", T.DoubleType()),
    T.StructField("fulfillment_weight", T.DoubleType()),
])

BUYERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("region", T.StringType()),
])

STOCK_LEVELS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("quantity_on_hand", T.IntegerType()),
    T.StructField("reorder_point", T.IntegerType()),
    T.StructField("last_updated", T.DateType()),
])

ORDER_HEADERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("order_status", T.StringType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("fulfilled_quantity", T.IntegerType()),
    T.StructField("fulfilled_date", T.DateType()),
])

SHIPMENT_ATTEMPTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("requested_qty", T.IntegerType()),
    T.StructField("previously_fulfilled", T.IntegerType()),
    T.StructField("newly_fulfilled", T.IntegerType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("failure_reason", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

STOCK_SNAPSHOTS = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("quantity_on_hand", T.IntegerType()),
    T.StructField("backlog_unfulfilled_qty", T.LongType()),
])

STOCK_MOVEMENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "supplier_master": SUPPLIER_MASTER,
    "buyers": BUYERS,
    "stock_levels": STOCK_LEVELS,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "shipment_attempts": SHIPMENT_ATTEMPTS,
    "stock_snapshots": STOCK_SNAPSHOTS,
    "stock_movements": STOCK_MOVEMENTS,
}

# Tables whose rows are all distinct (a promise of the exports), so no de-duplication is needed.
UNIQUE_ROWS = {"products", "supplier_master", "buyers", "stock_levels"}

# The key each fact table is shuffled on when its copies are dropped.  De-duplication
# hashes rows by this key and removes identical rows inside each partition, so the
# result comes out partitioned by the key that the following order- or pair-level
# aggregates and joins need, with a single shuffle.
HOME_KEYS: dict[str, list[str]] = {
    "order_headers": ["order_id"],
    "order_lines": ["order_id"],
    "shipment_attempts": ["order_id"],
    "stock_snapshots": ["item_id", "supplier_id"],
    "stock_movements": ["event_id"],
}

SNAPSHOT_KEY = ["timestamp", "item_id", "supplier_id"]

# Rows of a fact table that agree in these columns are copies (a promise of the exports).
# Each key holds the home key, so both need only one shuffle.  The shipment log has
# no key: its copies agree in every column.
COPY_KEYS: dict[str, list[str]] = {
    "order_headers": ["order_id"],
    "order_lines": ["order_id", "order_item_id"],
    "stock_snapshots": SNAPSHOT_KEY,
    "stock_movements": ["event_id"],
}


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table from ``root`` with its declared schema (no inference)."""
    path = f"{root.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{root.rstrip('/')}/{name}"
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)


def stored_bytes(spark: SparkSession, root: str) -> int:
    """Bytes of the Parquet files of all tables that are there under ``root``."""
    total = 0
    for name in SCHEMAS:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        total += fs.getContentSummary(path).getLength() if fs.exists(path) else 0
    return total


def distinct_rows(df: DataFrame, name: str | None = None) -> DataFrame:
    """Count identical repeated rows once.

    Fact tables are hash-partitioned by their home key first, so the
    de-duplication runs inside partitions and leaves the rows partitioned for
    the order- or pair-level work that follows.
    """
    if name in UNIQUE_ROWS:
        return df
    keys = HOME_KEYS.get(name)
    return df.repartition(*keys).dropDuplicates() if keys else df.dropDuplicates()


def one_per_key(df: DataFrame, name: str) -> DataFrame:
    """As ``distinct_rows``, for tables that keep the promise of ``COPY_KEYS``.

    Copies are found by key alone, so columns that the query does not use are
    neither read nor shuffled.
    """
    if name not in COPY_KEYS:
        return distinct_rows(df, name)
    return df.repartition(*HOME_KEYS[name]).dropDuplicates(COPY_KEYS[name])


class Tables:
    """Lazy access to the operational tables stored under one folder.

    ``tables.order_lines`` is the table as exported; ``tables.distinct("order_lines")``
    is the same table with identical repeated rows counted once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def as_of(self):
        """The latest non-null order date, as a lazily evaluated scalar column."""
        from pyspark.sql import functions as F
        return self.order_headers.select(F.max("order_date")).scalar()

    def distinct(self, name: str) -> DataFrame:
        key = f"{name}#distinct"
        if key not in self._cache:
            self._cache[key] = one_per_key(self.raw(name), name)
        return self._cache[key]

    @cached_property
    def products(self) -> DataFrame:
        return self.raw("products")

    @cached_property
    def supplier_master(self) -> DataFrame:
        return self.raw("supplier_master")

    @cached_property
    def buyers(self) -> DataFrame:
        return self.raw("buyers")

    @cached_property
    def stock_levels(self) -> DataFrame:
        return self.raw("stock_levels")

    @cached_property
    def order_headers(self) -> DataFrame:
        return self.raw("order_headers")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.raw("order_lines")

    @cached_property
    def shipment_attempts(self) -> DataFrame:
        return self.raw("shipment_attempts")

    @cached_property
    def stock_snapshots(self) -> DataFrame:
        return self.raw("stock_snapshots")

    @cached_property
    def stock_movements(self) -> DataFrame:
        return self.raw("stock_movements")
