"""The id-keyed JSON parameter document of item and supplier levers.

The document is one JSON object.  ``suppliers`` maps each supplier id (as
text) to its name, category, failure rate and fulfilment weight, ``items``
maps each item id to its name, category, price, failure rate and restock
weight, and ``config`` carries the seed.

``write_config`` writes one entry a line; the part files of the folder, joined in
name order, are the document.  So it has the same layout at any size, no task
holds more than its own lines, and it is read back line by line.  Documents of
other programs can have any layout.  JSON can't be cut without reading it, so one
task parses such a file as a whole, which can have up to 2 GB.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUPPLIER_ENTRY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("failure_rate", T.DoubleType()),
    T.StructField("fulfillment_weight", T.DoubleType()),
])

ITEM_ENTRY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("failure_rate", T.DoubleType()),
    T.StructField("restock_weight", T.DoubleType()),
])

DOCUMENT = T.StructType([T.StructField("suppliers", T.MapType(T.StringType(), SUPPLIER_ENTRY)),
                         T.StructField("items", T.MapType(T.StringType(), ITEM_ENTRY))])

# The lines around the entries of a written document.
OPENING, BETWEEN, CLOSING = '{"config": {"seed": %d}, "suppliers": {', '}, "items": {', "}}"


def _entries(df: DataFrame, key: str, entry: T.StructType, part: int) -> DataFrame:
    values = F.to_json(F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in entry]),
                       {"ignoreNullFields": "false"})
    comma = F.when(F.col(key) == df.select(F.min(key)).scalar(), "").otherwise(",")
    line = F.concat(comma, F.lit('"'), F.col(key).cast("string"), F.lit('": '), values)
    return df.select(F.lit(part).alias("part"), F.col(key).alias("id"), line.alias("value"))


def write_config(items: DataFrame, suppliers: DataFrame, path: str, seed: int = 42) -> None:
    """Write the parameter document to the folder ``path``; ids must be unique."""
    frame = items.sparkSession.createDataFrame(
        [(0, None, OPENING % seed), (2, None, BETWEEN), (4, None, CLOSING)], "part int, id long, value string")
    lines = (frame.unionByName(_entries(suppliers, "supplier_id", SUPPLIER_ENTRY, 1))
             .unionByName(_entries(items, "item_id", ITEM_ENTRY, 3)))
    lines.orderBy("part", "id").select("value").write.mode("errorifexists").text(path)


def _parse(text: Column, schema: T.DataType) -> Column:
    """The one JSON value that ``text`` holds; anything else is an error.

    A parser that reads one value ignores what follows it, so the text is read as
    the only element of an array.
    """
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), {"mode": "FAILFAST"})
    return F.when(F.size(found) == 1, found[0]).otherwise(F.raise_error(F.lit("not one JSON value: malformed parameter document")))


def _id(key: Column) -> Column:
    return F.when(key.rlike(r"^-?[0-9]+$"), key.cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("malformed parameter document, no integer id: "), key)))


def _of_lines(lines: DataFrame, key: str, entry: T.StructType, mark: str) -> DataFrame:
    """The entries of one kind among the lines of a written document."""
    pair = F.concat(F.lit("{"), F.ltrim("value", F.lit(",")), F.lit("}"))
    pairs = lines.select(F.explode(_parse(pair, T.MapType(T.StringType(), T.StringType()))))
    return (pairs.filter(F.array_contains(F.json_object_keys("value"), mark))
            .select(_id(F.col("key")).alias(key), _parse(F.col("value"), entry).alias("v")).select(key, "v.*"))


def read_config(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a parameter document of any layout as (items_config, suppliers_config) with integer ids.

    ``path`` is a file, a folder of files with one document each, or a folder of
    ``write_config``.  A malformed or incomplete document is an error, raised here or
    when the rows are read.
    """
    lines = spark.read.text(path)
    framing = F.col("value").rlike("^" + re.escape(OPENING).replace("%d", "-?[0-9]+") + "$") | F.col("value").isin(BETWEEN, CLOSING)
    frame = [r.value for r in lines.filter(framing).limit(4).collect()]
    if len(frame) == 3 and {BETWEEN, CLOSING} < set(frame):
        entries = lines.filter(~framing)
        return (_of_lines(entries, "item_id", ITEM_ENTRY, "restock_weight"),
                _of_lines(entries, "supplier_id", SUPPLIER_ENTRY, "fulfillment_weight"))
    files = spark.read.text(path, wholetext=True)
    if files.isEmpty():
        raise ValueError(f"no parameter document in {path}")
    document = files.select(_parse(F.ltrim("value", F.lit("\ufeff")), DOCUMENT).alias("d"))

    def member(name: str, key: str) -> DataFrame:
        entries = F.coalesce(f"d.{name}", F.raise_error(F.lit(f"malformed parameter document, no {name}")))
        return document.select(F.explode(entries)).select(_id(F.col("key")).alias(key), "value.*")

    return member("items", "item_id"), member("suppliers", "supplier_id")


def config_rows(items: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Both configs as rows of ``kind, id, name, category, unit_price, failure_rate, weight``."""
    i = items.select(F.lit("item").alias("kind"), F.col("item_id").alias("id"), "name", "category",
                     F.col("unit_price").cast("double").alias("unit_price"),
                     F.col("failure_rate").cast("double").alias("failure_rate"),
                     F.col("restock_weight").cast("double").alias("weight"))
    s = suppliers.select(F.lit("supplier").alias("kind"), F.col("supplier_id").alias("id"), "name", "category",
                         F.lit(None).cast("double").alias("unit_price"),
                         F.col("failure_rate").cast("double").alias("failure_rate"),
                         F.col("fulfillment_weight").cast("double").alias("weight"))
    return i.unionByName(s)
