"""Live stock per pair from the movement stream.

State is a table of balances per pair and day, the *checkpoints*.  A micro-batch
takes each pair back to its balance before the pair's earliest new movement, and
applies the stored movements from that day on in (timestamp, event_id) order.  So a
movement counts at its own place however late it comes, movements in order replay a day
at most, and no pair's movements are ever held together.

Each batch adds the balances that it changed to the published updates;
``current_balances`` gives each pair's latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.inventory import MAX_QUANTITY, PAIR
from orderlens.operators.ledger import stock_ledger, usable_movements
from orderlens.streaming.common import BatchTable, each_batch, finish, months_of, table_stream, unseen
from orderlens.tables import SCHEMAS, read_table

TABLE = "stock_movements"
BALANCE_SCHEMA = "item_id long, supplier_id long, balance int, movements long, last_event_time timestamp_ntz"


class StockTables:
    """The movements, balances per day and published balances under one folder."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.log = BatchTable(spark, f"{out_dir}/log", SCHEMAS[TABLE])
        self.daily = BatchTable(spark, f"{out_dir}/daily", f"{BALANCE_SCHEMA}, day date")
        self.updates = BatchTable(spark, f"{out_dir}/updates", BALANCE_SCHEMA)

    def apply(self, batch: DataFrame, stock: DataFrame, cap: int, batch_id: int) -> None:
        """Store the new movements of a micro-batch and all balances that they change."""
        usable = usable_movements(batch)
        months = months_of(usable.select(F.trunc("timestamp", "month").alias("month")))
        new = unseen(usable, self.log.read(before=batch_id, months=months), ["event_id"])
        self.log.write(new, F.col("timestamp"), batch_id)
        since = (self.log.read(only=batch_id).groupBy(*PAIR).agg(F.to_date(F.min("timestamp")).alias("since")))
        day = F.to_date("timestamp")
        later = (self.log.read(before=batch_id + 1).filter(F.col("month") >= F.lit(min(months, default=None)))
                 .join(since, PAIR).filter(day >= F.col("since")).select(*SCHEMAS[TABLE].names))
        known = (self.daily.read(before=batch_id).join(since, PAIR).filter(F.col("day") < F.col("since"))
                 .groupBy(*PAIR).agg(F.max_by(F.struct("balance", "movements"), F.struct("day", "batch")).alias("before")))
        start = (since.join(known, PAIR, "left").join(stock.select(*PAIR, "quantity_on_hand"), PAIR, "left")
                 .select(*PAIR, F.coalesce("before.balance", "quantity_on_hand").alias("quantity_on_hand"),
                         F.coalesce("before.movements", F.lit(0)).alias("before")))
        last = F.max_by("balance_after", F.struct("timestamp", "event_id"))
        so_far = F.sum("n").over(Window.partitionBy(*PAIR).orderBy("day"))
        daily = (stock_ledger(later, start, cap).groupBy(*PAIR, day.alias("day"))
                 .agg(last.alias("balance"), F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("last_event_time"))
                 .join(start.select(*PAIR, "before"), PAIR)
                 .withColumn("movements", F.col("before") + so_far))
        self.daily.write(daily, F.col("day"), batch_id)
        latest = F.max_by(F.struct("balance", "movements", "last_event_time"), F.col("day")).alias("u")
        changed = self.daily.read(only=batch_id).groupBy(*PAIR).agg(latest).select(*PAIR, "u.*")
        self.updates.write(changed, F.col("last_event_time"), batch_id)


def current_balances(updates: DataFrame) -> DataFrame:
    """Per pair: its balance after all movements so far, their number and the last one's time."""
    latest = F.max_by(F.struct("balance", "movements", "last_event_time"), F.col("batch")).alias("u")
    return updates.groupBy(*PAIR).agg(latest).select(*PAIR, "u.*")


def track_stock(spark: SparkSession, source: str, stock_dir: str, out_dir: str, cap: int = MAX_QUANTITY,
                max_files: int | None = None) -> DataFrame:
    """Run the ledger stream over the input that is there; return the published balances.

    A later run with the same ``out_dir`` reads only new input.
    """
    stock, tables = read_table(spark, stock_dir, "stock_levels"), StockTables(spark, out_dir)
    finish(each_batch(table_stream(spark, source, TABLE, max_files),
                      lambda batch, batch_id: tables.apply(batch, stock, cap, batch_id), f"{out_dir}/checkpoints/ledger"))
    return current_balances(tables.updates.read())
