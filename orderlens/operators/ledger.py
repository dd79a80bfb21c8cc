"""Stock ledger: each pair's balance after every movement.

Demand takes units down to zero at most; a restock adds units up to the
40-unit cap but never lowers stock already above it.  The balance is a fold,
not a sum, so it is computed by composing functions:

1. While a pair's balance is above the cap (from opening stock), restocks change
   nothing and demand subtracts, so the balance is the opening stock minus a
   running total of demand.
2. Once inside 0..cap, every movement is ``b -> min(max(b + add, low), high)``, and
   such clamps compose into another one.  A pair's movements are cut into
   chunks by time, and each movement gets the composition of its chunk up to itself, by
   doubling over arrays.  The last of each chunk are composed in turn, which
   gives the balance that every chunk starts with.
3. Chunk width adapts to the pair's volume, so a best-selling pair spreads
   over many tasks.

Demand of less than nothing is a return, which can lift stock above the cap at any
time.  Pairs with returns are followed movement by movement.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.scan import running_sum
from orderlens.operators.inventory import MAX_QUANTITY, PAIR
from orderlens.tables import distinct_rows

DEMAND = "demand"
RESTOCK = "restock"


def usable_movements(movements: DataFrame) -> DataFrame:
    """Movements with their kind normalised, without those of another kind or of unknown quantity."""
    return (movements.withColumn("kind", F.lower(F.trim(F.col("kind"))))
            .filter(F.col("kind").isin(DEMAND, RESTOCK) & F.col("quantity").isNotNull()))


def clean_movements(movements: DataFrame) -> DataFrame:
    """The usable movements, each event counted once."""
    return usable_movements(distinct_rows(movements, "stock_movements"))


LEDGER_COLUMNS = ["event_id", "item_id", "supplier_id", "timestamp", "kind", "quantity", "balance_after"]

# Target number of a pair's movements per chunk; pairs with fewer form one chunk.
CHUNK_ROWS = 100_000


class Clamps(NamedTuple):
    """Functions ``b -> min(max(b + add, low), high)``, one per row."""

    add: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def then(self, after: Clamps) -> Clamps:
        low, high = (np.minimum(np.maximum(edge + after.add, after.low), after.high) for edge in (self.low, self.high))
        return Clamps(self.add + after.add, low, high)

    def at(self, rows: np.ndarray | slice) -> Clamps:
        return Clamps(*(c[rows] for c in self))


def running_clamps(steps: Clamps, new_run: np.ndarray) -> Clamps:
    """For each row, the composition of its run's steps up to it."""
    found, place = Clamps(*(c.copy() for c in steps)), np.arange(len(new_run))
    since = place - np.maximum.accumulate(np.where(new_run, place, 0))
    reach = 1
    while reach <= since.max(initial=0):
        rows = np.flatnonzero(since >= reach)
        for column, value in zip(found, found.at(rows - reach).then(found.at(rows)), strict=True):
            column[rows] = value
        reach *= 2
    return found


def _compose(keys: Sequence[str], cap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces ``add, low, high`` of sorted rows by their composition from the start of the run of equal ``keys``.

    Rows with ``returns`` get their balance in ``exact``, as long as one row's run goes on.
    """
    def followed(batch: pa.RecordBatch, key_of: np.ndarray, balance: int) -> tuple[pa.Array, int]:
        rows = np.flatnonzero(batch["returns"].to_numpy(zero_copy_only=False)).tolist()
        out: list[int | None] = [None] * batch.num_rows
        add, demand, opening = (batch[c].to_pylist() if rows else [] for c in ("add", "demand", "entry0"))
        for i in rows:
            if key_of[i]:
                balance = opening[i]
            balance = max(0, balance + add[i]) if demand[i] else max(balance, min(cap, balance + add[i]))
            out[i] = balance
        return pa.array(out, pa.int64()), balance

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, before, balance = None, None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch[k].to_numpy() for k in keys]
            new_run = np.ones(batch.num_rows, bool)
            new_run[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
            steps = Clamps(*(batch[c].to_numpy().copy() for c in Clamps._fields))
            goes_on = [c[0] for c in columns] == run
            if goes_on:
                for column, value in zip(steps, before.then(steps.at(slice(0, 1))), strict=True):
                    column[0] = value[0]
            found = running_clamps(steps, new_run)
            run, before = [c[-1] for c in columns], found.at(slice(-1, None))
            changed = {c: pa.array(v) for c, v in zip(Clamps._fields, found, strict=True)}
            if "returns" in batch.schema.names:
                new_run[0] = not goes_on
                changed["exact"], balance = followed(batch, new_run, balance)
            yield pa.RecordBatch.from_pydict({c: changed.get(c, batch[c]) for c in batch.schema.names})

    return compose


def _clamped(balance: Column) -> Column:
    return F.least(F.greatest(balance + F.col("add"), F.col("low")), F.col("high"))


def _sorted_runs(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Co-locate each key's rows and sort them, for the composition within partitions."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def stock_ledger(movements: DataFrame, stock: DataFrame, cap: int = MAX_QUANTITY,
                 chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per applied movement with the pair's balance after it.

    Opening balances come from ``stock`` (0 when missing or null).  Movements
    apply in (timestamp, event_id) order per pair.  A pair's movements are
    cut into time chunks of about ``chunk_rows`` rows each, so a pair with
    many movements spreads over many tasks while a quiet pair is one chunk.
    """
    moves = clean_movements(movements)
    demand, quantity = F.col("kind") == DEMAND, F.col("quantity").cast("long")
    opening = stock.select(*PAIR, F.coalesce("quantity_on_hand", F.lit(0)).cast("long").alias("_b0"))
    ts_us = F.unix_micros(F.col("timestamp").cast("timestamp"))
    returns = F.max(demand & (quantity < 0))
    pieces = F.when(returns, 1).otherwise(F.ceil(F.count(F.lit(1)) / F.lit(chunk_rows)))
    spans = (moves.groupBy(*PAIR).agg(returns.alias("returns"), F.min(ts_us).alias("_t0"),
                                      F.ceil((F.max(ts_us) - F.min(ts_us) + 1) / pieces).alias("_width"))
             .join(opening, PAIR, "left").withColumn("_b0", F.coalesce("_b0", F.lit(0))))
    m = (moves.join(spans, PAIR)
         .withColumn("add", F.when(demand, -quantity).otherwise(F.greatest(quantity, F.lit(0))))
         .withColumn("_chunk", F.floor((ts_us - F.col("_t0")) / F.col("_width")).cast("long")))
    # Only pairs opening above the cap need the running demand total; every other
    # pair starts inside 0..cap with its opening balance.
    above_cap = (F.col("_b0") > cap) & ~F.col("returns")
    taken = m.filter(above_cap).withColumn("_dem", F.when(demand, quantity).otherwise(0))
    high = running_sum(taken, PAIR, [F.col("timestamp"), F.col("event_id")], ["_chunk"], "_dem", "_cumdem")
    before = F.col("_b0") - (F.col("_cumdem") - F.col("_dem"))
    still_above = high.filter(before > cap).withColumn(
        "balance_after", F.greatest(F.lit(0), F.col("_b0") - F.col("_cumdem")).cast("int"))
    kept, run = LEDGER_COLUMNS[:-1], [*PAIR, "_chunk"]
    steps = [*kept, "_chunk", "returns", "add", F.when(demand, 0).otherwise(-2**40).cast("long").alias("low"), F.lit(cap).cast("long").alias("high"),
             demand.alias("demand"), F.lit(None).cast("long").alias("exact")]
    inside = (high.filter(before <= cap).select(*steps, F.greatest(before, F.lit(0)).alias("entry0"))
              .unionByName(m.filter(~above_cap).select(*steps, F.col("_b0").alias("entry0"))))
    composed = _sorted_runs(inside, run, ["timestamp", "event_id"]).mapInArrow(_compose(run, cap), inside.schema)
    last = F.max_by(F.struct(*Clamps._fields), F.struct("timestamp", "event_id"))
    chunks = (composed.groupBy(*run).agg(last.alias("f"), F.max("entry0").alias("entry0"))
              .select(*run, "f.*", "entry0"))
    in_order = Window.partitionBy(*PAIR).orderBy("_chunk")
    start = F.max("entry0").over(Window.partitionBy(*PAIR))
    entries = (_sorted_runs(chunks, PAIR, ["_chunk"]).mapInArrow(_compose(PAIR, cap), chunks.schema)
               .select(*run, F.coalesce(F.lag(_clamped(start)).over(in_order), start).alias("_entry")))
    balance = F.coalesce("exact", _clamped(F.col("_entry"))).cast("int").alias("balance_after")
    return composed.join(entries, run).select(*kept, balance).unionByName(still_above.select(*LEDGER_COLUMNS))


def final_balances(ledger: DataFrame) -> DataFrame:
    """Per pair: balance after its last movement, movements applied and the last event time."""
    last = F.max_by(F.col("balance_after"), F.struct("timestamp", "event_id"))
    return (ledger.groupBy(*PAIR)
            .agg(last.alias("balance"), F.count(F.lit(1)).alias("movements"),
                 F.max("timestamp").alias("last_event_time")))
