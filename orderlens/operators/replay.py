"""What-if replay of stock under scaled restock weights.

A pair's movements are cut into chunks of time, so a best-selling pair spreads
over many tasks.  A chunk is replayed for every factor at once, and from every
balance that it may start with: 0 to the cap, or the one balance above the cap
that is still possible, which is the opening stock less all demand so far.  The
chunks' results are then chained in order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.inventory import MAX_QUANTITY, PAIR
from orderlens.operators.ledger import CHUNK_ROWS, DEMAND, usable_movements

FACTORS = (0.5, 1.0, 1.5, 2.0)
#: Units that one restock adds for each unit of restock weight.
UNITS_PER_WEIGHT = 10
RUN = [*PAIR, "chunk"]
CHUNK_SCHEMA = ("item_id long, supplier_id long, chunk long, factor double, demanded long, "
                "lost array<long>, short array<long>, final array<long>")
RESULT_SCHEMA = ("item_id long, supplier_id long, factor double, demanded_units long, lost_units long, "
                 "short_demands long, final_balance int")


def restock_units(weight_cents: int, factor: float) -> int:
    """Whole units of a restock, from the exact weight in hundredths."""
    return int(UNITS_PER_WEIGHT * Fraction(str(factor)) * weight_cents / 100)


def _replay_chunks(factors: Sequence[float], cap: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per sorted (pair, chunk) run and factor: lost units, short demands and last balance by entry balance."""
    columns = [*RUN, "entry", "weight_cents", "demand", "quantity"]

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run, demanded, out = None, 0, []
        balance = lost = short = added = np.zeros((0, 0), np.int64)

        def finish() -> None:
            if run is not None:
                out.extend((*run, f, demanded, lost[i], short[i], balance[i]) for i, f in enumerate(factors))

        for pdf in batches:
            for *key, entry, cents, demand, quantity in zip(*(pdf[c].tolist() for c in columns), strict=True):
                if key != run:
                    finish()
                    run, demanded = key, 0
                    entries = [entry] if key[-1] == 0 else [*range(cap + 1), entry]
                    balance = np.tile(np.array(entries, np.int64), (len(factors), 1))
                    lost, short = np.zeros_like(balance), np.zeros_like(balance)
                    added = np.array([[restock_units(cents, f)] for f in factors], np.int64)
                if demand:
                    missing = np.maximum(quantity - balance, 0)
                    lost += missing
                    short += missing > 0
                    balance = np.maximum(balance - quantity, 0)
                    demanded += quantity
                else:
                    balance = np.maximum(balance, np.minimum(balance + added, cap))
            yield pd.DataFrame(out, columns=[*RUN, "factor", "demanded", "lost", "short", "final"])
            out.clear()
        finish()
        yield pd.DataFrame(out, columns=[*RUN, "factor", "demanded", "lost", "short", "final"])

    return replay


def _chain_chunks(cap: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per pair and factor, sorted by chunk: totals over the chunks, each entered with the last one's balance."""
    columns = [*PAIR, "factor", "demanded", "lost", "short", "final"]

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run, totals, out = None, [0, 0, 0, 0], []
        for pdf in batches:
            for *key, demanded, lost, short, final in zip(*(pdf[c] for c in columns), strict=True):
                if key != run:
                    if run is not None:
                        out.append((*run, *totals))
                    run, totals, at = key, [0, 0, 0, 0], 0
                else:
                    at = min(totals[3], cap + 1)
                totals = [totals[0] + demanded, totals[1] + lost[at], totals[2] + short[at], final[at]]
            yield pd.DataFrame(out, columns=[*PAIR, "factor", "demanded_units", "lost_units", "short_demands", "final_balance"])
            out.clear()
        if run is not None:
            yield pd.DataFrame([(*run, *totals)],
                               columns=[*PAIR, "factor", "demanded_units", "lost_units", "short_demands", "final_balance"])

    return chain


def chunked_movements(movements: DataFrame, stock: DataFrame, products: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The usable movements of catalogued items, each event once, with their pair's opening stock, weight and chunk."""
    moves = (usable_movements(movements).dropDuplicates(["event_id"])
             .select(*PAIR, "event_id", F.unix_micros(F.col("timestamp").cast("timestamp")).alias("at"),
                     (F.col("kind") == DEMAND).alias("demand"), F.greatest("quantity", F.lit(0)).cast("long").alias("quantity")))
    weights = products.select("item_id", (F.col("restock_weight").cast("decimal(18,2)") * 100).cast("long").alias("weight_cents"))
    opening = stock.select(*PAIR, F.col("quantity_on_hand").cast("long").alias("opening"))
    spans = (moves.groupBy(*PAIR).agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
             .join(weights, "item_id").join(opening, PAIR, "left")
             .select(*PAIR, "weight_cents", F.coalesce("opening", F.lit(0)).alias("opening"), "first",
                     F.ceil((F.col("last") - F.col("first") + 1) / F.ceil(F.col("n") / chunk_rows)).alias("width")))
    return (moves.join(spans, PAIR)
            .withColumn("chunk", F.floor((F.col("at") - F.col("first")) / F.col("width")).cast("long")).drop("first", "width"))


def restock_lever_replay(chunked: DataFrame, factors: Sequence[float] = FACTORS, cap: int = MAX_QUANTITY) -> DataFrame:
    """Per pair and factor on the restock weights: demand, units lost to empty stock, short demands and last balance.

    ``chunked`` comes from ``chunked_movements`` and is read twice, so it should be
    a written table.  Demand takes stock to zero at most; restocks fill it up to ``cap``
    and never lower it.  A negative quantity counts as 0.
    """
    earlier = Window.partitionBy(*PAIR).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = chunked.groupBy(*RUN).agg(F.first("opening").alias("opening"), F.sum(F.when(F.col("demand"), F.col("quantity"))).alias("taken"))
    entries = sums.select(*RUN, F.greatest(F.lit(0), F.col("opening") - F.coalesce(F.sum("taken").over(earlier), F.lit(0))).alias("entry"))
    replayed = (chunked.join(entries, RUN).select(*RUN, "at", "event_id", "entry", "weight_cents", "demand", "quantity")
                .repartition(*RUN).sortWithinPartitions(*RUN, "at", "event_id")
                .mapInPandas(_replay_chunks(factors, cap), CHUNK_SCHEMA))
    return (replayed.repartition(*PAIR, "factor").sortWithinPartitions(*PAIR, "factor", "chunk")
            .mapInPandas(_chain_chunks(cap), RESULT_SCHEMA))
