"""Stock operators: trading pairs, stock lookups, restocking, snapshots, allocation and routing.

An item trades with the suppliers of its category (a **pair**).  Stock lives
per pair.  Per-pair running quantities (allocation, backlog history) use
``running_sum``, which splits a best-selling pair's rows into contiguous
chunks rather than sending them all to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import status as S
from orderlens.functions.sampling import sample_k, sample_key
from orderlens.functions.scan import running_sum
from orderlens.operators.orders import as_of_date

PAIR = ["item_id", "supplier_id"]
# A supplier's stock of one item never goes above this many units through restocking.
MAX_QUANTITY = 40
# A restock adds this many units per unit of the item's restock weight.
RESTOCK_BASE = 10


def eligible_pairs(items: DataFrame, suppliers: DataFrame, stock: DataFrame | None = None) -> DataFrame:
    """Item-supplier pairs sharing a category exactly, optionally flagged by whether stocked."""
    i = items.filter(F.col("category").isNotNull()).select("item_id", "category")
    s = suppliers.filter(F.col("category").isNotNull()).select("supplier_id", "category")
    pairs = i.join(s, "category", "inner").select("item_id", "supplier_id", "category")
    if stock is None:
        return pairs
    stocked = stock.select(*PAIR).distinct().withColumn("stocked", F.lit(True))
    return (pairs.join(stocked, PAIR, "left")
            .withColumn("stocked", F.coalesce("stocked", F.lit(False))))


def supplier_item_lists(items: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Each supplier's ascending list of distinct items in its category (empty, not null)."""
    pairs = eligible_pairs(items, suppliers).filter(F.col("item_id").isNotNull())
    lists = pairs.groupBy("supplier_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    out = suppliers.select("supplier_id").join(lists, "supplier_id", "left")
    ids = F.coalesce("item_ids", F.array().cast("array<bigint>"))
    return out.select("supplier_id", ids.alias("item_ids"), F.size(ids).alias("n_items"))


def initial_inventory(pairs: DataFrame, start_date: str, reorder_point: int | Column = 5,
                      quantity: int = 20) -> DataFrame:
    """Opening stock rows for the given pairs."""
    rp = reorder_point if isinstance(reorder_point, Column) else F.lit(int(reorder_point))
    return pairs.select("item_id", "supplier_id", F.lit(int(quantity)).alias("quantity_on_hand"),
                        rp.cast("int").alias("reorder_point"),
                        F.lit(start_date).cast("date").alias("last_updated"))


def lookup_stock(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Add ``stocked`` and ``quantity_on_hand``; a missing stock row stays distinct from zero."""
    s = stock.select(*PAIR, "quantity_on_hand").withColumn("stocked", F.lit(True))
    return (lines.join(s, PAIR, "left")
            .withColumn("stocked", F.coalesce("stocked", F.lit(False))))


def restock_candidates(stock: DataFrame) -> DataFrame:
    """Pairs at or below their reorder point."""
    return stock.filter(F.col("quantity_on_hand") <= F.col("reorder_point"))


def restock_plan(stock: DataFrame, items: DataFrame, max_quantity: int = MAX_QUANTITY,
                 base: int = RESTOCK_BASE) -> DataFrame:
    """Each candidate's restock amount: ``base`` x weight, truncated, up to the cap, at least 0.

    The weight is taken as its exact two-place decimal so that, for example,
    2.30 gives 23 rather than 22.
    """
    weight = F.col("restock_weight")
    amount = F.floor(weight.cast("decimal(12,2)") * F.lit(base)).cast("int")
    qty = F.greatest(F.lit(0), F.least(amount, F.lit(max_quantity) - F.col("quantity_on_hand")))
    return (restock_candidates(stock)
            .join(items.select("item_id", "restock_weight"), "item_id", "inner")
            .select("item_id", "supplier_id", "quantity_on_hand", "reorder_point", "restock_weight",
                    F.when(weight.isNull(), F.lit(None).cast("int")).otherwise(qty).alias("restock_qty")))


def apply_restocks(stock: DataFrame, plan: DataFrame, as_of: Column) -> DataFrame:
    """Add the planned amounts to stock and stamp restocked rows with ``as_of``."""
    p = plan.filter(F.col("restock_qty").isNotNull()).select(*PAIR, "restock_qty")
    joined = stock.join(p, PAIR, "left")
    hit = F.col("restock_qty").isNotNull()
    return joined.select(*PAIR,
                         F.when(hit, F.col("quantity_on_hand") + F.col("restock_qty"))
                         .otherwise(F.col("quantity_on_hand")).cast("int").alias("quantity_on_hand"),
                         "reorder_point",
                         F.when(hit, as_of).otherwise(F.col("last_updated")).alias("last_updated"),
                         hit.alias("restocked"))


def restock_pick(stock: DataFrame, items: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    """k low-stock pairs drawn without replacement, weighted by restock weight.

    Candidates are pairs at or below their reorder point with a positive
    restock weight; ``sample_k`` keeps the k smallest keys -ln(u)/weight, a
    distributed take-ordered.
    """
    cands = (restock_candidates(stock).select(*PAIR)
             .join(items.select("item_id", "restock_weight"), "item_id", "inner"))
    return sample_k(cands, k, PAIR, weight="restock_weight", seed=seed, salt="restock").select(
        *PAIR, "restock_weight")


def weighted_sample_key(seed: int | Column, weight: Column) -> Column:
    """The restock pick's key for a pair: -ln(u)/weight, smaller keys picked first."""
    return sample_key(seed, PAIR, weight, salt="restock")


def inventory_snapshot(stock: DataFrame, lines: DataFrame, ts: Column) -> DataFrame:
    """One history row per stocked pair: stock as stored and the unshipped backlog (0 if none)."""
    short = lines.filter(F.col("fulfilled_quantity") < F.col("quantity"))
    backlog = (short.groupBy(*PAIR)
               .agg(F.sum((F.col("quantity") - F.col("fulfilled_quantity")).cast("long")).alias("_b")))
    return (stock.join(backlog, PAIR, "left")
            .select(ts.cast("timestamp_ntz").alias("timestamp"), *PAIR, "quantity_on_hand",
                    F.coalesce("_b", F.lit(0).cast("long")).alias("backlog_unfulfilled_qty")))


def allocate_stock(lines: DataFrame, orders: DataFrame, stock: DataFrame, as_of: Column | None = None,
                   days: int = S.EXPIRY_DAYS, id_chunk: int = 1 << 16) -> DataFrame:
    """Share each pair's stock among the short lines of live orders, oldest order first.

    A line gets ``max(0, min(remaining, stock - prior))`` where ``prior`` is
    the remainder of the pair's earlier lines (by order date, then line id).
    The running total is chunked by order date and line-id range.
    """
    as_of = as_of if as_of is not None else as_of_date(orders)
    live = orders.filter(F.col("order_status").isin(*S.OPEN_STATUSES)
                         & (S.age_days(F.col("order_date"), as_of) < days)).select("order_id", "order_date")
    eligible = (lines.filter(F.col("fulfilled_quantity") < F.col("quantity"))
                .join(live, "order_id", "inner")
                .select("order_item_id", *PAIR, "order_date",
                        (F.col("quantity") - F.col("fulfilled_quantity")).alias("remaining"))
                .withColumn("_chunk", F.floor(F.col("order_item_id") / F.lit(id_chunk))))
    ranked = running_sum(eligible, PAIR, [F.col("order_date"), F.col("order_item_id")],
                         ["order_date", "_chunk"], "remaining", "prior", inclusive=False)
    with_stock = lookup_stock(ranked, stock)
    on_hand = F.coalesce(F.col("quantity_on_hand"), F.lit(0))
    allocated = F.greatest(F.lit(0), F.least(F.col("remaining"), on_hand - F.col("prior")))
    return with_stock.select("order_item_id", *PAIR, F.col("remaining").cast("int").alias("remaining"),
                             "stocked", allocated.cast("int").alias("allocated"))


def assign_suppliers(requests: DataFrame, items: DataFrame, suppliers: DataFrame, seed: int = 0) -> DataFrame:
    """Route each (order, item) request to one supplier of the item's category.

    Eligible suppliers are ranked by id in a sorted array per item; the pick
    is a hash of the request modulo the array size, so it depends only on the
    request and the eligible set, and spreads requests evenly.
    """
    lists = (eligible_pairs(items, suppliers).groupBy("item_id")
             .agg(F.sort_array(F.collect_set("supplier_id")).alias("_sups")))
    pick = F.pmod(F.xxhash64(F.lit(int(seed)), "order_id", "item_id"), F.size("_sups")) + 1
    return (requests.join(lists, "item_id", "inner")
            .select("order_id", "item_id", F.size("_sups").cast("long").alias("n_eligible"),
                    F.element_at("_sups", pick.cast("int")).alias("supplier_id")))


def evaluate_attempts(requests: DataFrame, stock: DataFrame, items: DataFrame, suppliers: DataFrame,
                      ts: Column) -> DataFrame:
    """Turn shipment requests into log rows.

    ``requests`` has ``order_item_id, order_id, item_id, supplier_id,
    requested_qty, previously_fulfilled, order_date`` and a boolean
    ``supplier_failed`` (the supplier let the attempt down).  The first
    matching outcome wins: unreliable supplier, no stock row, no stock left
    after earlier requests of the pair, else the allocated units ship.
    ``failure_probability`` is the product of the item and supplier failure rates.
    """
    remaining = F.col("requested_qty") - F.col("previously_fulfilled")
    reqs = requests.withColumn("remaining", remaining)
    served = reqs.filter(~F.col("supplier_failed"))
    chunked = served.withColumn("_chunk", F.floor(F.col("order_item_id") / F.lit(1 << 16)))
    ranked = running_sum(chunked, PAIR, [F.col("order_date"), F.col("order_item_id")],
                         ["order_date", "_chunk"], "remaining", "prior", inclusive=False)
    looked = lookup_stock(ranked, stock)
    on_hand = F.coalesce(F.col("quantity_on_hand"), F.lit(0))
    alloc = F.greatest(F.lit(0), F.least(F.col("remaining"), on_hand - F.col("prior")))
    shipped = looked.withColumn("newly_fulfilled", F.when(F.col("stocked"), alloc).otherwise(F.lit(0)))
    reason = (F.when(~F.col("stocked"), F.lit(S.NO_INVENTORY_ENTRY))
              .when(F.col("newly_fulfilled") <= 0, F.lit(S.STOCKOUT)))
    shipped = shipped.withColumn("failure_reason", reason)
    failed = (reqs.filter(F.col("supplier_failed"))
              .withColumn("newly_fulfilled", F.lit(0))
              .withColumn("failure_reason", F.lit(S.UNRELIABLE_SUPPLIER)))
    cols = ["order_id", "item_id", "supplier_id", "requested_qty", "previously_fulfilled",
            "newly_fulfilled", "failure_reason"]
    log = shipped.select(*cols).unionByName(failed.select(*cols))
    rates = items.select("item_id", F.col("failure_rate").alias("_if"))
    log = (log.join(rates, "item_id", "left")
           .join(suppliers.select("supplier_id", F.col("failure_rate").alias("_sf")), "supplier_id", "left"))
    return log.select("order_id", "item_id", "supplier_id", "requested_qty", "previously_fulfilled",
                      F.col("newly_fulfilled").cast("int").alias("newly_fulfilled"),
                      F.col("failure_reason").isNull().alias("success"), "failure_reason",
                      ts.cast("timestamp_ntz").alias("timestamp"),
                      (F.col("_if") * F.col("_sf")).alias("failure_probability"))


def apply_shipments(lines: DataFrame, stock: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add logged shipments to lines and remove them from stock.

    Successful attempts are summed per (order, item, supplier) before the
    join, so each attempt is applied once however many lines share the
    triple.  Returns ``(lines, stock)``.
    """
    triple = ["order_id", "item_id", "supplier_id"]
    per_line = (log.filter(F.col("success")).groupBy(*triple)
                .agg(F.sum(F.col("newly_fulfilled").cast("long")).alias("_units"),
                     F.to_date(F.max("timestamp")).alias("_date")))
    new_lines = (lines.join(per_line, triple, "left")
                 .withColumn("fulfilled_quantity",
                             (F.col("fulfilled_quantity").cast("long") + F.coalesce("_units", F.lit(0))))
                 .withColumn("fulfilled_date",
                             F.when(F.col("_date").isNull(), F.col("fulfilled_date"))
                             .otherwise(F.greatest(F.col("_date"),
                                                   F.coalesce("fulfilled_date", F.col("_date")))))
                 .drop("_units", "_date"))
    matched = per_line.join(lines.select(*triple).distinct(), triple, "left_semi")
    per_pair = (matched.groupBy(*PAIR)
                .agg(F.sum("_units").alias("_units"), F.max("_date").alias("_date")))
    new_stock = (stock.join(per_pair, PAIR, "left")
                 .select(*PAIR,
                         (F.col("quantity_on_hand") - F.coalesce("_units", F.lit(0))).cast("int")
                         .alias("quantity_on_hand"),
                         "reorder_point",
                         F.coalesce("_date", "last_updated").alias("last_updated")))
    return new_lines, new_stock


def backlog_history(history: DataFrame, lines: DataFrame, orders: DataFrame, log: DataFrame) -> DataFrame:
    """Backlog per pair at each recorded snapshot time, rebuilt from lines and the log.

    Ordered units enter at the start of their order date and shipped units
    leave at their attempt time, but not before their order date; probe rows at
    the snapshot times read the running total.  Events at a probe's instant
    count, as the probe sorts after them.
    """
    triple = ["order_id", "item_id", "supplier_id"]
    dated = (lines.join(orders.filter(F.col("order_date").isNotNull()).select("order_id", "order_date"),
                        "order_id", "inner"))
    ordered = dated.select(*PAIR, F.col("order_date").cast("timestamp_ntz").alias("ts"),
                           F.col("quantity").cast("long").alias("delta"), F.lit(0).alias("probe"))
    shipped = (log.filter(F.col("success"))
               .join(dated.groupBy(*triple).agg(F.min("order_date").alias("_from")), triple, "inner")
               .select(*PAIR, F.greatest("timestamp", F.col("_from").cast("timestamp_ntz")).alias("ts"),
                       (-F.col("newly_fulfilled").cast("long")).alias("delta"), F.lit(0).alias("probe")))
    probes = history.select(*PAIR, F.col("timestamp").alias("ts"), F.lit(0).cast("long").alias("delta"),
                            F.lit(1).alias("probe"),
                            F.col("backlog_unfulfilled_qty").alias("recorded_backlog"))
    events = ordered.unionByName(shipped, allowMissingColumns=True).unionByName(probes, allowMissingColumns=True)
    events = events.withColumn("_chunk", F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz"))
    totals = running_sum(events, PAIR, [F.col("ts"), F.col("probe")], ["_chunk"], "delta", "backlog")
    return (totals.filter(F.col("probe") == 1)
            .select(F.col("ts").alias("timestamp"), *PAIR, F.col("backlog").cast("long").alias("backlog"),
                    "recorded_backlog"))


def new_ids(df: DataFrame, id_col: str, start: Column, order: list[str], buckets: int | None = None) -> DataFrame:
    """Give rows new ids ``start + 1, start + 2, ...`` without a single-task window.

    Rows are hashed into ``buckets``; each bucket numbers its rows in
    ``order`` with a window, and each bucket's offset is the size of the
    buckets before it (a window over ``buckets`` rows).
    """
    if buckets is None:
        buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = df.withColumn("_b", F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(buckets)))
    numbered = bucketed.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy(*order)))
    sizes = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_off", F.coalesce(
        F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (numbered.join(offsets.select("_b", "_off"), "_b", "inner")
            .withColumn(id_col, (start + F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_b", "_rn", "_off"))


def stockout_episodes(history: DataFrame) -> DataFrame:
    """Runs of consecutive zero-stock snapshots per pair.

    One row per episode: its number within the pair, first and last zero
    snapshot, the number of snapshots in it and the time of the next snapshot
    with stock (null while the pair is still out).  A missing reading ends
    no episode and starts none.  The windows run per pair over its snapshot
    times, which grow with the snapshot schedule, not with order volume.
    """
    w = Window.partitionBy(*PAIR).orderBy("timestamp")
    known = history.filter(F.col("quantity_on_hand").isNotNull()).select(*PAIR, "timestamp", "quantity_on_hand")
    zero = F.col("quantity_on_hand") == 0
    marked = (known.withColumn("_zero", zero)
              .withColumn("_start", zero & ~F.coalesce(F.lag(zero).over(w), F.lit(False)))
              .withColumn("_episode", F.sum(F.col("_start").cast("int")).over(
                  w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("_next_ts", F.lead("timestamp").over(w)))
    return (marked.filter("_zero")
            .groupBy(*PAIR, F.col("_episode").alias("episode_no"))
            .agg(F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"),
                 F.count(F.lit(1)).alias("n_snapshots"), F.max_by("_next_ts", "timestamp").alias("recovered_at"))
            .select(*PAIR, F.col("episode_no").cast("int").alias("episode_no"), "start_time", "end_time",
                    "n_snapshots", "recovered_at"))
