"""Random forests with impurity and permutation importances on a hashed holdout.

Training rows are dealt by hash to disjoint shards.  Each shard grows its share of
the trees, so every row is used at any size.  A task grows a few trees of one shard, level
by level; the trees are written as rows and meet the holdout in blocks, so neither
the Spark driver nor a task holds the whole forest or the whole holdout.

A row stands for one key.  Classifiers take how many cases of the key have each
label, so cases that share all features need one row together.  The holdout is chosen by a hash of the
seed and the key, and a tree draws its bootstrap from the seed, its number and its shard's rows in
sorted order, so nothing depends on partitioning.  Permuting a feature shifts its values by one place
along a hash order inside hash buckets (a random cyclic shift per bucket),
so no task holds the whole holdout.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.hashing import uniform
from orderlens.session import scratch_path

HOLDOUT_SHARE = 0.2
# Deep trees grow with the rows they are fitted on.
SHARD_ROWS = 50_000
MAX_BINS = 64
# Trees that one task grows, parts in which the forest votes, and held-out rows that one task scores.
TREES_AT_ONCE = 5
VOTING_PARTS = 25
BLOCK_ROWS = 200_000

TREE_SCHEMA = "tree int, feature array<int>, at array<double>, left array<int>, decrease array<double>"


def split_holdout(df: DataFrame, key: str, seed: int, share: float = HOLDOUT_SHARE):
    u = uniform(seed, key, salt="holdout")
    marked = df.withColumn("_hold", u < F.lit(share))
    return marked.filter(~F.col("_hold")).drop("_hold"), marked.filter(F.col("_hold")).drop("_hold")


def permute(df: DataFrame, feature: str, key: str, seed: int, buckets: int | None = None) -> DataFrame:
    """``df`` with ``feature`` moved one place along a hashed order inside hash buckets.

    There are as many buckets as shuffle partitions unless ``buckets`` is given.
    """
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = uniform(seed, key, salt=f"perm:{feature}")
    b = F.pmod(F.xxhash64(F.lit(seed), F.lit(feature), F.col(key)), F.lit(buckets))
    w = Window.partitionBy("_pb").orderBy("_po", key)
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shifted = (df.withColumn("_pb", b).withColumn("_po", order)
               .withColumn("_next", F.lead(feature).over(w))
               .withColumn("_first", F.first(feature).over(w_all)))
    return shifted.withColumn(feature, F.coalesce("_next", "_first")).drop("_pb", "_po", "_next", "_first")


def _binned(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most ``MAX_BINS`` - 1 cuts between the values of a feature, and each row's number of cuts below it."""
    values, counts = np.unique(x, return_counts=True)
    last = np.arange(len(values) - 1)
    if len(values) > MAX_BINS:
        last = np.unique(np.searchsorted(np.cumsum(counts), len(x) * np.arange(1, MAX_BINS) / MAX_BINS))
        last = last[last < len(values) - 1]
    cuts = (values[last] + values[last + 1]) / 2
    return cuts, np.searchsorted(cuts, x)


def _best_cuts(node: np.ndarray, bins: np.ndarray, weight: np.ndarray, label: np.ndarray, nodes: int):
    """Per node, the largest decrease of the labels' squared error by one cut, and the last bin left of it."""
    order = np.argsort(node * MAX_BINS + bins)
    node, bins, weight, total = node[order], bins[order], weight[order], (weight * label)[order]
    ends = np.searchsorted(node, np.arange(nodes + 1))
    w, s = (np.concatenate(([0.0], np.cumsum(v))) for v in (weight, total))
    cut = np.flatnonzero((node[1:] == node[:-1]) & (bins[1:] != bins[:-1]))
    at = node[cut]
    start, end = ends[at], ends[at + 1]
    left_w, left_s, all_w, all_s = w[cut + 1] - w[start], s[cut + 1] - s[start], w[end] - w[start], s[end] - s[start]
    gain = left_s ** 2 / left_w + (all_s - left_s) ** 2 / (all_w - left_w) - all_s ** 2 / all_w
    best, where = np.zeros(nodes), np.zeros(nodes, int)
    np.maximum.at(best, at, gain)
    top = gain == best[at]
    where[at[top]] = bins[cut[top]]
    return best, where


def grow_tree(bins: np.ndarray, cuts: Sequence[np.ndarray], label: np.ndarray, weight: np.ndarray,
              rng: np.random.Generator, max_depth: int, features_per_split: int):
    """One tree on the rows, as arrays over its nodes, and each feature's decrease of squared error.

    A node has its feature (-1: leaf), the cut (in a leaf the mean label) and its left
    child, which the right one follows.  For labels 0 and 1 the squared error is half the Gini impurity.
    """
    middle = np.average(label, weights=weight)
    label = label - middle
    least = 1e-8 * np.average(label ** 2, weights=weight)
    node, nodes, grown, levels, decrease = np.zeros(len(label), int), 1, 0, [], np.zeros(len(cuts))
    for depth in range(max_depth + 1):
        feature, where, gain = np.full(nodes, -1), np.zeros(nodes, int), np.full(nodes, least)
        at = np.bincount(node, weight * label, nodes) / np.bincount(node, weight, nodes) + middle
        left = np.full(nodes, -1)
        if depth < max_depth:
            for tried in rng.random((nodes, len(cuts))).argsort(axis=1)[:, :features_per_split].T:
                found, last = _best_cuts(node, bins[np.arange(len(node)), tried[node]], weight, label, nodes)
                better = found > gain
                feature[better], where[better], gain[better] = tried[better], last[better], found[better]
        split = feature >= 0
        grown += nodes
        left[split] = grown + 2 * np.arange(split.sum())
        for f in np.unique(feature[split]):
            at[feature == f] = cuts[f][where[feature == f]]
        decrease += np.bincount(feature[split], gain[split], len(cuts))
        levels.append((feature, at, left))
        if not split.any():
            break
        goes_on = split[node]
        node, bins, label, weight = node[goes_on], bins[goes_on], label[goes_on], weight[goes_on]
        right = bins[np.arange(len(node)), feature[node]] > where[node]
        node, nodes = left[node] - grown + right, 2 * int(split.sum())
    return *[np.concatenate(column) for column in zip(*levels)], decrease


def predict_tree(feature: np.ndarray, at: np.ndarray, left: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The mean label of the leaf that each row of ``x`` reaches."""
    node = np.zeros(len(x), np.int64)
    rows = np.arange(len(x)) if feature[0] >= 0 else np.arange(0)
    while len(rows):
        here = node[rows]
        here = left[here] + (x[rows, feature[here]] > at[here])
        node[rows] = here
        rows = rows[feature[here] >= 0]
    return at[node]


def _trees(rows: DataFrame, features: Sequence[str], shards: int, num_trees: int, max_depth: int, features_per_split: int,
           seed: int) -> DataFrame:
    """The trees of all shards; ``rows`` have their ``_shard``, ``_label`` and ``_weight``."""
    def grow(group: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values([*features, "_label", "_weight"])
        cuts, bins = zip(*[_binned(shard[f].to_numpy(float)) for f in features])
        bins, label, weight = np.column_stack(bins), shard["_label"].to_numpy(float), shard["_weight"].to_numpy(float)
        out = []
        for tree in range(group[1], min(group[1] + TREES_AT_ONCE, (group[0] + 1) * num_trees // shards)):
            rng = np.random.default_rng([seed, tree])
            drawn = weight * rng.poisson(1.0, len(weight))
            kept = drawn > 0 if drawn.any() else weight > 0
            drawn = drawn if drawn.any() else weight
            out.append((tree, *grow_tree(bins[kept], cuts, label[kept], drawn[kept], rng, max_depth, features_per_split)))
        return pd.DataFrame(out, columns=["tree", "feature", "at", "left", "decrease"])

    first, after = (F.floor((F.col("_shard") + i) * num_trees / shards).cast("int") for i in (0, 1))
    return (rows.select("_shard", "_label", "_weight", *features, F.explode(F.sequence(first, after - 1, F.lit(TREES_AT_ONCE))).alias("_first"))
            .groupBy("_shard", "_first").applyInPandas(grow, TREE_SCHEMA))


def _votes(hold: DataFrame, trees: DataFrame, features: Sequence[str], blocks: int) -> DataFrame:
    """Per ``_row`` of the holdout, the sum of all trees' predictions as ``votes``: first as it is, then with each feature permuted."""
    def vote(group: tuple, rows: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        x = rows[list(features)].to_numpy(float)
        forms = np.tile(x, (len(features) + 1, 1))
        for i, f in enumerate(features):
            forms[(i + 1) * len(x):(i + 2) * len(x), i] = rows[f"_moved_{f}"]
        votes = np.zeros(len(forms))
        for tree in part.sort_values("tree").itertuples():
            votes += predict_tree(tree.feature, tree.at, tree.left, forms)
        return pd.DataFrame({"_row": rows["_row"], "part": group[1], "votes": list(votes.reshape(-1, len(x)).T)})

    block = F.pmod(F.xxhash64("_row"), F.lit(blocks)).cast("int")
    asked = hold.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(VOTING_PARTS - 1))).alias("part"))
    voting = trees.select("tree", "feature", "at", "left", (F.col("tree") % VOTING_PARTS).alias("part"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    parts = (asked.groupBy("block", "part").cogroup(voting.groupBy("block", "part"))
             .applyInPandas(vote, "_row long, part int, votes array<double>"))
    # The parts are added in their order, as sums of doubles depend on it.
    in_order = F.array_sort(F.collect_list(F.struct("part", "votes")))
    none = F.array_repeat(F.lit(0.0), len(features) + 1)
    return parts.groupBy("_row").agg(F.aggregate(in_order, none, lambda total, p: F.zip_with(
        total, p["votes"], lambda a, b: a + b)).alias("votes"))


IMPORTANCE_SCHEMA = {
    "classifier": T.StructType([
        T.StructField("feature", T.StringType()), T.StructField("impurity_importance", T.DoubleType()),
        T.StructField("permutation_loss", T.DoubleType()), T.StructField("rank", T.IntegerType()),
        T.StructField("holdout_accuracy", T.DoubleType())]),
    "regressor": T.StructType([
        T.StructField("feature", T.StringType()), T.StructField("impurity_importance", T.DoubleType()),
        T.StructField("permutation_increase", T.DoubleType()), T.StructField("rank", T.IntegerType()),
        T.StructField("holdout_r_squared", T.DoubleType())]),
}


def _training_rows(df: DataFrame, kind: str, target: str | tuple[str, str]) -> DataFrame:
    """One row per key with its label, or for classifiers one for each label that occurs, weighted by its cases."""
    if kind == "regressor":
        return df.withColumn("_label", F.col(target)).withColumn("_weight", F.lit(1.0))
    labels = F.array(*[F.struct(F.lit(float(label)).alias("_label"), F.col(c).cast("double").alias("_weight"))
                       for label, c in enumerate(target)])
    return df.select("*", F.inline(labels)).filter("_weight > 0")


def forest_importance(df: DataFrame, target: str | tuple[str, str], features: Sequence[str], key: str, kind: str,
                      seed: int = 42, num_trees: int = 500, max_depth: int = 30, features_per_split: int = 2,
                      shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Fit a forest on the training share and rank the features.

    ``target`` is the regressor's label column, or the classifier's columns of cases
    with label 0 and 1.  There are as many shards as keep each to about ``shard_rows`` rows, but no
    more than trees.

    Classifier: importance by impurity, permutation loss in held-out
    accuracy.  Regressor: impurity importance and the relative rise in
    held-out mean squared error when a feature is permuted.
    """
    spark = df.sparkSession
    train, hold = split_holdout(df, key, seed)
    shards = min(num_trees, max(1, -(-train.count() // shard_rows)))
    shard = F.floor(uniform(seed, key, salt="shard") * shards).cast("int")
    trees_path, hold_path = scratch_path(spark, "forest-trees"), scratch_path(spark, "forest-holdout")
    rows = _training_rows(train.withColumn("_shard", shard), kind, target)
    _trees(rows, features, shards, num_trees, max_depth, features_per_split, seed).write.parquet(trees_path)
    trees = spark.read.parquet(trees_path)

    moved = hold
    for f in features:
        moved = permute(moved.withColumn(f"_moved_{f}", F.col(f)), f"_moved_{f}", key, seed)
    moved.withColumn("_row", F.monotonically_increasing_id()).write.parquet(hold_path)
    hold = spark.read.parquet(hold_path)
    held_out = hold.count()
    if not held_out:
        raise ValueError("no rows are held out; the forest needs more keys")
    wanted = hold.select("_row", *features, *[f"_moved_{f}" for f in features])
    scored = hold.join(_votes(wanted, trees, features, -(-held_out // BLOCK_ROWS)), "_row")
    mean = [F.col("votes")[i] / num_trees for i in range(len(features) + 1)]
    if kind == "classifier":
        zeros, ones = (F.col(c) for c in target)
        score = [F.sum(F.when(m > 0.5, ones).otherwise(zeros)) / F.sum(zeros + ones) for m in mean]
    else:
        score = [F.avg(F.pow(m - F.col(target), 2)) for m in mean]
    base, *scores = (float(s) for s in scored.agg(*score).first())
    share = F.transform("decrease", lambda d: d / F.aggregate("decrease", F.lit(0.0), lambda a, b: a + b))
    split = trees.filter(F.exists("decrease", lambda d: d > 0)).select("tree", share.alias("share"))
    impurity = np.array([r.share for r in split.orderBy("tree").collect()]).reshape(-1, len(features)).sum(axis=0)
    shares = impurity / impurity.sum() if impurity.any() else impurity
    if kind == "classifier":
        change = [base - s for s in scores]
        order, extra = sorted(range(len(features)), key=lambda i: -shares[i]), base
    else:
        change = [(s - base) / base if base else None for s in scores]
        order = sorted(range(len(features)), key=lambda i: -(change[i] or 0.0))
        var = float(hold.agg(F.var_pop(target)).first()[0] or 0.0)
        extra = 1.0 - base / var if var > 0 else None
    ranks = {index: rank + 1 for rank, index in enumerate(order)}
    out = [(f, float(shares[i]), change[i], ranks[i], extra) for i, f in enumerate(features)]
    return spark.createDataFrame(out, IMPORTANCE_SCHEMA[kind])
