"""Approximate nearest neighbours by cosine, over balanced posting lists.

Vectors go to the list of their nearest centroid, those near a boundary to the
second nearest too.  Centroids are found through an in-memory neighbour graph.  A
query searches the lists whose centroids are not much farther than its nearest
one; the ratio is measured on the fitting sample.  Lists above the size bound
are split into pieces, which are all searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import stored

GRAPH_LINKS = 16
#: A vector also joins its second nearest list if that centroid is at most this much farther.
BOUNDARY_RATIO = 1.02


class ListIndex(NamedTuple):
    """Unit centroids, their neighbour graph, the distance ratio that selects lists, and how many lists a search keeps."""

    centroids: np.ndarray
    graph: np.ndarray
    ratio: float
    beam: int


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * x @ centroids.T))


def _cluster(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; small clusters move into the largest ones, which keeps list sizes balanced."""
    centroids = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(x @ centroids.T, axis=1)
        sizes = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        small = np.flatnonzero(sizes < len(x) / k / 4)
        large = np.argsort(-sizes)[:len(small)]
        for s, g in zip(small, large, strict=True):
            sums[s] = x[rng.choice(np.flatnonzero(nearest == g))]
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centroids)
    return centroids


def nearest_lists(index: ListIndex, x: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest centroids found for each unit vector, with distances, nearest first.

    Best-first search on the graph for a batch at once: keep the nearest centroids
    seen, look at their neighbours, and stop when no search changes.
    """
    k = len(index.centroids)
    beam = min(beam, k)
    entries = np.linspace(0, k - 1, max(beam, min(k, 2 * int(np.sqrt(k)))), dtype=np.int64)
    order = np.argsort(_distances(x, index.centroids[entries]), axis=1)[:, :beam]
    best = entries[order]
    rows = np.arange(len(x))[:, None]
    while True:
        seen = np.sort(np.concatenate((best, index.graph[best].reshape(len(x), -1)), axis=1), axis=1)
        far = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("nd,nkd->nk", x, index.centroids[seen])))
        far[:, 1:][seen[:, 1:] == seen[:, :-1]] = np.inf
        order = np.argsort(far, axis=1, kind="stable")[:, :beam]
        now, far = seen[rows, order], far[rows, order]
        if np.array_equal(np.sort(now, axis=1), np.sort(best, axis=1)):
            return now, far
        best = now


def fit_lists(sample: np.ndarray, lists: int, neighbours: int, recall: float = 0.97, seed: int = 7) -> ListIndex:
    """Fit centroids, graph and pruning ratio to unit vectors.

    The ratio is the one that would have found ``recall`` of the nearest neighbours
    within the sample, for up to 500 of its vectors as queries.
    """
    rng = np.random.default_rng(seed)
    centroids = _cluster(sample, lists, rng)
    between = centroids @ centroids.T
    graph = np.argsort(-between, axis=1)[:, :GRAPH_LINKS + 1]
    queries = rng.choice(len(sample), min(500, len(sample)), replace=False)
    near = sample[queries] @ sample.T
    near[np.arange(len(queries)), queries] = -np.inf
    wanted = np.argsort(-near, axis=1)[:, :min(neighbours, len(sample) - 1)]
    far = _distances(sample[queries], centroids)
    home = np.argmax(sample @ centroids.T, axis=1)
    least = np.maximum(far.min(axis=1, keepdims=True), 1e-9)
    ratios = np.take_along_axis(far, home[wanted], axis=1) / least
    ratio = max(1.0, float(np.quantile(ratios, recall))) if ratios.size else 1.0
    beam = int((far <= ratio * least).sum(axis=1).max(initial=1))
    return ListIndex(centroids, graph, ratio, min(lists, beam + 1))


def _unit(column: pa.Array, dimensions: int) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    """Not null, without null or non-finite components, and with a length above zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _compare(queries: pa.Table, members: pa.Table, neighbours: int, dimensions: int) -> pa.Table:
    """The nearest members of one piece of a list for each query, by cosine and then smaller id."""
    q_ids, ids = queries["id"].to_numpy(), members["id"].to_numpy()
    found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if len(q_ids) and len(ids):
        q_raw, raw = (np.stack(t["vector"].to_numpy()) for t in (queries, members))
        norms = np.sqrt((raw * raw).sum(axis=1))
        for at in range(0, len(q_ids), 200):
            q = q_raw[at:at + 200]
            scores = np.round(q @ raw.T / norms / np.linalg.norm(q, axis=1)[:, None], 12)
            scores[q_ids[at:at + 200, None] == ids] = -np.inf
            for i, row in enumerate(scores):
                least = np.partition(row, -neighbours)[-neighbours] if len(row) > neighbours else -2.0
                close = np.flatnonzero((row >= least) & (row > -np.inf))
                close = close[np.lexsort((ids[close], -row[close]))][:neighbours]
                exact = (raw[close] * q[i]).sum(axis=1) / (norms[close] * np.sqrt((q[i] * q[i]).sum()))
                found["query_id"] += [q_ids[at + i]] * len(close)
                found["vec_id"] += ids[close].tolist()
                found["score"] += exact.tolist()
    return pa.table({k: pa.array(v, pa.float64() if k == "score" else pa.int64()) for k, v in found.items()})


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding", fit_sample: int = 20_000, recall: float = 0.97,
                    piece_members: int = 20_000, piece_queries: int = 2_000) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (cosine) of the nearest vectors of each query row.

    Candidates are all rows but those with the query's own id; ties go to the smaller
    id.  A query with few candidates gets all of them.  Rows with a null id, a
    vector that is null, zero or not finite, or one of another length than most take
    no part.  Rows that repeat an id and vector count once.

    About ``fit_sample`` vectors, drawn by the hash of their id, reach the driver to
    fit the index.  There are about as many lists as the square root of the number
    of rows, at most a tenth of the sample; every row is indexed.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.filter(F.col("id").isNotNull() & _usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"),
                           F.lit(0.0).alias("score")).limit(0)
    dimensions, total = sizes["n"], sizes["count"]
    rows = rows.filter(F.size("vector") == dimensions)
    share = min(1.0, fit_sample / total)
    drawn = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000) if share < 1 else rows
    sample = np.array([r.vector for r in drawn.orderBy("id").select("vector").collect()] or [rows.first().vector])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    index = fit_lists(sample, max(1, min(round(total**0.5), len(sample) // 10)), neighbours, recall)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                lists, far = nearest_lists(index, _unit(part["vector"], dimensions), 8)
                chosen = far <= BOUNDARY_RATIO * far[:, :1]
                chosen[:, 0], chosen[:, 2:] = True, False
                yield _rows(part, lists, chosen)

    postings = stored(rows.select("id", "vector").distinct().mapInArrow(post, LISTED_SCHEMA), "posting-lists")
    members = {r.list: r["count"] for r in postings.groupBy("list").count().collect()}
    held = np.array([members.get(k, 0) for k in range(len(index.centroids))])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 200) for at in range(0, batch.num_rows, 200)):
                x = _unit(part["vector"], dimensions)
                lists, far = nearest_lists(index, x, index.beam)
                if (held[lists].sum(axis=1) < 2 * neighbours + 2).any():  # each vector is in two lists at most
                    lists, far = nearest_lists(index, x, len(held))
                before = np.cumsum(held[lists], axis=1) - held[lists]
                yield _rows(part, lists, (far <= index.ratio * far[:, :1]) | (before < 2 * neighbours + 2))

    queries = stored(rows.filter("is_query").select("id", "vector").mapInArrow(ask, LISTED_SCHEMA), "listed-queries")
    pieces = (postings.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / piece_members).cast("int").alias("member_pieces"))
              .join(queries.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / piece_queries).cast("int").alias("query_pieces")),
                    "list"))
    pieces = F.broadcast(stored(pieces, "list-pieces"))  # one row per list, at most a tenth of the fitting sample

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(pieces, "list").withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .groupBy("list", "member_pieces", "query_pieces"))

    def compare(queries: pa.Table, members: pa.Table) -> pa.Table:
        return _compare(queries, members, neighbours, dimensions)

    found = (dealt(queries, "query_pieces", "member_pieces").cogroup(dealt(postings, "member_pieces", "query_pieces"))
             .applyInArrow(compare, "query_id long, vec_id long, score double").dropDuplicates(["query_id", "vec_id"]))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


LISTED_SCHEMA = "list int, id long, vector array<double>"


def _rows(part: pa.RecordBatch, lists: np.ndarray, chosen: np.ndarray) -> pa.RecordBatch:
    """One row for each chosen list of each vector."""
    row, place = np.nonzero(chosen)
    taken = part.take(pa.array(row))
    return pa.RecordBatch.from_arrays([pa.array(lists[row, place].astype(np.int32)), taken["id"], taken["vector"]],
                                      names=["list", "id", "vector"])
