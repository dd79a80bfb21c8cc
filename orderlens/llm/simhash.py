"""Near duplicates by SimHash, with anchors of a covering code to find close fingerprints.

Fingerprints have 64 bits, in three blocks of 21, 21 and 22.  If two of them
differ in at most 4 bits, they differ in at most 1 bit of some block.  A block's
anchors are the words of a code with covering radius 1: its first 15 bits form a
word of the perfect [15, 11] Hamming code, the others are free.  So every block
value has a home anchor at distance 0 or 1, and the other fingerprint of a close
pair is within 2 (radius plus threshold) of that anchor.  Every fingerprint is
copied to all anchors within 2, 15 a block on average, and each anchor compares
its home fingerprints with all it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.storage import stored
from orderlens.llm.words import split_words, starts_of

#: First bit and width of each block.
BLOCKS = ((0, 21), (21, 21), (42, 22))
#: Bits that may differ within the closest block, for three blocks and up to 5 bits in all.
BLOCK_THRESHOLD, MOST_BITS = 1, 5
SHINGLES_AT_ONCE = 500_000


def fingerprints_of(texts: pa.Array, shingle_words: int, seed: int = 42) -> np.ndarray:
    """Unsigned 64-bit SimHash of each text: bit i is set if over half of the shingle hashes have it."""
    folded = pc.ascii_lower(pc.fill_null(texts, ""))
    words = split_words(folded)
    sizes = pc.binary_length(words.vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)[words.codes]
    joined = b" ".join(words.vocabulary.cast(pa.binary()).take(pa.array(words.codes)).to_pylist())
    begin = starts_of(sizes + 1)[:-1]
    end = begin + sizes
    out = np.zeros(len(texts), np.uint64)
    counts = np.diff(words.starts)
    for doc in np.flatnonzero(counts):
        first, last = int(words.starts[doc]), int(words.starts[doc + 1])
        n = max(1, last - first - shingle_words + 1)
        ends = end[first + shingle_words - 1:last] if last - first >= shingle_words else end[last - 1:last]
        votes = np.zeros(64, np.int64)
        for at in range(0, n, SHINGLES_AT_ONCE):
            spans = zip(begin[first + at:first + min(n, at + SHINGLES_AT_ONCE)].tolist(),
                        ends[at:at + SHINGLES_AT_ONCE].tolist(), strict=True)
            hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], ">u8")
            votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        out[doc] = np.packbits(2 * votes > n).view(">u8")[0]
    return out


def simhash(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every whole text.

    Words are runs without ASCII white space, A-Z lower-cased; a shorter text is
    one shingle, and a null text or one without words has fingerprint 0.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                prints = fingerprints_of(part["text"], shingle_words).view(np.int64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(prints)], names=["doc_id", "fingerprint"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(hashed, "doc_id long, fingerprint long")


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Hamming syndrome of the first 15 bits: the XOR of the numbers of its set bits, 0 for a code word."""
    out = np.zeros(len(values), np.int64)
    for bit in range(15):
        out ^= (values >> bit & 1) * (bit + 1)
    return out


def _moves(width: int) -> list[np.ndarray]:
    """Per syndrome, the bit changes that lead to each anchor within covering radius plus threshold, nearest first."""
    near = np.array([sum(1 << b for b in bits) for n in range(1 + BLOCK_THRESHOLD + 1)
                     for bits in combinations(range(width), n)], np.int64)
    which = _syndromes(near)
    return [near[which == s] for s in range(16)]


def _anchors(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Pairs of fingerprint positions and anchors; the flag marks each block's home anchors."""
    for block, (shift, width) in enumerate(BLOCKS):
        values = (prints.astype(np.uint64) >> np.uint64(shift)).astype(np.int64) & ((1 << width) - 1)
        kinds, moves = _syndromes(values), _moves(width)
        for kind in range(16):
            rows = np.flatnonzero(kinds == kind)
            for k, move in enumerate(moves[kind]):
                yield rows, (block << 22) | (values[rows] ^ move), k == 0


def _grid_cells(anchors: np.ndarray, prints: np.ndarray, home: bool, pieces: np.ndarray) -> tuple[np.ndarray, ...]:
    """Deal the members of large anchors over a grid of cells: homes to a row, members to a column."""
    n = pieces[anchors].astype(np.int64)
    own = (prints.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(34)).astype(np.int64) % n
    rows = np.repeat(np.arange(len(n)), n)
    other = np.arange(len(rows)) - np.repeat(starts_of(n)[:-1], n)
    i, j = (own[rows], other) if home else (other, own[rows])
    return anchors[rows] << 38 | i << 19 | j, prints[rows]


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one link from each node to the least node it is connected with."""
    nodes, codes = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = codes[:len(a)], codes[len(a):]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(new, ends, least)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(root)))
    return nodes[moved], nodes[root[moved]]


def _compare(cells: np.ndarray, prints: np.ndarray, home: np.ndarray, max_bits: int,
             pairs_at_once: int = 2_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Compare each cell's home fingerprints with all of its members; returns a forest of the links."""
    order = np.argsort(cells, kind="stable")
    cells, prints, home = cells[order], prints[order], home[order]
    homes = np.flatnonzero(home)
    first = np.searchsorted(cells, cells[homes], "left")
    sizes = np.searchsorted(cells, cells[homes], "right") - first
    ends = starts_of(sizes)
    a = b = np.array([], np.int64)
    at = 0
    while at < len(homes):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + pairs_at_once, "right")) - 1)
        rows = np.repeat(np.arange(at, to), sizes[at:to])
        members = first[rows] + np.arange(len(rows)) - (ends[rows] - ends[at])
        x, y = prints[homes[rows]], prints[members]
        close = (np.bitwise_count((x ^ y).view(np.uint64)) <= max_bits) & (x != y)
        if close.any():
            a, b = _forest(np.concatenate((a, x[close])), np.concatenate((b, y[close])))
        at = to
    return a, b


def close_links(prints: DataFrame, max_bits: int, anchor_members: int = 20_000,
                task_members: int = 2_000_000) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other, directly or in steps.

    ``prints`` has one column of distinct fingerprints.  Anchors with more than
    ``anchor_members`` are split into a grid of cells, so that no task gets a hot
    anchor whole and no pair is lost; their sizes are an array of 2**24 numbers,
    whatever the input.  Tasks hold about ``task_members`` copies each and return at
    most one link for each fingerprint.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"these anchors serve distances of 0 to {MOST_BITS} bits, not {max_bits}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([a for _, a, _ in _anchors(batch[0].to_numpy())])
            anchors, sizes = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(sizes)], names=["anchor", "members"])

    sizes = prints.mapInArrow(count, "anchor long, members long").groupBy("anchor").agg(F.sum("members").alias("members"))
    sizes = stored(sizes, "anchor-sizes")
    total = sizes.agg(F.coalesce(F.sum("members"), F.lit(0))).first()[0]
    large = {r.anchor: -(-r.members // anchor_members)
             for r in sizes.filter(F.col("members") > anchor_members).collect()}  # at most one row per anchor

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = np.ones(3 << 22, np.int32)
        pieces[list(large)] = list(large.values())
        for batch in batches:
            for at in range(0, batch.num_rows, 5000):
                part = batch[0].slice(at, 5000).to_numpy()
                parts = [(*_grid_cells(anchors, part[rows], flag, pieces), flag) for rows, anchors, home in _anchors(part)
                         for flag in ((True, False) if home else (False,))]
                columns = [np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]),
                           np.concatenate([np.full(len(p[0]), p[2]) for p in parts])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cell", "print", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[c.to_numpy(zero_copy_only=False) for c in batch.columns] for batch in batches]
        if held:
            a, b = _compare(*(np.concatenate(c) for c in zip(*held, strict=True)), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    tasks = max(prints.sparkSession.sparkContext.defaultParallelism, -(-total // task_members))
    return (prints.mapInArrow(deal, "cell long, print long, home boolean").repartition(tasks, "cell")
            .mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``: the smallest id reachable over links of ``max_bits`` or fewer.

    Equal fingerprints link too, those of texts without words included.  Copies
    are grouped before any comparison, so a group of them costs one fingerprint.
    Null ids get their fingerprint and their component's id; a component of null
    ids only has a null id.  Repeated rows stay, other columns are ignored.
    """
    prints = stored(simhash(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    roots = connected_components(close_links(distinct.select("fingerprint"), max_bits))
    rooted = stored(distinct.join(roots, distinct.fingerprint == roots.node, "left")
                    .select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")), "rooted-fingerprints")
    components = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = stored(rooted.join(components, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
