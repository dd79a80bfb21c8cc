"""Maximal periodic runs of words, found with a grammar of the text.

A run repeats its first ``period`` words at least twice.  If it has period ``q``, it
holds a pair of places ``k * q`` and ``(k + 1) * q``, so all runs are found by comparing the
places of this grid for each ``q``: how far do the texts from both places on agree,
and how far those before them?

Recompression answers that.  Rounds of block compression (a word repeated becomes
one symbol) and pair compression (a symbol of one side with its neighbour of the
other side becomes one) shorten the text to a grammar.  Equal texts get equal symbols but for
their ends, so two places are compared by climbing the rounds while their symbols
agree, and going back down to the first difference, in a few steps a round.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import split_words, starts_of

#: Words compared at a time; a longer text is taken whole.
WORDS_AT_ONCE = 500_000
RUNS_SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


class Round(NamedTuple):
    """One state of the text: its symbols, and how the next round joins them.

    ``first[i]`` is the place of the first symbol that the next round's symbol ``i`` stands for.
    In a round of blocks ``left`` is None; in one of pairs it tells which symbols begin pairs.
    """

    symbols: np.ndarray
    first: np.ndarray
    above: np.ndarray
    left: np.ndarray | None


def _sides(symbols: np.ndarray, seed: int) -> np.ndarray:
    """A fair and fixed choice of side for every symbol."""
    mixed = (symbols.astype(np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return (mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(63) == 0


def _named(begins: np.ndarray, second: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """New symbols for the groups that begin at ``begins``; groups are equal if symbol and ``second`` are."""
    keys = symbols[begins].astype(np.int64) * (int(second.max(initial=0)) + 1) + second
    return np.unique(keys, return_inverse=True)[1].astype(np.int32)


class Grammar:
    """Rounds of compression of a text of codes, made when a comparison first needs them."""

    def __init__(self, codes: np.ndarray):
        self.rounds: list[Round] = []
        self.top = codes.astype(np.int32)

    def round(self, k: int) -> Round:
        while len(self.rounds) <= k:
            s, pairs = self.top, len(self.rounds) % 2 == 1
            new, left = np.ones(len(s), bool), None
            if pairs:
                left = _sides(s, len(self.rounds))
                new[1:] = ~(left[:-1] & ~left[1:])
            else:
                new[1:] = s[1:] != s[:-1]
            first = np.flatnonzero(new)
            size = np.diff(first, append=len(s))
            second = np.where(size == 2, s[np.minimum(first + 1, len(s) - 1)] + 1, 0) if pairs else size
            self.rounds.append(Round(s, np.append(first, len(s)), np.cumsum(new) - 1, left))
            self.top = _named(first, second, s)
        return self.rounds[k]


def agreement(grammar: Grammar, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from the places ``a`` and ``b`` on (``step`` 1), or before them (``step`` -1).

    ``a < b``, and the text begins and ends with codes that occur once, so that every comparison ends.
    """
    back = step < 0
    found = np.zeros(len(a), np.int64)
    live, a, b, k = np.arange(len(a)), a - back, b - back, 0
    start = a.copy()
    down: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(live):  # up: places stand at the edges of symbols of round k
        r = grammar.round(k)
        same = r.symbols[a] == r.symbols[b]
        down.append((live[~same], a[~same], b[~same]))
        live, a, b = live[same], a[same], b[same]
        a_next, b_next, ended = _to_edges(r, a, b, step)
        down.append((live[ended], a_next[ended], b_next[ended]))
        live, a, b = live[~ended], r.above[a_next[~ended]], r.above[b_next[~ended]]
        k += 1
    live, a, b = (np.array([], np.int64) for _ in range(3))
    for k in reversed(range(len(down) // 2)):  # down: symbols differ, but what they stand for may begin alike
        if k < len(down) // 2 - 1 and len(live):
            r = grammar.round(k)
            a, b = (r.first[x + 1] - 1 if back else r.first[x] for x in (a, b))
            a, b = _past_common(r, a, b, step)
        live, a, b = (np.concatenate(parts) for parts in zip((live, a, b), *down[2 * k:2 * k + 2], strict=True))
    found[live] = np.abs(a - start[live])
    return found


def _left_in_block(r: Round, at: np.ndarray, step: int) -> np.ndarray:
    """Symbols from ``at`` to the end of its block, itself included."""
    return r.first[r.above[at] + 1] - at if step > 0 else at - r.first[r.above[at]] + 1


def _to_edges(r: Round, a: np.ndarray, b: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Move places with equal symbols to the next edge of the round above; tells where they differ on the way."""
    if r.left is not None:
        inner = ~r.left[a] if step > 0 else r.left[a]  # the other half of a pair, for one of them at least
        return a + step * inner, b + step * inner, np.zeros(len(a), bool)
    whole = (a == _block_edge(r, a, step)) & (b == _block_edge(r, b, step))
    size_a, size_b = _left_in_block(r, a, step), _left_in_block(r, b, step)
    move = np.where(whole, 0, np.minimum(size_a, size_b)) * step
    return a + move, b + move, ~whole & (size_a != size_b)


def _block_edge(r: Round, at: np.ndarray, step: int) -> np.ndarray:
    return r.first[r.above[at]] if step > 0 else r.first[r.above[at] + 1] - 1


def _past_common(r: Round, a: np.ndarray, b: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """The first difference of two groups of this round that are not the same."""
    same = r.symbols[a] == r.symbols[b]
    size = 1 if r.left is not None else np.minimum(_left_in_block(r, a, step), _left_in_block(r, b, step))
    return a + step * same * size, b + step * same * size


def find_runs(codes: np.ndarray, starts: np.ndarray, min_length: int) -> np.ndarray:
    """Rows of (start, end, period) of all maximal runs within the texts, by start and then period.

    Text ``i`` has ``codes[starts[i]:starts[i + 1]]``.  A run is ``min_length`` words long or
    more, and two periods; its period is its smallest.
    """
    n, texts = len(codes), len(starts) - 1
    lengths = np.diff(starts)
    most = int(codes.max(initial=-1)) + 1
    owner = np.repeat(np.arange(texts), lengths)
    places = np.arange(n) + owner + 1
    s = np.empty(n + texts + 1, np.int64)  # a code of its own before each text and after the last
    s[starts + np.arange(texts + 1)] = most + np.arange(texts + 1)
    s[places] = codes
    text_of = np.zeros(len(s), np.int64) - 1
    text_of[places] = owner
    pairs = []
    for q in range(1, int(lengths.max(initial=0)) // 2 + 1):
        grid = s[::q]
        at = np.flatnonzero(grid[1:] == grid[:-1]) * q
        if len(at):
            pairs.append((at, np.full(len(at), q)))
    if not pairs:
        return np.zeros((0, 3), np.int64)
    at, period = (np.concatenate(p) for p in zip(*pairs, strict=True))
    inside = text_of[at] == text_of[at + period]
    at, period = at[inside], period[inside]
    grammar = Grammar(s)
    ahead = agreement(grammar, at, at + period, 1)
    behind = agreement(grammar, at, at + period, -1)
    long_enough = ahead + behind >= np.maximum(period, min_length - period)
    at, period, ahead, behind = (x[long_enough] for x in (at, period, ahead, behind))
    found = np.unique(np.column_stack((at - behind, at + period + ahead, period)), axis=0)
    new = np.ones(len(found), bool)  # a run is also found by multiples of its period
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[new]
    found[:, :2] -= (text_of[found[:, 0]] + 1)[:, None]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _slices(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Texts to take together."""
    first = 0
    while first < len(starts) - 1:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + WORDS_AT_ONCE, "right")) - 1)
        yield first, last
        first = last


def periodic_runs(docs: DataFrame, min_length: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_words``, its periodic ``runs``, and the text ``collapsed`` to one period of each run.

    A run is a stretch of ``min_length`` words or more in which each word equals the
    one ``period`` words before it; it holds two periods at least and no neighbouring word continues it.  Runs
    are listed by start and then period, in word numbers from 0.  ``collapsed`` has the
    other words, joined by one space.  Null and empty texts have no words; null ids and repeated rows
    are treated like any other; an empty table gives no rows.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["text"])
            for first, last in _slices(words.starts):
                starts = words.starts[first:last + 1]
                codes, starts = words.codes[starts[0]:starts[-1]], starts - starts[0]
                runs = find_runs(codes, starts, min_length)
                change = np.zeros(len(codes) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 1], -1)
                stays = np.cumsum(change[:-1]) == 0
                kept = pa.ListArray.from_arrays(pa.array(starts_of(stays)[starts], pa.int32()),
                                                words.vocabulary.take(pa.array(codes[stays])))
                of_text = np.searchsorted(runs[:, 0], starts).astype(np.int32)
                own = starts[np.searchsorted(starts, runs[:, 0], "right") - 1] if len(runs) else runs[:, 0]
                listed = pa.StructArray.from_arrays(
                    [pa.array(runs[:, 0] - own), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
                    ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first), pa.array(np.diff(starts)),
                     pa.ListArray.from_arrays(pa.array(of_text), listed), pc.binary_join(kept, " ")],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(search, RUNS_SCHEMA)
