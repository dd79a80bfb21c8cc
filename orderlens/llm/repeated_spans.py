"""Passages repeated across documents, by factors that copy from earlier reference blocks.

Documents are dealt in id order to blocks of bounded size, and each block is
indexed by its phrases: the hashes of all runs of ``window`` words.  The index is
split by phrase hash, and each part tells a block which of its phrases an earlier
block holds, and which block held them last.  Parsing every document against every
block in turn would take time with the square of the input.

A factor starts at the first phrase with a source, and grows word by word while
the next phrase has the same source.  Where the source changes, the phrases across
that boundary have sources of their own, so a passage is found wherever it lies.
The words that factors of ``window`` words or more cover are the duplicate spans.

Each factor goes to its source block, where its words are compared with the words
there.  A block is compared only with the last one before it that holds a phrase,
so a passage that a third of all documents share costs each block one comparison.
If a hash turns out to stand for different words, its phrases are looked up by the
words themselves.

Texts, phrases and words to compare travel compressed, many in a row, as they
take most of the disk that a run needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import stored
from orderlens.llm.words import Words, gather_runs, split_words, starts_of

#: Odd multiplier of the phrase hash, a polynomial in the hashes of its words modulo 2**64.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Ranges of ids whose text is summed up, for each block that is cut from them.
RANGES_PER_BLOCK = 20
#: Source of phrases that no earlier block holds.
FIRST = -1
SPANS_SCHEMA = "doc_id long, n_words long, spans array<struct<start:int,end:int>>, kept binary"
#: A row is a document, or the runs of words to compare with those of block ``source``, a line each.
PARSED_SCHEMA = SPANS_SCHEMA + ", source int, runs binary"
SHARED_SCHEMA = "block int, phrases binary, sources binary, words string"
BLOCKS_SCHEMA = "block int, ids array<long>, sizes array<int>, texts binary"
BLOCKS_TYPE = pa.schema([("block", pa.int32()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
                         ("texts", pa.binary())])


def phrase_hashes(words: Words, window: int, word_hash: Callable[[bytes], int]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``window`` words within a text, and the position of its first word."""
    own = np.array([word_hash(w) for w in words.vocabulary.cast(pa.binary()).to_pylist()], np.uint64)
    each = own[words.codes] if len(own) else np.array([], np.uint64)
    n = max(0, len(each) - window + 1)
    hashes = np.zeros(n, np.uint64)
    for k in range(window):
        hashes *= MULTIPLIER
        hashes += each[k:k + n]
    hashes ^= hashes >> np.uint64(29)  # the polynomial alone is weak in its low bits
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    ends = np.repeat(words.starts[1:], np.diff(words.starts))[:n]
    first = np.flatnonzero(np.arange(n) + window <= ends)
    return hashes[first], first


def _pressed(data: bytes) -> bytes:
    """``data`` compressed more tightly than by Spark's shuffle, after its length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _restored(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then their second bytes, and so on, compressed."""
    return _pressed(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def _from_planes(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(_restored(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _pack(values: np.ndarray) -> bytes:
    """Sorted hashes as differences, byte by byte, whose high bytes are mostly small."""
    return _planes(np.diff(values, prepend=np.uint64(0)))


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(_from_planes(data, np.uint64), dtype=np.uint64)


def _runs(keys: np.ndarray, phrases: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The distinct keys of sorted ``keys``, and the packed phrases of each."""
    kinds, first = np.unique(keys, return_index=True)
    return kinds, [_pack(run) for run in np.split(phrases, first[1:])] if len(kinds) else []


def _dealt_to(edges: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of ``doc_id`` and ``text`` as one row for each block in a batch, with its texts compressed together."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.searchsorted(edges, batch["doc_id"].to_numpy(), "left")
            rows = []
            for block in np.unique(place).tolist():
                own = batch.take(pa.array(np.flatnonzero(place == block)))
                texts = own["text"].cast(pa.binary())
                rows.append({"block": block, "ids": own["doc_id"].to_numpy(), "sizes": pc.binary_length(texts).to_numpy(),
                             "texts": _pressed(b"".join(texts.to_pylist()))})
            yield pa.RecordBatch.from_pylist(rows, BLOCKS_TYPE)

    return deal


def _documents(block: pa.Table) -> tuple[np.ndarray, pa.Array]:
    """The ids and texts of a block."""
    sizes = block["sizes"].combine_chunks().flatten().to_numpy().astype(np.int64)
    texts = b"".join([_restored(t) for t in block["texts"].to_pylist()])
    offsets = pa.py_buffer(starts_of(sizes).astype(np.int32))
    return block["ids"].combine_chunks().flatten().to_numpy(), pa.StringArray.from_buffers(len(sizes), offsets, pa.py_buffer(texts))


def _ordered(block: pa.Table) -> tuple[np.ndarray, Words]:
    """The ids of a block in their order, and the words of their texts."""
    ids, texts = _documents(block)
    order = np.argsort(ids, kind="stable")
    return ids[order], split_words(texts.take(pa.array(order)))


def _like_first(words: Words, at: np.ndarray, first: np.ndarray, codes: np.ndarray, window: int) -> np.ndarray:
    """Whether each phrase has the same words as the first one with its hash."""
    same, other = np.ones(len(at), bool), at[first][codes]
    for k in range(window):
        same &= words.codes[at + k] == words.codes[other + k]
    return same


def _joined(words: Words, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The words of each stretch, joined by spaces."""
    bounds = np.column_stack((begin, end)).ravel()
    codes = gather_runs(words.codes, bounds, np.arange(0, len(bounds), 2)) if len(begin) else np.array([], np.int32)
    lists = pa.ListArray.from_arrays(pa.array(starts_of(end - begin), pa.int32()), words.vocabulary.take(pa.array(codes)))
    return pc.binary_join(lists, " ")


def _factors(places: np.ndarray, sources: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and source of each run of neighbouring phrases with one source."""
    order = np.argsort(places)
    places, sources = places[order], sources[order]
    new = np.ones(len(places), bool)
    new[1:] = (np.diff(places) != 1) | (np.diff(sources) != 0)
    return places[new], places[np.roll(new, -1)] + window, sources[new]


def _shared_phrases(blocks: DataFrame, window: int, parts: int, word_hash: Callable[[bytes], int]) -> DataFrame:
    """Per block, its phrases that other blocks hold too, with their ``sources``.

    A source is twice the number after the last block before it that holds the
    phrase (0 if there is none), and one more if a later block holds it.
    """

    def index(table: pa.Table) -> pa.Table:
        phrases = np.unique(phrase_hashes(split_words(_documents(table)[1]), window, word_hash)[0])
        part = (phrases >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        kinds, runs = _runs(part.astype(np.int64), phrases)
        return pa.table({"part": pa.array(kinds, pa.int32()),
                         "block": pa.array([table["block"][0].as_py()] * len(runs), pa.int32()),
                         "phrases": pa.array(runs, pa.binary())})

    def find(table: pa.Table) -> pa.Table:
        owners = table["block"].to_pylist()
        runs = [_unpack(p) for p in table["phrases"].to_pylist()]
        phrases, owner = np.concatenate(runs), np.repeat(np.array(owners, np.int32), list(map(len, runs)))
        order = np.lexsort((owner, phrases))
        phrases, owner = phrases[order], owner[order]
        again = phrases[1:] == phrases[:-1]
        later, held_later = np.concatenate(([False], again)), np.concatenate((again, [False]))
        source = (2 * (np.where(later, np.roll(owner, 1), FIRST) + 1) + held_later).astype(np.int32)
        shared = np.flatnonzero(later | held_later)
        shared = shared[np.argsort(owner[shared], kind="stable")]
        found, runs = _runs(owner[shared], phrases[shared])
        cuts = np.searchsorted(owner[shared], found[1:])
        sources = [_planes(s) for s in np.split(source[shared], cuts)] if len(found) else []
        return pa.table({"block": pa.array(found, pa.int32()), "phrases": pa.array(runs, pa.binary()),
                         "sources": pa.array(sources, pa.binary()), "words": pa.nulls(len(found), pa.string())})

    return (blocks.groupBy("block").applyInArrow(index, "part int, block int, phrases binary")
            .groupBy("part").applyInArrow(find, SHARED_SCHEMA))


def _ambiguous_phrases(runs: DataFrame, window: int, word_hash: Callable[[bytes], int]) -> np.ndarray:
    """Hashes that stand for different words among the runs of one source."""

    def compare(table: pa.Table) -> pa.Table:
        runs = pa.array([_restored(r) for r in table["runs"].to_pylist()], pa.binary()).cast(pa.string())
        words = split_words(pc.split_pattern(runs, "\n").flatten())
        phrases, at = phrase_hashes(words, window, word_hash)
        _, first, codes = np.unique(phrases, return_index=True, return_inverse=True)
        other = np.unique(phrases[~_like_first(words, at, first, codes, window)])
        return pa.table({"phrase": pa.array(other.view(np.int64))})

    found = runs.groupBy("source").applyInArrow(compare, "phrase long").distinct().collect()
    return np.array(sorted(r.phrase for r in found), np.int64).view(np.uint64)


def _shared_words(blocks: DataFrame, window: int, ambiguous: np.ndarray, word_hash: Callable[[bytes], int]) -> DataFrame:
    """Per block, the words of its ambiguous phrases that an earlier block holds."""

    def listed(table: pa.Table) -> pa.Table:
        words = split_words(_documents(table)[1])
        phrases, at = phrase_hashes(words, window, word_hash)
        at = at[np.isin(phrases, ambiguous)]
        own = _joined(words, at, at + window).unique()
        return pa.table({"block": pa.array([table["block"][0].as_py()] * len(own), pa.int32()), "words": own})

    rows = blocks.groupBy("block").applyInArrow(listed, "block int, words string")
    least = F.min("block").over(Window.partitionBy("words"))
    nothing = F.lit(None).cast("binary")
    return (rows.withColumn("least", least).filter("block > least")
            .select("block", nothing.alias("phrases"), nothing.alias("sources"), "words"))


def repeated_spans(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text",
                   block_chars: int = 5_000_000, part_phrases: int = 2_000_000,
                   word_hash: Callable[[bytes], int] = xxhash.xxh3_64_intdigest) -> DataFrame:
    """Per document: ``n_words``, the duplicate ``spans`` (words, end exclusive) and the ``kept`` words joined by spaces.

    A word goes if a run of ``window`` words that covers it also starts in a
    document with a smaller id.  Repeats within one document stay, and so do
    rows that repeat an id: neither has a smaller id.  Null text has no words.
    Documents with a null id keep all their words and are no source of repeats.  Phrases are equal when their words are; ``word_hash``
    (64 bits) only finds them.

    A task holds one block: about ``block_chars`` characters, or one longer text.
    Blocks are cut by text length, so a range of ids with long texts spreads over
    more of them.  The driver holds one id and some text lengths per block, and the hashes that stand for
    different words.
    """
    all_texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = all_texts.filter("doc_id is not null")
    low, high, size = texts.agg(F.min("doc_id"), F.max("doc_id"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    edges = _block_edges(texts, low, high, block_chars) if size > block_chars else np.array([], np.int64)
    parts = max(1, -(-size // (5 * part_phrases)))  # a word and its space take five characters or more, mostly

    def parser(ambiguous: np.ndarray | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
        """Without ``ambiguous`` hashes, equal hashes count as equal words, and the runs to compare are returned too."""

        def parse(texts: pa.Table, shared: pa.Table) -> pa.Table:
            ids, words = _ordered(texts)
            phrases, at = phrase_hashes(words, window, word_hash)
            owner = np.repeat(ids, np.diff(words.starts))[at]
            distinct, first, codes = np.unique(phrases, return_index=True, return_inverse=True)
            source = np.zeros(len(distinct), np.int32)
            by_hash = shared.filter(pc.is_valid(shared["phrases"]))
            for data, sources in zip(by_hash["phrases"].to_pylist(), by_hash["sources"].to_pylist(), strict=True):
                source[np.searchsorted(distinct, _unpack(data))] = _from_planes(sources, np.int32)
            source, held_later = (source >> 1) - 1, source % 2 == 1
            known, runs = source > FIRST, None
            if ambiguous is None:
                runs = _to_compare(words, at, first, codes, source, held_later,
                                   texts["block"][0].as_py(), window)
            else:
                earlier, own, places = set(shared["words"].drop_null().to_pylist()), {}, np.flatnonzero(np.isin(phrases, ambiguous))
                for i, run in zip(places.tolist(), _joined(words, at[places], at[places] + window).to_pylist(), strict=True):
                    codes[i], _ = own.setdefault(run, (len(distinct) + len(own), i))
                first = np.concatenate((first, np.array([i for _, i in own.values()], np.int64)))
                known = np.concatenate((known, np.array([run in earlier for run in own], bool)))
            indexed = known[codes] | (owner[first][codes] < owner)
            copied_from = np.where(known, np.append(source, np.zeros(len(known) - len(source), np.int32)), texts["block"][0].as_py())
            begin, end, _ = _factors(at[indexed], copied_from[codes][indexed], window)
            change = np.zeros(len(words.codes) + 1, np.int32)
            np.add.at(change, begin, 1)
            np.add.at(change, end, -1)
            covered = np.cumsum(change[:-1]) > 0
            found = _spans(ids, words, covered)
            found = found.append_column("source", pa.nulls(len(found), pa.int32())).append_column("runs", pa.nulls(len(found), pa.binary()))
            return found if runs is None else pa.concat_tables([found, runs], promote_options="default").select(found.column_names)

        return parse

    def parsed(shared: DataFrame, ambiguous: np.ndarray | None = None) -> DataFrame:
        return blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(parser(ambiguous), PARSED_SCHEMA)

    blocks = texts.mapInArrow(_dealt_to(edges), BLOCKS_SCHEMA)
    shared = _shared_phrases(blocks, window, parts, word_hash)
    found = stored(parsed(shared), "parsed-blocks")
    ambiguous = _ambiguous_phrases(found.filter("source is not null"), window, word_hash)
    if len(ambiguous):
        found = parsed(shared.unionByName(_shared_words(blocks, window, ambiguous, word_hash)), ambiguous)
    unnamed = all_texts.filter("doc_id is null").mapInArrow(_untouched, SPANS_SCHEMA)
    return found.filter("source is null").select("doc_id", "n_words", "spans", "kept").unionByName(unnamed)


def _place_in(edges: np.ndarray) -> Callable[[str], Column]:
    """Number of the range that an id lies in; ``edges`` are the last ids of all ranges but the last."""
    def place(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.to_numpy(), "left").astype(np.int32))

    return F.pandas_udf(place, "int")


def _block_edges(texts: DataFrame, low: int, high: int, block_chars: int) -> np.ndarray:
    """The last id of each block but the last, from the text lengths of ranges of ids.

    Ranges start out equally wide.  Those with much text and several ids are cut
    further, so that blocks come out even however the ids are spread.
    """
    size = F.sum(F.length("text")).alias("size")
    cuts, pieces = np.array([], np.int64), [(low, high)]
    while pieces:
        own = [np.array([a + (b - a) * k // RANGES_PER_BLOCK for k in range(1, RANGES_PER_BLOCK)], np.int64) for a, b in pieces]
        cuts = np.unique(np.concatenate([cuts, *own]))
        sums = {r.place: r.size for r in texts.groupBy(_place_in(cuts)("doc_id").alias("place")).agg(size).collect()}
        bounds = [low - 1, *cuts.tolist(), high]
        pieces = [(bounds[k] + 1, bounds[k + 1]) for k, n in sums.items()
                  if RANGES_PER_BLOCK * n > 4 * block_chars and bounds[k + 1] - bounds[k] > 1]
        if all(b - a < RANGES_PER_BLOCK for a, b in pieces):
            break
    edges, held = [], 0
    for place in sorted(sums):
        if held and held + sums[place] > block_chars:
            edges.append(bounds[place])
            held = 0
        held += sums[place]
    return np.array(edges, np.int64)


def _untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents without an id: nothing is earlier or later than they are, so all their words stay."""
    for batch in batches:
        words = split_words(batch["text"])
        found = _spans(np.zeros(batch.num_rows, np.int64), words, np.zeros(len(words.codes), bool))
        found = found.set_column(0, "doc_id", pa.nulls(batch.num_rows, pa.int64()))
        yield from found.to_batches()


def _to_compare(words: Words, at: np.ndarray, first: np.ndarray, codes: np.ndarray, source: np.ndarray,
                held_later: np.ndarray, block: int, window: int) -> pa.Table:
    """Factors for their source blocks, and for the own block what others compare with and what differs within it."""
    places = at[first]
    known = source > FIRST
    other = np.flatnonzero(~_like_first(words, at, first, codes, window))
    differing = np.unique(np.concatenate((at[other], places[codes[other]])))
    parts = [_factors(places[known], source[known], window),
             _factors(places[held_later], np.full(held_later.sum(), block, np.int32), window),
             (differing, differing + window, np.full(len(differing), block, np.int32))]
    begin, end, to = (np.concatenate(p) for p in zip(*parts, strict=True))
    order = np.argsort(to, kind="stable")
    sources, first = np.unique(to[order], return_index=True)
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(to)), pa.int32()), _joined(words, begin[order], end[order]))
    runs = pc.binary_join(lists, "\n").cast(pa.binary()).to_pylist()
    return pa.table({"source": pa.array(sources, pa.int32()), "runs": pa.array([_pressed(r) for r in runs], pa.binary())})


SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _spans(ids: np.ndarray, words: Words, covered: np.ndarray) -> pa.Table:
    """Spans and kept words of each text, given which words duplicate spans cover."""
    vocabulary = words.vocabulary.cast(pa.binary())
    kept, spans = [], []
    for a, b in zip(words.starts[:-1].tolist(), words.starts[1:].tolist(), strict=True):
        own = covered[a:b]
        kept.append(b" ".join(vocabulary.take(pa.array(words.codes[a:b][~own])).to_pylist()))
        edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist() if own.any() else []
        spans.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2], strict=True)])
    return pa.table({"doc_id": pa.array(ids), "n_words": pa.array(np.diff(words.starts)),
                     "spans": pa.array(spans, SPANS_TYPE), "kept": pa.array(kept, pa.binary())})
