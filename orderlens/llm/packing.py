"""Packing by concatenate and cut: documents end to end, cut into fixed windows.

The first pass tokenizes each partition and records its token total.  Prefix
sums over those totals give every partition its first global token position;
the second pass cuts each document at the window boundaries it crosses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.encoding import binary_runs, piece_encoder, split_before_spaces
from orderlens.llm.storage import stored
from orderlens.llm.words import starts_of

TOKENS_SCHEMA = "part int, part_start long, doc_id long, doc_tokens long, ids binary"
PIECES_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                 "padded_length long, ids binary")


def tokenize_partitions(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Token ids per document (little-endian, 16 bits each), with the running token count of its partition."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = piece_encoder(tokenizer_file, split_before_spaces), 0
        if encoder.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the packed ids have 16 bits; this vocabulary needs more")
        for batch in batches:
            for part in encoder.encode(batch["text"], end_id):
                size = part.last - part.first
                yield pa.RecordBatch.from_arrays(
                    [batch["part"].slice(part.first, size), pa.array(seen + part.starts[:-1]),
                     batch["doc_id"].slice(part.first, size), pa.array(np.diff(part.starts)), part.as_binary("<u2")],
                    names=["part", "part_start", "doc_id", "doc_tokens", "ids"])
                seen += len(part.ids)

    texts = docs.select(F.spark_partition_id().alias("part"), F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, TOKENS_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0, length: int = 1024, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack all texts into sequences of ``length`` tokens; one row per piece of a document.

    A piece holds the ids ``start`` to ``start + length`` of its document (``ids``,
    little-endian 32-bit integers), placed at ``offset`` of sequence ``sequence_id``.  Only the last sequence can be
    short: it is padded to ``length`` unless its size is a power of two
    (``padded_length``).  Null and empty texts are the end id alone; null ids and
    repeated rows are packed like any other; an empty table gives no rows.
    The driver holds one number per partition of the first pass.
    """
    tokens = stored(tokenize_partitions(docs, tokenizer_file, end_id, id_col, text_col), "packed-tokens")
    totals = {r.part: r.n for r in tokens.groupBy("part").agg(F.sum("doc_tokens").alias("n")).collect()}
    bases, total = {}, 0
    for part in sorted(totals):
        bases[part] = total
        total += totals[part]
    last, rest = divmod(total, length)
    short = rest if rest & (rest - 1) == 0 else length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, before, count = (batch[c].to_numpy() for c in ("part", "part_start", "doc_tokens"))
            own, place = np.unique(part, return_inverse=True)
            begin = np.array([bases[p] for p in own.tolist()], np.int64)[place] + before
            first = begin // length
            pieces = (begin + count - 1) // length - first + 1
            row = np.repeat(np.arange(len(count)), pieces)
            sequence = first[row] + np.arange(len(row)) - starts_of(pieces)[:-1][row]
            at = np.maximum(sequence * length, begin[row])  # global place of each piece's first token
            size = np.minimum((sequence + 1) * length, begin[row] + count[row]) - at
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), "<u2").astype("<u4")
            columns = [at - begin[row], size, count[row], sequence, at % length, np.where(sequence == last, short, length)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), *map(pa.array, columns), binary_runs(ids, starts_of(size))],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "padded_length", "ids"])

    return tokens.mapInArrow(cut, PIECES_SCHEMA)
