"""Byte-level BPE with tiktoken from a local rank file: encoding to ids and decoding to raw bytes."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split pattern published with the rank files: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space between two visible characters always starts a new match of the pattern.
SAFE_BOUNDARY = re.compile(r"(?<=[^\s᠎]) (?=[^\s᠎])")
#: Characters after which the next safe boundary ends a part of a long text.
PART_CHARS = 100_000

_encodings: dict[str, tiktoken.Encoding] = {}


def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file (base64 token and rank per line), loaded once per process."""
    if rank_file not in _encodings:
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encodings[rank_file] = tiktoken.Encoding(rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                                  special_tokens={})
    return _encodings[rank_file]


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text at safe boundaries, so that its parts encode to the ids of the whole."""
    start = 0
    while len(text) - start > size and (cut := SAFE_BOUNDARY.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str, size: int = PART_CHARS) -> list[int]:
    """Ids of a whole text; strings of special tokens are ordinary text."""
    if len(text) <= size:
        return encoding.encode_ordinary(text)
    return [i for part in safe_parts(text, size) for i in encoding.encode_ordinary(part)]


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text; null and empty texts have no ids.

    Rows are independent: null ids and repeated rows pass through, other columns are dropped.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = pa.array([encode_text(encoding, t or "") for t in part["text"].to_pylist()], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], names=["doc_id", "ids"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the raw ``bytes`` they stand for; null ids count as none."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                raw = pa.array([encoding.decode_bytes(i or []) for i in part["ids"].to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], raw], names=["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, bytes binary")
