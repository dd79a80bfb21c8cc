"""Flat token files for memory-mapped training input.

A dataset is a folder of shards in id order.  Shard ``k`` has ``k.tokens`` (unsigned
16-bit integers, 32-bit for vocabularies over 65,536), ``k.offsets`` (unsigned
64-bit token positions of its documents within the shard, and the end) and
``k.ids`` (signed 64-bit document ids), all little-endian.  ``index.json`` lists the
shards with the global position of their first token.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.encoding import piece_encoder
from orderlens.llm.words import split_words, starts_of

#: Stands for a null document id in the files.
NO_ID = -2**63
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, shards: int,
                      id_col: str = "doc_id", text_col: str = "text") -> dict:
    """Tokenize whole texts and write them in ascending id order; returns the index.

    A task writes under names of its own and renames at its end, so a repeated
    or speculative task leaves complete shards.  The driver holds one row per
    shard; the prefix sums of their token counts are the shards' bases.  Null
    text counts as empty (the end id alone), null ids come first, rows that
    repeat an id stay beside each other.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder = TaskContext.get(), piece_encoder(tokenizer_file, split_words)
        width = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        files, root = _open_folder(folder)
        name, own = f"{root}/{task.partitionId():06d}", f"{root}/_{task.taskAttemptId()}"
        counts, ids = [], []
        with files.open_output_stream(f"{own}.tokens") as out:
            for batch in batches:
                ids.append(batch["doc_id"].fill_null(NO_ID).to_numpy())
                for part in encoder.encode(batch["text"], end_id):
                    counts.append(np.diff(part.starts))
                    out.write(part.ids.astype(width).tobytes())
        offsets = starts_of(np.concatenate([*counts, np.array([], np.int64)]))
        for kind, values in (("offsets", offsets.astype("<u8")), ("ids", np.concatenate([*ids, np.array([], "<i8")]))):
            with files.open_output_stream(f"{own}.{kind}") as out:
                out.write(values.astype(values.dtype if kind == "offsets" else "<i8").tobytes())
        for kind in ("tokens", "offsets", "ids"):
            files.move(f"{own}.{kind}", f"{name}.{kind}")
        yield pa.RecordBatch.from_pydict({"shard": [f"{task.partitionId():06d}"], "documents": [len(offsets) - 1],
                                          "tokens": [int(offsets[-1])], "dtype": [width]})

    files, root = _open_folder(folder)
    files.create_dir(root, recursive=True)
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text"))
    written = ordered.mapInArrow(write, "shard string, documents long, tokens long, dtype string").collect()
    entries, base = [], 0
    for row in sorted(written, key=lambda r: r.shard):
        entries.append(row.asDict() | {"base": base})
        base += row.tokens
    index = {"tokens": base, "shards": entries}
    with files.open_output_stream(f"{root}/index.json") as out:
        out.write(json.dumps(index).encode())
    return index


def read_index(folder: str) -> dict:
    """The dataset's index as written."""
    files, root = _open_folder(folder)
    with files.open_input_stream(f"{root}/index.json") as source:
        return json.loads(source.read())


def open_shard(folder: str, shard: str, kind: str, dtype: str) -> np.ndarray:
    """One file of a shard, memory-mapped where the folder is mounted, else read whole."""
    files, root = _open_folder(folder)
    path = f"{root}/{shard}.{kind}"
    if files.get_file_info(path).size == 0:
        return np.array([], dtype)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with files.open_input_file(path) as source:
        return np.frombuffer(source.read(), dtype)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files: id, global start, token count and ids as little-endian 32-bit integers."""
    shards = [(e["shard"], e["dtype"], e["base"]) for e in read_index(folder)["shards"]]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch["id"].to_pylist():
                shard, dtype, base = shards[k]
                tokens = open_shard(folder, shard, "tokens", dtype)
                offsets = open_shard(folder, shard, "offsets", "<u8").astype(np.int64)
                ids = open_shard(folder, shard, "ids", "<i8")
                for at in range(0, len(ids), 1000):
                    ends = offsets[at:at + 1001]
                    runs = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.array(ids[at:at + 1000]), mask=ids[at:at + 1000] == NO_ID), pa.array(base + ends[:-1]), pa.array(np.diff(ends)),
                         pa.array(runs, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    return spark.range(0, len(shards), 1, max(1, len(shards))).mapInArrow(read, DOCUMENTS_SCHEMA)
