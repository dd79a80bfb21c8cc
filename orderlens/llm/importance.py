"""Importance resampling: draw the documents that look most like a target collection.

Features are runs of words, hashed to buckets.  A bucket's gain is the logarithm of
its rate in the target over its rate in the corpus, and a document's weight the sum
of its features' gains.  Gumbel noise on the weights turns the highest scores into
a weighted draw without replacement.

Texts are cut into lines.  The feature counts of each distinct line are computed
once and multiplied by how often it occurs; only features that reach across a line
end are counted text by text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored
from orderlens.llm.words import split_words, starts_of

#: Each byte as it counts for words: A-Z in lower case, and a space for all other ASCII but letters and digits.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
#: Documents scored at a time.
TEXTS_AT_ONCE = 2000


def lines_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The folded lines of all texts (null has one empty line), and where each text's lines start."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = lists.flatten()
    _, ends, data = lines.buffers()
    raw = np.frombuffer(data or b"", np.uint8)
    folded = pa.StringArray.from_buffers(len(lines), ends, pa.py_buffer(FOLDED[raw]), offset=lines.offset) if len(lines) else lines
    return folded, starts_of(lists.value_lengths().to_numpy(zero_copy_only=False))


class Features:
    """The features of consecutive texts: the bucket of each, and the text it belongs to."""

    def __init__(self, texts: pa.Array, sizes: Sequence[int], buckets: int, line_starts: np.ndarray | None = None):
        """``line_starts`` tells which ``texts`` are lines of one text; then only features across lines count."""
        words = split_words(texts)
        line = np.repeat(np.arange(len(texts)), np.diff(words.starts))
        owner = line if line_starts is None else np.searchsorted(line_starts, line, "right") - 1
        self.bucket, self.owner = np.array([], np.int64), np.array([], np.int64)
        for size in sizes:
            last = max(0, len(line) - size + 1)
            begins = owner[:last] == owner[size - 1:]
            if line_starts is not None:
                begins &= line[:last] != line[size - 1:]
            at = np.flatnonzero(begins)
            if size == 1:
                codes, kinds = words.codes[at], words.vocabulary
            else:
                parts = [words.vocabulary.take(pa.array(words.codes[at + k])) for k in range(size)]
                coded = pc.binary_join_element_wise(*parts, " ").dictionary_encode()
                codes, kinds = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
            own = np.array([zlib.crc32(f) % buckets for f in kinds.cast(pa.binary()).to_pylist()], np.int64)
            self.bucket = np.concatenate((self.bucket, own[codes] if len(own) else own))
            self.owner = np.concatenate((self.owner, owner[at]))


def bucket_counts(docs: DataFrame, text_col: str, max_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; the driver holds one number a bucket."""
    sizes = range(1, max_words + 1)
    schema = "bucket long, n long"

    def summed(counts: np.ndarray) -> pa.RecordBatch:
        there = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array(there), pa.array(counts[there])], names=["bucket", "n"])

    def to_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = lines_of(batch["text"])[0].value_counts()
            yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], names=["line", "n"])

    def count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            found, times = Features(batch["line"], sizes, buckets), batch["n"].to_numpy()
            np.add.at(counts, found.bucket, times[found.owner])
        yield summed(counts)

    def count_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            lines, starts = lines_of(batch["text"])
            counts += np.bincount(Features(lines, sizes[1:], buckets, starts).bucket, minlength=buckets)
        yield summed(counts)

    texts = docs.select(F.col(text_col).alias("text"))
    lines = texts.mapInArrow(to_lines, "line string, n long").groupBy("line").agg(F.sum("n").alias("n"))
    counts = lines.mapInArrow(count_lines, schema)
    if max_words > 1:
        counts = counts.unionByName(texts.mapInArrow(count_across, schema))
    total = np.zeros(buckets, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's smoothed rate in the target over that in the corpus."""
    all_corpus, all_target, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, max_words: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document; a repeated line is weighed once a batch."""
    sizes, buckets = range(1, max_words + 1), len(gains)
    columns = ["n_words", "n_features", "weight"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                lines, starts = lines_of(batch["text"])
                coded = lines.dictionary_encode()
                codes, n = coded.indices.to_numpy(zero_copy_only=False), len(coded.dictionary)
                found = Features(coded.dictionary, sizes, buckets)
                of_line = np.zeros((3, n), np.int64)
                of_line[0] = np.diff(split_words(coded.dictionary).starts)
                of_line[1] = np.bincount(found.owner, minlength=n)
                np.add.at(of_line[2], found.owner, gains[found.bucket])
                totals = np.add.reduceat(of_line[:, codes], starts[:-1], axis=1)
                if max_words > 1:
                    found = Features(lines, sizes[1:], buckets, starts)
                    totals[1] += np.bincount(found.owner, minlength=batch.num_rows)
                    np.add.at(totals[2], found.owner, gains[found.bucket])
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, totals)], names=["doc_id", *columns])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int, key: Column) -> Column:
    """Thousandths of Gumbel noise, fixed by the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, share: float, min_words: int = 20, max_words: int = 1,
             buckets: int = 10_000, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text") -> DataFrame:
    """Draw ``share`` of the documents of ``min_words`` words or more; one row per document.

    ``rank`` numbers the drawn ones from the highest ``score`` down (ties: the smaller
    id first, null last) and is null for all others.  ``n_features`` counts the runs of 1 to
    ``max_words`` words, ``weight`` sums their gains.  Null and empty texts have no
    features and are never drawn; repeated rows each count and can each be drawn; an
    empty target makes every feature count alike but for the corpus rates.

    The driver holds the bucket counts and one row count per partition.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, max_words, buckets),
                         bucket_counts(target, target_text_col, max_words, buckets))
    scored = stored(document_weights(docs, gains, max_words, id_col, text_col)
                    .withColumn("score", F.col("weight") + gumbel_noise(seed, F.col("doc_id"))), "scored-documents")
    long_enough = F.col("n_words") >= min_words
    drawn = math.floor(share * scored.filter(long_enough).count() + 1e-9)
    place = F.monotonically_increasing_id()  # the partition's number, then the row's number within it
    ordered = stored(scored.filter(long_enough).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
                     .withColumn("place", place), "ordered-documents")
    part, at = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    bases, total = [], 0
    for row in sorted(ordered.groupBy(part.alias("part")).count().collect()):
        bases.append((row.part, total))
        total += row["count"]
    based = docs.sparkSession.createDataFrame(bases, "part long, base long")
    rank = F.col("base") + at + 1
    columns = ["doc_id", "n_features", "weight", "score"]
    return (ordered.join(based, part == based.part).select(*columns, F.when(rank <= drawn, rank).cast("long").alias("rank"))
            .unionByName(scored.filter(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank"))))
