"""Exact duplicates by content hash, with the texts of a hash compared as bytes."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def md5_bytes(text: Column) -> Column:
    """128-bit content hash."""
    return F.unhex(F.md5(text.cast("binary")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     normalise: Callable[[Column], Column] = fold_ascii_case,
                     content_hash: Callable[[Column], Column] = md5_bytes) -> DataFrame:
    """One row per document: ``id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when their normalised bytes are.  The aggregation is keyed
    by the 128-bit hash and the text itself, so texts that merely share a hash
    form groups of their own; map-side combining leaves one row per task of
    even the largest group.  Only groups with repeats are joined back, from a
    written table, which lets adaptive execution split a hot group.

    Null text counts as empty.  ``keep`` is ``smallest`` or ``largest``.  A null
    id never wins over another id; in a group of null ids only, ``keep_id`` is
    null and every row counts as kept.  Rows that repeat the winning id are all
    kept.  Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep}")
    choose = F.min if keep == "smallest" else F.max
    texts = docs.select(F.col(id_col).alias("id"), normalise(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    sha256 = F.sha2(F.col("text").cast("binary"), 256)
    groups = (texts.groupBy(content_hash(F.col("text")).alias("hash"), "text")
              .agg(choose("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .filter("group_size > 1")
              .select("hash", sha256.alias("text_sha256"), "keep_id", "group_size"))
    repeated = stored(groups, "repeated-texts")
    rows = texts.select("id", content_hash(F.col("text")).alias("hash"), sha256.alias("text_sha256"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return (rows.join(repeated, ["hash", "text_sha256"], "left")
            .select("id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256"))
