"""Corpus preparation for language-model training, from raw documents to packed sequences.

STAGES lists the steps in order.  Each takes (spark, docs, tables folder) and gets
what the step before kept, written as Parquet and read again; all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.exact_dedup import exact_duplicates, fold_ascii_case
from orderlens.llm.language import UNDETERMINED, fit_languages, language_of
from orderlens.llm.packing import pack_documents
from orderlens.llm.secret_scan import without_secrets
from orderlens.llm.simhash import near_duplicates
from orderlens.llm.storage import stored

#: A document is rejected if its best language saves less than this share of bytes over the second best.
LEAST_MARGIN = 0.002
#: One byte more or less says nothing about the language of a shorter text, so it is not rejected for a narrow margin.
JUDGED_CHARS = 40


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language fits clearly better than another.

    Null and empty texts have no letters.  Documents are judged in two halves, each by dictionaries
    learned from the other; equal texts are in the same half.  Repeated rows and null ids are
    judged like any other; an empty table stays empty.
    """
    half, kept = F.pmod(F.xxhash64("text"), F.lit(2)), []
    for own in (0, 1):
        found = language_of(F.col("text"), fit_languages(docs.filter(half != own)))
        clear = (found.lang != UNDETERMINED) & ((found.margin >= LEAST_MARGIN) | (F.length("text") < JUDGED_CHARS))
        kept.append(docs.filter(half == own).filter(clear))
    return kept[0].unionByName(kept[1])


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the smallest id.

    Null texts count as empty ones.  Of rows that repeat both id and text, one stays.
    """
    groups = stored(exact_duplicates(docs), "copies")
    dropped = groups.filter("not kept").select("id", "text_sha256").distinct()
    sha256 = F.sha2(fold_ascii_case(F.coalesce("text", F.lit(""))).cast("binary"), 256)
    kept = docs.join(dropped, docs.doc_id.eqNullSafe(dropped.id) & (sha256 == dropped.text_sha256), "left_anti")
    again = groups.filter("kept").groupBy("id", "text_sha256").count().filter("count > 1")
    return kept if again.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component, the one with the smallest id.

    Documents are dropped by id, so ids should be unique; those without an id stay.
    """
    found = near_duplicates(docs, shingle_words=4, max_bits=4)
    dropped = stored(found.filter("doc_id > component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    masked = docs.withColumn("text", without_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining texts into sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0, length=1024)


STAGES = [
    ("language", keep_identified),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
