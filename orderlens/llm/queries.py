"""The corpus operators applied to a folder of tables, one function of (spark, tables folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.byte_bpe import decode_documents, encode_documents
from orderlens.llm.exact_dedup import exact_duplicates
from orderlens.llm.importance import resample
from orderlens.llm.language import fit_languages, language_of
from orderlens.llm.main_text import main_text
from orderlens.llm.packing import pack_documents
from orderlens.llm.repeated_spans import repeated_spans
from orderlens.llm.secret_scan import secrets_of
from orderlens.llm.simhash import near_duplicates
from orderlens.llm.token_files import read_documents, write_token_files
from orderlens.llm.toxicity import fit_lexicon, toxicity_of
from orderlens.llm.vector_search import nearest_vectors
from orderlens.session import scratch_path

#: Characters of text in one shard of a token dataset.
SHARD_CHARS = 25_000_000


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(doc_id: Column) -> Column:
    """A fifth of all ids, which models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts; the largest id of a group stays."""
    found = exact_duplicates(_documents(spark, tables_dir), keep="largest")
    return found.withColumnRenamed("id", "doc_id")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth id."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0, neighbours=5)


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints over four words, and the components of those within four bits."""
    found = near_duplicates(_documents(spark, tables_dir), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, from a lexicon learned on the labels that are not held out."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    lexicon = fit_lexicon(docs.join(labels.filter(~_held_out(F.col("doc_id"))), "doc_id"))
    scored = docs.select("doc_id", F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         toxicity_of(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = _documents(spark, tables_dir).select("doc_id", secrets_of(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("found", lambda s: s.kind != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as flat token files in id order, and read back each document's place and checksum."""
    docs, folder = _documents(spark, tables_dir), scratch_path(spark, "token-files")
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-size // SHARD_CHARS))
    write_token_files(docs, folder, _tokenizer("word_bpe_49k.json"), end_id=2, shards=shards)
    return read_documents(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    coded = decode_documents(encode_documents(_documents(spark, tables_dir), ranks), ranks)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("bytes", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from dictionaries learned on documents that are not held out."""
    docs = _documents(spark, tables_dir)
    held_out = F.coalesce(_held_out(F.col("doc_id")), F.lit(False))
    dictionaries = fit_languages(docs.filter(~_held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.margin").alias("score"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat 13-word runs of earlier ones, and a digest of the words that stay."""
    found = repeated_spans(_documents(spark, tables_dir), window=13)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 1024 tokens; one row per piece of a document."""
    pieces = pack_documents(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json"), end_id=0, length=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "padded_length")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page, without the furniture of its site."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the tenth of the documents whose words are most like those of the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return resample(_documents(spark, tables_dir), benchmark, share=0.1, min_words=20, max_words=1, buckets=10_000, seed=2024)
