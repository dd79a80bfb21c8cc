"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import bound_tasks, scratch_path
from orderlens.sources.versioned import write_version
from orderlens.tables import Tables, stored_bytes


def open_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """The tables under ``tables_dir``; the session's shuffles are dealt finely enough for their size."""
    bound_tasks(spark, stored_bytes(spark, tables_dir))
    return Tables(spark, tables_dir)


def output_dir(spark: SparkSession, label: str, out_dir: str | None) -> str:
    """``out_dir`` when given, else a fresh folder under the shared checkpoint root."""
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, label)


def materialize(df: DataFrame, label: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` to a folder (by default under the shared checkpoint root) and read it back.

    Model fits scan their input many times; reading a written table keeps
    each pass from recomputing the joins and survives lost executors.
    """
    spark = df.sparkSession
    path = output_dir(spark, label, out_dir)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def commit_with_report(result: DataFrame, base: str, table_columns: list[str]) -> DataFrame:
    """Write the ``table_columns`` of ``result`` as the next version of the table at ``base``.

    Returns ``result`` with its other columns, which report what changed and
    are no part of the table.
    """
    report = materialize(result, "report")
    write_version(report.select(*table_columns), base)
    return report
