"""Loads, exports and the parameter document: SQL statements and exact round trips."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from orderlens.sources.config_doc import config_rows, read_config, write_config
from orderlens.sources.csv_io import read_csv_table, write_csv_table
from orderlens.tables import SCHEMAS, read_table


@pytest.mark.parametrize("table", ["shipment_attempts", "stock_snapshots", "products", "order_lines"])
def test_csv_round_trip_keeps_rows(spark, odd_dir, table):
    src = read_table(spark, odd_dir, table)
    out = tempfile.mkdtemp(prefix="orderlens-csv-") + "/t"
    write_csv_table(src, out)
    back = read_csv_table(spark, out, SCHEMAS[table])
    assert back.schema == src.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr)


def test_catalog_tables_reset(spark, small_dir):
    from orderlens.sources import catalog as CT
    location = tempfile.mkdtemp(prefix="orderlens-db-")
    CT.create_tables(spark, "orderlens_reset_check", location, ["products"])
    CT.append_tables(spark, "orderlens_reset_check", {"products": read_table(spark, small_dir, "products")},
                     ["products"])
    assert spark.table("orderlens_reset_check.products").count() == read_table(spark, small_dir, "products").count()
    CT.reset_tables(spark, "orderlens_reset_check", tables=["products"])
    assert spark.table("orderlens_reset_check.products").count() == 0
    CT.reset_tables(spark, "orderlens_reset_check", drop=True, tables=["products"])
    assert not spark.catalog.tableExists("orderlens_reset_check.products")


def test_parameter_document_is_one_json_object(spark, odd_dir, tmp_path):
    items, suppliers = read_table(spark, odd_dir, "products"), read_table(spark, odd_dir, "supplier_master")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # so that even this small document has several part files
    write_config(items, suppliers, str(tmp_path / "doc"), seed=7)
    spark.conf.set(setting, before)
    parts = sorted((tmp_path / "doc").glob("part-*"))
    doc = json.loads("".join(p.read_text() for p in parts))
    assert list(doc) == ["config", "suppliers", "items"] and doc["config"] == {"seed": 7}
    assert len(parts) > 1 and len(doc["items"]) == items.count() and len(doc["suppliers"]) == suppliers.count()


PARAMETERS = {  # made up for the test
    "suppliers": {"7": {"name": "Søren & \"Co\"", "category": None, "failure_rate": 0.25, "fulfillment_weight": 2}},
    "items": {"1": {"name": " a, b ", "category": "toys", "unit_price": 3.5, "failure_rate": 0.1, "restock_weight": 1.0},
              "2": {"name": "\U0001f600", "category": "toys", "unit_price": None, "failure_rate": 0.1, "restock_weight": 6}},
    "config": {"seed": 42, "labels": {"items": ["}}", 3]}},
}


def _document_rows(spark, path):
    return sorted(map(tuple, config_rows(*read_config(spark, str(path))).collect()))


@pytest.mark.parametrize("layout", [{"indent": 4}, {"separators": (",", ":"), "ensure_ascii": False},
                                    {"indent": "\t", "sort_keys": True}])
def test_documents_of_other_programs(spark, tmp_path, layout):
    (tmp_path / "doc.json").write_text(json.dumps(PARAMETERS, **layout), encoding="utf-8-sig")
    assert _document_rows(spark, tmp_path / "doc.json") == [
        ("item", 1, " a, b ", "toys", 3.5, 0.1, 1.0), ("item", 2, "\U0001f600", "toys", None, 0.1, 6.0),
        ("supplier", 7, 'Søren & "Co"', None, None, 0.25, 2.0)]


@pytest.mark.parametrize("damage", [
    lambda t: t[:-20], lambda t: t + t, lambda t: t + "x", lambda t: "", lambda t: "{}", lambda t: f"[{t}]", lambda t: t.replace("3.5", '"dear"'),
    lambda t: t.replace('"7"', '"seven"'), lambda t: t.replace('"items"', '"goods"', 1), lambda t: t.replace("0.25", "0.25,")])
def test_malformed_documents_are_errors(spark, tmp_path, damage):
    for indent in (None, 4):
        (tmp_path / "doc.json").write_text(damage(json.dumps(PARAMETERS, indent=indent)))
        with pytest.raises(Exception, match="(?i)malformed|no parameter document"):
            _document_rows(spark, tmp_path / "doc.json")


def test_damaged_written_documents_are_errors(spark, small_dir, tmp_path):
    write_config(read_table(spark, small_dir, "products"), read_table(spark, small_dir, "supplier_master"), str(tmp_path / "doc"))
    lines = [line for p in sorted((tmp_path / "doc").glob("part-*")) for line in p.read_text().splitlines()]
    for damaged in (lines[:-1], lines[:-2], [*lines[:5], lines[5][:-9], *lines[6:]], [*lines, "}"]):
        (tmp_path / "cut.json").write_text("\n".join(damaged))
        with pytest.raises(Exception, match="(?i)malformed"):
            _document_rows(spark, tmp_path / "cut.json")
