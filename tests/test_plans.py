"""Physical-plan properties the jobs rely on at scale: pushdown, pruning, shuffle counts."""

from __future__ import annotations

import re

from orderlens.plans import features as PF
from orderlens.plans.common import open_tables
from orderlens.plans import status as PS
from orderlens.session import ADVISORY_SIZE, FIRST_PARTITIONS, SHUFFLE_BYTES_A_TASK, bound_tasks


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_order_progress_shuffles_lines_once(spark, small_dir):
    plan = _formatted(PS.order_progress(spark, small_dir))
    exchanges = [line for line in plan.splitlines() if line.strip().startswith("Arguments: hashpartitioning")]
    assert len(exchanges) == 1, plan
    assert "order_id" in exchanges[0]


def _scan_lines(df, start: str) -> list[str]:
    return [line for line in _formatted(df).splitlines() if line.startswith(start)]


def test_order_progress_reads_four_columns(spark, small_dir):
    read, = _scan_lines(PS.order_progress(spark, small_dir), "ReadSchema")
    assert set(re.findall(r"(\w+):", read.split("struct<")[1])) == {
        "order_id", "order_item_id", "quantity", "fulfilled_quantity"}


def test_pair_backlog_reads_no_dates(spark, small_dir):
    for read in _scan_lines(PF.pair_backlog(spark, small_dir), "ReadSchema"):
        assert "fulfilled_date" not in read


def test_pair_features_count_lines_before_joining_features(spark, small_dir):
    plan = PF.pair_feature_frame(open_tables(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    above, counted = plan.split("Aggregate [item_id", 1)
    assert above.count("Join LeftOuter") == 3 and "order_item_id" not in above
    assert "count(1) AS n_lines" in counted.splitlines()[0] and "order_item_id" in counted


def test_shuffles_are_dealt_finely_enough_for_the_tables(spark, small_dir):
    before = {name: spark.conf.get(name, None) for name in (ADVISORY_SIZE, FIRST_PARTITIONS)}
    try:
        spark.conf.set(ADVISORY_SIZE, "64m")
        open_tables(spark, small_dir)
        assert int(spark.conf.get(ADVISORY_SIZE)) == SHUFFLE_BYTES_A_TASK
        bound_tasks(spark, 10_000 * SHUFFLE_BYTES_A_TASK)
        assert int(spark.conf.get(FIRST_PARTITIONS)) == 20_000
        spark.conf.set(ADVISORY_SIZE, "8m")
        bound_tasks(spark, 0)
        assert (spark.conf.get(ADVISORY_SIZE), spark.conf.get(FIRST_PARTITIONS)) == ("8m", "20000")
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
