"""Physical-plan checks: the scale-critical paths keep the intended shape."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from valuelens.operators import ranking
from valuelens.plans import quality as QP
from valuelens.plans import scoring as SP


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _only_slice_totals_in_one_task(plan: str) -> bool:
    """Whether every window without partition keys runs over one row per slice."""
    whole = [line for line in plan.splitlines() if re.search(r"Window \[.*windowspecdefinition\((?!.*\], \[.*\], \[)", line)]
    return bool(whole) and all("_vl_pid" in line for line in whole)


def test_positions_avoid_single_partition(spark):
    df = spark.range(0, 20000).select((F.col("id") % 7).alias("v"), F.col("id"))
    placed = ranking.with_position(df, [F.col("v").asc(), F.col("id").asc()], "p", partitions=6)
    assert _only_slice_totals_in_one_task(_plan(placed))


def test_scoring_stays_in_the_jvm(spark, tables_small):
    plan = _plan(SP.sql_rfm_scoring_from_tables(spark, tables_small, publish=False))
    for python_node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas"):
        assert python_node not in plan
    assert _only_slice_totals_in_one_task(plan)


def test_scans_are_pruned_and_filtered(spark, tables_small):
    plan = _plan(SP.rfm_metrics_from_tables(spark, tables_small))
    assert "PushedFilters: [IsNotNull(order_status)]" in plan
    assert "loaded_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
    report = _plan(QP.null_profile_from_tables(spark, tables_small))
    assert "file_name" not in report.split("ReadSchema:")[1].split("\n")[0]
