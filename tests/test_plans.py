"""Physical plan checks: work stays in the JVM and scales with the data, not the grid.

* No Python evaluation nodes and no nested-loop or Cartesian joins.
* Each fact table is scanned once however many codelists or index dates a
  step handles, and scans read only the columns the step needs.
* Grid operators aggregate once per group; the index dates never multiply the
  rows before the aggregate.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from cohortlab import config as C
from cohortlab.operators.grid import grid_history, grid_nearest
from cohortlab.plans import biomarkers as B
from cohortlab.plans import history as H
from cohortlab.plans import snapshots as SN
from cohortlab.sources.extract import Extract

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def scans_of(text: str, table: str) -> list[str]:
    """The formatted Scan nodes (with their details) that read ``table``."""
    blocks = text.split("\n\n")
    return [b for b in blocks if b.lstrip().startswith("(") and "Scan parquet" in b and f"/{table}.parquet" in b]


def nodes(text: str) -> list[str]:
    """Names of the physical operators listed in a formatted plan."""
    return re.findall(r"^\(\d+\) (\w+)", text, re.M)


def assert_jvm_only(text: str) -> None:
    for node in PYTHON_NODES + PAIR_JOINS:
        assert node not in text, node


@pytest.fixture(scope="module")
def extract(spark, data_dir):
    return Extract(spark, f"{data_dir}/sf0.001")


def test_condition_events_scan_each_fact_table_once(extract):
    ex = extract
    lists = H.condition_codelists(ex.codes())
    events = H.coded_condition_events(ex.table("observation"), ex.table("hes_diagnosis"),
                                      ex.table("hes_procedure"), ex.table("valid_dates"), lists)
    text = plan_text(events)
    assert_jvm_only(text)
    for table in ("observation", "hes_diagnosis", "hes_procedure"):
        assert len(scans_of(text, table)) == 1, table
    obs = scans_of(text, "observation")[0]
    assert "enterdate" not in obs and "testvalue" not in obs
    assert "BroadcastHashJoin" in text


def test_clean_series_prunes_and_pushes_filters(extract):
    ex = extract
    text = plan_text(B.clean_series(ex.table("observation"), ex.codes(), ex.table("valid_dates")))
    assert_jvm_only(text)
    obs = scans_of(text, "observation")
    assert len(obs) == 1
    assert "enterdate" not in obs[0]
    assert "PushedFilters: [IsNotNull(testvalue), IsNotNull(obsdate)" in obs[0] or (
        "IsNotNull(testvalue)" in obs[0] and "IsNotNull(obsdate)" in obs[0])


def test_grid_operators_aggregate_once_whatever_the_grid(spark):
    rows = spark.createDataFrame([(1, "a", "2020-01-01"), (1, "a", "2021-06-01"), (2, "b", "2019-05-05")],
                                 "patid long, feature string, d string").withColumn("date", F.to_date("d"))
    for grid in (C.GRID_11, C.GRID_17):
        text = plan_text(grid_history(rows, ["patid", "feature"], "date", grid))
        assert_jvm_only(text)
        ops = nodes(text)
        assert ops.count("Exchange") == 1 and ops.count("Generate") == 1, ops
        # Operators are numbered from the scan up: the dates are expanded after the last aggregate.
        assert ops.index("Generate") > max(i for i, op in enumerate(ops) if op == "HashAggregate"), ops
        assert not any("Join" in op for op in ops), ops
    series = rows.withColumn("value", F.lit(1.0))
    text = plan_text(grid_nearest(series, ["patid", "feature"], "date", "value", C.GRID_17, -730, 7))
    ops = nodes(text)
    assert ops.count("Exchange") == 1, ops
    assert not any("Join" in op for op in ops), ops


def test_snapshot_plan_has_no_python_or_pair_joins(extract):
    text = plan_text(SN.ckd_snapshot(extract, C.GRID_11))
    assert_jvm_only(text)
