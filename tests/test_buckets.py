"""Stored tables that change bucket by bucket: untouched files stay, and refreshes touch changed patients only."""

from __future__ import annotations

import os
import tempfile

from cohortlab.plans.refresh import merge_into_store
from cohortlab.sources.buckets import BucketedTable
from cohortlab.sources.store import Store, folder_states

SCHEMA = "patid long, v string"


def files(table):
    """Data files of each bucket with the time of their last change."""
    found = {}
    for k, folder in table.folders().items():
        path = f"{folder.removeprefix('file:')}/bucket={k}"
        found[k] = {f: os.stat(f"{path}/{f}").st_mtime_ns for f in os.listdir(path) if f.endswith(".parquet")}
    return found


def test_a_merge_leaves_untouched_buckets_as_they_are(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="buckets-"))
    old = [(k, f"v{k}") for k in range(200)]
    new = [r for r in old if r[0] != 17] + [(17, "changed")]
    table = BucketedTable(store, "t", "patid")
    table.create(spark.createDataFrame(old, SCHEMA), count=16)
    before, folders = files(table), table.folders()
    merged, counts = merge_into_store(store, "t", spark.createDataFrame(new, SCHEMA), "patid")
    assert sorted(map(tuple, merged.collect())) == sorted(new)
    assert {r.action: r.rows for r in counts.collect()} == {"update": 1, "unchanged": 199}
    moved = [k for k in folders if table.folders()[k] != folders[k]]
    assert len(folders) == 16 and len(moved) == 1
    assert {k: f for k, f in files(table).items() if k not in moved} == {k: f for k, f in before.items() if k not in moved}
    # The same again changes nothing at all; without any row left the table is empty.
    folders = table.folders()
    merge_into_store(store, "t", spark.createDataFrame(new, SCHEMA), "patid")
    assert table.folders() == folders
    assert merge_into_store(store, "t", spark.createDataFrame([], SCHEMA), "patid")[0].count() == 0 and table.folders() == {}


def test_a_job_that_dies_while_writing_leaves_the_table(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="buckets-"))
    table = BucketedTable(store, "t", "patid")
    table.create(spark.createDataFrame([(1, "a")], SCHEMA))
    spark.createDataFrame([(1, "half", 0)], SCHEMA + ", bucket int").write.partitionBy("bucket").parquet(f"{store.root}/t/buckets/unfinished")
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]


def test_replaced_files_of_equal_size_are_noticed(spark):
    folder = tempfile.mkdtemp(prefix="state-")
    os.makedirs(f"{folder}/t.parquet/part=1")
    file = f"{folder}/t.parquet/part=1/x.parquet"
    states = []
    for text, time in (("abc", 1_000), ("abc", 1_000), ("xyz", 2_000)):
        with open(file, "w") as f:
            f.write(text)
        os.utime(file, (time, time))
        os.utime(f"{folder}/t.parquet", (5_000, 5_000))
        states.append(folder_states(spark, {"t": f"{folder}/t.parquet", "none": f"{folder}/none.parquet"}))
    assert states[0] == states[1] != states[2] and states[0]["none"] == []
