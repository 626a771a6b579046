"""Stored stages, reruns, merges, ingest, loaders and the streaming series."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlab.plans import biomarkers as B
from cohortlab.plans import cohorts as K
from cohortlab.plans.refresh import merge_into_store
from cohortlab.sources.extract import Extract
from cohortlab.sources.ingest import SchemaMismatch, ingest_extract
from cohortlab.sources.loaders import load_area_lookups, load_codelists
from cohortlab.sources.schemas import SCHEMAS
from cohortlab.sources.store import Store
from cohortlab.streaming.incremental import IncrementalSeries
from row_sets import same_rows

D = dt.date


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_staged_rerun_after_partial_run_equals_clean_run(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    work = tempfile.mkdtemp(prefix="rerun-")
    store = Store(spark, f"{work}/store")
    # First run stops after the clean series: that stage is committed ...
    first = Extract(spark, root, store=store, reuse=True)
    committed = B.clean_biomarkers(first)
    committed_files = set(committed.inputFiles())
    # ... and it left a half-written eGFR stage and a stage made from other inputs.
    spark.range(3).write.parquet(f"{store.root}/egfr_series/unfinished/run-1")
    spark.range(3).write.parquet(f"{store.root}/ckd_cohort/otherinputs/run-1")
    store._write_record(f"{store.root}/ckd_cohort/otherinputs/run-1.commit",
                        {"stage": "ckd_cohort", "fingerprint": "otherinputs", "run": "run-1",
                         "path": f"{store.root}/ckd_cohort/otherinputs/run-1", "format": "parquet",
                         "partition_by": []})

    rerun_ex = Extract(spark, root, store=store, reuse=True)
    rerun = K.ckd_cohort(rerun_ex)
    assert set(B.clean_biomarkers(rerun_ex).inputFiles()) == committed_files   # reused, not recomputed
    clean = K.ckd_cohort(Extract(spark, root, store=Store(spark, f"{work}/fresh")))
    assert rerun.columns == clean.columns
    ok, why = same_rows(rows(rerun), rows(clean))
    assert ok, why
    again = K.ckd_cohort(Extract(spark, root, store=store, reuse=True))
    ok, why = same_rows(rows(again), rows(clean))
    assert ok, why


def test_latest_commit_wins_within_one_clock_tick(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="versions-"))
    for i in range(1, 6):
        store.write("t", "current", spark.createDataFrame([(i,)], "v int"))
        rec = store.committed("t", "current")
        assert rec["seq"] == i
        assert [r[0] for r in store.read(rec).collect()] == [i]


def test_merge_upserts_deletes_and_is_idempotent(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="merge-"))
    schema = "patid long, a string, b int"
    old = spark.createDataFrame([(1, "x", 1), (2, "y", 2), (3, "z", None)], schema)
    new = spark.createDataFrame([(1, "x", 1), (2, "Y", 2), (4, "w", 4)], schema)
    merged, counts = merge_into_store(store, "t", new, "patid", initial=old)
    assert sorted(rows(merged)) == [(1, "x", 1), (2, "Y", 2), (4, "w", 4)]
    assert dict(rows(counts)) == {"insert": 1, "update": 1, "unchanged": 1, "delete": 1}
    merged2, counts2 = merge_into_store(store, "t", new, "patid")
    assert sorted(rows(merged2)) == sorted(rows(merged))
    assert dict(rows(counts2)) == {"unchanged": 3}


def _write(spark, df, path):
    df.write.parquet(path)


def test_ingest_outcomes_and_schema_check(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    patient = spark.createDataFrame([(1, 20001, 1, 1950, None, D(2000, 1, 1), None, 1, 3),
                                     (2, 20001, 2, 1960, None, D(2000, 1, 1), None, 1, 3),
                                     (1, 20001, 1, 1950, None, D(2000, 1, 1), None, 1, 3)], SCHEMAS["patient"])  # listed twice
    _write(spark, patient, f"{root}/patient.parquet")
    obs = spark.createDataFrame([
        (1, D(2020, 1, 1), D(2020, 1, 1), 5, 1.0, None),
        (1, D(2020, 1, 1), D(2020, 1, 1), 5, 1.0, None),      # repeated row: both accepted
        (1, None, D(2020, 1, 1), 5, None, None),              # no event date
        (9, D(2020, 1, 1), D(2020, 1, 1), 5, None, None),     # unknown patient
        (9, None, D(2020, 1, 1), 5, None, None),              # both: null_date wins
    ], SCHEMAS["observation"])
    _write(spark, obs, f"{root}/observation.parquet")
    store = Store(spark, tempfile.mkdtemp(prefix="ingest-store-"))
    got = sorted(rows(ingest_extract(spark, root, store=store, tables=["patient", "observation"])))
    assert got == [("observation", "accepted", 2), ("observation", "null_date", 2),
                   ("observation", "unknown_patient", 1), ("patient", "accepted", 3)]

    bad = tempfile.mkdtemp(prefix="ingest-bad-")
    patient.withColumn("patid", F.col("patid").cast("string")).write.parquet(f"{bad}/patient.parquet")
    with pytest.raises(SchemaMismatch):
        ingest_extract(spark, bad, store=store, tables=["patient"])


def test_codelist_and_area_loaders(spark):
    root = tempfile.mkdtemp(prefix="lists-")
    os.makedirs(f"{root}/medcode")
    with open(f"{root}/medcode/bmi.tsv", "w") as f:
        f.write("MedCodeId\tcategory\n0123\t\n456 \tx\n")
    with open(f"{root}/medcode/sbp.txt", "w") as f:
        f.write("MedCodeId\tcategory\n789\t\n")
    got = sorted(rows(load_codelists(spark, {"medcode": f"{root}/medcode"}, "v9")))
    assert got == [("v9", "bmi", "medcode", "0123", None), ("v9", "bmi", "medcode", "456", "x"),
                   ("v9", "sbp", "medcode", "789", None)]

    with open(f"{root}/imd.csv", "w") as f:
        f.write('"LSOA code (2011)",Index of Multiple Deprivation (IMD) Decile\nE01,3\nE02, 7\nE03,n/a\n')
    with open(f"{root}/tds.csv", "w") as f:
        f.write("GEO_CODE,TDS\nE01,-1.5\nE02,2.25\n")
    imd, tds = load_area_lookups(spark, f"{root}/imd.csv", f"{root}/tds.csv")
    assert sorted(rows(imd)) == [("E01", 3), ("E02", 7), ("E03", None)]
    assert sorted(rows(tds)) == [("E01", -1.5), ("E02", 2.25)]


def test_streaming_series_matches_batch_and_survives_restart(spark):
    codes = spark.createDataFrame([("2024-06-01", "sbp", "medcode", "10", None),
                                   ("2024-06-01", "hba1c", "medcode", "20", None)],
                                  "version string, feature string, system string, code string, category string")
    valid = spark.createDataFrame([(1, D(1950, 1, 1), D(2024, 1, 1)), (2, D(1950, 1, 1), None)],
                                  SCHEMAS["valid_dates"])
    waves = [
        [(1, D(2020, 1, 1), D(2020, 1, 1), 10, 120.0, None), (1, D(2020, 1, 1), D(2020, 1, 1), 20, 7.0, None)],
        [(1, D(2020, 2, 1), D(2020, 2, 1), 10, 130.0, None), (2, D(2020, 2, 1), D(2020, 2, 1), 10, 99.0, None)],
        # a late row for an earlier day, entered years later
        [(1, D(2020, 1, 1), D(2023, 5, 1), 10, 140.0, None), (1, None, D(2023, 5, 1), 10, 1.0, None)],
    ]
    src = tempfile.mkdtemp(prefix="arrivals-")
    store = Store(spark, tempfile.mkdtemp(prefix="stream-store-"))
    inc = IncrementalSeries(spark, store, codes, name="s")
    seen = []
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, SCHEMAS["observation"]).write.mode("append").parquet(src)
        seen += wave
        inc.run(src, files_per_batch=1)
        if i == 1:
            inc.run(src, files_per_batch=1)          # a restart with nothing new changes nothing
        got = inc.series(valid)
        want = B.clean_series(spark.createDataFrame(seen, SCHEMAS["observation"]), codes, valid)
        ok, why = same_rows(rows(got), rows(want), places=9)
        assert ok, f"after wave {i}: {why}"
    # a new reader over the same checkpoint resumes after the last batch
    again = IncrementalSeries(spark, store, codes, name="s")
    again.run(src)
    ok, why = same_rows(rows(again.series(valid)), rows(want), places=9)
    assert ok, why


def test_many_small_batches_rewrite_the_series_once_and_none_is_lost(spark, monkeypatch):
    codes = spark.createDataFrame([("2024-06-01", "sbp", "medcode", "10", None)],
                                  "version string, feature string, system string, code string, category string")
    valid = spark.createDataFrame([(1, D(1950, 1, 1), D(2024, 1, 1))], SCHEMAS["valid_dates"])
    src = tempfile.mkdtemp(prefix="arrivals-")
    store = Store(spark, tempfile.mkdtemp(prefix="stream-store-"))
    arrive = lambda *values: [spark.createDataFrame([(1, D(2020, 1, 1), D(2020, 1, 1), 10, v, None)], SCHEMAS["observation"])
                              .coalesce(1).write.mode("append").parquet(src) for v in values]
    series = lambda: IncrementalSeries(spark, store, codes, name="s", buckets=2)
    arrive(100.0, 110.0, 120.0)
    (first := series()).run(src, files_per_batch=1)
    assert len(store._complete_records("s_days", "buckets")) == 1
    assert rows(first.series(valid)) == [(1, "sbp", D(2020, 1, 1), 110.0)]
    # This run stops after its batches, before they are in the stored series; the next one adds them.
    arrive(130.0, 140.0)
    stopped = series()
    monkeypatch.setattr(stopped, "_add_batches", lambda: None)
    stopped.run(src, files_per_batch=1)
    (last := series()).run(src, files_per_batch=1)
    assert len(store._complete_records("s_days", "buckets")) == 2
    assert rows(last.series(valid)) == [(1, "sbp", D(2020, 1, 1), 120.0)]
