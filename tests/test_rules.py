"""Cleaning limits, accepted units and stored stages across runs with different rules."""

from __future__ import annotations

from cohortlab import jobs
from cohortlab.plans.biomarkers import apply_limits
from cohortlab.plans.demographics import townsend_by_decile
from cohortlab.sources.extract import Extract
from cohortlab.plans import biomarkers as B
from cohortlab.plans import history as H


def test_limits_and_units(spark):
    series = spark.createDataFrame(
        [("sbp", 120.0, 1), ("sbp", 900.0, 1), ("sbp", 121.0, 2), ("sbp", 122.0, None), ("bmi", 25.0, None), ("bmi", 26.0, 3),
         ("height", 1.7, 9)], "biomarker string, testvalue double, numunitid int")
    limits = spark.createDataFrame([("sbp", 20.0, 300.0)], "biomarker string, lo double, hi double")
    units = spark.createDataFrame([("sbp", 1), ("sbp", None), ("bmi", 3)], "biomarker string, numunitid int")
    kept = {r.testvalue for r in apply_limits(series, limits, units).collect()}
    assert kept == {120.0, 122.0, 26.0, 1.7}


def test_changed_limits_get_fresh_stages(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    limits = spark.createDataFrame([("creatinine_blood", 70.0, 72.0)], "biomarker string, lo double, hi double")
    narrow = B.egfr_series(Extract(spark, root, reuse=True, limits=limits)).count()
    assert B.egfr_series(Extract(spark, root, reuse=True)).count() > narrow


def test_townsend_median_is_over_areas_with_a_score(spark):
    imd = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1), ("d", 2)], "lsoa_2011 string, imd_decile int")
    scores = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("d", -3.0), ("e", 9.0)], "lsoa_2011 string, tds_2011 double")
    patients = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "patid long, imd_decile int")
    found = {r.patid: r.tds_2011 for r in townsend_by_decile(patients, imd, scores).collect()}
    assert found == {1: 1.5, 2: -3.0}


def test_the_snapshot_reads_observations_twice(spark, data_dir, monkeypatch):
    read = []
    table = Extract.table
    monkeypatch.setattr(Extract, "table", lambda self, name: (read.append(name), table(self, name))[1])
    jobs.ckd_snapshot_export(spark, f"{data_dir}/sf0.001")
    assert read.count("observation") == 2  # once for all codelists, once for birth dates


def test_records_matched_once_give_the_same_events(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    once, raw = (H.comorbidity_events(Extract(spark, root, match_once=m)) for m in (True, False))
    assert once.exceptAll(raw).isEmpty() and raw.exceptAll(once).isEmpty()
