"""Tables of patients are shuffled, however small Spark takes their files for."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from cohortlab import config as C
from cohortlab.operators import joins
from cohortlab.operators.asof import nearest_readings
from cohortlab.operators.followup import within_follow_up
from cohortlab.plans.biomarkers import clean_series
from cohortlab.plans.demographics import impute_birth_dates
from cohortlab.plans.history import prescription_events

DAY = dt.date(2010, 1, 1)


@pytest.fixture(scope="module")
def stored(spark):
    """Made-up patients in a file far below the size up to which Spark broadcasts."""
    folder = tempfile.mkdtemp(prefix="joins-")
    days = [f"DATE '2010-01-01' AS {c}" for c in [*C.STAGES, "min_dob", "gp_end_date", "regstartdate", "death_date", "date", "first_ckd_date"]]
    spark.range(50).selectExpr("id AS patid", *days).write.parquet(f"{folder}/patients")
    return spark.read.parquet(f"{folder}/patients")


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_follow_up_dates_are_not_broadcast(stored, capsys):
    kept = within_follow_up(stored.select("patid", "date"), stored, "date")
    assert "SortMergeJoin" in (p := plan(kept, capsys)) and "Broadcast" not in p
    assert kept.count() == 50


def test_prescriptions_get_more_partitions_when_there_are_more_of_them(spark, stored, monkeypatch):
    monkeypatch.setattr(joins, "PARTITION_ROWS", 5)
    codes = spark.createDataFrame([("beta_blockers", "prodcode", "7", None)], "feature string, system string, code string, category string")
    issues = stored.selectExpr("patid", "date AS issuedate", "7L AS prodcodeid")
    events = prescription_events(issues, codes, stored, ["beta_blockers"])
    assert events.rdd.getNumPartitions() == 10
    assert events.count() == 50


def test_readings_are_shuffled_once_into_partitions_of_bounded_size(spark, stored, monkeypatch, capsys):
    monkeypatch.setattr(joins, "PARTITION_ROWS", 5)
    codes = spark.createDataFrame([("sbp", "medcode", "7", None)], "feature string, system string, code string, category string")
    readings = stored.selectExpr("patid", "date AS obsdate", "7L AS medcodeid", "120D AS testvalue", "1 AS numunitid")
    series = clean_series(readings, codes, stored)
    assert plan(series, capsys).count("Exchange hashpartitioning(patid") == 2  # readings and follow-up dates
    assert series.rdd.getNumPartitions() == 10
    assert [tuple(r)[1:] for r in series.distinct().orderBy("patid").collect()] == [("sbp", DAY, 120.0)] * 50


def test_birth_dates_are_found_without_sorting_observations(stored, capsys):
    patients = stored.selectExpr("patid", "2000 AS yob", "1 AS mob", "regstartdate")
    born = impute_birth_dates(patients, stored.selectExpr("patid", "date AS obsdate"), stored)
    assert "ShuffledHashJoin" in (p := plan(born, capsys)) and "Broadcast" not in p
    assert [r.dob for r in born.collect()] == [dt.date(2000, 1, 15)] * 50


def test_readings_far_from_a_patients_dates_are_left_out_before_they_are_shuffled_by_day(stored, capsys):
    series = stored.selectExpr("patid", "'sbp' AS biomarker", "explode(array(date, date - 9, date - 999)) AS date", "120D AS value")
    nearest = nearest_readings(series, stored.selectExpr("patid", "date + 1 AS index_date"), ["sbp"], -30, 0)
    shuffles = [line for line in plan(nearest, capsys).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any(" date#" in line for line in shuffles)
    assert [(r.date, r.datediff) for r in nearest.collect()] == [(DAY, -1)] * 50
