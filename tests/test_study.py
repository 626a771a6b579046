"""Comparators, codelist changes, the limit audit and risk sensitivity on small hand-built rows with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from cohortlab.plans import biomarkers as B
from cohortlab.plans import codelists as CL
from cohortlab.plans import comparators as CO

D = dt.date
PEOPLE = "patid long, gender int, prac_region int, dob date, regstartdate date, gp_end_date date, death_date date"


@pytest.mark.parametrize("part_rows", [1000, 2])
def test_comparators_are_the_closest_who_fit(spark, part_rows):
    born, start, end = D(1950, 1, 1), D(2000, 1, 1), D(2024, 1, 1)
    near = lambda n: born + dt.timedelta(days=n)
    people = spark.createDataFrame([
        (1, 1, 1, born, start, end, None),               # the case
        (2, 1, 1, near(730), start, end, None),          # just close enough
        (3, 1, 1, near(-731), start, end, None),         # too old
        (4, 1, 1, near(-3), D(2000, 1, 9), end, None),
        (5, 1, 1, near(3), D(1999, 12, 31), end, None),  # as close in age as 4, closer in registration
        (6, 2, 1, born, start, end, None),               # other sex
        (7, 1, None, born, start, end, None),            # no region
        (8, 1, 1, born, start, end, D(2019, 12, 31)),    # dead before the match date
        (9, 1, 1, born, start, end, D(2020, 1, 1)),
        (10, 1, 1, near(1), start, end, None),           # CKD later, so a comparator until then
        (11, 1, 1, born, start, end, None),              # CKD already
        (12, 1, 1, born, None, end, None)], PEOPLE)
    cohort = spark.createDataFrame([(1, D(2020, 1, 1)), (10, D(2024, 1, 2)), (11, D(1999, 1, 1))], "patid long, first_ckd_date date")
    rows = CO.matched_comparators(people, cohort, part_rows).orderBy("match_rank").collect()
    assert [(r.case_patid, r.match_rank, r.comparator_patid, r.dob_distance) for r in rows] == [
        (1, 1, 9, 0), (1, 2, 10, 1), (1, 3, 5, 3), (1, 4, 4, 3)]
    assert rows[0].match_date == D(2020, 1, 1)


def test_a_removed_code_loses_nobody_whom_another_still_matches(spark):
    codes = spark.createDataFrame([
        ("old", "stroke", "icd10", "I63"), ("old", "stroke", "icd10", "I64"), ("new", "stroke", "icd10", "I6"),
        ("old", "gone", "medcode", "7"), ("new", "fresh", "medcode", "8")], "version string, feature string, system string, code string")
    hospital = spark.createDataFrame([(1, "i63.9"), (2, "I61"), (3, "K10")], "patid long, ICD string")
    gp = spark.createDataFrame([(1, 7), (1, 7), (2, 8)], "patid long, medcodeid long")
    rows = CL.version_impact(codes, {"icd10": (hospital, "ICD"), "medcode": (gp, "medcodeid")}, "old", "new").collect()
    assert {r.feature: tuple(r)[2:] for r in rows} == {
        "stroke": (2, 1, 1, 2, 1, 2, 1, 0), "gone": (1, 0, 0, 1, 1, 0, 0, 1), "fresh": (0, 1, 1, 0, 0, 1, 1, 0)}


def test_each_reading_gets_its_first_outcome(spark):
    day = D(2020, 1, 1)
    readings = spark.createDataFrame([
        (1, day, "creatinine_blood", None, 142), (1, day, "creatinine_blood", 5.0, 218), (1, day, "creatinine_blood", 80.0, 218),
        (1, day, "creatinine_blood", 80.0, None), (1, day, "creatinine_blood", 90.0, 142), (1, None, "bmi", 25.0, 9),
        (2, day, "bmi", 25.0, 9)], "patid long, obsdate date, biomarker string, testvalue double, numunitid int")
    valid = spark.createDataFrame([(1, D(1950, 1, 1), D(2024, 1, 1))], "patid long, min_dob date, gp_end_date date")
    limits = spark.createDataFrame([("creatinine_blood", 20.0, 2500.0)], "biomarker string, lo double, hi double")
    units = spark.createDataFrame([("creatinine_blood", 142), ("creatinine_blood", None)], "biomarker string, numunitid int")
    rows = sorted((r.patid, r.outcome, r.readings, r.value_sum) for r in B.audited_days(readings, valid, limits, units).collect())
    assert rows == [(1, "kept", 2, 170.0), (1, "no_value", 1, None), (1, "out_of_range", 1, 5.0), (1, "outside_follow_up", 1, 25.0),
                    (1, "wrong_unit", 1, 80.0), (2, "outside_follow_up", 1, 25.0)]
