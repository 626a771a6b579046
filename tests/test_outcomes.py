"""Incidence, progression, survival and the risk score on small hand-built rows with known answers."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from cohortlab import config as C
from cohortlab.plans import history as H
from cohortlab.plans import outcomes as O

D = dt.date


def test_new_cases_count_once_and_end_the_time_at_risk(spark):
    people = spark.createDataFrame([
        (1, 1, D(1950, 5, 1), D(2000, 1, 1), D(2024, 1, 1), None),  # kidney disease on 1 January 2020
        (2, 1, D(1950, 5, 1), D(2021, 6, 1), D(2024, 1, 1), None),  # kidney disease before registration
        (3, 1, D(1950, 5, 1), None, D(2024, 1, 1), None),           # never registered
    ], "patid long, gender int, dob date, regstartdate date, gp_end_date date, death_date date")
    cohort = spark.createDataFrame([(1, D(2020, 1, 1)), (2, D(2021, 1, 1))], "patid long, first_ckd_date date")
    rows = {r["year"]: r for r in O.incidence(people, cohort).collect()}
    assert sorted(rows) == [2019, 2020]
    assert rows[2019]["new_cases"] == 0 and rows[2019]["person_years"] == pytest.approx(365 / 365.25)
    assert rows[2020]["new_cases"] == 1 and rows[2020]["person_years"] == pytest.approx(1 / 365.25)
    assert rows[2020]["age_band"] == 70 and rows[2020]["rate_per_1000"] == pytest.approx(365250)


def test_slope_and_confirmed_decline(spark):
    start = D(2015, 1, 1)
    day = lambda n: start + dt.timedelta(days=n)
    egfr = [(1, day(0), 60.0), (1, day(1461), 50.0), *((2, day(100 * k), v) for k, v in enumerate([60.0, 35.0, 50.0, 34.0, 30.0])),
            (3, day(0), 60.0), (3, day(5), 20.0), (4, day(0), 60.0), (4, day(-5), 90.0)]
    cohort = spark.createDataFrame([(k, start) for k in range(1, 5)], "patid long, first_ckd_date date")
    rows = {r["patid"]: r for r in O.progression(spark.createDataFrame(egfr, "patid long, date date, egfr double"), cohort).collect()}
    assert sorted(rows) == [1, 2, 3]  # the fourth has one reading since the start
    assert rows[1]["egfr_slope"] == pytest.approx(-2.5) and rows[1]["decline_date"] is None
    assert rows[2]["decline_date"] == day(300) and rows[2]["readings"] == 5
    assert rows[3]["decline_date"] is None  # a low last reading alone does not count


def test_survival_steps(spark):
    start = D(2024, 2, 22)  # eight days before the end of follow-up
    earlier = D(2020, 1, 1)
    cohort = spark.createDataFrame([
        (1, earlier, earlier + dt.timedelta(days=5)), (2, earlier, earlier + dt.timedelta(days=10)), (3, start, None),
        (4, earlier, earlier - dt.timedelta(days=1))], "patid long, first_ckd_date date, death_date date")
    onsets = spark.createDataFrame([(k, *(d if s in ("stage_3a", "stage_3b") else None for s in C.STAGES))
                                    for k, d in ((1, earlier), (2, earlier), (3, start), (4, earlier))],
                                   "patid long, " + ", ".join(f"{s} date" for s in C.STAGES))
    causes = spark.createDataFrame([(1, 1), (2, 0)], "patid long, cv_death_any_cause int")
    rows = [tuple(r) for r in O.survival(cohort, onsets, causes).orderBy("day").collect()]
    assert [r[:5] for r in rows] == [("stage_3b", 5, 3, 1, 1), ("stage_3b", 10, 1, 1, 0)]
    assert rows[0][5] == pytest.approx(2 / 3) and rows[1][5] == 0


def test_combination_products_count_in_both_classes(spark):
    day = D(2020, 1, 1)
    issues = spark.createDataFrame([(1, day, "MFN", "DPP4"), (1, day, "INS", None), (2, None, "SU", None), (3, day, "other", None)],
                                   "patid long, issuedate date, drug_class_1 string, drug_class_2 string")
    assert sorted(tuple(r) for r in H.drug_class_events(issues).collect()) == [
        (1, "DPP4", day), (1, "MFN", day), (1, "insulin", day)]
