"""Cox regression on patients that stay in Spark, and how much CKD raises the rate of cardiovascular events."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import config as C
from cohortlab.functions.expressions import date_lit, years_between
from cohortlab.plans.cohorts import active_rule

HAZARD_START = _dt.date(2019, 3, 1)
HAZARD_END = _dt.date(2024, 3, 1)
HAZARD_TERMS = ("age", "male", "ckd")
MOST_STEPS = 50
#: Below this information per event a coefficient has no finite best value: the likelihood is flat towards infinity.
LEAST_INFORMATION = 1e-7


@dataclass
class CoxFit:
    """Result of a regression; without a single finite maximum there are no coefficients."""

    patients: int
    events: int
    coefficients: np.ndarray | None = None
    errors: np.ndarray | None = None


def _day_sums(rows: DataFrame, terms: Sequence[str], centre: np.ndarray, scale: np.ndarray, beta: np.ndarray) -> list[np.ndarray]:
    """Per day, latest first: events, their sums of the terms, and weights, first and second moments of all who leave."""
    x = [(F.col(t) - F.lit(float(m))) / F.lit(float(s)) for t, m, s in zip(terms, centre, scale)]
    weight = F.exp(sum((F.lit(float(b)) * v for b, v in zip(beta, x)), F.lit(0.0)))
    event, k = F.col("event").cast("int"), len(terms)
    sums = [F.sum(event), *[F.sum(event * v) for v in x], F.sum(weight), *[F.sum(weight * v) for v in x],
            *[F.sum(weight * x[i] * x[j]) for i in range(k) for j in range(k)]]
    days = rows.groupBy("day").agg(*[s.cast("double").alias(f"s{i}") for i, s in enumerate(sums)]).orderBy(F.desc("day")).collect()
    table = np.array([r[1:] for r in days], float)
    return np.split(table, [1, 1 + k, 2 + k, 2 + 2 * k], axis=1)


def cox_regression(rows: DataFrame, terms: Sequence[str]) -> CoxFit:
    """Fit a Cox model by Newton steps to (day, event, terms), one row per patient.

    Events on one day share that day's whole risk set (Breslow).  Each step is
    one aggregate per day of follow-up; only these sums, never patients, come to
    the driver.  ``rows`` is read once per step, so store it first.
    """
    moments = rows.agg(F.count(F.lit(1)), F.count_if("event"), *[F.avg(t) for t in terms], *[F.stddev_pop(t) for t in terms]).first()
    fit = CoxFit(moments[0], moments[1])
    k = len(terms)
    if not fit.events or not all(moments[2 + k:]):
        return fit
    centre, scale = np.array(moments[2:2 + k], float), np.array(moments[2 + k:], float)

    def derivatives(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        events, event_sums, weight, first, second = _day_sums(rows, terms, centre, scale, beta)
        weight, first, second = (np.cumsum(m, axis=0) for m in (weight, first, second))
        mean = first / weight
        spread = second / weight - (mean[:, :, None] * mean[:, None, :]).reshape(len(mean), -1)
        likelihood = float((event_sums @ beta).sum() - (events * np.log(weight)).sum())
        return likelihood, (event_sums - events * mean).sum(0), (events * spread).sum(0).reshape(k, k)

    beta = np.zeros(k)
    likelihood, gradient, information = derivatives(beta)
    for _ in range(MOST_STEPS):
        if np.linalg.eigvalsh(information)[0] < LEAST_INFORMATION * fit.events:
            return fit
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < 1e-10:
            fit.coefficients, fit.errors = beta / scale, np.sqrt(np.diag(np.linalg.inv(information))) / scale
            return fit
        for _ in range(30):
            found = derivatives(beta + step)
            if found[0] >= likelihood - 1e-9 * abs(likelihood):
                break
            step = step / 2
        beta = beta + step
        likelihood, gradient, information = found
    return fit


def cardiovascular_follow_up(people: DataFrame, cohort: DataFrame, events: DataFrame, start: _dt.date = HAZARD_START,
                             end: _dt.date = HAZARD_END) -> DataFrame:
    """Patients without cardiovascular disease on the start date, followed to their first event: day, event, age, male, ckd.

    Men and women who are registered and alive on the start date count.  They
    leave at the end of records, death, the end date or the event, which counts
    if it is on the last possible day.
    """
    first = (events.filter(F.col("condition").isin(C.RISK_CVD_CONDITIONS))
             .groupBy("patid").agg(F.min("date").alias("_event")))
    at_start = people.filter(F.col("gender").isin(1, 2) & active_rule(date_lit(start), None))
    last = F.least("gp_end_date", "death_date", date_lit(end))
    return (at_start.join(first, "patid", "left").filter(F.col("_event").isNull() | (F.col("_event") > date_lit(start)))
            .join(cohort.select("patid", "first_ckd_date"), "patid", "left")
            .select("patid", F.datediff(F.least(last, "_event"), date_lit(start)).alias("day"),
                    F.coalesce(F.col("_event") <= last, F.lit(False)).alias("event"),
                    years_between(date_lit(start), F.col("dob")).alias("age"), (F.col("gender") == 1).cast("int").alias("male"),
                    F.coalesce(F.col("first_ckd_date") <= date_lit(start), F.lit(False)).cast("int").alias("ckd")))


def hazard_table(rows: DataFrame, terms: Sequence[str] = HAZARD_TERMS) -> DataFrame:
    """Coefficient, hazard ratio and standard error per term; NULL if the data have no single best value."""
    fit = cox_regression(rows, terms)
    found = [(None, None, None)] * len(terms) if fit.coefficients is None else [
        (float(b), float(np.exp(b)), float(e)) for b, e in zip(fit.coefficients, fit.errors)]
    return rows.sparkSession.createDataFrame(
        [(t, *f, fit.patients, fit.events) for t, f in zip(terms, found)],
        "term string, coefficient double, hazard_ratio double, standard_error double, patients bigint, events bigint")
