"""Keep coded events inside each patient's usable follow-up.

Every rule needs the patient's ``valid_dates`` row (earliest possible birth
date ``min_dob`` and end of GP follow-up ``gp_end_date``), so the events are
joined to it once on ``patid`` and then filtered by a per-row predicate:

* ``gp``: ``min_dob <= date <= gp_end_date``; a NULL end drops the row.
* ``history``: hospital rows, ``min_dob <= date <= 2023-03-31`` whatever the
  GP end is (hospital data is complete to that date).
* ``staging``: hospital rows used for coded stage 5,
  ``min_dob <= date <= gp_end_date``, unbounded when the end is NULL.

NULL dates and patients without a ``valid_dates`` row always drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.config import HES_END_DATE
from cohortlab.functions.expressions import date_lit
from cohortlab.operators.joins import per_patient

RULES = ("gp", "history", "staging")


def rule_predicate(rule: str | Column, date: Column) -> Column:
    """Predicate of a follow-up rule; ``rule`` may be a literal or a column."""
    lo = F.col("min_dob") <= date
    gp = lo & (date <= F.col("gp_end_date"))
    history = lo & (date <= date_lit(HES_END_DATE))
    staging = lo & (F.col("gp_end_date").isNull() | (date <= F.col("gp_end_date")))
    if isinstance(rule, str):
        return {"gp": gp, "history": history, "staging": staging}[rule] & date.isNotNull()
    return (F.when(rule == "gp", gp).when(rule == "history", history)
            .when(rule == "staging", staging).otherwise(F.lit(False)) & date.isNotNull())


def within_follow_up(events: DataFrame, valid_dates: DataFrame, date_col: str,
                     rule: str | Column = "gp") -> DataFrame:
    """Events kept by ``rule``; the ``valid_dates`` columns are not kept."""
    vd = valid_dates.select("patid", "min_dob", "gp_end_date")
    out = (events.filter(F.col(date_col).isNotNull())
           .join(per_patient(vd), "patid", "inner")
           .filter(rule_predicate(rule, F.col(date_col))))
    return out.drop("min_dob", "gp_end_date")
