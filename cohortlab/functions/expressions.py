"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation.  Conditions are written so a NULL input gives a NULL result
unless a rule says otherwise.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab.config import DAYS_PER_YEAR


def recode(value: Column, mapping: dict) -> Column:
    """Map a value through a literal table; unmapped values and NULL give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), value)


def band(value: Column, cuts: Sequence[tuple[float, object]], top: object) -> Column:
    """Threshold banding: the label of the first cut with value < cut, else ``top``.

    NULL stays NULL.
    """
    expr = None
    for cut, label in cuts:
        cond = value < F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(value.isNotNull(), F.lit(top))


def years_between(later: Column, earlier: Column) -> Column:
    """Days between two dates divided by 365.25, as a double."""
    return F.datediff(later, earlier).cast("double") / F.lit(DAYS_PER_YEAR)


def date_lit(d: _dt.date) -> Column:
    return F.lit(d).cast("date")


def ckd_epi_2021(creatinine_umol: Column, female: Column, age_years: Column) -> Column:
    """Race-free CKD-EPI 2021 eGFR from blood creatinine in micromol/L.

    ``female`` is a boolean column; NULL sex, NULL or non-positive creatinine
    give NULL.  eGFR = 142 * min(s/k, 1)^a * max(s/k, 1)^-1.200 * 0.9938^age,
    times 1.012 for women, with s in mg/dL, k 0.7 / 0.9 and a -0.241 / -0.302
    for women / men.
    """
    s = creatinine_umol / F.lit(88.4)
    k = F.when(female, F.lit(0.7)).when(~female, F.lit(0.9))
    a = F.when(female, F.lit(-0.241)).when(~female, F.lit(-0.302))
    ratio = s / k
    value = (F.lit(142.0) * F.pow(F.least(ratio, F.lit(1.0)), a)
             * F.pow(F.greatest(ratio, F.lit(1.0)), F.lit(-1.200))
             * F.pow(F.lit(0.9938), age_years)
             * F.when(female, F.lit(1.012)).otherwise(F.lit(1.0)))
    return F.when(creatinine_umol.isNotNull() & (creatinine_umol > 0) & female.isNotNull()
                  & age_years.isNotNull(), value)


def any_flag(cols: Sequence[Column]) -> Column:
    """1 if any 0/1 flag is 1, else 0 (NULL counts as 0)."""
    return F.greatest(*[F.coalesce(c, F.lit(0)) for c in cols], F.lit(0)).cast("int")


def decimal_code(code: Column) -> Column:
    """A codelist code as a bigint if it is a canonical decimal integer, else NULL.

    Joining on the bigint is equivalent to comparing the event id written in
    decimal with the code text, and keeps the join key numeric.
    """
    return F.when(code.rlike(r"^(0|-?[1-9][0-9]*)$"), code.try_cast("bigint"))
