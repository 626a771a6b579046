"""Matched comparators: patients without CKD of the same sex, region and age as each new CKD patient.

Candidates are dealt by sex, region and block of birth dates, and crowded
blocks are split into parts, their cases as well as their candidates.  A case
looks into its own block and the two beside it, takes its best candidates from
every part, and keeps the best of those.  No step holds more than one part of
each, and pairs are never listed in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.plans.cohorts import CKD_COHORT_SQL
from cohortlab.plans.demographics import DEMOGRAPHICS_SQL

COMPARATORS = 4
MAX_DOB_DAYS = 730
# Cases and candidates that one task compares at a time.
PART_ROWS = 500_000
# Stands for a death or first CKD date that has not come: no real date is as late.
NEVER = 2**31 - 1

CELL = ["gender", "prac_region", "block"]
PAIR_SCHEMA = "case_patid bigint, comparator_patid bigint, match_day int, dob_distance int, start_distance int"


def block_of(day: F.Column) -> F.Column:
    return F.floor(day / F.lit(MAX_DOB_DAYS)).cast("int")


def best_of_part(cases: pd.DataFrame, people: pd.DataFrame) -> pd.DataFrame:
    """The best candidates of one part for each case.

    With the candidates in order of birth, those close to a case stand
    together; the stretch around it is widened until it holds enough.
    """
    people = people.sort_values("dob")
    dob, start, end, death, ckd, patid = (people[c].to_numpy() for c in ("dob", "start", "end", "death", "ckd", "patid"))
    found = []
    for case in cases.itertuples(index=False):
        width = 0
        while True:
            lo, hi = np.searchsorted(dob, case.dob - width), np.searchsorted(dob, case.dob + width, side="right")
            near = slice(lo, hi)
            fits = lo + np.flatnonzero((start[near] <= case.match_day) & (end[near] >= case.match_day)
                                       & (death[near] >= case.match_day) & (ckd[near] > case.match_day))
            if len(fits) >= COMPARATORS or width == MAX_DOB_DAYS:
                break
            width = min(2 * width + 1, MAX_DOB_DAYS)
        dob_distance, start_distance = np.abs(dob[fits] - case.dob), np.abs(start[fits] - case.start)
        for i in np.lexsort((patid[fits], start_distance, dob_distance))[:COMPARATORS]:
            found.append((case.patid, patid[fits[i]], case.match_day, dob_distance[i], start_distance[i]))
    return pd.DataFrame(found, columns=["case_patid", "comparator_patid", "match_day", "dob_distance", "start_distance"])


def matched_comparators(people: DataFrame, cohort: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Up to four comparators per new CKD patient, the closest in birth date first.

    ``people`` has one demographics row per patient, ``cohort`` the first CKD
    dates.  A comparator has the same sex and region, is born at most 730 days
    apart, and on the case's first CKD date is registered, alive and without
    CKD.  Ties go to the closest registration date, then the lowest patid.
    """
    day = F.unix_date
    known = (people.dropna(subset=["gender", "prac_region", "dob", "regstartdate", "gp_end_date"])
             .join(cohort.select("patid", "first_ckd_date"), "patid", "left")
             .select("patid", "gender", "prac_region", day("dob").alias("dob"), day("regstartdate").alias("start"),
                     day("gp_end_date").alias("end"), F.coalesce(day("death_date"), F.lit(NEVER)).alias("death"),
                     F.coalesce(day("first_ckd_date"), F.lit(NEVER)).alias("ckd"))
             .withColumn("block", block_of(F.col("dob"))))
    part_of = lambda count: F.pmod(F.xxhash64("patid"), F.col(count)).cast("int")
    every_part = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    counted = lambda rows, name: rows.groupBy(*CELL).agg(F.ceil(F.count(F.lit(1)) / F.lit(part_rows)).cast("int").alias(name))
    own = F.col("block")
    cases = (known.filter(F.col("ckd").between(F.col("start"), F.col("end")))
             .select("patid", "gender", "prac_region", "dob", "start", F.col("ckd").alias("match_day"),
                     F.explode(F.array(own - 1, own, own + 1)).alias("block")))
    parts = counted(known, "parts").join(counted(cases, "case_parts"), CELL)
    cases = cases.join(parts, CELL).withColumn("case_part", part_of("case_parts")).withColumn("part", every_part("parts"))
    candidates = known.join(parts, CELL).withColumn("part", part_of("parts")).withColumn("case_part", every_part("case_parts"))
    # Both sides come from the same rows; toDF gives one of them columns of its own, which cogroup needs.
    candidates = candidates.toDF(*candidates.columns)
    best = (cases.groupBy(*CELL, "part", "case_part").cogroup(candidates.groupBy(*CELL, "part", "case_part"))
            .applyInPandas(best_of_part, PAIR_SCHEMA))
    order = Window.partitionBy("case_patid").orderBy("dob_distance", "start_distance", "comparator_patid")
    return (best.withColumn("match_rank", F.row_number().over(order)).filter(F.col("match_rank") <= COMPARATORS)
            .select("case_patid", "match_rank", "comparator_patid", F.date_from_unix_date("match_day").alias("match_date"),
                    "dob_distance"))


# Comparators ranked over all pairs of case and candidate, as plain SQL.
MATCHED_COMPARATORS_SQL = f"""
WITH p AS ({DEMOGRAPHICS_SQL}), c AS ({CKD_COHORT_SQL}),
k AS (SELECT * FROM c WHERE regstartdate <= first_ckd_date AND first_ckd_date <= gp_end_date),
pairs AS (
  SELECT k.patid AS case_patid, p.patid AS comparator_patid, k.first_ckd_date AS match_date,
    CAST(abs(date_diff('day', k.dob, p.dob)) AS INTEGER) AS dob_distance,
    ROW_NUMBER() OVER (PARTITION BY k.patid ORDER BY abs(date_diff('day', k.dob, p.dob)),
                       abs(date_diff('day', k.regstartdate, p.regstartdate)), p.patid) AS match_rank
  FROM k JOIN p ON k.gender = p.gender AND k.prac_region = p.prac_region AND k.patid <> p.patid
    AND abs(date_diff('day', k.dob, p.dob)) <= {MAX_DOB_DAYS}
    AND p.regstartdate <= k.first_ckd_date AND k.first_ckd_date <= p.gp_end_date
    AND (p.death_date IS NULL OR p.death_date >= k.first_ckd_date)
  LEFT JOIN c ON p.patid = c.patid WHERE c.patid IS NULL OR c.first_ckd_date > k.first_ckd_date
)
SELECT case_patid, match_rank, comparator_patid, match_date, dob_distance FROM pairs WHERE match_rank <= {COMPARATORS}
"""
