"""Periods of treatment from single prescriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import config as C
from cohortlab.operators.sequences import merged_periods
from cohortlab.plans.history import MEDICATION_EVENTS_SQL

# Uncovered days in a row that don't end a period.
GRACE_DAYS = 60


def treatment_periods(prescriptions: DataFrame, days: int = C.BP_RECENT_DAYS, grace: int = GRACE_DAYS) -> DataFrame:
    """Unbroken periods of treatment per patient and drug group.

    A prescription covers its issue date and the ``days`` after it.
    ``prescriptions`` has at most one row per patient, group and day, so a
    patient's rows are bounded by the days of follow-up.
    """
    covered = prescriptions.withColumn("_until", F.date_add("issuedate", days))
    return merged_periods(covered, ["patid", "drug_group"], "issuedate", "_until", grace).select(
        "patid", "drug_group", "period_start", "period_end", F.col("ranges").alias("prescriptions"), "covered_days")


# The same, each covered day listed and counted, as plain SQL.
TREATMENT_PERIODS_SQL = f"""
WITH m AS ({MEDICATION_EVENTS_SQL}),
d AS (SELECT DISTINCT patid, drug_group, CAST(issuedate + CAST(k AS INTEGER) AS DATE) AS day
      FROM m, (SELECT unnest(range(0, {C.BP_RECENT_DAYS + 1})) AS k)),
s AS (SELECT *, SUM(first) OVER (PARTITION BY patid, drug_group ORDER BY day) AS period FROM (
      SELECT *, CASE WHEN day - LAG(day) OVER (PARTITION BY patid, drug_group ORDER BY day) <= {GRACE_DAYS + 1} THEN 0 ELSE 1 END AS first FROM d)),
p AS (SELECT patid, drug_group, MIN(day) AS period_start, MAX(day) AS period_end, CAST(COUNT(*) AS INTEGER) AS covered_days
      FROM s GROUP BY patid, drug_group, period)
SELECT p.patid, p.drug_group, period_start, period_end, COUNT(*) AS prescriptions, covered_days
FROM p JOIN m ON p.patid = m.patid AND p.drug_group = m.drug_group AND m.issuedate BETWEEN period_start AND period_end
GROUP BY ALL
"""
