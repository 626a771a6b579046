"""Which patients' records differ between two extracts, without joining or sorting the records themselves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.sources.extract import Extract

# All tables with rows of single patients.
PATIENT_TABLES = ["patient", "valid_dates", "observation", "drug_issue", "hes_diagnosis", "hes_procedure", "hes_patient",
                  "patient_imd", "death", "diabetes_cohort", "glucose_issue"]


def changed_rows(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Patients whose rows differ between two versions of a table: patid, change, earlier_rows, later_rows.

    Every row adds its hash to the patient's sum, and an earlier one takes it
    away again, so equal rows cancel out in any order, and repeats only as often
    as they occur in both.  NULLs are hashed by place.  Rows combine before
    the shuffle, so a patient with very many of them brings one row per task.
    """
    columns = earlier.columns
    missing = [F.col(c).isNull() for c in columns]
    digests = [F.xxhash64(*order, *missing).cast("decimal(20,0)") for order in (columns, columns[::-1])]
    side = lambda rows, sign: rows.select("patid", F.lit(sign).alias("_side"), *[(d * sign).alias(f"_d{k}") for k, d in enumerate(digests)])
    both = side(earlier, -1).unionByName(side(later.select(columns), 1))
    counts = both.groupBy("patid").agg(
        F.count_if(F.col("_side") < 0).alias("earlier_rows"), F.count_if(F.col("_side") > 0).alias("later_rows"),
        *[F.sum(f"_d{k}").alias(f"_d{k}") for k in range(2)])
    change = (F.when(F.col("earlier_rows") == 0, "added").when(F.col("later_rows") == 0, "removed").otherwise("changed"))
    same = (F.col("earlier_rows") == F.col("later_rows")) & (F.col("_d0") == 0) & (F.col("_d1") == 0)
    return counts.filter(~same).select("patid", change.alias("change"), "earlier_rows", "later_rows")


def extract_changes(earlier: Extract, later: Extract, tables: Sequence[str] = PATIENT_TABLES) -> DataFrame:
    """The changed patients of every table, one row per table and patient."""
    out = None
    for name in tables:
        rows = changed_rows(earlier.table(name), later.table(name)).select(F.lit(name).alias("table_name"), "*")
        out = rows if out is None else out.unionByName(rows)
    return out
