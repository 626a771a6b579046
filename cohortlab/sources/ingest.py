"""Validated ingest of the raw extract: staged clean rows and a quarantine.

Each table is checked against its declared schema from the Parquet footer
(a type mismatch stops the job before any data is read), then read with that
schema.  Every row gets an outcome: ``null_date`` when its event date is
missing, ``unknown_patient`` when its patid is not in ``patient``, otherwise
``accepted``.  Repeated rows are all kept.  One pass per table writes the
rows partitioned by outcome, so accepted rows (the staged table) and the
rejects with their reason (the quarantine) come from a single scan; the
counts are then read from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.sources.schemas import EVENT_DATES, PATIENT_KEYED, SCHEMAS
from cohortlab.sources.store import Store, fingerprint, folder_states

ACCEPTED, NULL_DATE, UNKNOWN_PATIENT = "accepted", "null_date", "unknown_patient"
INGEST_TABLES = ["patient", "practice", "valid_dates", "observation", "drug_issue", "hes_diagnosis",
                 "hes_procedure", "hes_patient", "patient_imd", "death", "diabetes_cohort", "codes"]


class SchemaMismatch(ValueError):
    """A table's stored column types differ from its declared schema."""


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Compare the file schema with the declared one by column name and type."""
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in SCHEMAS[name].fields:
        if field.name not in found:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(f"{name}: column {field.name} is {found[field.name].simpleString()}, "
                                 f"declared {field.dataType.simpleString()}")


def classify(name: str, df: DataFrame, patients: DataFrame) -> DataFrame:
    """Add the ``outcome`` column of one table; ``patients`` holds each known patid once."""
    outcome = F.lit(ACCEPTED)
    if name in PATIENT_KEYED:
        known = patients.select("patid", F.lit(True).alias("_known"))
        df = df.join(known, "patid", "left")
        outcome = F.when(F.col("_known").isNull(), F.lit(UNKNOWN_PATIENT)).otherwise(outcome)
    if name in EVENT_DATES:
        outcome = F.when(F.col(EVENT_DATES[name]).isNull(), F.lit(NULL_DATE)).otherwise(outcome)
    out = df.withColumn("outcome", outcome)
    return out.drop("_known") if "_known" in out.columns else out


def ingest_extract(spark: SparkSession, root: str, store: Store | None = None,
                   tables: list[str] = INGEST_TABLES) -> DataFrame:
    """Validate, stage and quarantine every table; return (table_name, outcome, row_count)."""
    store = store or Store.for_session(spark)
    root = root.rstrip("/")
    for name in tables:
        check_schema(spark, f"{root}/{name}.parquet", name)
    patients = spark.read.schema(SCHEMAS["patient"]).parquet(f"{root}/patient.parquet").select("patid").distinct()
    states = folder_states(spark, {name: f"{root}/{name}.parquet" for name in {*tables, "patient"}})
    counts = []
    for name in tables:
        df = spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}.parquet")
        fp = fingerprint("ingest", name, states[name], states["patient"])
        staged = store.write(f"ingest_{name}", fp, classify(name, df, patients), partition_by=["outcome"])
        counts.append(staged.groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "outcome", "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("table_name", "outcome", F.col("row_count").cast("bigint").alias("row_count"))


def _ingest_count_sql() -> str:
    parts = []
    for name in INGEST_TABLES:
        date = EVENT_DATES.get(name)
        outcome = "'accepted'"
        join = ""
        if name in PATIENT_KEYED:
            join = " t LEFT JOIN (SELECT DISTINCT patid AS _p FROM patient) k ON t.patid = k._p"
            outcome = "CASE WHEN k._p IS NULL THEN 'unknown_patient' ELSE 'accepted' END"
        if date is not None:
            outcome = f"CASE WHEN {date} IS NULL THEN 'null_date' ELSE {outcome} END"
        parts.append(f"SELECT '{name}' AS table_name, {outcome} AS outcome FROM {name}{join}")
    return ("SELECT table_name, outcome, COUNT(*) AS row_count FROM (\n  "
            + "\n  UNION ALL ".join(parts) + "\n) GROUP BY table_name, outcome")


# Row count per table and ingest outcome, as plain SQL over the raw tables.
INGEST_COUNTS_SQL = _ingest_count_sql()
