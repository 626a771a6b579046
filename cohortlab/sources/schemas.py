"""Declared schemas of the raw extract tables.

Reading with a declared schema means a file whose column types drift from
the extract specification is caught at read time instead of silently
changing join keys or arithmetic downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S, F = T.LongType(), T.IntegerType(), T.DateType(), T.StringType(), T.DoubleType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "patient": _struct(
        ("patid", L), ("pracid", I), ("gender", I), ("yob", I), ("mob", I),
        ("regstartdate", D), ("regenddate", D), ("acceptable", I), ("patienttypeid", I),
    ),
    "practice": _struct(("pracid", I), ("lcd", D), ("region", I)),
    "valid_dates": _struct(("patid", L), ("min_dob", D), ("gp_end_date", D)),
    "observation": _struct(
        ("patid", L), ("obsdate", D), ("enterdate", D), ("medcodeid", L),
        ("testvalue", F), ("numunitid", I),
    ),
    "drug_issue": _struct(("patid", L), ("issuedate", D), ("prodcodeid", L)),
    "hes_diagnosis": _struct(("patid", L), ("epistart", D), ("ICD", S), ("d_order", I)),
    "hes_procedure": _struct(("patid", L), ("evdate", D), ("OPCS", S)),
    "hes_patient": _struct(("patid", L), ("pracid", I), ("gen_ethnicity", I)),
    "patient_imd": _struct(("patid", L), ("imd_decile", I)),
    "death": _struct(
        ("patid", L), ("reg_date_of_death", D),
        *[(f"underlying_cause_{i}", S) for i in range(1, 4)],
        *[(f"cause_{i}", S) for i in range(1, 18)],
    ),
    "area_imd": _struct(("lsoa_2011", S), ("imd_decile", I)),
    "area_townsend": _struct(("lsoa_2011", S), ("tds_2011", F)),
    "diabetes_cohort": _struct(
        ("patid", L), ("diabetes_type", S), ("dm_diag_date_all", D), ("dm_dur_all", F),
        ("gender", I), ("dob", D), ("ethnicity_qrisk2", I), ("regstartdate", D),
        ("gp_end_date", D), ("death_date", D),
    ),
    "glucose_issue": _struct(("patid", L), ("issuedate", D), ("drug_class_1", S), ("drug_class_2", S)),
    "risk_model": _struct(("sex", S), ("term", S), ("coefficient", F), ("centre", F), ("default_value", F)),
    "codes": _struct(("version", S), ("feature", S), ("system", S), ("code", S), ("category", S)),
}

# Event date column of each event table; rows without it carry no information.
EVENT_DATES: dict[str, str] = {
    "observation": "obsdate",
    "drug_issue": "issuedate",
    "hes_diagnosis": "epistart",
    "hes_procedure": "evdate",
}

# Tables keyed by patient whose patid must exist in `patient`.
PATIENT_KEYED = [
    "valid_dates", "observation", "drug_issue", "hes_diagnosis", "hes_procedure",
    "hes_patient", "patient_imd", "death", "diabetes_cohort",
]
