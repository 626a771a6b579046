"""Study constants: index-date grids, feature lists, code maps and thresholds.

Everything that must equal the published study definitions lives here, in
plain text and natural order, so a reader can check it against the protocol.
Operators never hard-code clinical values; they receive them from here.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Codelist version of the complete release used by every study.
CODELIST_VERSION = "2024-06-01"
# The release before it, which is incomplete.
OLD_CODELIST_VERSION = "2023-01-15"

# Hospital (HES) records are complete up to this date; later rows are ignored
# by the history rule.
HES_END_DATE = _dt.date(2023, 3, 31)


def month_grid(segments: list[tuple[str, str, int]]) -> list[_dt.date]:
    """Distinct, sorted union of month-stepped date ranges.

    Each segment is (first date, last date, step in months), both ends
    inclusive.  The grids are a handful of dates, so they stay Python values
    and are inlined into Spark expressions as literals.
    """
    out: set[_dt.date] = set()
    for start, end, step in segments:
        d = _dt.date.fromisoformat(start)
        last = _dt.date.fromisoformat(end)
        while d <= last:
            out.add(d)
            month = d.month - 1 + step
            d = _dt.date(d.year + month // 12, month % 12 + 1, d.day)
    return sorted(out)


# The 11-date grid: every 6 months from March 2019 to March 2024.
GRID_11_SEGMENTS = [("2019-03-01", "2024-03-01", 6)]
# The 17-date grid: 6-monthly to September 2020, then 3-monthly to March 2024.
GRID_17_SEGMENTS = [("2019-03-01", "2020-09-01", 6), ("2021-03-01", "2024-03-01", 3)]

GRID_11 = month_grid(GRID_11_SEGMENTS)
GRID_17 = month_grid(GRID_17_SEGMENTS)
HF_INDEX_DATE = [_dt.date(2024, 3, 1)]
DM_FRAILTY_INDEX_DATE = [_dt.date(2013, 1, 1)]

# The 16 biomarkers extracted from GP observations.
BIOMARKERS = [
    "creatinine_blood", "acr", "pcr", "albumin_urine", "creatinine_urine",
    "albumin_blood", "haemoglobin", "dbp", "sbp", "weight", "height", "bmi",
    "totalcholesterol", "hba1c", "hdl", "potassium",
]

# Baseline biomarkers of the CKD study: the clean series without the two urine
# components and height, plus the derived eGFR and ACR series.
BASELINE_BIOMARKERS = [
    "creatinine_blood", "acr", "pcr", "albumin_blood", "haemoglobin", "dbp",
    "sbp", "weight", "bmi", "totalcholesterol", "hba1c", "hdl", "potassium",
    "egfr", "acr_from_separate",
]
# The diabetes study has no blood creatinine baseline.
DM_BASELINE_BIOMARKERS = [b for b in BASELINE_BIOMARKERS if b != "creatinine_blood"]

# Baseline window on diff = reading date - index date, in days, inclusive.
BASELINE_WINDOW = (-730, 7)
# Biomarkers whose nearest-reading tie goes to the highest value.
PREFER_HIGH = ["egfr"]

# Unit rules fixed by the study (numunitid values).
ALBUMIN_URINE_UNITS = [183]
CREATININE_URINE_UNITS = [218, 285]
CREATININE_URINE_MICROMOL_UNIT = 285

# Plausible ranges (inclusive) and accepted units of the limit audit; None accepts a missing unit.
AUDIT_RANGES = {"creatinine_blood": (20.0, 2500.0), "hba1c": (20.0, 195.0), "sbp": (50.0, 300.0), "acr": (0.1, 1000.0)}
AUDIT_UNITS = {"creatinine_blood": [142, None], "hba1c": [97, None], "albumin_urine": ALBUMIN_URINE_UNITS,
               "creatinine_urine": CREATININE_URINE_UNITS}

# CKD stage bands on eGFR: upper bound (exclusive) and label, most severe first.
STAGE_BANDS = [(15, "stage_5"), (30, "stage_4"), (45, "stage_3b"), (60, "stage_3a"), (90, "stage_2")]
STAGE_TOP = "stage_1"
# Stages from least to most severe.
STAGES = ["stage_1", "stage_2", "stage_3a", "stage_3b", "stage_4", "stage_5"]
CONFIRM_MIN_DAYS = 90
ALBUMINURIA_ACR = 3.0
ALBUMINURIA_MIN_DAYS = 90
STAGE_LOOKAHEAD_DAYS = 7

# GP practices believed merged into others; their patients are excluded.
EXCLUDED_PRACTICES = [
    20024, 20036, 20091, 20171, 20178, 20202, 20254, 20389, 20430, 20452,
    20469, 20487, 20552, 20554, 20640, 20717, 20734, 20737, 20740, 20790,
    20803, 20822, 20868, 20912, 20996, 21001, 21015, 21078, 21112, 21118,
    21172, 21173, 21277, 21281, 21331, 21334, 21390, 21430, 21444, 21451,
    21529, 21553, 21558, 21585,
]
INDETERMINATE_GENDER = 3

# Ethnicity schemes: codelist feature, output suffix, and its "unknown" class.
ETHNICITY_SCHEMES = [
    ("ethnicity_5cat", "5cat", 5),
    ("ethnicity_16cat", "16cat", 17),
    ("ethnicity_qrisk2", "qrisk2", 0),
]
# Hospital gen_ethnicity 1..11 mapped to each GP scheme, in code order.
HES_ETHNICITY_5CAT = [0, 2, 2, 2, 1, 1, 1, 1, 3, 4, 3]
HES_ETHNICITY_16CAT = [1, 12, 13, 14, 8, 9, 10, 11, 15, 7, 16]
HES_ETHNICITY_QRISK2 = [1, 6, 7, 9, 2, 3, 4, 5, 8, 9, 9]
# GP 16-category and QRISK2 values blanked when they conflict with the GP
# 5-category value (keys are 5-category values).
ETHNICITY_CONFLICT_16CAT = {
    0: [8, 9, 10, 11, 12, 13, 14, 15],
    1: [1, 2, 3, 4, 5, 12, 13, 14, 15],
    2: [1, 2, 3, 6, 8, 9, 10, 11, 15],
}
ETHNICITY_CONFLICT_QRISK2 = {
    0: [2, 3, 4, 5, 6, 7, 8],
    1: [1, 6, 7, 8],
    2: [1, 2, 3, 4, 5, 8],
}
# With no GP 5-category value, only these GP values survive.
ETHNICITY_KEEP_WITHOUT_5CAT_16CAT = [7, 16]
ETHNICITY_KEEP_WITHOUT_5CAT_QRISK2 = [9]

# Conditions shared by the CKD and diabetes studies.
SHARED_CONDITIONS = [
    "acutepancreatitis", "af", "angina", "anxiety_disorders", "asthma", "bph",
    "bronchiectasis", "chronicpancreatitis", "ckd5_code", "cld", "copd",
    "cysticfibrosis", "dementia", "diabeticnephropathy", "dka", "falls",
    "fh_premature_cvd", "frailty_simple", "haem_cancer", "heartfailure",
    "hosp_cause_majoramputation", "hosp_cause_minoramputation", "hypertension",
    "ihd", "incident_mi", "incident_stroke", "lowerlimbfracture",
    "micturition_control", "myocardialinfarction", "osteoporosis",
    "otherneuroconditions", "pad", "pulmonaryfibrosis", "pulmonaryhypertension",
    "revasc", "rheumatoidarthritis", "solid_cancer", "solidorgantransplant",
    "stroke", "tia", "ukpds_photocoagulation", "unstableangina",
    "urinary_frequency", "volume_depletion", "genital_infection",
    "genital_infection_nonspec",
]
NONDM_EXTRA_CONDITIONS = ["fh_diabetes"]
DM_EXTRA_CONDITIONS = ["severe_retinopathy", "non_severe_retinopathy"]
# Conditions that never use ICD-10 codes.
NO_ICD10_CONDITIONS = ["hypertension"]
# Primary-diagnosis sub-features: (parent, new feature) from ICD-10 rows with d_order 1.
PRIMARY_DIAGNOSIS_FEATURES = [
    ("heartfailure", "primary_hhf"),
    ("incident_mi", "primary_incident_mi"),
    ("incident_stroke", "primary_incident_stroke"),
]
# Features replaced by sub-features chosen from the codelist category.
FRAILTY_SIMPLE_SPLIT = [("Mild", "frailty_mild"), ("Moderate", "frailty_moderate"), ("Severe", "frailty_severe")]
FH_DIABETES_NEGATIVE = "negative"

# Primary kidney disease causes and their group flags.
CKD_CAUSES = [
    "aav", "adpkd", "alport", "antigbm", "fabry", "fsgs", "gn_nos", "igan",
    "mcd", "membranous", "mpgn", "other_pkd", "sle",
]
PKD_CAUSES = ["adpkd", "other_pkd"]
NOT_GN_CAUSES = ["adpkd", "other_pkd", "fabry", "igan"]

# Drug groups shared by both studies, and the CKD study's additions.
SHARED_DRUG_GROUPS = [
    "ace_inhibitors", "arb", "statins", "finerenone", "beta_blockers",
    "ca_channel_blockers", "thiazide_diuretics", "loop_diuretics",
    "ksparing_diuretics", "definite_genital_infection_meds",
    "topical_candidal_meds",
]
NONDM_DRUG_GROUPS = SHARED_DRUG_GROUPS + ["sglt2", "glp1"]
# Glucose-lowering drug classes of the diabetes study, plus merged insulin.
DM_DRUG_CLASSES = ["Acarbose", "DPP4", "GIPGLP1", "Glinide", "GLP1", "MFN", "SGLT2", "SU", "TZD"]
INSULIN_CLASS = "INS"
INSULIN_GROUP = "insulin"

# Blood-pressure treatment groups and the recency rule.
BP_DRUG_GROUPS = ["ace_inhibitors", "beta_blockers", "ca_channel_blockers", "thiazide_diuretics"]
BP_RECENT_DAYS = 28
# Ten-year risk in percent from which a patient counts as high risk.
HIGH_RISK = 10.0

# Smoking: status categories, windows and intensity rules.
SMOKING_ACTIVE, SMOKING_EX, SMOKING_NON = "Active smoker", "Ex-smoker", "Non-smoker"
SMOKING_INTENSITY_WINDOW = (-1826, 7)
# Rows with these units carry a usable cigarettes-per-day value.
SMOKING_COUNT_UNITS = [38, 39, 98, 118, 120, 237, 247, 478, 1202, 1394, 1496]
# Medical code whose category is always kept.
SMOKING_KEEP_CATEGORY_MEDCODE = 1780396011
# Cigarettes per day: below 10 light (2), below 20 moderate (3), else heavy (4).
SMOKING_INTENSITY_CUTS = [(10, 2), (20, 3)]
SMOKING_INTENSITY_TOP = 4
# Labels of the QRISK2 smoking categories 0-4.
SMOKING_INTENSITY_LABELS = ["Non-smoker", "Ex-smoker", "Light smoker", "Moderate smoker", "Heavy smoker"]

# Electronic frailty index.
EFI_PREFIX = "efi_"
EFI_RENAMES = {"efi_mobility_and_transfer_problems": "efi_mobility_transfer"}
EFI_DEFICIT_COUNT = 36
EFI_POLYPHARMACY = "efi_polypharmacy"
EFI_DIABETES = "efi_diabetes"
# Score bands: below 0.12 fit, below 0.24 mild, below 0.36 moderate, else severe.
EFI_BANDS = [(0.12, "fit"), (0.24, "mild"), (0.36, "moderate")]
EFI_TOP = "severe"

# Death-cause lists: flag prefix and the ICD-10 codelist feature.
DEATH_CAUSE_LISTS = [("cv", "cv_death"), ("hf", "heartfailure"), ("kf", "kf_death")]
DEATH_PRIMARY_COLUMNS = [f"underlying_cause_{i}" for i in range(1, 4)]
DEATH_OTHER_COLUMNS = [f"cause_{i}" for i in range(1, 18)]

# Cardiovascular risk inputs: eligibility ranges (inclusive).
RISK_AGE_RANGE = (25.0, 84.0)
RISK_CHOLHDL_RANGE = (1.0, 12.0)
RISK_SBP_RANGE = (70.0, 210.0)
RISK_BMI_MIN = 20.0
RISK_CVD_CONDITIONS = ["myocardialinfarction", "angina", "stroke"]
# Diabetes duration bands in years: <=1 -> 0, <4 -> 1, <7 -> 2, <11 -> 3, else 4.
DM_DURATION_BANDS = [(1.0, 0, True), (4.0, 1, False), (7.0, 2, False), (11.0, 3, False)]
DM_DURATION_TOP = 4

DAYS_PER_YEAR = 365.25


@dataclass(frozen=True)
class Study:
    """Differences between the CKD, diabetes-CKD and heart-failure outputs."""

    name: str
    conditions: list[str]
    drug_groups: list[str]
    baseline_biomarkers: list[str]
    grid: list[_dt.date]
    forced_deficits: list[str] = field(default_factory=lambda: [EFI_POLYPHARMACY])


def derived_conditions(base: list[str]) -> list[str]:
    """Condition names after the sub-feature rules, in a stable order."""
    out: list[str] = []
    for c in base:
        if c == "frailty_simple":
            out += [name for _, name in FRAILTY_SIMPLE_SPLIT]
        elif c == "fh_diabetes":
            out += ["fh_diabetes_negative", "fh_diabetes_positive"]
        else:
            out.append(c)
        out += [child for parent, child in PRIMARY_DIAGNOSIS_FEATURES if parent == c]
    return out


CKD_STUDY = Study(
    name="ckd",
    conditions=derived_conditions(SHARED_CONDITIONS + NONDM_EXTRA_CONDITIONS),
    drug_groups=NONDM_DRUG_GROUPS,
    baseline_biomarkers=BASELINE_BIOMARKERS,
    grid=GRID_11,
)
DM_CKD_STUDY = Study(
    name="dm_ckd",
    conditions=derived_conditions(SHARED_CONDITIONS + DM_EXTRA_CONDITIONS),
    drug_groups=SHARED_DRUG_GROUPS,
    baseline_biomarkers=DM_BASELINE_BIOMARKERS,
    grid=GRID_11,
    forced_deficits=[EFI_POLYPHARMACY, EFI_DIABETES],
)
HF_STUDY = Study(
    name="hf",
    conditions=derived_conditions(SHARED_CONDITIONS + NONDM_EXTRA_CONDITIONS),
    drug_groups=NONDM_DRUG_GROUPS,
    baseline_biomarkers=BASELINE_BIOMARKERS,
    grid=HF_INDEX_DATE,
)
