"""Column expressions: recodes, bands, eGFR, flag folds and date arithmetic."""

from cohortlab.functions.expressions import (
    any_flag, band, ckd_epi_2021, date_lit, decimal_code, recode, years_between,
)

__all__ = ["any_flag", "band", "ckd_epi_2021", "date_lit", "decimal_code",
           "recode", "years_between"]
