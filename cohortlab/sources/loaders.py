"""Loaders for codelist TSV files and area deprivation CSV files.

Codelists arrive as tab-separated files, one list per file, named after the
list.  Files of one code system share a header layout and sit in one folder
per system, so each folder is a single CSV read with every column as text
(codes must never be parsed as numbers).  The list name comes from each
row's source file name, taken from the ``_metadata`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Code column of each system's file layout.
CODE_COLUMNS = {"medcode": "MedCodeId", "icd10": "ICD10", "prodcode": "ProdCodeId", "opcs4": "OPCS4"}
CATEGORY_COLUMN = "category"
# Area lookup headers: (file column, our column, type).
IMD_COLUMNS = [("LSOA code (2011)", "lsoa_2011", "string"),
               ("Index of Multiple Deprivation (IMD) Decile", "imd_decile", "int")]
TOWNSEND_COLUMNS = [("GEO_CODE", "lsoa_2011", "string"), ("TDS", "tds_2011", "double")]


def read_codelist_folder(spark: SparkSession, folder: str, system: str, version: str) -> DataFrame:
    """One folder of same-layout TSV codelists as codes rows."""
    df = (spark.read.option("header", True).option("sep", "\t").option("inferSchema", False)
          .csv(folder).select("*", "_metadata.file_name"))
    code = F.trim(F.col(f"`{CODE_COLUMNS[system]}`"))
    category = F.col(CATEGORY_COLUMN) if CATEGORY_COLUMN in df.columns else F.lit(None).cast("string")
    feature = F.regexp_extract(F.col("file_name"), r"^(.*?)(\.[^.]*)?$", 1)
    return (df.select(F.lit(version).alias("version"), feature.alias("feature"), F.lit(system).alias("system"),
                      code.alias("code"), category.cast("string").alias("category"))
            .filter(F.col("code").isNotNull() & (F.col("code") != "")))


def load_codelists(spark: SparkSession, folders: dict[str, str], version: str) -> DataFrame:
    """Codes table (version, feature, system, code, category) from per-system folders."""
    parts = [read_codelist_folder(spark, path, system, version) for system, path in sorted(folders.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _load_csv(spark: SparkSession, path: str, columns: list[tuple[str, str, str]]) -> DataFrame:
    schema = T.StructType([T.StructField(src, T.StringType(), True) for src, _, _ in columns])
    df = spark.read.option("header", True).option("enforceSchema", False).schema(schema).csv(path)
    return df.select(*[F.trim(F.col(f"`{src}`")).try_cast(t).alias(dst) for src, dst, t in columns])


def load_area_lookups(spark: SparkSession, imd_csv: str, townsend_csv: str) -> tuple[DataFrame, DataFrame]:
    """The IMD decile and Townsend score lookups, renamed and cast."""
    return _load_csv(spark, imd_csv, IMD_COLUMNS), _load_csv(spark, townsend_csv, TOWNSEND_COLUMNS)
