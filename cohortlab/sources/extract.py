"""One extract folder: raw tables read with declared schemas, plus stages.

``Extract`` is the context every job receives.  It reads raw tables lazily,
selects the codelist release once, and memoises derived stages so a job that
needs, say, the eGFR series in three places computes it once.  Stages that are
worth keeping are written through the :class:`Store` and read back, which both
persists them for later jobs and cuts the lineage, so a lost executor only
recomputes from the last stored stage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.config import BIOMARKERS, CODELIST_VERSION
from cohortlab.operators.codes import match_exact
from cohortlab.sources.schemas import SCHEMAS
from cohortlab.sources.store import Store, fingerprint, folder_states

# Bump when the logic of a stored stage changes, so old commits stop matching.
STAGE_LOGIC_VERSION = 2


def feature_group(feature: Column) -> Column:
    """The group of features whose records are read together."""
    return (F.when(feature.isin(BIOMARKERS), F.lit("biomarkers"))
            .when(feature.isin("smoking", "qrisk2_smoking"), F.lit("smoking"))
            .when(feature.startswith("ethnicity_"), F.lit("ethnicity"))
            .when(feature.startswith("efi_"), F.lit("frailty"))
            .otherwise(F.lit("conditions")))


class Extract:
    """Raw tables of one extract plus memoised, optionally stored, stages."""

    def __init__(self, spark: SparkSession, root: str, version: str = CODELIST_VERSION,
                 store: Store | None = None, reuse: bool = False, params: dict | None = None,
                 overrides: dict[str, DataFrame] | None = None, limits: DataFrame | None = None,
                 units: DataFrame | None = None, acr_limits: tuple[float, float] | None = None,
                 match_once: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = version
        self._store = store
        self.reuse = reuse
        self.match_once = match_once
        self.params = dict(params or {})
        self._overrides = dict(overrides or {})
        # Cleaning rules hold for the whole run, so every stage made under them carries them in its fingerprint.
        self.limits, self.units, self.acr_limits = limits, units, acr_limits
        if any(rule is not None for rule in (limits, units, acr_limits)):
            from cohortlab.plans.biomarkers import table_hash
            self.params["cleaning_rules"] = [table_hash(limits), table_hash(units), acr_limits]
        self._memo: dict[str, DataFrame] = {}
        self._files: dict[str, list] = {}
        self._code_lengths: dict[str, list[int]] | None = None

    @property
    def store(self) -> Store:
        if self._store is None:
            self._store = Store.for_session(self.spark)
        return self._store

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """A raw table, read with its declared schema."""
        if name in self._overrides:
            return self._overrides[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def restricted(self, patients: DataFrame, tables: Sequence[str]) -> Extract:
        """The same extract with only the given patients' rows in the listed tables."""
        own = {t: self.table(t).join(patients.select("patid"), "patid", "left_semi") for t in tables}
        return Extract(self.spark, self.root, self.version, self._store, params=self.params, overrides=self._overrides | own)

    def codes(self) -> DataFrame:
        """The codelist release of this run, one row per distinct entry."""
        return (self.table("codes").filter(F.col("version") == self.version)
                .select("feature", "system", "code", "category").distinct())

    def gp_records(self, group: str) -> DataFrame:
        """GP observations in which the codelists of a feature group (see :func:`feature_group`) can match.

        With ``match_once`` the raw table is matched a single time against all
        codelists and stored by group, so that a job with many features reads
        it once; otherwise this is the raw table.
        """
        if not self.match_once:
            return self.table("observation")

        def match() -> DataFrame:
            lists = (self.codes().filter(F.col("system") == "medcode")
                     .select("code", feature_group(F.col("feature")).alias("feature_group")).distinct())
            return match_exact(self.table("observation"), "medcodeid", lists, ["feature_group"])
        matched = self.stage("matched_observations", match, ["observation", "codes"], partition_by=["feature_group"])
        return matched.filter(F.col("feature_group") == group).drop("feature_group")

    def code_lengths(self) -> dict[str, list[int]]:
        """Distinct code lengths per code system of the release (collected once).

        Prefix matching expands event codes at these lengths; a superset of a
        list's own lengths matches exactly the same rows.  The result has at
        most one entry per system and length, so it is small by nature.
        """
        if self._code_lengths is None:
            rows = (self.codes().select("system", F.length("code").alias("n")).filter(F.col("n") > 0)
                    .distinct().collect())
            out: dict[str, list[int]] = {}
            for r in rows:
                out.setdefault(r["system"], []).append(r["n"])
            self._code_lengths = {k: sorted(v) for k, v in out.items()}
        return self._code_lengths

    def input_files(self, tables: list[str]) -> list:
        out = []
        new = [t for t in sorted(set(tables)) if t not in self._overrides and t not in self._files]
        self._files |= folder_states(self.spark, {t: self.path(t) for t in new})
        for t in sorted(set(tables)):
            if t in self._overrides:
                out.append((t, "override", id(self._overrides[t])))
                continue
            out.append((t, self._files[t]))
        return out

    def memo(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build a derived frame once per run (no storage)."""
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def stage(self, name: str, build: Callable[[], DataFrame], inputs: list[str],
              partition_by: list[str] | None = None, settings: object = None) -> DataFrame:
        """A derived table written to the store and read back.

        With ``reuse`` a complete commit made from the same inputs, codelist
        version, run parameters and stage ``settings`` (such as the feature
        list it was built for) is read instead of recomputed.
        """
        memo = f"{name} {fingerprint(settings)}"
        if memo in self._memo:
            return self._memo[memo]
        fp = fingerprint(name, STAGE_LOGIC_VERSION, self.version, sorted(self.params.items()),
                         settings, self.input_files(inputs))
        rec = self.store.committed(name, fp) if self.reuse else None
        if rec is not None:
            df = self.store.read(rec)
        else:
            df = self.store.write(name, fp, build(), partition_by=partition_by)
        self._memo[memo] = df
        return df
