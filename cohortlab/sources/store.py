"""Stored stages: derived tables written once, committed, and read back.

A stage is written to a fresh directory and only becomes visible when a small
commit record naming it is written after the data write has succeeded.  A job
that dies part-way therefore leaves an uncommitted directory that readers
ignore; nothing is ever appended to or overwritten in place, and nothing is
deleted.  Commit records carry a fingerprint of the inputs, parameters and
codelist version, so a stored stage is reused only for the same inputs.

The store lives under the session's ``spark.checkpoint.dir`` (a shared folder
on a cluster).  Only a local session without one gets a private temporary
folder.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_SUBDIR = "cohortlab_store"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p, jvm


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the session's ``spark.checkpoint.dir`` names.

    It is the folder itself, not the one that Spark makes in it anew for every
    session, so that later sessions find what earlier ones stored.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named and sc.getCheckpointDir():
        named = sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not named:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        named = tempfile.mkdtemp(prefix="cohortlab-checkpoint-")
        sc.setCheckpointDir(named)
    return named.rstrip("/")


def folder_states(spark: SparkSession, paths: dict[str, str]) -> dict[str, list]:
    """Number of files of each named dataset, and a digest of their names, sizes and times in any order.

    Notices files that were added, removed, replaced or written anew, also in
    subfolders and at the same size.  Spark lists the files, all datasets in one
    job, and reads none of them.
    """
    found: dict[str, list] = {}
    for name, path in paths.items():
        fs, p, _ = _hadoop(spark, path)
        found[name] = [path] if fs.exists(p) else []
    present = {name: paths[name] for name, state in found.items() if state}
    if present:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(present.values()))
        place = lambda path: path.partition("://")[2].partition("/")[2] if "://" in path else path.partition(":")[2] or path
        name = F.coalesce(*[F.when(F.contains("path", F.lit("/" + place(path).strip("/"))), name) for name, path in present.items()])
        digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))
        for row in files.groupBy(name).agg(F.count(F.lit(1)), digest).collect():
            found[row[0]] += [row[1], str(row[2])]
    return found


def fingerprint(*parts: object) -> str:
    """Stable short hash of JSON-serialisable parts."""
    h = hashlib.sha256(json.dumps(parts, sort_keys=True, default=str).encode())
    return h.hexdigest()[:24]


class Store:
    """Committed, fingerprinted stage outputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession) -> "Store":
        return cls(spark, f"{checkpoint_root(spark)}/{STORE_SUBDIR}")

    def _stage_dir(self, stage: str, fp: str) -> str:
        return f"{self.root}/{stage}/{fp}"

    def committed(self, stage: str, fp: str) -> dict | None:
        """The latest complete commit of ``stage`` for fingerprint ``fp``.

        Commits are ordered by their sequence number, so a version written
        after another is current even when both fall within one clock tick.
        """
        records = self._complete_records(stage, fp)
        if not records:
            return None
        return max(records, key=lambda r: (r.get("seq", 0), r["run"]))

    def _complete_records(self, stage: str, fp: str) -> list[dict]:
        """Commit records of ``stage``/``fp`` whose data write finished."""
        fs, p, jvm = _hadoop(self.spark, self._stage_dir(stage, fp))
        if not fs.exists(p):
            return []
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self._stage_dir(stage, fp)}/*.commit")
        statuses = fs.globStatus(pattern) or []
        records = []
        for st in statuses:
            rec = self._read_record(fs, st.getPath(), jvm)
            if rec is None:
                continue
            data = jvm.org.apache.hadoop.fs.Path(rec["path"])
            if fs.exists(data) and fs.exists(jvm.org.apache.hadoop.fs.Path(rec["path"] + "/_SUCCESS")):
                records.append(rec)
        return records

    @staticmethod
    def _read_record(fs, path, jvm) -> dict | None:
        stream = fs.open(path)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        try:
            return json.loads("\n".join(lines))
        except ValueError:
            return None

    def write(self, stage: str, fp: str, df: DataFrame, partition_by: list[str] | None = None,
              fmt: str = "parquet", details: Callable[[str], dict] | None = None) -> DataFrame:
        """Write ``df`` to a fresh directory, commit it, and return it read back.

        ``details`` gives more entries for the commit record, from the folder
        that has been written.  The commit takes the next sequence number after the complete commits
        already there, which makes it the current version.
        """
        seq = 1 + max((r.get("seq", 0) for r in self._complete_records(stage, fp)), default=0)
        run = f"{seq:010d}-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
        path = f"{self._stage_dir(stage, fp)}/{run}"
        w = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(path)
        rec = {"stage": stage, "fingerprint": fp, "seq": seq, "run": run, "path": path,
               "format": fmt, "partition_by": partition_by or []} | (details(path) if details else {})
        self._write_record(f"{self._stage_dir(stage, fp)}/{run}.commit", rec)
        return self.read(rec, df.schema)

    def folder_names(self, path: str) -> list[str]:
        """Names of what lies directly in a folder."""
        fs, p, _ = _hadoop(self.spark, path)
        return [status.getPath().getName() for status in fs.listStatus(p)]

    def _write_record(self, final: str, rec: dict) -> None:
        fs, p, jvm = _hadoop(self.spark, final + ".pending")
        out = fs.create(p, False)
        try:
            out.write(bytearray(json.dumps(rec).encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(p, jvm.org.apache.hadoop.fs.Path(final)):
            raise RuntimeError(f"could not commit stage record {final}")

    def read(self, rec: dict, schema=None) -> DataFrame:
        r = self.spark.read.format(rec.get("format", "parquet"))
        if schema is not None:
            r = r.schema(schema)
        return r.load(rec["path"])
