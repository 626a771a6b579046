"""Joins and partitions of tables that grow with the number of patients."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows of a partition by patient.
PARTITION_ROWS = 1_000_000


def per_patient(rows: DataFrame) -> DataFrame:
    """Mark the right side of a join as a table that must be shuffled, never sent whole to every executor.

    Spark guesses a table's size from its compressed files and the columns
    taken, and doesn't count the rows that an index-date grid adds.  For rows of
    patients this can be a hundredth of what they take in memory, so that Spark
    would gather them in its driver first.
    """
    return rows.hint("merge")


def one_per_patient(rows: DataFrame) -> DataFrame:
    """Mark the right side of a join as a shuffled table with a short row per patient.

    Each task looks its patients up in a hash table, so the many records on the
    left needn't be sorted.
    """
    return rows.hint("shuffle_hash")


def by_patient(rows: DataFrame, most: int) -> DataFrame:
    """Deal rows, ``most`` at the most, by patient into partitions of a bounded number of rows.

    What follows per patient, such as joins, distinct days and windows, needs no
    further shuffle.  A task's memory stays the same however large the table is,
    while partitions sized by their compressed bytes would grow with it first.
    """
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(usual, -(-most // PARTITION_ROWS)), "patid")
