"""Counts that are safe to publish: small ones are hidden, and so is what would give them away."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counts from 1 to this one are hidden.
LARGEST_HIDDEN = 4
TOTAL = "all"
UNKNOWN = "unknown"


def on_a_cycle(cell: tuple, hidden: set[tuple]) -> bool:
    """Whether other hidden cells lead from the row of a cell back to its column.

    Every row and every column of a table with totals gives one equation.  A
    hidden count follows from the shown ones exactly if no closed path of hidden
    cells, by rows and columns in turn, goes through it.
    """
    reached, todo = {("row", cell[0])}, [("row", cell[0])]
    while todo:
        side, name = todo.pop()
        for row, column in hidden:
            if (row, column) != cell and name == (row if side == "row" else column):
                other = ("column", column) if side == "row" else ("row", row)
                if other not in reached:
                    reached.add(other)
                    todo.append(other)
    return ("column", cell[1]) in reached


def hidden_cells(counts: dict[tuple, int], largest: int = LARGEST_HIDDEN) -> set[tuple]:
    """Cells to hide of a table (row, column) -> count that includes its totals.

    Starts with everything hidden and shows the largest counts first, as long as
    no small count follows from what is shown; so none is hidden needlessly.
    """
    small = {cell for cell, n in counts.items() if 1 <= n <= largest}
    hidden = set(counts) if small else set()
    for cell in sorted(hidden - small, key=lambda c: (-counts[c], c)):
        left = hidden - {cell}
        if all(on_a_cycle(s, left) for s in small):
            hidden = left
    return hidden


def release_counts(patients: DataFrame, rows: str, columns: str, largest: int = LARGEST_HIDDEN) -> DataFrame:
    """Patients per index date, ``rows`` and ``columns``, totals (`all`) included, with hidden counts NULL.

    ``patients`` has one row per patient and date; NULL in ``rows`` or
    ``columns`` becomes `unknown`.  Patients are counted by Spark; only the
    counts of one date, a small table, are looked at together.
    """
    counted = (patients.select("index_date", *[F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias(c) for c in (rows, columns)])
               .groupBy("index_date", rows, columns).agg(F.count(F.lit(1)).alias("patients")))

    def release(date: pd.DataFrame) -> pd.DataFrame:
        table = {(r, c): 0 for r in [*date[rows].unique(), TOTAL] for c in [*date[columns].unique(), TOTAL]}
        for r, c, n in zip(date[rows], date[columns], date["patients"]):
            for cell in ((r, c), (r, TOTAL), (TOTAL, c), (TOTAL, TOTAL)):
                table[cell] += int(n)
        hidden = hidden_cells(table, largest)
        return pd.DataFrame({"index_date": date["index_date"].iloc[0], rows: [r for r, _ in table], columns: [c for _, c in table],
                             "patients": pd.array([None if cell in hidden else n for cell, n in table.items()], "Int64")})

    return counted.groupBy("index_date").applyInPandas(release, f"index_date date, {rows} string, {columns} string, patients bigint")
