"""Repair of conversations whose turns are blank, repeated, cut off or in an order that no dialogue has.

A well-formed conversation has an optional system turn and then pairs of a user and an assistant turn. The cheapest
edits that lead there are found by dynamic programming over four states: nothing written yet, or the last turn written
is the system's, the user's or the assistant's. A turn only matters by its role and fault, so equal consecutive turns
are one run, and a run of n turns takes the binary powers of its min-plus transition matrix, which are cached. Going
forward again, each turn takes the first edit by name that keeps the total cheapest.

Turns are dealt out by ranges of conversation and turn. Nearly all conversations lie within one batch and are repaired
there. One that goes on in other batches, however long, travels in pieces: the matrices of its pieces give what the
rest costs after each one, and the pieces then pass one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.frames import stored

KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, RELABEL: 2, DELETE: 3, INSERT: 2}
#: What a turn that is cut off adds unless it is deleted.
CUT_OFF_COST = 1
SPACES = " \t\n\x0b\f\r"
SENTENCE_ENDS = ".!?"

# Roles. A state is the role last written plus one, or zero if there is none yet.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
ROLE_NAMES = ("system", "user", "assistant")
#: The turn that may be written in each state besides the system's, which may only come first.
NEXT_ROLE = (USER, USER, ASSISTANT, USER)
#: Faults of a turn; blank and repeated ones have to go.
SOUND, CUT_OFF, BLANK, REPEATED = range(4)
FAR = 1 << 60
#: What is still to be paid at the end of a conversation in each state: the turns that complete the last pair.
AT_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)
_LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

Vector = tuple[int, ...]


def edits(mark: int, state: int) -> list[tuple[str, int, int]]:
    """The edits that a turn (role + 4 * fault) allows in a state, in the order of their names: edit, cost, new state."""
    role, fault = mark % 4, mark // 4
    found = [(DELETE, COSTS[DELETE], state)]
    if fault < BLANK:
        extra = CUT_OFF_COST if fault == CUT_OFF else 0
        if role == NEXT_ROLE[state] or (role == SYSTEM and state == 0):
            found.append((KEEP, COSTS[KEEP] + extra, role + 1))
        found.append((RELABEL, COSTS[RELABEL] + extra, NEXT_ROLE[state] + 1))
    return found


def times(a: tuple[Vector, ...], b: tuple[Vector, ...]) -> tuple[Vector, ...]:
    """Min-plus product of two matrices."""
    return tuple(tuple(min(min(x + y for x, y in zip(row, column)), FAR) for column in zip(*b)) for row in a)


@lru_cache(maxsize=4096)
def power(mark: int, k: int) -> tuple[Vector, ...]:
    """Costs from state to state over 2**k turns of one kind, with any turns inserted before each."""
    if k:
        return times(power(mark, k - 1), power(mark, k - 1))
    inserted = [[0 if i == j else FAR for j in range(4)] for i in range(4)]
    for start in range(4):
        state, cost = start, 0
        for _ in range(3):
            state, cost = NEXT_ROLE[state] + 1, cost + COSTS[INSERT]
            inserted[start][state] = min(inserted[start][state], cost)
    turn = [[min([c for _, c, to in edits(mark, i) if to == j], default=FAR) for j in range(4)] for i in range(4)]
    return times(tuple(map(tuple, inserted)), tuple(map(tuple, turn)))


def before(matrix: tuple[Vector, ...], after: Vector) -> Vector:
    """What is to be paid from each state, given what is to be paid after the turns of the matrix."""
    return tuple(min(min(c + rest for c, rest in zip(row, after)), FAR) for row in matrix)


@lru_cache(maxsize=1 << 12)
def choose(mark: int, k: int, state: int, after: Vector) -> tuple[str, int]:
    """Edits for 2**k turns of one kind from a state, and the state they lead to. Only differences in `after` matter."""
    if k:
        middle = before(power(mark, k - 1), after)
        first, state = choose(mark, k - 1, state, tuple(c - min(middle) for c in middle))
        second, state = choose(mark, k - 1, state, after)
        return first + second, state
    rest, done = before(power(mark, 0), after), ""
    while True:
        options = [*edits(mark, state), (INSERT, COSTS[INSERT], NEXT_ROLE[state] + 1)]
        for edit, cost, to in sorted(options):
            if cost + (rest if edit == INSERT else after)[to] == rest[state]:
                done, state = done + edit, to
                break
        if edit != INSERT:
            return done, state


def runs(marks: bytes) -> list[tuple[int, int]]:
    """Equal consecutive turns as (mark, k) for each binary power 2**k of a run's length. Turns that must go are alike."""
    kinds = np.frombuffer(marks, np.uint8)
    kinds = np.where(kinds // 4 >= BLANK, 4 * BLANK, kinds)
    cuts = np.flatnonzero(np.r_[True, kinds[1:] != kinds[:-1]][:len(kinds)])
    lengths = np.diff(np.r_[cuts, len(kinds)])
    return [(int(kinds[c]), k) for c, n in zip(cuts, lengths) for k in range(int(n).bit_length()) if n >> k & 1]


@lru_cache(maxsize=1 << 12)
def repair(marks: bytes, state: int, after: Vector, last: bool) -> tuple[str, int]:
    """The cheapest edits for consecutive turns, the first of them by name, and the state they lead to."""
    parts, ends = runs(marks), [after]
    for mark, k in reversed(parts):
        ends.append(before(power(mark, k), ends[-1]))
    done = []
    for (mark, k), rest in zip(parts, ends[-2::-1]):
        edited, state = choose(mark, k, state, tuple(c - min(rest) for c in rest))
        done.append(edited)
    while last and AT_END[state]:
        done.append(INSERT)
        state = NEXT_ROLE[state] + 1
    return "".join(done), state


_PIECES = ("conv_id {id}, piece long, split boolean, marks binary, turns array<long>, roles array<string>, texts array<string>, "
           "firsts array<binary>")


def _pieces(turns: DataFrame, id_type: str) -> DataFrame:
    """The turns of each conversation in order, one row for each batch in which it has any.

    `split` says that a conversation may go on in another batch. Only then does
    `firsts` hold a digest for each turn that is not blank and not repeated in
    the piece.
    """
    last = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES)), F.lit(1))
    role = F.left(F.coalesce("role", F.lit("")), F.lit(1))
    number = F.when(role == "s", SYSTEM).when(role == "u", USER).when(role == "a", ASSISTANT).otherwise(OTHER)
    fault = F.when(last == "", BLANK).when(last.isin(*SENTENCE_ENDS), SOUND).otherwise(CUT_OFF)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), (number + 4 * fault).cast("tinyint").alias("mark"))
    # Equal rows may go to different ranges, so that any number of them is spread out.
    order = ["conv_id", "turn", "role", "text"]
    ordered = rows.repartitionByRange(*order, F.rand(0)).sortWithinPartitions(*order)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(b for b in batches if b.num_rows):
            ids = batch.column("conv_id").dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            offsets = np.r_[starts, len(ids)]
            marks = batch.column("mark").to_numpy(zero_copy_only=False).astype(np.uint8)
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            split = np.zeros(len(starts), bool)
            split[[0, -1]] = True
            firsts: list[list | None] = []
            for k, (a, b) in enumerate(zip(offsets, offsets[1:])):
                seen, digests = set(), []
                for i in range(a, b):
                    turn = roles[i], texts[i]
                    fresh = marks[i] // 4 != BLANK and turn not in seen
                    if marks[i] // 4 != BLANK and not fresh:
                        marks[i] = marks[i] % 4 + 4 * REPEATED
                    seen.add(turn)
                    if split[k]:
                        digests.append(hashlib.sha256(f"{len(turn[0])} {turn[0]}{turn[1]}".encode()).digest() if fresh else None)
                firsts.append(digests if split[k] else None)
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), batch.column(c)) for c in ("turn", "role", "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id").take(pa.array(starts)), pa.array(task + 2 * number + (np.arange(len(starts)) > 0)),
                 pa.array(split), pa.array([marks[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary()), *lists,
                 pa.array(firsts, pa.list_(pa.binary()))],
                ["conv_id", "piece", "split", "marks", "turns", "roles", "texts", "firsts"])

    return ordered.mapInArrow(cut, _PIECES.format(id=id_type))


def _with_rest(split: DataFrame) -> DataFrame:
    """Pieces of long conversations with what is to be paid after each, turns that other pieces have before them marked."""
    earlier = Window.partitionBy("conv_id", "digest").orderBy("piece")
    again = (split.select("conv_id", "piece", F.posexplode("firsts").alias("place", "digest")).filter("digest is not null")
             .withColumn("nth", F.row_number().over(earlier)).filter("nth > 1")
             .groupBy("piece").agg(F.collect_list("place").alias("again")))

    @F.pandas_udf("binary")
    def mark(marks: pd.Series, again: pd.Series) -> pd.Series:
        def one(own: bytes, places: np.ndarray | None) -> bytes:
            own = np.frombuffer(own, np.uint8).copy()
            if places is not None:
                own[places] = own[places] % 4 + 4 * REPEATED
            return own.tobytes()
        return pd.Series([one(m, a) for m, a in zip(marks, again)])

    @F.pandas_udf("array<long>")
    def cost(marks: pd.Series) -> pd.Series:
        def one(own: bytes) -> list[int]:
            total = tuple(tuple(0 if i == j else FAR for j in range(4)) for i in range(4))
            for run in runs(own):
                total = times(total, power(*run))
            return [c for row in total for c in row]
        return marks.map(one)

    def rest(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("piece", ascending=False)
        after, all_after = AT_END, []
        for matrix in pieces["matrix"]:
            all_after.append(list(after))
            after = before(tuple(map(tuple, np.reshape(matrix, (4, 4)).tolist())), after)
        return pd.DataFrame({"piece": pieces["piece"], "rest": all_after, "last": np.arange(len(pieces)) == 0})

    marked = stored(split.select("conv_id", "piece", "marks").join(again, "piece", "left")
                    .select("conv_id", "piece", mark("marks", "again").alias("marks")))
    # A piece has one short row here, so the pieces of the longest conversation fit in one group.
    after = marked.select("conv_id", "piece", cost("marks").alias("matrix")).groupBy("conv_id").applyInPandas(
        rest, "piece long, rest array<long>, last boolean")
    return split.drop("marks", "firsts").join(marked.drop("conv_id"), "piece").join(after, "piece")


REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


class _Conversation:
    """What is known of a conversation after some of its pieces."""

    def __init__(self, conv_id: object):
        self.conv_id, self.state, self.previous = conv_id, 0, None
        self.turns, self.first, self.latest = 0, None, None
        self.faults, self.illegal, self.cost = [0, 0, 0, 0], 0, 0
        self.audit: list[str] = []
        self.digest, self.written = hashlib.sha256(), False

    def add(self, marks: bytes, turns: list, roles: list[str], texts: list[str], rest: Vector, last: bool) -> list[dict]:
        """Take the next piece; returns its repaired turns."""
        for turn in turns:
            if turn is not None and turn != self.latest:
                self.first = turn if self.first is None else self.first
                self.turns, self.latest = self.turns + 1, turn
        for mark in marks:
            self.faults[mark // 4] += 1
            self.illegal += self.previous is not None and (self.previous, mark % 4) not in _LEGAL
            self.previous = mark % 4
        audit, _ = repair(marks, self.state, rest, last)
        self.audit.append(audit)
        repaired, at = [], 0
        for edit in audit:
            own = NEXT_ROLE[self.state]
            if edit == INSERT:
                repaired.append({"role": ROLE_NAMES[own], "text": ""})
            elif edit == RELABEL:
                repaired.append({"role": ROLE_NAMES[own], "text": texts[at]})
            elif edit == KEEP:
                own = marks[at] % 4
                repaired.append({"role": roles[at], "text": texts[at]})
            self.cost += COSTS[edit]
            if edit != DELETE:
                self.state = own + 1
                self.cost += CUT_OFF_COST if edit != INSERT and marks[at] // 4 == CUT_OFF else 0
            at += edit != INSERT
        if repaired:
            written = "\n".join(f"{t['role']}:{t['text']}" for t in repaired)
            self.digest.update((f"\n{written}" if self.written else written).encode())
            self.written = True
        return repaired

    def report(self) -> tuple:
        gaps = self.latest - self.first + 1 - self.turns if self.turns else 0
        return (gaps, self.faults[BLANK], self.faults[REPEATED], self.faults[CUT_OFF], self.illegal, self.cost, "".join(self.audit),
                self.digest.hexdigest())


def _repaired(pieces: DataFrame, id_type: str, with_turns: bool) -> DataFrame:
    """Repair pieces that come in order; the last one of a conversation gets the report."""
    schema = (f"conv_id {id_type}, piece long, last boolean, {' long, '.join(REPORT[:6])} long, audit string, repaired_sha256 string, "
              "repaired array<struct<role: string, text: string>>")
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    types = [pa.int64(), pa.bool_(), *[pa.int64()] * 6, pa.string(), pa.string(), turn_type]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            out = []
            for conv_id, piece, marks, turns, roles, texts, rest, last in zip(*(c.to_pylist() for c in batch.columns)):
                current = current or _Conversation(conv_id)
                repaired = current.add(marks, turns, roles, texts, tuple(rest), last)
                out.append((piece, last, *(current.report() if last else [None] * 8), repaired if with_turns else None))
                current = None if last else current
            columns = [pa.array(values, kind) for values, kind in zip(zip(*out), types)] if out else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", "piece", "last", *REPORT, "repaired"])

    return pieces.select("conv_id", "piece", "marks", "turns", "roles", "texts", "rest", "last").mapInArrow(follow, schema)


def repair_conversations(turns: DataFrame, with_turns: bool = True) -> DataFrame:
    """Repair all conversations of rows (conv_id, turn, role, text); other columns are ignored.

    Turns are taken by `turn`, nulls first, then by role and text. A role
    counts by its first letter (s, u, a); a null role counts as no known one, a
    null text as empty. Faults of a turn, of which the first counts: blank,
    repeated (its role and text came before) and cut off (no sentence end).

    Edits are K (keep), R (relabel as the user's or assistant's turn), D
    (delete) and I (insert an empty turn); of the cheapest ones the first by
    name are taken. A conversation is one row, or several if it is very long,
    in the order of `piece`: `repaired` holds its turns (null unless
    `with_turns`). The row with `last` has the report: gaps in the turn numbers,
    faults, `illegal` neighbours, cost, `audit` (the edits) and a digest of the
    repaired turns as `role:text` lines. Rows with a null conv_id are one
    conversation; without rows there is no result.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    pieces = stored(_pieces(turns, id_type))
    whole = pieces.filter(~F.col("split")).withColumns({"rest": F.array(*[F.lit(c).cast("long") for c in AT_END]), "last": F.lit(True)})
    long = _with_rest(pieces.filter("split")).repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return _repaired(whole, id_type, with_turns).unionByName(_repaired(long, id_type, with_turns))
