"""Conversation repair against a search over all edits. All conversations here are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from cohortlab.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def brute(rows):
    """The report of one conversation, by best-first search over edits and states, written without runs or matrices."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, faults, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        if fault:
            counts[fault] += 1
    legal = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {(len(rows), ""): (0, "", ()), (len(rows), "a"): (0, "", ())}
    changed = True
    while changed:
        changed = False
        for i in range(len(rows), -1, -1):
            for state in legal:
                options = [("I", 2, i, n, (("user" if n == "u" else "assistant", ""),)) for n in legal[state] if n != "s"]
                if i < len(rows):
                    _, role, text = rows[i]
                    options.append(("D", 3, i + 1, state, ()))
                    if faults[i] not in ("blank", "duplicate"):
                        extra = faults[i] == "truncated"
                        options += [("R", 2 + extra, i + 1, n, (("user" if n == "u" else "assistant", text),)) for n in legal[state] if n != "s"]
                        if role[:1] and role[:1] in legal[state]:
                            options.append(("K", extra, i + 1, role[0], ((role, text),)))
                for edit, cost, j, to, out in options:
                    if (j, to) in best:
                        rest = best[j, to]
                        found = cost + rest[0], edit + rest[1], out + rest[2]
                        if (i, state) not in best or found[:2] < best[i, state][:2]:
                            best[i, state] = found
                            changed = True
    cost, audit, out = best[0, ""]
    turns = [t for t, _, _ in rows if t is not None]
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *counts.values(), illegal, cost, audit,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest())


def made_up(seed: int, conversations: int, longest: int) -> list[tuple]:
    pick = random.Random(seed)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, ""]
    texts = ["Yes.", "No", "Ünd?", " ", "", None, "Go on!\n", "Stop. Now", "x."]
    return [(c, pick.choice([None, *range(longest)]), pick.choice(roles), pick.choice(texts), "extra")
            for c in range(conversations) for _ in range(pick.randrange(1, longest))]


@pytest.mark.parametrize("batch", [10_000, 7])
def test_reports_equal_a_search_over_all_edits(spark, batch):
    """With small batches nearly every conversation is cut into pieces."""
    rows = made_up(1, 60, 14) + [(None, 1, "user", "Hi.", ""), (None, 2, "user", "Hi.", "")]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = C.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    expected = {c: brute([r[1:4] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert {r["conv_id"]: tuple(r[c] for c in C.REPORT) for r in found if r["last"]} == expected
    for r in (r for r in found if r["last"]):
        turns = [t for p in sorted((p for p in found if p["conv_id"] == r["conv_id"]), key=lambda p: p["piece"]) for t in p["repaired"]]
        assert hashlib.sha256("\n".join(f"{t['role']}:{t['text']}" for t in turns).encode()).hexdigest() == r["repaired_sha256"]


def test_a_long_run_takes_the_same_edits_as_turn_by_turn():
    mark = C.USER
    marks, after, state, done = bytes([mark] * 1000), C.AT_END, 0, ""
    rests = [after]
    for _ in marks:
        rests.append(C.before(C.power(mark, 0), rests[-1]))
    for rest in rests[-2::-1]:
        edit, state = C.choose(mark, 0, state, rest)
        done += edit
    while C.AT_END[state]:
        done, state = done + "I", C.NEXT_ROLE[state] + 1
    assert C.repair(marks, 0, C.AT_END, True)[0] == done


def test_no_turns_no_reports(spark):
    assert C.repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
