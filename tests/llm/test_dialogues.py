"""Repaired conversations against a direct search over all edits."""

import hashlib
import random

import pytest

from requestlens.llm import dialogues

SPACE = " \t\n\v\f\r"
SCHEMA = "conv_id long, turn long, role string, text string"


def expected(rows):
    """What a report says about one conversation's (turn, role, text) rows, by plain recursion."""
    rows = sorted(
        ((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]),
    )
    turns = [t for t, _, _ in rows if t is not None]
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        faults.append("b" if not end else "d" if (role, text) in seen else "-" if end in ".!?" else "t")
        seen.add((role, text))
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    full = {"u": "user", "a": "assistant"}
    # From the last turn to the first: the cheapest (cost, audit, lines) after each last role.
    best = {"": (0, "", []), "s": (4, "II", ["user:", "assistant:"]), "u": (2, "I", ["assistant:"]), "a": (0, "", [])}
    for (_, role, text), fault in reversed(list(zip(rows, faults))):
        options = {last: [(3 + best[last][0], "D" + best[last][1], best[last][2])] for last in follow}
        extra = 1 if fault == "t" else 0
        for last in follow:
            if fault in "bd":
                continue
            if role[:1] and role[:1] in follow[last]:
                cost, audit, lines = best[role[:1]]
                options[last].append((extra + cost, "K" + audit, [f"{role}:{text}", *lines]))
            given = follow[last][-1]
            cost, audit, lines = best[given]
            options[last].append((2 + extra + cost, "R" + audit, [f"{full[given]}:{text}", *lines]))
        best = {last: min(found) for last, found in options.items()}
        for _ in range(3):
            for last in follow:
                cost, audit, lines = best[follow[last][-1]]
                best[last] = min(best[last], (2 + cost, "I" + audit, [f"{full[follow[last][-1]]}:", *lines]))
    cost, audit, lines = best[""]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *(faults.count(f) for f in "bdt"),
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    ), lines


def made_up_conversations(count, longest, seed):
    """Random turns, made up for the test, with every fault and odd roles."""
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "ü. ", None, "So it is.\t", "x", "Fine. Good.", "é"]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None, "speaker"]
    rows = []
    for conv in range(count):
        for _ in range(rng.randint(1, longest)):
            turn = rng.choice([None, *range(longest)])
            rows.append((conv, turn, rng.choice(roles), rng.choice(texts)))
    return rows


@pytest.mark.parametrize("run_bits", [1, 10])
def test_report_equals_direct_search(spark, monkeypatch, run_bits):
    monkeypatch.setattr(dialogues, "RUN_BITS", run_bits)
    rows = made_up_conversations(150, 9, seed=run_bits) + made_up_conversations(1, 300, seed=7)
    got = {r[0]: tuple(r[1:]) for r in dialogues.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {c: expected([r[1:] for r in rows if r[0] == c])[0] for c in {r[0] for r in rows}}
    assert got == want


def test_repaired_turns_are_the_hashed_lines(spark):
    rows = made_up_conversations(40, 9, seed=3)
    turns = dialogues.repaired_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "place").collect()
    for conv in {r[0] for r in rows}:
        lines = [f"{t['role']}:{t['text']}" for t in turns if t["conv_id"] == conv]
        assert lines == expected([r[1:] for r in rows if r[0] == conv])[1]
        assert [t["place"] for t in turns if t["conv_id"] == conv] == list(range(len(lines)))


def test_conversations_without_turns_and_odd_columns(spark):
    turns = spark.createDataFrame([(1, 5, "user", "Hi.", 0), (None, 1, "user", "Hm.", 0)], SCHEMA + ", key int")
    named = spark.createDataFrame([(1,), (2,)], "conv_id long")
    got = {r["conv_id"]: r for r in dialogues.repair_report(turns, named).collect()}
    assert got.keys() == {None, 1, 2}
    assert (got[1]["audit"], got[1]["cost"]) == ("KI", 2)
    assert tuple(got[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert dialogues.repair_report(turns.limit(0)).count() == 0
