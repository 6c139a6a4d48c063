"""Repair of damaged conversations with the cheapest edits.

A sound conversation is empty, or it has an optional system turn and then pairs
of a user's and an assistant's turn. Every turn is kept, gets another role or is
deleted, and turns without text may be inserted. The cost still to come at every
place and state follows from the end of a conversation. Edits that lie on a
cheapest way are the arcs of a graph, whose places are ranked by the first
letter of their audits; no two such edits of a place share a letter, so the
ranks of longer audits agree with it. Pointers that double from one step to two,
four, eight and so on then read the least audit without walking turn by turn.

A conversation is cut into runs of at most ``RUN_TURNS`` turns. Tasks work on
runs alone; what joins them is four numbers a run, so that one endless
conversation is spread like many short ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.sources.staged import stored

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
#: A run holds at most two to this power turns.
RUN_BITS = 10
#: Turns whose graph is in memory at once.
_BLOCK_TURNS = 1 << 15
_SPACES = " \t\n\v\f\r"

# States: nothing yet, after the system turn, after a user's turn, after an assistant's turn.
#: State after a user's or assistant's turn that is inserted or gets its role here.
_NEXT = np.array([2, 2, 3, 2])
#: State after keeping a turn, by initial of its role (s, u, a, others) and state; -1 if not allowed.
_KEEP = np.array([[1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1], [-1, -1, -1, -1]])
#: What is left to pay after the last turn: the inserts that complete a pair.
_END = np.array([0, 2 * INSERT_COST, INSERT_COST, 0])
_NEVER = 1 << 40
_INITIALS = np.full(256, 3)
_INITIALS[[ord(c) for c in "sua"]] = 0, 1, 2
#: Edits in the order of their letters.
_LETTERS = np.frombuffer(b"DIKR", np.uint8)


class _Runs:
    """The turns of several runs, one after another, with a place behind each run's last turn."""

    def __init__(self, roles: list[str], faults: list[str]):
        self.sizes = np.array([len(r) for r in roles])
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        self.ends = self.starts + self.sizes
        self.initials = _INITIALS[np.frombuffer((" ".join(roles) + " ").encode(), np.uint8)]
        fault = np.frombuffer((" ".join(faults) + " ").encode(), np.uint8)
        self.extra = np.where(fault == ord("t"), TRUNCATED_COST, 0)
        self.extra[(fault == ord("b")) | (fault == ord("d"))] = _NEVER

    def options(self, at: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cost of deleting, keeping and re-roling the turns ``at``, and the state after keeping."""
        after = costs[at + 1]
        keep = _KEEP[self.initials[at]]
        extra = self.extra[at][:, None, None]
        kept = np.take_along_axis(after, np.maximum(keep, 0)[:, :, None], axis=1) + extra
        kept[keep < 0] = _NEVER
        return np.stack([after + DELETE_COST, kept, after[:, _NEXT] + REROLE_COST + extra]), keep

    def costs(self, ends: np.ndarray) -> np.ndarray:
        """Least cost from every place and state on, given the costs behind each run.

        ``ends`` has the shape (runs, states, cases), the result (places, states, cases).
        """
        costs = np.full((len(self.initials), *ends.shape[1:]), _NEVER)
        costs[self.ends] = ends
        longest = np.argsort(-self.sizes, kind="stable")
        sizes, starts = self.sizes[longest], self.starts[longest]
        for k in range(int(sizes[0]) - 1, -1, -1):
            at = starts[: np.searchsorted(-sizes, -k)] + k
            best = self.options(at, costs)[0].min(axis=0)
            # Two inserts in a row lead back to the same state, or complete a pair after a system turn.
            for _ in range(2):
                best = np.minimum(best, best[:, _NEXT] + INSERT_COST)
            costs[at] = np.minimum(best, _NEVER)
        return costs

    def audits(self, ends: np.ndarray, last: np.ndarray) -> tuple[list[list[str]], np.ndarray, np.ndarray]:
        """Per run and state before it: the least audit of the cheapest edits, the state behind
        the run, and the cost. ``last`` marks runs that end a conversation."""
        costs = self.costs(ends[:, :, None])
        places = len(costs)
        arcs = np.full((places, 4, 4), -1)
        at = np.delete(np.arange(places), self.ends)
        node = at[:, None] * 4 + np.arange(4)
        (deleted, kept, reroled), keep = self.options(at, costs)
        best = costs[at]
        arcs[at, :, 0] = np.where((deleted == best)[..., 0], node + 4, -1)
        arcs[at, :, 2] = np.where((kept == best)[..., 0] & (keep >= 0), (at[:, None] + 1) * 4 + keep, -1)
        arcs[at, :, 3] = np.where((reroled == best)[..., 0], (at[:, None] + 1) * 4 + _NEXT, -1)
        at = np.union1d(at, self.ends[last])
        inserted = (costs[at][:, _NEXT] + INSERT_COST == costs[at])[..., 0]
        arcs[at, :, 1] = np.where(inserted, at[:, None] * 4 + _NEXT, -1)

        arcs = arcs.reshape(-1, 4)
        letter = (arcs >= 0).argmax(axis=1)
        step = arcs[np.arange(len(arcs)), letter]
        going = step >= 0
        jump = np.where(going, step, np.arange(len(arcs)))
        jumps, length = [jump], going.astype(np.int64)
        while going[jump].any():
            length = length + length[jump]
            jump = jump[jump]
            jumps.append(jump)
        first = (self.starts[:, None] * 4 + np.arange(4)).ravel()
        sizes = length[first]
        until = np.cumsum(sizes)
        node = np.repeat(first, sizes)
        place = np.arange(len(node)) - np.repeat(until - sizes, sizes)
        for k, jump in enumerate(jumps):
            node = np.where(place >> k & 1, jump[node], node)
        letters = _LETTERS[letter[node]].tobytes().decode()
        pieces = [letters[b - n : b] for n, b in zip(sizes.tolist(), until.tolist())]
        pieces = [pieces[k : k + 4] for k in range(0, len(pieces), 4)]
        return pieces, jumps[-1][first].reshape(-1, 4) % 4, costs[self.starts][..., 0]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces of the batches with a bounded number of turns."""
    for batch in batches:
        block = batch["roles"].str.len().cumsum() // _BLOCK_TURNS
        yield from (part for _, part in batch.groupby(block))


def _run_costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the least cost between each state before and each state behind a run."""
    for part in _blocks(batches):
        runs = _Runs(part["roles"].tolist(), part["faults"].tolist())
        ends = np.where(np.eye(4, dtype=bool), 0, _NEVER)
        costs = runs.costs(np.broadcast_to(ends, (len(part), 4, 4)))[runs.starts]
        yield part.assign(costs=list(costs.reshape(-1, 16)))


def _costs_ahead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the cost behind each run; the runs of a conversation come last one first."""
    key, ahead, following = None, None, ""
    for batch in batches:
        rows = []
        for conversation, roles, costs in zip(batch["key"], batch["roles"], batch["costs"]):
            last = following == "" or conversation != key
            if last:
                key, ahead, following = conversation, _END, ""
            rows.append((ahead, last, following))
            ahead = np.minimum((costs.reshape(4, 4) + ahead).min(axis=1), _NEVER)
            following = roles[0]
        yield batch.drop(columns="costs").assign(
            ahead=[r[0] for r in rows], last=[r[1] for r in rows], following=[r[2] for r in rows]
        )


def _run_audits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the least audits of each run for the four states before it."""
    for part in _blocks(batches):
        runs = _Runs(part["roles"].tolist(), part["faults"].tolist())
        audits, states, costs = runs.audits(np.stack(part["ahead"].to_list()), part["last"].to_numpy(bool))
        lines = (part["roles"] + part["following"]).tolist()
        illegal = [len(x) - 1 - sum(map(x.count, ("su", "ua", "au"))) for x in lines]
        yield part[["key", "run"]].assign(
            audits=audits, states=list(states), cost=costs[:, 0], illegal=illegal
        )


def _chosen_audits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow each conversation's states from its first run on."""
    key, state, first = None, 0, True
    for batch in batches:
        audits, costs = [], []
        for conversation, pieces, states, cost in zip(batch["key"], batch["audits"], batch["states"], batch["cost"]):
            starts = first or conversation != key
            if starts:
                key, state, first = conversation, 0, False
            audits.append(pieces[state])
            costs.append(cost if starts else 0)
            state = states[state]
        yield batch[["key", "run", "illegal"]].assign(audit=audits, cost=costs)


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, list[tuple[str, str]]]]:
    """The repaired turns in order, a few at a time, each time with their conversation.

    A row with an audit comes before the turns that it is about.
    """
    key, started, audit, at, role = None, False, "", 0, ""

    def other() -> str:
        return "assistant" if role.startswith("u") else "user"

    def inserts() -> Iterator[tuple[str, str]]:
        nonlocal at, role
        while at < len(audit) and audit[at] == "I":
            role = other()
            at += 1
            yield role, ""

    for batch in batches:
        for conversation, piece, own_role, text in zip(batch["key"], batch["audit"], batch["role"], batch["text"]):
            if started and conversation != key:
                yield key, list(inserts())
            if not started or conversation != key:
                key, started, audit, at, role = conversation, True, "", 0, ""
            if piece is not None:
                audit, at = audit[at:] + piece, 0
                continue
            turns = list(inserts())
            if audit[at] != "D":
                role = own_role if audit[at] == "K" else other()
                turns.append((role, text))
            at += 1
            yield key, turns
    if started:
        yield key, list(inserts())


def _repaired_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key, place, rows = None, 0, []
    for conversation, turns in _repaired(batches):
        place = place if conversation == key else 0
        key = conversation
        for role, text in turns:
            rows.append((key, place, role, text))
            place += 1
        if len(rows) >= 1000:
            yield pd.DataFrame(rows, columns=["key", "place", "role", "text"])
            rows = []
    yield pd.DataFrame(rows, columns=["key", "place", "role", "text"])


def _repaired_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key, digest, between, rows = None, None, b"", []
    for conversation, turns in _repaired(batches):
        if digest is None or conversation != key:
            if digest is not None:
                rows.append((key, digest.hexdigest()))
            key, digest, between = conversation, hashlib.sha256(), b""
        for role, text in turns:
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
        if len(rows) >= 10000:
            yield pd.DataFrame(rows, columns=["key", "repaired_sha256"])
            rows = []
    if digest is not None:
        rows.append((key, digest.hexdigest()))
    yield pd.DataFrame(rows, columns=["key", "repaired_sha256"])


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """All turns with a number that rises in the order of each conversation."""
    rows = turns.select(
        F.col("conv_id").cast("string").alias("key"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    order = ["key", "turn", "role", "text"]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(sorted_rows.withColumn("id", F.monotonically_increasing_id()), "turns")


def _turn_runs(ordered: DataFrame) -> DataFrame:
    """Runs of turns: initials of their roles, and each turn's first fault (b, d, t or -)."""
    end = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    initial = F.left("role", F.lit(1))
    facts = ordered.select(
        "key",
        "id",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("role"),
        F.when(end == "", "b").when(end.isin(".", "!", "?"), "-").otherwise("t").alias("fault"),
        F.md5(F.concat("role", F.lit("\n"), "text")).alias("content"),
    )
    first = facts.groupBy("key", "content").agg(F.min("id").alias("id")).select("id", F.lit(True).alias("first"))
    repeated = F.col("first").isNull() & (F.col("fault") != "b")
    facts = facts.join(first, "id", "left").withColumn("fault", F.when(repeated, "d").otherwise(F.col("fault")))
    in_order = F.array_sort(F.collect_list(F.struct("id", "role", "fault")))
    return (
        facts.groupBy("key", F.shiftright("id", RUN_BITS).alias("run"))
        .agg(in_order.alias("turns"))
        .select("key", "run", F.array_join("turns.role", "").alias("roles"), F.array_join("turns.fault", "").alias("faults"))
    )


def _audited_runs(runs: DataFrame) -> DataFrame:
    """The edits of every run: key, run, illegal, audit, cost (all of it on the first run)."""
    run = "key string, run long, roles string, faults string"
    ahead = (
        runs.mapInPandas(_run_costs, f"{run}, costs array<long>")
        .repartition("key")
        .sortWithinPartitions("key", F.desc("run"))
        .mapInPandas(_costs_ahead, f"{run}, ahead array<long>, last boolean, following string")
    )
    return (
        ahead.repartition("key", "run")
        .mapInPandas(
            _run_audits, "key string, run long, audits array<string>, states array<long>, cost long, illegal long"
        )
        .repartition("key")
        .sortWithinPartitions("key", "run")
        .mapInPandas(_chosen_audits, "key string, run long, illegal long, audit string, cost long")
    )


def _edited(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of each conversation in order, each run's audit before its first turn."""
    pieces = audits.select(
        "key", F.shiftleft("run", RUN_BITS).alias("id"), "audit",
        F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"),
    )
    turns = ordered.select("key", "id", F.lit(None).cast("string").alias("audit"), "role", "text")
    return (
        pieces.union(turns).repartition("key").sortWithinPartitions("key", "id", F.col("audit").isNull())
    )


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations of ``turns`` (conv_id, turn, role, text), turn by turn.

    Returns conv_id, place (from 0), role and text; what is faulty and how turns
    are edited is told by ``repair_report``. Conversations without any turn left
    have no rows.
    """
    ordered = _ordered_turns(turns)
    edited = _edited(ordered, _audited_runs(_turn_runs(ordered)))
    repaired = edited.mapInPandas(_repaired_turns, "key string, place long, role string, text string")
    return repaired.select(F.col("key").cast(turns.schema["conv_id"].dataType).alias("conv_id"), "place", "role", "text")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and repaired text of every conversation of ``turns``.

    The turns of a conversation are taken by ``turn``, nulls first, ties by role
    and text. A turn's first fault counts: ``blank`` without anything but white
    space, ``duplicate`` if an earlier turn has its role and text, ``truncated``
    if it doesn't end in a full stop, exclamation or question mark. Blank and
    duplicate turns have to be deleted. ``gaps`` are missing turn numbers between
    the least and the largest, ``illegal`` are neighbours whose roles can't
    follow each other. ``audit`` has a letter for each edit (Delete, Insert,
    Keep, Rerole), ``cost`` their price; of equally cheap audits the least text
    is taken. ``repaired_sha256`` is the hash of the lines ``role:text``.

    A null role or text counts as one space, a null conv_id as a conversation of
    its own. ``conversations`` may name further conversations by conv_id; those
    without turns get zeros and the hash of the empty text. Other columns are
    ignored; an empty table gives an empty result.
    """
    ordered = _ordered_turns(turns)
    runs = stored(_turn_runs(ordered), "runs")
    audits = stored(_audited_runs(runs), "audits")
    hashes = _edited(ordered, audits).mapInPandas(_repaired_hashes, "key string, repaired_sha256 string")
    numbers = ordered.groupBy("key").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps")
    )

    def faults(letter: str) -> F.Column:
        return F.sum(F.length("faults") - F.length(F.replace("faults", F.lit(letter), F.lit(""))))

    counted = runs.groupBy("key").agg(
        faults("b").alias("blank"), faults("d").alias("duplicate"), faults("t").alias("truncated")
    )
    edits = audits.groupBy("key").agg(
        F.sum("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("run", "audit")))["audit"], "").alias("audit"),
    )
    named = turns if conversations is None else conversations
    parts = named.select(F.col("conv_id").cast("string").alias("key")).distinct()
    for part in (numbers, counted, edits, hashes):
        parts = parts.unionByName(part, allowMissingColumns=True)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    empty = hashlib.sha256().hexdigest()
    return parts.groupBy(F.col("key").cast(turns.schema["conv_id"].dataType).alias("conv_id")).agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.lit(empty)).alias("repaired_sha256"),
    )
