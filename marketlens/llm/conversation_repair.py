"""Repair of broken conversations with the fewest, cheapest edits.

Turns may be blank, repeated, cut off, missing or under the wrong role.  A repaired
conversation is an optional system turn and then user and assistant turns in
alternation.  Walking back from a conversation's end gives the least cost from each
place and state on.  The edits on some cheapest way form a graph, in which the
alphabetically least audit (the string of the edits' initials) is looked for: edits are
ranked by what an audit says over the next 1, 2, 4 ... edits from there, with pointers
that skip as far.  The ranks choose the first edit, the pointers give the rest.

Turns are put in order by one range sort of all rows, so a conversation may be of any
length.  What goes through one task for each conversation is a few bytes a turn, and
for the repaired text a stream that is never held as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.batches import BATCH_ROWS, limit_batches
from marketlens.session import fresh_folder

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
EDITS = b"DIKR"
FAULTS = ("sound", "truncated", "blank", "duplicate")
INITIALS = "sua"
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the turn that a state asks for next: a user turn, after a user turn an assistant's.
ASKED = (USER, USER, ASSISTANT, USER)
_NEVER = 1 << 40
#: Turns of a conversation whose edits are ranked at a time, and turns of short conversations taken together.
PIECE = 1 << 16
TOGETHER = 1 << 13


def _kept(initial: int, state: int) -> int | None:
    """The state after an unchanged turn, if it may stand there."""
    if initial == 0:
        return SYSTEM if state == START else None
    return ASKED[state] if initial < 3 and ASKED[state] == (USER, ASSISTANT)[initial - 1] else None


class _Step(NamedTuple):
    """What a turn adds: the least costs from each state before it, less a common
    part; that part; and for each state and edit (in the order of EDITS) where the edit
    leads, counted from the turn's first state, or -1 if it is on no cheapest way."""

    before: tuple[int, ...]
    common: int
    leads: list[list[int]]


def _step(fault: int, initial: int, after: tuple[int, ...] | None) -> _Step:
    """The step over a turn, given the costs after it.  Without any, this is the end
    of the conversation."""
    if after is None:
        ways = [{} for _ in range(4)]
        cost = [0, _NEVER, _NEVER, 0]
    else:
        ways = []
        for state in range(4):
            way = {0: (DELETE + after[state], 4 + state)}
            if fault < 2:
                kept, extra = _kept(initial, state), CUT_OFF * fault
                if kept is not None:
                    way[2] = (extra + after[kept], 4 + kept)
                way[3] = (extra + REROLE + after[ASKED[state]], 4 + ASKED[state])
            ways.append(way)
        cost = [min(c for c, _ in way.values()) for way in ways]
    for _ in range(2):
        cost = [min(cost[s], INSERT + cost[ASKED[s]]) for s in range(4)]
    for state in range(4):
        ways[state][1] = (INSERT + cost[ASKED[state]], ASKED[state])
    leads = [[ways[s][e][1] if e in ways[s] and ways[s][e][0] == cost[s] else -1 for e in range(4)] for s in range(4)]
    least = min(cost)
    return _Step(tuple(c - least for c in cost), least, leads)


def _least_paths(leads: np.ndarray, steps: np.ndarray, bounds: np.ndarray, states: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The least audit of each stretch of steps from its given state on, and the state after it."""
    targets = leads[steps]
    place, state, edit = np.nonzero(targets >= 0)
    count = len(place)
    target = targets[place, state, edit] + 4 * place
    # Edits are numbered by place, state and letter, so the first of a node is its least.
    first = np.searchsorted(4 * place + state, np.arange(4 * len(steps) + 1))
    has_any = np.append(first[1:] > first[:-1], False)
    inside = target < 4 * bounds[np.searchsorted(bounds, place, side="right")]
    onward = np.where(inside, target, 4 * len(steps))
    follow = np.append(np.where(has_any[onward], first[onward], count), count)
    rank, pointers = np.append(edit + 1, 0), [follow]
    while (pointers[-1] != count).any():
        rank = np.unique(rank * (count + 5) + rank[pointers[-1]], return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])
    audits, ends = [], states.copy()
    for i, (start, last) in enumerate(zip(4 * bounds[:-1] + states, states)):
        choice = np.arange(first[start], first[start + 1])
        path = choice[np.argmin(rank[choice])][None] if len(choice) else np.zeros(0, np.int64)
        for skip in pointers:
            if not len(path) or path[-1] == count:
                break
            path = np.concatenate([path, skip[path]])
        path = path[path != count]
        audits.append(np.frombuffer(EDITS, np.uint8)[edit[path]].tobytes())
        ends[i] = target[path[-1]] % 4 if len(path) else last
    return audits, ends


def cheapest_edits(conversations: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list[int], list[str]]:
    """Cost and audit of each conversation, given as its turns' faults and initials
    (places in FAULTS and INITIALS; 3 for any other role)."""
    # Few different steps occur, however many turns there are.
    end = _step(0, 0, None)
    known, numbers = [end], {}
    costs, steps = [], []
    for faults, initials in conversations:
        after, cost, taken = end.before, end.common, np.zeros(len(faults) + 1, np.int32)
        for i in range(len(faults) - 1, -1, -1):
            met = (int(faults[i]), int(initials[i]), after)
            if met not in numbers:
                numbers[met] = len(known)
                known.append(_step(*met))
            taken[i] = numbers[met]
            after, cost = known[taken[i]].before, cost + known[taken[i]].common
        costs.append(cost + after[START])
        steps.append(taken)
    leads = np.array([step.leads for step in known])
    audits = [b""] * len(steps)
    short = [i for i, s in enumerate(steps) if len(s) <= PIECE]
    if short:
        bounds = np.cumsum([0] + [len(steps[i]) for i in short])
        found = _least_paths(leads, np.concatenate([steps[i] for i in short]), bounds, np.zeros(len(short), np.int64))[0]
        for i, audit in zip(short, found):
            audits[i] = audit
    for i in set(range(len(steps))) - set(short):
        parts, state = [], np.zeros(1, np.int64)
        for a in range(0, len(steps[i]), PIECE):
            piece = steps[i][a : a + PIECE]
            (part,), state = _least_paths(leads, piece, np.array([0, len(piece)]), state)
            parts.append(part)
        audits[i] = b"".join(parts)
    return costs, [a.decode() for a in audits]


def order_turns(turns: DataFrame) -> DataFrame:
    """All turns with their ``place`` in one order of all conversations: by ``turn``
    (missing ones first), then role and text.  A missing role or text is one space.

    The result is a table in the shared folder, as the places must not change.
    """
    path = fresh_folder(turns.sparkSession, "turns")
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    keys = ["conv_id", "turn", "role", "text"]
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    return turns.sparkSession.read.parquet(path)


def find_faults(ordered: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``place``, and numbers for the first ``fault`` that applies and the role's ``initial``."""
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cut = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    first = ordered.where(~blank).groupBy("conv_id", "role", F.md5("text")).agg(F.min("place").alias("place"))
    letter, initial = F.substring("role", 1, 1), F.lit(len(INITIALS))
    for number, known in enumerate(INITIALS):
        initial = F.when(letter == known, number).otherwise(initial)
    fault = F.when(blank, 2).when(cut, 1).otherwise(0)
    rows = ordered.select("conv_id", "turn", "place", fault.alias("fault"), initial.alias("initial"))
    rows = rows.join(first.select("place", F.lit(True).alias("new")), "place", "left")
    return rows.withColumn("fault", F.when((F.col("fault") != 2) & F.col("new").isNull(), 3).otherwise(F.col("fault"))).drop("new")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, np.ndarray]]:
    """Each conversation's id and its other columns, from batches sorted by ``conv_id``."""

    def parts() -> Iterator[tuple[object, np.ndarray]]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rest = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]])
            at = 0
            for key, same in groupby(ids):
                size = sum(1 for _ in same)
                yield key, rest[:, at : at + size]
                at += size

    for key, found in groupby(parts(), key=lambda part: part[0]):
        yield key, np.concatenate([rows for _, rows in found], 1)


def plan_repairs(ordered: DataFrame) -> DataFrame:
    """For each conversation its numbers of faults, and the cost and audit of its repair.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``illegal`` the neighbours whose roles can't follow each other.  In the ``audit``, K
    keeps a turn, R gives it the role that is due, D deletes it and I inserts one
    without text.
    """
    legal = np.zeros(16, bool)
    legal[[INITIALS.index(a) * 4 + INITIALS.index(b) for a, b in ("su", "ua", "au")]] = True
    fields = ["gaps", "blank", "duplicate", "truncated", "illegal"]

    def described(held: list[tuple[object, np.ndarray]]) -> pa.RecordBatch:
        rows = []
        for _, (turn, known, fault, initial) in held:
            turn, pairs = turn[known == 1], initial[:-1] * 4 + initial[1:]
            gaps = int(turn[-1] - turn[0]) + 1 - len(np.unique(turn)) if len(turn) else 0
            rows.append([gaps, *[int((fault == FAULTS.index(f)).sum()) for f in fields[1:4]], int((~legal[pairs]).sum())])
        costs, audits = cheapest_edits([(fault, initial) for _, (_, _, fault, initial) in held])
        counts = [pa.array(c, pa.int64()) for c in zip(*rows)]
        return pa.RecordBatch.from_arrays(
            [pa.array([key for key, _ in held], id_type), *counts, pa.array(costs, pa.int64()), pa.array(audits)],
            ["conv_id", *fields, "cost", "audit"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for found in _conversations(batches):
            held.append(found)
            size += found[1].shape[1]
            if size >= TOGETHER:
                yield described(held)
                held, size = [], 0
        if held:
            yield described(held)

    id_type = pa.int64()
    rows = find_faults(ordered).repartition("conv_id").sortWithinPartitions("conv_id", "place").select(
        F.col("conv_id").cast("long"), F.coalesce("turn", F.lit(0)).cast("long").alias("turn"),
        F.col("turn").isNotNull().cast("long").alias("known"), F.col("fault").cast("long"), F.col("initial").cast("long"),
    )
    return rows.mapInArrow(run, "conv_id long, " + ", ".join(f"{f} long" for f in fields) + ", cost long, audit string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, int, str, str]]:
    """The turns that remain or are new, from rows in order of conversation and place,
    where each conversation's audit comes before its turns."""
    key, edits, at, state, position = None, "", 0, START, 0

    def inserted() -> Iterator[tuple[int | None, int, str, str]]:
        nonlocal at, state, position
        while at < len(edits) and edits[at] == "I":
            state, at, position = ASKED[state], at + 1, position + 1
            yield key, position - 1, ("user", "assistant")[state - USER], ""

    for batch in batches:
        for conv, place, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            if place < 0:
                key, edits, at, state, position = conv, text, 0, START, 0
            else:
                edit, at = edits[at], at + 1
                if edit == "K":
                    state = (SYSTEM, USER, ASSISTANT)[INITIALS.index(role[0])]
                elif edit == "R":
                    state = ASKED[state]
                    role = ("user", "assistant")[state - USER]
                if edit != "D":
                    position += 1
                    yield key, position - 1, role, text
            yield from inserted()


def _with_audits(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    limit_batches(ordered.sparkSession)
    turns = ordered.select(F.col("conv_id").cast("long"), "place", "role", "text")
    audits = plans.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    return turns.unionByName(audits).repartition("conv_id").sortWithinPartitions("conv_id", "place")


def repaired_turns(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` from 0, ``role`` and ``text``."""

    names = ["conv_id", "position", "role", "text"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = _repaired(batches)
        while held := list(islice(turns, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    return _with_audits(ordered, plans).mapInArrow(run, "conv_id long, position long, role string, text string")


def repaired_digests(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of each repaired conversation that has a turn, as lines
    ``role:text``.  The text streams through the hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, turns in groupby(_repaired(batches), key=lambda turn: turn[0]):
            digest = hashlib.sha256()
            for _, position, role, text in turns:
                digest.update(("\n" * (position > 0) + f"{role}:{text}").encode())
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    return _with_audits(ordered, plans).mapInArrow(run, "conv_id long, sha256 string")
