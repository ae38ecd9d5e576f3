"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty or has an optional system turn and then user and assistant turns in pairs. Turns may be kept,
given another role, deleted or inserted. The cheapest edits come from a shortest path through four states: nothing yet, after the
system turn, after a user turn, after an assistant turn.

Equal neighbouring turns (same role and fault) form a run. What a turn costs between any two states is a 4 x 4 matrix under
minimum and sum; a run's matrix is the product of cached powers of two. These products are associative, so a
long conversation is cut where Spark cut its sorted rows: each part is measured by itself, the costs are chained backwards
over the parts, and each part then lists its own edits.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statusfold.session import checkpointed

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
WHITE = " \t\n\x0b\x0c\r"

#: State after a turn of each role; the role that edits can give next, and the state it leads to.
KEEP = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
NEXT = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
#: Turns to insert at the end of a conversation, by state.
MISSING = (0, 2, 1, 0)


def _times(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Product under minimum and sum."""
    return (one[:, :, None] + other[None]).min(1)


def _inserts() -> np.ndarray:
    costs = np.full((4, 4), np.inf)
    for state in range(4):
        at = state
        for number in range(4):
            costs[state, at] = min(costs[state, at], number * INSERT)
            at = NEXT[at][1]
    return costs


_INSERTS = _inserts()
END = np.array([INSERT * number for number in MISSING], float)


def choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in a state, in alphabetical order without insertions: (initial, cost, next state).

    ``symbol`` is the role's initial, ``o`` for others, in capitals for a truncated text, or ``x`` for a turn that must go.
    """
    yield "D", DELETE, state
    if symbol != "x":
        extra = TRUNCATED * symbol.isupper()
        if symbol.lower() in KEEP[state]:
            yield "K", extra, KEEP[state][symbol.lower()]
        yield "R", REROLE + extra, NEXT[state][1]


@lru_cache(maxsize=None)
def power(symbol: str, exponent: int) -> np.ndarray:
    """Costs of ``2 ** exponent`` turns of ``symbol`` between any two states, insertions before them included."""
    if exponent:
        half = power(symbol, exponent - 1)
        return _times(half, half)
    turn = np.full((4, 4), np.inf)
    for state in range(4):
        for _, cost, after in choices(symbol, state):
            turn[state, after] = min(turn[state, after], cost)
    return _times(_INSERTS, turn)


def runs(symbols: str) -> list[tuple[str, int]]:
    return [(symbol, sum(1 for _ in same)) for symbol, same in itertools.groupby(symbols)]


def _before(run: tuple[str, int], costs: np.ndarray) -> np.ndarray:
    """Costs to the end before a run, from those after it."""
    symbol, length = run
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            costs = (power(symbol, exponent) + costs).min(1)
    return costs


@lru_cache(maxsize=50_000)
def measure(symbols: str) -> tuple[float, ...]:
    """The matrix of a part of a conversation, row by row."""
    columns = []
    for after in range(4):
        costs = np.where(np.arange(4) == after, 0.0, np.inf)
        for run in reversed(runs(symbols)):
            costs = _before(run, costs)
        columns.append(costs)
    return tuple(np.array(columns).T.ravel().tolist())


@lru_cache(maxsize=50_000)
def unroll(symbols: str, after: tuple[float, ...], state: int) -> tuple[int, str, str]:
    """Last state, edits and their roles for a part that begins in ``state``: the cheapest, alphabetically first of equal ones."""
    parts = runs(symbols)
    costs = [np.array(after)]
    for run in reversed(parts):
        costs.append(_before(run, costs[-1]))
    edits, roles = [], []
    for (symbol, length), end in zip(parts, costs[-2::-1], strict=True):
        # Costs before each turn of the run, from its end.
        steps = [end]
        for _ in range(length):
            steps.append((power(symbol, 0) + steps[-1]).min(1))
        for left in range(length, 0, -1):
            now, then = steps[left], steps[left - 1]
            while True:
                options = [(edit, to, cost + then[to]) for edit, cost, to in choices(symbol, state)]
                options.append(("I", NEXT[state][1], INSERT + now[NEXT[state][1]]))
                edit, state = min((edit, to) for edit, to, total in options if total == now[state])
                edits.append(edit)
                roles.append("-" if edit == "D" else " sua"[state])
                if edit != "I":
                    break
    return state, "".join(edits), "".join(roles)


def _illegal(initials: str) -> int:
    return sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in itertools.pairwise(initials))


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation the costs after each of its parts, its cheapest cost and its illegal neighbours."""
    for batch in batches:
        found = []
        for conv_id, parts in zip(batch.column("conv_id").to_pylist(), batch.column("parts").to_pylist(), strict=True):
            costs, afters = END, []
            for part in reversed(parts):
                afters.append((part["chunk"], costs.tolist()))
                costs = (np.array(part["matrix"]).reshape(4, 4) + costs).min(1)
            illegal = sum(part["illegal"] for part in parts)
            illegal += sum(_illegal(one["last"] + other["first"]) for one, other in itertools.pairwise(parts))
            first = parts[0]["chunk"]
            found += [(conv_id, chunk, after, chunk == first, int(costs[0]), illegal) for chunk, after in afters]
        names = ["conv_id", "chunk", "after", "opens", "cost", "illegal"]
        types = [pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.bool_(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([row[at] for row in found], kind) for at, kind in enumerate(types)], names=names)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        initials = batch.column("initials").to_pylist()
        matrices = [measure(symbols) for symbols in batch.column("symbols").to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch.column("conv_id"), batch.column("chunk"), pa.array(matrices, pa.list_(pa.float64())), pa.array(map(_illegal, initials), pa.int64()),
            pa.array([one[0] for one in initials]), pa.array([one[-1] for one in initials]),
        ], names=["conv_id", "chunk", "matrix", "illegal", "first", "last"])


def _list_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of each part for every state it may begin in; a conversation's first part begins in state 0."""
    kind = pa.list_(pa.struct([("state", pa.int32()), ("edits", pa.string()), ("roles", pa.string())]))
    for batch in batches:
        columns = (batch.column(name).to_pylist() for name in ("symbols", "after", "opens"))
        found = [
            [dict(zip(("state", "edits", "roles"), unroll(symbols, tuple(after), state), strict=True)) for state in range(1 if opens else 4)]
            for symbols, after, opens in zip(*columns, strict=True)
        ]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("place"), pa.array(found, kind)], names=["conv_id", "place", "ways"])


def _pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of whole conversations: each part goes on in the state its predecessor left."""
    kind = pa.list_(pa.struct([("place", pa.int64()), ("edits", pa.string()), ("roles", pa.string())]))
    for batch in batches:
        picked = []
        for parts in batch.column("parts").to_pylist():
            state, own = 0, []
            for part in parts:
                way = part["ways"][state if len(part["ways"]) > 1 else 0]
                state = way["state"]
                own.append({"place": part["place"], "edits": way["edits"], "roles": way["roles"]})
            own[-1]["edits"] += "I" * MISSING[state]
            own[-1]["roles"] += "ua"[2 - MISSING[state] :]
            picked.append(own)
        audits = ["".join(part["edits"] for part in own) for own in picked]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(audits, pa.string()), pa.array(picked, kind)], names=["conv_id", "audit", "parts"])


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each edit but deletions; turns inserted before a place have steps below 0."""
    roles_of = {"s": "system", "u": "user", "a": "assistant"}
    for batch in batches:
        found = []
        for conv_id, place, edits, roles in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "place", "edits", "roles")), strict=True):
            step = -len(edits)
            for edit, role in zip(edits, roles, strict=True):
                if edit == "I":
                    found.append((conv_id, place, step, edit, roles_of[role]))
                    step += 1
                    continue
                if edit != "D":
                    found.append((conv_id, place, 0, edit, roles_of[role] if edit == "R" else None))
                place, step = place + 1, -len(edits)
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[at] for row in found], kind) for at, kind in enumerate(types)], names=["conv_id", "place", "step", "edit", "new_role"]
        )


def place_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) sorted and numbered by ``place``; kept in the checkpoint folder."""
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    # The last key lets many copies of one turn fall into several partitions.
    keys = ["conv_id", "turn", "role", "text"]
    rows = rows.withColumn("arrival", F.monotonically_increasing_id()).repartitionByRange(*keys, "arrival").sortWithinPartitions(*keys)
    return checkpointed(rows.select(F.monotonically_increasing_id().alias("place"), *keys))


def marked_turns(placed: DataFrame) -> DataFrame:
    """``placed`` turns without their texts, each with its first fault: blank, duplicate, truncated or NULL."""
    shown = F.rtrim("text", F.lit(WHITE))
    light = placed.select(
        "conv_id", "place", "turn", F.substring("role", 1, 1).alias("initial"),
        F.xxhash64("role", "text").alias("one"), F.xxhash64(F.lit(1), "text", "role").alias("other"),
        F.when(shown == "", "blank").when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"),
    )
    # The places of first occurrences are unique, so no frequent turn gathers in one task.
    firsts = light.groupBy("conv_id", "one", "other").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    repeated = F.col("new").isNull() & ~F.col("fault").eqNullSafe("blank")
    fault = F.when(repeated, "duplicate").otherwise(F.col("fault")).alias("fault")
    return light.join(firsts, "place", "left").select("conv_id", "place", "turn", "initial", fault)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest edits that make each conversation of ``turns`` (conv_id, turn, role, text) sound, and the repaired turns.

    Turns stand in the order of turn, role, then text; NULL turns first. Blank texts and repeats of an earlier role
    and text are deleted; a text that does not end in ``.``, ``!`` or ``?`` is truncated and costs more to keep. NULL roles and
    texts count as empty, and rows with a NULL conv_id as one conversation.

    The first result has a row for each conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit, the
    initials of its edits (keep, rerole, delete, insert) in order, alphabetically first among equally cheap ones. The second holds
    the repaired turns: conv_id, place and step (their order), edit, role and text.
    """
    placed = place_turns(turns)
    marked = checkpointed(marked_turns(placed))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    summary = marked.groupBy("conv_id").agg(gaps, count("blank"), count("duplicate"), count("truncated"))

    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    gone = F.col("fault").isin("blank", "duplicate")
    symbol = F.when(gone, "x").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    parts = marked.select("conv_id", "place", F.shiftright("place", 33).alias("chunk"), initial.alias("initial"), symbol.alias("symbol"))
    in_order = lambda name: F.expr(f"listagg({name}, '') WITHIN GROUP (ORDER BY place)")
    parts = checkpointed(parts.groupBy("conv_id", "chunk").agg(
        F.min("place").alias("place"), in_order("symbol").alias("symbols"), in_order("initial").alias("initials")
    ))

    together = lambda frame, *names: frame.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(*names))).alias("parts"))
    measured = parts.mapInArrow(_measure, "conv_id long, chunk long, matrix array<double>, illegal long, first string, last string")
    chained = together(measured, "chunk", "matrix", "illegal", "first", "last").mapInArrow(
        _chain, "conv_id long, chunk long, after array<double>, opens boolean, cost long, illegal long"
    )
    chained = checkpointed(chained)
    here = chained.select(F.col("conv_id").alias("own"), F.col("chunk").alias("at"), "after", "opens")
    ways = parts.join(here, F.col("conv_id").eqNullSafe(F.col("own")) & (F.col("chunk") == F.col("at"))).mapInArrow(
        _list_edits, "conv_id long, place long, ways array<struct<state:int,edits:string,roles:string>>"
    )
    picked = checkpointed(together(ways, "place", "ways").mapInArrow(
        _pick, "conv_id long, audit string, parts array<struct<place:long,edits:string,roles:string>>"
    ))

    costs = chained.filter("opens").select(F.col("conv_id").alias("own"), "illegal", "cost")
    audits = picked.select(F.col("conv_id").alias("same"), "audit")
    repairs = summary.join(costs, F.col("conv_id").eqNullSafe(F.col("own"))).join(audits, F.col("conv_id").eqNullSafe(F.col("same"))).drop("own", "same")

    edits = picked.select("conv_id", F.explode("parts").alias("part")).select("conv_id", "part.*")
    edits = edits.mapInArrow(_spread, "conv_id long, place long, step long, edit string, new_role string")
    text = F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text")
    repaired = edits.join(placed.select("place", "role", "text"), "place", "left").select(
        "conv_id", "place", "step", "edit", F.coalesce("new_role", "role").alias("role"), text
    )
    return repairs, repaired


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation from its turns in order; only the running digest stays in memory."""
    current, running = None, None
    done: list[tuple[int | None, str]] = []
    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text")), strict=True):
            if running is None or conv_id != current:
                if running is not None:
                    done.append((current, running.hexdigest()))
                current, running = conv_id, hashlib.sha256()
            else:
                running.update(b"\n")
            running.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([one for one, _ in done], pa.int64()), pa.array([one for _, one in done], pa.string())], names=["conv_id", "repaired_sha256"])
        done = []
    if running is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([running.hexdigest()])], names=["conv_id", "repaired_sha256"])


def repair_digests(turns: DataFrame) -> DataFrame:
    """Repairs of each conversation with a digest of its repaired turns, ``role:text`` joined by line breaks."""
    repairs, repaired = repair_conversations(turns)
    in_order = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    digests = in_order.mapInArrow(_digest, "conv_id long, repaired_sha256 string").withColumnRenamed("conv_id", "own")
    return repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("own")), "left").drop("own").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))
    )
