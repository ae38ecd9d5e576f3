"""Conversation repair against an exhaustive search. All turns are made up and damaged on purpose."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from statusfold.llm import conversation_repair

ORDER = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """(cost, audit, repaired turns) by a search over all edits in order of cost and spelling."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, last, kept = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, kept
        if (at, last) in seen:
            continue
        seen.add((at, last))
        added = {"u": "user", "a": "assistant"}
        moves = [(3, "I", at, role[0], (role, "")) for role in added.values() if role[0] in ORDER[last]]
        if at < len(turns):
            role, text, fault = turns[at]
            moves.append((4, "D", at + 1, last, None))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if role[:1] and role[0] in ORDER[last]:
                    moves.append((extra, "K", at + 1, role[0], (role, text)))
                moves += [(3 + extra, "R", at + 1, to[0], (to, text)) for to in added.values() if to[0] in ORDER[last]]
        for more, edit, then, role, turn in moves:
            heapq.heappush(queue, (cost + more, audit + edit, then, role, kept if turn is None else (*kept, turn)))


def expected(rows):
    found = {}
    for conv_id in {row[0] for row in rows}:
        own = sorted(((turn is not None, turn or 0, role or "", text or "") for one, turn, role, text in rows if one == conv_id))
        turns, seen = [], set()
        for _, _, role, text in own:
            shown = text.rstrip(" \t\n\x0b\x0c\r")
            fault = "blank" if not shown else "duplicate" if (role, text) in seen else "" if re.search(r"[.!?]\Z", shown) else "truncated"
            seen.add((role, text))
            turns.append((role, text, fault))
        numbers = [turn for known, turn, *_ in own if known]
        cost, audit, kept = cheapest(turns)
        found[conv_id] = (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(sum(fault == one for *_, fault in turns) for one in ("blank", "duplicate", "truncated")),
            sum(one[0][:1] + other[0][:1] not in ("su", "ua", "au") for one, other in itertools.pairwise(turns)),
            cost, audit, hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest(),
        )
    return found


def made_rows():
    draw = random.Random(4)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Hello.", "Fine!", "cut off", "", " \n", None, "Why? ", "é"]
    rows = [
        (conv, draw.choice([turn, turn, turn + 1, None]), draw.choice(roles), draw.choice(texts) if draw.random() < 0.5 else f"text {turn}.")
        for conv in range(150) for turn in range(draw.randrange(1, 9))
    ]
    long = [(900, turn, draw.choice(roles[:6]), draw.choice(["", "open", *(f"no {turn}." for _ in range(6))])) for turn in range(700)]
    return [*rows, *long, *((901, turn, "user", f"again {turn}.") for turn in range(300)), (None, 1, "assistant", "No conversation."), rows[5]]


@pytest.mark.parametrize("partitions", ["3", "40"])
def test_repairs_match_an_exhaustive_search(spark, partitions):
    rows = made_rows()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = conversation_repair.repair_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    found = {row["conv_id"]: tuple(row[name] for name in columns) for row in found}
    for conv_id, row in expected(rows).items():
        assert found.pop(conv_id) == row
    assert not found


def test_no_turns(spark):
    assert conversation_repair.repair_digests(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []
