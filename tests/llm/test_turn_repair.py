import heapq
import random
import re
from hashlib import sha256

import pytest

from quarry.llm import turn_repair
from quarry.llm.turn_repair import repair_conversations, repair_reports

SCHEMA = "conv_id long, turn long, role string, text string, cost int"


def brute(turns):
    """The cheapest edits by a search over all of them, cheaper and then lesser words first."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, shape, lines = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", shape):
            break
        if (at, shape[-1:]) in done or not re.fullmatch("s?(ua)*u?", shape):
            continue
        done.add((at, shape[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, shape + role[0], (*lines, f"{role}:")))
        if at < len(turns):
            _, own, text = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, shape, lines))
            if faults[at] in ("", "truncated"):
                more = cost + 5 * (faults[at] == "truncated")
                if own[:1] in ("s", "u", "a"):
                    heapq.heappush(queue, (more, audit + "K", at + 1, shape + own[:1], (*lines, f"{own}:{text}")))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (more + 1, audit + "R", at + 1, shape + role[0], (*lines, f"{role}:{text}")))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest()


def made_up_conversations(n, longest, seed):
    draw = random.Random(seed)
    for conv_id in range(n):
        for i in range(draw.randint(1, longest)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            text = draw.choice(["Yes.", "No!", "Why?", "and then", " ", "", f"Turn {i}.", f"Turn {i}.", f"turn {i} \n"])
            yield conv_id, draw.choice([i, i, i, i, i + 3, None]), role, text, 1


@pytest.mark.parametrize("first_block, longest", [(64, 9), (1, 40)])
def test_repairs_are_the_cheapest_and_least(spark, monkeypatch, first_block, longest):
    monkeypatch.setattr(turn_repair, "FIRST_BLOCK", first_block)
    rows = list(made_up_conversations(120, longest, longest))
    found = {r.conv_id: tuple(r)[1:] for r in repair_reports(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    expected = {i: brute([row[1:4] for row in rows if row[0] == i]) for i in range(120)}
    assert found == expected


def test_edits_give_the_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hi.", 0), (1, 3, "user", "Hi.", 0), (1, 4, "user", "Hello!", 0)]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    kept = [(r.edit, r.turn, r.role, r.text) for r in edits.collect() if r.edit != "D"]
    assert kept == [("K", 0, "system", "Be kind."), ("K", 1, "user", "Hi."), ("R", 4, "assistant", "Hello!")]


def test_odd_rows(spark):
    """Null ids, roles and texts, many equal turns, a very long text and no rows at all."""
    rows = [(None, 1, "user", "Hi.", 0), (None, 2, None, None, 0)] + [(1, None, "user", "Same.", 0)] * 500
    rows += [(2, 0, "user", "word " * 200_000 + ".", 0), (2, 1, "assistant", "Long.", 0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r for r in repair_reports(repair_conversations(frame)).collect()}
    assert (found[None].blank, found[None].audit) == (1, "DD")
    assert (found[1].duplicate, found[1].gaps, found[1].cost) == (499, 0, 1000)
    assert (found[2].cost, found[2].audit) == (0, "KK")
    assert repair_reports(repair_conversations(frame.limit(0))).count() == 0
