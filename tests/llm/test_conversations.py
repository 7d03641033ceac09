"""Conversation repair against a plain search over all edits.

All turns are made up for the tests."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from skein.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit int"
AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen
                      else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def plain_repair(rows, faults):
    """Least (cost, letters) over every way to edit, with the lines it leaves."""
    @lru_cache(maxsize=None)
    def best(i, last, inserted):
        ways = []
        if i == len(rows) and last in ("", "a"):
            ways.append((0, "", ()))
        if inserted < 2:
            role = AFTER[last]
            cost, letters, lines = best(i, role, inserted + 1)
            ways.append((cost + 5, "I" + letters, ({"u": "user:", "a": "assistant:"}[role], *lines)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, letters, lines = best(i + 1, last, 0)
            ways.append((cost + 2, "D" + letters, lines))
            if faults[i] in (None, "truncated"):
                extra = 5 if faults[i] else 0
                if role[:1] == AFTER[last] or (role[:1] == "s" and last == ""):
                    cost, letters, lines = best(i + 1, role[:1], 0)
                    ways.append((cost + extra, "K" + letters, (f"{role}:{text}", *lines)))
                new = {"u": "user", "a": "assistant"}[AFTER[last]]
                cost, letters, lines = best(i + 1, new[0], 0)
                ways.append((cost + extra + 1, "R" + letters, (f"{new}:{text}", *lines)))
        return min(ways, default=(1 << 30, "", ()))
    return best(0, "", 0)


def plain_report(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    faults, turns = plain_faults(rows), [t for t, _, _ in rows if t is not None]
    cost, letters, lines = plain_repair(tuple(rows), tuple(faults))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in (
        "blank", "duplicate", "truncated")), illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed, n):
    rng = random.Random(seed)
    return [(rng.choice([None, *range(12)]) if rng.random() < 0.1 else t + rng.randrange(2),
             rng.choice(["user", "assistant"] * 6 + ["system", "tool", None, ""]),
             rng.choice(["Yes.", "No!", " \n", None, "and then", "é?  "]) if rng.random() < 0.5 else f"Turn {t}.") for t in range(n)]


@pytest.fixture(scope="module")
def talks():
    return {i: made_up(i, i % 23) for i in range(1, 220)} | {None: made_up(7, 9)}


def test_reports_match_a_plain_search(spark, talks):
    rows = [(i, *t, 0) for i, turns in talks.items() for t in turns]
    ids = spark.createDataFrame([(i,) for i in talks] * 2, "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in conversations.repair_report(
        spark.createDataFrame(rows, SCHEMA).repartition(5), ids).collect()}
    assert got == {i: plain_report(turns) for i, turns in talks.items()}


def test_edits_leave_sound_conversations(spark, talks):
    rows = [(i, *t, 0) for i, turns in talks.items() for t in turns]
    edits = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    by_talk = {}
    for e in sorted(edits, key=lambda e: (e.conv_id or -1, e.place)):
        by_talk.setdefault(e.conv_id, []).append(e)
    assert set(by_talk) == {i for i, turns in talks.items() if turns}
    for i, found in by_talk.items():
        assert re.fullmatch("(s?(ua)+)?", "".join(e.role[0] for e in found if e.role is not None))
        assert "".join(e.edit for e in found) == plain_report(talks[i])[6]
        assert sum(e.edit != "I" for e in found) == len(talks[i])


def test_a_long_conversation_streams(spark):
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}." if t % 50 else "", 0) for t in range(30_000)]
    got = conversations.repair_report(spark.createDataFrame(rows, SCHEMA)).first()
    assert (got.blank, got.illegal, got.gaps, len(got.audit) >= 30_000) == (600, 0, 0, True)
    assert re.fullmatch("[DIKR]*", got.audit) and got.cost == 600 * 2 + got.audit.count("D") * 2 - 1200 + got.audit.count(
        "R") + 5 * got.audit.count("I")


def test_no_turns_no_reports(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_report(nothing).collect() == []
    assert conversations.repair_conversations(nothing).collect() == []
    left = conversations.repair_report(nothing, spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert [tuple(r) for r in left] == [(5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]
