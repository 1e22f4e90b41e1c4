"""Conversation repair against trying all edits, on made-up conversations."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from routeflow.llm import conversations as repair
from routeflow.llm.conversations import repair_conversations, repair_report

ROLES = ["system", "user", "assistant", "tool", None]
TEXTS = ["Fine.", "Go on", "What?", "", " \n", None, "Stop! ", "Fine.", "né\t"]


def plain_report(rows):
    """The same report from the rules alone: every edit is tried in every place."""
    space = lambda v: " " if v is None else v
    rows = sorted(((t, space(r), space(x)) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    sound = re.compile("(s?(ua)+)?")
    prefix = re.compile("s?(ua)*u?")

    @lru_cache(None)
    def best(i, said, inserts):
        if not prefix.fullmatch(said):
            return (10**9, "", ())
        found = [(0, "", ())] if i == len(rows) and sound.fullmatch(said) else []

        def then(cost, letter, line, rest):
            found.append((cost + rest[0], letter + rest[1], line + rest[2]))

        if inserts:
            for name in ("user", "assistant"):
                then(3, "I", (f"{name}:",), best(i, said + name[0], inserts - 1))
        if i < len(rows):
            _, role, text = rows[i]
            then(4, "D", (), best(i + 1, said, 2))
            if faults[i] not in ("blank", "duplicate"):
                more = 3 if faults[i] else 0
                then(more, "K", (f"{role}:{text}",), best(i + 1, said + (role[:1] if role[:1] in "sua" else "x"), 2))
                for name in ("user", "assistant"):
                    then(3 + more, "R", (f"{name}:{text}",), best(i + 1, said + name[0], 2))
        return min(found, default=(10**9, "", ()))

    cost, audit, lines = best(0, "", 2)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest()), lines


@pytest.mark.parametrize("block", [2048, 3, 1])
def test_reports_match_trying_every_edit(spark, monkeypatch, block):
    rng = random.Random(block)
    talks = {n: [(rng.choice([None, *range(6)]), rng.choice(ROLES[:3] * 3 + ROLES), rng.choice(TEXTS))
                 for _ in range(rng.randint(1, 9))] for n in [None, *range(400)]}
    if block == 2048:
        frame = spark.createDataFrame([(n, *row, "own") for n, rows in talks.items() for row in rows],
                                      "conv_id long, turn int, role string, text string, audit string")
        got = {r[0]: tuple(r)[1:] for r in repair_report(frame).collect()}
        lines = {n: [] for n in talks}
        for r in sorted(repair_conversations(frame).collect(), key=lambda r: r.turn):
            lines[r.conv_id].append(f"{r.role}:{r.text}")
        assert {n: tuple(own) for n, own in lines.items()} == {n: plain_report(rows)[1] for n, rows in talks.items()}
    else:  # blocks of a few turns give the same as whole conversations
        monkeypatch.setattr(repair, "BLOCK_ROWS", block)
        got = {}
        for n, rows in talks.items():
            talk, seen = repair.Conversation(n), set()
            space = lambda v: b" " if v is None else v.encode()
            for t, role, text in sorted(((t, space(r), space(x)) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:])):
                talk.add(t, role, text, (role, text) in seen)
                seen.add((role, text))
            got[n] = tuple(talk.report().values())[1:]
    for n, rows in talks.items():
        assert got[n] == plain_report(rows)[0], rows


def test_empty_table_and_a_long_conversation(spark):
    rows = [(1, t, "user" if t % 2 else "assistant", f"Turn {t}.") for t in range(9000)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert repair_report(frame.limit(0)).collect() == repair_conversations(frame.limit(0)).collect() == []
    report = repair_report(frame).first()
    assert (report.cost, report.illegal, report.gaps) == (6, 0, 0)
    assert report.audit == "I" + "K" * 9000 + "I"
