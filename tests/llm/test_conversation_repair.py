"""Repairs against a search over all edits, and on odd rows."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from pollwise.llm import conversation_repair
from pollwise.llm.conversation_repair import repair_conversations

COLUMNS = "conv_id long, turn long, role string, text string, place string"
SOUND = re.compile(r"(s?(ua)+)?")


def faults_of(rows):
    seen, faults = set(), []
    for role, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def plain_repair(rows):
    """The cheapest edits, found by trying all of them in order of (cost, edits)."""
    faults, queue, done = faults_of(rows), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, turns = heapq.heappop(queue)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, audit, list(turns)
        if (at, roles) in done or not (roles in ("", "s") or SOUND.fullmatch(roles) or SOUND.fullmatch(roles + "a")):
            continue
        done.add((at, roles))
        for name in ("user", "assistant"):
            if len(roles) < 2 * len(rows) + 2:
                heapq.heappush(queue, (cost + 3, audit + "I", at, roles + name[0], (*turns, (name, ""))))
        if at < len(rows):
            (role, text), fault = rows[at], faults[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles, turns))
            if fault in (None, "truncated"):
                extra = 3 if fault else 0
                if role:
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + role[0], (*turns, (role, text))))
                for name in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 3, audit + "R", at + 1, roles + name[0], (*turns, (name, text))))


def made_up_conversations():
    # invented chat turns: any roles, some blank, repeated or cut off
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "and then", " ", "", "Done. \n", " ", "é", "Fine.\t"]
    return {c: [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(texts)) for _ in range(rng.randint(1, 9))] for c in range(60)}


@pytest.mark.parametrize("span", [2, 64])
def test_cheapest_edits_as_in_a_full_search(spark, monkeypatch, span):
    monkeypatch.setattr(conversation_repair, "SPAN", span)
    talks = made_up_conversations()
    rows = [(c, 3 * i, role or None, text or None, "x") for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    report, repaired = repair_conversations(spark.createDataFrame(rows, COLUMNS).repartition(3))
    turns = {}
    for r in repaired.orderBy("number").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    got = {r.conv_id: r for r in report.collect()}
    assert len(got) == len(talks)
    for c, talk in talks.items():
        cost, audit, left = plain_repair(talk)
        assert (got[c].cost, got[c].audit, turns.get(c, [])) == (cost, audit, left), talk
        faults, pairs = faults_of(talk), ["".join(r[:1] or " " for r, _ in talk[i : i + 2]) for i in range(len(talk) - 1)]
        assert [got[c][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[c].illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert got[c].gaps == 2 * (len(talk) - 1)


def test_long_conversation_null_turns_and_no_rows(spark):
    # invented turns: one conversation in good order but for its last turn, one without numbers or ids
    rows = [(1, i, ("user", "assistant")[i % 2], f"{i}.", None) for i in range(9_001)] + [(None, None, "user", "b", None), (None, None, "assistant", "a.", None)]
    frame = spark.createDataFrame(rows, COLUMNS)
    report, repaired = repair_conversations(frame)
    got = {r.conv_id: r for r in report.collect()}
    assert (got[1].cost, got[1].audit, got[1].gaps) == (3, "K" * 9_001 + "I", 0)
    assert (got[None].cost, got[None].audit, got[None].gaps, got[None].illegal) == (7, "IKD", 0, 0)
    assert repaired.count() == 9_002 + 2
    assert [f.count() for f in repair_conversations(frame.limit(0))] == [0, 0]
