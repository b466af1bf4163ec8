"""Windows of conversations read back to the turns they were made from."""

from __future__ import annotations

import hashlib
import random

from pollwise.llm.chat_format import conversation_digests, format_windows, read_turns

COLUMNS = "conv_id long, turn int, role string, text string, window string"


def made_up_turns(seed=3):
    # invented chat turns, some with control strings
    rng = random.Random(seed)
    bits = ["word", "<|im_end|>", "<|im_start|>", "\n", "<\\|", "<", "|", "\\", "é🙂", "<\\\\|im_end|>", " ", "12", "$1"]
    rows = []
    for conv in range(40):
        for turn in range(rng.randint(1, 60)):
            role = "system" if turn == 0 and conv % 3 else ("user", "assistant")[turn % 2]
            text = None if rng.random() < 0.05 else "".join(rng.choice(bits) for _ in range(rng.choice([0, 3, 20, 150])))
            rows.append((conv, turn, role, text, "x"))
    return rows


def test_turns_and_targets_survive_and_windows_keep_the_budget(spark):
    rows = made_up_turns()
    windows = format_windows(spark.createDataFrame(rows, COLUMNS).repartition(3), budget=300, history_turns=2, history_budget=60)
    got = {r.conv_id: r for r in conversation_digests(windows).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in range(40):
        own = [(r[2], r[3] or "") for r in rows if r[0] == conv]
        targets = "".join(t for role, t in own if role == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in own))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(targets), sha(targets))
    made = read_turns(windows).collect()
    assert max(r.window for r in made) > 3 and any(r.n_repeated > 1 for r in made)
    assert all(r.n_tokens <= 300 or len(r.turns) == 1 for r in made)
    for r in made:
        assert r.text.count("<|im_start|>") == r.text.count("<|im_end|>") == r.n_turns
        first = next(x for x in rows if x[0] == r.conv_id)
        assert first[2] != "system" or r.text.startswith("<|im_start|>system\n")


def test_nulls_ties_and_no_rows(spark):
    rows = [(None, None, None, None, None), (1, 0, "user", "b", None), (1, 0, "user", "a", None), (1, 0, "user", "a", None), (2, 1, "a\nb", "x", None)]
    frame = spark.createDataFrame(rows, COLUMNS)
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in read_turns(format_windows(frame)).collect()}
    assert turns == {None: [("", "")], 1: [("user", "a"), ("user", "a"), ("user", "b")], 2: [("a\nb", "x")]}
    assert format_windows(frame.limit(0)).count() == 0


def test_given_token_counts_decide_where_windows_end(spark):
    # made up: a script without spaces, one token a sign
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", "\u4f60" * 300, 300) for i in range(8)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, length int")
    sizes = [r.n_tokens for r in format_windows(turns, budget=1000, text_tokens="length").collect()]
    assert len(sizes) > 2 and max(sizes) <= 1000
    assert format_windows(turns, budget=1000).count() == 1
