"""Formatted conversations read back to what they held, whatever their texts contain."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tarmac.llm.chat import INSTRUCT, chat_digests, escaped, format_chats, read_turns, unescaped

ROWS = "conv_id bigint, turn bigint, role string, text string, segments string"
# Made-up turns full of control strings, some already escaped.
PARTS = ["</s>", "[INST]", "[\\INST]", "<\\\\/s>", "[/INST]", "[ROLE]", "[/ROLE]", "[", "<", "\\", "$1", "a", " ", "\n", "\U0001f600", "[ANSWER]", "/s>"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escapes_are_reversible(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(9))) for _ in range(2000)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", escaped(F.col("t"), INSTRUCT).alias("e")).select("*", unescaped(F.col("e"), INSTRUCT).alias("u")).collect()
    assert all(r.u == r.t for r in rows)
    assert not any(m in r.e for r in rows for m in ("</s>", "[INST]", "[/INST]", "[ROLE]", "[ANSWER]"))


def test_digests_are_those_of_the_turns(spark):
    rng = random.Random(7)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 7)):
            role = rng.choice(["user", "assistant", "system", "tool", "[/ROLE]</s>", None])
            rows.append((conv, turn, role, rng.choice([None, "".join(rng.choices(PARTS, k=8))]), "clash"))
    rows += [(None, None, None, None, "")] * 2 + [(1, 0, "user", "b", "")] * 2
    got = {r.conv_id: r for r in chat_digests(format_chats(spark.createDataFrame(rows, ROWS).repartition(5))).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, row in got.items():
        turns = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text, _ in rows if c == conv)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert row.n_turns == len(turns) and row.turns_sha256 == sha("".join(f"{r}\n{t}\n" for _, r, t in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
    assert format_chats(spark.createDataFrame([], ROWS)).count() == 0


def test_format_and_turn_order(spark):
    orders = ["system user assistant", "user assistant user assistant", "assistant user", "user", "user user assistant", "tool"]
    rows = [(c, t, role, f"t{t}", "") for c, order in enumerate(orders) for t, role in enumerate(order.split())]
    chats = format_chats(spark.createDataFrame(rows, ROWS)).orderBy("conv_id").collect()
    assert [c.valid for c in chats] == [True, True, False, False, False, False]
    assert "".join(s.text for s in chats[0].segments) == "[SYS]t0</s>[INST]t1</s>[ANSWER]t2</s>"
    assert [s.text for s in chats[0].segments if s.loss] == ["t2"]
    turns = spark.range(1).select(read_turns(F.lit("[ROLE]tool[/ROLE]x</s>")).alias("t")).first().t
    assert [tuple(t) for t in turns] == [("tool", "x")]


def test_learned_texts_that_meet_in_an_escaped_marker(spark):
    # Made-up turns: joined before they are read back, the two answers would lose a backslash.
    rows = [(1, 0, "user", "q", ""), (1, 1, "assistant", "a[", ""), (1, 2, "user", "q", ""), (1, 3, "assistant", "\\INST]b", "")]
    got = chat_digests(format_chats(spark.createDataFrame(rows, ROWS))).first()
    assert (got.loss_chars, got.loss_sha256) == (9, sha("a[\\INST]b"))
