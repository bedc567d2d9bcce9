"""Formatting chat turns and reading them back."""

import random

import plain
from pyspark.sql import functions as F

from rillet.llm import chat


def test_turns_round_trip(spark):
    # Made-up turns built from control strings.
    rng = random.Random(5)
    bits = ["</s>", "<s>", "[INST]", "[/INST]", "[SYS]", "[ROLE]", "[TEXT]", "[/ROLE]", "[IMG]", "\\", "<", "[", "/s>", " ok ", "\n", "é"]
    turns = [(c, t, rng.choice(["user", "assistant", "system", "tool", "a[TEXT]b", None]),
              rng.choice([None, "", "".join(rng.choices(bits, k=8))])) for c in range(20) for t in range(rng.randint(1, 12))]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_turns(df, chat.text_part(F.col("text")))
    got = {(r.conv_id, r.turn): (r.role, r.text, r.loss_text) for r in chat.read_turns(formatted).collect()}
    assert got == {(c, t): (r or "", x or "", (x or "") if r == "assistant" else "") for c, t, r, x in turns}
    for r in chat.conversation_digests(chat.read_turns(formatted)).collect():
        own = [(role or "", x or "") for c, _, role, x in turns if c == r.conv_id]
        assert r.turns_sha256 == plain.sha("".join(f"{a}\n{b}\n" for a, b in own)) and r.n_turns == len(own)
        assert r.loss_sha256 == plain.sha("".join(b for a, b in own if a == "assistant"))


def test_parts_become_placeholders(spark):
    parts = [("text", "see [IMG] ", None, None, None, None, None), ("image", None, "a.png", 56, 30, None, None),
             ("audio", None, "b.wav", None, None, 2.0, None), ("document", None, "c.pdf", None, None, None, None)]
    df = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    row = chat.format_turns(df, F.col("parts")).first()
    assert row.formatted == "[INST]see [\\IMG] [IMG][AUDIO][DOC][/INST]"
    assert [(a.part, a.ref, a.tokens) for a in row.attachments] == [(1, "a.png", 4), (2, "b.wav", 50), (3, "c.pdf", 1)]


def test_no_turns(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    formatted = chat.format_turns(df, chat.text_part(F.col("text")))
    assert chat.conversation_digests(chat.read_turns(formatted)).count() == 0
