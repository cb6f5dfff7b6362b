"""Conversation repair against every possible series of edits, on made-up turns."""

from __future__ import annotations

import random
import re

from curbside.llm.conversations import Turn, cheapest_repair, repaired_conversations

SCHEMA = "turn long, text string, role string, conv_id long, cost string, initial int"


def cheapest_by_trying_all(turns: list[Turn], insertions: int = 3):
    best = None

    def go(i, cost, audit, roles, inserted):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(turns):
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, roles
        else:
            turn = turns[i]
            go(i + 1, cost + 3, audit + "D", roles, inserted)
            if not turn.must_go:
                go(i + 1, cost + turn.truncated, audit + "K", roles + turn.initial, inserted)
                for role in "ua":
                    go(i + 1, cost + 2 + turn.truncated, audit + "R", roles + role, inserted)
        if inserted < insertions:
            for role in "ua":
                go(i, cost + 2, audit + "I", roles + role, inserted + 1)

    go(0, 0, "", "", 0)
    return best


def test_cheapest_edits_are_those_of_an_exhaustive_search():
    draw = random.Random(7)
    for _ in range(400):
        turns = [
            Turn(draw.choice("suasua "), draw.random() < 0.2, draw.random() < 0.3) for _ in range(draw.randint(0, 5))
        ]
        assert cheapest_repair(turns) == cheapest_by_trying_all(turns), turns


def test_faults_are_counted_and_mended(spark):
    # Chat turns made up for this test: one sound chat, one with every fault, one of a null id.
    rows = [
        (0, "Be kind.", "system", 1), (1, "Hello?", "user", 1), (2, "Hello!", "assistant", 1),
        (0, "Why?", "user", 2), (0, "Why?", "user", 2), (2, " \t", "assistant", 2), (5, "As it is", "user", 2),
        (None, None, None, 3), (None, "Ah.", "user", None),
    ]
    turns = spark.createDataFrame([(*r, "x", 9) for r in rows], SCHEMA)
    got = {r.conv_id: r for r in repaired_conversations(turns).collect()}
    assert set(got) == {1, 2, 3, None}
    assert got[1][1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert [tuple(t) for t in got[1].repaired] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hello!")]
    assert got[2][1:8] == (3, 1, 1, 1, 1, 9, "KDDR")
    assert [tuple(t) for t in got[2].repaired] == [("user", "Why?"), ("assistant", "As it is")]
    assert got[3][1:8] == (0, 1, 0, 0, 0, 3, "D") and got[3].repaired == []
    assert got[None].audit == "KI" and got[None].repaired[1].text == ""
    assert repaired_conversations(turns.limit(0)).count() == 0


def test_a_very_long_conversation_is_one_result(spark):
    from pyspark.sql import functions as F

    # Numbered questions and answers, made up for this test.
    said = F.concat(F.lit("Number "), F.col("id").cast("string"), F.lit("."))
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    turns = spark.range(30_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), role.alias("role"), said.alias("text"))
    (report,) = repaired_conversations(turns.where("turn <> 10001")).collect()
    assert (report.gaps, report.illegal, report.cost, len(report.repaired)) == (1, 1, 2, 30_000)
