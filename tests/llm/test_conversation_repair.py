"""Conversation repair against a search through all repairs, and reports against a plain reading of the rules."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from fieldbook.llm import conversation_repair as R

PRICE = {"K": 0, "R": 1, "D": 2, "I": 5}


def all_repairs(faults: list[int], speakers: str, state: str = "", i: int = 0) -> list[tuple[int, str]]:
    """Cost and letters of every repair that never inserts three messages in a row."""
    found = []
    for n, inserted in enumerate(("", "u", "a") if not state.endswith("u") else ("", "a", "u")):
        state += inserted
        if i == len(faults):
            if re.fullmatch("(s?(ua)+)?", state):
                found.append((5 * n, "I" * n))
            continue
        turn = "a" if state.endswith("u") else "u"
        ways = [("D", state)]
        if faults[i] in (0, 3):
            ways.append(("R", state + turn))
            if speakers[i] == turn or (speakers[i] == "s" and not state):
                ways.append(("K", state + speakers[i]))
        for letter, after in ways:
            own = 5 * n + PRICE[letter] + (5 if faults[i] == 3 and letter != "D" else 0)
            found += [(own + cost, "I" * n + letter + rest) for cost, rest in [min(all_repairs(faults, speakers, after, i + 1))]]
    return found


def plain_report(rows: list[tuple]) -> tuple:
    """The report of one conversation's rows (turn, role, text), from the rules."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, faults, turns = set(), [], {r[0] for r in rows if r[0] is not None}
    for _, role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text or "")[-1:]
        faults.append(1 if not last else 2 if (role, text) in seen else 3 if last[0] not in ".!?" else 0)
        seen.add((role, text))
    speakers = [(role or "x")[0] for _, role, _ in rows]
    cost, audit = min(all_repairs(faults, "".join(speakers)))
    lines, state, place = [], "", 0
    for letter in audit:
        turn = "a" if state.endswith("u") else "u"
        if letter in "RK":
            role = rows[place][1] if letter == "K" else {"u": "user", "a": "assistant"}[turn]
            lines.append(f"{role}:{rows[place][2]}")
        if letter == "I":
            lines.append({"u": "user:", "a": "assistant:"}[turn])
        state += {"K": speakers[place] if letter == "K" else "", "D": ""}.get(letter, turn)
        place += letter != "I"
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(speakers, speakers[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, faults.count(1), faults.count(2), faults.count(3), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def invented(seed: int, n: int, size: int) -> dict[int, list[tuple]]:
    """Chat turns made up for the test, with nulls, repeats, unknown roles and missing ends."""
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "cut off", " \t", "", None, "Why?", "So?  ", "é", "A.\nB."]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    return {c: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts) if draw.random() < 0.4 else f"Line {draw.random()}.")
                for _ in range(draw.randint(1, size))] for c in range(n)}


SCHEMA = "conv_id long, turn long, role string, text string, place string"


@pytest.mark.parametrize("partitions", [1, 4, 40])
def test_reports_equal_a_plain_reading(spark, partitions):
    """With many ranges of messages, most conversations are repaired in parts."""
    talks = invented(partitions, 60, 6)
    rows = [(c, *row, "clash") for c, talk in talks.items() for row in talk]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        found = {r[0]: tuple(r)[1:] for r in R.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    plain = {c: plain_report([(t, role or "", text or "") for t, role, text in talk]) for c, talk in talks.items()}
    assert found == plain


def test_a_long_conversation_in_parts(spark):
    """One conversation holds all rows; its parts give the same edits as the whole."""
    draw = random.Random(5)
    codes = bytes(draw.choice([0, 1, 1, 2, 2, 3, 5, 9, 13, 14]) for _ in range(3000))
    leave = R.ending(*R.forward(codes, R.START))
    cuts = [0, 7, 700, 701, 2000, 3000]
    parts = [codes[a:b] for a, b in zip(cuts, cuts[1:])]
    states = R.seams([R.summary(p) for p in parts])
    assert states[-1] == leave
    assert sum((R.edits(p, a, b) for p, a, b in zip(parts, states, states[1:])), []) == R.edits(codes, R.START, leave)


def test_an_empty_table_and_missing_ids(spark):
    assert R.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
    assert R.repair_conversations(spark.createDataFrame([(None, 1, "user", "Hi.", "")], SCHEMA)).count() == 0
