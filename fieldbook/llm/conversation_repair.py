"""Repair of damaged conversations with the fewest edits that give a well-formed order of speakers.

A well-formed conversation is empty, or an optional system message followed by pairs of user and assistant. Messages
can be kept, given to the speaker whose turn it is, or deleted, and empty messages can be inserted. A conversation is
in one of four states: nothing yet, after the system message, after a user, after an assistant.

Hirschberg's method finds the edits: costs from the start forwards and from the end backwards meet in the middle, the
best crossing state splits the conversation, and both halves are solved alike, so only four costs are held at a time.
Of equally cheap repairs the one whose edit letters sort first is taken: the forward pass also ranks the four states by
the letters that lead there. Letters fix the path from a given state and a state is noted right after a message's own
letter, so no way to one state starts with a whole way to another and the ranks settle every tie.

Conversations are dealt out by ranges of messages. One that is longer than a range is summed up range by range, the
summaries give the states at the seams, and all its ranges are then repaired at the same time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fieldbook.llm.common import join_groups, whole_groups, written

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NONE = 1 << 60  # the cost of what can't be
START, SYSTEM, USER, ASSISTANT = range(4)
# The speaker whose message can be added in each state, and the state after it.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "sua"
BLANK = r"[^\x20\x09-\x0D]"

Costs = tuple[int, int, int, int]
Ranks = tuple[int, int, int, int]


@lru_cache(None)
def moves(state: int, code: int) -> tuple[tuple[int, str, int], ...]:
    """What can be done before and with a message: cost, letters, state after it. ``code`` is 4 * fault + speaker."""
    fault, speaker = divmod(code, 4)
    found, letters, cost = [], "", 0
    for _ in range(3):
        found.append((cost + DELETE, letters + "D", state))
        if fault in (0, 3):
            extra = cost + (TRUNCATED if fault else 0)
            if speaker == NEXT[state] - 1 or (speaker == 0 and state == START):
                found.append((extra, letters + "K", speaker + 1))
            found.append((extra + REROLE, letters + "R", NEXT[state]))
        letters, cost, state = letters + "I", cost + INSERT, NEXT[state]
    return tuple(found)


def closing(state: int) -> int:
    """How many messages must be inserted after the last one."""
    return (0, 2, 1, 0)[state]


@lru_cache(1 << 16)
def _forward(costs: Costs, ranks: Ranks, code: int) -> tuple[Costs, Ranks]:
    best = [(NONE, state, "") for state in range(4)]
    for state in range(4):
        if costs[state] < NONE:
            for cost, letters, after in moves(state, code):
                best[after] = min(best[after], (costs[state] + cost, ranks[state], letters))
    order = sorted(range(4), key=lambda state: (best[state][0] == NONE, best[state][1:]))
    return tuple(b[0] for b in best), tuple(order.index(state) for state in range(4))


@lru_cache(1 << 16)
def _backward(costs: Costs, code: int) -> Costs:
    return tuple(min(min(NONE, cost + costs[after]) for cost, _, after in moves(state, code)) for state in range(4))


def forward(codes: bytes, enter: int) -> tuple[Costs, Ranks]:
    """The least cost of each state after the messages, and the order of the states by their letters."""
    costs, ranks, spent = tuple(0 if s == enter else NONE for s in range(4)), (0, 1, 2, 3), 0
    for code in codes:
        costs, ranks = _forward(costs, ranks, code)
        least = min(costs)  # kept apart, so that the same few costs come again
        spent, costs = spent + least, tuple(c - least if c < NONE else NONE for c in costs)
    return tuple(c + spent if c < NONE else NONE for c in costs), ranks


def backward(codes: bytes, leave: int) -> Costs:
    """The least cost from each state over the messages to the state ``leave``, up to a common sum."""
    costs = tuple(0 if s == leave else NONE for s in range(4))
    for code in reversed(codes):
        costs = _backward(costs, code)
        least = min(costs)
        costs = tuple(c - least if c < NONE else NONE for c in costs)
    return costs


def edits(codes: bytes, enter: int, leave: int) -> list[str]:
    """The letters before and of each message on the best way between two states."""
    found, open_parts = [], [(0, len(codes), enter, leave)]
    while open_parts:
        low, high, enter, leave = open_parts.pop()
        if high - low == 1:
            found.append(min(m[:2] for m in moves(enter, codes[low]) if m[2] == leave)[1])
        elif high > low:
            middle = (low + high) // 2
            (ahead, ranks), behind = forward(codes[low:middle], enter), backward(codes[middle:high], leave)
            crossing = min(range(4), key=lambda s: (ahead[s] + behind[s], ranks[s]))
            open_parts += [(middle, high, crossing, leave), (low, middle, enter, crossing)]
    return found


def ending(costs: Costs, ranks: Ranks) -> int:
    """The best state to leave the last message in, closing messages included."""
    return min(range(4), key=lambda s: (costs[s] + INSERT * closing(s), ranks[s]))


def summary(codes: bytes) -> list[int]:
    """What a part of a conversation costs from each state to each other, and how those ways rank: 4 times 8 numbers."""
    return [n for state in range(4) for numbers in forward(codes, state) for n in numbers]


def seams(summaries: list[list[int]]) -> list[int]:
    """The states before, between and after the parts of a conversation."""
    costs, ranks, came = (0, NONE, NONE, NONE), (0, 1, 2, 3), []
    for ways in summaries:
        best = [min((min(NONE, costs[s] + ways[8 * s + t]), ranks[s], ways[8 * s + 4 + t], s) for s in range(4)) for t in range(4)]
        order = sorted(range(4), key=lambda t: (best[t][0] == NONE, best[t][1:3]))
        costs, ranks = tuple(b[0] for b in best), tuple(order.index(t) for t in range(4))
        came.append([b[3] for b in best])
    states = [ending(costs, ranks)]
    for before in reversed(came):
        states.insert(0, before[states[0]])
    return states


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def classified(messages: DataFrame) -> DataFrame:
    """Messages in order (``place``), dealt out in parts, with their ``fault`` and ``code``.

    The order is by turn (nulls first), then role and text, so equal messages of a turn are neighbours.
    """
    rows = messages.select("conv_id", "turn", _text("role").alias("role"), _text("text").alias("text"))
    rows = rows.withColumn("_digest", F.md5(F.to_json(F.struct("conv_id", "role", "text"), {"ignoreNullFields": "false"})))
    order = ["conv_id", "turn", "role", "text"]
    rows = rows.repartitionByRange("conv_id", "turn", "role", "_digest").sortWithinPartitions(*order)
    # Written, because places must be the same each time they are read.
    rows = written(rows.withColumn("place", F.monotonically_increasing_id()), "ordered-messages")
    said = rows.groupBy("_digest").agg(F.min("place").alias("_first"), F.count("*").alias("_times")).where("_times > 1").drop("_times")
    rows = join_groups(rows, said, "_digest")
    last = F.regexp_extract("text", rf"({BLANK})[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last == "", 1).when(F.col("place") > F.col("_first"), 2).when(~last.isin(".", "!", "?"), 3).otherwise(0))
    speaker = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    speaker = F.when((F.col("role") == "") | (speaker == 0), 3).otherwise(speaker - 1)
    return rows.select("conv_id", F.shiftright("place", 33).alias("part"), "place", "turn", "role", "text",
                       fault.cast("int").alias("fault"), (4 * fault + speaker).cast("int").alias("code"))


def seam_states(rows: DataFrame) -> dict[tuple, tuple[int, int, bool]]:
    """For each part of a conversation that has several: the states before and after it, and whether it is the last.

    A conversation is split only where a range of messages ends, so there are at most two such parts for each range.
    """
    split = rows.groupBy("conv_id").agg(F.min("part").alias("_a"), F.max("part").alias("_b")).where("_a < _b").select("conv_id")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["conv_id", "part"]):
            codes = bytes(table["code"].to_pylist())
            ways = pa.array([summary(codes[a:b]) for a, b in zip(starts, starts[1:])], pa.list_(pa.int64()))
            yield from table.select(["conv_id", "part"]).take(starts[:-1]).append_column("ways", ways).to_batches()

    parts = (rows.join(F.broadcast(split), "conv_id", "left_semi").select("conv_id", "part", "place", "code")
             .repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "place"))
    schema = T.StructType([*rows.select("conv_id", "part").schema, T.StructField("ways", T.ArrayType(T.LongType()))])
    found: dict = {}
    for row in parts.mapInArrow(sums, schema).collect():
        found.setdefault(row["conv_id"], []).append((row["part"], row["ways"]))
    states = {}
    for conv, ways in found.items():
        ways.sort()
        at = seams([w for _, w in ways])
        states |= {(conv, part): (at[i], at[i + 1], i + 1 == len(ways)) for i, (part, _) in enumerate(ways)}
    return states


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The cheapest well-formed version of each conversation: every message with its edit, and the inserted ones.

    ``messages`` has conv_id, turn, role and text; other columns don't count. Costs: give to the other speaker 1, delete
    2, insert 5, and 5 more for a truncated message that stays. Blank messages and those said before must go. Speakers
    are told by the first letter of their role; null roles and texts count as empty, and rows without conv_id are left
    out. Messages of the same turn are taken by role and text, so repeated rows stand together.

    Returns conv_id, place and step (their order gives that of the conversation), turn, role, text, ``edit`` (K keep, R
    new speaker, D delete, I insert), ``fault`` (0 none, 1 blank, 2 duplicate, 3 truncated) and ``old_role``. An empty
    table gives an empty one.
    """
    rows = written(classified(messages.where("conv_id is not null")), "classified-messages")
    states = seam_states(rows)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["conv_id", "part"]):
            codes, roles = bytes(table["code"].to_pylist()), table["role"].to_pylist()
            keys = table.select(["conv_id", "part"]).take(starts[:-1]).to_pydict()
            at, steps, letters, new = [], [], [], []
            for conv, part, a, b in zip(keys["conv_id"], keys["part"], starts, starts[1:]):
                enter, leave, last = states.get((conv, part)) or (START, ending(*forward(codes[a:b], START)), True)
                state = enter
                ways = edits(codes[a:b], enter, leave)
                if last:
                    ways[-1] += "I" * closing(leave)
                for i, way in enumerate(ways, a):
                    for step, letter in enumerate(way):
                        if letter in "RI":
                            state = NEXT[state]
                        elif letter == "K":
                            state = codes[i] % 4 + 1
                        at.append(i)
                        steps.append(step)
                        letters.append(letter)
                        new.append(ROLES[state] if letter in "RI" else roles[i])
            out = table.take(at)
            own = pa.array([letter != "I" for letter in letters])
            columns = {c: out[c] for c in ("conv_id", "place")} | {"step": pa.array(steps, pa.int32()), "role": pa.array(new, pa.string()),
                                                                  "edit": pa.array(letters, pa.string())}
            for name, column in (("turn", "turn"), ("fault", "fault"), ("old_role", "role")):
                columns[name] = pc.if_else(own, out[column], pa.scalar(None, out[column].type))
            columns["text"] = pc.if_else(own, out["text"], pa.scalar("", out["text"].type))
            yield from pa.table({field.name: columns[field.name] for field in schema}).to_batches()

    schema = T.StructType([*rows.select("conv_id", "place").schema, T.StructField("step", T.IntegerType()), rows.schema["turn"],
                           T.StructField("role", T.StringType()), T.StructField("text", T.StringType()), T.StructField("edit", T.StringType()),
                           T.StructField("fault", T.IntegerType()), T.StructField("old_role", T.StringType())])
    return rows.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "place").mapInArrow(repaired, schema)


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_report(messages: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, what the repair costs, the edits' letters and a checksum of the result.

    ``gaps`` counts turn numbers that are missing between the first and the last, ``illegal`` neighbours whose speakers
    can't follow each other. The checksum covers ``role:text`` of the repaired messages, joined by line ends. A task
    holds a few numbers for a conversation while its messages pass by in order, however many there are.
    """

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, report = None, None
        for batch in batches:
            done = []
            for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "edit", "fault", "old_role"))):
                if report is None or row[0] != conv:
                    done += [report.row(conv)] if report else []
                    conv, report = row[0], _Report()
                report.add(*row[1:])
            yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if report:
            yield pa.RecordBatch.from_pylist([report.row(conv)], schema=arrow)

    found = repair_conversations(messages)
    schema = T.StructType([found.schema["conv_id"], *T._parse_datatype_string(REPORT)])
    arrow = to_arrow_schema(schema)
    return found.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").mapInArrow(told, schema)


class _Report:
    """What is known of a conversation after some of its messages."""

    def __init__(self) -> None:
        self.faults, self.illegal, self.cost, self.audit, self.hash = [0] * 4, 0, 0, [], hashlib.sha256()
        self.first = self.turn = self.speaker = None
        self.turns = self.kept = 0

    def add(self, turn: int | None, role: str, text: str, edit: str, fault: int | None, old_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "D":
            self.cost += TRUNCATED if fault == 3 else 0
            self.hash.update(f"{chr(10) if self.kept else ''}{role}:{text}".encode())
            self.kept += 1
        if edit != "I":
            self.faults[fault] += 1
            if self.speaker is not None and self.speaker + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.speaker = old_role[:1]
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.turns = turn, self.turns + 1

    def row(self, conv) -> dict:
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.turns
        return {"conv_id": conv, "gaps": gaps, "blank": self.faults[1], "duplicate": self.faults[2], "truncated": self.faults[3],
                "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.hash.hexdigest()}
