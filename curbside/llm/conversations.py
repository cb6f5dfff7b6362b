"""Repair of conversations whose turns are missing, repeated, cut off or misattributed.

A sound conversation has an optional system turn and then pairs of a user turn
and an assistant turn. The parser reads the turns of a conversation by the LR
table of that grammar and follows every way of keeping, deleting, reattributing
or inserting turns at once. Its stacks form a graph: they share their lower
parts, and stacks with the same top, which can be continued alike, merge into
the one with the smallest (cost, audit).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}

# LR table of: chat = [system] pairs | nothing; pairs = [pairs] user assistant.
# Where a state goes on a role's initial, or on finished pairs ("P").
GOTO = {
    (0, "s"): 1, (0, "u"): 2, (0, "P"): 4,
    (1, "u"): 2, (1, "P"): 4,
    (2, "a"): 3,
    (4, "u"): 5,
    (5, "a"): 6,
}
# States that end a rule for pairs, and how many states the rule takes off the stack.
REDUCE = {3: 2, 6: 3}
ACCEPTING = {0, 4}

Stack = tuple  # (state, stack below), shared between stacks
BOTTOM: Stack = (0, None)


@lru_cache
def shifted(stack: Stack, initial: str) -> Stack | None:
    """The stack after reading a role's initial; None where the grammar has no such turn."""
    state = GOTO.get((stack[0], initial))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        for _ in range(REDUCE[stack[0]]):
            stack = stack[1]
        stack = (GOTO[stack[0], "P"], stack)
    return stack


@lru_cache
def _missing(stack: Stack) -> list[tuple[str, Stack]]:
    """(roles inserted, stack reached) of every useful run of inserted turns, none included."""
    runs, roles = [("", stack)], ""
    seen = {stack[0]}
    while True:
        initial, stack = next((i, s) for i in ROLES if (s := shifted(stack, i)))
        if stack[0] in seen:
            return runs
        seen.add(stack[0])
        roles += initial
        runs.append((roles, stack))


@dataclass(frozen=True)
class Turn:
    """What the parser needs to know of a turn."""

    initial: str
    must_go: bool = False
    truncated: bool = False


@lru_cache(100_000)
def _steps(stack: Stack, turn: Turn) -> list[tuple[int, str, str, Stack]]:
    """(cost, edits, roles, stack) of every way past a turn: turns inserted before it, then its own edit."""
    steps = []
    for roles, before in _missing(stack):
        cost, edits = len(roles) * COSTS[INSERT], INSERT * len(roles)
        steps.append((cost + COSTS[DELETE], edits + DELETE, roles, before))
        if turn.must_go:
            continue
        cost += TRUNCATED_COST * turn.truncated
        after = shifted(before, turn.initial)
        if after:
            steps.append((cost + COSTS[KEEP], edits + KEEP, roles + turn.initial, after))
        for initial in ROLES:
            after = shifted(before, initial)
            if after:
                steps.append((cost + COSTS[REROLE], edits + REROLE, roles + initial, after))
    return steps


def cheapest_repair(turns: Iterable[Turn]) -> tuple[int, str, str]:
    """(cost, audit, role initials) of the cheapest edits that make the turns a sound conversation.

    The audit holds the initials of the edits in order; among equally cheap
    ones the smallest in ASCII order wins. Time grows with the number of turns:
    audits aren't compared as texts but by their rank among those of the
    last turn. That is enough, as no audit up to a turn can begin another:
    each holds one edit per turn beside insertions and ends with such an edit.
    """
    heads = {BOTTOM[0]: (0, 0, BOTTOM)}  # top state: cost, rank, stack
    trail = []
    for turn in turns:
        best: dict[int, tuple] = {}
        for top, (cost, rank, stack) in heads.items():
            for more, edits, roles, after in _steps(stack, turn):
                way = (cost + more, rank, edits, roles, top, after)
                if after[0] not in best or way[:3] < best[after[0]][:3]:
                    best[after[0]] = way
        order = sorted(best, key=lambda state: best[state][1:3])
        heads = {state: (best[state][0], rank, best[state][5]) for rank, state in enumerate(order)}
        trail.append({state: way[2:5] for state, way in best.items()})
    cost, _, edits, roles, top = min(
        (cost + len(roles) * COSTS[INSERT], rank, INSERT * len(roles), roles, top)
        for top, (cost, rank, stack) in heads.items()
        for roles, after in _missing(stack)
        if after[0] in ACCEPTING
    )
    audit, found = [edits], [roles]
    for step in reversed(trail):
        edits, roles, top = step[top]
        audit.append(edits)
        found.append(roles)
    return cost, "".join(reversed(audit)), "".join(reversed(found))


@dataclass
class Conversation:
    """The turns of one conversation in order, and what is wrong with them."""

    conv_id: object
    numbers: set[int] = field(default_factory=set)
    seen: set[tuple[str, str]] = field(default_factory=set)
    roles: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    turns: list[Turn] = field(default_factory=list)
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0

    def add(self, number: int | None, role: str, text: str) -> None:
        if number is not None:
            self.numbers.add(number)
        written = text.rstrip(WHITE_SPACE)
        blank = not written
        duplicate = not blank and (role, text) in self.seen
        truncated = not blank and not duplicate and written[-1] not in SENTENCE_ENDS
        self.seen.add((role, text))
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated
        self.illegal += bool(self.turns) and self.turns[-1].initial + role[:1] not in LEGAL_NEIGHBOURS
        self.roles.append(role)
        self.texts.append(text)
        self.turns.append(Turn(role[:1], blank or duplicate, truncated))

    def repaired(self) -> tuple[int, str, list[tuple[str, str]]]:
        """Cost, audit and the (role, text) pairs of the repaired conversation."""
        cost, audit, initials = cheapest_repair(self.turns)
        result, initials, given = [], iter(initials), zip(self.roles, self.texts, strict=True)
        for edit in audit:
            role, text = (None, "") if edit == INSERT else next(given)
            if edit != DELETE:
                initial = next(initials)
                result.append((role if edit == KEEP else ROLES[initial], text))
        return cost, audit, result

    def gaps(self) -> int:
        return max(self.numbers) - min(self.numbers) + 1 - len(self.numbers) if self.numbers else 0


REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)
TURN_TYPE = pa.struct([("role", pa.string()), ("text", pa.string())])
FLUSH_CHARACTERS = 8_000_000


def _reports(conversations: list[Conversation], id_type: pa.DataType) -> pa.RecordBatch:
    repairs = [c.repaired() for c in conversations]
    counts = [[getattr(c, n) for c in conversations] for n in ("blank", "duplicate", "truncated", "illegal")]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([c.conv_id for c in conversations], id_type),
            pa.array([c.gaps() for c in conversations], pa.int64()),
            *[pa.array(n, pa.int64()) for n in counts],
            pa.array([r[0] for r in repairs], pa.int64()),
            pa.array([r[1] for r in repairs], pa.string()),
            pa.array([[{"role": role, "text": text} for role, text in r[2]] for r in repairs], pa.list_(TURN_TYPE)),
        ],
        names=["conv_id", "gaps", *("blank", "duplicate", "truncated", "illegal"), "cost", "audit", "repaired"],
    )


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports on conversations whose turns arrive in order, one conversation after the other."""
    done, size, current, id_type = [], 0, None, None
    for batch in batches:
        id_type = batch.schema.field(0).type
        for conv_id, number, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if current is None or conv_id != current.conv_id:
                if size > FLUSH_CHARACTERS:
                    yield _reports(done, id_type)
                    done, size = [], 0
                current = Conversation(conv_id)
                done.append(current)
            current.add(number, role, text)
            size += len(text) + 100
    if done:
        yield _reports(done, id_type)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): faults and repair.

    Turns are taken by number, nulls first, equal numbers by role and text. The
    first fault of a turn counts: blank, duplicate (role and text seen earlier),
    truncated (no sentence mark at the end). ``illegal`` counts neighbouring
    roles that can't follow each other, ``gaps`` the turn numbers missing inside
    the conversation. ``cost`` and ``audit`` state the cheapest edits and
    ``repaired`` holds the resulting turns; inserted ones have an empty text.
    A null role or text counts as one space, and turns with a null ``conv_id``
    form one conversation. Other columns are ignored; no rows give no rows.

    Spark sorts the turns, on disk if need be, and streams them to the parser,
    which holds some megabytes of text or, if longer, one conversation.
    """
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    schema = T.StructType([rows.schema["conv_id"], *T.StructType.fromDDL(REPORT).fields])
    return ordered.mapInArrow(_repair, schema)
