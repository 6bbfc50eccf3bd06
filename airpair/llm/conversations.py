"""Repair conversations so that an optional system turn is followed by pairs of a user and an assistant turn.

The cheapest edits are a shortest path over the turns, with the role of the last
kept turn as its state.  A long conversation is cut into chunks that are solved
side by side, from the end to the start.  Each starts from a guessed vector of the
costs that lie behind it, one for each state.  Passes then correct it with the vector that
the next chunk found.  Vectors that differ only by a constant lead to the same
edits, and after a few turns nearly all do, so a pass goes no further than that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpair.llm.common import identified, saved

BLANKS = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
DELETE_COST, REROLE_COST, INSERT_COST = 4, 3, 3
#: Added for a truncated turn that stays.
TRUNCATED_COST = 3
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a user or assistant turn leads to.
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: What it costs to end in each state: missing turns are inserted.
ENDING = (0, 2 * INSERT_COST, INSERT_COST, 0)
INITIALS = "sua"
FAULTS = ("none", "blank", "duplicate", "truncated")
#: Turns in a chunk, at most.
CHUNK_TURNS = 50_000

# A turn is written as one letter that stands for its role's initial and its first fault.
_LETTERS = {chr(97 + 4 * role + fault): (role, fault) for role in range(4) for fault in range(4)}


@lru_cache(maxsize=None)
def choices(letter: str, state: int) -> tuple[tuple[str, int, int], ...]:
    """(edit, cost, next state) of each way to treat a turn."""
    role, fault = _LETTERS[letter]
    ways = [(DELETE, DELETE_COST, state)]
    if FAULTS[fault] in ("none", "truncated"):
        extra = TRUNCATED_COST if fault else 0
        ways.append((REROLE, REROLE_COST + extra, FOLLOWS[state]))
        if (role == 0 and state == START) or (role in (1, 2) and FOLLOWS[state] == role + 1):
            ways.append((KEEP, extra, role + 1))
    return tuple(ways)


@lru_cache(maxsize=None)
def costs_before(letter: str, behind: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from before a turn to the end, by state, given those from behind it; turns may be inserted first."""
    costs = [min(cost + behind[after] for _, cost, after in choices(letter, state)) for state in range(4)]
    for state in (USER, ASSISTANT, USER, START, SYSTEM):
        costs[state] = min(costs[state], INSERT_COST + costs[FOLLOWS[state]])
    return tuple(costs)


@lru_cache(maxsize=None)
def step(letter: str, behind: tuple[int, ...]) -> tuple[int, ...]:
    """``costs_before`` less their minimum, so that vectors which differ by a constant are equal."""
    costs = costs_before(letter, behind)
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=None)
def edits(letter: str, behind: tuple[int, ...], state: int) -> tuple[str, int]:
    """The cheapest edits up to and with a turn, the least in letters, and the state they lead to."""
    before, found = costs_before(letter, behind), ""
    while not found or found[-1] == INSERT:
        ways = [(edit, after) for edit, cost, after in choices(letter, state) if cost + behind[after] == before[state]]
        if INSERT_COST + before[FOLLOWS[state]] == before[state]:
            ways.append((INSERT, FOLLOWS[state]))
        edit, state = min(ways)
        found += edit
    return found, state


def front(letters: str, behind: tuple[int, ...]) -> tuple[int, ...]:
    """The vector before a chunk."""
    for letter in reversed(letters):
        behind = step(letter, behind)
    return behind


def corrected(letters: str, guess: tuple[int, ...], behind: tuple[int, ...], was: tuple[int, ...]) -> tuple[int, ...]:
    """The vector before a chunk that gave ``was`` from ``guess``; it stops where both differ only by a constant."""
    for letter in reversed(letters):
        if guess == behind:
            return was
        guess, behind = step(letter, guess), step(letter, behind)
    return behind


def trace(letters: str, behind: tuple[int, ...], state: int) -> list[str]:
    """For every turn of a chunk entered in ``state``, the edits up to and with it."""
    vectors = [behind]
    for letter in reversed(letters[1:]):
        vectors.append(step(letter, vectors[-1]))
    found = []
    for letter in letters:
        own, state = edits(letter, vectors.pop(), state)
        found.append(own)
    return found


ORDER = ("turn", "_id_a", "_id_b")


def _lettered(turns: DataFrame) -> DataFrame:
    """One row per conversation, turn number and content, with the letters of its turns; content seen before is a duplicate."""
    initial = F.instr(F.lit(INITIALS), F.substring("role", 1, 1)) - 1
    initial = F.when((F.col("role") != "") & (initial >= 0), initial).otherwise(3)
    ending = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    whole = F.endswith(ending, F.lit(".")) | F.endswith(ending, F.lit("!")) | F.endswith(ending, F.lit("?"))
    fault = F.when(ending == "", FAULTS.index("blank")).when(whole, FAULTS.index("none")).otherwise(FAULTS.index("truncated"))
    same = turns.groupBy("conv", *ORDER, initial.alias("initial"), fault.alias("fault")).agg(F.count("*").alias("copies"))
    seen = same.groupBy("_id_a", "_id_b").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("times"))
    found = same.join(seen.where("times > 1").drop("times"), ["_id_a", "_id_b"], "left")
    letter = lambda code: F.char(97 + 4 * F.col("initial") + code)
    copied = F.when(F.col("fault") == FAULTS.index("blank"), F.col("fault")).otherwise(FAULTS.index("duplicate"))
    again = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    return found.select("conv", *ORDER, F.concat(
        letter(F.when(again, copied).otherwise(F.col("fault"))), F.repeat(letter(copied), (F.col("copies") - 1).cast("int"))).alias("letters"))


def _chunks(lettered: DataFrame, chunk_turns: int) -> DataFrame:
    """Letters joined in order into chunks, each with the place of its first turn.

    Conversations are sorted into ranges that may end anywhere, so none has to
    fit one task.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, letters, size = None, [], 0
        for b in batches:
            done = []
            for row in b.to_pylist():
                if first is None or row["conv"] != first["conv"] or size >= chunk_turns:
                    if first is not None:
                        done.append({**first, "letters": "".join(letters)})
                    first, letters, size = row, [], 0
                letters.append(row["letters"])
                size += len(row["letters"])
            yield pa.RecordBatch.from_pylist(done, schema=b.schema)
            schema = b.schema
        if first is not None:
            yield pa.RecordBatch.from_pylist([{**first, "letters": "".join(letters)}], schema=schema)

    keys = ["conv", *ORDER]
    return lettered.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(joined, lettered.schema)


def _solved(chunks: DataFrame) -> DataFrame:
    """Add ``behind``, the cost vector behind every chunk, right up to a constant."""
    around = Window.partitionBy("conv").orderBy(*ORDER)
    last = F.lead("_id_a").over(around).isNull()
    vector = lambda costs: F.array(*map(F.lit, costs)).cast("array<int>")
    chunks = chunks.withColumn("behind", F.when(last, vector(ENDING)).otherwise(vector([0] * 4)))
    chunks = chunks.withColumns({"guess": F.lit(None).cast("array<int>"), "front": F.lit(None).cast("array<int>")})

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = b.to_pylist()
            for r in rows:
                behind = tuple(r["behind"])
                if r["front"] is None:
                    r["front"] = front(r["letters"], behind)
                else:
                    r["front"] = corrected(r["letters"], tuple(r["guess"]), behind, tuple(r["front"]))
                r["guess"] = behind
            yield pa.RecordBatch.from_pylist(rows, schema=b.schema)

    while True:
        chunks = saved(chunks.mapInArrow(passed, chunks.schema))
        # What the next chunk found is what lies behind this one.
        chunks = chunks.withColumn("behind", F.coalesce(F.lead("front").over(around), "behind"))
        if chunks.where("behind <> guess").isEmpty():
            return chunks.select("conv", *ORDER, "letters", "behind")


EDIT_SCHEMA = "turn long, former_role string, fault string, edit string, role string, text string"


def repair_edits(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                 chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """The edits that repair every conversation, as rows in order: the conversation's id and ``EDIT_SCHEMA``.

    Roles count by their first letter: a repaired conversation has an optional
    system turn, then pairs of a user and an assistant turn, or nothing at all.
    ``edit`` is K (kept), R (other role), D (deleted) or I (inserted, with empty
    text); ``role`` and ``text`` are those of the repaired turn, null if deleted.
    Blank turns, and turns equal to an earlier one in role and text, always
    go.  Of equally cheap repairs, the one whose edits come first in the alphabet is
    taken.  Turns are ordered by number, those without one first, and
    turns of the same number by a hash of their content.  A null text is blank; a null role fits nowhere.
    Rows with a null conversation form one conversation.

    All rows of a conversation lie in one partition, in order.  They are streamed,
    so memory does not grow with a conversation's length.
    """
    key = turns.schema[conversation].dataType.simpleString()
    named = identified(turns.select(F.col(conversation).alias("conv"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"),
                                    F.col(text).alias("text")), "conv", "role", "text")
    plans = _solved(_chunks(_lettered(named), chunk_turns))
    none = lambda kind: F.lit(None).cast(kind)
    rows = named.select("conv", *ORDER, F.lit(1).alias("kind"), "role", "text", none("string").alias("letters"), none("array<int>").alias("behind")).unionAll(
        plans.select("conv", *ORDER, F.lit(0), none("string"), none("string"), "letters", "behind"))

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = (), START  # the conversation, and its state after the last edit
        letters, planned = "", []

        def inserted(count: int) -> Iterator[tuple]:
            nonlocal state
            for _ in range(count):
                state = FOLLOWS[state]
                yield now[0], None, None, None, INSERT, ROLE_NAMES[state], ""

        def ended() -> Iterator[tuple]:
            return inserted(ENDING[state] // INSERT_COST) if now else iter(())

        for b in batches:
            out: list[tuple] = []
            for conv, number, kind, was, content, own, behind in zip(*(b.column(c).to_pylist() for c in (
                    "conv", "turn", "kind", "role", "text", "letters", "behind"))):
                if not now or conv != now[0]:
                    out.extend(ended())
                    now, state = (conv,), START
                if kind == 0:
                    letters, planned, at = own, trace(own, tuple(behind), state), 0
                    continue
                edit, fault = planned[at], FAULTS[_LETTERS[letters[at]][1]]
                at += 1
                out.extend(inserted(len(edit) - 1))
                if edit[-1] == DELETE:
                    out.append((conv, number, was, fault, DELETE, None, None))
                    continue
                state = FOLLOWS[state] if edit[-1] == REROLE or was[0] != "s" else SYSTEM
                out.append((conv, number, was, fault, edit[-1], ROLE_NAMES[state] if edit[-1] == REROLE else was, content))
            yield packed(out, b.schema.field("conv").type)
        if now:
            yield packed(list(ended()), b.schema.field("conv").type)

    def packed(out: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 7
        return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), pa.array(columns[1], pa.int64()), *(pa.array(c, pa.string()) for c in columns[2:])],
                                          [conversation, "turn", "former_role", "fault", "edit", "role", "text"])

    ordered = rows.repartition("conv").sortWithinPartitions("conv", *ORDER, "kind")
    return ordered.mapInArrow(edited, f"`{conversation}` {key}, {EDIT_SCHEMA}")


REPORT_SCHEMA = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
_COSTS = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}


class _Report:
    """What a conversation's edits add up to."""

    def __init__(self, conv):
        self.conv, self.numbers, self.first, self.last = conv, 0, None, None
        self.faults = dict.fromkeys(FAULTS, 0)
        self.illegal, self.cost, self.before = 0, 0, None
        self.audit, self.digest, self.lines = [], hashlib.sha256(), 0

    def add(self, turn, former, fault, edit, role, text) -> None:
        if edit != INSERT:
            if turn is not None and turn != self.last:
                self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
            initial = (former or "")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            self.faults[fault] += 1
        self.cost += _COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        self.audit.append(edit)
        if edit != DELETE:
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.numbers
        return (self.conv, gaps, *(self.faults[f] for f in FAULTS[1:]), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation in the result of ``repair_edits``: its id and ``REPORT_SCHEMA``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do
    not follow each other; ``audit`` strings the edits together, and the digest is that of the
    repaired turns as lines of role, colon and text.
    """
    conversation = edits.columns[0]
    names = [conversation, *(f.split()[0] for f in REPORT_SCHEMA.split(", "))]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for b in batches:
            done = []
            for conv, *edit in zip(*(c.to_pylist() for c in b.columns)):
                if report is None or conv != report.conv:
                    if report is not None:
                        done.append(report.row())
                    report = _Report(conv)
                report.add(*edit)
            yield packed(done, b.schema.field(0).type)
        if report is not None:
            yield packed([report.row()], b.schema.field(0).type)

    def packed(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * 9
        kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return edits.mapInArrow(added, f"`{conversation}` {edits.schema[0].dataType.simpleString()}, {REPORT_SCHEMA}")
