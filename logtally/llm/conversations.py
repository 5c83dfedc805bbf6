"""Repair of conversations whose messages were lost, repeated, cut off or given to the wrong speaker.

A sound conversation may open with a system message and then alternates between user and
assistant, the assistant having the last word. The cheapest edits that make it so are a shortest
path through four states: nothing kept yet, or the speaker of the last message kept. Hirschberg's
divide and conquer finds the path without storing it for every state: costs are carried forward
from the start and backward from the end until they meet in the middle, the best state there is
fixed, and both halves are solved in the same way.

Messages are put in order once and cut into pieces of bounded length. A conversation in several
pieces is solved in two steps: first the states where the pieces meet, from each piece's costs
alone, then every piece by itself. So no task ever holds a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.storage import saved, small_batches

#: Nothing kept yet, or the initial of the last role kept.
STATES = "^sua"
_NEXT = {"^": "u", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
#: Costs of keeping a message, giving it to the other speaker, deleting it, and inserting an empty one.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
#: Extra cost of a message that stays although it was cut off.
TRUNCATED = 5
#: Messages of a piece and pieces solved together, as powers of two.
PIECE_BITS, GROUP_BITS = 10, 10

#: A possible step of a message or piece: state before, state after, cost, and the rank of its edits among those from the same state.
Move = tuple[int, int, int, int]


def _edits(kind: str) -> dict[tuple[str, str], tuple[int, str]]:
    """Cheapest edits that take a message from one state to another, of equal ones the least in ASCII order.

    ``kind`` is the initial of the message's role, in upper case if the message was cut off, or
    ``x`` if it has to go.
    """
    found: dict[tuple[str, str], tuple[int, str]] = {}
    for before, inserted in product(STATES, range(3)):
        state = before
        for _ in range(inserted):
            state = _NEXT[state]
        steps = [(state, "D")]
        if kind != "x":
            steps.append((_NEXT[state], "R"))
            role = kind.lower()
            if role == _NEXT[state] or (role, state) == ("s", "^"):
                steps.append((role, "K"))
        for after, edit in steps:
            cost = inserted * COSTS["I"] + COSTS[edit] + (TRUNCATED if kind.isupper() and edit != "D" else 0)
            new = (cost, "I" * inserted + edit)
            found[before, after] = min(found.get((before, after), new), new)
    return found


@cache
def edits_of(kind: str) -> dict[tuple[int, int], str]:
    """Edits of a message by the states before and after it."""
    return {(STATES.index(a), STATES.index(b)): edits for (a, b), (_, edits) in _edits(kind).items()}


@cache
def moves_of(kind: str) -> list[Move]:
    """The steps that a message allows."""
    found = _edits(kind)
    ranks = {a: sorted(edits for (x, _), (_, edits) in found.items() if x == a) for a in STATES}
    return [(STATES.index(a), STATES.index(b), cost, ranks[a].index(edits)) for (a, b), (cost, edits) in found.items()]


#: What it costs to end in each state, and the messages inserted for it.
ENDINGS = {0: "", 1: "II", 2: "I", 3: ""}
_END_COSTS = {state: len(inserted) * COSTS["I"] for state, inserted in ENDINGS.items()}


def forward(steps: list[list[Move]], entry: int) -> dict[int, tuple[int, int]]:
    """For each state that can be reached from ``entry``: the least cost, and the rank of its edits in ASCII order.

    No list of edits is the beginning of another one for the same messages, so ranks can be carried along.
    """
    reached = {entry: (0, 0)}
    for moves in steps:
        best: dict[int, tuple[int, int, int]] = {}
        for a, b, cost, rank in moves:
            if a in reached:
                new = (reached[a][0] + cost, reached[a][1], rank)
                if b not in best or new < best[b]:
                    best[b] = new
        order = sorted(best, key=lambda state: best[state][1:])
        reached = {state: (best[state][0], rank) for rank, state in enumerate(order)}
    return reached


def backward(steps: list[list[Move]], leaving: dict[int, int]) -> dict[int, int]:
    """Least cost from each state to the end, where ``leaving`` says what each last state costs."""
    for moves in reversed(steps):
        before: dict[int, int] = {}
        for a, b, cost, _ in moves:
            if b in leaving:
                before[a] = min(before.get(a, cost + leaving[b]), cost + leaving[b])
        leaving = before
    return leaving


def crossings(steps: list[list[Move]], entry: int, leaving: dict[int, int]) -> list[int]:
    """The state after each step on the cheapest way, of equally cheap ones the one whose edits come first in ASCII order."""
    middle = len(steps) // 2 or 1
    ahead, behind = forward(steps[:middle], entry), backward(steps[middle:], leaving)
    meet = min(ahead.keys() & behind.keys(), key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
    if len(steps) == 1:
        return [meet]
    return crossings(steps[:middle], entry, {meet: 0}) + crossings(steps[middle:], meet, leaving)


@lru_cache(100_000)
def repair(kinds: str, entry: int = 0, leave: int | None = None) -> tuple[int, list[tuple[int, str, str | None]]]:
    """Cost and edits of messages given by their kinds: ``(message, edit, new role)`` in order.

    ``leave`` is the state that the next piece starts from; without it the conversation ends here.
    The new role is None where a message keeps its own.
    """
    steps = [moves_of(kind) for kind in kinds]
    leaving = _END_COSTS if leave is None else {leave: 0}
    edits, before = [], entry
    for at, after in enumerate(crossings(steps, entry, leaving)):
        state = STATES[before]
        for edit in edits_of(kinds[at])[before, after]:
            if edit != "D":
                state = STATES[after] if edit == "K" else _NEXT[state]
            edits.append((at, edit, _ROLES[state] if edit in "RI" else None))
        before = after
    if leave is None:
        state = STATES[before]
        for edit in ENDINGS[before]:
            state = _NEXT[state]
            edits.append((len(kinds) - 1, edit, _ROLES[state]))
    return backward(steps, leaving)[entry], edits


def _moves(steps: list[list[Move]]) -> list[Move]:
    """Several steps as one."""
    found = [(a, forward(steps, a)) for a in range(len(STATES))]
    return [(a, b, cost, rank) for a, reached in found for b, (cost, rank) in reached.items()]


_MOVES = "array<array<int>>"


def _meetings(pieces: DataFrame) -> DataFrame:
    """``conversation, piece, entry, leave`` for pieces given as ``conversation, piece, moves``.

    Neighbouring pieces are taken together, up to a bounded number at a time, until each
    conversation is one piece. Its states are then handed down again.
    """
    most = 1 << GROUP_BITS
    large = pieces.groupBy("conversation").count().where(F.col("count") > most).limit(1).count() > 0
    group = F.shiftright("piece", GROUP_BITS) if large else F.lit(0).cast("long")
    parts = F.array_sort(F.collect_list(F.struct("piece", "moves")))
    groups = saved(pieces.groupBy("conversation", group.alias("parent")).agg(parts.alias("parts")))
    if large:
        together = F.udf(lambda moves: _moves(moves), _MOVES, useArrow=True)
        above = _meetings(groups.select("conversation", F.col("parent").alias("piece"), together("parts.moves").alias("moves")))
        groups = groups.join(above.withColumnRenamed("piece", "parent"), ["conversation", "parent"])
    else:
        groups = groups.withColumns({"entry": F.lit(0), "leave": F.lit(None).cast("int")})

    @F.udf("array<int>", useArrow=True)
    def meet(moves, entry, leave):
        return [entry, *crossings(moves, entry, _END_COSTS if leave is None else {leave: 0})]

    groups = groups.withColumn("met", meet("parts.moves", "entry", "leave"))
    each = groups.select("conversation", "met", "leave", F.posexplode("parts.piece").alias("at", "piece"))
    last = F.col("at") == F.size("met") - 2
    return each.select(
        "conversation",
        "piece",
        F.get("met", "at").alias("entry"),
        F.when(last, F.col("leave")).otherwise(F.get("met", F.col("at") + 1)).alias("leave"),
    )


@dataclass
class Repair:
    """What :func:`repair_conversations` found.

    ``messages``: ``conversation, at, step, turn, edit, fault, role, text`` for every message,
    deleted and inserted ones included, in order of ``at`` and ``step``. ``fault`` is blank,
    duplicate, truncated or null, and ``conversation`` a struct with the ``id``. ``pieces``: ``conversation, piece, cost, edits, roles`` for up to
    1,024 messages each.
    """

    messages: DataFrame
    pieces: DataFrame


def _ordered(rows: DataFrame) -> DataFrame:
    """``rows`` written in the order of their conversations, numbered by ``at``. Only short keys are sampled for the cuts."""
    keys = [
        F.col("conversation").asc_nulls_first(),
        F.col("turn").asc_nulls_first(),
        F.substring("role", 1, 16),
        F.substring("text", 1, 32),
        F.xxhash64("role", "text"),
        F.col("number"),
    ]
    rows = rows.withColumn("number", F.monotonically_increasing_id())
    with small_batches(rows.sparkSession):
        return saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()).drop("number"))


def repair_conversations(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> Repair:
    """Find the faults of every conversation and the cheapest edits that repair it.

    Messages count in the order of their turns, nulls first; those of one turn by role and text.
    A message is blank without any character but ASCII white space, a duplicate if its
    conversation had the same role and text before, and truncated if it doesn't end with ``.``, ``!``
    or ``?``; the first of these counts. Blank ones and duplicates are deleted. Any other may be kept, given to
    the other speaker or deleted, and empty messages may be inserted, at the prices in ``COSTS``. Equally cheap edits
    are told apart by their initials in ASCII order.

    Null roles and texts count as empty ones, and rows without a conversation form one of their
    own. Repeated rows are duplicates. An empty table gives no messages. Other columns are ignored.
    """
    rows = _ordered(
        rows.select(
            F.struct(F.col(conversation).alias("id")).alias("conversation"),  # equal to itself even if null
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        )
    )
    end = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    same = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    short = rows.select("conversation", "at", F.substring("role", 1, 1).alias("initial"), end.alias("end"), same.alias("same"))
    short = saved(short)
    # Joined by their own unique numbers, first occurrences stay evenly spread, however common a message is.
    first = short.groupBy("conversation", "same").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = (
        F.when(F.col("end") == "", "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~F.col("end").isin(".", "!", "?"), "truncated")
    )
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    flagged = short.join(first, "at", "left").select("conversation", "at", known.alias("initial"), fault.alias("fault"))
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    listed = F.array_sort(F.collect_list(F.struct("at", kind.alias("kind"), "initial", "fault")))
    pieces = flagged.groupBy("conversation", F.shiftright("at", PIECE_BITS).alias("piece")).agg(listed.alias("listed"))
    pieces = saved(
        pieces.select(
            "conversation",
            "piece",
            F.col("listed.at").alias("ats"),
            F.col("listed.fault").alias("faults"),
            F.array_join("listed.kind", "").alias("kinds"),
            F.array_join("listed.initial", "").alias("roles"),
        )
    )
    several = pieces.groupBy("conversation").count().where("count > 1").select("conversation")
    summary = F.udf(lambda kinds: _moves([moves_of(k) for k in kinds]), _MOVES, useArrow=True)
    split = pieces.join(several, "conversation", "left_semi")
    met = _meetings(split.select("conversation", "piece", summary("kinds").alias("moves")))

    @F.udf("struct<cost:long,edits:array<struct<message:int,edit:string,role:string>>>", useArrow=True)
    def solve(kinds, entry, leave):
        cost, edits = repair(kinds, entry, leave)
        return {"cost": cost, "edits": [{"message": at, "edit": edit, "role": role} for at, edit, role in edits]}

    pieces = pieces.join(met, ["conversation", "piece"], "left")
    solved = pieces.withColumn("solved", solve("kinds", F.coalesce("entry", F.lit(0)), "leave"))
    solved = saved(solved.select("conversation", "piece", "ats", "faults", "roles", "solved.cost", "solved.edits"))
    each = solved.select("ats", "faults", F.posexplode("edits").alias("step", "e"))
    each = each.select(F.get("ats", "e.message").alias("at"), "step", "e.edit", F.get("faults", "e.message").alias("fault"), F.col("e.role").alias("new"))
    inserted = F.col("edit") == "I"
    messages = each.join(rows, "at").select(
        "conversation",
        "at",
        "step",
        F.when(~inserted, F.col("turn")).alias("turn"),
        "edit",
        F.when(~inserted, F.col("fault")).alias("fault"),
        F.coalesce("new", "role").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )
    return Repair(messages, solved.select("conversation", "piece", "cost", F.array_join("edits.edit", "").alias("edits"), "roles"))


def _out_of_turn(roles: Column) -> Column:
    """Neighbouring roles that can't follow each other."""
    return F.greatest(F.length(roles) - 1 - F.regexp_count(roles, F.lit("(?=su|ua|au)")), F.lit(0))


def _digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, read one after another and never held together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, found, kind = None, None, None

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([conversation], kind), pa.array([found.hexdigest()])], names=["conversation", "digest"])

        for batch in batches:
            kind = batch.schema.field("conversation").type
            for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("conversation", "role", "text")), strict=True):
                if found is None or key != conversation:
                    if found:
                        yield result()
                    conversation, found = key, hashlib.sha256()
                else:
                    found.update(b"\n")
                found.update(f"{role}:{text}".encode())
        if found:
            yield result()

    kind = messages.schema["conversation"].dataType.simpleString()
    ordered = messages.repartition("conversation").sortWithinPartitions("conversation", "at", "step")
    return ordered.select("conversation", "role", "text").mapInArrow(run, f"conversation {kind}, digest string")


def conversation_audits(repair: Repair) -> DataFrame:
    """One row for each conversation: its faults, the edits' initials, their cost, and a digest of what is left.

    ``conversation, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring messages whose roles can't follow each other.
    """
    names = ("blank", "duplicate", "truncated")
    turns = repair.messages.groupBy("conversation", "turn").agg(*(F.count_if(F.col("fault") == c).alias(c) for c in names))
    gaps = F.try_add(F.try_subtract(F.max("turn"), F.min("turn")), 1 - F.count("turn"))
    faults = turns.groupBy("conversation").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *(F.sum(c).alias(c) for c in names))
    ordered = F.array_sort(F.collect_list(F.struct("piece", "cost", "edits", "roles"))).alias("p")
    audits = repair.pieces.groupBy("conversation").agg(ordered).select(
        "conversation",
        _out_of_turn(F.array_join("p.roles", "")).cast("long").alias("illegal"),
        F.aggregate("p.cost", F.lit(0).cast("long"), lambda a, x: a + x).alias("cost"),
        F.array_join("p.edits", "").alias("audit"),
    )
    with small_batches(repair.messages.sparkSession):
        digests = saved(_digests(repair.messages.where("edit != 'D'")))
    return faults.join(audits, "conversation").join(digests, "conversation", "left").select(
        F.col("conversation.id").alias("conversation"),
        "gaps",
        *names,
        "illegal",
        "cost",
        "audit",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
