"""Repairs conversations with the cheapest edits that make their turns alternate.

A repaired conversation is empty, or has user and assistant in turn, after an
optional system message. A row can be kept, given another role, or deleted, and
messages without text can be inserted. Blank rows and repeats must go, and a
row that ends within a sentence costs a little if it stays.

The cheapest edits come from a Viterbi pass over all rows in the order of
conversation and turn. The rows are cut into chunks of bounded size, whatever
conversation they belong to. All chunks start at once from a guess of the costs
behind them. A chunk is run again when the costs that its neighbour found
differ from the guess by more than a constant; as a few rows mostly suffice to
forget the guess, few chunks need it. A pass forwards over the stitched costs
then picks the edits, and settles in the same way where each chunk begins.

Rows without a conversation form one of their own. Rows without a turn come
first, and rows of one turn stay in the order in which they are read. A role
counts by its first letter (s, u or a); rows without one can't stay as they are.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcflow.llm.ranking import add_position, written

SPACES = " \t\n\x0b\f\r"
# What the row before was: nothing yet, a system message, a user's, an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEEDED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}
DELETE, INSERT, RENAME, UNFINISHED = 3, 2, 2, 1
# A row in one number: its role's letter (" sua"), and what else is known of it.
LETTERS, BLANK, TRUNCATED, LAST, FIRST_OF_ITS_TEXT = " sua", 4, 8, 16, 32
# Chunks hold between so many rows; in between, there are about MOST_CHUNKS of them.
LEAST_ROWS, MOST_ROWS, MOST_CHUNKS = 1 << 12, 1 << 20, 4096

EDIT_COLUMNS = ["id", "position", "part", "edit", "new_role", "code"]

Costs = tuple[int, int, int, int]


def faults(code: int) -> str | None:
    """The first fault of a row."""
    if code & BLANK:
        return "blank"
    if not code & FIRST_OF_ITS_TEXT:
        return "duplicate"
    return "truncated" if code & TRUNCATED else None


@lru_cache(maxsize=1 << 16)
def options(code: int, after: Costs) -> list[list[tuple[int, str, int]]]:
    """For each state before a row, the ways to go on as (cost to the end, edit, next state)."""
    if code & LAST:  # the conversation must be closed, and the next one starts anew
        after = tuple(after[START] + INSERT * [0, 2, 1, 0][state] for state in range(4))
    letter, fault = LETTERS[code & 3], faults(code)
    ways: list[list[tuple[int, str, int]]] = []
    for state in range(4):
        here = [(DELETE + after[state], "D", state)]
        if fault not in ("blank", "duplicate"):
            extra = UNFINISHED if fault else 0
            if (state, letter) in FOLLOWS:
                to = FOLLOWS[state, letter]
                here.append((extra + after[to], "K", to))
            to = FOLLOWS[state, NEEDED[state]]
            here.append((extra + RENAME + after[to], "R", to))
        ways.append(here)
    # An insertion leads to the same row in another state; two can precede a row.
    best = [min(here)[0] for here in ways]
    for _ in range(3):
        best = [min(best[s], INSERT + best[FOLLOWS[s, NEEDED[s]]]) for s in range(4)]
    for state, here in enumerate(ways):
        to = FOLLOWS[state, NEEDED[state]]
        here.append((INSERT + best[to], "I", to))
    return ways


@lru_cache(maxsize=1 << 16)
def costs_before(code: int, after: Costs) -> Costs:
    """The cost of everything from a row on, for each state before it, less their smallest."""
    costs = [min(here)[0] for here in options(code, after)]
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=1 << 16)
def edits(state: int, code: int, after: Costs) -> tuple[int, tuple[tuple[str, str | None], ...]]:
    """The state after a row, and its edits as (letter, new role): of the cheapest, the first in the alphabet."""
    made: list[tuple[str, str | None]] = []
    ways = options(code, after)
    edit = "I"
    while edit == "I":
        cheapest = min(ways[state])[0]
        role = ROLES[NEEDED[state]]
        edit, state = min((edit, to) for cost, edit, to in ways[state] if cost == cheapest)
        made.append((edit, role if edit in "IR" else None))
    if code & LAST:
        while state in (SYSTEM, USER):
            made.append(("I", ROLES[NEEDED[state]]))
            state = FOLLOWS[state, NEEDED[state]]
        state = START
    return state, tuple(made)


def costs_within(codes: list[int], after: Costs) -> list[Costs]:
    """The costs after each row of a chunk, and before the first, from the last row to the first."""
    return list(accumulate(reversed(codes), lambda costs, code: costs_before(code, costs), initial=after))


def leave(codes: list[int], after: Costs, state: int) -> int:
    """The state after a chunk that is entered in `state`."""
    for code, costs in zip(codes, reversed(costs_within(codes, after)[:-1])):
        state = edits(state, code, costs)[0]
    return state


def settle(chunks: int, guess, run: Callable[[dict], dict], neighbour: int) -> dict:
    """What enters each chunk, once it equals what leaves its neighbour (1: the next chunk, -1: the one before).

    `run` takes what enters some chunks and returns what leaves them. All
    chunks run first with the guess, then those whose neighbour disagreed."""
    entering = dict.fromkeys(range(chunks), guess)
    leaving: dict = {}
    again = entering
    while again:
        leaving |= run(again)
        again = {c: leaving[c + neighbour] for c in range(chunks)
                 if c + neighbour in leaving and leaving[c + neighbour] != entering[c]}
        entering |= again
    return entering


def _coded(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """(position, id, code) of every row, positions running over all conversations in order."""
    row = F.col("row")
    words = F.btrim(F.coalesce(row[text], F.lit("")), F.lit(SPACES))
    letter = F.position(F.substring(row[role], 1, 1), F.lit(LETTERS[1:]))
    plain = rows.select(
        row[conversation].alias("conversation"), row[turn].alias("turn"), "id", row[role].alias("role"),
        F.xxhash64(row[text]).alias("a"), F.xxhash64(F.lit(1), row[text]).alias("b"),
        (F.when(F.length(row[role]) > 0, letter).otherwise(0) + F.when(words == "", BLANK).otherwise(0)
         + F.when(F.substring(words, -1, 1).isin("", ".", "!", "?"), 0).otherwise(TRUNCATED)).alias("code"))
    placed = add_position(plain, ["conversation", "turn", "id"])
    # Which rows are the first of their text or the last of their conversation is found
    # by grouping, so that no conversation and no text has to fit one task.
    first = placed.groupBy("conversation", "role", "a", "b").agg(F.min("position").alias("position"))
    last = placed.groupBy("conversation").agg(F.max("position").alias("position"))
    nothing = F.lit(None).cast("long").alias("id")
    marks = (placed.select("position", "id", "code")
             .union(first.select("position", nothing, F.lit(FIRST_OF_ITS_TEXT)))
             .union(last.select("position", nothing, F.lit(LAST))))
    return marks.groupBy("position").agg(F.max("id").alias("id"), F.sum("code").cast("int").alias("code"))


def _edited(rows: DataFrame, conversation: str, turn: str, role: str, text: str, chunk_rows: int | None) -> DataFrame:
    """The edits of all rows in order: (id, position, part, edit, new_role, code)."""
    spark, count = rows.sparkSession, rows.count()
    size = chunk_rows or min(max(count // MOST_CHUNKS, LEAST_ROWS), MOST_ROWS)
    coded = _coded(rows, conversation, turn, role, text)
    chunk = F.floor(F.col("position") / size).cast("int").alias("chunk")
    listed = written(coded.groupBy(chunk).agg(F.array_sort(F.collect_list(F.struct("position", "id", "code"))).alias("rows"))
                     .select("chunk", "rows.id", "rows.code"), "chunks")
    chunks = -(-count // size)

    def entered(**given: dict) -> DataFrame:
        """The chunks with what enters them: a few small numbers for up to a million rows each."""
        found = listed
        for name, values in given.items():
            kind = "array<int>" if name == "after" else "int"
            values = [(c, list(v) if name == "after" else v) for c, v in values.items()]
            found = found.join(F.broadcast(spark.createDataFrame(values, f"chunk int, {name} {kind}")), "chunk")
        return found

    @F.arrow_udf("array<int>")
    def before(codes: pa.Array, after: pa.Array) -> pa.Array:
        return pa.array([costs_within(c.as_py(), tuple(a.as_py()))[-1] for c, a in zip(codes, after)], pa.list_(pa.int32()))

    @F.arrow_udf("int")
    def left(codes: pa.Array, after: pa.Array, state: pa.Array) -> pa.Array:
        return pa.array([leave(c.as_py(), tuple(a.as_py()), s.as_py()) for c, a, s in zip(codes, after, state)], pa.int32())

    costs = settle(chunks, (0, 0, 0, 0), lambda some: {
        c: tuple(v) for c, v in entered(after=some).select("chunk", before("code", "after")).collect()}, 1)
    states = settle(chunks, START, lambda some: dict(
        entered(after={c: costs[c] for c in some}, state=some).select("chunk", left("code", "after", "state")).collect()), -1)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, ids, codes, after, state in zip(*(column for column in batch.columns)):
                codes, state, made = codes.as_py(), state.as_py(), []
                behind = reversed(costs_within(codes, tuple(after.as_py()))[:-1])
                for at, (row, code, costs) in enumerate(zip(ids.as_py(), codes, behind), chunk.as_py() * size):
                    state, steps = edits(state, code, costs)
                    made.extend((row, at, part, letter, role, code) for part, (letter, role) in enumerate(steps))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), (
                    pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int32()))], EDIT_COLUMNS)

    given = entered(after=costs, state=states) if chunks else listed.selectExpr("*", "array(0) AS after", "0 AS state")
    return given.select("chunk", "id", "code", "after", "state").mapInArrow(
        edit, "id long, position long, part int, edit string, new_role string, code int")


def repair(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
           chunk_rows: int | None = None) -> DataFrame:
    """All rows with their edits, as (row, position, part, edit, role, text, fault).

    `row` holds the columns of `df`, and is null for inserted messages but for
    their conversation. `position` and `part` give the order. `edit` is K (kept),
    R (other role), D (deleted) or I (inserted); `role` and `text` are those of
    the repaired conversation. `fault` is blank, duplicate, truncated or null.
    """
    rows = written(df.select(F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")), "conversations")
    made = _edited(rows, conversation, turn, role, text, chunk_rows)
    row, new = F.col("row"), F.col("edit") == "I"
    fields = [F.when(~new | F.lit(c == conversation), row[c]).alias(c) for c in df.columns]
    fault = (F.when(F.col("code").bitwiseAND(BLANK) > 0, "blank")
             .when(F.col("code").bitwiseAND(FIRST_OF_ITS_TEXT) == 0, "duplicate")
             .when(F.col("code").bitwiseAND(TRUNCATED) > 0, "truncated"))
    return made.join(rows, "id").select(
        F.struct(*fields).alias("row"), "position", "part", "edit", F.coalesce("new_role", row[role]).alias("role"),
        F.when(new, "").otherwise(row[text]).alias("text"), F.when(~new, fault).alias("fault"))


def summarise(repaired: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role") -> DataFrame:
    """One row per conversation: missing turns, faults, misplaced roles, the cost and letters of
    its edits, and the SHA-256 of its repaired `role:text` lines.

    A digest has to see a conversation in order, so each one's rows pass through
    one task; they are read in batches and never held together.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    kind = repaired.schema["row"].dataType[conversation].dataType
    schema = T.StructType([T.StructField(conversation, kind), *[T.StructField(n, T.LongType()) for n in names],
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])
    price = {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}

    def close(ids: pa.Array, counts: dict, letters: list[str], digest) -> pa.RecordBatch:
        values = [[counts[n]] for n in names] + [["".join(letters)], [digest.hexdigest()]]
        return pa.RecordBatch.from_arrays([ids, *map(pa.array, values)], schema.names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = None
        for batch in batches:
            columns = [column.to_pylist() for column in batch.columns]
            for at, (name, time, was, edit, role, text, fault) in enumerate(zip(*columns)):
                if ids is None or name != current:
                    if ids is not None:
                        yield close(ids, counts, letters, digest)
                    ids, current, counts = batch.column(0).slice(at, 1), name, dict.fromkeys(names, 0)
                    letters, digest, newline, before, latest = [], hashlib.sha256(), "", None, None
                letters.append(edit)
                counts["cost"] += price[edit] + (UNFINISHED if fault == "truncated" and edit != "D" else 0)
                if edit != "I":
                    if fault:
                        counts[fault] += 1
                    counts["illegal"] += before is not None and before + was not in ("su", "ua", "au")
                    counts["gaps"] += max(time - latest - 1, 0) if time is not None and latest is not None else 0
                    before, latest = was, latest if time is None else time
                if edit != "D":
                    digest.update(f"{newline}{role}:{text}".encode())
                    newline = "\n"
        if ids is not None:
            yield close(ids, counts, letters, digest)

    row = F.col("row")
    return (repaired.select(row[conversation].alias("conversation"), row[turn].cast("long").alias("turn"),
                            F.substring(F.coalesce(row[role], F.lit("")), 1, 1).alias("was"), "edit", "role", "text", "fault",
                            "position", "part")
            .repartition("conversation").sortWithinPartitions("conversation", "position", "part").drop("position", "part")
            .mapInArrow(read, schema))
