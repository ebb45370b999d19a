"""Repair of conversations whose turns are blank, repeated, cut off or out of turn.

A sound conversation is empty, or has pairs of a user's and an assistant's turn
after at most one system turn. The cheapest edits that make it so are found by
dynamic programming over its turns, written as one symbol each. Equal symbols in
a row are one run, which a power of its min-plus transition passes at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.storage import stored
from tempora.llm.turns import ORDER, conversation_turns, joined_in_order

BLANKS = " \t\n\v\f\r"
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
ROLES = "?sua"
# One symbol per fault and role, in this order.
SYMBOLS = "ABCDEFGHIJKLMNOP"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3

# How far a repaired conversation has come: at its start, or after a turn of each role.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# The role that comes next where an edit chooses it, and all roles that may.
CHOSEN = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ALLOWED = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
NAMES = {"u": "user", "a": "assistant"}
# Cheapest way from each state to a sound end.
END = (0, 6, 3, 0)
STRETCH = 1024


def options(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Edits for a turn from a state, in the order of their letters: letter, cost, next state."""
    fault, role = divmod(SYMBOLS.index(symbol), len(ROLES))
    found = [(DELETE, COSTS[DELETE], state), (INSERT, COSTS[INSERT], AFTER[CHOSEN[state]])]
    if fault in (FINE, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if ROLES[role] in ALLOWED[state]:
            found.append((KEEP, extra, AFTER[ROLES[role]]))
        found.append((REROLE, COSTS[REROLE] + extra, AFTER[CHOSEN[state]]))
    return found


@lru_cache(maxsize=4096)
def power(symbol: str, exponent: int) -> tuple[tuple[int, ...], ...]:
    """Cheapest cost from each state to each over 2 ** exponent turns of one symbol."""
    if exponent:
        half = power(symbol, exponent - 1)
        return tuple(tuple(min(row[k] + half[k][end] for k in range(4)) for end in range(4)) for row in half)
    rows = [[1 << 40] * 4 for _ in range(4)]
    for start in range(4):
        state, spent = start, 0
        # More than three insertions before a turn lead nowhere new.
        for _ in range(4):
            for letter, cost, after in options(symbol, state):
                if letter != INSERT:
                    rows[start][after] = min(rows[start][after], spent + cost)
            state, spent = AFTER[CHOSEN[state]], spent + COSTS[INSERT]
    return tuple(map(tuple, rows))


def passed(symbol: str, count: int, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Cost to the end from each state before ``count`` turns of one symbol, given those after them."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            costs = tuple(min(a + b for a, b in zip(row, costs, strict=True)) for row in power(symbol, exponent))
    return costs


def edits(symbols: str) -> tuple[str, int]:
    """The cheapest edits of a conversation as letters, and their cost; of equal ones the least text."""
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
    ends = [END]
    for symbol, count in reversed(runs):
        ends.append(passed(symbol, count, ends[-1]))
    total, state, letters = ends[-1][START], START, []
    for (symbol, count), end in zip(runs, reversed(ends[:-1]), strict=True):
        while count:
            step = min(count, STRETCH)
            count -= step
            costs = [passed(symbol, count, end)]
            for _ in range(step):
                costs.append(passed(symbol, 1, costs[-1]))
            for left in range(step, 0, -1):
                letter = INSERT
                while letter == INSERT:
                    letter, state = next(
                        (letter, after) for letter, cost, after in options(symbol, state)
                        if costs[left][state] == cost + costs[left if letter == INSERT else left - 1][after]
                    )
                    letters.append(letter)
    while END[state]:
        letters.append(INSERT)
        state = AFTER[CHOSEN[state]]
    return "".join(letters), total


@lru_cache(maxsize=50_000)
def _short_plan(symbols: str) -> tuple:
    return _plan(symbols)


def _plan(symbols: str) -> tuple:
    """Turns by fault, neighbours whose roles may not meet, cost and edits."""
    faults = [sum(map(symbols.count, SYMBOLS[4 * fault : 4 * fault + 4])) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    roles = symbols.translate(str.maketrans(SYMBOLS, ROLES * 4))
    legal = sum(roles[n : n + 2] in ("su", "ua", "au") for n in range(len(roles) - 1))
    letters, cost = edits(symbols)
    return (*faults, max(len(roles) - 1, 0) - legal, cost, letters)


def turn_symbols(turns: DataFrame) -> DataFrame:
    """``symbols`` of rows of ``conversation_turns``: one row for equal turns of one number.

    The first fault counts: blank, duplicate (role and text came earlier in the
    conversation) or truncated (no full stop, exclamation or question mark at
    the end).
    """
    words = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = F.when(words == "", BLANK).when(~F.right(words, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(FINE)
    role = F.array_position(F.array(*map(F.lit, ROLES)), F.left("role", F.lit(1))) - 1
    turns = turns.select("conv_id", *ORDER, fault.alias("fault"), F.greatest(role, F.lit(0)).cast("int").alias("kind"))
    same = turns.groupBy("conv_id", *ORDER).agg(F.min("fault").alias("fault"), F.min("kind").alias("kind"), F.count(F.lit(1)).alias("copies"))
    # Joined by all columns that tell rows apart, so no text is a hot key.
    first = same.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn"))["turn"].alias("_turn"))
    first = first.select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("digest").alias("_digest"), "_turn", F.lit(True).alias("first"))
    at = (F.col("conv_id") == F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    rows = same.join(first, at & F.col("turn").eqNullSafe(F.col("_turn")), "left")

    def symbol(fault: Column) -> Column:
        return F.substr(F.lit(SYMBOLS), (fault * len(ROLES) + F.col("kind") + 1).cast("int"), F.lit(1))

    again = F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE)
    own = symbol(F.when(F.col("first"), F.col("fault")).otherwise(again))
    return rows.select("conv_id", *ORDER, F.concat(own, F.repeat(symbol(again), (F.col("copies") - 1).cast("int"))).alias("symbols"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``conversation_turns``.

    Columns: ``gaps`` (turn numbers missing between the smallest and the largest;
    null ones don't count), turns that are ``blank``, ``duplicate`` or
    ``truncated``, ``illegal`` neighbours, ``cost`` of the repair and its
    ``audit``: a letter per edit (keep, rerole, delete, insert), in order.
    """
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    numbers = turns.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"))
    pieces = joined_in_order(turn_symbols(turns), ["conv_id"], ORDER, "symbols")
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("place", "symbols"))), lambda piece: piece["symbols"])
    whole = pieces.groupBy("conv_id").agg(F.array_join(ordered, "").alias("symbols"))

    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    def plan(symbols: pd.Series) -> pd.DataFrame:
        rows = [_short_plan(s) if len(s) <= 64 else _plan(s) for s in symbols]
        return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    planned = whole.withColumn("plan", plan.asNondeterministic()("symbols"))
    return stored(planned.join(numbers, "conv_id").select("conv_id", "gaps", "plan.*"), "repair-plans")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that the repair leaves: ``conv_id``, ``edit``, ``turn``, ``role`` and ``text``.

    Those of a conversation follow each other in one partition, in order; they
    pass as a stream. An inserted turn has no number and no text.
    """

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, audit, place, state, schema = None, "", 0, START, None
        made: list[tuple] = []

        def insert() -> None:
            nonlocal place, state
            while audit[place : place + 1] == INSERT:
                place += 1
                made.append((conversation, INSERT, None, NAMES[CHOSEN[state]], ""))
                state = AFTER[CHOSEN[state]]

        def flush() -> pa.RecordBatch:
            columns = zip(*made, strict=True) if made else [[]] * 5
            arrays = [pa.array(column, field.type) for column, field in zip(columns, schema, strict=True)]
            made.clear()
            return pa.RecordBatch.from_arrays(arrays, schema=schema)

        for batch in batches:
            text = pa.string()
            schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("edit", text), ("turn", batch.schema.field("turn").type), ("role", text), ("text", text)])
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                key, turn, role, said, plan = row
                if plan is not None:
                    conversation, audit, place, state = key, plan, 0, START
                    insert()
                    continue
                letter = audit[place]
                place += 1
                if letter != DELETE:
                    role = NAMES[CHOSEN[state]] if letter == REROLE else role
                    state = AFTER[role[0]]
                    made.append((key, letter, turn, role, said))
                insert()
            yield flush()

    rows = turns.select("conv_id", *ORDER, "text", F.lit(None).cast("string").alias("audit"))
    heads = plans.select("conv_id", *(F.lit(None).cast(turns.schema[name].dataType).alias(name) for name in [*ORDER, "text"]), "audit")
    # The plan of a conversation comes before its turns.
    merged = heads.union(rows).withColumn("late", F.col("audit").isNull()).repartition("conv_id").sortWithinPartitions("conv_id", "late", *ORDER)
    kinds = {name: turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    schema = f"conv_id {kinds['conv_id']}, edit string, turn {kinds['turn']}, role string, text string"
    return merged.select("conv_id", "turn", "role", "text", "audit").mapInArrow(repair, schema)


def repaired(conversations: DataFrame, **columns: str) -> DataFrame:
    """The repaired turns of all conversations; ``columns`` as for ``conversation_turns``."""
    turns = conversation_turns(conversations, **columns)
    return repaired_turns(turns, repair_plans(turns))
