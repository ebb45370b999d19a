"""Turns of conversations in order, at any length of a conversation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Puts the turns of a conversation in order. Only rows that are equal throughout tie.
ORDER = ["turn", "role", "lead", "digest"]


def conversation_turns(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id``, the columns of ORDER and ``text`` of every turn.

    A null role or text becomes empty. Turns go by number, null first; those of
    one number by role and text. Rows without a conversation belong to none and
    are left out; other columns are dropped.
    """
    said = F.coalesce(F.col(text), F.lit(""))
    return conversations.where(F.col(key).isNotNull()).select(
        F.col(key).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.left(said, F.lit(32)).alias("lead"), F.unhex(F.md5(said)).alias("digest"), said.alias("text"),
    )


def joined_in_order(rows: DataFrame, key: list[str], order: list[str], value: str, separator: str = "") -> DataFrame:
    """Ordered pieces of each key's values: ``key``, ``place`` and ``value``, the values joined.

    Rows are dealt out by ranges of key and order, so many tasks share a large
    key. Each gives one piece per Arrow batch.
    """

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 32
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in key]
            keys, values = list(zip(*columns, strict=True)), batch.column(value).to_pylist()
            starts = [n for n in range(len(keys)) if not n or keys[n] != keys[n - 1]]
            pieces = [separator.join(values[a:b]) for a, b in zip(starts, [*starts[1:], len(keys)], strict=True)]
            found = batch.select(key).take(pa.array(starts, pa.int64()))
            places = pa.array(range(place, place + len(starts)), pa.int64())
            place += len(starts)
            yield pa.RecordBatch.from_arrays([*found.columns, places, pa.array(pieces, pa.string())], names=[*key, "place", value])

    dealt = rows.repartitionByRange(*key, *order).sortWithinPartitions(*key, *order).select(*key, value)
    kinds = [f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in key]
    return dealt.mapInArrow(join, ", ".join([*kinds, "place long", f"`{value}` string"]))


def digests(rows: DataFrame, key: list[str], value: str, separator: str) -> DataFrame:
    """SHA-256 (``sha256``, lower-case hex) of each key's values, joined by ``separator``.

    The rows of a key have to follow each other in one partition, in order. They
    pass as a stream: the hash of a key needs its values one after the other,
    but never together.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, schema = None, None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(key, now, strict=True)) | {"sha256": state.hexdigest()}], schema=schema)

        for batch in batches:
            schema = pa.schema([*(batch.schema.field(name) for name in key), pa.field("sha256", pa.string())])
            done = []
            columns = [batch.column(name).to_pylist() for name in key]
            for found, piece in zip(zip(*columns, strict=True), batch.column(value).to_pylist(), strict=True):
                if found == now:
                    state.update(separator.encode())
                else:
                    if state:
                        done.append(row())
                    now, state = found, hashlib.sha256()
                state.update(piece.encode())
            yield from done
        if state:
            yield row()

    kinds = [f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in key]
    return rows.select(*key, value).mapInArrow(digest, ", ".join([*kinds, "sha256 string"]))


def running_sums(rows: DataFrame, key: str, order: str, values: dict[str, Column], backwards: bool = False) -> DataFrame:
    """``rows`` with a running sum of each of ``values`` along its key, its own row included.

    ``block`` rises with ``order`` and bounds what one task sorts; a table with
    one row per key and block links each block to those before it.
    """
    by, near = (F.desc, F.col("block") * -1) if backwards else (F.asc, F.col("block"))
    inside = Window.partitionBy(key, "block").orderBy(by(order)).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy(near).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, "block").agg(*(F.sum(value).alias(f"_{name}") for name, value in values.items()))
    carried = totals.select(key, "block", *(F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in values))
    summed = rows.withColumns({name: F.sum(value).over(inside) for name, value in values.items()}).join(carried, [key, "block"])
    return summed.withColumns({name: F.col(name) + F.col(f"_{name}") for name in values}).drop(*(f"_{name}" for name in values))
