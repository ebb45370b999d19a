"""Trie of conversations: which ones begin alike, and what sharing the beginnings saves.

Most beginnings belong to one conversation. A count-min sketch never counts too
few, so an estimate of one proves that; these nodes are emitted where they are.
Only beginnings that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.storage import stored
from tempora.llm.turns import ORDER, conversation_turns, digests, joined_in_order, running_sums

HASHES = 3
# Cells of each hash: four times the rows, up to this many (one byte each).
MOST_CELLS = 1 << 23


def _cells(codes: pd.Series, width: int) -> Iterator[np.ndarray]:
    high = codes.to_numpy().astype(np.uint64)
    low = high * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    for number in range(HASHES):
        yield ((high >> np.uint64(20)) + low * np.uint64(number)) % np.uint64(width)


def _merged(a: bytes, b: bytes) -> bytes:
    """Counts stop at two: more than one is all that matters."""
    if not a or not b:
        return a or b
    one, other = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (a, b))
    return zlib.compress(np.minimum(one + other, 2).tobytes(), 1)


def count_min(codes: DataFrame, width: int) -> np.ndarray:
    """Sketch of how often each number in the only column of ``codes`` occurs: 0, 1 or 2 for more."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros((HASHES, width), np.uint8)
        for batch in batches:
            for counts, cells in zip(table, _cells(batch.iloc[:, 0], width), strict=True):
                found, times = np.unique(cells, return_counts=True)
                counts[found] = np.minimum(counts[found] + np.minimum(times, 2), 2)
        yield pd.DataFrame({"sketch": [zlib.compress(table.tobytes(), 1)]})

    parts = codes.mapInPandas(count, "sketch binary").rdd.map(lambda row: bytes(row[0]))
    # In steps, so that the driver merges a few sketches only.
    whole = parts.treeAggregate(b"", _merged, _merged, depth=4)
    return np.frombuffer(zlib.decompress(whole), np.uint8).reshape(HASHES, width) if whole else np.zeros((HASHES, width), np.uint8)


def beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and beginning, the empty one included.

    ``depth`` counts its turns, ``code`` and ``parent`` tell it and the one a
    turn shorter from all others, ``bytes`` is the length of its last text and
    ``last`` marks whole conversations. ``place`` and ``block`` hold the order.
    """
    own = turns.select("conv_id", F.lit(True).alias("said"), *ORDER, F.octet_length("text").cast("long").alias("bytes"))
    none = [F.lit(None).cast(own.schema[name].dataType).alias(name) for name in ORDER]
    root = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
    rows = own.union(root.select("conv_id", F.lit(False), *none, F.lit(0).cast("long")))
    # The row's number parts equal turns, however many there are.
    order = ["conv_id", "said", *ORDER, "number"]
    rows = rows.withColumn("number", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.select("conv_id", "said", "role", "digest", "bytes", F.monotonically_increasing_id().alias("place"), F.spark_partition_id().alias("block"))
    said = F.col("said").cast("long")
    rows = running_sums(stored(rows, "ordered-turns"), "conv_id", "place", {"depth": said})
    rows = running_sums(rows, "conv_id", "place", {"left": said}, backwards=True)
    # A beginning is known by sums of 32-bit hashes of its turns and their places.
    parts = [f"part{n}" for n in range(4)]
    hashes = {f"own_{part}": F.xxhash64(F.lit(n), "depth", "role", "digest").bitwiseAND(0xFFFFFFFF) * said for n, part in enumerate(parts)}
    rows = running_sums(rows.withColumns(hashes), "conv_id", "place", {part: F.col(f"own_{part}") for part in parts})

    def code(depth: Column, sums: list[Column]) -> Column:
        return F.concat_ws("-", depth, *map(F.hex, sums))

    shorter = code(F.col("depth") - 1, [F.col(part) - F.col(f"own_{part}") for part in parts])
    rows = rows.select(
        "conv_id", "depth", "place", "block", "bytes", (F.col("left") == said).alias("last"),
        code(F.col("depth"), list(map(F.col, parts))).alias("code"), F.when(F.col("said"), shorter).alias("parent"),
    )
    return stored(rows, "beginnings")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, **columns: str) -> DataFrame:
    """One row per distinct beginning (node) of the conversations in ``turns``.

    ``conv_id`` is the smallest conversation that begins so and, with ``depth``
    (turns), names the node; ``parent_conv_id`` does so for the node one turn
    shorter. ``n_convs`` counts the conversations, ``n_children`` the nodes one
    turn longer, ``n_leaves`` the childless nodes below or at it;
    ``saved_tokens`` is what storing each shared text below or at it once saves,
    in UTF-8 bytes; ``ends_sha256`` is the hash of the conversations that end
    here, ascending, joined by commas.

    ``conversations`` (``conv_id``) adds conversations without turns. Rows
    without a conversation are left out; an empty table has no nodes. For
    ``columns`` and the order of turns see ``conversation_turns``.
    """
    turns = conversation_turns(turns, **columns)
    listed = turns.select("conv_id")
    rows = beginnings(turns, listed if conversations is None else listed.union(conversations.select("conv_id")))
    width = min(MOST_CELLS, 1 << (4 * rows.count() + 1).bit_length())
    sketch = rows.sparkSession.sparkContext.broadcast(count_min(rows.select(F.xxhash64("code")), width))

    @F.pandas_udf("boolean")
    def alone(codes: pd.Series) -> pd.Series:
        cells = zip(sketch.value, _cells(codes, width), strict=True)
        return pd.Series(np.minimum.reduce([counts[places] for counts, places in cells]) < 2)

    screened = rows.withColumns({"alone": alone(F.xxhash64("code")), "alone_parent": F.col("parent").isNotNull() & alone(F.xxhash64("parent"))})
    rows = stored(screened, "screened-beginnings")
    single, shared = rows.where("alone"), rows.where("NOT alone")

    # Exact groups of the beginnings that may be shared.
    groups = shared.groupBy("code").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *(F.min(c).alias(c) for c in ("depth", "parent", "bytes")))
    groups = stored(groups, "shared-beginnings")
    below = groups.select("parent").union(single.where("NOT alone_parent").select("parent")).where("parent IS NOT NULL").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(groups.join(below.withColumnRenamed("parent", "code"), "code", "left").fillna(0, ["n_children"]), "shared-nodes")

    # Leaves and savings count once, in a node's smallest conversation, and add up towards the root.
    marks = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    marks = marks.union(single.where("last").select("conv_id", "depth", F.lit(1).cast("long"), F.lit(0).cast("long")))
    marked = rows.select("conv_id", "depth", "place", "block", "code", "alone").join(marks, ["conv_id", "depth"], "left").fillna(0, ["leaf", "saved"])
    summed = running_sums(marked, "conv_id", "place", {"n_leaves": F.col("leaf"), "saved_tokens": F.col("saved")}, backwards=True)
    sums = summed.where("NOT alone").groupBy("code").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    ends = shared.where("last").select("code", "conv_id", F.col("conv_id").cast("string").alias("name"))
    pieces = joined_in_order(ends, ["code"], ["conv_id"], "name", ",")
    ended = digests(pieces.repartition("code").sortWithinPartitions("code", "place"), ["code"], "name", ",")

    names = nodes.select(F.col("code").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    columns_out = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    many = nodes.join(names, "parent", "left").join(sums, "code").join(ended, "code", "left")
    # A parent that was never grouped belongs to one conversation only, so to the node's own.
    own_parent = F.when(F.col("parent").isNotNull(), F.coalesce("parent_conv_id", "conv_id"))
    many = many.withColumns({"parent_conv_id": own_parent, "ends_sha256": F.coalesce("sha256", nothing)}).select(columns_out)
    one = F.lit(1).cast("long")
    # Below its first turn of its own, a conversation's nodes are their own parents.
    deeper = single.where("alone_parent").withColumn("parent_conv_id", F.col("conv_id"))
    found = single.where("NOT alone_parent").join(names, "parent", "left").unionByName(deeper).select(
        "conv_id", "depth", "parent_conv_id",
        one.alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"), one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(nothing).alias("ends_sha256"),
    )
    return many.unionByName(found)
