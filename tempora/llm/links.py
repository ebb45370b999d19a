"""Linking rows that share a bucket, and the groups that links form."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.storage import stored


def split_hot_buckets(rows: DataFrame, bucket: list[str], member: str, limit: int) -> DataFrame:
    """Give every pair of blocks of a large bucket a group of its own.

    Adds ``block`` (the row's own block), ``low`` and ``high`` (the pair of
    blocks that a copy of the row is for). A bucket of up to ``limit`` rows is
    one block. Two rows of a bucket meet in exactly one group whose pair of
    blocks is theirs, so no pair is lost and no group holds much over twice
    the limit.
    """
    sizes = rows.groupBy(*bucket).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > limit)
    hot = stored(sizes.select(*bucket, F.ceil(F.col("size") / limit).alias("blocks")), "hot-buckets")
    cut = rows.join(hot, bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    cut = cut.withColumn("block", F.pmod(F.xxhash64(member), "blocks"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return cut.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")


def grouped(rows: DataFrame, group: list[str]) -> DataFrame:
    """Rows brought together and ordered by ``group``, for ``whole_groups``."""
    return rows.repartition(*group).sortWithinPartitions(*group)


def whole_groups(batches: Iterable[pd.DataFrame], group: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Cut ordered batches anew so that no group is split.

    Yields rows with the position at which the group of each row ends.
    """
    held: list[pd.DataFrame] = []

    def marked(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
        rows = rows.reset_index(drop=True)
        ends = np.append(np.flatnonzero(_changes(rows, group)) + 1, len(rows))
        return rows, np.repeat(ends, np.diff(ends, prepend=0))

    for batch in batches:
        if batch.empty:
            continue
        last = np.flatnonzero(_changes(batch, group))
        if held and not len(last) and _same(held[-1], batch, group):
            held.append(batch)
            continue
        if held and not _same(held[-1], batch, group):
            yield marked(pd.concat(held))
            held = []
        cut = last[-1] + 1 if len(last) else 0
        if cut:
            yield marked(pd.concat([*held, batch.iloc[:cut]]))
            held = []
        held.append(batch.iloc[cut:])
    if held:
        yield marked(pd.concat(held))


def _changes(rows: pd.DataFrame, group: list[str]) -> np.ndarray:
    """Whether each row but the last is followed by another group."""
    changed = np.zeros(max(len(rows) - 1, 0), bool)
    for name in group:
        values = rows[name].to_numpy()
        changed |= values[1:] != values[:-1]
    return changed


def _same(before: pd.DataFrame, after: pd.DataFrame, group: list[str]) -> bool:
    return all(before[name].iloc[-1] == after[name].iloc[0] for name in group)


def roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` positions the smallest position that it is linked to, directly or not."""
    root = np.arange(count)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[left] != root[right]
        left, right = left[apart], right[apart]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """Groups of linked numbers: ``node`` and ``component``, the smallest node reachable.

    ``links`` has two number columns; only nodes with a link to another appear.
    Each round links every node's larger neighbours to its smallest one, then
    its smaller neighbours, until each group is a star. Rounds grow with the
    logarithm of the longest chain, and only links move.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges, before = stored(edges, "links"), None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("near"))
        both = both.union(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        large = both.where("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low"))
        large = large.distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = stored(small.union(lowest).distinct(), "links")
    centres = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(centres)


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())
