"""Near-duplicate documents by 64-bit similarity fingerprints.

Fingerprints are searched by the generalised pigeonhole principle: the bits are
cut into parts, correlated bits together, and each part has its own threshold.
If the thresholds add up to (distance - parts + 1), two fingerprints within
the distance agree on some part up to that part's threshold. The thresholds
that promise the least work are found by dynamic programming. The search is
exact whatever the estimates; they only decide how fast it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.links import connected_components, grouped, roots, split_hot_buckets, whole_groups
from tempora.llm.storage import stored
from tempora.llm.worker import forget

BITS = 64
SEED = 42
SAMPLE = 4_096
BUCKET_ROWS = 50_000
# Relative work of one signature row (shuffled and sorted) and of one compared pair.
ROW_WORK, PAIR_WORK = 1.0, 0.01


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The fingerprint of a text in UTF-8: A-Z in lower case, words between ASCII white space.

    A bit is set if it is set in over half the hashes of the word shingles,
    repeats included. Fewer words than a shingle count as one; no word gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = list(accumulate((len(w) + 1 for w in words), initial=0))
    count = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(BITS, np.int64)
    for first in range(0, count, 100_000):
        part = range(first, min(first + 100_000, count))
        ends = stops[first + shingle :] if count > 1 or len(words) == shingle else stops[-1:]
        hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(stops[first : part.stop], ends, strict=False)], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<u8")[0])


def correlated_parts(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into parts of nearly equal width, each grown from its most correlated bits."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    centred = bits - bits.mean(0)
    scale = np.sqrt((centred**2).sum(0)) + 1e-9
    tied = np.abs(centred.T @ centred / np.outer(scale, scale))
    free, out = set(range(BITS)), []
    for left in range(parts, 0, -1):
        width = len(free) // left
        order = sorted(free)
        part = [order[int(np.argmax(tied[np.ix_(order, order)].sum(1)))]]
        while len(part) < width:
            part.append(max(sorted(free - set(part)), key=lambda b: tied[b, part].sum()))
        free -= set(part)
        out.append(sorted(part))
    return out


def _mask(bits: Iterable[int]) -> int:
    return sum(1 << b for b in bits)


def part_work(sample: np.ndarray, part: list[int], total: int, most: int) -> list[float]:
    """Estimated work of a part for thresholds -1 (not searched) to ``most``."""
    values = sample & np.uint64(_mask(part))
    set_share = np.array([((sample >> np.uint64(b)) & np.uint64(1)).mean() for b in part])
    expected = np.array([1.0])  # of the distance, were the bits independent
    for share in 2 * set_share * (1 - set_share):
        expected = np.convolve(expected, [1 - share, share])
    seen = np.zeros(len(part) + 1)
    for shift in (1, 7, 31, 101, 499):
        seen += np.bincount(np.bitwise_count(values ^ np.roll(values, shift)), minlength=len(seen))
    close = np.maximum(np.cumsum(expected), np.where(np.cumsum(seen) > 5, np.cumsum(seen) / seen.sum(), 0))
    work = [0.0]
    for threshold in range(most + 1):
        rows = comb(len(part), threshold) * total
        work.append(ROW_WORK * rows + PAIR_WORK * close[threshold] * total * total / 2)
    return work


def plan_masks(sample: np.ndarray, total: int, distance: int) -> list[int]:
    """Bit masks such that fingerprints within ``distance`` agree under one of them at least.

    A part of threshold t gives one mask for each choice of t of its bits to ignore.
    """
    best: tuple[float, list[int]] | None = None
    for count in range(1, distance + 2):
        parts, goal = correlated_parts(sample, count), distance - count + 1
        # Least work over the parts so far for each sum of (threshold + 1).
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for part in parts:
            work = part_work(sample, part, total, min(goal + count - 1, 3))
            longer: dict[int, tuple[float, list[int]]] = {}
            for spent, (so_far, chosen) in plans.items():
                for step, more in enumerate(work):
                    option = (so_far + more, [*chosen, step - 1])
                    if spent + step not in longer or option < longer[spent + step]:
                        longer[spent + step] = option
            plans = longer
        if goal + count in plans and (best is None or plans[goal + count][0] < best[0]):
            work, thresholds = plans[goal + count]
            masks = [_mask(set(part) - set(skip)) for part, t in zip(parts, thresholds, strict=True) if t >= 0 for skip in combinations(part, t)]
            best = work, masks
    return best[1]


def linked(codes: np.ndarray, ends: np.ndarray, distance: int) -> np.ndarray:
    """For each row the first row of its group that it is linked to, directly or not.

    Small groups are compared pair by pair, all groups at once. In a large group
    each linked set grows from one row: what it reaches leaves the comparison,
    so groups of near copies take nearly linear time.
    """
    count = len(codes)
    root = np.arange(count)
    starts = np.flatnonzero(np.diff(ends, prepend=-1))
    sizes = ends[starts] - starts
    small = np.repeat(sizes <= 64, sizes)
    rows = np.flatnonzero(small)
    left, right = [], []
    for shift in range(1, 64):
        rows = rows[rows + shift < ends[rows]]
        if not len(rows):
            break
        near = rows[np.bitwise_count(codes[rows] ^ codes[rows + shift]) <= distance]
        left.append(near)
        right.append(near + shift)
    if left:
        root = roots(count, np.concatenate(left), np.concatenate(right))
    for start, size in zip(starts[sizes > 64], sizes[sizes > 64], strict=True):
        free = np.arange(start, start + size)
        while len(free):
            first, free = free[0], free[1:]
            front = np.array([first])
            while len(front) and len(free):
                reached = np.zeros(len(free), bool)
                for part in range(0, len(front), 64):
                    open_ = np.flatnonzero(~reached)
                    near = np.bitwise_count(codes[front[part : part + 64], None] ^ codes[free[open_]]) <= distance
                    reached[open_[near.any(0)]] = True
                front, free = free[reached], free[~reached]
                root[front] = first
    return root


def fingerprints(documents: DataFrame, shingle: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``code``, the fingerprint of the whole text as a signed number."""

    def hashed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget()
        for batch in batches:
            codes = np.array([fingerprint(t, shingle) for t in batch["__text"]], np.uint64)
            yield pd.DataFrame({key: batch[key], "code": codes.view(np.int64)})

    rows = documents.select(F.col(key), F.col(text).cast("binary").alias("__text"))
    return rows.mapInPandas(hashed, f"`{key}` {documents.schema[key].dataType.simpleString()}, code long")


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with their fingerprint and group: ``key``, ``code``, ``component_id``.

    Fingerprints that differ in up to ``distance`` bits are linked; the group is
    the smallest key reachable. Null and empty texts have fingerprint 0 and are
    linked like any other. A row without key has its fingerprint and the group
    of the rows that share it, null if none has a key. Repeated rows stay.
    """
    codes = stored(fingerprints(documents, shingle, key, text), "fingerprints")
    classes = stored(codes.groupBy("code").agg(F.min(key).alias("node")), "fingerprint-classes")
    total = classes.count()
    if not total:
        return codes.withColumn("component_id", F.col(key))
    share = min(1.0, SAMPLE / total)
    # A bounded sample, chosen by hash, plans the search; the search covers all.
    chosen = classes.where(F.pmod(F.xxhash64("code"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select("code").limit(2 * SAMPLE)
    sample = np.array([r.code for r in chosen.collect()] or [0], np.int64).view(np.uint64)
    masks = np.array(plan_masks(sample, total, distance), np.uint64).view(np.int64).tolist()

    signatures = classes.where(F.col("node").isNotNull()).withColumn("mask", F.explode(F.array(*map(F.lit, masks))))
    signatures = signatures.withColumn("part", F.col("code").bitwiseAND(F.col("mask")))
    group = ["mask", "part", "low", "high"]
    buckets = grouped(split_hot_buckets(signatures, ["mask", "part"], "node", BUCKET_ROWS), group)

    def link(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, ends in whole_groups(batches, group):
            node = rows["node"].to_numpy()
            root = linked(rows["code"].to_numpy().view(np.uint64), ends, distance)
            apart = root != np.arange(len(root))
            yield pd.DataFrame({"node": node[apart], "other": node[root[apart]]})

    links = buckets.select(*group, "code", "node").mapInPandas(link, "node long, other long")
    components = connected_components(links)
    named = classes.join(components, "node", "left").select("code", F.coalesce("component", "node").alias("component_id"))
    return codes.join(named, "code").select(key, "code", "component_id")
