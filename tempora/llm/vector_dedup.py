"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by random sign changes and fast Hadamard transforms; its
largest coordinate and that coordinate's sign are one hash. Several hashes make
a bucket, several tables of buckets and extra probes with the second largest
coordinate make a missed pair unlikely. Every candidate pair is verified by its
cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.links import connected_components, grouped, roots, split_hot_buckets, whole_groups
from tempora.llm.storage import stored

SEED = 7
BUCKET_ROWS = 4_096
MISSED = 0.001


def hadamard(values: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    rows, width = values.shape
    step = 1
    while step < width:
        pairs = values.reshape(rows, -1, 2, step)
        values = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows, width)
        step *= 2
    return values


def probes(vectors: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """Bucket numbers of each vector: shape (vectors, tables, probes).

    The first probe takes the largest coordinate in all hashes, each other one
    the second largest in a single hash.
    """
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([SEED, width]).choice([-1.0, 1.0], (tables, hashes, 3, width))
    out = np.zeros((len(vectors), tables, hashes + 1), np.int64)
    each = np.arange(len(vectors))
    for table in range(tables):
        for number in range(hashes):
            turned = padded
            for flips in signs[table, number]:
                turned = hadamard(turned * flips)
            size = np.abs(turned)
            first = size.argmax(1)
            size[each, first] = -1
            second = size.argmax(1)
            best, next_best = (2 * place + (turned[each, place] < 0) for place in (first, second))
            out[:, table] = out[:, table] * (2 * width) + best[:, None]
            out[:, table, number + 1] += next_best - best
    return out


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def shares_bucket(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether pairs of vectors, given by their probes, meet in each table."""
    return (left[:, :, :, None] == right[:, :, None, :]).any((2, 3))


def plan_tables(width: int, total: int, cosine: float) -> tuple[int, int]:
    """Numbers of tables and of hashes per bucket for ``total`` vectors.

    Buckets hold a few unrelated vectors. The tables are as many as let a pair
    at the cosine limit be missed with probability MISSED, measured on random
    pairs.
    """
    hashes = max(1, ceil(log(max(total, 2) / 16) / log(2 * width)))
    rng = np.random.default_rng(SEED)
    left, other = rng.normal(size=(2, 2_000, width))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    other -= (other * left).sum(1, keepdims=True) * left
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    right = cosine * left + (1 - cosine**2) ** 0.5 * other
    trial = 4
    met = shares_bucket(probes(left, trial, hashes), probes(right, trial, hashes)).mean()
    return max(1, ceil(log(MISSED) / log(1 - min(max(met, 0.01), 0.999)))), hashes


def first_meeting(left: np.ndarray, right: np.ndarray, table: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Whether a table and bucket are the first that each pair of vectors shares.

    A pair found in several buckets is thus counted once, without ever being
    brought together from them.
    """
    met = shares_bucket(left, right).argmax(1) == table
    each = np.arange(len(left))
    x, y = left[each, table], right[each, table]
    common = np.where((x[:, :, None] == y[:, None, :]).any(2), x, np.iinfo(np.int64).max)
    return met & (common.min(1) == bucket)


def close_pairs(unit: np.ndarray, ends: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group with at least that cosine, in bounded portions.

    Small groups are compared all at once, row by row; large ones as products of
    blocks of rows.
    """
    starts = np.flatnonzero(np.diff(ends, prepend=-1))
    sizes = ends[starts] - starts
    rows = np.flatnonzero(np.repeat(sizes <= 64, sizes))
    for shift in range(1, 64):
        rows = rows[rows + shift < ends[rows]]
        for part in range(0, len(rows), 50_000):
            a = rows[part : part + 50_000]
            near = a[np.einsum("ij,ij->i", unit[a], unit[a + shift]) >= cosine]
            yield near, near + shift
    for start, end in zip(starts[sizes > 64], ends[starts[sizes > 64]], strict=True):
        for a in range(start, end, 256):
            for b in range(a, end, 256):
                x, y = np.nonzero(unit[a : min(a + 256, end)] @ unit[b : min(b + 256, end)].T >= cosine)
                later = x + a < y + b
                yield x[later] + a, y[later] + b


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Link vectors of a cosine of at least ``cosine``: ``key``, ``n_links``, ``component_id``.

    ``n_links`` counts the other rows linked directly; ``component_id`` is the
    smallest key reachable by links, itself included. Vectors that are null,
    empty, zero, or hold null or non-finite components link with nothing;
    neither do rows without a key. Only vectors of equal length are compared.
    Equal vectors are searched once, as one class; repeated rows count as rows.
    """
    value = F.col(vector)
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable &= F.exists(value, lambda x: x != 0) & F.col(key).isNotNull()
    rows = vectors.select(F.col(key).alias("key"), value.alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"))
    digest = F.md5(F.concat_ws(",", F.col("vector").cast("array<string>")))
    rows = rows.withColumn("digest", F.when(F.col("usable"), digest))
    classes = rows.where("usable").groupBy("digest").agg(F.min("key").alias("node"), F.count(F.lit(1)).alias("weight"), F.any_value("vector").alias("vector"))
    classes = stored(classes.withColumn("width", F.size("vector")), "vector-classes")
    totals = {r.width: r["count"] for r in classes.groupBy("width").count().collect()}
    plans = {width: plan_tables(width, total, cosine) for width, total in totals.items()}

    def hashed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby("width"):
                for start in range(0, len(part), 500):
                    few = part.iloc[start : start + 500]
                    raw = np.stack(few["vector"].to_numpy())
                    keys = probes(unit_rows(raw), *plans[width])
                    _, tables, each = keys.shape
                    copies = tables * each
                    yield pd.DataFrame({
                        "width": width,
                        "table": np.tile(np.repeat(np.arange(tables), each), len(few)),
                        "bucket": keys.reshape(-1),
                        "node": few["node"].repeat(copies).to_numpy(),
                        "weight": few["weight"].repeat(copies).to_numpy(),
                        "raw": np.repeat(np.array([v.tobytes() for v in raw], object), copies),
                    })

    schema = "width int, table int, bucket long, node long, weight long, raw binary"
    bucket = ["width", "table", "bucket"]
    group = [*bucket, "low", "high"]
    entries = classes.select("width", "node", "weight", "vector").mapInPandas(hashed, schema)
    buckets = grouped(split_hot_buckets(entries, bucket, "node", BUCKET_ROWS), group)
    number = np.float32 if classes.schema["vector"].dataType.elementType.typeName() == "float" else np.float64

    def verify(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for many, all_ends in whole_groups(batches, group):
            for width, part in many.groupby("width"):
                # Rows of one width are neighbours, so their groups stay whole.
                ends = all_ends[part.index] - part.index[0]
                unit = unit_rows(np.frombuffer(b"".join(part["raw"]), number).reshape(-1, width))
                hashed_at, keys = np.full(len(part), -1), np.zeros((0, plans[width][0], plans[width][1] + 1), np.int64)
                block, low, high, table, number_, weight, node = (
                    part[c].to_numpy() for c in ("block", "low", "high", "table", "bucket", "weight", "node")
                )
                links, left, right, waiting = np.zeros(len(part), np.int64), [], [], 0
                for a, b in close_pairs(unit, ends, cosine):
                    own = (low[a] == high[a]) | (block[a] != block[b])
                    a, b = a[own], b[own]
                    # Few rows have a partner, so only theirs are hashed again; sending all would dwarf the vectors.
                    new = np.unique(np.concatenate([a, b]))
                    new = new[hashed_at[new] < 0]
                    if len(new):
                        hashed_at[new] = len(keys) + np.arange(len(new))
                        keys = np.concatenate([keys, *(probes(unit[new[n : n + 500]], *plans[width]) for n in range(0, len(new), 500))])
                    first = first_meeting(keys[hashed_at[a]], keys[hashed_at[b]], table[a], number_[a])
                    np.add.at(links, a[first], weight[b[first]])
                    np.add.at(links, b[first], weight[a[first]])
                    left.append(a)
                    right.append(b)
                    waiting += len(a)
                    if waiting > 1_000_000:
                        root = roots(len(part), np.concatenate(left), np.concatenate(right))
                        left, right = [np.flatnonzero(root != np.arange(len(part)))], [root[root != np.arange(len(part))]]
                        waiting = 0
                root = roots(len(part), np.concatenate([*left, []]).astype(int), np.concatenate([*right, []]).astype(int))
                some = (links > 0) | (root != np.arange(len(root)))
                yield pd.DataFrame({"node": node[some], "other": node[root[some]], "links": links[some]})

    links = stored(buckets.mapInPandas(verify, "node long, other long, links long"), "vector-links")
    components = connected_components(links.select("node", "other"))
    direct = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = classes.select("digest", "node", "weight").join(direct, "node", "left").join(components, "node", "left")
    named = named.select("digest", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    result = rows.select("key", "digest").join(named, "digest", "left")
    return result.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "key").alias("component_id"))
