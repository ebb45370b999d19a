"""Token archives in directly addressable codes.

A shard file holds the ids of consecutive documents. Each id is split into
bytes, lowest first: level 0 has the first byte of every id, level 1 the second
byte of those that need one, and so on. A bitmap per level marks the ids that
continue, and a directory of counts per 512 bits gives an id's place on the
next level, so any token is read without decoding its neighbours.

File layout, little-endian: magic, number of documents, tokens and levels (8
bytes each); document keys and a null flag each; their first tokens; then per
level its length, bytes, bitmap and directory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.storage import open_file, stored, write_file
from tempora.llm.tokenizer_files import library_encoder

MAGIC = b"DACTOK01"
RANK_BITS = 512
SHARD_TOKENS = 4_000_000


def encode_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per level: the bytes, the bitmap of continued ids, and the continued ids before each 512."""
    levels = []
    while True:
        more = ids > 0xFF
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (RANK_BITS // 8)))
        ones = np.bitwise_count(bits).reshape(-1, RANK_BITS // 8).sum(1, dtype=np.uint64)
        levels.append(((ids & 0xFF).astype(np.uint8), bits, np.cumsum(ones, dtype=np.uint64) - ones))
        if not more.any():
            return levels
        ids = ids[more] >> 8


class Shard:
    """One archive file in memory, with random access to tokens and documents."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("not a token archive")
        place = 8

        def take(dtype: str, count: int) -> np.ndarray:
            nonlocal place
            out = np.frombuffer(content, dtype, count, place)
            place += out.nbytes
            return out

        documents, self.n_tokens, levels = map(int, take("<u8", 3))
        self.keys, self.null = take("<i8", documents), take("u1", documents).astype(bool)
        self.starts = np.append(take("<u8", documents), np.uint64(self.n_tokens)).astype(np.int64)
        self.levels = []
        for _ in range(levels):
            size = int(take("<u8", 1)[0])
            blocks = -(-size // RANK_BITS)
            self.levels.append((take("u1", size), take("u1", blocks * RANK_BITS // 8), take("<u8", blocks)))

    def _rank(self, level: int, place: int) -> int:
        """Continued ids before ``place`` on a level."""
        _, bits, before = self.levels[level]
        block = place // RANK_BITS
        first = block * RANK_BITS // 8
        ones = int(np.bitwise_count(bits[first : place // 8]).sum())
        if place % 8:
            ones += (int(bits[place // 8]) & (1 << place % 8) - 1).bit_count()
        return int(before[block]) + ones

    def tokens(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; nothing else is decoded."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        low, bits, _ = self.levels[level]
        ids = low[start:stop].astype(np.uint32)
        more = np.unpackbits(bits[start // 8 : stop // 8 + 1], bitorder="little")[start % 8 :][: stop - start].astype(bool)
        count = int(more.sum())
        if count:
            first = self._rank(level, start)
            ids[more] |= self.tokens(first, first + count, level + 1) << np.uint32(8)
        return ids

    def document(self, number: int) -> np.ndarray:
        return self.tokens(self.starts[number], self.starts[number + 1])


def shard_bytes(keys: list, documents: list[bytes]) -> Iterator[bytes]:
    """The parts of a shard file for documents given as packed ids."""
    sizes = np.array([len(d) // 4 for d in documents], np.int64)
    ids = np.frombuffer(b"".join(documents), "<u4")
    levels = encode_levels(ids)
    null = np.array([pd.isna(k) for k in keys], np.uint8)
    yield MAGIC
    yield np.array([len(documents), len(ids), len(levels)], "<u8").tobytes()
    yield np.array([0 if n else k for k, n in zip(keys, null, strict=True)], "<i8").tobytes()
    yield null.tobytes()
    yield (np.cumsum(sizes) - sizes).astype("<u8").tobytes()
    for low, bits, before in levels:
        yield np.array([len(low)], "<u8").tobytes()
        yield from (low.tobytes(), bits.tobytes(), before.astype("<u8").tobytes())


def write_archive(
    documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0, key: str = "doc_id", text: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encode every whole text in ascending order of ``key`` (an integer) and write shard files.

    ``end_id`` follows each document's ids. Returns the stored manifest, one row
    per file: ``partition``, ``path``, ``tokens_before`` (within the partition)
    and ``n_tokens``. A null or empty text is its end id alone; null keys come
    first; rows that repeat a key follow each other, ordered by text.
    """
    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_bytes())

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = library_encoder(definition.value), int(end_id).to_bytes(4, "little")
        partition, files, before = TaskContext.get().partitionId(), 0, 0
        keys, ids, size = [], [], 0

        def flush() -> pd.DataFrame:
            nonlocal files, before, keys, ids, size
            path = f"{folder}/part-{partition:06d}-{files:06d}.tokens"
            write_file(path, lambda stream: [stream.write(part) for part in shard_bytes(keys, ids)])
            row = pd.DataFrame({"partition": [partition], "path": [path], "tokens_before": [before], "n_tokens": [size]})
            files, before, keys, ids, size = files + 1, before + size, [], [], 0
            return row

        for batch in batches:
            for doc, whole in zip(batch[key].astype(object), batch["__text"], strict=True):
                keys.append(doc)
                ids.append(encoder(whole) + end)
                size += len(ids[-1]) // 4
                if size >= shard_tokens:
                    yield flush()
        if keys:
            yield flush()

    rows = documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    ordered = rows.repartitionByRange(key).sortWithinPartitions(key, "__text")
    return stored(ordered.mapInPandas(write, "partition long, path string, tokens_before long, n_tokens long"), "token-manifest")


def read_archive(manifest: DataFrame, key: str = "doc_id") -> DataFrame:
    """Read shard files back: ``key``, ``start`` (tokens of all documents before it) and ``token_ids``."""
    spark = manifest.sparkSession
    sizes = manifest.groupBy("partition").agg(F.sum("n_tokens").alias("size"))
    # One row per partition of the write: few, however many documents there are.
    earlier = F.sum("size").over(Window.orderBy("partition")) - F.col("size")
    files = manifest.join(sizes.select("partition", earlier.alias("earlier")), "partition")
    files = files.select("path", (F.col("earlier") + F.col("tokens_before")).alias("base"))

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, base in zip(batch["path"], batch["base"], strict=True):
                with open_file(path) as stream:
                    shard = Shard(stream.read())
                for first in range(0, len(shard.keys), 1000):
                    part = range(first, min(first + 1000, len(shard.keys)))
                    yield pd.DataFrame({
                        key: pd.arrays.IntegerArray(shard.keys[first : part.stop].copy(), shard.null[first : part.stop].copy()),
                        "start": base + shard.starts[first : part.stop],
                        "token_ids": [shard.document(n).astype("<u4").tobytes() for n in part],
                    })

    spread = files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInPandas(read, f"`{key}` long, start long, token_ids binary")
