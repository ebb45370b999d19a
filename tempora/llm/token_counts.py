"""Token counts per document without moving pre-tokens between machines.

A table of the token counts of frequent pre-tokens, learned from a bounded
sample, goes to every worker. What it misses is encoded there and kept in the
worker's cache. The sample only decides what is looked up first, never a count.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.tokenizer_files import LibraryEncoder

SAMPLE_ROWS = 2_000
SAMPLE_CHARS = 4_000
TABLE_WORDS = 30_000


def frequent_counts(documents: DataFrame, definition: bytes, key: str = "doc_id", text: str = "text") -> dict[str, int]:
    """Token counts of the words that are most frequent in a sample of all rows, chosen by hash.

    About SAMPLE_ROWS rows of SAMPLE_CHARS characters come to the driver, twice
    as many at most, and at most TABLE_WORDS entries leave it.
    """
    share = min(1.0, SAMPLE_ROWS / max(1, documents.count()))
    chosen = documents.where(F.col(text).isNotNull() & (F.pmod(F.xxhash64(key, text), F.lit(1 << 40)) < int(share * (1 << 40))))
    rows = chosen.select(F.substring(text, 1, SAMPLE_CHARS)).limit(2 * SAMPLE_ROWS).collect()
    words = Counter(word for (part,) in rows for word in part.split())
    count = LibraryEncoder(definition, counts=True)
    before = " " if count.tokenizer.normalizer is None else ""
    return {w: count(before + w) for w, n in words.most_common(TABLE_WORDS) if n > 1}


@lru_cache(maxsize=2)
def _counter(definition: bytes, frequent: bytes) -> LibraryEncoder:
    return LibraryEncoder(definition, counts=True, known=json.loads(frequent))


def count_tokens(documents: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every whole text: ``key``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts equal those of the tokenizers library without added tokens, padding
    or truncation. A null or empty text counts 0. There is one result row per
    input row, repeated rows and null keys included; other columns are not read.
    """
    definition = Path(tokenizer_path).read_bytes()
    frequent = json.dumps(frequent_counts(documents, definition, key, text)).encode()
    tables = documents.sparkSession.sparkContext.broadcast((definition, frequent))

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(*tables.value)
        for batch in batches:
            yield pd.DataFrame({key: batch[key], "n_bytes": batch["n_bytes"], "n_tokens": [counter(t) for t in batch["__text"]]})

    whole = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(F.col(key), F.octet_length(whole).cast("long").alias("n_bytes"), whole.alias("__text"))
    return rows.mapInPandas(count, f"`{key}` {documents.schema[key].dataType.simpleString()}, n_bytes long, n_tokens long")
