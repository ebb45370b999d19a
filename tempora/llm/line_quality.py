"""Quality rules: word statistics of a document and lines that its host repeats.

A line found in a certain share of one host's different documents is furniture,
such as a menu or a licence note. It is removed, and a document that was little
else is rejected. A text is not rejected for having been copied: equal texts count
as one document, and so do edited copies. Those show in the lines that a document
does not share. In an edited copy they are variants of lines that others have; a
thin page between menus has words of its own there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.storage import sized, stored
from tempora.llm.worker import forget

# A line is frequent in more documents than both of these.
MAX_DOCUMENTS = 10
MAX_PERCENT = 5
# Passages that stand for a document's own lines, their words, and the share of them that
# an edited copy has in common with repeated lines. Two edits in a line of ten words leave so many.
PASSAGES = 32
PASSAGE_WORDS = 3
COPIED_PERCENT = 25
LEAST_PERCENT_LEFT = 30
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\v\f"
METRICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words that lie in a window found twice or more in the text."""
    windows = list(zip(*(words[k:] for k in range(window)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    often = {w for w, n in Counter(windows).items() if n > 1}
    inside = np.zeros(len(words) + 1, np.int64)
    places = np.flatnonzero([w in often for w in windows])
    np.add.at(inside, places, 1)
    np.add.at(inside, places + window, -1)
    return int((np.cumsum(inside) > 0).sum())


def text_metrics(text: str) -> tuple[int, int, int, int, int]:
    """Words (between ASCII white space), their code points, symbols, repeated lines, repeated words."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words),
    )


def line_digest(line: str) -> bytes:
    """128-bit hash of a line in lower case with single spaces; empty for a line without words."""
    words = line.lower().split()
    return xxhash.xxh3_128_digest(" ".join(words).encode()) if words else b""


def passages(lines: list[str], host: str) -> np.ndarray:
    """Hashes of all runs of PASSAGE_WORDS words in the lines of a host; a shorter line is one run."""
    split = [line.encode().lower().split() for line in lines]
    words = [word for line in split for word in line]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = np.array([len(line) for line in split], np.int64)
    ends = np.repeat(np.cumsum(length), length)
    places = np.arange(len(words))
    mixed = np.full(len(words), xxhash.xxh3_64_intdigest(host.encode()), np.uint64)
    for step in range(PASSAGE_WORDS):
        inside = places + step < ends
        mixed[inside] = (mixed[inside] ^ hashes[places[inside] + step]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    first = places == ends - np.repeat(length, length)
    return np.unique(mixed[first | (places + PASSAGE_WORDS <= ends)])


def host_lines(documents: DataFrame, key: str, text: str, host: str) -> DataFrame:
    """``key``, ``host``, ``whole`` (a hash of the text) and ``lines`` (hashes of its different lines) of every document."""

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget()
        for batch in batches:
            lines = [sorted({line_digest(line) for line in whole.split("\n")} - {b""}) for whole in batch["text"]]
            whole = [xxhash.xxh3_128_digest(text.encode()) for text in batch["text"]]
            yield batch.drop(columns="text").assign(whole=whole, lines=lines)

    rows = _texts(documents, key, text, host)
    return rows.mapInPandas(cut, f"key {rows.schema['key'].dataType.simpleString()}, host string, whole binary, lines array<binary>")


def _texts(documents: DataFrame, key: str, text: str, host: str) -> DataFrame:
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.col(text).alias("text"))
    return rows.where("key IS NOT NULL AND text IS NOT NULL")


def different_texts(rows: DataFrame) -> DataFrame:
    """Of equal texts of a host in ``host_lines``, the one with the smallest key."""
    copied = rows.groupBy("host", "whole").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    known = rows.join(sized(stored(copied, "copied-texts"), F.length("host") + 60), ["host", "whole"], "left")
    return known.where("first IS NULL OR key = first").select("key", "host", "lines")


def lines_found(rows: DataFrame, lines: DataFrame, *more: Column) -> DataFrame:
    """Which of ``lines`` (``host``, ``line``) each document has: ``__key`` and the list ``__lines``."""
    each = rows.select("key", "host", F.explode("lines").alias("line"))
    found = each.join(sized(lines, F.length("host") + 80), ["host", "line"]).groupBy("key").agg(F.collect_set("line").alias("__lines"), *more)
    return stored(found.withColumnRenamed("key", "__key"), "lines-found")


def edited_copies(documents: DataFrame, found: DataFrame, key: str, text: str, host: str) -> DataFrame:
    """``host`` and ``lines`` of the documents whose other lines are mostly variants of repeated ones.

    ``found`` has the repeated lines of each document, and those among them that
    it is to show (``shown``). A document with no other line is a copy too.
    """

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, shown = [], []
            for whole, site, repeated, wanted in zip(batch["text"], batch["host"], batch["__lines"], batch["shown"], strict=True):
                repeated, wanted, others, examples = set(repeated), set(wanted), [], []
                for line in whole.split("\n"):
                    digest = line_digest(line)
                    if digest in wanted:
                        examples.append(line)
                    elif digest and digest not in repeated:
                        others.append(line)
                own.append(passages(others, site)[:PASSAGES].view(np.int64).copy())
                shown.append(passages(examples, site).view(np.int64))
            yield pd.DataFrame({"host": batch["host"], "lines": batch["__lines"], "own": own, "shown": shown})

    sizes = F.size("__lines") * 24 + F.size("shown") * 24 + 60
    texts = _texts(documents, key, text, host).join(sized(found, sizes), F.col("key") == F.col("__key")).drop("key", "__key")
    rows = texts.mapInPandas(compare, "host string, lines array<binary>, own array<long>, shown array<long>")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "own-passages")
    known = stored(rows.select(F.explode("shown").alias("passage")).distinct(), "repeated-passages")
    hits = rows.select("row", F.explode("own").alias("passage")).join(sized(known, 16), "passage").groupBy("row").agg(F.count(F.lit(1)).alias("hits"))
    shared = F.coalesce("hits", F.lit(0)) * 100 >= F.size("own") * COPIED_PERCENT
    return rows.select("row", "host", "lines", "own").join(hits, "row", "left").where(shared).select("host", "lines")


def frequent_lines(documents: DataFrame, rows: DataFrame, key: str, text: str, host: str, max_documents: int, max_percent: float) -> DataFrame:
    """``host`` and ``line`` of lines in more than ``max_documents`` and ``max_percent`` % of a host's different documents."""
    # The empty line stands for all documents of the host.
    each = F.explode(F.concat("lines", F.array(F.lit(b"")))).alias("line")

    def over_limits(counts: DataFrame) -> DataFrame:
        hosts = sized(stored(counts.where(F.col("line") == b"").select("host", F.col("found").alias("all")), "hosts"), F.length("host") + 40)
        many = (F.col("found") > max_documents) & (F.col("found") * 100 > F.col("all") * max_percent)
        return counts.where(F.col("line") != b"").join(hosts, "host").where(many)

    different = different_texts(rows)
    counts = different.select("key", "host", each).groupBy("host", "line").agg(F.count(F.lit(1)).alias("found"), F.min("key").alias("owner"))
    counts = stored(counts.where(F.col("found") > max_documents), "line-counts")
    repeated = stored(over_limits(counts).select("host", "line", "owner"), "repeated-lines")
    shown = F.array_compact(F.collect_set(F.when(F.col("key") == F.col("owner"), F.col("line")))).alias("shown")
    copies = edited_copies(documents, lines_found(different, repeated, shown), key, text, host)
    # All edited copies together count as one document.
    copies = copies.select("host", each).groupBy("host", "line").agg((F.count(F.lit(1)) - 1).alias("again"))
    left = counts.join(stored(copies, "copied-lines"), ["host", "line"], "left")
    return over_limits(left.withColumn("found", F.col("found") - F.coalesce("again", F.lit(0)))).select("host", "line")


def judged(
    documents: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", max_documents: int = MAX_DOCUMENTS,
    least_left: int = LEAST_PERCENT_LEFT, result: str = "quality", max_percent: float = MAX_PERCENT,
) -> DataFrame:
    """``documents`` with a struct ``result``: the metrics, ``base_failed``, ``kept`` and ``text``.

    Its ``text`` is the text without its host's frequent lines. A document
    fails the base rules with fewer than 10 words or over 20 % of them in
    repeated five-word windows; it is depleted if less than ``least_left`` % of
    its words are left. A null text counts as empty and fails. A null host is a
    host of its own. Rows that share a key share the lines removed; without a
    key no line is removed. Every row and column stays, but for one named as ``result``.
    """
    rows = stored(host_lines(documents, key, text, host), "document-lines")
    frequent = stored(frequent_lines(documents, rows, key, text, host, max_documents, max_percent), "host-furniture")
    found = sized(lines_found(rows, frequent), F.size("__lines") * 24 + 40)
    joined = documents.join(found, F.col(key) == F.col("__key"), "left").drop("__key")
    return joined.withColumn(result, _judge(least_left)(F.coalesce(F.col(text), F.lit("")), F.col("__lines"))).drop("__lines")


def _judge(least_left: int) -> Column:
    @F.pandas_udf(f"{METRICS}, base_failed boolean, kept boolean, text string")
    def judge(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, lines in zip(texts, removed, strict=True):
            metrics = text_metrics(whole)
            words, repeats = metrics[0], metrics[4]
            failed, left = words < 10 or 100 * repeats > 20 * words, words
            if lines is not None:
                drop = set(lines)
                whole = "\n".join(line for line in whole.split("\n") if line_digest(line) not in drop)
                left = len(whole.encode().split())
            rows.append((*metrics, failed, not failed and 100 * left >= least_left * words, whole))
        return pd.DataFrame(rows, columns=[*(m.split()[0] for m in METRICS.split(", ")), "base_failed", "kept", "text"])

    # Not evaluated a second time for a filter on its result.
    return judge.asNondeterministic()
