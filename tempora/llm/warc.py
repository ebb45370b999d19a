"""WARC archives: writing pages with revisits, and reading files by ranges.

The start of a record can be found anywhere in a file by its magic, but a page
may contain that magic too. Every task therefore lists, for the candidates in
its range, where the chain of records from there leaves the range. Pointer
jumping along these links from the start of the file tells the true first
record of each range; candidates that no chain reaches lie inside payloads.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.storage import open_file, sized, stored, write_file

MAGIC = b"WARC/1.1\r\n"
FILE_BYTES = 64_000_000
RANGE_BYTES = 16_000_000
PAGE_ID = "urn:page:"
DATE = "2000-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """Base-32 SHA-1, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page: str | None, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """A response record, or a revisit that names the page with the same payload and leaves it out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = [
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE_ID}{page or ''}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {re.sub(r'\s', '%20', url or '')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <{PAGE_ID}{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return MAGIC + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_pages(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write a record per page into files of about FILE_BYTES; returns their ``path`` and ``length``.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with
    the smallest key is a response, the others are revisits of it. A null page
    is an empty payload. Rows that repeat the smallest key are all responses;
    rows without a key are responses too.
    """
    rows = pages.select(F.col(key).cast("long").alias("page"), F.col(url).alias("url"), F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= least_bytes, F.unhex(F.sha2("payload", 256))))
    first = rows.where("digest IS NOT NULL").groupBy("digest").agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("copies"))
    # Few payloads repeat: their digests go to the pages, unless they are too many to broadcast.
    repeated = sized(stored(first.where("copies > 1").select("digest", "first"), "repeated-payloads"), 60)
    joined = rows.join(repeated, "digest", "left")
    # As text: numbers with nulls between them would lose digits on their way.
    refers_to = F.when(F.col("page") != F.col("first"), F.col("first").cast("string")).alias("refers_to")
    records = joined.select(F.col("page").cast("string"), "url", "payload", refers_to)

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partition, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def flush() -> pd.DataFrame:
            nonlocal number, held, size
            path = f"{folder}/pages-{partition:06d}-{number:06d}.warc"
            write_file(path, lambda stream: [stream.write(record) for record in held])
            row = pd.DataFrame({"path": [path], "length": [size]})
            number, held, size = number + 1, [], 0
            return row

        for batch in batches:
            for row in batch.itertuples(index=False):
                held.append(page_record(*row))
                size += len(held[-1])
                if size >= FILE_BYTES:
                    yield flush()
        if held:
            yield flush()

    return stored(records.mapInPandas(write, "path string, length long"), "warc-files")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` of the WARC files in a folder; no content is read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc").load(folder)
    return files.select("path", "length")


# Header lines with their continuations; ends before the first line that is none.
_HEADERS = re.compile(rb"(?:[!-9;-~]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*)*")
_CUT_LINE = re.compile(rb"[^\r\n]*\r?\Z")


def record_at(content: bytes, place: int) -> tuple[dict[str, str], int, int] | None | bool:
    """Headers, block start and next record of the record at ``place``.

    None if there is none; True if ``content`` ends before that can be told.
    Reading stops at the first line that is no header, so the magic of another
    record is never passed and a page full of magics is scanned once.
    """
    if not content.startswith(MAGIC, place):
        return MAGIC.startswith(content[place : place + len(MAGIC)]) or None
    start = place + len(MAGIC)
    stop = _HEADERS.match(content, start).end()
    if not content.startswith(b"\r\n", stop):
        return True if _CUT_LINE.match(content, stop) else None
    lines = re.sub(rb"\r\n[ \t]+", b" ", content[start:stop]).decode("utf-8", "replace").split("\r\n")
    headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[:-1])}
    if not headers.get("content-length", "").isdecimal():
        return None
    return headers, stop + 2, stop + 6 + int(headers["content-length"])


def _read_header(stream, size: int, place: int) -> tuple[dict[str, str], int, int] | None:
    """The record at ``place`` of a file, reading as much as its header needs."""
    amount = 4_096
    while True:
        found = record_at(stream.read_at(min(amount, size - place), place), 0)
        if isinstance(found, tuple):
            headers, block, following = found
            return headers, place + block, place + following
        if not found or amount >= size - place:
            return None
        amount *= 4


def range_exits(path: str, size: int, start: int, stop: int) -> pd.DataFrame:
    """For each candidate in a range: its offset, and the chain's first offset beyond the range.

    Candidates whose chain breaks in the range are left out: they lie inside
    payloads, or the file is damaged, which reading it reports.
    """
    with open_file(path) as stream:
        content = stream.read_at(min(stop + len(MAGIC) - 1, size) - start, start)
        following: dict[int, int] = {}
        place = content.find(MAGIC)
        while place >= 0:
            found = record_at(content, place)
            if found is True:
                header = _read_header(stream, size, start + place)
                found = header and (*header[:2], header[2] - start)
            if found:
                following[place] = found[2]
            place = content.find(MAGIC, place + 1)
    exits: dict[int, int] = {}
    for place in sorted(following, reverse=True):
        after = following[place]
        leaves = after if start + after >= stop else exits.get(after)
        if leaves is not None:
            exits[place] = leaves
    offsets = sorted(exits)
    return pd.DataFrame({"path": path, "offset": [start + p for p in offsets], "exit": [start + exits[p] for p in offsets]})


def true_entries(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The first record of every range that holds one: ``path``, ``length``, ``offset``, ``stop``."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))
    ranges = spread(files.select("path", "length", starts.alias("start")), "path", "start")

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, length, start in batch.itertuples(index=False):
                yield range_exits(path, length, start, min(start + range_bytes, length))

    jumps = stored(ranges.mapInPandas(scan, "path string, offset long, exit long"), "warc-links")
    reached = files.select("path", F.lit(0).cast("long").alias("offset"))
    most = files.agg(F.max(F.ceil(F.col("length") / range_bytes))).first()[0] or 0
    hops = 1
    # Each round doubles the length of the jumps and the part of the chain that is known.
    while hops < most:
        onward = reached.join(jumps, ["path", "offset"]).select("path", F.col("exit").alias("offset"))
        reached = stored(reached.union(onward).distinct(), "warc-reached")
        after = jumps.select("path", F.col("offset").alias("exit"), F.col("exit").alias("further"))
        jumps = stored(jumps.join(after, ["path", "exit"]).select("path", "offset", F.col("further").alias("exit")), "warc-links")
        hops *= 2
    inside = reached.join(files, "path").where(F.col("offset") < F.col("length"))
    stop = F.least(F.col("length"), (F.floor(F.col("offset") / range_bytes) + 1) * range_bytes)
    return inside.select("path", "length", "offset", stop.alias("stop"))


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Few rows that each stand for much work, dealt over all tasks."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def read_records(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of WARC files, read range by range.

    Columns: ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to``,
    ``target_uri``, ``payload_digest`` (base 32), ``payload_bytes`` (of the full
    payload) and ``payload`` (null for a revisit). An empty table of files gives
    no rows.
    """

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, size, place, stop in batch.itertuples(index=False):
                rows, held = [], 0
                with open_file(path) as stream:
                    while place < stop:
                        found = _read_header(stream, size, place)
                        if not found:
                            raise ValueError(f"{path} has no record at byte {place}")
                        headers, block, following = found
                        http, _, payload = stream.read_at(following - 4 - block, block).partition(b"\r\n\r\n")
                        declared = re.search(rb"(?i)^content-length: *(\d+)", http, re.MULTILINE)
                        revisit = headers.get("warc-type") == "revisit"
                        rows.append((
                            path, place, headers.get("warc-type"), headers.get("warc-record-id", "").strip("<>"),
                            headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
                            headers.get("warc-target-uri"),
                            headers.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(payload),
                            int(declared[1]) if revisit and declared else len(payload), None if revisit else payload,
                        ))
                        place, held = following, held + len(payload)
                        if held > 8_000_000:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    schema = (
        "path string, offset long, record_type string, record_id string, refers_to string, target_uri string, "
        "payload_digest string, payload_bytes long, payload binary"
    )
    names = [column.split()[0] for column in schema.split(", ")]
    return spread(true_entries(files, range_bytes), "path", "offset").mapInPandas(read, schema)
