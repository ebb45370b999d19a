"""Shared storage for operators: intermediate tables and binary files.

Everything is written below the session's shared work folder, so any executor
can read what another one wrote and a lost executor costs a retry only.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to shared storage and read it back, which cuts its lineage."""
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_file(path: str, write: Callable) -> None:
    """Call ``write(stream)`` on a temporary file and move it to ``path``.

    A retried or duplicated task replaces the file with the same content, and
    no reader sees half a file.
    """
    system, name = _opened(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    draft = f"{name}.{uuid.uuid4().hex}.part"
    with system.open_output_stream(draft) as stream:
        write(stream)
    system.move(draft, name)


def open_file(path: str):
    """A seekable reader of one file in shared storage."""
    system, name = _opened(path)
    return system.open_input_file(name)


BROADCAST_BYTES = 32_000_000


def sized(table: DataFrame, row_bytes: int | Column) -> DataFrame:
    """A stored table for the small side of a join, broadcast only if it fits the bound.

    ``row_bytes`` is what a row takes at most, or a column that measures each.
    Beyond the bound the join shuffles; its result is the same.
    """
    size = table.agg(F.sum(row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table
