"""Wide files of many units, written by one job however much their columns differ.

A Spark table has one list of columns, so units with different series would need
a job each. Here every task writes its share of the cells into files of their own
unit, with that unit's columns.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, fs, parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame

WRITERS = {"parquet": parquet.ParquetWriter, "csv": csv.CSVWriter}
# Cells that are held at once.
CELLS = 1_000_000


def unit_folder(root: str, unit: str) -> str:
    return f"{root}/unit={hashlib.sha256(unit.encode()).hexdigest()}"


def widened(cells: pa.Table, columns: Sequence[tuple[str, str]]) -> Iterator[pa.Table]:
    """Rows of ``columns`` (key and name) from ordered cells: a date, a key and a value each.

    Two values for one date and key make it fail, since one of them would be lost.
    """
    cells = cells.combine_chunks()
    day, key, value = (cells.column(n).combine_chunks() for n in range(3))
    days = day.dictionary_encode(null_encoding="encode")
    known = pa.array([name for name, _ in columns], pa.string())
    row, place = days.indices.to_numpy(), pc.fill_null(pc.index_in(key.cast(pa.string()), known), -1).to_numpy()
    step = max(1, CELLS // (len(columns) + 1))
    for first in range(0, len(days.dictionary), step):
        size = min(step, len(days.dictionary) - first)
        here = np.flatnonzero((row >= first) & (row < first + size) & (place >= 0))
        at = place[here].astype(np.int64) * size + row[here] - first
        held, filled = value.take(pa.array(here)), np.zeros(len(columns) * size, bool)
        filled[at] = True
        if np.count_nonzero(filled) < len(at):
            repeated = np.flatnonzero(np.bincount(at) > 1)[0] // size
            raise ValueError(f"more than one value for column {columns[repeated][1]}")
        missing, grid = ~filled, np.zeros(len(filled))
        missing[at] = held.is_null().to_numpy(zero_copy_only=False)
        grid[at] = pc.fill_null(held, 0.0).to_numpy()
        parts = (slice(n * size, (n + 1) * size) for n in range(len(columns)))
        arrays = [days.dictionary.slice(first, size), *(pa.array(grid[part], mask=missing[part]) for part in parts)]
        yield pa.Table.from_arrays(arrays, names=[cells.column_names[0], *(name for _, name in columns)])


def write_wide_files(cells: DataFrame, root: str, columns: Mapping[str, Sequence[tuple[str, str]]], fmt: str = "parquet") -> None:
    """Write ``cells`` (a unit, a date, a key and a value each) below ``root``, a folder per unit.

    ``columns`` has each unit's keys with the names of their columns, in order.
    Cells are dealt out by ranges of unit and date, so many tasks share a large unit.
    """
    unit, day, key, value = cells.columns
    known = cells.sparkSession.sparkContext.broadcast(dict(columns))

    def by_unit(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.Table]]:
        for batch in batches:
            runs = pc.run_end_encode(batch.column(unit))
            start = 0
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
                yield name, pa.Table.from_batches([batch.slice(start, end - start).select([day, key, value])])
                start = end

    def whole_days(pieces: Iterable[pa.Table]) -> Iterator[pa.Table]:
        """The cells in larger pieces, none of which ends within a date."""
        held: list[pa.Table] = []
        for piece in pieces:
            held.append(piece)
            if sum(map(len, held)) >= CELLS:
                cells = pa.concat_tables(held).combine_chunks()
                runs = pc.run_end_encode(cells.column(day).combine_chunks()).run_ends
                if len(runs) > 1:
                    end = runs[-2].as_py()
                    yield cells.slice(0, end)
                    cells = cells.slice(end)
                held = [cells]
        yield pa.concat_tables(held)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = fs.FileSystem.from_uri(root)
        part = TaskContext.get().partitionId()
        for name, pieces in groupby(by_unit(batches), key=lambda piece: piece[0]):
            folder, writer = unit_folder(top, name), None
            system.create_dir(folder, recursive=True)
            # A repeated task replaces the file, and no reader sees half of one.
            draft = f"{folder}/_{uuid.uuid4().hex}"
            with system.open_output_stream(draft) as stream:
                for piece in whole_days(table for _, table in pieces):
                    for rows in widened(piece, known.value[name]):
                        writer = writer or WRITERS[fmt](stream, rows.schema)
                        writer.write_table(rows)
                writer.close()
            system.move(draft, f"{folder}/part-{part:05}.{fmt}")
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64())})

    dealt = cells.repartitionByRange(unit, day).sortWithinPartitions(unit, day)
    dealt.mapInArrow(write, "part long").count()
