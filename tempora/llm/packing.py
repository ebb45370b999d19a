"""Packing of documents into training sequences of several context sizes.

Every document is routed to the tier of the smallest context that holds it,
after its full-length windows are cut off. Each tier is packed in turn, longest
first: the gap that a document leaves in its window is filled from shorter
tiers, with whole documents where they fit and a cut one at the end. Finished
sequences of one size are dealt to step groups of equal tokens and even
attention cost.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.tokenizer_files import library_encoder

LONGEST, SHORTEST = 4096, 256
STEP_TOKENS = 65_536


class Piece(NamedTuple):
    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int


class Packer:
    """Packs the documents of one partition; holds less than one window between calls."""

    def __init__(self, longest: int = LONGEST, shortest: int = SHORTEST):
        self.sizes = [longest >> k for k in range((longest // shortest).bit_length())]
        self.tiers: dict[int, deque[Piece]] = {size: deque() for size in self.sizes}
        self.waiting = 0
        self.done: list[tuple[int, list[Piece]]] = []

    def add(self, doc: object, ids: np.ndarray) -> None:
        window = self.sizes[0]
        full = len(ids) // window * window
        for start in range(0, full, window):
            self.done.append((window, [Piece(doc, start, ids[start : start + window], len(ids))]))
        if full < len(ids):
            self._route(Piece(doc, full, ids[full:], len(ids)))

    def _route(self, piece: Piece) -> None:
        size = min(s for s in self.sizes if s >= len(piece.ids))
        self.tiers[size].append(piece)
        self.waiting += len(piece.ids)

    def _next(self, gap: int) -> Piece:
        """A piece of at most ``gap`` tokens: whole from the longest tier that fits, else cut."""
        fits = next((s for s in self.sizes if s <= gap and self.tiers[s]), None)
        size = fits or next(s for s in reversed(self.sizes) if self.tiers[s])
        piece = self.tiers[size].popleft()
        self.waiting -= len(piece.ids)
        if len(piece.ids) > gap:
            self._route(piece._replace(start=piece.start + gap, ids=piece.ids[gap:]))
            piece = piece._replace(ids=piece.ids[:gap])
        return piece

    def _fill(self, size: int, pieces: list[Piece]) -> None:
        gap = size - sum(len(p.ids) for p in pieces)
        while gap:
            pieces.append(self._next(gap))
            gap -= len(pieces[-1].ids)
        self.done.append((size, pieces))

    def pack(self, last: bool = False) -> list[tuple[int, list[Piece]]]:
        """The sequences finished so far as (size, pieces), each filled to its size.

        ``last`` also packs what is left, into sequences whose sizes are the
        powers of two that add up to it, so that none is padded.
        """
        for size in self.sizes:
            while self.tiers[size] and self.waiting >= size:
                piece = self.tiers[size].popleft()
                self.waiting -= len(piece.ids)
                self._fill(size, [piece])
        while last and self.waiting:
            self._fill(1 << self.waiting.bit_length() - 1, [])
        done, self.done = self.done, []
        return done


class StepGroups:
    """Deals sequences of one size each into groups of exactly ``step_tokens``.

    A group's sequences are dealt back and forth by falling attention cost (squares
    of the lengths). Those that fill no group yet wait for more.
    """

    def __init__(self, step_tokens: int = STEP_TOKENS):
        self.step_tokens, self.groups = step_tokens, 0
        self.waiting: dict[int, list[list[Piece]]] = defaultdict(list)

    def deal(self, sequences: list[tuple[int, list[Piece]]], last: bool = False) -> list[tuple[int, int, list[Piece]]]:
        """Finished sequences as (group, size, pieces); ``last`` closes a smaller group of each size."""
        for size, pieces in sequences:
            self.waiting[size].append(pieces)
        out = []
        for size, held in self.waiting.items():
            each = max(1, self.step_tokens // size)
            whole = len(held) // each
            ready, held[:] = held[: whole * each], held[whole * each :]
            ready.sort(key=lambda pieces: -sum(len(p.ids) ** 2 for p in pieces))
            for turn, pieces in enumerate(ready):
                lap, seat = divmod(turn, whole)
                out.append((self.groups + (seat if lap % 2 == 0 else whole - 1 - seat), size, pieces))
            self.groups += whole
            if last and held:
                out += [(self.groups, size, pieces) for pieces in held]
                self.groups += 1
                held.clear()
        return out


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int = 2, key: str = "doc_id", text: str = "text",
    longest: int = LONGEST, shortest: int = SHORTEST,
) -> DataFrame:
    """Pack every whole text, with ``end_id`` after its ids; one row per piece.

    Columns: ``key``; ``start`` (the document's ids before the piece);
    ``length``; ``token_ids`` (packed unsigned 32-bit); ``doc_tokens``;
    ``sequence_id`` and ``offset`` (the piece's place); ``context_length`` (the
    sequence's size); ``step_id`` (its step group, of one context length).

    A null or empty text is its end id alone. Repeated rows are packed as often
    as they occur, null keys are kept, other columns are not read. Partitions
    are packed by themselves in the order they are read, so give this a table
    read from files: ids then stay the same when a task is run again.
    """
    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_bytes())

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = library_encoder(definition.value)
        packer, base = Packer(longest, shortest), TaskContext.get().partitionId() << 36
        end, sequence, groups = np.array([end_id], "<u4"), base, StepGroups()

        def rows(last: bool = False) -> pd.DataFrame:
            nonlocal sequence
            out = []
            for group, size, pieces in groups.deal(packer.pack(last), last):
                offset = 0
                for p in pieces:
                    out.append((p.doc, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, sequence, offset, size, base + group))
                    offset += len(p.ids)
                sequence += 1
            return pd.DataFrame(out, columns=names)

        for batch in batches:
            for doc, whole in zip(batch[key].astype(object), batch["__text"], strict=True):
                packer.add(None if pd.isna(doc) else doc, np.concatenate([np.frombuffer(encoder(whole), "<u4"), end]))
            yield rows()
        yield rows(last=True)

    names = [key, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset", "context_length", "step_id"]
    types = [documents.schema[key].dataType.simpleString(), "long", "long", "binary", *["long"] * 5]
    rows_in = documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    return rows_in.mapInPandas(pack, ", ".join(f"`{n}` {t}" for n, t in zip(names, types, strict=True)))
