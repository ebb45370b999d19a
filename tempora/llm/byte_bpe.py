"""Byte-level BPE encoding and decoding with a model built from a rank file.

The vocabulary (base-64 token and rank per line) is serialised as a
sentencepiece BPE model: each byte becomes one printable character, each piece
scores its negative rank, so the merge of lowest rank comes first, and the text
is not normalised. Every pre-token is encoded by itself.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.pretokens import PretokenEncoder, byte_characters, mapped, packed

NORMAL, UNKNOWN = 1, 2


def _varint(number: int) -> bytes:
    out = bytearray()
    while number > 0x7F:
        out.append(number & 0x7F | 0x80)
        number >>= 7
    return bytes([*out, number])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: length-delimited, 32-bit float or varint."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def read_ranks(content: bytes) -> list[bytes]:
    """The tokens of a rank file in order of rank; ranks must run from 0 without gaps."""
    ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, content.splitlines())}
    return [ranked[rank] for rank in range(len(ranked))]


def build_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks.

    Fields: pieces 1 (text 1, score 2, type 3), trainer 2 (model type 3 = BPE),
    normaliser 3 (name 1; no dummy prefix 3, no space removal 4 or escaping 5).
    """
    characters = byte_characters()
    pieces = [
        _field(1, _field(1, "".join(characters[b] for b in token).encode()) + _field(2, float(-rank)) + _field(3, NORMAL))
        for rank, token in enumerate(tokens)
    ]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, UNKNOWN))
    plain = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join([*pieces, unknown, _field(2, _field(3, 2)), _field(3, plain)])


@lru_cache(maxsize=2)
def text_encoder(ranks: bytes) -> PretokenEncoder:
    """An encoder of whole texts to packed little-endian unsigned 32-bit ids."""
    tokens = read_ranks(ranks)
    model = sentencepiece.SentencePieceProcessor(model_proto=build_model(tokens))
    known = {}
    for rank, token in enumerate(tokens):
        # A pre-token that is itself in the vocabulary is one token, also where merges would not reach it.
        try:
            known[token.decode()] = struct.pack("<I", rank)
        except UnicodeDecodeError:
            continue

    def encode(pretoken: str) -> bytes:
        return known.get(pretoken) or packed(model.encode(mapped(pretoken)))

    return PretokenEncoder(encode)


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> list[bytes]:
    return read_ranks(ranks)


def encode_texts(documents: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text: ``key`` and ``token_ids`` (packed unsigned 32-bit ids).

    A null or empty text has no ids. There is one result row per input row, so
    repeated rows and null keys stay; other columns are not read.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(ranks.value)
        for batch in batches:
            yield pd.DataFrame({key: batch[key], "token_ids": [encoder(t) for t in batch["__text"]]})

    rows = documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    return rows.mapInPandas(encode, f"`{key}` {documents.schema[key].dataType.simpleString()}, token_ids binary")


def decode_tokens(encoded: DataFrame, ranks_path: str, key: str = "doc_id") -> DataFrame:
    """Decode ``token_ids``: adds ``decoded``, the bytes that the ids stand for. Null ids give null."""
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def decode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        token = _token_bytes(ranks.value).__getitem__
        for batch in batches:
            batch["decoded"] = [
                None if ids is None else b"".join(map(token, np.frombuffer(ids, "<u4").tolist())) for ids in batch["token_ids"]
            ]
            yield batch

    rows = encoded.select(key, "token_ids")
    return rows.mapInPandas(decode, f"`{key}` {encoded.schema[key].dataType.simpleString()}, token_ids binary, decoded binary")
