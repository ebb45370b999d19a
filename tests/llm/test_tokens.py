"""Token operators against the libraries, and exact round trips."""

import base64
import os
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tempora.llm import byte_bpe, packing, pretokens, token_archive, token_counts, tokenizer_files

FOLDER = Path(os.environ["TOKENIZER_DIR"])
RANKS, BYTE_LEVEL, WORD_LEVEL = (str(FOLDER / n) for n in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "word_bpe_49k.json"))

# Made up for the tests: odd white space, added tokens inside texts, long runs.
TEXTS = [
    None, "", " ", "\n", "a\n", "  two  spaces\tand tabs \n\n x", "it's we'll, 's foo.\nBar!? (baz). ", "<|endoftext|> hi <|startoftext|>",
    "x" * 5_000, "é ê, " * 300, "İstanbul ΑΣ ΣΑΣ. ǅ 漢字 \U0001f600", "a\x1cb \x85c d　e", "same text", "same text",
]


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n, t, "other", "clash") for n, t in enumerate(TEXTS)] + [(None, "no key", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, n_tokens string")


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("false")


def test_byte_bpe_equals_library_and_decodes(documents, nothing):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, Path(RANKS).read_bytes().splitlines())}
    library = tiktoken.Encoding("own", pat_str=pretokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(documents, RANKS), RANKS).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = "no key" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert ids(row.token_ids) == library.encode_ordinary(text)
        assert row.decoded == text.encode()
    assert byte_bpe.encode_texts(nothing, RANKS).count() == 0


@pytest.mark.parametrize("path", [BYTE_LEVEL, WORD_LEVEL])
def test_word_cache_equals_library(path):
    encoder, library = tokenizer_files.LibraryEncoder(Path(path).read_bytes()), Tokenizer.from_file(path)
    for text in [t or "" for t in TEXTS] * 3:
        assert ids(encoder(text)) == library.encode(text, add_special_tokens=False).ids


def test_long_texts_are_cut_at_single_spaces():
    text = "word  and, more\n" * 50 + "end"
    parts = list(pretokens.blocks(text, 40))
    assert "".join(parts) == text and len(parts) > 5
    assert all(p[0] == " " and p[1] != " " for p in parts[1:])


def test_token_counts(documents, nothing):
    library = Tokenizer.from_file(BYTE_LEVEL)
    for row in token_counts.count_tokens(documents, BYTE_LEVEL).collect():
        text = "no key" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    assert token_counts.count_tokens(nothing, BYTE_LEVEL).count() == 0


def test_frequent_words_come_from_all_rows(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "SAMPLE_ROWS", 100)
    rows = [(n, f"common{n // 200}") for n in range(1_000)]
    found = token_counts.frequent_counts(spark.createDataFrame(rows, "doc_id long, text string"), Path(BYTE_LEVEL).read_bytes())
    assert set(found) == {f"common{k}" for k in range(5)}


def test_levels_give_any_token():
    rng = np.random.default_rng(3)
    values = rng.choice([3, 255, 256, 50_256, 70_000, 2**32 - 1], 3_000).astype(np.uint32)
    content = b"".join(token_archive.shard_bytes([7, None], [values[:1000].tobytes(), values[1000:].tobytes()]))
    shard = token_archive.Shard(content)
    assert shard.document(1).tolist() == values[1000:].tolist()
    for place in [0, 7, 8, 511, 512, 513, 2_999]:
        assert shard.tokens(place, place + 1).tolist() == [values[place]]


def test_archive_round_trip(documents, nothing, tmp_path):
    library = Tokenizer.from_file(BYTE_LEVEL)
    manifest = token_archive.write_archive(documents, BYTE_LEVEL, str(tmp_path), shard_tokens=700)
    assert manifest.count() > 1
    start = 0
    for row in token_archive.read_archive(manifest).orderBy("doc_id").collect():
        text = "no key" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert row.start == start
        assert ids(row.token_ids) == [*library.encode(text, add_special_tokens=False).ids, 0]
        start += len(row.token_ids) // 4
    (tmp_path / "none").mkdir()
    assert token_archive.read_archive(token_archive.write_archive(nothing, BYTE_LEVEL, str(tmp_path / "none"))).count() == 0


def test_packing_keeps_every_token_without_padding(spark, documents, nothing):
    library = Tokenizer.from_file(WORD_LEVEL)
    rows = packing.pack_documents(documents, WORD_LEVEL, longest=64, shortest=8).collect()
    whole, sequences = {}, {}
    for row in sorted(rows, key=lambda r: r.start):
        assert row.start == len(whole.setdefault(row.doc_id, []))
        whole[row.doc_id] += ids(row.token_ids)
        sequences.setdefault(row.sequence_id, []).append(row)
    for key, found in whole.items():
        text = "no key" if key is None else TEXTS[key] or ""
        assert found == [*library.encode(text, add_special_tokens=False).ids, 2]
    assert len(whole) == len(TEXTS) + 1
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        size = sum(p.length for p in pieces)
        assert size == pieces[0].context_length <= 64 and size & (size - 1) == 0
    assert packing.pack_documents(nothing, WORD_LEVEL).count() == 0


def test_steps_hold_equal_tokens_and_cost():
    piece = packing.Piece(1, 0, np.zeros(64, np.uint32), 64)
    half = packing.Piece(2, 0, np.zeros(32, np.uint32), 32)
    groups = packing.StepGroups(step_tokens=256)
    steps = groups.deal([(64, [piece])] * 4 + [(64, [half, half])] * 5)
    assert sorted((group, size, len(pieces)) for group, size, pieces in steps) == [(0, 64, 1)] * 2 + [(0, 64, 2)] * 2 + [(1, 64, 1)] * 2 + [(1, 64, 2)] * 2
    # The ninth sequence waits for three more; at the end it is a group of its own.
    steps = groups.deal([(64, [piece])] * 4 + [(32, [half])])
    assert [(group, size) for group, size, _ in steps] == [(2, 64)] * 4
    assert sorted((group, size) for group, size, _ in groups.deal([], last=True)) == [(3, 64), (4, 32)]
