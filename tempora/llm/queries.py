"""Jobs over the tables of a folder: ``documents``, ``pages`` and ``embeddings``.

Each takes ``(spark, root)``, those on conversations a table of turns, and returns a report of what its operator made,
with digests in place of long values. Tokenizer files are looked up in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import (
    byte_bpe, conversation_repair, html_text, language, line_quality, packing, prefix_trie, simhash, text_quality,
    token_archive, token_counts, vector_dedup, warc,
)
from tempora.llm.storage import stored
from tempora.llm.turns import conversation_turns, digests
from tempora.session import work_dir
from tempora.sources.tables import read_table

TOKEN_LIMIT = 1024
# Quality scores from here on count as good.
LEAST_SCORE = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode it again; token count and digests of ids and bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_tokens(byte_bpe.encode_texts(read_table(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out of training."""
    documents = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    network = language.train_network(documents.where(~held_out))
    rows = language.with_language(documents.select("doc_id", "text"), network)
    return rows.select("doc_id", held_out.alias("held_out"), F.col("predicted.language").alias("lang_pred"), F.col("predicted.score").alias("score"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read_table(spark, root, "pages"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics and the verdict of the quality rules for every document."""
    rows = line_quality.judged(read_table(spark, root, "documents").select("doc_id", "text", "source"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return rows.select("doc_id", *(f"quality.{name}" for name in names))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of up to 4096 tokens; one row per piece."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context_length", "step_id"
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Link vectors of cosine 0.9 and more; the vector with a group's smallest id is kept."""
    rows = vector_dedup.near_duplicate_vectors(read_table(spark, root, "embeddings"), 0.9)
    return rows.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def token_archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as a token archive and describe what is read back."""
    documents = read_table(spark, root, "documents")
    manifest = token_archive.write_archive(documents, tokenizer_file("byte_bpe_50k.json"), work_dir(spark, "token-archive"))
    return token_archive.read_archive(manifest).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed TOKEN_LIMIT."""
    counts = token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and the group of those within 4 bits of each other."""
    rows = simhash.near_duplicates(read_table(spark, root, "documents"), shingle=4, distance=4)
    return rows.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def web_archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC files and describe the records read back."""
    folder = work_dir(spark, "web-archive")
    records = warc.read_records(warc.write_pages(read_table(spark, root, "pages"), folder))

    def page(column: str) -> Column:
        return F.substring_index(column, ":", -1).cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document as the labels mark it; a fifth of the documents is held out of training."""
    documents = text_quality.with_statistics(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = stored(documents.withColumn("held_out", held_out), "document-statistics")
    labels = read_table(spark, root, "labels").select("doc_id", "quality")
    model = text_quality.fit(documents.where("NOT held_out").join(labels, "doc_id"))
    scored = documents.select("doc_id", "held_out", text_quality.score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns for each of ``conversations`` (``conv_id``)."""
    ordered = conversation_turns(turns)
    plans = conversation_repair.repair_plans(ordered)
    lines = conversation_repair.repaired_turns(ordered, plans).select("conv_id", F.concat_ws(":", "role", "text").alias("line"))
    rows = conversations.select("conv_id").distinct().join(plans, "conv_id", "left").join(digests(lines, ["conv_id"], "line", "\n"), "conv_id", "left")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    rows = rows.fillna(0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]).fillna("", ["audit"])
    return rows.withColumn("repaired_sha256", F.coalesce("sha256", nothing)).drop("sha256")


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, with what sharing it saves."""
    return prefix_trie.prefix_trie(turns, conversations)
