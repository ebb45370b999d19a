"""From raw documents to packed training sequences, stage by stage.

Quality rules, language identification, near-duplicate removal and packing.
Each stage's result is written as Parquet and read again as the documents of
the next, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import language, line_quality, packing, simhash
from tempora.llm.queries import tokenizer_file
from tempora.llm.storage import sized, stored
from tempora.sources.tables import read_table

# Below this mean probability no language stands out, as in scrambled text.
LEAST_LANGUAGE_SCORE = 0.4


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their host repeats."""
    kept = line_quality.judged(docs, result="__quality").where("__quality.kept")
    text = F.col("__quality.text")
    return kept.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(docs.columns)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that its labels teach."""
    rows = language.with_language(docs, language.train_network(docs), result="__predicted")
    return rows.where(F.col("__predicted.score") >= LEAST_LANGUAGE_SCORE).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Where rows share an id, or have none, one of each different text stays unless
    every row of that id has a near-duplicate with a smaller one.
    """
    groups = simhash.near_duplicates(docs, shingle=4, distance=4)
    copy = F.coalesce(F.col("doc_id") != F.col("component_id"), F.lit(False))
    ids = groups.groupBy("doc_id").agg(F.every(copy).alias("copy"), (F.count(F.lit(1)) > 1).alias("repeated"))
    ids = sized(stored(ids.where("copy OR repeated").withColumnRenamed("doc_id", "__id"), "copies"), 16)
    same_id = F.col("doc_id").eqNullSafe(F.col("__id"))
    once = docs.join(ids, same_id, "left_anti")
    repeated = ids.where("repeated AND NOT copy")
    if repeated.isEmpty():
        return once
    return once.union(docs.join(repeated, same_id, "left_semi").dropDuplicates(["doc_id", "text"]))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of up to 4096 tokens, one row per piece of a document."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("quality rules", quality_rules), ("language ID", language_id), ("near-duplicates", near_duplicates), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
