"""Turns raw documents into token files for training, in five stages.

Each stage gets the documents that its predecessor kept and returns those it
keeps, with the same columns; the last writes the token files and returns what
they hold per document. Between stages the documents are written as Parquet, so
a lost executor costs one stage at most. A stage shuffles ids and verdicts, and
only the texts that it may drop. Documents without an id can't be
referred to and are not kept. Tables may be empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table, written
from storelens.llm.decontamination import find_items
from storelens.llm.marked import split
from storelens.llm.quality_scores import GOOD, score_quality
from storelens.llm.similar_sets import similar_sets
from storelens.llm.source_mix import mix_sources
from storelens.llm.text_statistics import row_key
from storelens.llm.token_files import read_token_files, tokenizer_file, write_token_files
from storelens.sources.tables import run_dir


def _id_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not among those of ``dropped``."""
    dropped = written(dropped.select("doc_id").distinct(), "dropped-documents")
    clear, unsure = split(docs, dropped.select(F.xxhash64("doc_id").alias("key")), _id_key())
    return clear.unionByName(unsure.join(dropped, "doc_id", "left_anti"))


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier does not reject. Rows with equal
    ids are judged by their own texts."""
    docs = docs.where("doc_id is not null")
    bad = written(score_quality(docs, read_table(spark, tables, "labels")).where(F.col("score") < GOOD).select(F.col("row_key").alias("key")), "rejected")
    clear, unsure = split(docs, bad, row_key())
    return clear.unionByName(unsure.join(bad, row_key() == bad["key"], "left_anti"))


def keep_distinct(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies:
    texts whose sets of five-word groups have a similarity of 0.8 or more."""
    docs = docs.where("doc_id is not null")
    found = similar_sets(docs, shingle=5, percent=80).groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
    found = written(found.where("first <> doc_id or n > 1"), "near-copies")
    clear, unsure = split(docs, found.select(F.xxhash64("doc_id").alias("key")), _id_key())
    return clear.unionByName(unsure.join(found.where("first <> doc_id"), "doc_id", "left_anti").dropDuplicates(["doc_id"]))


def keep_unleaked(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    docs = docs.where("doc_id is not null")
    return _without(docs, find_items(docs, read_table(spark, tables, "benchmark")))


def keep_mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """A sample of the documents with sources, languages and topics evened
    out."""
    docs = docs.where("doc_id is not null")
    return _without(docs, mix_sources(docs).where("not sampled"))


def write_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents as token files, read back."""
    return read_token_files(spark, write_token_files(docs, tokenizer_file(), run_dir(spark, "token-files", tables)), with_ids=False)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_unleaked),
    ("source mix", keep_mixed),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
