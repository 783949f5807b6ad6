"""A text corpus prepared in five stages, from raw documents to token ids.

``run(spark, data_dir)`` applies the stages to the documents; each stage's result is written
to the session's shared folder before the next one reads it. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.llm import byte_pairs, mixing, quality_rules, repeated_passages, similar_texts
from layerline.llm.words import stored

MIX_SEED = 17


def whole_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Some columns, and the whole row as one more, so that columns added to them can't clash
    with any that the documents have."""
    return docs.select(F.struct("*").alias("_row"), *columns)


def reject_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules fitted to the labels."""
    measured = quality_rules.measure(whole_rows(docs, "doc_id", "lang", "text"))
    narrow = stored(spark, measured.select("doc_id", "lang", "quality"), "text-quality")
    cutoffs = stored(spark, quality_rules.fit_cutoffs(narrow, spark.read.parquet(f"{data_dir}/labels.parquet")), "quality-cutoffs")
    return quality_rules.judge(measured, cutoffs).where("kept").select("_row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document (that with the lowest id) of every class of near duplicates."""
    classes = similar_texts.similarity_classes(spark, docs)
    kept = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that another document holds first."""
    cut = repeated_passages.cut_passages(spark, docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated, once or not at all, as their source's target asks."""
    _, plan = mixing.mix_plan(spark, docs, seed=MIX_SEED)
    taken = mixing.with_repeats(whole_rows(docs, "doc_id", "source"), plan, MIX_SEED).where("repeats > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats")))).select("_row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, in the vocabulary that ``TOKENIZER_DIR`` holds.

    The encoder's tables are kept smaller than usual, as the executors still hold memory of
    earlier stages.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = byte_pairs.Vocabulary(spark, path, max_states=40_000, max_known=100_000)
    return docs.select("doc_id", "source", byte_pairs.token_ids(vocabulary, F.col("text")).alias("token_ids"))


STAGES = [
    ("quality rules", reject_poor_quality),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
