"""Prepare a document corpus for training: filter, deduplicate, decontaminate, sanitise, tokenize.

Each stage takes the documents its predecessor kept. ``run`` writes every stage's result to the
shared work folder and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.batches import unused_name
from layercake.llm.bpe import with_ids, word_tokenizer
from layercake.llm.decontamination import drop_contaminated
from layercake.llm.disclosure import without_personal_data
from layercake.llm.quality import with_quality
from layercake.llm.simhash import drop_near_duplicates
from layercake.session import fresh_path


def keep_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the length, repetition and prose rules."""
    held = unused_name(docs, "quality")
    return with_quality(docs, into=held).filter(F.col(f"{held}.kept")).drop(held)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the folder's ``benchmark`` items."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the character count renewed."""
    return without_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents as token ids."""
    return with_ids(docs, word_tokenizer()).drop("text").withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_prose),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", keep_unseen),
    ("personal data", remove_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
