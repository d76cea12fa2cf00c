"""From raw documents to training shards.

The stages run in order, each over all rows that the one before kept: drop
texts in no known language, keep one of each group of near duplicates, drop
documents with benchmark passages, mix the sources, and cut the result into
shards.  Every stage is written as Parquet and read back, so a later failure
doesn't repeat the earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadweave import session
from roadweave.llm import decontaminate, language_id, mixing, near_duplicates, sharding
from roadweave.llm.key_filter import may_be_in
from roadweave.llm.rows import shared_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose language is identified."""
    model = language_id.fit_trigrams(docs)
    rows = docs.select(F.struct("*").alias("row"), "text", "lang", "source")
    judged = language_id.identify_languages(rows, model, declared=F.col("lang"), host=F.col("source"), keep=["row"])
    return judged.where("accepted").select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the least id, or one
    without an id if there is no other.  Of rows with the same id and text one stays.
    Texts without words are no duplicates and all stay.

    Who goes is decided on keys alone.  A filter of those that go or are repeated then picks the
    few whole rows to compare with them; all others stay where they are."""
    body = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(body).alias("body"))
    has_words = body.rlike(r"[^\x20\x09-\x0D]")
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"), has_words.alias("has_words"), "text")
    found = near_duplicates.near_duplicates(keyed.where("has_words"), doc_id="key")
    found = found.groupBy(F.col("doc_id").alias("key"))
    found = found.agg(F.max(F.col("component_id") < F.col("doc_id")).alias("goes"), F.count("*").alias("rows"))
    found = shared_table(found.where("goes or rows > 1").select("key", "goes"), "duplicate-keys")
    doubtful = may_be_in(found.select(F.xxhash64("key").alias("hash")), "hash", F.xxhash64("key"))
    keyed = keyed.withColumn("doubtful", doubtful & F.col("has_words")).drop("text")
    checked = keyed.where("doubtful").join(found, "key", "left").where("goes is null or not goes").dropDuplicates(["key"])
    return keyed.where("not doubtful").select("row.*").union(checked.select("row.*"))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without a passage of the table ``benchmark``."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = docs.select(F.struct("*").alias("row"), "text")
    return decontaminate.mark_benchmark_text(rows, benchmark, keep=["row"]).where("not contaminated").select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents repeated or dropped so that small sources weigh more."""
    return mixing.mix_sources(docs)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and their slot in it."""
    return sharding.shard_records(docs)


STAGES = [
    ("language ID", known_languages),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("source mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = session.work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
