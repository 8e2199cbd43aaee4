"""Corpus pipeline: from raw documents to packed training sequences.

Toxic documents go, then documents in no known language, then near duplicates;
what stays is packed into sequences. Every stage takes (spark, docs, path of the
tables) and its result is written and read again before the next one starts.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from millwright.llm import byte_bpe, language, near_duplicates, packing, toxicity
from millwright.llm.frames import stored

#: A document stays from this share of its language in the probability per word.
LEAST_LANGUAGE_SCORE = 0.4


def drop_toxic(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that the severity model, trained on the labelled documents, doesn't find toxic.

    Null and empty texts stay; repeated rows are judged alike.
    """
    documents, labels = (spark.read.parquet(f"{path}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.fit_severity_model(toxicity.graded_sample(documents, labels))
    judged = docs.withColumn("_severity", toxicity.predict_severity(spark, model, docs["text"]))
    return judged.where(F.col("_severity.toxic_probability") < toxicity.TOXIC_PROBABILITY).drop("_severity")


def keep_known_languages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents with letters, written mainly in one of the languages of the labelled documents.

    Null and empty texts go, as they are in no language.
    """
    pieces = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    model = language.fit_language_model(spark.read.parquet(f"{path}/documents.parquet"), pieces)
    judged = docs.withColumn("_language", language.predict_language(spark, model, docs["text"]))
    return judged.where((F.col("_language.lang") != language.UNKNOWN) & (F.col("_language.score") >= LEAST_LANGUAGE_SCORE)).drop("_language")


def with_own_key(docs: DataFrame) -> DataFrame:
    """Documents with a ``_key`` each: the id, or a number beyond all ids where texts share one; exact repeats are dropped.

    Ids are normally unique, and then only they are read for this.
    """
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    if repeated.isEmpty():
        return docs.withColumn("_key", F.col("doc_id"))
    several = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    number = F.lit(1 << 62) + F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 61))
    return docs.join(repeated, "doc_id", "left_anti").withColumn("_key", F.col("doc_id")).unionByName(several.withColumn("_key", number))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates.

    Documents without words are in no group and stay, and so do rows without id.
    """
    keyed = with_own_key(docs)
    found = near_duplicates.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    gone = found.where(~F.col("kept")).select(F.col("doc_id").alias("_key"))
    return keyed.join(gone, "_key", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Pieces of documents dealt out to training sequences; an empty text is a piece with the end mark alone."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
