"""The operators of this package applied to the stored tables, one function per job.

Each takes a session and the folder of the tables and returns the result for
the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from millwright.llm import byte_bpe, filter_audit, language, licenses, near_duplicates, near_vectors, neighbours, packing, toxicity, urls, warc
from millwright.session import scratch_path


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, path: str) -> DataFrame:
    """Licenses named or quoted in each document.

    ``n_base`` counts the places of the short statements, ``first_word`` and
    ``last_word`` their smallest and largest start. ``score`` is the share of
    the document's words that lie in a license statement or text.
    """
    found = _table(spark, path, "documents").select("doc_id", licenses.license_matches(spark).alias("found")).select("doc_id", "found.*")
    stated = F.filter("matches", lambda m: m["stated"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform(stated, lambda m: m["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(stated).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(stated).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("covered") / F.col("n_words")).otherwise(0.0).alias("score"),
    )


def byte_bpe_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """Token count and digests of each document's ids and of the bytes decoded from them."""
    ranks = byte_bpe.read_ranks(_vocabulary("byte_bpe_multi_50k.tiktoken"))
    coded = _table(spark, path, "documents").select("doc_id", byte_bpe.round_trip(spark, ranks).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_sequences(spark: SparkSession, path: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, one row per piece."""
    pieces = packing.pack_documents(_table(spark, path, "documents"), _vocabulary("word_bpe_49k.json"))
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def url_filter(spark: SparkSession, path: str) -> DataFrame:
    """Every page with the rule that decides on its URL and the verdict."""
    pages = _table(spark, path, "pages").select("page_id", "url")
    return urls.judge_urls(pages, urls.rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document with its near-duplicate group at 85 % shingle similarity."""
    return near_duplicates.near_duplicates(_table(spark, path, "documents"), percent=85)


def near_duplicate_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Every vector with its number of near duplicates at cosine 0.9 and its group."""
    return near_vectors.near_vectors(_table(spark, path, "embeddings"), cosine=0.9)


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of each document, learned from three quarters of them.

    Documents whose CRC-32 of the id leaves 2 on division by 4 are held out.
    """
    documents = _table(spark, path, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    pieces = byte_bpe.read_ranks(_vocabulary("byte_bpe_multi_50k.tiktoken"))
    model = language.fit_language_model(documents.where(~held_out), pieces)
    found = documents.select("doc_id", held_out.alias("held_out"), language.predict_language(spark, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, path, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def archive_pages(spark: SparkSession, path: str) -> DataFrame:
    """All pages written to WARC files and listed again from there."""
    archive = scratch_path(spark, "warc")
    warc.write_archive(_table(spark, path, "pages"), archive)
    return warc.list_records(warc.read_archive(spark, archive, payloads=False))


def document_severity(spark: SparkSession, path: str) -> DataFrame:
    """Expected severity of toxic language in each document, and whether it counts as toxic."""
    documents = _table(spark, path, "documents")
    model = toxicity.fit_severity_model(toxicity.graded_sample(documents, _table(spark, path, "labels")))
    found = documents.select("doc_id", toxicity.predict_severity(spark, model).alias("found")).select("doc_id", "found.*")
    return found.withColumn("toxic", F.col("toxic_probability") >= toxicity.TOXIC_PROBABILITY)


def filter_interactions(spark: SparkSession, path: str) -> DataFrame:
    """What five text filters remove from each source in all of their orders, with good and toxic documents lost."""
    failures = filter_audit.text_failures(_table(spark, path, "documents"))
    labels = _table(spark, path, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_audit.filter_interactions(failures.join(labels, "doc_id", "left"), filter_audit.TEXT_FILTERS, ["good", "toxic"])
