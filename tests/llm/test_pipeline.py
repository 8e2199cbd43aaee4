"""The stages of the corpus pipeline on small tables; all texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the river runs under old stone bridges while people walk home slowly".split(), "de": "der fluss zieht unter alten brücken hindurch während leute langsam heimgehen".split()}


def prose(pick, lang, words=60):
    return " ".join(pick.choice(WORDS[lang]) + str(pick.randrange(3)) * (pick.random() < 0.2) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    pick = random.Random(12)
    texts = [prose(pick, ("en", "de")[i % 2]) for i in range(120)]
    toxic = [i for i in range(120) if i % 5 == 0]
    for i in toxic:
        texts[i] += " zorgloth vexmark grimbul" * 3  # invented words that stand for insults
    rows = [(i, t, ("en", "de")[i % 2], "s", len(t)) for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, rows, toxic


def test_each_stage_keeps_the_columns_and_the_clean_documents(spark, tables):
    path, rows, toxic = tables
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, path)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - set(toxic)
    odd = spark.createDataFrame([(900, None, None, None, None), (901, "", None, None, None), (902, "12 34", None, None, None)], COLUMNS)
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(odd), path)
    assert kept.columns == docs.columns and kept.count() == len(rows)


def test_repeated_ids_lose_only_the_duplicate(spark):
    pick = random.Random(1)
    one, other, third = (" ".join(f"{pick.randrange(10**6)}" for _ in range(200)) for _ in range(3))
    rows = [(3, one), (5, one + " end"), (5, other), (7, third), (7, third), (8, None), (9, ""), (None, one)]
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows], COLUMNS)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert found == sorted([(3, one), (5, other), (7, third), (8, None), (9, ""), (None, one)], key=str)
    unique = corpus_pipeline.keep_one_of_each_group(spark, docs.where("doc_id in (3, 8)"), "")
    assert unique.count() == 2 and corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), "").isEmpty()


def test_whole_pipeline_packs_what_is_left(spark, tables):
    path, rows, toxic = tables
    packed = corpus_pipeline.run(spark, path).collect()
    assert {r.doc_id for r in packed} == {r[0] for r in rows} - set(toxic)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "language", "near_duplicates", "packing"]
