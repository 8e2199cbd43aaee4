"""Texts and numbers survive files and parsing unchanged; document line views follow their SQL."""

from __future__ import annotations

import pytest

from millwright import jobs
from millwright.functions.columns import conform
from millwright.functions.doc_numbers import parse_doc_number
from millwright.operators import document_lines_sql
from millwright.sources.files import read_csv, write_csv
from tests.oracle import compare, duckdb_over


def test_csv_keeps_texts(spark, tmp_path):
    texts = ["  outer  ", "a,b", 'say "x"', "back\\slash\\", '\\"', "two\nlines", "", None, "\ttab\t", '"', "Reçine ışığı"]
    rows = list(enumerate(texts))
    path = write_csv(spark.createDataFrame(rows, "i int, name string"), str(tmp_path / "out"))
    assert sorted((r.i, r.name) for r in read_csv(spark, path, "i int, name string").collect()) == rows


def test_numbers_must_match_whole(spark):
    numbers = ["SO-KRV-2024-00042\n", "SO-KRV-2024-12345678901234567890", "SO-KRV-001-2024-000000042", "SO-KRV-2024-0"]
    frame = spark.createDataFrame([(n,) for n in numbers], "n string")
    parts = parse_doc_number("n")
    found = frame.select(parts["form"].alias("form"), parts["seq"].alias("seq"), parts["canonical"].alias("canonical")).collect()
    assert [tuple(r) for r in found] == [
        (None, None, None), ("documented", None, "SO-KRV-2024-12345678901234567890"), ("legacy", 42, "SO-KRV-2024-00042"), ("documented", 0, "SO-KRV-2024-00000"),
    ]


def test_oversized_ratio_is_null(spark):
    frame = spark.sql("SELECT CAST(5000000.0 AS DECIMAL(38,1)) AS rate, 1 AS id UNION ALL SELECT 99.5, 2")
    assert {r.id: r.rate and float(r.rate) for r in conform(frame, "id int, rate decimal(5,1)").collect()} == {1: None, 2: 99.5}


@pytest.mark.parametrize("name", ["shipment_lines", "purchase_lines"])
def test_document_lines(spark, sf_small, name):
    assert compare(getattr(jobs, name)(spark, sf_small), duckdb_over(sf_small), getattr(document_lines_sql, f"{name.upper()}_SQL")) == []
