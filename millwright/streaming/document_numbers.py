"""Document numbers assigned to documents arriving as a stream.

There is one counter per document type, branch and year. Each micro-batch
numbers its documents after the counter's last value, in date then id order
within the batch, so the numbers of a counter are exactly 1..n with no gap or
repeat. The counters are a table with one version per micro-batch, written
together with the batch's numbers: a batch starts from the counters of the
batch before, so a replayed one gives the same numbers, and the query checkpoint
makes a restart resume where it stopped. Documents are numbered in range
slices, so a busy branch is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwright.operators.numbering import COUNTER_COLUMNS, NUMBER_COLUMNS, assign_numbers
from millwright.streaming.batch_tables import BatchTables

DOCUMENT_SCHEMA = "doc_type string, doc_id bigint, branch_id int, branch_code string, doc_date timestamp_ntz, year int"


def start_numbering_stream(
    spark: SparkSession, docs_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Number the document files in ``docs_dir``; runs until the files present are processed."""
    reader = spark.readStream.schema(DOCUMENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def number(batch: DataFrame, batch_id: int) -> None:
        tables = BatchTables(batch.sparkSession, out_dir)
        counters = tables.before(batch_id, "counters")
        if counters is None:
            counters = batch.sparkSession.createDataFrame([], COUNTER_COLUMNS)
        numbers, counters = assign_numbers(batch.dropDuplicates(["doc_type", "doc_id"]), counters)
        tables.write(batch_id, {"numbers": numbers, "counters": counters})

    documents = reader.parquet(docs_dir)
    return documents.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(number).trigger(availableNow=True).start()


def numbered(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every document numbered so far, with its documented number."""
    rows = BatchTables(spark, out_dir).all_batches("numbers")
    return spark.createDataFrame([], NUMBER_COLUMNS) if rows is None else rows
