"""WARC archives written and read as Spark tables of record chunks.

A payload larger than one chunk is written as a first record and continuation
records, as the WARC standard provides, so no record is ever assembled whole.
Reading streams the archive as rows of record and chunk number that carry the
size and digest of the payload so far; the last chunk has those of the whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from millwright.llm.frames import map_arrow, slices, stored

CHUNK_BYTES = 256 * 1024
#: Smaller payloads are always stored again.
REVISIT_BYTES = 1000

_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END
CHUNKS = "page_id long, record_type string, refers_to long, chunk long, payload binary, payload_bytes long, payload_digest string, declared_digest string, last boolean"


def plan_records(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``payload`` with digest, record type and the page a revisit refers to.

    Of equal payloads of at least ``REVISIT_BYTES``, the row with the largest
    page id is the response. Null html is an empty payload. A null page id is
    below all others. Rows that repeat the largest id are all responses.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    digests = stored(pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("bytes")), "payload-digests")
    origins = (
        digests.where(F.col("bytes") >= REVISIT_BYTES)
        .groupBy("digest", "bytes")
        .agg(F.max("page_id").alias("origin"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    origins = stored(origins, "payload-origins")
    pages = pages.withColumn("digest", F.sha1("payload")).withColumn("bytes", F.octet_length("payload").cast("long"))
    joined = pages.join(origins, ["digest", "bytes"], "left")
    revisit = F.col("origin").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("origin"))
    return joined.withColumn("record_type", F.when(revisit, "revisit").otherwise("response")).withColumn("refers_to", F.when(revisit, F.col("origin")))


def write_archive(pages: DataFrame, path: str) -> None:
    """Write one WARC record per page, in gzip files below ``path``.

    Line breaks in a URL are percent-encoded, a null URL is left out.
    """
    records = plan_records(pages)
    count = F.greatest(F.lit(1), F.ceil(F.col("bytes") / CHUNK_BYTES)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring("payload", i * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))
    chunks = F.when(F.col("record_type") == "revisit", F.array(F.lit(b""))).otherwise(cut)
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = records.select("page_id", url.alias("url"), "digest", "record_type", "refers_to", chunks.alias("chunks")).withColumn("pieces", F.size("chunks"))
    rows = rows.select("page_id", "url", "digest", "record_type", "refers_to", "pieces", F.posexplode("chunks").alias("number", "piece"))
    response, first = F.col("record_type") == "response", F.col("number") == 0
    urn = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    many = F.col("pieces") > 1
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(first, F.col("record_type")).otherwise("continuation")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.when(first, "").otherwise(F.concat(F.lit(":"), F.col("number") + 1)), F.lit(">"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url")),
        F.when(first, line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))),
        line("WARC-Refers-To", urn(F.col("refers_to"))),
        F.when(~response, line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        F.when(many, line("WARC-Segment-Number", F.col("number") + 1)),
        F.when(~first, line("WARC-Segment-Origin-ID", urn(F.col("page_id")))),
        F.when(first & response, F.lit("Content-Type: application/http; msgtype=response")),
        line("Content-Length", F.octet_length("piece") + F.when(first & response, len(_HTTP)).otherwise(0)),
    )
    record = F.concat(head, F.lit(_END), F.when(first & response, _HTTP).otherwise(""), F.col("piece").cast("string"))
    # a record ends with the same two line breaks that end its header
    rows.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(path)


class _Reader:
    """Takes an archive as the byte strings between double line breaks and yields payload chunks."""

    def __init__(self) -> None:
        self.head: dict[str, str] | None = None
        self.skip = 0
        self.page: tuple = ()

    def feed(self, part: bytes) -> Iterator[tuple]:
        part, self.skip = part[self.skip :], 0
        if self.head is None:
            if part.strip():
                self.head = dict(line.split(": ", 1) for line in part.decode().split("\r\n")[1:])
                self.need, self.block, self.got = int(self.head["Content-Length"]), [], 0
            return
        self.block.append(part)
        self.got += len(part)
        if self.got < self.need:  # these line breaks belong to the payload, at least in part
            inside = min(4, self.need - self.got)
            self.block.append(_END.encode()[:inside])
            self.got += inside
            if inside == 4:
                return
            self.skip = inside  # the end of the record reaches into the next part
        yield self._chunk()
        self.head = None

    def _chunk(self) -> tuple:
        head, data = self.head, b"".join(self.block)
        number = int(head.get("WARC-Segment-Number", 1))
        if number == 1:
            page = head["WARC-Record-ID"][10:-1]
            refers = head.get("WARC-Refers-To", "")[10:-1]
            self.page = (int(page) if page else None, head["WARC-Type"], int(refers) if refers else None)
            self.declared = head["WARC-Payload-Digest"].removeprefix("sha1:")
            self.digest, self.size = hashlib.sha1(), 0
            if head["WARC-Type"] == "response":
                data = data.partition(_END.encode())[2]
        self.digest.update(data)
        self.size += len(data)
        return (*self.page, number, data, self.size, self.digest.hexdigest(), self.declared)


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The chunks of all records below ``path``.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) cover the payload up to and
    with this chunk; ``last`` marks the final one. ``declared_digest`` is that of
    the record's header, which for a revisit is the digest of the response. Without ``payloads`` the
    chunks' bytes are left out.
    """
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.bool_())
    names = [column.split()[0] for column in CHUNKS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, held = _Reader(), None  # whole files follow each other in a partition
        for batch in batches:
            for parts in slices(batch.column(0), 64):
                out = []
                for part in parts:
                    for row in reader.feed(part):
                        if held:
                            out.append((*held, row[3] == 1))
                        held = row if payloads else (*row[:4], None, *row[5:])
                if out:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)
        if reader.head is not None:
            raise ValueError("the archive ends within a record")
        if held:
            yield pa.record_batch([pa.array([c], k) for c, k in zip((*held, True), kinds)], names=names)

    return map_arrow(spark.read.option("lineSep", _END).text(path).select(F.col("value").cast("binary")), run, CHUNKS)


def list_records(chunks: DataFrame) -> DataFrame:
    """One row per record; a revisit has the size and digest of the response that it refers to.

    Where one page id was stored with several payloads, the response is the one
    with the digest that the revisit declares.
    """
    records = stored(chunks.where("last").drop("chunk", "payload", "last"), "archive-records")
    wanted = records.where("record_type = 'revisit'").select("refers_to", "declared_digest").distinct()
    responses = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("declared_digest"), F.col("payload_bytes").alias("full_bytes"))
    responses = stored(responses.join(wanted, ["refers_to", "declared_digest"]).distinct(), "archive-origins")
    return records.join(responses, ["refers_to", "declared_digest"], "left").select(
        "page_id",
        F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"),
        F.when(F.col("full_bytes").isNotNull(), F.col("declared_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
