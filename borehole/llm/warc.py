"""Web archives without repeated payloads.

Of records with equal payloads one stays a response; the others become revisit
records that name it and carry no payload.  Only headers are shuffled to find
them.  Archives are written and read by Spark, so they may lie in any store it
reaches: a record is one row, and the blank lines that end a record are the
row separator.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from borehole.llm.common import table
from borehole.session import job_dir, ship_package

#: Smaller payloads cost less than a reference to them.
SMALLEST_SHARED = 100
RECORDS_PER_FILE = 1000
END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def revisits(records: DataFrame, smallest: int = SMALLEST_SHARED) -> DataFrame:
    """``record_id, payload_digest, refers_to`` of the records whose payload an earlier record holds.

    ``records`` has ``record_id, payload`` (text).  The smallest id of a payload
    keeps it.  Counting comes before the shuffle, so a payload of very many
    copies is no burden.
    """
    headers = records.where(F.octet_length("payload") >= smallest).select(
        "record_id", F.sha2(F.col("payload").cast("binary"), 256).alias("payload_digest"))
    originals = (headers.groupBy("payload_digest")
                 .agg(F.min("record_id").alias("refers_to"), F.max("record_id").alias("last"))
                 .where("refers_to < last").drop("last"))
    return (headers.join(originals, "payload_digest").where("record_id > refers_to")
            .select("record_id", "payload_digest", "refers_to").distinct())


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks can't end it early."""
    line = F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n"))
    return F.coalesce(line, F.lit(""))


def write_archives(records: DataFrame, path: str, written_at: datetime | None = None,
                   smallest: int = SMALLEST_SHARED) -> None:
    """Write ``records`` (``record_id`` long, ``url``, ``payload`` text) as gzipped WARC files under ``path``.

    Every record gets fresh headers.  A null payload is written as an empty
    one, a null url leaves its header out, repeated rows stay repeated, and an
    empty table gives an archive without records.
    """
    records = records.select("record_id", "url", F.coalesce("payload", F.lit("")).alias("payload"))
    digest = F.sha2(F.col("payload").cast("binary"), 256)
    named = (records.withColumn("payload_digest", digest)
             .join(revisits(records, smallest), ["record_id", "payload_digest"], "left"))
    repeated = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(END))
    block = F.when(repeated, http).otherwise(F.concat(http, F.col("payload")))
    urn = lambda column: F.concat(F.lit("<urn:record:"), F.col(column).cast("string"), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), _field("WARC-Type", F.when(repeated, "revisit").otherwise("response")),
        _field("WARC-Record-ID", urn("record_id")), _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Date", F.lit((written_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        _field("WARC-Refers-To", urn("refers_to")), _field("WARC-Profile", F.when(repeated, REVISIT_PROFILE)),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _field("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    (named.select(F.concat(header, block).alias("value")).write.option("compression", "gzip")
     .option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, by the stated lengths."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        body = data.index(b"\r\n\r\n", at) + 4
        lines = data[at:body - 4].decode().split("\r\n")[1:]
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = body + int(fields["content-length"])
        yield fields, data[body:at]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records under ``path``: ``record_id, record_type, url, payload_digest, refers_to, payload`` (bytes).

    Revisit records have a null payload.
    """
    ship_package(spark)
    names = ["record_id", "record_type", "url", "payload_digest", "refers_to", "payload"]
    number = lambda urn: int(urn.strip("<>").rpartition(":")[2]) if urn else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for head, block in parse_archive(gzip.decompress(content.as_py())):
                    kind = head["warc-type"]
                    payload = None if kind == "revisit" else block.partition(b"\r\n\r\n")[2]
                    rows.append((number(head["warc-record-id"]), kind, head.get("warc-target-uri"),
                                 head["warc-payload-digest"].removeprefix("sha256:"),
                                 number(head.get("warc-refers-to")), payload))
                if rows:
                    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(run, "record_id long, record_type string, url string, payload_digest string, "
                                 "refers_to long, payload binary")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """``records`` with ``columns`` of each revisit record taken from the response it refers to.

    The columns stay null where that response is missing.
    """
    originals = records.where("record_type = 'response'").select(
        F.col("record_id").alias("original_id"), *(F.col(c).alias(f"original_{c}") for c in columns)
    ).dropDuplicates(["original_id"])
    # a response is its own original, which spreads responses over tasks
    return (records.join(originals, F.coalesce("refers_to", "record_id") == F.col("original_id"), "left")
            .withColumns({c: F.coalesce(c, f"original_{c}") for c in columns}).select(records.columns))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """The stored pages written as archives without repeated payloads, read back and resolved."""
    path = job_dir(spark, "warc")
    pages = table(spark, root, "pages")
    write_archives(pages.select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload")), path)
    read = read_archives(spark, path).select(
        "record_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"))
    return resolve_revisits(read, "payload_bytes", "payload_digest").select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
