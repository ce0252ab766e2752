"""Content-addressed web archive: payloads stored once, record headers kept apart.

An archive folder holds two parts:

* ``records``: gzip-compressed WARC 1.1 files with one record per page.  Only
  the first page of a group of equal payloads (a ``response``) carries the
  payload; the others are ``revisit`` records that name its SHA-256 digest.
* ``headers``: a table with the exact header block of every record and the
  digest of its payload.

Reading joins the two by digest, so every page gets its full payload back.
Each payload is hashed again when it is read; a mismatch stops the run.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import run_dir
from strata.sources.given import read_table

MIN_SHARED_BYTES = 100
END_OF_RECORD = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _pages(pages: DataFrame) -> DataFrame:
    """Id, URL, payload text (NULL becomes empty), its length in bytes and its digest."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    return pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha2(payload.cast("binary"), 256).alias("payload_digest"),
    )


def _revisits(pages: DataFrame, min_shared_bytes: int) -> DataFrame:
    """``page_id, payload_digest, refers_to`` of pages whose payload another page stores.

    Grouping combines equal digests before the shuffle, so one payload held
    by a third of all pages costs one row per task.
    """
    keys = _pages(pages).where(F.col("payload_bytes") >= min_shared_bytes)
    keys = keys.select("page_id", "payload_digest")
    stored = (
        keys.groupBy("payload_digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return (
        keys.join(stored, "payload_digest")
        .where("page_id IS DISTINCT FROM refers_to AND refers_to IS NOT NULL")
        .select(F.col("page_id").alias("id"), F.col("payload_digest").alias("digest"), "refers_to")
        .distinct()
    )


def _header_fields(written_at: str) -> tuple[Column, Column]:
    """The WARC header block and the HTTP head of a record."""
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(END_OF_RECORD),
    )
    revisit = F.col("refers_to").isNotNull()
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    # A line break inside a URL would end its header field early.
    url = F.regexp_replace("url", r"[\r\n]+", "%0A")
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {written_at}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("refers_to")))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), block_bytes.cast("string")),
    )
    return header, http


def write_archive(
    pages: DataFrame,
    folder: str,
    min_shared_bytes: int = MIN_SHARED_BYTES,
    written_at: str = "1970-01-01T00:00:00Z",
    records_per_file: int = 20_000,
) -> None:
    """Write ``pages`` (``page_id, url, html``) as an archive under ``folder``.

    Payloads shorter than ``min_shared_bytes`` are stored with every page.
    ``written_at`` fills the date field.  A NULL payload counts as empty, a
    NULL URL leaves its field out; rows that repeat the storing page's id
    and payload each store it.  ``records_per_file`` bounds a file, since a
    compressed file is read by one task.
    """
    revisits = _revisits(pages, min_shared_bytes)
    header, http = _header_fields(written_at)
    typed = _pages(pages).join(
        revisits,
        F.col("page_id").eqNullSafe(F.col("id")) & (F.col("payload_digest") == F.col("digest")),
        "left",
    )
    typed.select(header.alias("header"), "payload_digest").write.mode("errorifexists").parquet(f"{folder}/headers")
    block = F.concat(http, F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(""))
    typed.select(F.concat(header, F.lit(END_OF_RECORD), block).alias("value")).write.mode("errorifexists").option(
        "maxRecordsPerFile", records_per_file
    ).text(f"{folder}/records", compression="gzip", lineSep=END_OF_RECORD)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of each record in a compressed WARC file."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
        while line := stream.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
            fields = {}
            while (line := stream.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode("utf-8").rstrip("\r\n").partition(": ")
                fields[name] = value
            block = stream.read(int(fields["Content-Length"]))
            if stream.read(4) != END_OF_RECORD.encode():
                raise ValueError(f"record {fields.get('WARC-Record-ID')} has no end")
            yield fields, block.partition(END_OF_RECORD.encode())[2]


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """``payload_digest, payload`` of every stored payload, hashed again and compared."""

    def stored(batches):
        import pyarrow as pa

        for batch in batches:
            for content in batch.column(0):
                digests, payloads, held = [], [], 0
                for fields, payload in parse_records(content.as_py()):
                    if fields["WARC-Type"] != "response":
                        continue
                    digest = hashlib.sha256(payload).hexdigest()
                    if fields["WARC-Payload-Digest"] != f"sha256:{digest}":
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
                    digests.append(digest)
                    payloads.append(payload)
                    held += len(payload)
                    if held > 16_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(digests), pa.array(payloads, pa.binary())], ["payload_digest", "payload"])
                        digests, payloads, held = [], [], 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests, pa.string()), pa.array(payloads, pa.binary())], ["payload_digest", "payload"]
                )

    files = spark.read.format("binaryFile").load(f"{folder}/records").select("content")
    return files.mapInArrow(stored, "payload_digest string, payload binary")


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: its exact header block and the fields read from it."""
    field = lambda name, value: F.regexp_extract("header", rf"\r\n{name}: {value}", 1)
    number = lambda text: F.when(text != "", text.cast("long"))
    return spark.read.parquet(f"{folder}/headers").select(
        "header",
        "payload_digest",
        number(field("WARC-Record-ID", "<urn:page:(-?[0-9]*)>")).alias("page_id"),
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        number(field("WARC-Refers-To", "<urn:page:(-?[0-9]*)>")).alias("refers_to"),
    )


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its full payload: headers joined to the stored payloads."""
    payloads = read_payloads(spark, folder).groupBy("payload_digest").agg(F.first("payload").alias("payload"))
    return read_headers(spark, folder).join(payloads, "payload_digest")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and report each page's record.

    Columns: ``page_id, payload_bytes, payload_digest, record_type,
    refers_to``.  Lengths come from the payloads that were read back.
    """
    folder = run_dir(spark, "warc")
    write_archive(read_table(spark, base_dir, "pages"), folder)
    stored = (
        read_payloads(spark, folder)
        .select("payload_digest", F.octet_length("payload").cast("long").alias("payload_bytes"))
        .groupBy("payload_digest")
        .agg(F.max("payload_bytes").alias("payload_bytes"))
    )
    return (
        read_headers(spark, folder)
        .join(stored, "payload_digest")
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    )
