"""Web archives (WARC files) that hold each payload once.

A payload's address is its SHA-256. Of the records that share one, a single
`response` keeps the bytes; the others are `revisit` records, headers without a
payload, which are later completed by a join on the address. An address is
computed again from the bytes before it may complete other records.

The files are written and read by Spark's text source: a record is a row, and the
two line breaks that end it are the row separator. They are compressed whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.llm.frames import stored

LEAST_SHARED_BYTES = 1000  # a revisit record of a shorter payload would save next to nothing

VERSION = b"WARC/1.1\r\n"
_RECORD_END = b"\r\n\r\n"
_ID_PREFIX = "urn:record:"


def _header(kind: str, length: Column, refers_to: Column | None = None) -> Column:
    """The header of a record with `id`, `url` and `address`. Fields without a value are left out."""
    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def urn(number: Column) -> Column:
        return F.concat(F.lit(f"<{_ID_PREFIX}"), F.url_encode(number.cast("string")), F.lit(">"))

    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit(VERSION.decode()), line("WARC-Type", F.lit(kind)), line("WARC-Record-ID", urn(F.col("id"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ssXXX")), line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "address")),
        line("WARC-Refers-To", urn(refers_to)) if refers_to is not None else F.lit(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")), line("Content-Length", length.cast("string")), F.lit("\r\n"))


def write_archive(spark: SparkSession, pages: DataFrame, path: str, record_id: str = "page_id", url: str = "url", payload: str = "html",
                  least_shared: int = LEAST_SHARED_BYTES) -> None:
    """Write one record per row into compressed WARC files in a new folder.

    Of equal payloads of `least_shared` bytes or more, that with the largest id is
    the response and the others revisit it; a null id is the smallest. Shorter
    payloads are all responses, and so are rows that repeat the largest id with
    the same payload. A null payload is empty; a null id or url has no header line.
    """
    text = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    records = pages.select(F.col(record_id).alias("id"), F.col(url).alias("url"), text.alias("text"),
                           F.octet_length(text).alias("length"), F.sha2(text.cast("binary"), 256).alias("address"))
    shared = records.where(F.col("length") >= least_shared)
    # Stored, so that the join below is one of plain tables, whose hot keys Spark splits.
    keepers = stored(spark, shared.groupBy("address").agg(F.max("id").alias("keeper")))
    keeps = F.col("id").eqNullSafe(F.col("keeper"))
    # Joined by address and id, so copies of one payload are spread over all tasks.
    first = shared.join(keepers.withColumnRenamed("address", "kept"), (F.col("address") == F.col("kept")) & keeps, "left_semi")
    responses = records.where(F.col("length") < least_shared).unionAll(first).select(F.concat(_header("response", F.col("length")), "text").alias("value"))
    revisits = shared.drop("text").join(keepers, "address").where(~keeps).select(_header("revisit", F.lit(0), F.col("keeper")).alias("value"))
    responses.unionAll(revisits).write.option("lineSep", _RECORD_END.decode()).option("compression", "gzip").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The exact `header` of each record in a folder of WARC files, and its `payload`, which is null for revisits.

    Rows are cut wherever a record seems to begin. A payload may hold such a
    place itself, so the lengths in the headers decide what belongs together.
    Each compressed file is read by one task, in order.
    """
    between = _RECORD_END + VERSION

    def join_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        header, parts, missing = "", [], 0
        for batch in batches:
            headers, payloads = [], []
            for piece in batch.column("value"):
                piece = piece.as_py()
                if parts:
                    parts.append(between)
                    missing -= len(between)
                else:
                    head, _, piece = piece.removeprefix(VERSION).partition(b"\r\n\r\n")
                    header = (VERSION + head + b"\r\n").decode()
                    missing = int(header_value(header, "Content-Length") or 0)
                parts.append(piece)
                missing -= len(piece)
                if missing <= 0:  # the last record of a file still has its end, beyond the length
                    joined = b"".join(parts)
                    headers.append(header)
                    payloads.append(None if header_value(header, "WARC-Type") == "revisit" else joined[:len(joined) + missing])
                    parts = []
            yield pa.RecordBatch.from_arrays([pa.array(headers, pa.string()), pa.array(payloads, pa.binary())], ["header", "payload"])

    rows = spark.read.option("lineSep", between.decode()).text(path)
    return rows.select(F.col("value").cast("binary").alias("value")).mapInArrow(join_records, "header string, payload binary")


def header_value(header: str, name: str) -> str | None:
    """The value of a header line, or None."""
    _, found, rest = header.partition(f"\r\n{name}: ")
    return rest.partition("\r\n")[0] if found else None


def header_field(name: str) -> Column:
    """The value of a line of the column `header`, or null."""
    value = F.regexp_extract("header", f"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def id_field(name: str) -> Column:
    """The record id that a header line holds, as text, or null."""
    return F.try_url_decode(F.regexp_extract(header_field(name), f"^<{_ID_PREFIX}(.*)>$", 1))


def restored(spark: SparkSession, records: DataFrame, **of_payload: Column) -> DataFrame:
    """Give every record what its full payload says: `header` and the values asked for.

    `restored(spark, records, payload=F.col("payload"))` brings back the original
    records. Values are computed once for each stored payload. They are null where
    no stored payload has the address that the header names.
    """
    values = list(of_payload)
    address = F.concat(F.lit("sha256:"), F.sha2("payload", 256))
    read = stored(spark, records.select("header", header_field("WARC-Payload-Digest").alias("address"),
                                        address.alias("actual"), *(column.alias(name) for name, column in of_payload.items())))
    whole = F.col("actual").isNotNull() & F.col("actual").eqNullSafe(F.col("address"))
    full = read.where(whole).select("header", *values)
    others = read.where(~whole).select("header", "address")
    wanted = others.select("address").distinct()
    found = stored(spark, read.where(whole).join(wanted, "address", "left_semi").dropDuplicates(["address"]).select("address", *values))
    return full.unionAll(others.join(found, "address", "left").select("header", *values))
