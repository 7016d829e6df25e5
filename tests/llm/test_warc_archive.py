"""Web archives are read back as they were written. All pages are made up."""

import gzip
import hashlib
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from shoplake.llm import queries, warc_archive

# A payload that looks like the end of one record and the begin of another.
TRAP = "x" * 990 + "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc"
PAGES = [(1, "http://a\r\nb", TRAP), (5, None, TRAP), (3, "u", TRAP + "y"), (4, "u", None), (7, "é", "short"), (8, "u", "short"),
         (9, "u", "\r\n\r\nWARC/1.1\r\n"), (10, "u", "ü" * 600), (11, "u", "ü" * 600), (12, "u", ""), (13, "u", "z" * 3_000_000)]


def table(spark, rows):
    return spark.createDataFrame([(*r, "extra", 1) for r in rows], "page_id long, url string, html string, header string, payload int")


def test_payloads_come_back_and_are_stored_once(spark, tmp_path):
    repeated = [*PAGES, (None, "u", TRAP), (11, "u", "ü" * 600)]
    warc_archive.write_archive(spark, table(spark, repeated), f"{tmp_path}/warc")
    records = warc_archive.read_archive(spark, f"{tmp_path}/warc")
    back = warc_archive.restored(spark, records, payload=F.col("payload")).collect()
    assert Counter(bytes(r.payload) for r in back) == Counter((p[2] or "").encode() for p in repeated)
    kept = Counter(bytes(r.payload) for r in records.where("payload is not null").collect())
    assert kept[TRAP.encode()] == 1 and kept[b"short"] == 2
    assert kept[("ü" * 600).encode()] == 2  # a repeated row with the largest id is a response too


def test_files_are_plain_warc(spark, tmp_path):
    warc_archive.write_archive(spark, table(spark, PAGES[:3]).coalesce(1), f"{tmp_path}/warc")
    read = b"".join(gzip.decompress(p.read_bytes()) for p in Path(f"{tmp_path}/warc").glob("part-*"))
    found = []
    while read:
        head, _, rest = read.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and rest[length:length + 4] == b"\r\n\r\n"
        found.append((fields["WARC-Type"], fields["WARC-Record-ID"], fields.get("WARC-Refers-To"), fields.get("WARC-Target-URI")))
        read = rest[length + 4:]
    assert sorted(found) == [("response", "<urn:record:3>", None, "u"), ("response", "<urn:record:5>", None, None),
                             ("revisit", "<urn:record:1>", "<urn:record:5>", "http://a%0D%0Ab")]


def test_a_damaged_payload_completes_no_other_record(spark, tmp_path):
    warc_archive.write_archive(spark, table(spark, PAGES[:2]), f"{tmp_path}/warc")
    damaged = warc_archive.read_archive(spark, f"{tmp_path}/warc").withColumn("payload", F.concat("payload", F.lit(b"!")))
    assert [r.size for r in warc_archive.restored(spark, damaged, size=F.octet_length("payload")).collect()] == [None, None]


def test_report_of_archived_pages(spark, tmp_path):
    table(spark, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in queries.archived_pages(spark, str(tmp_path)).collect()}
    payloads = {number: (html or "").encode() for number, _, html in PAGES}
    for number, payload in payloads.items():
        largest = max(n for n, p in payloads.items() if p == payload)
        revisit = len(payload) >= 1000 and number != largest
        assert got[number] == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", largest if revisit else None)
    assert len(got) == len(PAGES)
    table(spark, []).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert queries.archived_pages(spark, f"{tmp_path}/none").count() == 0
