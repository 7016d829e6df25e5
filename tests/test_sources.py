"""Text-log source and the replay-safe sinks, on small files the test writes."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shoplake.sources import sinks
from shoplake.sources.text_logs import read_text_logs


def test_text_logs_keep_lines_and_files(spark):
    folder = tempfile.mkdtemp(prefix="shoplake-logs-")
    os.makedirs(os.path.join(folder, "20260302"))
    with open(os.path.join(folder, "20260302", "a.log"), "w", newline="") as f:
        f.write("one\ttwo\r\nthree\n")
    rows = read_text_logs(spark, folder).collect()
    assert sorted(r.line for r in rows) == ["one\ttwo\r", "three"]
    assert all(r.src_file.endswith("20260302/a.log") for r in rows)


def test_document_index_ignores_replayed_documents(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="shoplake-index-"), "index")
    docs = spark.createDataFrame([("m1", dt.date(2026, 3, 2), 5), ("m2", dt.date(2026, 3, 2), 6)],
                                 "mid string, dt date, ts bigint")
    sinks.append_new_documents(spark, path, docs, ["mid", "dt"])
    sinks.append_new_documents(spark, path, docs, ["mid", "dt"])
    assert spark.read.parquet(path).count() == 2


def test_batch_totals_replace_their_own_batch(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="shoplake-totals-"), "totals")
    first = spark.createDataFrame([(1, 10)], "spu_id bigint, amount bigint")
    sinks.replace_batch_rows(first, path, 0)
    sinks.replace_batch_rows(first.withColumn("amount", F.lit(7).cast("bigint")), path, 1)
    sinks.replace_batch_rows(first.withColumn("amount", F.lit(3).cast("bigint")), path, 1)
    total = spark.read.parquet(path).agg(F.sum("amount")).first()[0]
    assert total == 13
