"""Keyed tables: only touched buckets are rewritten, replays change nothing, old versions go."""

import os

import pytest
from pyspark.sql import functions as F

from shoplake.sources.keyed import KeyedTable

def newest():
    return [F.col("ts").desc()]


def rows(spark, *values):
    return spark.createDataFrame(values, "id bigint, ts bigint, v string")


def content(table, **options):
    return sorted(tuple(r) for r in table.read(**options).collect())


def files(path):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_a_batch_leaves_other_buckets_as_they_are(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", ["id"], buckets=16)
    table.upsert(0, rows(spark, *[(i, 1, "a") for i in range(200)]), newest())
    first = files(tmp_path)
    assert len(first) == 16
    table.upsert(1, rows(spark, (7, 2, "b"), (8, 0, "older")), newest())
    assert len(files(tmp_path)) in (17, 18) and first.items() <= files(tmp_path).items()
    assert content(table) == sorted([(i, 1, "a") for i in range(200) if i != 7] + [(7, 2, "b")])
    table.upsert(2, rows(spark, (7, 3, "c")), newest())
    table.upsert(3, rows(spark), newest())
    # The buckets that batch 1 replaced can no longer be asked for by a replay.
    assert not first.items() <= files(tmp_path).items()
    assert dict((r[0], r[2]) for r in content(table))[7] == "c" and len(content(table)) == 200


def test_a_replayed_batch_starts_from_the_state_before_it(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", ["id"], buckets=4)
    assert table.read() is None
    table.upsert(0, rows(spark, (1, 1, "a"), (2, 1, "a"), (3, 1, "a")), newest())
    table.replace(1, rows(spark, (1, 0, ""), (2, 0, "")), rows(spark, (2, 0, "b")))
    for again in (table, KeyedTable(spark, f"{tmp_path}/t", ["id"], buckets=9)):  # the stored number of buckets holds
        again.replace(1, rows(spark, (1, 0, ""), (2, 0, "")), rows(spark, (2, 0, "b")))
        assert content(again) == [(2, 0, "b"), (3, 1, "a")]
        assert content(again, before=1) == [(1, 1, "a"), (2, 1, "a"), (3, 1, "a")]
    assert {r[0] for r in content(table, holding=rows(spark, (2, 0, "")))} >= {2}


@pytest.mark.parametrize("day", [None, "2026-03-02"])
def test_rows_can_be_filed_by_day(spark, tmp_path, day):
    table = KeyedTable(spark, f"{tmp_path}/t", ["id"], buckets=2, partition_by="dt")
    table.upsert(0, spark.createDataFrame([], "id bigint, dt date, ts int"), newest())
    assert table.read().count() == 0
    table.upsert(1, spark.sql(f"select 5L id, cast({'null' if day is None else repr(day)} as date) dt, 1 ts"), newest())
    table.upsert(2, spark.sql("select 6L id, date'2026-03-03' dt, 1 ts"), newest())
    assert [(r.id, r.dt and str(r.dt)) for r in table.read().orderBy("id").collect()] == [(5, day), (6, "2026-03-03")]
