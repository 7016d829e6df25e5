"""Streaming jobs over inputs split into several files: batch agreement, restarts and replays."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplake.operators import applog
from shoplake.sources import sinks
from shoplake.sources.tables import read_table, read_table_stream
from shoplake.streaming.applog_jobs import first_visits_stream


def split_table(src_folder, name, parts, dest_folder, sort_key):
    """Copy a table into ``parts`` files ordered by ``sort_key``, as a stream would receive it."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet")).sort_by([(k, "ascending") for k in sort_key])
    out = os.path.join(dest_folder, f"{name}.parquet")
    os.makedirs(out)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
    return out


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="shoplake-test-")


def test_first_visits_never_repeat_across_batches(spark, sf_small, work):
    split_table(sf_small, "app_log", 4, work, ["msg_time"])
    stream = read_table_stream(spark, work, "app_log", max_files_per_trigger=1)
    first_visits_stream(stream, f"{work}/index", f"{work}/ck")
    got = spark.read.parquet(f"{work}/index")
    assert got.groupBy("mid", "dt").count().filter("count > 1").count() == 0
    expected = applog.daily_active_devices(applog.activity_rows(read_table(spark, sf_small, "app_log")))
    extra = got.select("mid", "dt").subtract(expected.select("mid", "dt"))
    assert extra.count() == 0
    assert got.count() == expected.count()


def test_first_visits_single_batch_equals_batch_query(spark, sf_small, work):
    split_table(sf_small, "app_log", 1, work, ["msg_time"])
    first_visits_stream(read_table_stream(spark, work, "app_log"), f"{work}/index", f"{work}/ck")
    got = spark.read.parquet(f"{work}/index").select("mid", "dt")
    expected = applog.daily_active_devices(applog.activity_rows(read_table(spark, sf_small, "app_log")))
    assert got.subtract(expected.select("mid", "dt")).count() == 0
    assert expected.select("mid", "dt").subtract(got).count() == 0


def test_day_partition_overwrite_leaves_other_days(spark, work):
    path = f"{work}/table"
    day1, day2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    sinks.overwrite_day_partitions(spark.createDataFrame([(day1, "a"), (day2, "b")], "dt date, v string"), path)
    sinks.overwrite_day_partitions(spark.createDataFrame([(day2, "c")], "dt date, v string"), path)
    sinks.overwrite_day_partitions(spark.createDataFrame([(day2, "c")], "dt date, v string"), path)
    got = sorted((r.dt, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(day1, "a"), (day2, "c")]


def test_snapshot_upsert_is_replay_safe(spark, work):
    path = f"{work}/keyed"
    first = spark.createDataFrame([(1, 10, "x"), (2, 10, "y")], "id bigint, ts bigint, v string")
    second = spark.createDataFrame([(1, 20, "z")], "id bigint, ts bigint, v string")
    order = [F.col("ts").desc()]
    sinks.upsert_snapshot(spark, path, 0, first, ["id"], order)
    sinks.upsert_snapshot(spark, path, 1, second, ["id"], order)
    sinks.upsert_snapshot(spark, path, 1, second, ["id"], order)
    got = sorted(tuple(r) for r in sinks.read_snapshot(spark, path).collect())
    assert got == [(1, 20, "z"), (2, 10, "y")]


def test_visits_up_to_three_days_late_are_kept(spark, work):
    hours = [200, 400, 400 - 71]  # the last visit is 71 hours older than the newest
    os.makedirs(f"{work}/app_log.parquet")
    for i, hour in enumerate(hours):
        rows = [(0, i, dt.datetime(2026, 3, 20), '{"common":{"mid":"m%d"},"ts":%d}' % (i, hour * 3600000 + 1))]
        spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_time timestamp, value string").toPandas() \
            .to_parquet(f"{work}/app_log.parquet/part-{i}.parquet", coerce_timestamps="us")
        os.utime(f"{work}/app_log.parquet/part-{i}.parquet", (i + 1, i + 1))
    first_visits_stream(read_table_stream(spark, work, "app_log", max_files_per_trigger=1), f"{work}/index", f"{work}/ck")
    assert {r.mid for r in spark.read.parquet(f"{work}/index").collect()} == {"m0", "m1", "m2"}


def order_change(offset, order_id, created, total):
    return offset, ('{"database":"shopdb","table":"order_info","type":"insert","ts":%d,"data":{"id":%d,"user_id":1,"order_status":"1001",'
                    '"create_time":"%s","operate_time":"%s","final_total_amount":%s}}' % (offset, order_id, created, created, total))


def line_change(offset, line_id, order_id, created):
    return offset, ('{"database":"shopdb","table":"order_detail","type":"insert","ts":%d,"data":{"id":%d,"order_id":%d,"sku_id":1,'
                    '"order_price":5.00,"sku_num":1,"create_time":"%s"}}' % (offset, line_id, order_id, created))


def change_files(spark, folder, batches):
    """One file per batch of made-up changes, in order."""
    os.makedirs(f"{folder}/binlog_events.parquet")
    for i, changes in enumerate(batches):
        rows = [(0, offset, dt.datetime(2026, 3, 2, 0, i), value) for offset, value in changes]
        path = f"{folder}/binlog_events.parquet/part-{i}.parquet"
        spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_time timestamp, value string").toPandas() \
            .to_parquet(path, coerce_timestamps="us")
        os.utime(path, (i + 1, i + 1))
    return read_table_stream(spark, folder, "binlog_events", max_files_per_trigger=1)
