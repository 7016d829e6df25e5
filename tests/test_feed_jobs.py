"""Replicas, landed messages and the resumed visit index on made-up messages."""

import datetime as dt
import json
import os
from shoplake.streaming.applog_jobs import device_dau_restart

TOPIC = "msg_partition int, msg_offset long, msg_time timestamp, value string"
START = dt.datetime(2026, 3, 15, 12)


def write_files(spark, folder, name, batches):
    """One file a batch, in order."""
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    for i, rows in enumerate(batches):
        path = f"{folder}/{name}.parquet/part-{i}.parquet"
        spark.createDataFrame(rows, TOPIC).toPandas().to_parquet(path, coerce_timestamps="us")
        os.utime(path, (i + 1, i + 1))


def change(offset, kind, ts, table="t", **data):
    return 0, offset, START, json.dumps({"database": "d", "table": table, "type": kind, "ts": ts, "data": data})


def test_late_visits_after_a_restart_add_nothing(spark, tmp_path):
    hour, newest = 3_600_000, 1_773_600_000_000

    def visit(offset, mid, ts, received):
        return 0, offset, received, json.dumps({"common": {"mid": mid}, "ts": ts})

    later = START + dt.timedelta(days=1)
    write_files(spark, str(tmp_path), "app_log", [[
        visit(1, "a", newest, START), visit(2, "a", newest - 200 * hour, START), visit(3, "a", newest + 1, later),
        visit(4, "b", newest - 72 * hour, later), visit(5, "c", newest - 72 * hour - 1, later), visit(6, "d", newest + 500 * hour, later),
        visit(7, "e", newest - 71 * hour, later)]])
    got = device_dau_restart(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert {(r.mid, r.ts) for r in got} == {("a", newest), ("a", newest - 200 * hour), ("b", newest - 72 * hour), ("d", newest + 500 * hour), ("e", newest - 71 * hour)}
    assert len(got) == 5
    everything = device_dau_restart(spark, str(tmp_path), f"{tmp_path}/all", stop_at="2020-01-01 00:00:00")
    assert {r.mid for r in everything.collect()} == set("abcde")  # nothing came before the stop, so nothing is late
