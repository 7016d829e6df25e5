"""Log jobs that write: exports, quarantine, loads and viewer counts. All log lines are made up."""

import datetime as dt
import json
import os
from collections import Counter
from urllib.parse import quote

from shoplake.operators import behavior
from shoplake.plans import logs
from shoplake.sources import sinks
from shoplake.sources.tables import read_table, read_table_stream
from shoplake.streaming.log_jobs import viewers_stream

LINES = "line string, src_file string"


def line(payload, ltype="1", name="n"):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return "\t".join(["2026-03-02 10:00:00", name, "10.0.0.1", "200", "1", "POST", "/", "ua", "-", f"enc=0&ltype={ltype}&log={quote(text)}"])


def watch(uid, ts, **value):
    return {"uid": uid, "ts": ts, "ip": "10.0.0.1", "value": {"optype": "start", "cid": "c", **value}}


ROWS = [(line(watch("a", "2026-03-02 23:59:59", wsize="5")), "x/behavior.20260302.log"), (line(watch("a", "1772409600")), "x/behavior.20260302.log"),
        (line(watch("b\r\nc", "2026-03-03 00:00:00")), "x/behavior.20260303.log"), (line("not json"), "x/behavior.20260303.log"),
        ("too\tshort", "x/behavior.20260303.log"), (line(watch("a", "soon")), "x/behavior.20260303.log")]


def folder_of(spark, path, rows=ROWS):
    spark.createDataFrame(rows, LINES).write.parquet(f"{path}/behavior_lines.parquet")
    spark.createDataFrame([(167772160, 167772170, "A")], "start_ip bigint, end_ip bigint, region string").write.parquet(f"{path}/ip_ranges.parquet")
    return str(path)


def test_export_files_hold_the_exported_rows(spark, tmp_path):
    folder, out = folder_of(spark, tmp_path), f"{tmp_path}/out"
    rows = [r.text for r in logs.behavior_log_export(spark, folder, out).collect()]
    plain = behavior.export_lines(behavior.flatten_events(behavior.payload_objects(behavior.decode_payloads(
        behavior.valid_log_lines(read_table(spark, folder, "behavior_lines"))))))
    assert Counter(rows) == Counter(r.text for r in plain.collect()) and len(rows) == 4
    for _ in range(2):  # a second run into the same folder leaves nothing of the first
        files = logs.behavior_log_export_files(spark, folder, out).collect()
        assert Counter(r.text for r in files) == Counter(t.replace("\r", "").replace("\n", "") for t in rows)
        assert len({r.file_name for r in files}) <= 3
        rejected = spark.read.parquet(f"{out}/outcomes").filter("not kept")
        assert Counter(r.reason for r in rejected.collect()) == {"field count": 1, "payload is not a JSON object": 1}


def test_rejected_lines_are_set_aside_once(spark, tmp_path):
    folder = folder_of(spark, tmp_path)
    reasons = {logs.valid_log_lines: {"field count": 1}, logs.extract_log_type: {"field count": 1},
               logs.watch_events: {"field count": 1, "payload is not a JSON object": 1}}
    for query, expected in reasons.items():
        out = f"{tmp_path}/{query.__name__}"
        query(spark, folder, out)
        query(spark, folder, out)
        rows = spark.read.parquet(f"{out}/quarantine").collect()
        assert Counter(r.reason for r in rows) == expected and {str(r.day) for r in rows} == {"2026-03-03"}


def test_loaded_days_are_replaced_alone(spark, tmp_path):
    lines, out = spark.createDataFrame(ROWS, LINES), str(tmp_path)
    logs.load_behavior_days(lines, f"{out}/table", f"{out}/quarantine")
    logs.load_behavior_days(lines.filter("src_file like '%0303%'").limit(1), f"{out}/table", f"{out}/quarantine")
    assert {str(r.dt): r["count"] for r in spark.read.parquet(f"{out}/table").groupBy("dt").count().collect()} == {"2026-03-02": 2, "2026-03-03": 1}


def test_viewers_and_preview(spark, tmp_path):
    folder = folder_of(spark, tmp_path)
    assert {tuple(r) for r in logs.daily_video_viewers(spark, folder).collect()} == {("20260302", 1), ("20260303", 1)}
    first = logs.preview_rows(spark, folder, 2).collect()
    assert [str(r.dt) for r in first] == ["2026-03-02"] * 2 and first[0].log_str <= first[1].log_str


def test_viewer_counts_do_not_depend_on_batches(spark, tmp_path):
    folder = folder_of(spark, tmp_path / "all")
    stream = tmp_path / "stream" / "behavior_lines.parquet"
    os.makedirs(stream)
    for i, row in enumerate([*ROWS, ROWS[0]]):
        spark.createDataFrame([row], LINES).toPandas().to_parquet(stream / f"part-{i}.parquet")
        os.utime(stream / f"part-{i}.parquet", (i + 1, i + 1))
    viewers_stream(read_table_stream(spark, str(tmp_path / "stream"), "behavior_lines", 1), read_table(spark, folder, "ip_ranges"), f"{tmp_path}/out")
    got = {(r.date, r.viewers) for r in sinks.read_snapshot(spark, f"{tmp_path}/out/table").collect()}
    assert got == {tuple(r) for r in logs.daily_video_viewers(spark, folder).collect()}
