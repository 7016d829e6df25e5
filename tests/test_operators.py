"""Operators on small hand-built inputs, checked against brute-force expectations."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shoplake.operators import activity, applog, behavior, cdc, orders


def topic(spark, values):
    rows = [(0, i, dt.datetime(2026, 3, 2, 0, 0, i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, msg_time timestamp, value string")


def test_valid_log_lines_shapes(spark):
    ten = "\t".join(["f%d" % i for i in range(9)] + ["enc=0"])
    lines = [ten, ten + "\t\t", "\t".join([""] + ["x"] * 8 + ["p"]), "\t".join(["x"] * 9),
             "\t".join(["x"] * 11), "\t".join(["x"] * 9) + "\t"]
    df = spark.createDataFrame([(line, "a/behavior.20260302.log") for line in lines], "line string, src_file string")
    kept = [r.line for r in behavior.valid_log_lines(df).collect()]
    assert kept == lines[:3]
    reasons = sorted(r.reason for r in behavior.rejected_log_lines(df).collect())
    assert reasons == ["empty payload", "field count", "field count"]


def test_routing_start_member(spark):
    # Made-up app records for the test.
    values = ['{"start":{}}', '{"start":""}', '{"start":null}', '{"page":1}', '{"start":{"entry":"x"}}', "nope"]
    routed = applog.route_app_logs(topic(spark, values)).orderBy("msg_offset").collect()
    assert [r.topic for r in routed] == ["app_start", "app_event", "app_event", "app_event", "app_start"]


def test_activity_keys_and_replays(spark):
    values = ['{"common":{"mid":"m1"},"ts":1704126600000}', '{"common":{"mid":"M1"},"ts":"1704126600001"}',
              '{"commonon":{"mid":"m2"},"ts":1}', '{"common":{"mid":"m3"},"ts":"12a"}', '{"common":{},"ts":5}']
    df = topic(spark, values)
    df = df.unionByName(df.filter("msg_offset = 0"))
    keys = applog.activity_keys(df).orderBy("msg_offset").collect()
    assert [(r.mid, r.ts, r.dt) for r in keys] == [("m1", 1704126600000, dt.date(2024, 1, 1)),
                                                   ("M1", 1704126600001, dt.date(2024, 1, 1))]


def test_maxwell_routing(spark):
    # Made-up change envelopes for the test.
    env = [{"database": "shopdb", "table": "order_info", "type": "bootstrap-insert", "ts": 1, "data": {"id": 7}},
           {"database": "shopdb", "table": "order_info", "type": "bootstrap-start", "ts": 1, "data": {}},
           {"database": "shopdb", "table": "order_info", "type": "update", "ts": 1, "data": {}},
           {"database": "shopdb", "table": "user_info", "type": "insert", "ts": 1, "data": {"id": 1}},
           {"database": "shopdb", "table": "order_detail", "type": "delete", "ts": 1, "data": {"id": "9"}}]
    df = topic(spark, [json.dumps(e) for e in env])
    rows = cdc.route_rows(cdc.envelopes(df)).orderBy("msg_offset").collect()
    assert [(r.topic, r.msg_key, r.op) for r in rows] == [("ODS_T_ORDER_INFO", "order_info_7", "bootstrap-insert"),
                                                          ("ODS_T_ORDER_DETAIL", "order_detail_9", "delete")]


def test_canal_explode_counts(spark):
    values = ['{"table":"t","type":"INSERT","data":[{"id":"1"},{"id":"2"}]}', '{"table":"t","data":[]}',
              '{"table":"t","data":null}', '{"data":[{"id":"3"}]}']
    rows = cdc.explode_batches(cdc.batch_messages(topic(spark, values))).collect()
    assert sorted((r.msg_offset, r.pos, r.msg_key) for r in rows) == [(0, 0, "t_1"), (0, 1, "t_2")]


def _versions(spark, rows):
    schema = ("msg_partition int, msg_offset bigint, msg_time timestamp, ts bigint, id bigint, province_id bigint, "
              "order_status string, user_id bigint, final_total_amount decimal(18,2), "
              "benefit_reduce_amount decimal(18,2), original_total_amount decimal(18,2), feight_fee decimal(18,2), "
              "expire_time timestamp, create_time timestamp, operate_time timestamp")
    return spark.createDataFrame(rows, schema)


def test_latest_version_and_first_order(spark):
    t = dt.datetime(2026, 3, 2, 10, 0)
    rows = [(0, 0, t, 1, 2, 1, "1001", 5, None, None, None, None, None, t, None),
            (0, 1, t, 2, 2, 1, "1002", 5, None, None, None, None, None, t, dt.datetime(2026, 3, 2, 11)),
            (0, 2, t, 3, 2, 1, "1003", 5, None, None, None, None, None, t, dt.datetime(2026, 3, 2, 10)),
            (0, 3, t, 1, 1, 1, "1001", 5, None, None, None, None, None, t, None),
            (0, 4, t, 1, 3, 1, "1001", None, None, None, None, None, None, t, None)]
    latest = orders.latest_orders(_versions(spark, rows))
    assert {r.id: r.order_status for r in latest.collect()} == {1: "1001", 2: "1002", 3: "1001"}
    flags = {r.id: r.if_first_order for r in orders.flag_first_orders(latest).collect()}
    assert flags == {1: "1", 2: "0", 3: None}


def test_allocation_adds_up(spark):
    o = spark.createDataFrame([(1, "100.00"), (2, "10.00"), (3, "5.00")], "id bigint, t string").select(
        "id", F.col("t").cast("decimal(18,2)").alias("final_total_amount"))
    d = spark.createDataFrame([(11, 1, "1.00", 1), (12, 1, "1.00", 1), (13, 1, "1.00", 1),
                               (21, 2, "0.00", 1), (22, 2, "0.00", 2), (31, 3, "3.00", 1)],
                              "id bigint, order_id bigint, p string, sku_num bigint").select(
        "id", "order_id", F.col("p").cast("decimal(18,2)").alias("order_price"), "sku_num")
    got = {r.order_detail_id: float(r.final_detail_amount) for r in orders.allocate_amounts(o, d).collect()}
    assert got == {11: 33.33, 12: 33.33, 13: 33.34, 21: 0.0, 22: 10.0, 31: 5.0}


def test_ip_ranges_inclusive_ends(spark):
    ranges = spark.createDataFrame([(167772160, 167772170, "A"), (167837696, 167903231, "B")],
                                   "start_ip bigint, end_ip bigint, region string")
    ips = spark.createDataFrame([("10.0.0.0",), ("10.0.0.10",), ("10.0.0.11",), ("10.1.255.255",), ("x",), (None,)],
                                "ip string")
    got = [r.region for r in behavior.locate_ips(ips, F.col("ip"), ranges).orderBy("ip").collect()]
    assert sorted(got) == sorted(["A", "A", "unknown", "B", "unknown", "unknown"])


def test_activity_parsing_and_dedup(spark):
    base = ["u1", "name", "nick", "30", "2", "c", "d", "os", "1.0", "10000001234", "e", "3", "40", "99", "k", "ch",
            "1772430904"]
    lines = ["\t".join(base), "\t".join(base[:12] + ["41"] + base[13:]), "\t".join(base[:3] + ["n/a"] + base[4:]),
             "\t".join(base[:16]), "\t".join(base + [""])]
    df = spark.createDataFrame([(line, "activity/20260302/part-0.log") for line in lines], "line string, src_file string")
    parsed = activity.parse_activity_lines(df)
    assert parsed.count() == 2
    assert [tuple(r) for r in activity.repeated_events(parsed).collect()] == [("u1", "k", 1772430904, 2)]
    archived = activity.archive_rows(parsed).collect()
    assert len(archived) == 1 and archived[0].phone == "100****1234" and archived[0].dt == dt.date(2026, 3, 2)


def test_line_amounts_are_cut_to_whole_cents(spark):
    order = spark.createDataFrame([(1, 0.01)], "id bigint, final double").select("id", F.col("final").cast("decimal(18,2)").alias("final_total_amount"))
    lines = (spark.createDataFrame([(1, 1, 50000.00, 1), (2, 1, 0.01, 1)], "id bigint, order_id bigint, price double, sku_num bigint")
             .select("id", "order_id", F.col("price").cast("decimal(18,2)").alias("order_price"), "sku_num"))
    got = {r.order_detail_id: str(r.final_detail_amount) for r in orders.allocate_amounts(order, lines).collect()}
    assert got == {1: "0.00", 2: "0.01"}


def test_device_times_beyond_any_date_do_not_stop_the_job(spark):
    records = ['{"common":{"mid":"m"},"ts":%d}' % ts for ts in (1772409600000, 1772409600000000000)]
    days = [r.dt for r in applog.activity_keys(topic(spark, records)).collect()]
    assert dt.date(2026, 3, 2) in days
