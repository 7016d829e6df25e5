"""Lookups of SKUs, provinces and users as of a change, on made-up changes with known results."""

import datetime as dt
import json
import os
from decimal import Decimal

from shoplake.operators import cdc, dimensions, orders
from shoplake.plans import warehouse

TOPIC = "msg_partition int, msg_offset bigint, msg_time timestamp, value string"
NOON = "2026-03-02 12:00:00"

CHANGES = [
    (10, "base_category3", {"id": 1, "name": "phones"}), (10, "base_trademark", {"tm_id": 2, "tm_name": "old brand"}), (10, "spu_info", {"id": 3, "spu_name": "phone X"}),
    (20, "sku_info", {"id": 5, "spu_id": 3, "price": 9.5, "tm_id": 2, "category3_id": 1}), (20, "sku_info", {"id": 6, "spu_id": 99, "tm_id": 2, "category3_id": None}),
    (20, "base_province", {"id": 7, "name": "north", "area_code": "07"}), (20, "user_info", {"id": 8, "birthday": "2010-01-01", "gender": "M"}),
    (30, "order_info", {"id": 1, "user_id": 8, "province_id": 7, "create_time": NOON, "final_total_amount": 19, "original_total_amount": 19}),
    (30, "order_detail", {"id": 1, "order_id": 1, "sku_id": 5, "order_price": 9.5, "sku_num": 2, "create_time": NOON}),
    (30, "order_detail", {"id": 2, "order_id": 1, "sku_id": 404, "order_price": 0, "sku_num": 1, "create_time": NOON}),
    (40, "base_trademark", {"tm_id": 2, "tm_name": "new brand"}), (40, "base_province", {"id": 7, "name": "south", "area_code": "70"}),
    (50, "order_info", {"id": 2, "user_id": 404, "province_id": 7, "create_time": NOON, "final_total_amount": 1}),
]


def messages():
    return [(0, i, dt.datetime(2026, 3, 2), json.dumps({"database": "shopdb", "table": table, "type": "insert", "ts": ts, "data": data}))
            for i, (ts, table, data) in enumerate(CHANGES)]


def test_names_are_those_of_the_time_of_the_change(spark):
    env = cdc.envelopes(spark.createDataFrame(messages(), TOPIC))
    skus = {r.id: (r.category3_name, r.spu_name, r.tm_name) for r in dimensions.enriched_sku_rows(env).collect()}
    assert skus == {5: ("phones", "phone X", "old brand"), 6: (None, None, "old brand")}
    found = {r.id: (r.province_name, r.province_area_code, r.user_age_group, r.user_gender)
             for r in orders.enriched_orders(orders.latest_orders(orders.order_versions(env)), env).collect()}
    assert found == {1: ("north", "07", "20-", "man"), 2: ("south", "70", None, None)}
    lines = {r.id: (r.spu_id, r.tm_name) for r in orders.enriched_details(orders.current_details(orders.detail_versions(env)), env).collect()}
    assert lines == {1: (3, "old brand"), 2: (None, None)}


def test_restated_table_and_product_totals(spark, tmp_path):
    spark.createDataFrame(messages(), TOPIC).write.parquet(f"{tmp_path}/binlog_events.parquet")
    wide = warehouse.order_wide_restated(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert {(r.order_detail_id, r.tm_name, r.province_name) for r in wide} == {(1, "new brand", "south"), (2, None, "south")}
    assert "dt=2026-03-02" in os.listdir(f"{tmp_path}/out/wide")
    assert {tuple(r) for r in warehouse.spu_amount(spark, str(tmp_path)).collect()} == {(3, "phone X", Decimal("19.00")), (None, None, Decimal("0.00"))}
