"""Sessions, user history, reconciliation, baskets and exposures on made-up rows with known results."""

import datetime as dt
import json
from decimal import Decimal

from shoplake.operators import applog, dimensions, orders

TOPIC = "msg_partition int, msg_offset long, msg_time timestamp, value string"
DETAILS = "id long, order_id long, sku_id long, order_price decimal(18,2), sku_num long, create_time timestamp"
NOON = dt.datetime(2026, 3, 2, 12)


def app_log(spark, records):
    rows = [(0, i, NOON, json.dumps(r) if isinstance(r, dict) else r) for i, r in enumerate(records)]
    return spark.createDataFrame([*rows, rows[0]], TOPIC)  # the first message comes twice


def record(mid, minute, page=None, **more):
    return {"common": {"mid": mid}, "ts": minute * 60_000, "page": {"page_id": page} if page else {}} | more


def test_sessions_end_after_more_than_the_gap(spark):
    log = app_log(spark, [
        record("a", 1430, "home"), record("a", 1460, "list"), record("a", 1490), record("a", 1520, "item"),  # half an hour apart, past midnight
        {**record("a", 1550), "ts": 1550 * 60_000 + 1}, record("a", 1620, "z"), record("a", 1620, "b"),
        record("b", 3), record("A", 4), "nope", {"ts": 5}])
    got = {tuple(r) for r in applog.device_sessions(log).collect()}
    minute = 60_000
    assert got == {("a", 1430 * minute, 1520 * minute, 4, 3, "home"), ("a", 1550 * minute + 1, 1550 * minute + 1, 1, 0, None),
                   ("a", 1620 * minute, 1620 * minute, 2, 2, "b"), ("b", 3 * minute, 3 * minute, 1, 0, None), ("A", 4 * minute, 4 * minute, 1, 0, None)}
    assert applog.device_sessions(log, gap_ms=2 * 3_600_000).filter("mid = 'a'").count() == 1
    assert applog.device_sessions(log.limit(0)).count() == 0


def test_user_states_form_periods(spark):
    versions = [(1, 10, "x", None), (2, 20, "x", None), (3, 30, None, None), (4, 30, "y", None), (5, 40, None, None), (6, 50, None, None), (7, 60, "x", None), (8, None, "q", None)]
    rows = spark.createDataFrame([(o, ts, 1, a, b) for o, ts, a, b in versions] + [(9, 5, 2, None, None)], "msg_offset long, ts long, id long, a string, b date")
    got = [(r.id, r.a, r.valid_from.timestamp(), r.valid_to and r.valid_to.timestamp(), r.is_current)
           for r in dimensions.state_periods(rows, "id", ["a", "b"]).orderBy("id", "valid_from").collect()]
    assert got == [(1, "x", 10, 30, False), (1, "y", 30, 40, False), (1, None, 40, 60, False), (1, "x", 60, None, True), (2, None, 5, None, True)]


def test_orders_and_lines_are_reconciled(spark):
    totals = spark.createDataFrame([(1, Decimal("10.00")), (2, Decimal("10.01")), (3, None), (4, Decimal("0.00")), (5, None)], "id long, original_total_amount decimal(18,2)")
    lines = spark.createDataFrame([(1, 1, 1, Decimal("2.50"), 4, NOON), (2, 2, 1, Decimal("5.00"), 2, NOON), (3, 2, 1, None, 2, NOON), (4, 9, 1, Decimal("1.00"), 1, NOON),
                                   (5, None, 1, Decimal("1.00"), 1, NOON), (6, 5, 1, None, None, NOON)], DETAILS)
    got = {r.order_id: (r.order_total, r.lines, r.line_total, r.status) for r in orders.reconcile_lines(totals, lines).collect()}
    ten, nothing = Decimal("10.00"), Decimal("0.00")
    assert got == {1: (ten, 1, ten, "ok"), 2: (Decimal("10.01"), 2, ten, "mismatch"), 3: (None, 0, nothing, "no_lines"),
                   4: (nothing, 0, nothing, "no_lines"), 5: (None, 1, nothing, "mismatch"), 9: (None, 1, Decimal("1.00"), "no_order")}


def test_pairs_of_products_count_orders_not_lines(spark):
    held = [(1, 7), (1, 8), (1, 7), (2, 7), (2, 8), (2, 9), (3, 7), (4, 9), (5, None), (None, 7)]
    got = {tuple(r) for r in orders.products_bought_together(spark.createDataFrame(held, "order_id long, spu_id long")).collect()}
    assert got == {(7, 8, 2, 3, 2, 2 * 4 / 6), (7, 9, 1, 3, 2, 1 * 4 / 6), (8, 9, 1, 2, 2, 1 * 4 / 4)}
    assert orders.products_bought_together(spark.createDataFrame([], "order_id long, spu_id long")).count() == 0


def test_shown_and_sold_items(spark):
    def shown(*items):
        return [{"item": item, "item_type": kind} for item, kind in items]

    log = app_log(spark, [record("a", 1, displays=shown((5, "sku_id"), ("5", "sku_id"), ("5x", "sku_id"), (6, "spu_id"))), record("b", 2, displays=shown(("5", "sku_id"))),
                          record("b", 1500, displays=shown(("5", "sku_id"), ("9" * 30, "sku_id"), (None, "sku_id"))), record("b", 3, displays={"item": 5})])
    assert {(str(r.dt), *tuple(r)[1:]) for r in applog.sku_exposures(log).collect()} == {("1970-01-01", 5, 3, 2), ("1970-01-02", 5, 1, 1)}
    lines = spark.createDataFrame([(1, 1, 5, None, 2, NOON), (2, 1, 5, None, None, NOON), (3, 1, None, None, 1, NOON), (4, 1, 5, None, 1, None)], DETAILS)
    assert [(str(r.dt), *tuple(r)[1:]) for r in orders.daily_sku_sales(lines).collect()] == [("2026-03-02", 5, 2, 2)]
