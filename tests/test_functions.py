"""Column helpers on small hand-built rows, odd cases included."""

import datetime as dt

from pyspark.sql import functions as F

from shoplake.functions.json import is_json_object
from shoplake.functions.text import last_param, url_decode_utf8
from shoplake.functions.time import parse_utc_datetime, utc_date_from_millis, utc_hour_text


def one(spark, expr_fn, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_json_object_check(spark):
    values = ["{}", ' {"a":1} ', '{"a":1}\n', "nope", "null", "[1]", "", None, '{"a":', '{"a":1} x',
              '{"a":1}]x', '{"a":1}}', '{"a":1},{"b":2}', "{'a':1}", "5"]
    got = one(spark, is_json_object, values)
    assert got == [True, True, True] + [False] * 12


def test_url_decoding(spark):
    values = ["%7B%22a%22%3A%225%zz+b%22%7D", "x%26y%3Dz", "%FF%FE", "caf%C3%A9", "%EF%BF%BD", "100%", "%%41"]
    got = one(spark, url_decode_utf8, values)
    assert got == ['{"a":"5zz b"}', "x&y=z", None, "café", "�", "100", "A"]


def test_last_parameter_wins_and_values_split_before_decoding(spark):
    values = [("ltype=a&ltype=b&log=x%26y%3Dz",), ("enc=0",), ("log",), ("log=a=b",), ("logx=1&ltype=t",),
              ("log=1&log&ltype=",)]
    df = spark.createDataFrame(values, "v string")
    rows = df.select(last_param(F.col("v"), "ltype"), url_decode_utf8(last_param(F.col("v"), "log"))).collect()
    assert [tuple(r) for r in rows] == [("b", "x&y=z"), (None, None), (None, ""), (None, "a=b"), ("t", None),
                                        ("", "")]


def test_time_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        got = one(spark, utc_date_from_millis, [1704126600000], "v long")
        assert got == [dt.date(2024, 1, 1)]
        df = spark.createDataFrame([("2026-03-02 23:30:00",)], "v string")
        row = df.select(F.unix_seconds(parse_utc_datetime(F.col("v"))),
                        utc_hour_text(parse_utc_datetime(F.col("v")))).first()
        assert tuple(row) == (1772494200, "23")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
