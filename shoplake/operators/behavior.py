"""Behaviour-log operators: line validation, payload decoding, flattening and watch events.

A collector line holds ten tab-separated fields; the tenth is a form body
whose ``log`` parameter is URL-encoded JSON.  Every step is a column
expression, so a line is validated, decoded and flattened in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.json import member_text, object_variant
from shoplake.functions.net import ipv4_to_long
from shoplake.functions.rows import keep_where
from shoplake.functions.text import (field, from_first_brace, last_param,
                                     remove_line_feeds, strip_trailing_tabs, tab_fields,
                                     with_url_decoded)
from shoplake.functions.time import (date_from_yyyymmdd, parse_utc_datetime,
                                     utc_date_from_seconds, yyyymmdd)

FIELD_COUNT = 10
PAYLOAD_FIELD = 9
# Columns of the flattened export: top-level members, then members of ``value``.
TOP_LEVEL_FIELDS = ["imei", "ip", "lat", "lng", "macad", "model", "os", "ts", "uid", "unet", "ver"]
VALUE_FIELDS = ["cid", "cosid", "cpid", "optype", "stapos", "tms", "uid", "vdsize", "wid", "wsize"]
UNKNOWN_REGION = "unknown"
# Width of the address blocks used to bucket IP ranges: 2^16 addresses.
IP_BUCKET_BITS = 16


NO_OBJECT = "payload is not a JSON object"


def with_shape(lines: DataFrame) -> DataFrame:
    """Add ``_reason`` (why a line lacks the ten-field shape, null when it has it) and ``_body``.

    ``_body`` is the form body, the tenth field once trailing tabs are removed.
    """
    staged = lines.withColumn("_fields", tab_fields(strip_trailing_tabs(F.col("line"))))
    ok = (F.size("_fields") == FIELD_COUNT) & (field(F.col("_fields"), PAYLOAD_FIELD) != F.lit(""))
    empty_payload = (F.size(tab_fields(F.col("line"))) >= FIELD_COUNT) & (F.size("_fields") == FIELD_COUNT - 1)
    reason = (F.when(ok, F.lit(None).cast("string"))
              .when(empty_payload, F.lit("empty payload")).otherwise(F.lit("field count")))
    return (staged.withColumn("_reason", reason)
            .withColumn("_body", field(F.col("_fields"), PAYLOAD_FIELD)).drop("_fields"))


def valid_log_lines(lines: DataFrame) -> DataFrame:
    """Lines with exactly ten fields once trailing tabs are removed, the tenth non-empty."""
    return with_shape(lines).filter(F.col("_reason").isNull()).drop("_reason", "_body")


def rejected_log_lines(lines: DataFrame) -> DataFrame:
    return (with_shape(lines).filter(F.col("_reason").isNotNull())
            .withColumnRenamed("_reason", "reason").drop("_body"))


def payload_field(line: Column) -> Column:
    return field(tab_fields(strip_trailing_tabs(line)), PAYLOAD_FIELD)


def with_payload(df: DataFrame) -> DataFrame:
    """Add ``payload``: the last ``log`` parameter decoded, from its first ``{``; null if absent or not UTF-8."""
    staged = df.withColumn("_log_raw", last_param(payload_field(F.col("line")), "log"))
    staged = with_url_decoded(staged, "_log_raw", "_log")
    return staged.withColumn("payload", from_first_brace(F.col("_log"))).drop("_log_raw", "_log")


def decode_payloads(valid: DataFrame) -> DataFrame:
    """Each valid line with its payload: the decoded log text from its first ``{``."""
    return with_payload(valid).select("src_file", "line", "payload")


def log_types(valid: DataFrame) -> DataFrame:
    """Log type and raw log text of each valid line, with ``_ok`` false when either is not UTF-8."""
    staged = valid.withColumn("_body", payload_field(F.col("line")))
    staged = (staged.withColumn("_type_raw", last_param(F.col("_body"), "ltype"))
              .withColumn("_log_raw", last_param(F.col("_body"), "log")))
    staged = with_url_decoded(with_url_decoded(staged, "_type_raw", "_type"), "_log_raw", "_log")
    ok = ((F.col("_type_raw").isNull() | F.col("_type").isNotNull())
          & (F.col("_log_raw").isNull() | F.col("_log").isNotNull()))
    return staged.select("src_file", "line", F.coalesce(F.col("_type"), F.lit("")).alias("en_type"),
                         F.coalesce(F.col("_log"), F.lit("")).alias("log_str"), ok.alias("_ok"))


def extract_log_type(valid: DataFrame) -> DataFrame:
    return keep_where(log_types(valid), "_ok")


def rejected_log_types(valid: DataFrame) -> DataFrame:
    return (keep_where(log_types(valid).withColumn("_bad", ~F.col("_ok")), "_bad").drop("_ok")
            .withColumn("reason", F.lit("parameter is not UTF-8")))


def clean_user_names(valid: DataFrame) -> DataFrame:
    """User-name field (the second) with line feeds removed; everything else kept."""
    raw = field(tab_fields(F.col("line")), 1)
    return valid.select("src_file", raw.alias("raw_name"), remove_line_feeds(raw).alias("user_name"))


def payload_objects(decoded: DataFrame) -> DataFrame:
    """Decoded rows whose payload is one JSON object, parsed into ``_v``."""
    parsed = decoded.withColumn("_v", object_variant(F.col("payload")))
    return keep_where(parsed.withColumn("_has_v", F.col("_v").isNotNull()), "_has_v")


def rejected_payloads(lines: DataFrame) -> DataFrame:
    """Lines without the ten-field shape or without a JSON object as payload, with a reason."""
    decoded = decode_payloads(valid_log_lines(lines))
    bad = keep_where(decoded.withColumn("_bad", object_variant(F.col("payload")).isNull()), "_bad")
    return rejected_log_lines(lines).unionByName(bad.select("line", "src_file", F.lit(NO_OBJECT).alias("reason")))


def export_outcomes(lines: DataFrame) -> DataFrame:
    """What the text export makes of every line: its `text`, or the line with a `reason`. Each line is decoded once."""
    shaped = with_payload(with_shape(lines)).withColumn("_v", object_variant(F.col("payload")))
    reason = F.coalesce("_reason", F.when(F.col("_v").isNull(), F.lit(NO_OBJECT)))
    flat = export_lines(flatten_events(shaped.withColumn("_why", reason), keep=["line", "src_file", "_why"]), keep=["line", "src_file", "_why"])
    kept = F.col("_why").isNull()
    return flat.select(F.when(kept, F.col("text")).alias("text"), F.when(~kept, F.col("line")).alias("line"), "src_file", F.col("_why").alias("reason"))


def flatten_events(objects: DataFrame, top_level: list[str] | None = None,
                   value_fields: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """The configured members as nullable text columns; ``value.uid`` becomes ``value_uid``. Columns to ``keep`` come first."""
    top_level = TOP_LEVEL_FIELDS if top_level is None else top_level
    value_fields = VALUE_FIELDS if value_fields is None else value_fields
    v = F.col("_v")
    cols = [member_text(v, f"$.{name}").alias(name) for name in top_level]
    cols += [member_text(v, f"$.value.{name}").alias(f"value_{name}" if name in top_level else name)
             for name in value_fields]
    return objects.select(*(keep or []), *cols)


def export_lines(flat: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Tab-joined text of the flattened fields, ``null`` for a missing value, no trailing tab."""
    fields = [F.coalesce(F.col(c), F.lit("null")) for c in flat.columns if c not in (keep or [])]
    return flat.select(*(keep or []), F.concat_ws("\t", *fields).alias("text"))


def file_day(src_file: Column) -> Column:
    """Receive day written as ``yyyyMMdd`` in a log file's path."""
    return date_from_yyyymmdd(F.regexp_extract(src_file, r"([0-9]{8})", 1))


def ip_range_buckets(ip_ranges: DataFrame) -> DataFrame:
    """Address ranges with one row per /16 block they touch, for an equi-join on the block.

    A range spans at most 65,536 blocks, so the expansion is bounded by the
    address space, not by the data.
    """
    return ip_ranges.select(
        "start_ip", "end_ip", "region",
        F.explode(F.sequence(F.shiftright("start_ip", IP_BUCKET_BITS),
                             F.shiftright("end_ip", IP_BUCKET_BITS))).alias("_bucket"))


def locate_ips(df: DataFrame, ip: Column, ip_ranges: DataFrame) -> DataFrame:
    """Add ``region``: the range holding ``ip``, or ``unknown`` when malformed or in no range.

    An equi-join on the /16 block plus a range check, so each address meets
    only the few ranges of its own block rather than every range.
    """
    ranges = ip_range_buckets(ip_ranges).select(
        F.col("_bucket").alias("_rb"), F.col("start_ip").alias("_rs"), F.col("end_ip").alias("_re"),
        F.col("region").alias("_region"))
    keyed = df.withColumn("_ipn", ipv4_to_long(ip)).withColumn("_b", F.shiftright("_ipn", IP_BUCKET_BITS))
    cond = (F.col("_b") == F.col("_rb")) & (F.col("_rs") <= F.col("_ipn")) & (F.col("_ipn") <= F.col("_re"))
    joined = keyed.join(ranges, cond, "left")
    return (joined.withColumn("region", F.coalesce(F.col("_region"), F.lit(UNKNOWN_REGION)))
            .drop("_ipn", "_b", "_rb", "_rs", "_re", "_region"))


def ip_regions(objects: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Each distinct client IP text of the payloads with its region."""
    ips = objects.select(member_text(F.col("_v"), "$.ip").alias("ip")).filter(F.col("ip").isNotNull()).distinct()
    return locate_ips(ips, F.col("ip"), ip_ranges).select("ip", "region")


def watch_event_rows(objects: DataFrame) -> DataFrame:
    """Payload objects with a ``value`` object as (uid, cid, cpid, cosid, wsize, ts, date, ip).

    ``ts`` is epoch seconds: digits as they are, else a UTC date-time text;
    ``_ok`` is false when it is neither.
    """
    v = F.col("_v")
    value_member = F.try_variant_get(v, "$.value", "variant")
    has_value = F.coalesce(F.startswith(F.schema_of_variant(value_member), F.lit("OBJECT")), F.lit(False))
    ts_text = member_text(v, "$.ts")
    ts = F.when(ts_text.rlike(r"^[0-9]+\z"), ts_text.try_cast("bigint")).otherwise(
        F.unix_seconds(parse_utc_datetime(ts_text)))
    wsize_text = member_text(v, "$.value.wsize")
    return (objects.filter(has_value).select(
        member_text(v, "$.uid").alias("uid"), member_text(v, "$.value.cid").alias("cid"),
        member_text(v, "$.value.cpid").alias("cpid"), member_text(v, "$.value.cosid").alias("cosid"),
        F.when(wsize_text.rlike(r"^-?[0-9]+\z"), wsize_text.try_cast("bigint")).alias("wsize"),
        ts.alias("ts"), member_text(v, "$.ip").alias("ip"), "src_file", "line")
        .withColumn("_ok", F.col("ts").isNotNull())
        .withColumn("date", yyyymmdd(utc_date_from_seconds(F.col("ts")))))


def watch_events(objects: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Watch events with the region of the client IP."""
    rows = keep_where(watch_event_rows(objects), "_ok")
    located = locate_ips(rows, F.col("ip"), ip_ranges)
    return located.select("uid", "region", "cid", "cpid", "cosid", "wsize", "ts", "date")


def daily_viewers(events: DataFrame) -> DataFrame:
    """Distinct learners with a watch event per day (two-level aggregation, skew-safe)."""
    return events.select("date", "uid").distinct().groupBy("date").agg(F.count("uid").alias("viewers"))


def approx_daily_viewers(events: DataFrame, rsd: float = 0.008) -> DataFrame:
    return events.groupBy("date").agg(F.approx_count_distinct("uid", rsd).cast("double").alias("est_viewers"))


def watch_size_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Count and approximate 50th, 90th and 99th percentiles of watch size per day (rank error 1/accuracy)."""
    q = F.percentile_approx("wsize", [0.5, 0.9, 0.99], accuracy)
    return (events.filter(F.col("wsize").isNotNull()).groupBy("date")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("date", "n", *[F.col("_q")[i].cast("double").alias(name)
                                   for i, name in enumerate(["p50", "p90", "p99"])]))


def viewers_by_region(events: DataFrame) -> DataFrame:
    return events.select("date", "region", "uid").distinct().groupBy("date", "region").agg(F.count("uid").alias("viewers"))


def watch_size_by_course(events: DataFrame) -> DataFrame:
    """Events, distinct learners and total watch size per course and day."""
    per_learner = events.groupBy("date", "cosid", "uid").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("wsize").alias("_w"))
    return per_learner.groupBy("date", "cosid").agg(
        F.sum("_n").alias("events"), F.count("uid").alias("viewers"),
        F.coalesce(F.sum("_w"), F.lit(0)).cast("bigint").alias("total_wsize"))


def reject_summary(lines: DataFrame) -> DataFrame:
    """Per receive day: lines and the first failing check of each (shape, payload, JSON) or ok."""
    staged = with_payload(with_shape(lines))
    staged = staged.withColumn("_is_object", object_variant(F.col("payload")).isNotNull())
    reason = (F.when(F.col("_reason").isNotNull(), F.lit("bad_shape"))
              .when(F.col("payload").isNull(), F.lit("no_payload"))
              .when(~F.col("_is_object"), F.lit("not_json"))
              .otherwise(F.lit("ok")))
    tagged = staged.select(file_day(F.col("src_file")).alias("dt"), reason.alias("_r"))
    counts = [F.count(F.when(F.col("_r") == name, 1)).alias(name)
              for name in ["bad_shape", "no_payload", "not_json", "ok"]]
    return tagged.groupBy("dt").agg(F.count(F.lit(1)).alias("lines"), *counts)
