"""App-log operators: valid records, device activity, daily active devices and routing.

App records arrive as JSON text on a topic.  Replays repeat a (partition,
offset) position and are identical copies; resends repeat a value at a new
offset.  Operators that count messages first keep one row per position;
operators that only look at distinct devices skip that shuffle, since copies
cannot change a minimum or a distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.json import member_integer, member_text, object_variant
from shoplake.functions.rows import keep_where
from shoplake.functions.time import utc_date_from_millis
from shoplake.sources.topics import POSITION, TOPIC_COLUMNS, distinct_positions

START_TOPIC = "app_start"
EVENT_TOPIC = "app_event"


def json_reject_reason(value: Column) -> Column:
    """Why a message is not one JSON object, or null when it is."""
    return (F.when(value.isNull(), F.lit("null value"))
            .when(F.trim(value, F.lit(" \t\n\r")) == F.lit(""), F.lit("empty value"))
            .when(object_variant(value).isNull(), F.lit("not one JSON object")))


def valid_json_records(app_log: DataFrame) -> DataFrame:
    """Messages whose value is exactly one JSON object, all columns unchanged, copies kept."""
    return app_log.filter(object_variant(F.col("value")).isNotNull())


def rejected_json_records(app_log: DataFrame) -> DataFrame:
    """The complement of ``valid_json_records`` with a ``reason`` column."""
    return (app_log.withColumn("reason", json_reject_reason(F.col("value")))
            .filter(F.col("reason").isNotNull()))


def _parsed(app_log: DataFrame) -> DataFrame:
    parsed = app_log.select(*TOPIC_COLUMNS, object_variant(F.col("value")).alias("_v"))
    return keep_where(parsed.withColumn("_has_v", F.col("_v").isNotNull()), "_has_v")


def is_start_record(v: Column) -> Column:
    """A record with a ``start`` member that is neither null nor the empty string."""
    return F.coalesce(F.length(member_text(v, "$.start")) > 0, F.lit(False))


def activity_rows(app_log: DataFrame, **members: Column) -> DataFrame:
    """Usable records as (position, msg_time, mid, ts, dt, is_start), copies not yet removed.

    Usable: ``common`` is an object with a non-null ``mid`` and ``ts`` is a JSON
    integer or digits-only text, read as epoch milliseconds. ``members`` adds
    columns computed from the parsed record ``_v``.
    """
    return (_parsed(app_log)
            .select(*POSITION, "msg_time",
                    member_text(F.col("_v"), "$.common.mid").alias("mid"),
                    member_integer(F.col("_v"), "$.ts").alias("ts"),
                    is_start_record(F.col("_v")).alias("is_start"),
                    *(column.alias(name) for name, column in members.items()))
            .filter(F.col("mid").isNotNull() & F.col("ts").isNotNull())
            .withColumn("dt", utc_date_from_millis(F.col("ts"))))


def activity_keys(app_log: DataFrame) -> DataFrame:
    """Device id, event time (epoch ms) and UTC day of every usable record, one row per position."""
    return distinct_positions(activity_rows(app_log)).select(*POSITION, "mid", "ts", "dt")


def daily_active_devices(rows: DataFrame) -> DataFrame:
    """One row per (mid, dt) with the earliest ts; partial aggregation absorbs heavy devices."""
    return rows.groupBy("mid", "dt").agg(F.min("ts").alias("ts"))


def dau_by_day(active: DataFrame) -> DataFrame:
    """Devices per day from the (mid, dt) rows of ``daily_active_devices``."""
    return active.groupBy("dt").agg(F.count(F.lit(1)).alias("devices"))


def dau_total_lookup(active: DataFrame, day: Column) -> DataFrame:
    """The dashboard's total for one day: exactly one row, 0 for a day without activity."""
    total = active.filter(F.col("dt") == day).agg(F.count(F.lit(1)).alias("n"))
    return total.select(F.lit("dau").alias("id"), F.lit("add").alias("name"),
                        F.col("n").cast("string").alias("value"))


def approx_daily_active_devices(rows: DataFrame, rsd: float = 0.008) -> DataFrame:
    """HyperLogLog++ estimate of devices per day; one sketch per day and task.

    ``rsd`` 0.008 gives 2^15 registers (0.57% standard error), so a 2% error
    is over three standard errors away, while the sketch stays small enough
    for generated code.
    """
    return rows.groupBy("dt").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("est_devices"))


def heavy_devices_per_day(keys: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Devices sending at least ``min_share`` of a day's records, with their record counts.

    Counts per (dt, mid) are combined map-side before the shuffle, so a device
    with a third of all records costs one partial row per task.  Day totals are
    a row per day; adaptive execution broadcasts them once their measured size
    is small and falls back to a shuffle join otherwise.
    """
    per_device = keys.groupBy("dt", "mid").agg(F.count(F.lit(1)).alias("n"))
    per_day = keys.groupBy("dt").agg(F.count(F.lit(1)).alias("day_n"))
    return (per_device.join(per_day, "dt")
            .filter(F.col("n") >= F.col("day_n") * F.lit(min_share))
            .select("dt", "mid", F.col("n").cast("double").alias("est_records")))


def daily_app_starts(app_log: DataFrame) -> DataFrame:
    """Start records (distinct positions) and distinct starting devices per day."""
    starts = distinct_positions(activity_rows(app_log).filter("is_start"))
    per_device = starts.groupBy("dt", "mid").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("dt").agg(F.sum("n").alias("starts"), F.count(F.lit(1)).alias("devices"))


def route_app_logs(app_log: DataFrame, start_topic: str = START_TOPIC,
                   event_topic: str = EVENT_TOPIC, dedup: bool = True) -> DataFrame:
    """Each JSON-object record once, with the topic it belongs to and its value unchanged."""
    routed = (_parsed(app_log)
              .select(*POSITION, "msg_time", "value",
                      F.when(is_start_record(F.col("_v")), F.lit(start_topic))
                      .otherwise(F.lit(event_topic)).alias("topic")))
    return distinct_positions(routed) if dedup else routed


def late_event_profile(rows: DataFrame) -> DataFrame:
    """Per event day: records, how many arrived over 1 h, 24 h and 72 h late, early ones and the worst delay."""
    delay = F.unix_millis("msg_time") - F.col("ts")
    hour = 3_600_000

    def over(ms: int) -> Column:
        return F.count(F.when(F.col("delay") > ms, 1))

    return (rows.withColumn("delay", delay).groupBy("dt").agg(
        F.count(F.lit(1)).alias("records"), over(hour).alias("late_1h"),
        over(24 * hour).alias("late_24h"), over(72 * hour).alias("late_72h"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("ahead"),
        F.max("delay").alias("max_delay_ms")))


def next_day_device_retention(active: DataFrame) -> DataFrame:
    """Devices active per day and how many of them are active again the next day.

    One shuffle by device; each device's days are ordered and compared with the
    next one, so no pair of rows is formed beyond neighbours.
    """

    by_device = Window.partitionBy("mid").orderBy("dt")
    flagged = active.withColumn(
        "returned", F.coalesce(F.lead("dt").over(by_device) == F.date_add("dt", 1), F.lit(False)))
    return flagged.groupBy("dt").agg(
        F.count(F.lit(1)).alias("active"), F.count(F.when(F.col("returned"), 1)).alias("returned"))


SESSION_GAP_MS = 30 * 60_000
_BLOCK_MS = 3_600_000


def device_sessions(app_log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Visits of each device: runs of records no more than ``gap_ms`` apart, with their page views and entry page.

    A device may send a third of all records, so runs are first found within each
    hour of a device. Only these partial visits, a few a device and hour, are then
    joined across hours.
    """
    page = member_text(F.col("_v"), "$.page.page_id")
    rows = distinct_positions(activity_rows(app_log, page_id=page)).select("mid", "ts", "page_id")
    in_hour = Window.partitionBy("mid", "_hour").orderBy("ts")
    rows = (rows.withColumn("_hour", F.floor(F.col("ts") / _BLOCK_MS))
            .withColumn("_starts", F.coalesce(F.col("ts") - F.lag("ts").over(in_hour) > gap_ms, F.lit(False)).cast("int"))
            .withColumn("_run", F.sum("_starts").over(in_hour)))
    view = F.when(F.col("page_id").isNotNull(), F.struct("ts", "page_id"))
    parts = rows.groupBy("mid", "_hour", "_run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("records"),
        F.count("page_id").alias("page_views"), F.min(view).alias("_entry"))
    by_device = Window.partitionBy("mid").orderBy("start_ts")
    parts = (parts.withColumn("_starts", F.coalesce(F.col("start_ts") - F.lag("end_ts").over(by_device) > gap_ms, F.lit(False)).cast("int"))
             .withColumn("_visit", F.sum("_starts").over(by_device)))
    return (parts.groupBy("mid", "_visit")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("records").alias("records"),
                 F.sum("page_views").alias("page_views"), F.min("_entry").alias("_entry"))
            .select("mid", "start_ts", "end_ts", "records", "page_views", F.col("_entry.page_id").alias("entry_page")))


def sku_exposures(app_log: DataFrame) -> DataFrame:
    """How often each item was shown per day, and on how many devices.

    Counts the elements of ``displays`` that name a SKU by digits. They are first
    counted per device, so one busy device costs a row per task.
    """
    shown = activity_rows(app_log, displays=F.try_variant_get(F.col("_v"), "$.displays", "array<variant>"))
    shown = shown.select(*POSITION, "mid", "dt", F.posexplode("displays").alias("place", "display"))
    item = member_text(F.col("display"), "$.item")
    shown = (shown.filter((member_text(F.col("display"), "$.item_type") == "sku_id") & item.rlike(r"^[0-9]+\z"))
             .select(*POSITION, "mid", "dt", "place", item.try_cast("bigint").alias("sku_id"))
             .filter("sku_id is not null").dropDuplicates([*POSITION, "place"]))
    return (shown.groupBy("dt", "sku_id", "mid").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("dt", "sku_id").agg(F.sum("n").alias("exposures"), F.count(F.lit(1)).alias("devices")))


def message_counts(topic_dump: DataFrame, source: str) -> DataFrame:
    """Rows, distinct positions and distinct non-null values of one topic dump."""
    return topic_dump.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("msg_partition", "msg_offset").alias("positions"),
        F.count_distinct("value").alias("distinct_values"),
    ).select(F.lit(source).alias("source"), "total_rows", "positions", "distinct_values")
