"""Activity-log operators: 17-field lines into typed rows, phone masking and repeated events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.people import mask_phone_fixed, mask_phone_pattern
from shoplake.functions.text import field, tab_fields
from shoplake.functions.time import utc_date_from_seconds

# The 17 fields of an activity line, in order, with their types.
FIELDS = [("uid", "string"), ("user_name", "string"), ("nickname", "string"), ("age", "int"),
          ("level", "int"), ("city", "string"), ("device", "string"), ("os", "string"),
          ("app_ver", "string"), ("phone", "string"), ("email", "string"), ("page", "int"),
          ("duration", "int"), ("item_id", "bigint"), ("event_key", "string"), ("channel", "string"),
          ("event_time", "bigint")]
EVENT_KEY = ["uid", "event_key", "event_time"]


def _typed(text: Column, kind: str) -> Column:
    if kind == "string":
        return text
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast(kind))


def typed_fields(lines: DataFrame) -> DataFrame:
    """Every line split into its typed fields, with a reject ``reason`` (null when usable)."""
    parts = tab_fields(F.col("line"))
    cols = [_typed(field(parts, i), kind).alias(name) for i, (name, kind) in enumerate(FIELDS)]
    numbers_ok = F.lit(True)
    for i, (name, kind) in enumerate(FIELDS):
        if kind != "string":
            numbers_ok = numbers_ok & F.col(name).isNotNull()
    parsed = lines.select("line", "src_file", F.size(parts).alias("_width"), *cols)
    reason = (F.when(F.col("_width") != len(FIELDS), F.lit("field count"))
              .when(~numbers_ok, F.lit("unparseable number")))
    return parsed.withColumn("reason", reason).drop("_width")


def parse_activity_lines(lines: DataFrame) -> DataFrame:
    """Lines with exactly 17 fields and parseable numbers, as typed columns."""
    return typed_fields(lines).filter(F.col("reason").isNull()).select(*[name for name, _ in FIELDS])


def rejected_activity_lines(lines: DataFrame) -> DataFrame:
    return typed_fields(lines).filter(F.col("reason").isNotNull()).select("line", "src_file", "reason")


def masked_phones(lines: DataFrame) -> DataFrame:
    """Phones of 17-field lines in both house styles: fixed positions and 11-digit pattern."""
    parts = tab_fields(F.col("line"))
    phone = field(parts, 9)
    return (lines.filter(F.size(parts) == len(FIELDS))
            .select(field(parts, 0).alias("uid"), phone.alias("phone"),
                    mask_phone_fixed(phone).alias("phone_fixed"),
                    mask_phone_pattern(phone).alias("phone_pattern")))


def repeated_events(parsed: DataFrame) -> DataFrame:
    """How often each (uid, event_key, event_time) was logged."""
    return parsed.groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("copies"))


def archive_rows(parsed: DataFrame) -> DataFrame:
    """One masked row per event with its UTC day; the survivor is the smallest row, so reruns agree."""
    others = [name for name, _ in FIELDS if name not in EVENT_KEY]
    masked = parsed.withColumn("phone", mask_phone_pattern(F.col("phone")))
    one = masked.groupBy(*EVENT_KEY).agg(F.min(F.struct(*others)).alias("_row"))
    return (one.select(*[F.col(f"_row.{n}").alias(n) if n not in EVENT_KEY else F.col(n)
                         for n, _ in FIELDS])
            .withColumn("dt", utc_date_from_seconds(F.col("event_time"))))
