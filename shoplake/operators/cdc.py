"""Change-data-capture operators: envelopes, routing and change audits.

Two capture tools feed the warehouse.  One sends an envelope per changed row
(database, table, type, ts in epoch seconds, data, old); the other sends
batches whose ``data`` is an array of rows (with ``es`` in epoch milliseconds).
Envelopes are parsed once into a VARIANT and members are read from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.json import member_integer, member_text, object_variant
from shoplake.functions.rows import keep_where
from shoplake.functions.time import utc_date_from_millis, utc_date_from_seconds
from shoplake.sources.topics import POSITION, distinct_positions

# Change types that carry a row version, and bootstrap markers that carry none.
VERSION_TYPES = ["insert", "update", "bootstrap-insert"]
BOOTSTRAP_MARKERS = ["bootstrap-start", "bootstrap-complete"]
ORDER_TABLES = ["order_info", "order_detail"]
ROW_TOPIC_PREFIX = "ODS_T_"
BATCH_TOPIC_PREFIX = "DW_"


def member(v: Column, path: str) -> Column:
    """Member at ``path`` as a VARIANT; SQL null when absent, a variant null for JSON null."""
    return F.try_variant_get(v, path, "variant")


def is_nonempty_object(v: Column) -> Column:
    return F.coalesce(F.size(F.try_variant_get(v, "$", "map<string,variant>")) > 0, F.lit(False))


def envelopes(feed: DataFrame, dedup: bool = True, tables: list[str] | None = None) -> DataFrame:
    """Messages of a change feed whose value is a JSON object, one per position.

    With ``tables``, messages of others are dropped before copies are looked for,
    so that only rows of these tables are shuffled.

    Pass ``dedup=False`` for a stream whose positions were already made
    distinct with watermarked state.

    Columns: position, msg_time, db_name, table_name, type, ts (integer or
    digits, else null) and the parsed envelope ``_v``.
    """
    parsed = feed.select(*POSITION, "msg_time", object_variant(F.col("value")).alias("_v"))
    parsed = keep_where(parsed.withColumn("_has_v", F.col("_v").isNotNull()), "_has_v")
    if tables is not None:
        parsed = parsed.filter(member_text(F.col("_v"), "$.table").isin(tables))
    if dedup:
        parsed = distinct_positions(parsed)
    return parsed.select(
        *POSITION, "msg_time",
        member_text(F.col("_v"), "$.database").alias("db_name"),
        member_text(F.col("_v"), "$.table").alias("table_name"),
        member_text(F.col("_v"), "$.type").alias("type"),
        member_integer(F.col("_v"), "$.ts").alias("ts"),
        "_v")


def rejected_envelopes(feed: DataFrame) -> DataFrame:
    """Messages that are not one JSON object, with a reason, for quarantine."""
    return (feed.withColumn("reason", F.when(object_variant(F.col("value")).isNull(),
                                             F.lit("not one JSON object")))
            .filter(F.col("reason").isNotNull()))


def table_filter(env: DataFrame, database: str = "flowmeta", table: str = "dag") -> DataFrame:
    """Every change envelope of one table, any type, with its data as JSON text."""
    return (env.filter((F.col("db_name") == database) & (F.col("table_name") == table))
            .select(*POSITION, "type", "ts", F.to_json(member(F.col("_v"), "$.data")).alias("data")))


def row_states(env: DataFrame, key_members: dict[str, str]) -> DataFrame:
    """What each change says of its row: (position, database, table, row_key, ts, type, row), deletions included.

    ``key_members`` names the key member of tables that do not use ``id``. Changes
    without a database, table, object ``data`` or key are left out.
    """
    data = member(F.col("_v"), "$.data")
    is_object = F.startswith(F.schema_of_variant(data), F.lit("OBJECT"))
    key = member_text(F.col("_v"), "$.data.id")
    for table, name in key_members.items():
        key = F.when(F.col("table_name") == table, member_text(F.col("_v"), f"$.data.{name}")).otherwise(key)
    return (env.filter(F.col("type").isin([*VERSION_TYPES, "delete"]) & is_object)
            .select(*POSITION, "db_name", "table_name", key.alias("row_key"), member_integer(F.col("_v"), "$.ts", quoted_digits=False).alias("ts"),
                    "type", F.to_json(data).alias("row"))
            .filter("db_name is not null and table_name is not null and row_key is not null"))


def change_audit(env: DataFrame) -> DataFrame:
    """Changes per database, table, type and UTC day of the envelope time."""
    return (env.withColumn("dt", utc_date_from_seconds(F.col("ts")))
            .groupBy("db_name", "table_name", "type", "dt")
            .agg(F.count(F.lit(1)).alias("changes")))


def route_rows(env: DataFrame, tables: list[str] | None = None,
               prefix: str = ROW_TOPIC_PREFIX) -> DataFrame:
    """Row envelopes of the allowed tables as (topic, key, op, row) messages.

    Bootstrap markers and empty rows are dropped; the change type travels with
    the row so a delete stays distinguishable from an insert.
    """
    tables = ORDER_TABLES if tables is None else tables
    data = member(F.col("_v"), "$.data")
    return (env.filter(F.col("table_name").isin(tables)
                       & F.coalesce(~F.col("type").isin(BOOTSTRAP_MARKERS), F.lit(True)) & is_nonempty_object(data))
            .select(*POSITION,
                    F.concat(F.lit(prefix), F.upper("table_name")).alias("topic"),
                    F.concat("table_name", F.lit("_"), member_text(data, "$.id")).alias("msg_key"),
                    F.col("type").alias("op"),
                    F.to_json(data).alias("row")))


def batch_messages(canal: DataFrame, dedup: bool = True) -> DataFrame:
    """Batched change messages that are JSON objects with a table, one per position."""
    parsed = canal.select(*POSITION, "msg_time", object_variant(F.col("value")).alias("_v"))
    parsed = keep_where(parsed.withColumn("_has_v", F.col("_v").isNotNull()), "_has_v")
    if dedup:
        parsed = distinct_positions(parsed)
    return (parsed
            .select(*POSITION, "msg_time",
                    member_text(F.col("_v"), "$.table").alias("table_name"),
                    member_text(F.col("_v"), "$.type").alias("op"),
                    member_integer(F.col("_v"), "$.es").alias("es"),
                    F.try_variant_get(F.col("_v"), "$.data", "array<variant>").alias("_rows"))
            .filter(F.col("table_name").isNotNull()))


def explode_batches(messages: DataFrame, prefix: str = BATCH_TOPIC_PREFIX) -> DataFrame:
    """One message per element of each batch's ``data`` array; empty, null and DDL batches give none."""
    exploded = messages.select(*POSITION, "table_name", "op", "es",
                               F.posexplode("_rows").alias("pos", "_row"))
    return exploded.select(
        *POSITION, F.col("pos").cast("int").alias("pos"),
        F.concat(F.lit(prefix), F.upper("table_name")).alias("topic"),
        F.concat("table_name", F.lit("_"), member_text(F.col("_row"), "$.id")).alias("msg_key"),
        "op", F.to_json("_row").alias("row"), "table_name", "es")


def batch_change_audit(rows: DataFrame) -> DataFrame:
    """Changed rows and messages per UTC day of ``es``, table and change type."""
    return (rows.withColumn("dt", utc_date_from_millis(F.col("es")))
            .groupBy("dt", "table_name", "op")
            .agg(F.count(F.lit(1)).alias("changed_rows"),
                 F.count_distinct(*POSITION).alias("messages")))


def status_transitions(env: DataFrame) -> DataFrame:
    """Order status changes (old to new) per UTC day of the envelope time."""
    v = F.col("_v")
    updates = env.filter((F.col("db_name") == "shopdb") & (F.col("table_name") == "order_info")
                         & (F.col("type") == "update")
                         & member(v, "$.old.order_status").isNotNull()
                         & member(v, "$.data.order_status").isNotNull())
    return (updates.select(utc_date_from_seconds(F.col("ts")).alias("dt"),
                           member_text(v, "$.old.order_status").alias("from_status"),
                           member_text(v, "$.data.order_status").alias("to_status"))
            .groupBy("dt", "from_status", "to_status").agg(F.count(F.lit(1)).alias("changes")))


def dag_changes(env: DataFrame, database: str = "flowmeta", table: str = "dag") -> DataFrame:
    """Scheduler dag change events: (position, dag_id, dt, ts) with a non-null dag id."""
    return (env.filter((F.col("db_name") == database) & (F.col("table_name") == table))
            .select(*POSITION, "msg_time", member_text(F.col("_v"), "$.data.dag_id").alias("dag_id"),
                    utc_date_from_seconds(F.col("ts")).alias("dt"), "ts")
            .filter(F.col("dag_id").isNotNull()))


def dag_activity(changes: DataFrame) -> DataFrame:
    """Events and first event time (epoch ms) per dag and day."""
    return changes.groupBy("dag_id", "dt").agg(
        F.count(F.lit(1)).alias("events"), (F.min("ts") * F.lit(1000)).alias("first_ts"))


def active_dags_per_day(changes: DataFrame) -> DataFrame:
    return changes.groupBy("dt").agg(F.count_distinct("dag_id").alias("active_dags"))
