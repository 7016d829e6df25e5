"""Streaming jobs over app records: routing to topics and the daily first-visit index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.time import utc_date
from shoplake.operators import applog
from shoplake.session import new_run_dir
from shoplake.sources.sinks import append_new_documents
from shoplake.sources.tables import read_table_stream
from shoplake.sources.topics import POSITION
from shoplake.streaming.runner import day_end, for_each_batch, run_until_done

# A visit may come 72 hours late. Its event time is the end of its day, up to 24 hours later.
DAU_STATE_DELAY = "96 hours"
LATE_MS = 72 * 3_600_000
DEFAULT_STOP_AT = "2026-03-16 00:00:00"


def route_app_log_stream(app_log: DataFrame, out_dir: str) -> None:
    """Archive raw records by UTC receive day, quarantine non-JSON records and route the rest.

    Archive and quarantine are stateless and written under the batch id, so a
    replayed batch replaces its own files.  Routing keeps one row per position.
    """
    def archive(batch: DataFrame, batch_id: int) -> None:
        raw = batch.withColumn("receive_day", utc_date(F.col("msg_time")))
        (raw.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("receive_day", "batch_id")
         .parquet(f"{out_dir}/archive"))
        (applog.rejected_json_records(batch).withColumn("batch_id", F.lit(batch_id)).write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(f"{out_dir}/quarantine"))

    for_each_batch(app_log, archive, f"{out_dir}/_checkpoints/archive")

    def route(batch: DataFrame, batch_id: int) -> None:
        routed = applog.route_app_logs(batch, dedup=False).withColumn("batch_id", F.lit(batch_id))
        (routed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("topic", "batch_id")
         .parquet(f"{out_dir}/topics"))

    for_each_batch(app_log, route, f"{out_dir}/_checkpoints/route", positions=f"{out_dir}/_positions/route")


def app_log_router(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Route every app record to the app_start or app_event topic; returns the routed messages."""
    out_dir = out_dir or new_run_dir(spark, "app_log_router")
    route_app_log_stream(read_table_stream(spark, folder, "app_log"), out_dir)
    return spark.read.parquet(f"{out_dir}/topics").select(*POSITION, "topic", "value")


def first_visits_stream(app_log: DataFrame, index_dir: str, checkpoint: str,
                        delay: str = DAU_STATE_DELAY) -> None:
    """Append each device's first visit per UTC day to a day-partitioned index.

    All records of a (device, day) share the day's end as event time, so a
    later record of a pair is either deduplicated against kept state or is
    late and dropped; a pair is never written twice.
    """
    rows = applog.activity_rows(app_log).withColumn("_day_end", day_end(F.col("dt")))
    firsts = (rows.withWatermark("_day_end", delay).dropDuplicates(["mid", "dt", "_day_end"])
              .select("mid", "dt", "ts"))
    writer = firsts.writeStream.format("parquet").partitionBy("dt").option("path", index_dir)
    run_until_done(writer, checkpoint)


def device_dau_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the daily first-visit index over all app records; returns the index."""
    out_dir = out_dir or new_run_dir(spark, "device_dau_job")
    first_visits_stream(read_table_stream(spark, folder, "app_log"), f"{out_dir}/index",
                        f"{out_dir}/_checkpoints/dau")
    return spark.read.parquet(f"{out_dir}/index").select("mid", "dt", "ts")


def extend_visit_index(app_log: DataFrame, out_dir: str, run: int, late_ms: int = LATE_MS) -> None:
    """Add first visits to a stored index that outlives the stream that fills it.

    A record more than ``late_ms`` older than the newest one of all earlier batches
    adds nothing. That limit comes from stored state, so it holds exactly, and for
    a later ``run`` with a checkpoint of its own too. Stored visits stay as they are.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = applog.activity_rows(batch)
        (rows.agg(F.max("ts").alias("newest")).write.mode("overwrite").parquet(f"{out_dir}/newest/run={run}/batch_id={batch_id}"))
        stored = batch.sparkSession.read.schema("newest long, run int, batch_id long").parquet(f"{out_dir}/newest")
        earlier = stored.filter((F.col("run") < run) | ((F.col("run") == run) & (F.col("batch_id") < batch_id)))
        limit = earlier.agg(F.max("newest") - late_ms).scalar()
        in_time = rows.filter(F.coalesce(F.col("ts") >= limit, F.lit(True)))
        append_new_documents(batch.sparkSession, f"{out_dir}/index", applog.daily_active_devices(in_time), ["mid", "dt"])

    for_each_batch(app_log, handle, f"{out_dir}/_checkpoints/run-{run}")


def device_dau_restart(spark: SparkSession, folder: str, out_dir: str | None = None, stop_at: str = DEFAULT_STOP_AT) -> DataFrame:
    """Fill the visit index up to an arrival time (UTC), stop, and resume with the rest; returns the index."""
    out_dir = out_dir or new_run_dir(spark, "device_dau_restart")
    stop = F.to_timestamp(F.lit(f"{stop_at}Z"), "yyyy-MM-dd HH:mm:ssX")
    for run, received in enumerate((F.col("msg_time") < stop, F.col("msg_time") >= stop)):
        extend_visit_index(read_table_stream(spark, folder, "app_log").filter(received), out_dir, run)
    return spark.read.schema("mid string, dt date, ts long").parquet(f"{out_dir}/index").select("mid", "dt", "ts")
