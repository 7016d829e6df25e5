"""Streaming job over behaviour lines: distinct video viewers per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import behavior
from shoplake.session import new_run_dir
from shoplake.sources import sinks
from shoplake.sources.keyed import KeyedTable
from shoplake.sources.tables import read_table, read_table_stream
from shoplake.streaming.runner import day_end, for_each_batch

# A watch event may come 30 hours late. Its event time is the end of its day, up to 24 hours later.
VIEWER_STATE_DELAY = "54 hours"


def viewers_stream(lines: DataFrame, ip_ranges: DataFrame, out_dir: str,
                   delay: str = VIEWER_STATE_DELAY) -> None:
    """Distinct viewers per day, published after each batch into a keyed table.

    Each (day, learner) is kept once with watermarked state; all events of a
    day share the day's end as event time, so a learner is never counted twice.
    The count per day is a running aggregation whose changed days replace the
    stored ones.
    """
    valid = behavior.valid_log_lines(lines)
    events = behavior.watch_events(behavior.payload_objects(behavior.decode_payloads(valid)), ip_ranges)
    viewers = (events.filter(F.col("uid").isNotNull())
               .withColumn("_day_end", day_end(F.to_date(F.col("date"), "yyyyMMdd")))
               .withWatermark("_day_end", delay).dropDuplicates(["date", "uid", "_day_end"])
               .groupBy("date").agg(F.count(F.lit(1)).alias("viewers")))

    days = KeyedTable(lines.sparkSession, f"{out_dir}/table", ["date"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        days.upsert(batch_id, batch.withColumn("_batch", F.lit(batch_id)), [F.col("_batch").desc()])

    for_each_batch(viewers, handle, f"{out_dir}/_checkpoints/viewers", output_mode="update")


def video_viewers_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the viewer counts over all behaviour lines; returns viewers per day."""
    out_dir = out_dir or new_run_dir(spark, "video_viewers_job")
    viewers_stream(read_table_stream(spark, folder, "behavior_lines"), read_table(spark, folder, "ip_ranges"),
                   out_dir)
    return sinks.read_snapshot(spark, f"{out_dir}/table").select("date", "viewers")
