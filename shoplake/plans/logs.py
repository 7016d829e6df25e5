"""Behaviour- and activity-log queries and the batch jobs that clean, export and archive them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import activity, behavior
from shoplake.session import new_run_dir
from shoplake.sources import sinks
from shoplake.sources.tables import read_table
from shoplake.sources.text_logs import read_text_logs


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "behavior_lines")


def _objects(spark: SparkSession, folder: str) -> DataFrame:
    valid = behavior.valid_log_lines(_lines(spark, folder))
    return behavior.payload_objects(behavior.decode_payloads(valid))


def _quarantine(spark: SparkSession, job: str, out_dir: str | None, rejected: DataFrame) -> None:
    """Set rejected lines aside by the day of their file, in the folder of this run."""
    sinks.set_aside(rejected, f"{out_dir or new_run_dir(spark, job)}/quarantine", behavior.file_day(F.col("src_file")))


def _valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.valid_log_lines(_lines(spark, folder))


def valid_log_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Behaviour lines with the ten-field shape; the others go to quarantine with a reason."""
    _quarantine(spark, "valid_log_lines", out_dir, behavior.rejected_log_lines(_lines(spark, folder)))
    return _valid_lines(spark, folder)


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded JSON payload of each valid behaviour line."""
    return behavior.decode_payloads(_valid_lines(spark, folder))


def flatten_behavior_events(spark: SparkSession, folder: str) -> DataFrame:
    """The 21 configured payload fields as nullable text columns."""
    return behavior.flatten_events(_objects(spark, folder))


def rejected_types(lines: DataFrame) -> DataFrame:
    """Lines without the ten-field shape or with a parameter that does not decode."""
    undecoded = behavior.rejected_log_types(behavior.valid_log_lines(lines)).select("line", "src_file", "reason")
    return behavior.rejected_log_lines(lines).unionByName(undecoded)


def extract_log_type(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Log type and raw log text of each valid behaviour line; rejected lines go to quarantine."""
    _quarantine(spark, "extract_log_type", out_dir, rejected_types(_lines(spark, folder)))
    return behavior.extract_log_type(_valid_lines(spark, folder))


def clean_user_names(spark: SparkSession, folder: str) -> DataFrame:
    """User names of valid behaviour lines without line feeds."""
    return behavior.clean_user_names(_valid_lines(spark, folder))


def ip_region_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Region of each distinct client IP of the payloads."""
    return behavior.ip_regions(_objects(spark, folder), read_table(spark, folder, "ip_ranges"))


def watch_events(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Watch events with user, video ids, watch size, time, day and region; rejected lines go to quarantine."""
    _quarantine(spark, "watch_events", out_dir, behavior.rejected_payloads(_lines(spark, folder)))
    return _watch_rows(spark, folder)


def _watch_rows(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.watch_events(_objects(spark, folder), read_table(spark, folder, "ip_ranges"))


def daily_video_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.daily_viewers(_watch_rows(spark, folder))


def approx_daily_video_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.approx_daily_viewers(_watch_rows(spark, folder))


def approx_watch_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.watch_size_quantiles(_watch_rows(spark, folder))


def viewers_by_region_day(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.viewers_by_region(_watch_rows(spark, folder))


def watch_size_by_course(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.watch_size_by_course(_watch_rows(spark, folder))


def log_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per receive day, behaviour lines failing each cleaning check."""
    return behavior.reject_summary(_lines(spark, folder))


def daily_load_rows(lines: DataFrame) -> DataFrame:
    """(dt, en_type, log_str) of each valid line whose parameters decode, dated by its file."""
    typed = behavior.extract_log_type(behavior.valid_log_lines(lines))
    return typed.select(behavior.file_day(F.col("src_file")).alias("dt"), "en_type", "log_str")


def load_behavior_days(lines: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Load lines into the day partitions of ``table_dir``, replacing only the days present.

    Lines without the ten-field shape or with undecodable parameters are
    written to ``quarantine_dir`` with their reason.
    """
    sinks.set_aside(rejected_types(lines), quarantine_dir, behavior.file_day(F.col("src_file")))
    sinks.overwrite_day_partitions(daily_load_rows(lines), table_dir, "dt")


def behavior_log_daily_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the daily load over all behaviour lines and return the loaded table."""
    out_dir = out_dir or new_run_dir(spark, "behavior_log_daily_load")
    load_behavior_days(_lines(spark, folder), f"{out_dir}/table", f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/table").select("dt", "en_type", "log_str")


def preview_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` loaded rows by (dt, en_type, log_str): a top-n, not a full sort."""
    return daily_load_rows(_lines(spark, folder)).orderBy("dt", "en_type", "log_str").limit(n)


def export_behavior_log(lines: DataFrame, out_dir: str, max_files: int = 3) -> DataFrame:
    """Write the flattened export as at most ``max_files`` text files; returns the exported rows.

    Lines are decoded once: what became of each is stored, filed by whether it was
    kept, and the text files are made of the kept ones. The others, with their
    reasons, are the quarantine.
    """
    spark, outcomes = lines.sparkSession, behavior.export_outcomes(lines)
    outcomes.withColumn("kept", F.col("reason").isNull()).write.mode("overwrite").partitionBy("kept").parquet(f"{out_dir}/outcomes")
    rows = spark.read.schema("text string, kept boolean").parquet(f"{out_dir}/outcomes").filter("kept").select("text")
    sinks.export_text(rows, f"{out_dir}/text", "text", max_files)
    return rows


def behavior_log_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the text export over all behaviour lines; returns the exported rows."""
    return export_behavior_log(_lines(spark, folder), out_dir or new_run_dir(spark, "behavior_log_export"))


def behavior_log_export_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the text export and read its files back, line by line, with the file that holds each."""
    out_dir = out_dir or new_run_dir(spark, "behavior_log_export_files")
    export_behavior_log(_lines(spark, folder), out_dir)
    return read_text_logs(spark, f"{out_dir}/text").select(F.col("src_file").alias("file_name"), F.col("line").alias("text"))


def _activity_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "activity_lines")


def parse_activity_log(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of the 17-field activity lines; rejected lines go to quarantine."""
    _quarantine(spark, "parse_activity_log", out_dir, activity.rejected_activity_lines(_activity_lines(spark, folder)))
    return activity.parse_activity_lines(_activity_lines(spark, folder))


def mask_phone_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Phones of activity lines masked in both house styles."""
    return activity.masked_phones(_activity_lines(spark, folder))


def dedup_activity_events(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated activity events with their number of copies."""
    return activity.repeated_events(activity.parse_activity_lines(_activity_lines(spark, folder)))


def archive_activity_log(lines: DataFrame, out_dir: str, quarantine_dir: str) -> DataFrame:
    """Parse, mask and deduplicate activity lines and archive them in one folder per event day."""
    sinks.set_aside(activity.rejected_activity_lines(lines), quarantine_dir, behavior.file_day(F.col("src_file")))
    rows = activity.archive_rows(activity.parse_activity_lines(lines))
    sinks.overwrite_day_partitions(rows, out_dir)
    return rows


def activity_log_archive(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the activity archive job; returns the archived rows."""
    out_dir = out_dir or new_run_dir(spark, "activity_log_archive")
    archive_activity_log(_activity_lines(spark, folder), f"{out_dir}/archive", f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/archive").select(*[n for n, _ in activity.FIELDS], "dt")
