"""Structured Streaming jobs.

Each job reads its topic (a Kafka topic in production, a folder of Parquet
files here) as a stream, keeps its state in the checkpoint under the shared
work folder, and writes through sinks that a replayed batch cannot double.
The ``(spark, folder)`` functions run a job over everything available, wait for
it to finish and return the table it maintains.
"""

from shoplake.streaming.applog_jobs import app_log_router, device_dau_job, device_dau_restart
from shoplake.streaming.log_jobs import video_viewers_job

__all__ = [
    "app_log_router",
    "device_dau_job", "device_dau_restart",
    
    
    "video_viewers_job",
]
