"""Running streams to completion and deduplicating topic positions with bounded state."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoplake.sources.topics import POSITION

# Stored positions are kept in folders of this many offsets, so a batch reads only those it touches.
POSITION_BLOCK = 1_000_000


def new_positions(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The batch's messages whose (partition, offset) no earlier batch had, each once.

    Positions are stored under the batch id, so a replayed batch finds the same
    messages new. However late a message arrives, it is kept.
    """
    spark = batch.sparkSession
    once = batch.dropDuplicates(POSITION).withColumn("_block", F.floor(F.col("msg_offset") / POSITION_BLOCK).cast("bigint"))
    places = once.select("msg_offset", F.col("msg_partition").alias("part"), F.col("_block").alias("block"), F.lit(batch_id).alias("batch_id"))
    (places.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("part", "block", "batch_id").parquet(path))
    # A row per block of a million offsets that the batch touches; named in the filter, other blocks' folders are not read.
    touched = [(F.col("part") == part) & (F.col("block") == block) for part, block in places.select("part", "block").distinct().collect()]
    stored = spark.read.schema(places.schema).parquet(path).filter(F.col("batch_id") < batch_id)
    earlier = stored.filter(reduce(or_, touched, F.lit(False))).select(F.col("part").alias("msg_partition"), "msg_offset")
    return once.join(earlier, POSITION, "left_anti").select(*batch.columns)


def run_until_done(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now in as many batches as the source limits allow, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "append", positions: str | None = None) -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` on every micro-batch; the batch is cached while ``fn`` reads it.

    With a folder for ``positions``, messages that repeat a position are left out.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if positions:
            batch = new_positions(batch, batch_id, positions)
        batch = batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    return run_until_done(stream.writeStream.outputMode(output_mode).foreachBatch(handle), checkpoint)


def day_end(day: F.Column) -> F.Column:
    """The instant a UTC day ends: the event time that bounds state kept per day."""
    return F.timestamp_seconds((F.unix_date(day).cast("bigint") + 1) * 86400)
