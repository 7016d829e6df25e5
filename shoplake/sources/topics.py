"""Message topics: dumps of (partition, offset, receive time, value) and live Kafka topics.

A replayed message repeats its partition and offset with the same value, so a
position identifies a message.  A resend is the same value at a new offset and
counts as a new message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSITION = ["msg_partition", "msg_offset"]
TOPIC_COLUMNS = ["msg_partition", "msg_offset", "msg_time", "value"]


def distinct_positions(df: DataFrame) -> DataFrame:
    """Each (partition, offset) once.  Copies are identical, so any survivor is the same row."""
    return df.dropDuplicates(POSITION)


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     max_offsets_per_trigger: int | None = None,
                     starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream with the same columns as a topic dump.

    Offsets are kept in the streaming checkpoint, so a restarted query resumes
    where it stopped; ``max_offsets_per_trigger`` caps a batch.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("value").cast("string").alias("value"))


def to_kafka_records(df: DataFrame, topic_col: str = "topic", key_col: str | None = "msg_key",
                     value_col: str = "value") -> DataFrame:
    """Project rows to the (topic, key, value) columns the Kafka sink writes."""
    cols = [F.col(topic_col).alias("topic"), F.col(value_col).cast("string").alias("value")]
    if key_col:
        cols.append(F.col(key_col).cast("string").alias("key"))
    return df.select(*cols)
