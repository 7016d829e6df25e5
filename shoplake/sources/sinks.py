"""Job outputs: text exports, day partitions, keyed tables, indexes and per-batch totals.

Every sink is idempotent for a rerun of the same input: a day partition, a
batch's snapshot or a batch's totals is replaced, never appended to twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.keyed import KeyedTable


def export_text(df: DataFrame, path: str, column: str = "text", max_files: int = 3) -> None:
    """Write one text line per row into at most ``max_files`` files; line breaks inside a row are removed.

    ``repartition`` rather than ``coalesce`` keeps the stages before the write
    at full parallelism; only the final write runs in ``max_files`` tasks.
    """
    df.select(F.translate(column, "\r\n", "").alias(column)).repartition(max_files).write.mode("overwrite").text(path)


def overwrite_day_partitions(df: DataFrame, path: str, day_column: str = "dt",
                             files_per_day: int | None = None) -> None:
    """Replace the day partitions present in ``df`` and leave every other day as it is.

    ``files_per_day`` spreads one day over that many writer tasks, so a large
    day is not written by a single task.
    """
    if files_per_day:
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_day))
        df = df.repartition(F.col(day_column), salt)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_column).parquet(path))


def set_aside(rejected: DataFrame, path: str, day: Column) -> int:
    """Write rejected rows with their ``reason`` by ``day``, and return how many there are.

    They are counted while they are written. A rerun replaces the days it brings.
    """
    counted = Observation()
    rows = rejected.withColumn("day", day).observe(counted, F.count(F.lit(1)).alias("rows"))
    overwrite_day_partitions(rows, path, "day")
    return counted.get["rows"]


def read_snapshot(spark: SparkSession, table_dir: str, before_batch: int | None = None) -> DataFrame | None:
    """The rows of a keyed table after its newest batch, or after the last one older than ``before_batch``."""
    return KeyedTable(spark, table_dir, []).read(before_batch)


def upsert_snapshot(spark: SparkSession, table_dir: str, batch_id: int, changes: DataFrame,
                    key: list[str], newest_first: list, partition_by: str | None = None) -> None:
    """Insert or replace rows of a keyed table; see ``KeyedTable.upsert``. Older versions of its buckets stay."""
    KeyedTable(spark, table_dir, key, partition_by=partition_by).upsert(batch_id, changes, newest_first)


def append_new_documents(spark: SparkSession, index_dir: str, docs: DataFrame, key: list[str],
                         day_column: str = "dt") -> None:
    """Append documents whose key the day-partitioned index does not hold yet.

    A replayed batch finds its own documents already stored and adds nothing.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(index_dir)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        stored = spark.read.schema(docs.schema).parquet(index_dir).select(*key)
        docs = docs.join(stored, key, "left_anti")
    docs.write.mode("append").partitionBy(day_column).parquet(index_dir)


def replace_batch_rows(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write a batch's rows under its own batch id, replacing any earlier attempt of it."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*(partition_by or []), "batch_id").parquet(path))
