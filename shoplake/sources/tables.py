"""Reading the input tables of a folder, batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# How many files a stream takes at most in one batch, unless a job says otherwise: a backlog comes in steps.
FILES_PER_BATCH_SETTING, FILES_PER_BATCH = "spark.shoplake.filesPerBatch", 1000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _accept_repeated_members(spark: SparkSession) -> None:
    """A JSON object that repeats a member is still well-formed, whichever query reads it."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table.  Projections and filters applied later reach the Parquet scan."""
    _accept_repeated_members(spark)
    return spark.read.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream, so new files dropped beside it arrive as new batches.

    A table is either one Parquet file or a folder of them; the stream watches
    the folder holding it and keeps to files of that name. A batch takes at most
    ``max_files_per_trigger`` files, by default what the session sets for all jobs.
    """
    _accept_repeated_members(spark)
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    limit = max_files_per_trigger or int(spark.conf.get(FILES_PER_BATCH_SETTING, str(FILES_PER_BATCH)))
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(limit))
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
