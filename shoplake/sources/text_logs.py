"""Raw text log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_logs(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a file or folder of log files, with the file it came from.

    Lines are split on line feeds only, so a carriage return stays in its line.
    """
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
            .select(F.col("value").alias("line"), F.input_file_name().alias("src_file")))


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A database table read in parallel ranges of ``partition_column``.

    Filters and projections applied afterwards are pushed into the database
    query, so a key lookup reads only the matching rows.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()
