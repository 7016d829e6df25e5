"""Tables with one row per key, kept current batch by batch.

A table is cut into buckets by the hash of its key. A batch reads and rewrites
only the buckets that hold its keys, so its cost follows the batch and not the
table. A small list per batch names the version of each bucket; readers take the
newest list, and a replayed batch starts from the list before its own, so it
writes the same rows again.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 32


class KeyedTable:
    """A keyed table in a folder. Each batch id stands for one state of it.

    More ``buckets`` make a batch's share of a large table smaller; their number
    stays as the first batch sets it. Bucket versions that this object wrote and
    that neither the newest batch nor a replay of it needs are deleted. Rows of a
    bucket can be filed by ``partition_by`` below it, so that readers skip days.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str], buckets: int = BUCKETS, partition_by: str | None = None):
        self.spark, self.path, self.key, self.partition_by = spark, path.rstrip("/"), key, partition_by
        self.buckets = buckets
        self._written: list[tuple[int, int]] = []

    def read(self, before: int | None = None, holding: DataFrame | None = None) -> DataFrame | None:
        """All rows after the newest batch, or after the last one older than ``before``; None without one.

        ``holding`` limits the reading to buckets with the keys of that table; its
        rows still have to be joined.
        """
        state = self._state(before)
        if state is None:
            return None
        self.buckets = state["buckets"]
        versions = {int(bucket): version for bucket, version in state["versions"].items()}
        if holding is not None:
            versions = {bucket: versions[bucket] for bucket in self._touched(holding) if bucket in versions}
        schema = StructType.fromJson(state["schema"])
        if not versions:
            return self.spark.createDataFrame([], schema)
        paths = [self._folder(version, bucket) for bucket, version in sorted(versions.items())]
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths).select(*schema.names)

    def upsert(self, batch_id: int, changes: DataFrame, newest_first: list) -> None:
        """Insert rows or replace those with their key. Of competing rows, stored ones included, the first counts."""
        def newest(rows: DataFrame) -> DataFrame:
            rank = Window.partitionBy("_bucket", *self.key).orderBy(*newest_first)
            return rows.withColumn("_rank", F.row_number().over(rank)).filter("_rank = 1").drop("_rank")

        self._rewrite(batch_id, changes, changes, lambda stored: stored, newest)

    def replace(self, batch_id: int, keys: DataFrame, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all stored rows with one of the ``keys``; a key without rows goes."""
        self._rewrite(batch_id, keys, rows, lambda stored: stored.join(keys.select(*self.key).distinct(), self.key, "left_anti"), lambda rows: rows)

    def _rewrite(self, batch_id: int, keys: DataFrame, rows: DataFrame, keep: Callable[[DataFrame], DataFrame],
                 settle: Callable[[DataFrame], DataFrame]) -> None:
        rows = rows.persist()
        before = self._state(batch_id) or {"buckets": self.buckets, "versions": {}}
        self.buckets = before["buckets"]
        touched = self._touched(keys)
        versions = {int(bucket): version for bucket, version in before["versions"].items()}
        if touched:
            stored = self.read(batch_id, keys)
            merged = rows if stored is None else keep(stored).unionByName(rows)
            merged = settle(merged.withColumn("_bucket", self._bucket()).repartition("_bucket"))
            below = [self.partition_by] if self.partition_by else []
            merged.write.mode("overwrite").partitionBy("_bucket", *below).parquet(f"{self.path}/version={batch_id}")
            filled = self._filled(batch_id)
            versions = {b: v for b, v in versions.items() if b not in touched} | {b: batch_id for b in filled}
            self._written += [(batch_id, b) for b in filled]
        self._save(batch_id, {"buckets": self.buckets, "schema": json.loads(rows.schema.json()), "versions": versions})
        rows.unpersist()
        needed = {(v, b) for b, v in versions.items()} | {(v, int(b)) for b, v in before["versions"].items()}
        for version, bucket in [w for w in self._written if w not in needed]:
            self._files.delete(self._jvm_path(self._folder(version, bucket)), True)
            self._written.remove((version, bucket))

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def _touched(self, keys: DataFrame) -> list[int]:
        """Numbers of the buckets that hold these keys: at most as many as there are buckets."""
        return [row[0] for row in keys.select(self._bucket()).distinct().collect()]

    def _folder(self, version: int, bucket: int) -> str:
        return f"{self.path}/version={version}/_bucket={bucket}"

    def _jvm_path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    @property
    def _files(self):
        return self._jvm_path(self.path).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._jvm_path(folder)
        return [status.getPath().getName() for status in self._files.listStatus(path)] if self._files.exists(path) else []

    def _filled(self, version: int) -> list[int]:
        return [int(name.split("=")[1]) for name in self._names(f"{self.path}/version={version}") if name.startswith("_bucket=")]

    def _state(self, before: int | None) -> dict | None:
        batches = [int(name) for name in self._names(f"{self.path}/states") if name.isdigit()]
        batches = [b for b in batches if before is None or b < before]
        if not batches:
            return None
        file = self._files.open(self._jvm_path(f"{self.path}/states/{max(batches)}"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
        finally:
            file.close()

    def _save(self, batch_id: int, state: dict) -> None:
        """Write the list last: without it, the batch has not happened."""
        file = self._files.create(self._jvm_path(f"{self.path}/states/{batch_id}"), True)
        file.write(bytearray(json.dumps(state).encode()))
        file.close()
