"""Steps that several corpus operators share: per-text columns, labelled samples, stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from shoplake.llm.words import SLICE_BYTES, slices
from shoplake.session import work_root


def with_text_columns(docs: DataFrame, fields: str, compute: Callable[[pa.RecordBatch], list[pa.Array]],
                      text: str = "text", most_bytes: int = SLICE_BYTES) -> DataFrame:
    """Append columns computed from the text column, about `most_bytes` of text at a time.

    `fields` is the DDL of the new columns; an input column of the same name is
    replaced. `compute` gets some of the rows and returns one array per new column.
    """
    new = StructType.fromDDL(fields)
    replaced = {f.name.lower() for f in new}
    kept = [f for f in docs.schema.fields if f.name.lower() not in replaced]
    if text not in [f.name for f in kept]:
        raise ValueError(f"there is no text column {text} apart from the new columns")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, most_bytes):
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + compute(part), [f.name for f in kept] + new.names)

    return docs.mapInArrow(run, StructType(kept + new.fields))


def remainder(id_column: str | Column, divisor: int) -> Column:
    """crc32 of the id's text modulo `divisor`: splits documents into folds that never change."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.crc32(column.cast("string").cast("binary")) % divisor


def clear_labels(labels: DataFrame, label: str, doc_id: str = "doc_id") -> DataFrame:
    """`id` and `label`, 0 or 1, without ids that are null or carry contradicting labels."""
    return (labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
            .where("id is not null and label in (0, 1)")
            .groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("most"))
            .where("label = most").select("id", "label"))


def sample_ids(labels: DataFrame, label: str, rows: int, doc_id: str = "doc_id") -> DataFrame:
    """Up to `rows` ids of each label 0 and 1, spread evenly by hash, always the same ones.

    Only clear labels count. The result has at most 2 * rows rows, so it may be
    broadcast.
    """
    clear = clear_labels(labels, label, doc_id).withColumn("place", F.xxhash64("id"))
    parts = [clear.where(F.col("label") == value).orderBy("place", "id").limit(rows) for value in (0, 1)]
    return parts[0].unionAll(parts[1])


ID_BITS = 25


def parted_by_ids(rows: DataFrame, ids: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose id may be among `ids`, and the rows whose id is surely not.

    Joining only the former keeps the texts of all others out of the shuffle. Ids are
    told by a bit that their hash picks from a map of 4 MB, whatever their number is.
    """
    place = F.shiftrightunsigned(F.xxhash64(column), 64 - ID_BITS) + 1
    bits = stored(rows.sparkSession, ids.select(F.bitmap_bucket_number(place).alias("map of ids"), F.bitmap_bit_position(place).alias("bit"))
                  .groupBy("map of ids").agg(F.bitmap_construct_agg("bit").alias("bits of ids")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits of ids", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (F.bitmap_bucket_number(place) == F.col("map of ids")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return tuple(rows.join(F.broadcast(bits), found, how) for how in ("left_semi", "left_anti"))


def rows_with_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose id is among `ids`."""
    return parted_by_ids(rows, ids, column)[0].join(ids.select(column), column, "left_semi").select(*_names(rows))


def rows_without_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose id is null or not among `ids`."""
    possible, others = parted_by_ids(rows, ids, column)
    return others.unionAll(possible.join(ids.select(column), column, "left_anti").select(*_names(rows)))


def _names(rows: DataFrame) -> list[Column]:
    return [F.col(f"`{name}`") for name in rows.columns]


def stored(spark: SparkSession, frame: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
    """Write a table to the cluster's shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs no earlier step. Writers and readers
    hold a row group at a time. By default its size is checked every hundred rows
    only; give `row_group_bytes` for rows of megabytes, and it is checked at each.
    """
    path = f"{work_root(spark)}/table-{uuid.uuid4().hex}"
    options = {"parquet.block.size": row_group_bytes, "parquet.block.size.row.check.min": 1, "parquet.block.size.row.check.max": 1,
               "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1} if row_group_bytes else {}
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
