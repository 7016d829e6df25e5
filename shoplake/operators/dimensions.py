"""Dimension tables kept from the change feed: versions, current rows and as-of lookups.

A version is a row image of an insert, update or bootstrap insert.  The
current row of a key is its version with the greatest (envelope ts, offset);
deletes and empty rows change nothing.  Lookups "as of" an instant take the
version current at that instant, which is how a streaming job saw the
dimension when it processed a fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.json import member_text
from shoplake.functions.people import age_group, age_in_years, gender_name
from shoplake.functions.time import parse_utc_datetime, utc_date_from_seconds
from shoplake.operators.cdc import VERSION_TYPES, is_nonempty_object, member
from shoplake.sources.topics import POSITION

SHOP_DB = "shopdb"


def table_versions(env: DataFrame, table: str, key_path: str = "$.data.id",
                   database: str = SHOP_DB) -> DataFrame:
    """Row versions of one table: position, ts, key (bigint) and the row ``_data``."""
    data = member(F.col("_v"), "$.data")
    return (env.filter((F.col("db_name") == database) & (F.col("table_name") == table)
                       & F.col("type").isin(VERSION_TYPES) & is_nonempty_object(data))
            .select(*POSITION, "msg_time", "ts", F.try_variant_get(F.col("_v"), key_path, "bigint").alias("key"),
                    data.alias("_data"))
            .filter(F.col("key").isNotNull()))


def newest_per_key(df: DataFrame, key: list[str], newest_first: list[Column]) -> DataFrame:
    """One row per key, the first under ``newest_first``.

    Filtering ``row_number() == 1`` lets Spark cut each key to its first row
    before the shuffle, so a key with many versions ships one row per task.
    """
    rank = Window.partitionBy(*key).orderBy(*newest_first)
    return df.withColumn("_rank", F.row_number().over(rank)).filter("_rank = 1").drop("_rank")


def _text(path: str) -> Column:
    return member_text(F.col("_data"), path)


def province_rows(versions: DataFrame) -> DataFrame:
    return versions.select(*POSITION, "ts", F.col("key").alias("id"), _text("$.name").alias("name"),
                           _text("$.region_id").alias("region_id"), _text("$.area_code").alias("area_code"))


def category3_rows(versions: DataFrame) -> DataFrame:
    return versions.select(*POSITION, "ts", F.col("key").alias("id"), _text("$.name").alias("name"),
                           _text("$.category2_id").alias("category2_id"))


def spu_rows(versions: DataFrame) -> DataFrame:
    return versions.select(*POSITION, "ts", F.col("key").alias("id"), _text("$.spu_name").alias("spu_name"))


def trademark_rows(versions: DataFrame) -> DataFrame:
    return versions.select(*POSITION, "ts", F.col("key").alias("tm_id"), _text("$.tm_name").alias("tm_name"))


def user_rows(versions: DataFrame) -> DataFrame:
    """User versions with age group (as of the version's own day) and gender name."""
    birthday = F.try_to_date(_text("$.birthday"), "yyyy-MM-dd")
    rows = versions.select(*POSITION, "ts", F.col("key").alias("id"),
                           _text("$.user_level").alias("user_level"), birthday.alias("birthday"),
                           _text("$.gender").alias("gender"))
    age = age_in_years(F.col("birthday"), utc_date_from_seconds(F.col("ts")))
    return rows.withColumn("age_group", age_group(age)).withColumn("gender_name", gender_name(F.col("gender")))


def sku_rows(versions: DataFrame) -> DataFrame:
    d = F.col("_data")
    return versions.select(
        *POSITION, "ts", F.col("key").alias("id"),
        F.try_variant_get(d, "$.spu_id", "bigint").alias("spu_id"),
        F.try_variant_get(d, "$.price", "decimal(18,2)").alias("price"),
        _text("$.sku_name").alias("sku_name"),
        F.try_variant_get(d, "$.tm_id", "bigint").alias("tm_id"),
        F.try_variant_get(d, "$.category3_id", "bigint").alias("category3_id"),
        parse_utc_datetime(_text("$.create_time")).alias("create_time"))


def validity_intervals(rows: DataFrame, key: str) -> DataFrame:
    """Each version with ``_from`` (its ts) and ``_to`` (the next version's ts, null for the last).

    Versions with an equal ts are ordered by offset, so only the last of them
    keeps a non-empty interval.  Only the (small) version table is shuffled.
    """
    by_key = Window.partitionBy(key).orderBy(F.col("ts"), F.col("msg_offset"))
    return (rows.filter(F.col("ts").isNotNull())
            .withColumn("_to", F.lead("ts").over(by_key))
            .withColumn("_from", F.col("ts")))


def state_periods(rows: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Periods in which a key kept the same ``values``: `valid_from`, `valid_to` (null for the last) and `is_current`.

    Versions without a ts are left out, and of several with one ts the last by
    offset counts. Neighbouring versions with equal values, nulls included, form
    one period; a value that returns later starts a new one.
    """
    by_key = Window.partitionBy(key).orderBy("ts")
    state = F.struct(*values)
    last = newest_per_key(rows.filter(F.col("ts").isNotNull()), [key, "ts"], [F.col("msg_offset").desc()])
    changed = (last.withColumn("_before", F.lag(state).over(by_key))
               .filter(F.col("_before").isNull() | ~state.eqNullSafe(F.col("_before"))))
    valid_to = F.lead("ts").over(by_key)
    return changed.select(key, *values, F.timestamp_seconds("ts").alias("valid_from"), F.timestamp_seconds(valid_to).alias("valid_to"),
                          valid_to.isNull().alias("is_current"))


def as_of_join(facts: DataFrame, fact_key: str, fact_ts: str, intervals: DataFrame,
               dim_key: str, values: dict[str, str]) -> DataFrame:
    """Left-join each fact to the dimension version current at ``fact_ts`` (epoch seconds).

    Intervals of one key never overlap, so a fact matches at most one version
    and the output has exactly the fact rows.  The join is an equi-join on the
    key with a range condition: adaptive execution broadcasts the version side
    when its measured size is small and splits skewed keys otherwise.
    ``values`` maps dimension columns to output names.
    """
    dim = intervals.select(F.col(dim_key).alias("_dk"), "_from", "_to",
                           *[F.col(src).alias(dst) for src, dst in values.items()])
    cond = ((F.col(fact_key) == F.col("_dk")) & (F.col("_from") <= F.col(fact_ts))
            & (F.col("_to").isNull() | (F.col(fact_ts) < F.col("_to"))))
    return facts.join(dim, cond, "left").drop("_dk", "_from", "_to")


def lookup_current(facts: DataFrame, fact_key: str, current: DataFrame, dim_key: str,
                   values: dict[str, str]) -> DataFrame:
    """Left-join facts to the current dimension row by key; a miss leaves nulls and keeps the fact."""
    dim = current.select(F.col(dim_key).alias("_dk"), *[F.col(s).alias(d) for s, d in values.items()])
    return facts.join(dim, F.col(fact_key) == F.col("_dk"), "left").drop("_dk")


def enriched_sku_rows(env: DataFrame) -> DataFrame:
    """SKU versions carrying the category, product and brand names current at each version's ts."""
    skus = sku_rows(table_versions(env, "sku_info"))
    spu = validity_intervals(spu_rows(table_versions(env, "spu_info")), "id")
    tm = validity_intervals(trademark_rows(table_versions(env, "base_trademark", "$.data.tm_id")), "tm_id")
    c3 = validity_intervals(category3_rows(table_versions(env, "base_category3")), "id")
    out = as_of_join(skus, "category3_id", "ts", c3, "id", {"name": "category3_name"})
    out = as_of_join(out, "spu_id", "ts", spu, "id", {"spu_name": "spu_name"})
    return as_of_join(out, "tm_id", "ts", tm, "tm_id", {"tm_name": "tm_name"})


SKU_COLUMNS = ["id", "spu_id", "price", "sku_name", "tm_id", "category3_id", "create_time",
               "category3_name", "spu_name", "tm_name"]


def current_dimension(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Current row per key of typed version rows, projected to ``columns``."""
    latest = newest_per_key(rows, [key], [F.col("ts").desc_nulls_last(), F.col("msg_offset").desc()])
    return latest.select(*columns)
