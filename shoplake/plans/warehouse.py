"""Change-feed queries: routing, audits, dimensions, orders and revenue reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.time import utc_date
from shoplake.operators import applog, cdc
from shoplake.operators import dimensions as dims
from shoplake.operators import orders as ords
from shoplake.session import new_run_dir
from shoplake.sources.sinks import overwrite_day_partitions
from shoplake.sources.tables import read_table

# Default instant of the order snapshot: the middle of the feed's four weeks.
DEFAULT_SNAPSHOT_AT = "2026-03-16 00:00:00"


ORDERS, LINES, USERS, PROVINCES = "order_info", "order_detail", "user_info", "base_province"
CATALOGUE = ["sku_info", "spu_info", "base_trademark", "base_category3"]


def binlog_envelopes(spark: SparkSession, folder: str, *tables: str) -> DataFrame:
    """The change feed, or only its changes of some tables."""
    return cdc.envelopes(read_table(spark, folder, "binlog_events"), tables=list(tables) or None)


def cdc_table_filter(spark: SparkSession, folder: str, database: str = "flowmeta",
                     table: str = "dag") -> DataFrame:
    """Every change envelope of one table (the scheduler's dag table by default)."""
    return cdc.table_filter(binlog_envelopes(spark, folder), database, table)


def cdc_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Daily row changes per database, table and change type."""
    return cdc.change_audit(binlog_envelopes(spark, folder))


def maxwell_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Order and order-line changes routed to per-table topics with their keys and types."""
    return cdc.route_rows(binlog_envelopes(spark, folder))


def canal_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Batched change messages exploded into one routed message per row."""
    rows = cdc.explode_batches(cdc.batch_messages(read_table(spark, folder, "canal_batches")))
    return rows.drop("table_name", "es")


def canal_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Daily changed rows and messages per table and change type of the batched feed."""
    rows = cdc.explode_batches(cdc.batch_messages(read_table(spark, folder, "canal_batches")))
    return cdc.batch_change_audit(rows)


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of order status changes from one status to another."""
    return cdc.status_transitions(binlog_envelopes(spark, folder))


def dag_active_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduler dags with at least one change per day."""
    return cdc.active_dags_per_day(cdc.dag_changes(binlog_envelopes(spark, folder)))


def dag_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Change events and first event time per scheduler dag and day, over the whole feed."""
    return cdc.dag_activity(cdc.dag_changes(binlog_envelopes(spark, folder)))


def province_dimension(spark: SparkSession, folder: str) -> DataFrame:
    rows = dims.province_rows(dims.table_versions(binlog_envelopes(spark, folder, PROVINCES), "base_province"))
    return dims.current_dimension(rows, "id", ["id", "name", "region_id", "area_code"])


def user_dimension(spark: SparkSession, folder: str) -> DataFrame:
    rows = dims.user_rows(dims.table_versions(binlog_envelopes(spark, folder, USERS), "user_info"))
    return dims.current_dimension(rows, "id", ["id", "user_level", "birthday", "gender", "age_group",
                                               "gender_name"])


def spu_dimension(spark: SparkSession, folder: str) -> DataFrame:
    rows = dims.spu_rows(dims.table_versions(binlog_envelopes(spark, folder, "spu_info"), "spu_info"))
    return dims.current_dimension(rows, "id", ["id", "spu_name"])


def trademark_dimension(spark: SparkSession, folder: str) -> DataFrame:
    rows = dims.trademark_rows(dims.table_versions(binlog_envelopes(spark, folder, "base_trademark"), "base_trademark",
                                                   "$.data.tm_id"))
    return dims.current_dimension(rows, "tm_id", ["tm_id", "tm_name"])


def category3_dimension(spark: SparkSession, folder: str) -> DataFrame:
    rows = dims.category3_rows(dims.table_versions(binlog_envelopes(spark, folder, "base_category3"), "base_category3"))
    return dims.current_dimension(rows, "id", ["id", "name", "category2_id"])


def sku_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Current SKUs carrying the parent names as they stood at each SKU's version time."""
    rows = dims.enriched_sku_rows(binlog_envelopes(spark, folder, *CATALOGUE))
    return dims.current_dimension(rows, "id", dims.SKU_COLUMNS)


def latest_order_version(spark: SparkSession, folder: str) -> DataFrame:
    """One typed current row per order id."""
    env = binlog_envelopes(spark, folder, ORDERS)
    return ords.latest_orders(ords.order_versions(env)).select(*ords.ORDER_COLUMNS)


def order_snapshot_as_of(spark: SparkSession, folder: str,
                         at: dt.datetime | str = DEFAULT_SNAPSHOT_AT) -> DataFrame:
    """The order table as it stood at instant ``at`` (UTC)."""
    at_seconds = F.unix_seconds(F.to_timestamp(F.lit(str(at) + "Z"), "yyyy-MM-dd HH:mm:ssX"))
    versions = ords.order_versions(binlog_envelopes(spark, folder, ORDERS)).filter(F.col("ts") <= at_seconds)
    return ords.latest_orders(versions).select(*ords.ORDER_COLUMNS)


def first_order_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each order is its user's first."""
    orders = ords.latest_orders(ords.order_versions(binlog_envelopes(spark, folder, ORDERS)))
    return ords.flag_first_orders(orders).select("id", "user_id", "create_time", "if_first_order")


def user_first_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each buyer's first order and number of orders."""
    orders = ords.latest_orders(ords.order_versions(binlog_envelopes(spark, folder, ORDERS)))
    return ords.user_order_state(ords.flag_first_orders(orders))


def allocate_order_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's final amount split over its lines, to the cent."""
    env = binlog_envelopes(spark, folder, ORDERS, LINES)
    orders = ords.latest_orders(ords.order_versions(env))
    details = ords.current_details(ords.detail_versions(env))
    return ords.allocate_amounts(orders, details)


def enriched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders with date, hour, first-order flag and province and user as processed."""
    env = binlog_envelopes(spark, folder, ORDERS, USERS, PROVINCES)
    versions = ords.order_versions(env)
    return ords.enriched_orders(ords.latest_orders(versions), env)


def enriched_details(spark: SparkSession, folder: str) -> DataFrame:
    """Current order lines with the SKU row as it stood when each line version was processed."""
    env = binlog_envelopes(spark, folder, LINES, *CATALOGUE)
    details = ords.current_details(ords.detail_versions(env))
    return ords.enriched_details(details, env)


def wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with their orders and the dimensions as they are now."""
    return ords.restated_wide(binlog_envelopes(spark, folder, ORDERS, LINES, USERS, PROVINCES, *CATALOGUE))


def order_wide_restated(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the order-line wide table, one folder per day of the order; returns the table."""
    rows, path = wide_rows(spark, folder), f"{out_dir or new_run_dir(spark, 'order_wide_restated')}/wide"
    overwrite_day_partitions(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def spu_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated order amounts per product."""
    wide = wide_rows(spark, folder)
    return wide.groupBy("spu_id", "spu_name").agg(F.sum("final_detail_amount").cast(ords.MONEY).alias("amount"))


def revenue_by_province_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily orders and order amount per province."""
    env = binlog_envelopes(spark, folder, ORDERS, PROVINCES)
    orders = ords.latest_orders(ords.order_versions(env)).filter(F.col("create_time").isNotNull())
    provinces = dims.current_dimension(dims.province_rows(dims.table_versions(env, "base_province")), "id",
                                       ["id", "name"])
    out = dims.lookup_current(orders, "province_id", provinces, "id", {"name": "province_name"})
    return (out.withColumn("dt", utc_date(F.col("create_time")))
            .groupBy("dt", "province_id").agg(F.max("province_name").alias("province_name"),
                                              F.count("id").alias("orders"),
                                              F.sum("final_total_amount").cast(ords.MONEY).alias("amount")))


def revenue_by_brand_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily allocated line revenue and units per brand."""
    return (wide_rows(spark, folder).groupBy("dt", "tm_id")
            .agg(F.max("tm_name").alias("tm_name"), F.count(F.lit(1)).alias("lines"),
                 F.sum("sku_num").alias("units"), F.sum("final_detail_amount").cast(ords.MONEY).alias("amount")))


def top_products_by_units(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The best-selling products of each day by units (top ten by default)."""
    units = (wide_rows(spark, folder).filter(F.col("spu_id").isNotNull())
             .groupBy("dt", "spu_id").agg(F.max("spu_name").alias("spu_name"), F.sum("sku_num").alias("units")))
    rank = Window.partitionBy("dt").orderBy(F.col("units").desc(), F.col("spu_id"))
    return (units.withColumn("top_rank", F.row_number().over(rank)).filter(F.col("top_rank") <= top)
            .select("dt", "top_rank", "spu_id", "spu_name", "units"))


def orders_by_demographic(spark: SparkSession, folder: str) -> DataFrame:
    """Daily orders and amount by the buyer's age group and gender as processed."""
    return (enriched_orders(spark, folder).filter(F.col("create_date").isNotNull())
            .groupBy("create_date", "user_age_group", "user_gender")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("final_total_amount").cast(ords.MONEY).alias("amount")))


def orders_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, first orders and amount per day and hour of creation."""
    return (enriched_orders(spark, folder).filter(F.col("create_time").isNotNull())
            .groupBy("create_date", "create_hour")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("if_first_order") == "1", 1)).alias("first_orders"),
                 F.sum("final_total_amount").cast(ords.MONEY).alias("amount")))


def sliding_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Line value per SKU over 20-second windows sliding by 10 seconds of line creation time."""
    env = binlog_envelopes(spark, folder, LINES)
    lines = ords.current_details(ords.detail_versions(env)).filter(F.col("create_time").isNotNull())
    return (lines.groupBy("sku_id", F.window("create_time", "20 seconds", "10 seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.col("order_price") * F.col("sku_num")).cast("decimal(18,2)").alias("amount"))
            .select("sku_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "lines", "amount"))


def user_dim_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every past state of each user with the period in which it was valid."""
    users = dims.user_rows(dims.table_versions(binlog_envelopes(spark, folder, USERS), "user_info"))
    return dims.state_periods(users, "id", ["user_level", "gender", "birthday"])


def order_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose total differs from the sum of their lines, and orders and lines that lack the other."""
    env = binlog_envelopes(spark, folder, ORDERS, LINES)
    return ords.reconcile_lines(ords.latest_orders(ords.order_versions(env)), ords.current_details(ords.detail_versions(env)))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """How often two products are ordered together, and how much more often than by chance."""
    env = binlog_envelopes(spark, folder, ORDERS, LINES, "sku_info")
    orders = ords.order_versions(env).select(F.col("id").alias("order_id")).distinct()
    skus = dims.current_dimension(dims.sku_rows(dims.table_versions(env, "sku_info")), "id", ["id", "spu_id"])
    lines = ords.current_details(ords.detail_versions(env)).select("order_id", "sku_id").join(orders, "order_id", "left_semi")
    return ords.products_bought_together(dims.lookup_current(lines, "sku_id", skus, "id", {"spu_id": "spu_id"}))


def sku_exposure_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and SKU, how often the app showed it and how many were ordered; a missing side counts 0."""
    shown = applog.sku_exposures(read_table(spark, folder, "app_log"))
    sold = ords.daily_sku_sales(ords.current_details(ords.detail_versions(binlog_envelopes(spark, folder, LINES))))
    counts = ["exposures", "devices", "lines", "units"]
    return (shown.unionByName(sold, allowMissingColumns=True).groupBy("dt", "sku_id")
            .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts)))
