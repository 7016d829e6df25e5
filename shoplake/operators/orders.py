"""Order facts: typed versions, current orders, first-order flags, allocation and the wide table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.json import member_text
from shoplake.functions.people import age_group, age_in_years, gender_name
from shoplake.functions.time import parse_utc_datetime, utc_date, utc_hour_text
from shoplake.operators import dimensions as dims
from shoplake.sources.topics import POSITION

ORDER_COLUMNS = ["id", "province_id", "order_status", "user_id", "final_total_amount",
                 "benefit_reduce_amount", "original_total_amount", "feight_fee",
                 "expire_time", "create_time", "operate_time"]
DETAIL_COLUMNS = ["id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "create_time"]
SKU_LOOKUP_COLUMNS = ["spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name"]
WIDE_COLUMNS = ["order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
                "sku_price", "sku_num", "sku_name", "benefit_reduce_amount", "original_total_amount",
                "feight_fee", "final_total_amount", "final_detail_amount", "if_first_order",
                "province_name", "province_area_code", "user_age_group", "user_gender", "dt",
                "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name"]
MONEY = "decimal(18,2)"


def _money(path: str) -> Column:
    return F.try_variant_get(F.col("_data"), path, MONEY)


def _long(path: str) -> Column:
    return F.try_variant_get(F.col("_data"), path, "bigint")


def _time(path: str) -> Column:
    return parse_utc_datetime(member_text(F.col("_data"), path))


def order_versions(env: DataFrame) -> DataFrame:
    """Typed order versions; numbers may arrive as JSON numbers or quoted text."""
    return dims.table_versions(env, "order_info").select(
        *POSITION, "msg_time", "ts", F.col("key").alias("id"), _long("$.province_id").alias("province_id"),
        member_text(F.col("_data"), "$.order_status").alias("order_status"),
        _long("$.user_id").alias("user_id"),
        _money("$.final_total_amount").alias("final_total_amount"),
        _money("$.benefit_reduce_amount").alias("benefit_reduce_amount"),
        _money("$.original_total_amount").alias("original_total_amount"),
        _money("$.feight_fee").alias("feight_fee"),
        _time("$.expire_time").alias("expire_time"), _time("$.create_time").alias("create_time"),
        _time("$.operate_time").alias("operate_time"))


def detail_versions(env: DataFrame) -> DataFrame:
    return dims.table_versions(env, "order_detail").select(
        *POSITION, "msg_time", "ts", F.col("key").alias("id"), _long("$.order_id").alias("order_id"),
        _long("$.sku_id").alias("sku_id"), _money("$.order_price").alias("order_price"),
        _long("$.sku_num").alias("sku_num"), member_text(F.col("_data"), "$.sku_name").alias("sku_name"),
        _time("$.create_time").alias("create_time"))


def latest_orders(versions: DataFrame) -> DataFrame:
    """One version per order: latest operate_time (nulls lowest), then greater offset."""
    return dims.newest_per_key(versions, ["id"], [F.col("operate_time").desc_nulls_last(),
                                                  F.col("msg_offset").desc()])


def current_details(versions: DataFrame) -> DataFrame:
    """One version per order line: greatest (ts, offset)."""
    return dims.newest_per_key(versions, ["id"], [F.col("ts").desc_nulls_last(), F.col("msg_offset").desc()])


def first_orders(orders: DataFrame) -> DataFrame:
    """Each user's first order: smallest (create_time, id), one row per user.

    An aggregate, not a per-user window, so a user with a third of all orders
    is folded map-side before the shuffle.
    """
    first = (orders.filter(F.col("user_id").isNotNull() & F.col("create_time").isNotNull())
             .groupBy("user_id").agg(F.min(F.struct("create_time", "id")).alias("_first")))
    return first.select("user_id", F.col("_first.id").alias("first_order_id"),
                        F.col("_first.create_time").alias("first_create_time"))


def flag_first_orders(orders: DataFrame) -> DataFrame:
    """``if_first_order`` = "1" for each user's first order, "0" for the others, null without user or time."""
    first = first_orders(orders).select(F.col("user_id").alias("_uid"), "first_order_id")
    flagged = orders.join(first, F.col("user_id") == F.col("_uid"), "left")
    flag = (F.when(F.col("user_id").isNull() | F.col("create_time").isNull(), F.lit(None).cast("string"))
            .when(F.col("id") == F.col("first_order_id"), F.lit("1")).otherwise(F.lit("0")))
    return flagged.withColumn("if_first_order", flag).drop("_uid", "first_order_id")


def user_order_state(flagged: DataFrame) -> DataFrame:
    """The keyed user state: first order id, its create time and the number of orders."""
    first = F.col("if_first_order") == F.lit("1")
    return (flagged.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max(F.when(first, F.col("id"))).alias("first_order_id"),
        F.max(F.when(first, F.col("create_time"))).alias("first_create_time"),
        F.count("id").alias("orders")))


def _floor_div(a: Column, b: Column) -> Column:
    """Whole quotient, exact: a decimal division would round before it is cut off."""
    a, b = a.cast("decimal(38,0)"), b.cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def allocate_amounts(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Split each order's final total over its lines pro rata to line value, in whole cents.

    Lines other than the highest id get floor(total x value / sum of values);
    the highest id takes the remainder, or everything when the values sum to 0.
    Lines are grouped by order id, which never holds more than an order's lines.
    """
    o = orders.select(F.col("id").alias("_oid"),
                      (F.col("final_total_amount") * 100).cast("decimal(38,0)").alias("_total"))
    lines = (details.join(o, F.col("order_id") == F.col("_oid"), "inner")
             .select(F.col("id").alias("order_detail_id"), "order_id", "_total",
                     F.coalesce(F.col("order_price") * 100 * F.col("sku_num"), F.lit(0))
                     .cast("decimal(38,0)").alias("_value")))
    per_order = Window.partitionBy("order_id")
    lines = (lines.withColumn("_sum", F.sum("_value").over(per_order))
             .withColumn("_last", F.max("order_detail_id").over(per_order)))
    share = F.when(F.col("_sum") == 0, F.lit(0)).otherwise(_floor_div(F.col("_total") * F.col("_value"), F.col("_sum")))
    lines = lines.withColumn("_share", F.when(F.col("order_detail_id") == F.col("_last"), F.lit(None)).otherwise(share))
    lines = lines.withColumn("_others", F.coalesce(F.sum("_share").over(per_order), F.lit(0)))
    cents = F.coalesce(F.col("_share"), F.col("_total") - F.col("_others"))
    return lines.select("order_detail_id", "order_id",
                        (cents.cast("decimal(38,0)") / 100).cast(MONEY).alias("final_detail_amount"))


def enriched_orders(orders: DataFrame, env: DataFrame) -> DataFrame:
    """Orders with date, hour, first-order flag and the province and user as of the version's ts."""
    provinces = dims.validity_intervals(dims.province_rows(dims.table_versions(env, "base_province")), "id")
    users = dims.validity_intervals(dims.user_rows(dims.table_versions(env, "user_info")), "id")
    out = flag_first_orders(orders)
    out = (out.withColumn("create_date", utc_date(F.col("create_time")))
           .withColumn("create_hour", utc_hour_text(F.col("create_time"))))
    out = dims.as_of_join(out, "province_id", "ts", provinces, "id",
                          {"name": "province_name", "area_code": "province_area_code"})
    out = dims.as_of_join(out, "user_id", "ts", users, "id",
                          {"age_group": "user_age_group", "gender_name": "user_gender"})
    return out.select(*ORDER_COLUMNS, "create_date", "create_hour", "if_first_order", "province_name",
                      "province_area_code", "user_age_group", "user_gender")


def enriched_details(details: DataFrame, env: DataFrame) -> DataFrame:
    """Order lines with product, brand and category from the SKU version current at the line's ts."""
    skus = dims.validity_intervals(dims.enriched_sku_rows(env), "id")
    out = dims.as_of_join(details, "sku_id", "ts", skus, "id", {c: c for c in SKU_LOOKUP_COLUMNS})
    return out.select(*DETAIL_COLUMNS, *SKU_LOOKUP_COLUMNS)


def current_skus(env: DataFrame) -> DataFrame:
    """Current SKUs with the current names of their category, product and brand."""
    def latest(rows: DataFrame, key: str) -> DataFrame:
        return dims.newest_per_key(rows, [key], [F.col("ts").desc_nulls_last(), F.col("msg_offset").desc()])

    skus = latest(dims.sku_rows(dims.table_versions(env, "sku_info")), "id")
    spu = latest(dims.spu_rows(dims.table_versions(env, "spu_info")), "id")
    tm = latest(dims.trademark_rows(dims.table_versions(env, "base_trademark", "$.data.tm_id")), "tm_id")
    c3 = latest(dims.category3_rows(dims.table_versions(env, "base_category3")), "id")
    out = dims.lookup_current(skus, "category3_id", c3, "id", {"name": "category3_name"})
    out = dims.lookup_current(out, "spu_id", spu, "id", {"spu_name": "spu_name"})
    out = dims.lookup_current(out, "tm_id", tm, "tm_id", {"tm_name": "tm_name"})
    return out.select(*dims.SKU_COLUMNS)


def restated_wide(env: DataFrame) -> DataFrame:
    """Order-line wide rows from current orders, lines and dimensions at the end of the feed."""
    orders = flag_first_orders(latest_orders(order_versions(env)))
    details = current_details(detail_versions(env))
    alloc = allocate_amounts(orders, details).select(F.col("order_detail_id").alias("_adid"),
                                                     "final_detail_amount")
    provinces = dims.current_dimension(dims.province_rows(dims.table_versions(env, "base_province")), "id",
                                       ["id", "name", "area_code"])
    users = dims.current_dimension(dims.user_rows(dims.table_versions(env, "user_info")), "id",
                                   ["id", "birthday", "gender"])
    o = orders.select(F.col("id").alias("order_id"), "order_status", "create_time", "user_id", "province_id",
                      "benefit_reduce_amount", "original_total_amount", "feight_fee", "final_total_amount",
                      "if_first_order")
    d = details.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("_doid"), "sku_id",
                       F.col("order_price").alias("sku_price"), "sku_num", "sku_name")
    wide = d.join(o, F.col("_doid") == F.col("order_id"), "inner").drop("_doid")
    wide = wide.join(alloc, F.col("order_detail_id") == F.col("_adid"), "left").drop("_adid")
    wide = dims.lookup_current(wide, "province_id", provinces, "id",
                               {"name": "province_name", "area_code": "province_area_code"})
    wide = dims.lookup_current(wide, "user_id", users, "id",
                               {"id": "_user_found", "birthday": "_birthday", "gender": "_gender"})
    wide = wide.withColumn("dt", utc_date(F.col("create_time")))
    wide = (wide.withColumn("user_age_group", age_group(age_in_years(F.col("_birthday"), F.col("dt"))))
            .withColumn("user_gender", F.when(F.col("_user_found").isNotNull(), gender_name(F.col("_gender")))))
    wide = dims.lookup_current(wide, "sku_id", current_skus(env), "id", {c: c for c in SKU_LOOKUP_COLUMNS})
    return wide.select(*WIDE_COLUMNS)


def reconcile_lines(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Each order's original total beside the sum of its lines, with orders and lines that lack the other side.

    ``status`` is the first that applies: no_order, no_lines, mismatch, ok. Lines
    are summed before the join, so an order of many lines is one row in it.
    """
    value = F.coalesce(F.col("order_price") * F.col("sku_num"), F.lit(0))
    sums = (details.filter("order_id is not null").groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(value).cast(MONEY).alias("line_total")))
    o = orders.select(F.col("id").alias("order_id"), F.col("original_total_amount").alias("order_total"), F.lit(True).alias("_ordered"))
    status = (F.when(F.col("_ordered").isNull(), "no_order").when(F.col("lines").isNull(), "no_lines")
              .when(F.col("order_total").isNull() | (F.col("order_total") != F.col("line_total")), "mismatch").otherwise("ok"))
    return (o.join(sums, "order_id", "full")
            .select("order_id", "order_total", F.coalesce("lines", F.lit(0)).alias("lines"),
                    F.coalesce("line_total", F.lit(0)).cast(MONEY).alias("line_total"), status.alias("status")))


def products_bought_together(order_products: DataFrame) -> DataFrame:
    """Pairs of products that share an order: how many orders hold both and each, and the pair's lift.

    ``order_products`` has ``order_id`` and ``spu_id``, repeats allowed. Orders with
    the same set of products are counted once for all before pairs are formed, so
    the work follows the number of different baskets.
    """
    baskets = (order_products.filter("order_id is not null and spu_id is not null").groupBy("order_id")
               .agg(F.array_sort(F.collect_set("spu_id")).alias("basket")).groupBy("basket").agg(F.count(F.lit(1)).alias("n")))
    total = baskets.agg(F.sum("n")).scalar()
    single = baskets.select("n", F.explode("basket").alias("spu")).groupBy("spu").agg(F.sum("n").alias("holding"))
    firsts = baskets.filter(F.size("basket") > 1).select("n", "basket", F.posexplode("basket").alias("place", "spu_a"))
    pairs = (firsts.select("n", "spu_a", F.explode(F.expr("slice(basket, place + 2, size(basket))")).alias("spu_b"))
             .groupBy("spu_a", "spu_b").agg(F.sum("n").alias("orders")))
    for side in "ab":
        pairs = pairs.join(single.select(F.col("spu").alias(f"spu_{side}"), F.col("holding").alias(f"orders_{side}")), f"spu_{side}")
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("spu_a", "spu_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def daily_sku_sales(details: DataFrame) -> DataFrame:
    """Lines and units ordered per SKU and UTC day of the line's creation."""
    return (details.filter("sku_id is not null and create_time is not null").groupBy(utc_date(F.col("create_time")).alias("dt"), "sku_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("sku_num", F.lit(0))).alias("units")))
