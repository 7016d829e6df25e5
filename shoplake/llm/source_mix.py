"""Mix documents of several sources to target weights in a fixed, even order.

The mix is a row of slots of equal size in words. Slot k belongs to the source
whose range of the cumulative weights holds the point k * golden ratio modulo 1;
such points fill the unit interval evenly, so every stretch of the mix, not only
the whole, has close to the target weights. Each source's documents stand in a
shuffled order, cut into blocks of one slot's size, and the source's n-th slot
takes its n-th block. A source that is too small for its weight is gone through
again, up to a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from shoplake.llm.frames import parted_by_ids, stored

GOLDEN = 0.6180339887498949
SLOTS = 1 << 18
SEGMENT_SLOTS = 4096
BUCKETS = 1024
MOST_PASSES = 3

WORD = r"[^\x20\x09-\x0D]+"
ROW = "row of the mix"


def _word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sizes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source", row: str | None = None) -> DataFrame:
    """`doc_id`, `copy`, `source` and `size`, the number of words between white space (null text: 0).

    `copy` tells rows of the same id apart. `row` names a column to keep.
    """
    kept = [row] if row else []
    counted = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                          _word_count(text).alias("size"), *kept)
    return _numbered(counted, kept)


def _numbered(counted: DataFrame, kept: list[str]) -> DataFrame:
    return counted.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("source", "size", *kept)))


def source_targets(spark: SparkSession, sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   most_passes: int = MOST_PASSES) -> DataFrame:
    """`source`, `source_size`, `target`: how many words of each source the mix should take.

    Sources in order, null last, get the weights in turn. They share the size of
    all documents. No target exceeds `most_passes` times its source's size; what is
    cut off goes to the others by weight, until none is above. The table has one
    row for each source.
    """
    rows = sorted(sized.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                  key=lambda r: (r.source is None, (r.source or "").encode("utf-8", "surrogatepass")))
    open_, left = {i: weights[i % len(weights)] for i, r in enumerate(rows)}, float(sum(r["size"] for r in rows))
    targets = [0.0] * len(rows)
    while open_:
        total = sum(open_.values())
        full = [i for i, w in open_.items() if left * w / total > most_passes * rows[i]["size"]]
        if not full:
            for i, w in open_.items():
                targets[i] = left * w / total
            break
        for i in full:
            targets[i] = float(most_passes * rows[i]["size"])
            del open_[i]
        left = sum(r["size"] for r in rows) - sum(targets)
    return spark.createDataFrame([(r.source, r["size"], t) for r, t in zip(rows, targets)],
                                 "source string, source_size long, target double")


def schedule(spark: SparkSession, targets: DataFrame, slots: int = SLOTS) -> DataFrame:
    """`slot`, `source`, `rank`: which source each slot takes its next block from."""
    parts = sorted((r for r in targets.collect() if r.target > 0), key=lambda r: (r.source is None, (r.source or "").encode("utf-8", "surrogatepass")))
    whole, ends, total = sum(r.target for r in parts), [], 0.0
    for r in parts:
        total += r.target
        ends.append(total / whole)
    if not parts:
        return spark.createDataFrame([], "slot long, source string, rank long")
    # The first range whose end is above the point.
    place = F.least(F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= F.col("point"))), F.lit(len(ends) - 1))
    drawn = (spark.range(slots).select(F.col("id").alias("slot"), F.pmod(F.col("id") * F.lit(GOLDEN), F.lit(1.0)).alias("point"))
             .select("slot", place.alias("place"), F.floor(F.col("slot") / SEGMENT_SLOTS).alias("segment")))
    # A rank is the count in earlier segments plus the rank within the slot's own.
    before = Window.partitionBy("place").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (drawn.groupBy("segment", "place").agg(F.count("*").alias("n"))
               .select("segment", "place", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    within = F.row_number().over(Window.partitionBy("segment", "place").orderBy("slot"))
    names = spark.createDataFrame([(i, r.source) for i, r in enumerate(parts)], "place int, source string")
    return (drawn.withColumn("within", within).join(earlier, ["segment", "place"]).join(names, "place")
            .select("slot", "source", (F.col("earlier") + F.col("within") - 1).alias("rank")))


def _key(source: Column) -> Column:
    """A source as a join key that also matches null."""
    return F.struct(source.isNull().alias("none"), F.coalesce(source, F.lit("")).alias("name"))


def _place(copy: Column, seed: int, doc_id: str = "doc_id") -> Column:
    """Where a document stands in its source's shuffled order."""
    return F.xxhash64(doc_id, copy, F.lit(seed))


def positions(sized: DataFrame, seed: int = 0) -> DataFrame:
    """Append `at`: the number of the source's words that stand before a document in its shuffled order.

    Documents are dealt to buckets by hash; a running sum within each bucket adds to
    the sizes of the buckets before it, so no task sees a whole source.
    """
    dealt = sized.withColumn("place", _place(F.col("copy"), seed)).withColumn("bucket", F.pmod("place", F.lit(BUCKETS)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("source", "bucket").agg(F.sum("size").alias("n"))
               .select(_key(F.col("source")).alias("key"), "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    inner = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "copy").rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("within", F.coalesce(F.sum("size").over(inner), F.lit(0))).withColumn("key", _key(F.col("source")))
            .join(offsets, ["key", "bucket"]).select("doc_id", "copy", "source", "size", (F.col("offset") + F.col("within")).alias("at")))


def mix_plan(spark: SparkSession, sized: DataFrame, targets: DataFrame, slots: int = SLOTS,
             most_passes: int = MOST_PASSES, seed: int = 0) -> DataFrame:
    """The mix in order: `slot`, `doc_id`, `copy`, `from_word`, `to_word`, `pass`.

    A row is a piece of a document that the slot takes. Documents without words are
    in no slot. Rows with the same id are mixed as documents of their own.
    """
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    block = max(1, round(total / slots))
    slots = round(total / block)
    words = F.col("at") + F.col("pass") * F.col("source_size")
    placed = (positions(sized.where("size > 0"), seed).withColumn("key", _key(F.col("source")))
              .join(F.broadcast(targets.select(_key(F.col("source")).alias("key"), "source_size", "target")), "key")
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1))))
              # Beyond the target, with room for the schedule's unevenness, no slot can reach.
              .where(words <= F.col("target") + F.lit(64 * block))
              .withColumn("begin", words)
              .withColumn("rank", F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("begin") + F.col("size") - 1) / block)))))
    taken = schedule(spark, targets, slots).select("slot", _key(F.col("source")).alias("key"), "rank")
    return placed.join(taken, ["key", "rank"]).select(
        "slot", "doc_id", "copy",
        F.greatest(F.lit(0), F.col("rank") * block - F.col("begin")).alias("from_word"),
        F.least(F.col("size"), (F.col("rank") + 1) * block - F.col("begin")).alias("to_word"), "pass")


def words_taken(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), slots: int = SLOTS,
                most_passes: int = MOST_PASSES, seed: int = 0, text: str = "text", doc_id: str = "doc_id",
                source: str = "source", row: str | None = None) -> DataFrame:
    """Per document: `doc_id`, `size`, `source_size`, `target` of its source, and `taken`, the words the mix takes of it.

    Repeats count, so `taken` can be up to `most_passes` times `size`. `row` names a
    column to keep, by which rows of the same id or without one can be told apart.
    """
    taken = _taken(spark, stored(spark, sizes(docs, text, doc_id, source, row)), weights, slots, most_passes, seed)
    return taken.select("doc_id", "size", "source_size", "target", "taken", *([row] if row else []))


def _taken(spark: SparkSession, sized: DataFrame, weights: tuple[float, ...], slots: int, most_passes: int, seed: int) -> DataFrame:
    """Append `key` (the source), `source_size`, `target` and `taken` to documents with their sizes."""
    targets = source_targets(spark, sized, weights, most_passes)
    taken = (mix_plan(spark, sized, targets, slots, most_passes, seed)
             .groupBy("doc_id", "copy").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken")))
    taken = taken.select(F.col("doc_id").alias("id"), F.col("copy").alias("of"), "taken")
    return (sized.withColumn("key", _key(F.col("source")))
            .join(F.broadcast(targets.withColumn("key", _key(F.col("source"))).drop("source")), "key")
            .join(taken, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("of")), "left")
            .drop("id", "of").withColumn("taken", F.coalesce("taken", F.lit(0))))


def with_words_taken(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), slots: int = SLOTS,
                     most_passes: int = MOST_PASSES, seed: int = 0, text: str = "text", doc_id: str = "doc_id",
                     source: str = "source") -> DataFrame:
    """Append `size`, `source_size`, `target` and `taken`, as `words_taken` gives them, to whole documents.

    The mix takes all documents of a source equally often up to some bucket of its
    shuffled order, and once less after it. So a document's bucket tells what is
    taken of it, and only those for which that is wrong, in the last bucket or with
    a repeated id, are joined with what the plan takes. Other texts are not shuffled.
    """
    # Ids can be null or repeated, so each row gets a key; it is stored, since it would not be the same when computed again.
    own = {name: f"own {name}" for name in docs.columns}
    keyed = stored(spark, docs.withColumnsRenamed(own).withColumns({ROW: F.monotonically_increasing_id(), "size": _word_count(own[text])}))
    counted = keyed.select(F.col(own[doc_id]).alias("doc_id"), F.col(own[source]).alias("source"), "size", ROW)
    bucket = F.pmod(_place(F.lit(1), seed), F.lit(BUCKETS))
    taken = stored(spark, _taken(spark, stored(spark, _numbered(counted, [ROW])), weights, slots, most_passes, seed).withColumn("bucket", bucket))

    times = F.when((F.col("copy") == 1) & (F.col("size") > 0), F.floor(F.col("taken") / F.col("size")))
    rules = stored(spark, taken.groupBy("key").agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.min(times).alias("least"),
        F.max(F.when(times.isNotNull(), F.struct(times.alias("times"), "bucket"))).alias("last")))
    by_rule = F.coalesce(F.col("size") * F.when(F.col("bucket") <= F.col("last.bucket"), F.col("last.times")).otherwise(F.col("least")), F.lit(0))
    others = stored(spark, taken.drop("source_size", "target").join(F.broadcast(rules), "key").where(F.col("taken") != by_rule)
                    .select(ROW, F.col("taken").alias("exactly")))

    possible, plain = parted_by_ids(keyed, others, ROW)
    rows = possible.join(others, ROW, "left").unionByName(plain.withColumn("exactly", F.lit(None).cast("long")))
    return (rows.withColumns({"key": _key(F.col(own[source])), "bucket": F.pmod(_place(F.lit(1), seed, own[doc_id]), F.lit(BUCKETS))})
            .join(F.broadcast(rules), "key").withColumn("taken", F.coalesce("exactly", by_rule))
            .select(*(F.col(f"`{own[name]}`").alias(name) for name in docs.columns), "size", "source_size", "target", "taken"))
