"""From raw documents to a training mix, in stages.

Each stage gets the documents that its predecessor kept and returns those that it
keeps, with the columns of `documents`, whatever their names; the last one adds what
the mix takes of each, in the place of columns that have these names already. Every stage's result is written to the shared checkpoint folder, so a
failure costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.llm import compression_quality, source_mix
from shoplake.llm.decontamination import with_benchmark_hits
from shoplake.llm.frames import remainder, stored
from shoplake.llm.near_duplicates import without_near_duplicates
from shoplake.llm.pseudonyms import with_pseudonyms
from shoplake.llm.queries import pseudonym_key

LEAST_QUALITY = 0.5


MIX_COLUMNS = ["size", "source_size", "target", "taken"]


def kept_by(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The documents for which a column that `judge` adds meets the condition. Their own columns can have the same names."""
    own = {name: f"own {name}" for name in docs.columns if name not in ("doc_id", "text")}
    judged = judge(docs.withColumnsRenamed(own)).where(condition)
    return judged.select(*(F.col(f"`{own.get(name, name)}`").alias(name) for name in docs.columns))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model finds likelier bad than good, empty ones included."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(remainder("doc_id", 4) != 2)
    model = compression_quality.train(docs, labels)
    return kept_by(docs, lambda own: compression_quality.with_quality(own, model), f"score >= {LEAST_QUALITY}")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(spark, docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return kept_by(docs, lambda own: with_benchmark_hits(own, benchmark), "n_hit = 0")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms; `n_chars` follows the new text."""
    return with_pseudonyms(docs, pseudonym_key(spark)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the mix takes from, with `size`, `source_size`, `target` and `taken` in words."""
    return source_mix.with_words_taken(spark, docs.drop(*MIX_COLUMNS)).where("taken > 0")


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("personal_data", replace_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir))
    return docs
