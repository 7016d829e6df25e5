"""Corpus queries over a folder of tables, each (spark, folder) -> DataFrame.

Documents are split into folds by the crc32 of their id. Models learn from some
folds and score all documents, so the others show how well they do on new text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.llm import (compression_quality, decontamination, languages, near_duplicates, phrases, pseudonyms, source_mix as mixing,
                          token_alignment as alignment, toxicity, url_rules, vector_duplicates, warc_archive)
from shoplake.llm.frames import remainder, stored
from shoplake.session import new_run_dir

# Set this to a secret of your own; whoever knows it can undo the pseudonyms.
PSEUDONYM_KEY_SETTING, PSEUDONYM_KEY = "spark.shoplake.pseudonymKey", "change me"

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(PSEUDONYM_KEY_SETTING, PSEUDONYM_KEY)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near copies, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(spark, _table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four of five folds."""
    docs = _table(spark, folder, "documents")
    held_out = remainder("doc_id", 5) == 0
    model = languages.train(docs.where(~held_out))
    return languages.with_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each document's words stand in benchmark passages, and of which items."""
    found = decontamination.with_benchmark_hits(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced, and how many values that were."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.with_pseudonyms(docs, pseudonym_key(spark), found="n_replaced")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, learned from three of four folds."""
    docs, held_out = _table(spark, folder, "documents").select("doc_id", "text"), remainder("doc_id", 4) == 2
    model = compression_quality.train(docs, _table(spark, folder, "labels").where(~held_out))
    return (compression_quality.with_quality(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.with_verdicts(_table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, with the ids of its nearest examples; learned from four of five folds."""
    docs, held_out = _table(spark, folder, "documents").select("doc_id", "text"), remainder("doc_id", 5) == 0
    index = toxicity.train(docs, _table(spark, folder, "labels").where(~held_out))
    return (toxicity.with_toxicity(docs, index)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources with weights 5, 2 and 1 takes."""
    return mixing.words_taken(spark, _table(spark, folder, "documents"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """How many near copies each embedding has, and the group that they form."""
    return vector_duplicates.near_vectors(spark, _table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into web archives that hold each payload once, and report the records read back."""
    path = f"{new_run_dir(spark, 'archived_pages')}/warc"
    warc_archive.write_archive(spark, _table(spark, folder, "pages"), path)
    records = warc_archive.restored(spark, warc_archive.read_archive(spark, path), payload_bytes=F.octet_length("payload").cast("long"),
                                    payload_digest=F.sha1("payload"))
    return records.select(warc_archive.id_field("WARC-Record-ID").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          warc_archive.header_field("WARC-Type").alias("record_type"),
                          warc_archive.id_field("WARC-Refers-To").cast("long").alias("refers_to"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most tightly bound phrases of each language."""
    return phrases.collocations(spark, _table(spark, folder, "documents"))


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level tokenizer and a sentence-piece model cut each document, and where they agree.

    `tokenizers` is the folder of both files; the environment variable TOKENIZER_DIR names it by default.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    vocabularies = alignment.read_vocabularies(f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
    groups = alignment.with_token_groups(spark, _table(spark, folder, "documents").select("doc_id", "text"), vocabularies)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    digested = stored(spark, groups.select("doc_id", "n_a", "n_b", "n_groups", "links", digest.alias("groups_sha256")))
    return (alignment.with_link_counts(spark, digested, vocabularies)
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
