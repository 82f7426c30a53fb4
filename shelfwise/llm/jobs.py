"""One job per corpus operator: (spark, tables_dir) -> DataFrame over the whole table.

Each job runs its operator with the settings meant for production and adds digests of the operator's real output, so a
run can be compared with another one without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (decontamination, exact_search, near_duplicates, near_vectors, packing, quality, ranked_search,
                           repeated_passages, sharding, token_counts, token_files, web_archives)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie inside passages of the benchmark, and from which items."""
    found = decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        "longest_match", "match_start", "match_item")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether it stands for its group."""
    return near_duplicates.group_near_duplicates(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 2048 tokens."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens of the corpus at every context limit."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    marked = repeated_passages.mark_repeated_passages(_table(spark, tables_dir, "documents"))
    return marked.select("row.doc_id", F.col("cleaned").alias("text"), "removed_lines", (F.col("removed_lines") > 0).alias("changed"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids are, read back from the packed files."""
    files = token_files.write_token_files(_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"), end=2)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record of each page, read back from the archives."""
    places = web_archives.write_archives(_table(spark, tables_dir, "pages"))
    return web_archives.read_archives(places, payloads=False).drop("payload", "url")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document, of 8 shards whose counts differ by one at most."""
    placed = sharding.assign_shards(_table(spark, tables_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "home")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document, and whether its label was kept from training."""
    scored = quality.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return scored.select("row.doc_id", quality.held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-equal embeddings that each vector belongs to, and how many vectors it is linked to."""
    return near_vectors.link_near_vectors(_table(spark, tables_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest scores for every twentieth vector, out of all vectors."""
    return exact_search.exact_top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, out of all documents."""
    return ranked_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=10)
