"""Exact token totals for every context limit, from a histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tokens import encoder
from shelfwise.llm.words import slices
from shelfwise.session import materialize

SLICE_BYTES = 8 << 20
#: Lengths that one step of the suffix sums covers.
SPAN = 1024


def length_histogram(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(n_tokens, documents): how many documents encode to each number of tokens. Null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                lengths, n = np.unique(np.diff(encode(part.column("text"))[1]), return_counts=True)
                yield pa.record_batch([pa.array(lengths), pa.array(n)], ["n_tokens", "documents"])

    counted = documents.select("text").mapInArrow(count, "n_tokens long, documents long")
    return counted.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """One row for each length that occurs, which is also a context limit.

    Returns n_tokens, documents (of that length), documents_at_least and tokens_at_least (of that length or longer),
    truncated_tokens (what is left of the whole corpus when longer documents are cut to n_tokens) and share_at_most
    (the part of all documents that fit whole, so the smallest n_tokens with a share of q is the q-quantile). Between
    two rows, each further token of the limit adds the documents of the next row. An empty table gives no rows.
    """
    histogram = materialize(length_histogram(documents, vocabulary), "lengths").withColumn("span", F.expr(f"n_tokens DIV {SPAN}"))
    tokens = F.col("n_tokens") * F.col("documents")
    longer = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = histogram.groupBy("span").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    spans = spans.select("span", F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("more_documents"),
                         F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("more_tokens"))
    total = histogram.agg(F.sum("documents").alias("all_documents"), F.sum(tokens).alias("all_tokens"))
    inside = Window.partitionBy("span").orderBy(F.desc("n_tokens"))
    found = histogram.join(spans, "span").select(
        "n_tokens", "documents", (F.sum("documents").over(inside) + F.col("more_documents")).alias("documents_at_least"),
        (F.sum(tokens).over(inside) + F.col("more_tokens")).alias("tokens_at_least"))
    return found.join(F.broadcast(total)).select(
        "n_tokens", "documents", "documents_at_least", "tokens_at_least",
        (F.col("all_tokens") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("documents_at_least")).alias("truncated_tokens"),
        (1 - (F.col("documents_at_least") - F.col("documents")) / F.col("all_documents")).alias("share_at_most"))
