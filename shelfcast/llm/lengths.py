"""Exact histogram of encoded lengths, answering totals for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm import words
from shelfcast.llm.storage import stored
from shelfcast.llm.tokens import encoder

SPAN = 1024


def token_lengths(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; null and empty texts have 0."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in words.pieces(batch.column("text")):
                n = encoder(tokenizer).lengths(texts)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)), pa.array(n, pa.int64())], ["doc_id", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, "doc_id long, n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens`` of the given rows, with sums over all shorter and longer ones.

    - ``documents``: documents of this length
    - ``documents_longer``, ``tokens_longer``: those a context of this length would cut
    - ``tokens_truncated``: tokens left of the whole corpus when each document is cut to this length
    - ``quantile``: share of documents of at most this length

    An empty table gives no rows. Sums run over spans of 1,024 lengths and then
    within each, so no task orders the whole histogram.
    """
    counts = stored(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("documents")).withColumn("span", F.floor(F.col("n_tokens") / SPAN)),
        "length-counts",
    )
    tokens = F.col("documents") * F.col("n_tokens")
    spans = counts.groupBy("span").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    above = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    spans = spans.select(
        "span",
        F.coalesce(F.sum("d").over(above), F.lit(0)).alias("d_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
        F.sum("d").over(everything).alias("d_all"),
        F.sum("t").over(everything).alias("t_all"),
    )
    longer = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    out = (
        counts.withColumn("d_longer", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
        .withColumn("t_longer", F.coalesce(F.sum(tokens).over(longer), F.lit(0)))
        .join(spans, "span")
        .withColumn("documents_longer", F.col("d_longer") + F.col("d_above"))
        .withColumn("tokens_longer", F.col("t_longer") + F.col("t_above"))
    )
    return out.select(
        "n_tokens",
        "documents",
        "documents_longer",
        "tokens_longer",
        (F.col("t_all") - F.col("tokens_longer") + F.col("documents_longer") * F.col("n_tokens")).alias("tokens_truncated"),
        (1 - F.col("documents_longer") / F.col("d_all")).alias("quantile"),
    )
