"""The corpus operators applied to the tables of a folder.

Each function takes a session and a folder with ``documents``, ``pages``,
``benchmark``, ``labels`` and ``embeddings``, and returns its result lazily.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import caps, collisions, decontaminate, lengths, lines, mixing, ngrams, pii, pivots, quality, warc, wavelet
from shelfcast.llm.storage import new_folder, stored

END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def archive_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and list the records read back from the archives."""
    path = new_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path, payloads=False)


def token_files_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all texts as token shards and locate every document in them."""
    path = new_folder(spark, "tokens")
    wavelet.write_tokens(_table(spark, folder, "documents"), path, _tokenizer(), END_ID)
    return wavelet.read_tokens(spark, path)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data per document, with counts and a digest of the fixed patterns' spans."""
    found = pii.find_personal_data(_table(spark, folder, "documents"))
    secret = pii.KINDS.index("secret")
    kinds = F.array(*map(F.lit, pii.KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["stop"])), ",")

    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == pii.KINDS.index(k))).cast("long").alias(f"n_{k}")
    return found.select(
        "doc_id", *map(count, pii.KINDS), F.sha2(joined(F.filter("spans", lambda s: s["kind"] != secret)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )


def context_length_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens kept or cut at every context length."""
    return lengths.length_histogram(lengths.token_lengths(_table(spark, folder, "documents"), _tokenizer()))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that sources count by the square root of their size."""
    documents = _table(spark, folder, "documents")
    return mixing.poisson_mix(documents, mixing.replication_rates(documents, mixing.smoothed_targets(documents, 0.5)))


def frequent_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped per document because ten or more documents hold them, and a digest of what stays."""
    kept = lines.drop_frequent_lines(_table(spark, folder, "documents"), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned without the third of the labels that is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = _table(spark, folder, "labels").filter(~held_out)
    scored = quality.score_quality(_table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, and which."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95."""
    return caps.link_vectors(_table(spark, folder, "embeddings"), 0.95)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are nine tenths the same."""
    return ngrams.link_near_copies(_table(spark, folder, "documents"), size=3, similarity="0.9")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as one codebook index per quarter, with its error and that of all vectors with its label."""
    rows, codebooks = pivots.compress(_table(spark, folder, "embeddings"), keep=("label",))
    rows = stored(rows, "vector-codes")
    labels = stored(rows.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    numbers = ",".join(str(x) for book in codebooks for entry in book.tolist() for x in entry)
    pairs = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return rows.join(labels, rows["label"].eqNullSafe(labels["label"])).select(
        "vec_id", pairs.alias("code"), "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return collisions.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, 10)
