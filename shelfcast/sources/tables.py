"""Parquet tables of the ledger: invoice lines, the text export and the exclusion list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER = "invoice_lines"
TEXT_EXPORT = "text_extract"
EXCLUSIONS = "stock_exclusions"

LEDGER_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
    "source_sheet",
    "loaded_at",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LEDGER)


def exclusions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EXCLUSIONS)


def text_export(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TEXT_EXPORT)


def stamp(spark: SparkSession, root: str) -> str:
    """Sizes and times of the ledger's files; another stamp means that they have changed."""
    parts = []
    for name in (LEDGER, TEXT_EXPORT, EXCLUSIONS):
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path):
            parts.append(f"{name}:{files.getContentSummary(path).getLength()}:{files.getFileStatus(path).getModificationTime()}")
    return ",".join(parts)


def ledger_bytes(spark: SparkSession, root: str) -> int:
    """Size of the ledger's files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, LEDGER))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getContentSummary(path).getLength() if files.exists(path) else 0
