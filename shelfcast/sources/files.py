"""File-level sources and sinks: CSV ledger exports, fingerprints, typed exports, gated publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def source_fingerprint(spark: SparkSession, paths: list[str], expected: dict[str, str] | None = None) -> DataFrame:
    """path, bytes, sha256 and passed for every data file under ``paths``.

    Files are read with the binary-file source, so hashing runs on the
    executors; a file must fit one task (the source's limit is 2 GB).
    """
    expected = expected or {}
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(paths)
        .select(
            F.regexp_replace(F.col("path"), "^file:", "").alias("path"),
            F.col("length").cast("long").alias("bytes"),
            F.sha2(F.col("content"), 256).alias("sha256"),
        )
    )
    if expected:
        rec = spark.createDataFrame(list(expected.items()), "path string, _expected string")
        files = files.join(F.broadcast(rec), "path", "left")
    else:
        files = files.withColumn("_expected", F.lit(None).cast("string"))
    return files.select(
        "path", "bytes", "sha256", (F.col("_expected").isNull() | (F.col("_expected") == F.col("sha256"))).alias("passed")
    )


def export_csv(df: DataFrame, path: str, order: list[str], decimals: int = 4) -> None:
    """Ordered CSV with a header; doubles written with fixed decimals, half away from zero.

    Doubles are first fixed at 9 decimals, so a value such as 3.82625 (stored
    a hair below the tie) rounds the way its decimal reading says.

    A global sort writes part files in key order, so the concatenated files
    are in order without funnelling rows through one task.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            # Fix the value at 9 decimals, then round half away from zero as a decimal.
            fixed = F.round(F.col(f.name).cast("decimal(38,9)"), decimals)
            cols.append(fixed.cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    df.orderBy(*order).select(*cols).write.mode("overwrite").option("header", "true").csv(path)


def parquet_roundtrip(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet (partitioned by the given columns) and read it back.

    The written table is the cut point of a long chain: later queries read
    it instead of recomputing the chain, and it survives lost executors. The
    schema and column order are kept; partition values are not re-typed.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# Legacy and alternative header names of ledger exports, mapped to the ledger's own.
HEADER_RENAMES = {
    "InvoiceNo": "invoice",
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "price",
    "Price": "price",
    "CustomerID": "customer_id",
    "Customer_ID": "customer_id",
    "Customer ID": "customer_id",
    "Country": "country",
}
REQUIRED_LEDGER_COLUMNS = ("invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country")


def _whole(column: str) -> Column:
    """A whole number written as text, possibly as a float; null for ``nan``, fractions and anything else."""
    number = F.expr(f"try_cast({column} AS DOUBLE)")
    return F.when(F.abs(number) < 1e15, F.when(number == F.floor(number), number.cast("long")))


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ledger lines from CSV exports, every key kept as text until typed here.

    Unnamed index columns are dropped, legacy headers renamed, quantities,
    prices and customer numbers (``13085.0``) typed with ``try_cast`` so bad
    values become null, ISO timestamps parsed (bad ones null), and a missing
    ``source_sheet`` defaults to the file's name. Required columns come first.
    """
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    raw = raw.select(*[c for c in raw.columns if not c.startswith("Unnamed") and c != "_c0"], "_metadata.file_name")
    renames = {c: HEADER_RENAMES[c] for c in raw.columns if c in HEADER_RENAMES}
    df = raw.withColumnsRenamed(renames)
    missing = [c for c in REQUIRED_LEDGER_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"ledger export lacks required columns: {missing}")
    typed = {
        "quantity": _whole("quantity"),
        "price": F.expr("try_cast(price AS DOUBLE)"),
        "customer_id": _whole("customer_id"),
        "invoice_date": F.to_timestamp_ntz(F.expr("try_to_timestamp(invoice_date)")),
    }
    df = df.withColumns(typed)
    if "source_sheet" not in df.columns:
        df = df.withColumn("source_sheet", F.col("file_name"))
    rest = [c for c in df.columns if c not in REQUIRED_LEDGER_COLUMNS and c not in ("source_sheet", "file_name")]
    return df.select(*REQUIRED_LEDGER_COLUMNS, "source_sheet", *rest)


def export_table(df: DataFrame, path: str, order: list[str], fmt: str = "csv", decimals: int = 4) -> None:
    """Reproducible export: fixed column and row order, doubles at fixed decimals; CSV or JSON Lines."""
    if fmt == "csv":
        export_csv(df, path, order, decimals)
        return
    if fmt != "json":
        raise ValueError(f"unknown export format {fmt!r}")
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.round(F.col(f.name).cast("decimal(38,9)"), decimals).cast("double").alias(f.name))
        else:
            cols.append(F.col(f.name))
    df.orderBy(*order).select(*cols).write.mode("overwrite").json(path)


def read_typed_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """Read an exported table with its declared schema, so '01234' and '2010-03' stay text."""
    if fmt == "csv":
        return read_typed_csv(spark, path, schema)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    raise ValueError(f"unknown export format {fmt!r}")


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported CSV with an explicit schema, so '01234' and '2010-03' stay text."""
    return spark.read.option("header", "true").schema(schema).csv(path)
