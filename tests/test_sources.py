"""CSV ledger exports, typed exports and their read-back."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from shelfcast.sources import files


def test_read_transactions_csv_types_and_renames(spark, tmp_path):
    # A made-up export in the legacy layout: an index column, float customer numbers, one bad date.
    csv = tmp_path / "export_2022.csv"
    csv.write_text(
        ",InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        "0,536365,85123A,WHITE HANGING HEART,6,2022-12-01 08:26:00,2.55,17850.0,United Kingdom\n"
        "1,C536379,D,Discount,-1,not a date,27.5,,United Kingdom\n"
    )
    df = files.read_transactions_csv(spark, str(csv))
    assert df.columns[:9] == [*files.REQUIRED_LEDGER_COLUMNS, "source_sheet"]
    rows = {r["invoice"]: r for r in df.collect()}
    first = rows["536365"]
    assert (first["quantity"], first["price"], first["customer_id"]) == (6, 2.55, 17850)
    assert first["invoice_date"] == datetime(2022, 12, 1, 8, 26)
    assert first["source_sheet"] == "export_2022.csv"
    assert rows["C536379"]["invoice_date"] is None and rows["C536379"]["customer_id"] is None


def test_json_export_round_trip_keeps_text_keys(spark, tmp_path):
    df = spark.createDataFrame(
        [("01234", "2022-03", 1.23456789), ("00007", "2022-04", 2.5)], "stock_code string, month string, value double"
    )
    path = str(tmp_path / "out")
    files.export_table(df, path, ["stock_code"], fmt="json", decimals=4)
    back = files.read_typed_table(spark, path, df.schema, fmt="json").orderBy("stock_code").collect()
    assert [r["stock_code"] for r in back] == ["00007", "01234"]
    assert back[1]["value"] == 1.2346


def _py_quantity(t):
    import re

    if t is None:
        return None
    t = t.strip()
    if re.fullmatch(r"[+-]?\d+", t):
        return int(t)
    m = re.fullmatch(r"([+-]?\d+)\.0+", t)
    return int(m.group(1)) if m else None


def _py_price(t):
    import re

    if t is None:
        return None
    t = t.strip()
    return float(t) if re.fullmatch(r"[+-]?\d+(\.\d+)?", t) else None


def _py_date(t):
    if t is None:
        return None
    t = t.strip()
    for fmt in ("%Y-%m-%d %H:%M:%S", "%d/%m/%Y %H:%M"):
        try:
            return datetime.strptime(t, fmt)
        except ValueError:
            pass
    return None


def test_raw_intake_parses_text_rows_like_plain_python(spark, sf0001):
    import os

    import pandas as pd

    from shelfcast.plans import io_jobs

    text = pd.read_parquet(os.path.join(sf0001, "text_extract.parquet"))
    ledger_rows = len(pd.read_parquet(os.path.join(sf0001, "invoice_lines.parquet")))
    got = io_jobs.raw_intake(spark, sf0001)
    assert got.count() == ledger_rows + len(text)
    typed = got.filter(F.col("source_sheet") == "text_extract").toPandas()
    want = pd.DataFrame({
        "invoice": text["invoiceno"],
        "stock_code": text["stockcode"],
        "quantity": text["quantity"].map(_py_quantity),
        "price": text["unitprice"].map(_py_price),
        "invoice_date": text["invoicedate"].map(_py_date),
    })

    def rows(df):
        out = []
        for r in df.itertuples(index=False):
            out.append(tuple(None if (v is None or (isinstance(v, float) and v != v) or v is pd.NaT) else v for v in r))
        return sorted(out, key=repr)

    cols = ["invoice", "stock_code", "quantity", "price", "invoice_date"]
    got_rows = rows(typed[cols].astype(object).where(typed[cols].notna(), None))
    want_rows = rows(want[cols].astype(object).where(want[cols].notna(), None))
    assert len(got_rows) == len(want_rows)
    mismatches = [(g, w) for g, w in zip(got_rows, want_rows) if repr(g) != repr(w)]
    assert not mismatches, mismatches[:3]
