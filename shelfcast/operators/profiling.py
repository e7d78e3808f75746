"""Data-quality profiles of the raw ledger, before any cleaning.

Each profile is one or two aggregates over the scan; shares with a zero
denominator are 0 here (a profile describes what is there, it does not
score anything).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.months import ts_month
from shelfcast.functions.text import normal_code, starts_with_any, strip, strip_to_null
from shelfcast.operators.cleaning import LINE_KEY
from shelfcast.params import Calendar, CleaningRules


def share0(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def raw_profile(raw: DataFrame) -> DataFrame:
    """Rows, units, revenue, distinct invoices, codes and customers, date range and the largest line.

    The largest line holds text, so next to distinct counts Spark would sort all
    lines once for each count. On its own it needs no memory.
    """
    inv = strip(F.col("invoice"))
    code = normal_code(F.col("stock_code"))
    largest = F.min(
        F.when(
            F.col("quantity").isNotNull(),
            F.struct((-F.col("quantity")).alias("neg"), inv.alias("inv"), code.alias("code")),
        )
    )
    g = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
        largest.alias("big"),
    )
    distinct = raw.agg(
        F.count_distinct(inv).alias("invoices"),
        F.count_distinct(code).alias("stock_codes"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return g.crossJoin(distinct).select(
        F.col("rows").cast("long"),
        F.col("units").cast("long"),
        F.col("revenue").cast("double"),
        F.col("invoices").cast("long"),
        F.col("stock_codes").cast("long"),
        F.col("customers").cast("long"),
        "first_date",
        "last_date",
        (-F.col("big.neg")).cast("long").alias("largest_quantity"),
        F.col("big.inv").alias("largest_invoice"),
        F.col("big.code").alias("largest_stock_code"),
    )


def missing_values(raw: DataFrame) -> DataFrame:
    """Null count and share per column in table order, plus lines without a customer."""
    cols = raw.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)]
    rev = F.col("quantity") * F.col("price")
    aggs += [
        F.sum(rev).alias("_rev"),
        F.sum(F.when(F.col("customer_id").isNull(), rev)).alias("_rev_anon"),
        F.count_if(F.col("customer_id").isNull()).alias("_anon"),
    ]
    g = raw.agg(*aggs)
    entries = [
        F.struct(F.lit(i).alias("o"), F.lit(c).alias("column"), F.col(f"m{i}").cast("long").alias("missing"),
                 share0(F.col(f"m{i}"), F.col("_rows")).alias("share"))
        for i, c in enumerate(cols)
    ]
    n = len(cols)
    entries.append(
        F.struct(F.lit(n).alias("o"), F.lit("no_customer_rows").alias("column"), F.col("_anon").cast("long").alias("missing"),
                 share0(F.col("_anon"), F.col("_rows")).alias("share"))
    )
    entries.append(
        F.struct(F.lit(n + 1).alias("o"), F.lit("no_customer_revenue").alias("column"), F.lit(None).cast("long").alias("missing"),
                 share0(F.coalesce(F.col("_rev_anon"), F.lit(0.0)), F.col("_rev")).alias("share"))
    )
    return g.select(F.explode(F.array(*entries)).alias("e")).select("e.*").orderBy("o").drop("o")


def raw_calendar_profile(raw: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Rows and units per month and per weekday (Monday 0), plus the partial month's share."""
    d = raw.select(
        ts_month(F.col("invoice_date")).alias("m"),
        F.weekday(F.col("invoice_date")).cast("string").alias("wd"),
        "quantity",
    )
    g = d.groupingSets([["m"], ["wd"], []], "m", "wd").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_if(F.col("m") == calendar.partial_month).alias("_prow"),
        F.sum(F.when(F.col("m") == calendar.partial_month, F.col("quantity"))).cast("long").alias("_punits"),
        F.grouping_id().alias("_gid"),
    )
    month_rows = g.filter((F.col("_gid") == 1) & F.col("m").isNotNull()).select(
        F.lit("month").alias("grain"), F.col("m").alias("key"), "rows", "units", F.lit(None).cast("double").alias("share")
    )
    wd_rows = g.filter((F.col("_gid") == 2) & F.col("wd").isNotNull()).select(
        F.lit("weekday").alias("grain"), F.col("wd").alias("key"), "rows", "units", F.lit(None).cast("double").alias("share")
    )
    partial = g.filter(F.col("_gid") == 3).select(
        F.lit("partial_share").alias("grain"),
        F.lit(calendar.partial_month).alias("key"),
        F.col("_prow").cast("long").alias("rows"),
        F.coalesce(F.col("_punits"), F.lit(0)).cast("long").alias("units"),
        share0(F.col("_prow"), F.col("rows")).alias("share"),
    )
    return month_rows.unionByName(wd_rows).unionByName(partial)


def source_overlap(raw: DataFrame) -> DataFrame:
    """Coverage per book, months holding more than one book, and invoices found in more than one."""
    d = raw.select("source_sheet", ts_month(F.col("invoice_date")).alias("month"), strip(F.col("invoice")).alias("inv"))
    per = d.groupBy("month", "source_sheet").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    sheets = per.groupBy("source_sheet").agg(
        F.sum("rows").cast("long").alias("rows"), F.min("month").alias("first_month"), F.max("month").alias("last_month")
    )
    shared_months = per.groupBy("month").agg(F.count_distinct("source_sheet").alias("_n")).filter(F.col("_n") > 1)
    shared = per.join(shared_months.select("month"), "month", "left_semi")
    any_shared = shared_months.agg(F.count(F.lit(1)).alias("_k"))
    inv = d.groupBy("inv").agg(F.count_distinct("source_sheet").alias("_n")).filter(F.col("_n") > 1)
    inv_n = inv.agg(F.count(F.lit(1)).alias("_i"))
    none = F.lit(None).cast("string")
    sheet_rows = sheets.select(F.lit("sheet").alias("kind"), "source_sheet", none.alias("month"), "rows", "first_month", "last_month")
    month_rows = shared.select(F.lit("shared_month").alias("kind"), "source_sheet", "month", "rows", none.alias("first_month"), none.alias("last_month"))
    inv_row = inv_n.crossJoin(any_shared).select(
        F.lit("shared_invoices").alias("kind"),
        none.alias("source_sheet"),
        none.alias("month"),
        F.when(F.col("_k") > 0, F.col("_i")).otherwise(F.lit(0)).cast("long").alias("rows"),
        none.alias("first_month"),
        none.alias("last_month"),
    )
    return sheet_rows.unionByName(month_rows).unionByName(inv_row)


def rule_hit_profile(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Rows (and codes) touched by code normalisation and by the validity rules."""
    code = normal_code(F.col("stock_code"))
    inv = strip(F.col("invoice"))
    changed = F.coalesce(F.col("stock_code") != code, F.lit(False))
    nonpos_q = F.coalesce(F.col("quantity") <= 0, F.lit(False)) & ~starts_with_any(inv, rules.cancellation_prefixes)
    nonpos_p = F.coalesce(F.col("price") <= 0, F.lit(False))
    g = raw.agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(changed).alias("r1"),
        F.count_distinct(F.when(changed, F.col("stock_code"))).alias("c1"),
        F.count_if(nonpos_q).alias("r2"),
        F.count_distinct(F.when(nonpos_q, code)).alias("c2"),
        F.count_if(nonpos_p).alias("r3"),
        F.count_distinct(F.when(nonpos_p, code)).alias("c3"),
    )
    names = ["code_changed_by_normalising", "nonpositive_quantity_outside_cancellations", "nonpositive_price"]
    entries = [
        F.struct(
            F.lit(i).alias("o"),
            F.lit(n).alias("rule"),
            F.col(f"r{i + 1}").cast("long").alias("rows"),
            share0(F.col(f"r{i + 1}"), F.col("_all")).alias("share"),
            F.col(f"c{i + 1}").cast("long").alias("codes"),
        )
        for i, n in enumerate(names)
    ]
    return g.select(F.explode(F.array(*entries)).alias("e")).select("e.*").orderBy("o").drop("o")


def cancellation_profile(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """One summary row of cancellations, then one row per bad-debt adjustment line."""
    inv = strip(F.col("invoice"))
    is_c = starts_with_any(inv, rules.cancellation_prefixes)
    is_a = starts_with_any(inv, rules.adjustment_prefixes)
    g = raw.agg(
        F.count_distinct(F.when(is_c, inv)).cast("long").alias("cancellation_invoices"),
        F.count_if(is_c).cast("long").alias("cancellation_rows"),
        share0(F.count_if(is_c), F.count(F.lit(1))).alias("row_share"),
        F.coalesce(F.sum(F.when(is_c, F.abs(F.col("quantity")))), F.lit(0)).cast("long").alias("cancelled_units"),
        F.count_if(is_a).cast("long").alias("adjustment_rows"),
    )
    none_s = F.lit(None).cast("string")
    summary = g.select(
        F.lit("summary").alias("kind"),
        "*",
        none_s.alias("invoice"),
        none_s.alias("stock_code"),
        F.lit(None).cast("long").alias("quantity"),
        F.lit(None).cast("double").alias("price"),
        F.lit(None).cast("int").alias("price_sign"),
    )
    adj = raw.filter(is_a).select(
        F.lit("adjustment").alias("kind"),
        F.lit(None).cast("long").alias("cancellation_invoices"),
        F.lit(None).cast("long").alias("cancellation_rows"),
        F.lit(None).cast("double").alias("row_share"),
        F.lit(None).cast("long").alias("cancelled_units"),
        F.lit(None).cast("long").alias("adjustment_rows"),
        inv.alias("invoice"),
        normal_code(F.col("stock_code")).alias("stock_code"),
        F.col("quantity").cast("long"),
        F.col("price").cast("double"),
        F.signum(F.col("price")).cast("int").alias("price_sign"),
    )
    return summary.unionByName(adj)


def duplicate_profile(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Extra copies on the eight original columns, within and across books, with a warning flag."""
    per_book = raw.groupBy(*LINE_KEY, "source_sheet").agg(F.count(F.lit(1)).alias("_c"))
    groups = per_book.groupBy(*LINE_KEY).agg(F.sum("_c").alias("_size"), F.sum(F.col("_c") - 1).alias("_within"))
    g = groups.agg(
        F.sum(F.col("_size") - 1).alias("extra_rows"),
        F.sum((F.col("_size") - 1) * F.col("quantity")).alias("extra_units"),
        F.sum("_within").alias("within_source"),
        F.sum("_size").alias("_rows"),
        F.sum(F.col("_size") * F.col("quantity")).alias("_units"),
    )
    rs = share0(F.col("extra_rows"), F.col("_rows"))
    us = share0(F.coalesce(F.col("extra_units"), F.lit(0)), F.col("_units"))
    return g.select(
        F.coalesce(F.col("extra_rows"), F.lit(0)).cast("long").alias("extra_rows"),
        F.coalesce(F.col("extra_units"), F.lit(0)).cast("long").alias("extra_units"),
        F.coalesce(rs, F.lit(0.0)).alias("row_share"),
        F.coalesce(us, F.lit(0.0)).alias("units_share"),
        F.coalesce(F.col("within_source"), F.lit(0)).cast("long").alias("within_source"),
        (F.coalesce(F.col("extra_rows"), F.lit(0)) - F.coalesce(F.col("within_source"), F.lit(0))).cast("long").alias("across_source"),
        (F.coalesce(rs > rules.duplicate_row_share_warn, F.lit(False)) | F.coalesce(us > rules.duplicate_unit_share_warn, F.lit(False))).alias("warning"),
    )


def top_duplicates(raw: DataFrame, n: int = 10) -> DataFrame:
    """The most repeated lines on the eight original columns."""
    g = raw.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).cast("long").alias("occurrences")).filter(F.col("occurrences") > 1)
    order = [F.col("occurrences").desc()] + [F.col(c).desc_nulls_last() for c in LINE_KEY]
    top = g.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *LINE_KEY, "occurrences")


def is_product_code(code: Column, rules: CleaningRules = CleaningRules()) -> Column:
    return F.coalesce(code.rlike(rules.product_pattern), F.lit(False)) | F.coalesce(
        code.startswith(rules.product_prefix), F.lit(False)
    )


def nonproduct_codes(raw: DataFrame, exclusions: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Codes that are not product codes: rows, units, revenue, modal description, listed or not."""
    d = raw.select(
        normal_code(F.col("stock_code")).alias("stock_code"),
        "quantity",
        (F.col("quantity") * F.col("price")).alias("rev"),
        strip_to_null(F.col("description")).alias("d"),
    ).filter(~is_product_code(F.col("stock_code"), rules))
    agg = d.groupBy("stock_code").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("rev").alias("revenue"),
    )
    counts = d.filter(F.col("d").isNotNull()).groupBy("stock_code", "d").agg(F.count(F.lit(1)).alias("_n"))
    modal = counts.groupBy("stock_code").agg(F.min(F.struct((-F.col("_n")).alias("neg"), F.col("d").alias("d"))).alias("_b"))
    listed = exclusions.select(normal_code(F.col("stock_code")).alias("stock_code")).distinct().withColumn("_listed", F.lit(True))
    j = agg.join(modal, "stock_code", "left").join(listed, "stock_code", "left")
    return j.select(
        "stock_code",
        "rows",
        "units",
        "revenue",
        F.col("_b.d").alias("description"),
        F.coalesce(F.col("_listed"), F.lit(False)).alias("in_exclusion_list"),
    )


def review_exclusions(exclusions: DataFrame, raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Upsert of seen non-product codes into the exclusion list.

    Listed and seen becomes 'confirmed'; listed and unseen is unchanged;
    seen and unlisted is added as 'review_needed'. Spelling is preserved.
    """
    seen = (
        raw.select(normal_code(F.col("stock_code")).alias("_code"))
        .filter(~is_product_code(F.col("_code"), rules))
        .distinct()
        .withColumn("_seen", F.lit(True))
    )
    listed = exclusions.withColumn("_code", normal_code(F.col("stock_code")))
    j = listed.join(seen, "_code", "full_outer")
    is_listed = F.col("stock_code").isNotNull()
    return j.select(
        F.when(is_listed, F.col("stock_code")).otherwise(F.col("_code")).alias("stock_code"),
        F.when(is_listed, F.col("reason")).alias("reason"),
        F.when(is_listed & F.coalesce(F.col("_seen"), F.lit(False)), F.lit("confirmed"))
        .when(is_listed, F.col("status"))
        .otherwise(F.lit("review_needed"))
        .alias("status"),
    )


def abnormal_lines(clean: DataFrame, threshold: int = 5000) -> DataFrame:
    return clean.filter(F.col("quantity") > threshold).select(
        "invoice",
        "stock_code",
        "description",
        "quantity",
        "price",
        "invoice_date",
        "customer_id",
        "country",
        "line_revenue",
        F.col("customer_id").isNotNull().alias("customer_identified"),
    )


def panel_summary(panel: DataFrame) -> DataFrame:
    g = panel.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("stock_code").cast("long").alias("products"),
        F.count_distinct("month").cast("long").alias("months"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_if(F.col("units_sold") == 0).cast("long").alias("zero_rows"),
        F.count_if(F.col("is_partial_month")).cast("long").alias("partial_rows"),
    )
    return g.select(
        "rows", "products", "months", "first_month", "last_month", "zero_rows",
        share0(F.col("zero_rows"), F.col("rows")).alias("zero_share"), "partial_rows",
    )
