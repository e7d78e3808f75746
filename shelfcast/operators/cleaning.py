"""Cleaning: raw ledger lines to clean gross-demand sale lines.

Demand is gross: cancellations are removed, never netted, and lines without a
customer stay. The chain, in order: normalise keys, derive the month, drop
cancellation and adjustment invoices, drop non-positive quantities, then
non-positive prices, drop confirmed non-inventory codes, collapse exact
repeats, and attach one canonical description per product.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.months import ts_month
from shelfcast.functions.text import normal_code, starts_with_any, strip, strip_to_null
from shelfcast.params import Calendar, CleaningRules

# The eight original columns that define an exact repeat.
LINE_KEY = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)

CLEAN_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "description_raw",
    "quantity",
    "invoice_date",
    "month",
    "price",
    "customer_id",
    "country",
    "line_revenue",
    "is_partial_month",
    "is_abnormal_qty",
    "source_sheet",
)

NORMALISED_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
    "source_sheet",
    "month",
    "is_partial_month",
)

# Waterfall steps: number, name and the rule that drives it.
STEPS = (
    (1, "dataset_intake", "load_raw"),
    (2, "raw_schema_validation", "required_columns"),
    (3, "normalise_keys", "strip_upper_stockcode"),
    (4, "convert_dates", "month_and_partial_flag"),
    (5, "remove_cancellations_adjustments", "cancellation_prefixes,adjustment_prefixes"),
    (6, "remove_nonpositive_quantity", "drop_quantity_at_or_below"),
    (7, "remove_nonpositive_price", "drop_price_at_or_below"),
    (8, "remove_non_inventory_codes", "non_inventory_file"),
    (9, "remove_exact_duplicates", "duplicate_policy"),
    (10, "canonical_descriptions", "most_frequent_nonempty"),
)


def normalise_keys(raw: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Strip invoice and description (empty to null), strip and upper-case the code, add the month.

    Other columns pass through unchanged, so the result can be normalised again
    without change.
    """
    month = ts_month(F.col("invoice_date"))
    return raw.withColumns(
        {
            "invoice": strip(F.col("invoice")),
            "stock_code": normal_code(F.col("stock_code")),
            "description": strip_to_null(F.col("description")),
            "month": month,
            "is_partial_month": F.coalesce(month == F.lit(calendar.partial_month), F.lit(False)),
        }
    )


def normalised_view(raw: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    return normalise_keys(raw, calendar).select(*NORMALISED_COLUMNS)


def excluded_codes(exclusions: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Distinct normalised codes of the exclusion list whose status excludes them."""
    return (
        exclusions.filter(F.col("status") == rules.excluded_status)
        .select(normal_code(F.col("stock_code")).alias("_excluded_code"))
        .distinct()
    )


def tag_drop_step(norm: DataFrame, exclusions: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Add ``drop_step``: the first filter step (5..8) a normalised line fails, null if none."""
    codes = excluded_codes(exclusions, rules)
    joined = norm.join(codes, norm["stock_code"] == codes["_excluded_code"], "left")
    cancel = starts_with_any(F.col("invoice"), rules.cancellation_prefixes + rules.adjustment_prefixes)
    qty_bad = F.col("quantity").isNull() | (F.col("quantity") <= F.lit(rules.min_quantity))
    price_bad = F.col("price").isNull() | (F.col("price") <= F.lit(rules.min_price))
    step = (
        F.when(cancel, 5)
        .when(qty_bad, 6)
        .when(price_bad, 7)
        .when(F.col("_excluded_code").isNotNull(), 8)
    )
    return joined.withColumn("drop_step", step).drop("_excluded_code")


# Most distinct book labels ranked on the driver; beyond it the repeat collapse
# keeps the label with a sort-based minimum.
MAX_RANKED_LABELS = 10_000


def _label_rank(lines: DataFrame, column: str, limit: int = MAX_RANKED_LABELS) -> tuple[Column, Column] | None:
    """An order-preserving integer code for a low-cardinality label and its inverse.

    The distinct labels (export books: a handful) are read with a bounded
    query; when there are at most ``limit`` of them the code is a literal map,
    so the collapse keeps a fixed-width buffer and stays hash-aggregated.
    """
    labels = [r[0] for r in lines.select(column).distinct().limit(limit + 1).collect()]
    if len(labels) > limit:
        return None
    ordered = sorted(v for v in labels if v is not None)
    if not ordered:
        return F.lit(None).cast("int"), F.lit(None).cast("string")
    to_code = F.create_map(*[x for i, v in enumerate(ordered) for x in (F.lit(v), F.lit(i))])
    from_code = F.array(*[F.lit(v) for v in ordered])
    return to_code[F.col(column)], from_code


def collapse_repeats(lines: DataFrame) -> DataFrame:
    """One line per group equal on the eight original columns (nulls equal).

    The kept copy takes the earliest book name; ``copies`` counts the group.
    Groups are keyed by invoice, so even a product holding a large share of
    all lines spreads over many small groups. Month and partial-month flag
    follow from the invoice date, so they join the key without splitting a
    group; the book name is aggregated as its integer rank. An invoice's lines
    stay together, since they share most values and so take less space in
    shuffles and files.
    """
    keys = [*LINE_KEY, "month", "is_partial_month"]
    ranked = _label_rank(lines, "source_sheet", MAX_RANKED_LABELS)
    lines = lines.repartition("invoice")
    if ranked is None:
        return lines.groupBy(*keys).agg(
            F.min("source_sheet").alias("source_sheet"), F.count(F.lit(1)).alias("copies")
        ).select(*LINE_KEY, "source_sheet", "copies", "month", "is_partial_month")
    to_code, from_code = ranked
    g = lines.withColumn("_sheet", to_code).groupBy(*keys).agg(
        F.min("_sheet").alias("_sheet"), F.count(F.lit(1)).alias("copies")
    )
    return g.select(
        *LINE_KEY,
        F.when(F.col("_sheet").isNotNull(), F.element_at(from_code, F.col("_sheet") + 1)).alias("source_sheet"),
        "copies",
        "month",
        "is_partial_month",
    )


def description_counts(lines: DataFrame) -> DataFrame:
    """Lines per (code, non-null description); a partial aggregate, safe under skew."""
    return (
        lines.filter(F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def best_description(counts: DataFrame) -> DataFrame:
    """stock_code, description: the most frequent description of each code that has one.

    Codes without any description are absent; a left join gives them null.
    """
    best = counts.groupBy("stock_code").agg(
        F.min(F.struct((-F.col("n_lines")).alias("neg"), F.col("description").alias("d"))).alias("best")
    )
    return best.select("stock_code", F.col("best.d").alias("description"))


def canonical_from_counts(counts: DataFrame, codes: DataFrame) -> DataFrame:
    """Most frequent description per code, ties to the smallest string; null when none."""
    best = counts.groupBy("stock_code").agg(
        F.min(F.struct((-F.col("n_lines")).alias("neg"), F.col("description").alias("d"))).alias("best"),
        F.count(F.lit(1)).alias("n_variants"),
    )
    return codes.join(best, "stock_code", "left").select(
        "stock_code",
        F.col("best.d").alias("description"),
        F.coalesce(-F.col("best.neg"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.col("n_variants"), F.lit(0)).cast("long").alias("n_variants"),
    )


def canonical_description(kept: DataFrame) -> DataFrame:
    """stock_code, description, n_lines, n_variants over de-duplicated lines."""
    codes = kept.select("stock_code").distinct()
    return canonical_from_counts(description_counts(kept), codes)


def kept_lines(raw: DataFrame, exclusions: DataFrame, calendar: Calendar, rules: CleaningRules) -> DataFrame:
    """Lines that survive steps 1..9, one per repeat group, with ``copies``."""
    norm = normalised_view(raw, calendar)
    survivors = tag_drop_step(norm, exclusions, rules).filter(F.col("drop_step").isNull())
    return collapse_repeats(survivors)


def finish_clean(kept: DataFrame, canonical: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Attach canonical descriptions and derived columns to kept lines."""
    canon = canonical.select("stock_code", F.col("description").alias("_canonical"))
    out = kept.join(canon, "stock_code", "left")
    return out.select(
        "invoice",
        "stock_code",
        F.col("_canonical").alias("description"),
        F.col("description").alias("description_raw"),
        "quantity",
        "invoice_date",
        "month",
        "price",
        "customer_id",
        "country",
        (F.col("quantity") * F.col("price")).alias("line_revenue"),
        "is_partial_month",
        (F.col("quantity") > F.lit(rules.abnormal_quantity)).alias("is_abnormal_qty"),
        "source_sheet",
    )


def clean_transactions(
    raw: DataFrame,
    exclusions: DataFrame,
    calendar: Calendar = Calendar(),
    rules: CleaningRules = CleaningRules(),
    store: Callable[[DataFrame, str], DataFrame] = lambda df, name: df,
) -> DataFrame:
    """Clean sale lines in the published column order.

    The kept lines are read twice, for their descriptions and to get the best
    one. ``store`` may write them, and the descriptions, to a table of the given
    name, so that repeats are collapsed once and few descriptions can be broadcast.
    """
    kept = store(kept_lines(raw, exclusions, calendar, rules), "kept-lines")
    return finish_clean(kept, store(best_description(description_counts(kept)), "descriptions"), rules)


def returns_lines(raw: DataFrame, calendar: Calendar = Calendar(), rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Cancellation lines as returns, taken before exclusions and de-duplication."""
    inv = strip(F.col("invoice"))
    return raw.filter(starts_with_any(inv, rules.cancellation_prefixes)).select(
        normal_code(F.col("stock_code")).alias("stock_code"),
        ts_month(F.col("invoice_date")).alias("month"),
        F.abs(F.col("quantity")).cast("long").alias("quantity_abs"),
        inv.alias("invoice"),
    )


def cleaning_waterfall(
    raw: DataFrame,
    exclusions: DataFrame,
    calendar: Calendar = Calendar(),
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Rows, units and revenue before and after each of the ten cleaning steps.

    Every line is tagged with the step that removes it (5..8 by filter, 9 for
    the extra copies of a repeat group), then one aggregate yields the removed
    rows, units and revenue per step; the ten-row chain is a running sum.
    Revenue is summed as decimals so the rounded result does not depend on
    partition order.
    """
    spark = raw.sparkSession
    norm = normalised_view(raw, calendar)
    tagged = tag_drop_step(norm, exclusions, rules)
    money = F.col("quantity").cast("decimal(20,0)") * F.col("price").cast("decimal(24,8)")
    # One aggregate per drop step gives the lines removed by steps 5..8 and, as
    # step 0, the survivors; intake totals are their sum, so the ledger is read
    # once for the filters and once for the repeat collapse.
    by_step = tagged.groupBy(F.coalesce(F.col("drop_step"), F.lit(0)).alias("drop_step")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("quantity").alias("units"),
        F.sum(money).alias("revenue"),
    )
    repeats = collapse_repeats(tagged.filter(F.col("drop_step").isNull()))
    extra = F.col("copies") - 1
    removed_repeats = repeats.filter(extra > 0).agg(
        F.lit(9).alias("drop_step"),
        F.sum(extra).alias("rows"),
        F.sum(extra * F.col("quantity")).alias("units"),
        F.sum(extra.cast("decimal(20,0)") * money).alias("revenue"),
    )
    removed = by_step.unionByName(removed_repeats)
    steps = spark.createDataFrame([(0, None, None), *STEPS], "step_no int, step string, rule string")
    per_step = steps.join(removed, steps["step_no"] == removed["drop_step"], "left").select(
        "step_no",
        "step",
        "rule",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows_removed"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units_removed"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(38,8)").alias("revenue_removed"),
    )
    # Eleven rows (survivors and ten steps): a single-task window is bounded by the step count.
    everything = Window.partitionBy()
    upto = Window.orderBy("step_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("step_no").rowsBetween(Window.unboundedPreceding, -1)
    head_only = F.col("step_no") == 0
    intake = F.col("step_no") != 9
    chain = (
        per_step.withColumns(
            {
                "t_rows": F.sum(F.when(intake, F.col("rows_removed"))).over(everything),
                "t_units": F.sum(F.when(intake, F.col("units_removed"))).over(everything),
                "t_rev": F.sum(F.when(intake, F.col("revenue_removed"))).over(everything),
                "rm_rows": F.when(head_only, F.lit(0)).otherwise(F.col("rows_removed")),
                "rm_units": F.when(head_only, F.lit(0)).otherwise(F.col("units_removed")),
                "rm_rev": F.when(head_only, F.lit(0).cast("decimal(38,8)")).otherwise(F.col("revenue_removed")),
            }
        )
        .withColumns(
            {
                "before_rows": F.coalesce(F.sum("rm_rows").over(before), F.lit(0)),
                "upto_rows": F.sum("rm_rows").over(upto),
                "before_units": F.coalesce(F.sum("rm_units").over(before), F.lit(0)),
                "upto_units": F.sum("rm_units").over(upto),
                "upto_rev": F.sum("rm_rev").over(upto),
            }
        )
        .filter(~head_only)
    )
    zero_dec = F.lit(0).cast("decimal(38,8)")
    return chain.select(
        F.col("step_no").cast("long").alias("step_no"),
        "step",
        "rule",
        (F.col("t_rows") - F.col("before_rows")).cast("long").alias("rows_before"),
        "rows_removed",
        (F.col("t_rows") - F.col("upto_rows")).cast("long").alias("rows_after"),
        (F.coalesce(F.col("t_units"), F.lit(0)) - F.col("before_units")).cast("long").alias("units_before"),
        "units_removed",
        (F.coalesce(F.col("t_units"), F.lit(0)) - F.col("upto_units")).cast("long").alias("units_after"),
        F.round(F.coalesce(F.col("t_rev"), zero_dec) - F.col("upto_rev"), 2).cast("double").alias("revenue_after"),
    ).orderBy("step_no")
