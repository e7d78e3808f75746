"""Demand of new products, forecast from their first two weeks.

How much a product sells until day 90, relative to its first days, is learned
from earlier launches. Only launches whose day 90 had passed when the decision
was taken count, so a later sale never changes a forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.months import shift
from shelfcast.functions.ordered import grouped_quantiles
from shelfcast.params import Calendar


def launches(clean: DataFrame, calendar: Calendar = Calendar(), first_days: int = 14, last_day: int = 90) -> DataFrame:
    """Per product first sold after the data's first month: launch and decision date, units of its first days and of
    the days from there to ``last_day`` (null while that day lies ahead), and the date of ``last_day``.

    Products seen in the first month may be older than the data and are left out.
    """
    daily = clean.groupBy("stock_code", F.to_date("invoice_date").alias("day")).agg(F.sum("quantity").alias("units"))
    first = daily.groupBy("stock_code").agg(F.min("day").alias("launch_date"))
    first = first.filter(F.col("launch_date") >= F.lit(f"{shift(calendar.first_month, 1)}-01").cast("date"))
    age = F.date_diff("day", "launch_date")
    sums = daily.join(first, "stock_code").groupBy("stock_code", "launch_date").agg(
        F.sum(F.when(age < first_days, F.col("units"))).alias("units_first"),
        F.coalesce(F.sum(F.when((age >= first_days) & (age < last_day), F.col("units"))), F.lit(0)).alias("units_later"),
    )
    ends = daily.agg(F.max("day").alias("last_date"))  # one row
    complete = F.date_add("launch_date", last_day - 1)
    return sums.crossJoin(F.broadcast(ends)).select(
        "stock_code",
        "launch_date",
        F.date_add("launch_date", first_days - 1).alias("decision_date"),
        complete.alias("complete_date"),
        F.col("units_first").cast("long").alias("units_first_14"),
        F.when(complete <= F.col("last_date"), F.col("units_later")).cast("long").alias("actual_units"),
        "last_date",
    ).filter(F.col("decision_date") <= F.col("last_date")).drop("last_date")


def cold_start_forecast(launched: DataFrame) -> DataFrame:
    """Units from day 15 to day 90 of each launch: its first 14 days times the median ratio of earlier launches.

    The median is taken once per decision date, of which there are no more than days in the calendar.
    """
    ratios = launched.filter(F.col("actual_units").isNotNull()).groupBy(
        "complete_date", (F.col("actual_units") / F.col("units_first_14")).alias("ratio")
    ).agg(F.count(F.lit(1)).alias("n"))
    dates = launched.agg(F.collect_set("decision_date").alias("dates"))  # one row
    known = ratios.crossJoin(F.broadcast(dates)).select(
        F.explode(F.filter("dates", lambda d: d >= F.col("complete_date"))).alias("decision_date"), "ratio", "n"
    )
    known = known.groupBy("decision_date", "ratio").agg(F.sum("n").alias("n"))
    medians = grouped_quantiles(known, ["decision_date"], "ratio", "n", [0.5])
    medians = medians.select("decision_date", F.col("value").alias("ratio"), F.col("n").alias("n_earlier_launches"))
    return launched.join(medians, "decision_date", "left").select(
        "stock_code",
        "launch_date",
        "decision_date",
        "units_first_14",
        F.coalesce("n_earlier_launches", F.lit(0)).cast("long").alias("n_earlier_launches"),
        "ratio",
        (F.col("units_first_14") * F.col("ratio")).alias("forecast_units"),
        "actual_units",
    )
