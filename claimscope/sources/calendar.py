"""The daily calendar dimension and the monthly spine built from it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.schemas import CALENDAR_END, CALENDAR_START


def calendar_dimension(spark: SparkSession, start: _dt.date = CALENDAR_START,
                       end: _dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with its calendar attributes."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date"))
    return days.select(
        "date",
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"),
        F.year("date").alias("year"),
        F.concat(F.lit("Q"), F.quarter("date").cast("string")).alias("quarter"),
        F.month("date").alias("month_number"),
        F.date_format("date", "MMMM").alias("month"),
        F.date_format("date", "MMM").alias("month_short"),
        F.date_format("date", "yyyy-MM").alias("year_month"),
        (F.year("date") * 100 + F.month("date")).alias("year_month_sort"),
        F.weekofyear("date").alias("week"),
        F.dayofmonth("date").alias("day"),
        F.date_format("date", "EEEE").alias("day_name"),
        (F.col("date") == F.last_day("date")).alias("is_month_end"),
    )


def month_spine(spark: SparkSession, start: _dt.date = CALENDAR_START,
                end: _dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar month of the span: ``year_month`` text and a dense ``month_index``.

    ``month_index`` counts months since year 0, so shifting by whole months is
    integer arithmetic and never loses a leap day.
    """
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(start.replace(day=1)), F.lit(end.replace(day=1)),
                             F.expr("interval 1 month"))).alias("month_start"))
    return months.select(
        F.date_format("month_start", "yyyy-MM").alias("year_month"),
        (F.year("month_start") * 12 + F.month("month_start") - 1).alias("month_index"),
        "month_start",
    )


def month_index(date_col) -> "F.Column":
    """Months since year 0 of a date column."""
    return F.year(date_col) * 12 + F.month(date_col) - 1
