"""The calendar dimension, generated as a distributed range of days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Day numbers follow Spark's dayofweek: Sunday is 1, Saturday is 7.
WEEKEND_DAYS = (1, 7)
# Days counted as non-working. The modelled shop is closed on Mondays only.
CLOSED_DAYS = (2,)


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    days = (end - start).days + 1
    return spark.range(0, max(days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def dim_date(
    spark: SparkSession,
    start: date = date(2026, 1, 1),
    end: date = date(2026, 12, 31),
    closed_days: tuple[int, ...] = CLOSED_DAYS,
) -> DataFrame:
    """Calendar rows with the date key and the usual calendar attributes.

    ``week_of_year`` counts weeks that start on Sunday, with days before the
    first Sunday of the year in week 0. ``day_of_week`` is 1 for Sunday.
    """
    d = F.col("date_day")
    dow = F.dayofweek(d)
    return date_spine(spark, start, end).select(
        F.date_format(d, "yyyyMMdd").cast("long").alias("date_key"),
        d,
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        ((F.dayofyear(d) + 7 - dow) / 7).cast("long").alias("week_of_year"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
        dow.cast("long").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(*WEEKEND_DAYS).alias("is_weekend"),
        (~dow.isin(*closed_days)).alias("is_working_day"),
    )
