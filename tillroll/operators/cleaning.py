"""Campaign cleaning, step by step and as one chain.

Input rows are the text fields of campaign files (see
``sources.campaign_files.scan_campaign_csv``), identified by ``file_key`` and
``line_no``. The chain types the columns first, so that unreadable text
becomes null instead of failing the run, then keeps the first row of each
campaign id in file order, before any filter: a bad first copy removes the
campaign even when a later copy is good. Then it fixes the city alias and
drops rows with bad spend, backwards dates or any missing value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import calendar_date, integer_id, money
from tillroll.schemas import CAMPAIGN_TEXT_FIELDS

# Known misspellings of campaign cities and the proper names.
CITY_ALIASES = {"Stavgrad": "Stavograd"}

ROW_ID = ("file_key", "line_no")


def replace_values(df: DataFrame, mapping: dict[str, str] | None = None, column: str = "city") -> DataFrame:
    """Whole-value, case-sensitive replacement in one column; null stays null."""
    mapping = CITY_ALIASES if mapping is None else mapping
    value = F.col(column)
    fixed = None
    for old, new in mapping.items():
        fixed = (F.when(value == old, F.lit(new)) if fixed is None else fixed.when(value == old, F.lit(new)))
    if fixed is None:
        return df
    return df.withColumn(column, fixed.otherwise(value))


def conform_types(df: DataFrame) -> DataFrame:
    """Campaign id as a long (null when not an integer); text kept as it is."""
    return df.withColumn("campaign_id", integer_id(F.col("campaign_id")))


def parse_dates(df: DataFrame) -> DataFrame:
    """Start and end dates from yyyy-MM-dd text; other text becomes null."""
    return df.withColumn("start_date", calendar_date(F.col("start_date"))).withColumn(
        "end_date", calendar_date(F.col("end_date"))
    )


def to_money(df: DataFrame) -> DataFrame:
    """Budget and spend as exact ``decimal(18,2)``; other text becomes null."""
    return df.withColumn("budget", money(F.col("budget"))).withColumn("spend", money(F.col("spend")))


def type_campaigns(df: DataFrame) -> DataFrame:
    """All three typing steps."""
    return to_money(parse_dates(conform_types(df)))


def filter_valid_spend(df: DataFrame) -> DataFrame:
    """Rows whose spend is known and not negative."""
    return df.where(F.col("spend").isNotNull() & (F.col("spend") >= 0))


def filter_date_order(df: DataFrame) -> DataFrame:
    """Rows ending on or after their start; a null date fails."""
    return df.where(F.col("end_date") >= F.col("start_date"))


def drop_incomplete(df: DataFrame, columns=CAMPAIGN_TEXT_FIELDS) -> DataFrame:
    """Rows with no null among ``columns``."""
    return df.dropna(how="any", subset=list(columns))


def dedup_keep_first(df: DataFrame, key: str = "campaign_id", order=ROW_ID, within=()) -> DataFrame:
    """The first row of each key by ``order``; rows with a null key drop.

    ``within`` names columns of ``order`` for whose values it is found apart.

    The first row is the least ``(file_key, line_no)``, with keys compared as
    binary strings. It is found with a ``min`` over a struct, which Spark
    aggregates partially before the shuffle, so a hot key never gathers its
    rows in one task.
    """
    others = [c for c in df.columns if c != key and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("first")
    kept = df.where(F.col(key).isNotNull()).groupBy(key, *within).agg(first)
    return kept.select(key, *[F.col(f"first.{c}").alias(c) for c in (*order, *others)])


def _sound(first: DataFrame, aliases: dict[str, str] | None) -> DataFrame:
    return drop_incomplete(filter_date_order(filter_valid_spend(replace_values(first, aliases))))


def clean_campaigns(rows: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """The whole cleaning chain; one row per surviving campaign id."""
    return _sound(dedup_keep_first(type_campaigns(rows)), aliases).select(*CAMPAIGN_TEXT_FIELDS)


def clean_each_file(rows: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """The cleaning chain for every file alone; one row per ``file_key`` and campaign id that survives in it."""
    return _sound(dedup_keep_first(type_campaigns(rows), within=["file_key"]), aliases).select("file_key", *CAMPAIGN_TEXT_FIELDS)
