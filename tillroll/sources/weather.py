"""Hourly weather: payload validation, parsing, and the distributed fetch.

A payload is the archive service's JSON response for one location and date
span. Its ``hourly`` object holds parallel arrays: ``time`` (local wall-clock
text ``yyyy-MM-ddTHH:mm``) and four measures. A payload is valid when it is
JSON whose ``hourly`` object has all five arrays, of one length; others are
rejected whole, with a reason. Each array position of a valid payload becomes
one row, its time read as that wall-clock time in UTC without any shift.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MEASURES = ("temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m")
ARRAYS = ("time", *MEASURES)
HOURLY = StructType(
    [StructField("time", ArrayType(StringType()))] + [StructField(m, ArrayType(DoubleType())) for m in MEASURES]
)
PAYLOAD = StructType([StructField("hourly", HOURLY)])
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"


def spread_payloads(payloads: DataFrame, partitions: int | None = None) -> DataFrame:
    """Payloads hashed on their id over ``partitions`` tasks (default: all cores).

    Parsing JSON is the costly step of a weather load, and a few large
    payload files would otherwise each be parsed by one task. Payload volume
    grows with locations and days, not with sales, so the shuffle is small.
    """
    n = partitions or payloads.sparkSession.sparkContext.defaultParallelism
    return payloads.repartition(n, "payload_id")


def checked_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with the parsed ``hourly`` struct and a rejection ``reason``.

    ``reason`` is null for a valid payload.
    """
    # As the only element of an array, a payload followed by other text doesn't parse.
    alone = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), ArrayType(PAYLOAD))
    parsed = payloads.withColumn("hourly", F.when(F.size(alone) == 1, alone[0].getField("hourly")))
    sizes = [F.size(F.col("hourly").getField(a)) for a in ARRAYS]
    missing = None
    for a in ARRAYS:
        absent = F.col("hourly").getField(a).isNull()
        missing = absent if missing is None else missing | absent
    reason = (
        F.when(F.col("payload").isNull(), F.lit("null payload"))
        .when(F.col("hourly").isNull(), F.lit("no hourly object"))
        .when(missing, F.lit("missing hourly array"))
        .when(F.greatest(*sizes) != F.least(*sizes), F.lit("arrays of unequal length"))
    )
    return parsed.withColumn("reason", reason)


def rejected_payloads(checked: DataFrame) -> DataFrame:
    """``payload_id`` and ``reason`` of every rejected payload."""
    return checked.where(F.col("reason").isNotNull()).select("payload_id", "location", "reason")


def explode_hours(checked: DataFrame) -> DataFrame:
    """One row per array position of every valid payload, no dedup."""
    valid = checked.where(F.col("reason").isNull())
    zipped = F.arrays_zip(*[F.col("hourly").getField(a).alias(a) for a in ARRAYS])
    exploded = valid.select(
        "payload_id", "location", "fetched_at", F.posexplode(zipped).alias("hour_index", "hour")
    )
    return exploded.select(
        "payload_id",
        F.col("hour_index").cast("long").alias("hour_index"),
        "location",
        "fetched_at",
        F.try_to_timestamp(F.col("hour.time"), F.lit(TIME_FORMAT)).alias("timestamp"),
        *[F.col(f"hour.{m}").alias(m) for m in MEASURES],
    )


def explode_weather(payloads: DataFrame) -> DataFrame:
    """Hourly rows of the valid payloads (session zone must be UTC)."""
    return explode_hours(checked_payloads(payloads)).drop("fetched_at")


def normalize_utc(payloads: DataFrame) -> DataFrame:
    """Clock times of the valid payloads labelled UTC, with their positions."""
    return explode_hours(checked_payloads(payloads)).select("payload_id", "hour_index", "timestamp")


def latest_hours(hours: DataFrame) -> DataFrame:
    """One row per (location, timestamp), from the newest payload.

    Newest is the latest ``fetched_at``, then the larger ``payload_id``; a
    time repeated within one payload keeps its later position. One partial
    aggregation; no group is gathered whole.
    """
    pick = F.max(
        F.struct("fetched_at", "payload_id", "hour_index", *[F.col(m) for m in MEASURES])
    ).alias("pick")
    return hours.groupBy("location", "timestamp").agg(pick).select(
        "location", "timestamp", *[F.col(f"pick.{m}").alias(m) for m in MEASURES]
    )


# ---------------------------------------------------------------------------
# Fetching from the archive service.

FetchFunction = Callable[[float, float, date, date], str]


def weather_requests(
    locations: DataFrame, start_date: date | None, end_date: date | None, chunk_days: int = 31
) -> DataFrame:
    """One request per location and chunk of the date span, both ends included."""
    if start_date is None or end_date is None or start_date > end_date:
        return locations.where(F.lit(False)).select(
            F.col("city").alias("location"), "latitude", "longitude",
            F.lit(None).cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date"),
        )
    starts = F.sequence(F.lit(start_date), F.lit(end_date), F.expr(f"INTERVAL {chunk_days} DAYS"))
    chunks = locations.select(
        F.col("city").alias("location"), "latitude", "longitude", F.explode(starts).alias("start_date")
    )
    return chunks.withColumn(
        "end_date", F.least(F.date_add("start_date", chunk_days - 1), F.lit(end_date))
    )


FETCHED = StructType(
    [
        StructField("location", StringType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("fetched_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)


def fetch_weather(
    requests: DataFrame, fetch: FetchFunction, partitions: int | None = None, batch_size: int = 32
) -> DataFrame:
    """Call ``fetch`` for every request on the executors.

    Requests are spread over ``partitions`` tasks; each task calls the service
    for its requests in turn and hands back responses ``batch_size`` at a
    time, so a task never holds more than a few responses. A failed call
    raises and fails the task, which Spark retries, so the caller should save
    the payloads before parsing them.
    """
    spread = requests.repartition(partitions) if partitions else requests
    columns = ["location", "start_date", "end_date", "fetched_at", "payload"]

    def call(batches: Iterator) -> Iterator:
        import pandas as pd

        out = []
        for batch in batches:
            for row in batch.itertuples(index=False):
                text = fetch(float(row.latitude), float(row.longitude), row.start_date, row.end_date)
                out.append((row.location, row.start_date, row.end_date, datetime.now(timezone.utc), text))
                if len(out) >= batch_size:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
        if out:
            yield pd.DataFrame(out, columns=columns)

    return spread.mapInPandas(call, FETCHED)
