"""The model build, the quality report and the whole nightly refresh."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.quality import CHANNELS, run_suite
from tillroll.plans import marts
from tillroll.plans.ingest import LoadResult, load_campaigns, load_relational, load_weather
from tillroll.plans.staging import RAW_TABLES, staging_models
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import EXTRACTED_AT
from tillroll.sources.campaign_files import file_token
from tillroll.sources.shop import read_table, received
from tillroll.storage import TableStore

REPORT = "quality_report"
# What each night's loads did to each raw table.
NIGHTS = "load_nights"
# The first night of a standing warehouse takes what arrived before this time, the second the rest.
SECOND_NIGHT = datetime(2026, 7, 1, tzinfo=timezone.utc)


def build_marts(
    wh: Warehouse,
    locations: DataFrame,
    start: date = marts.CALENDAR_START,
    end: date = marts.CALENDAR_END,
    store: TableStore | None = None,
) -> dict[str, DataFrame]:
    """Write the eight marts in dependency order, each replacing its old version.

    They go to the warehouse, or to another ``store``.

    Marts that do not depend on each other are built concurrently, in three
    waves: the standalone dimensions, then those joined to locations and the
    weather fact, then the sales fact. Each mart is read back from its
    committed version before the next wave uses it, which also cuts the
    lineage between waves.
    """
    store = store or wh.store
    stg = staging_models(wh, locations)
    built: dict[str, DataFrame] = {}

    def put(name: str, make) -> None:
        store.replace(name, make())
        built[name] = store.read(name)

    waves = [
        {
            "dim_location": lambda: marts.dim_location(stg["stg_locations"]),
            "dim_customers": lambda: marts.dim_customers(stg["stg_customers"]),
            "dim_products": lambda: marts.dim_products(stg["stg_products"]),
            "dim_date": lambda: marts.dim_date(wh.spark, start, end),
        },
        {
            "dim_stores": lambda: marts.dim_stores(stg["stg_stores"], built["dim_location"]),
            "dim_campaigns": lambda: marts.dim_campaigns(stg["stg_marketing_campaigns"], built["dim_location"]),
            "fct_weather": lambda: marts.fct_weather(stg["stg_weather"], built["dim_location"]),
        },
        {
            "fct_orders": lambda: marts.fct_orders(
                stg["stg_order_items"], stg["stg_orders"], built["dim_customers"], built["dim_products"],
                built["dim_stores"], built["dim_date"],
            ),
        },
    ]
    for wave in waves:
        _run_together({name: (lambda n=name, m=make: put(n, m)) for name, make in wave.items()})
    return {name: built[name] for name in marts.MART_ORDER}


def _run_together(tasks: dict) -> dict:
    """Run independent driver-side steps on threads; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
    results, failures = {}, []
    for name, future in futures.items():
        error = future.exception()
        if error is None:
            results[name] = future.result()
        else:
            failures.append(error)
    if failures:
        raise failures[0]
    return results


def mart_counts(built: dict[str, DataFrame]) -> DataFrame:
    """One row per mart: its name and row count."""
    frames = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("mart"), "row_count")
        for name, df in built.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_models(wh: Warehouse, locations: DataFrame, built: dict[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """Every check over the staging models and marts."""
    models = dict(staging_models(wh, locations, register=False))
    models.update(built)
    cities = [r[0] for r in locations.select("city").where(F.col("city").isNotNull()).distinct().collect()]
    return run_suite(wh.spark, models, cities, CHANNELS, as_of)


def quality_suite(wh: Warehouse, locations: DataFrame, built: dict[str, DataFrame], as_of: datetime | None = None):
    """Run every check over the staging models and marts; write the report."""
    wh.store.replace(REPORT, check_models(wh, locations, built, as_of))
    return wh.read(REPORT)


def load_all(
    wh: Warehouse, source_dir: str, after: datetime | None = None, before: datetime | None = None
) -> list[LoadResult]:
    """The relational, campaign and weather loads, run concurrently.

    They are independent: each runs to its end even if another fails, and any
    failure is raised afterwards so that the model build does not run.
    ``after`` and ``before`` limit the loads to what arrived in that time.
    Campaign files are selected by the stored cursor alone, up to ``before``.
    """
    spark = wh.spark
    lines = read_table(spark, source_dir, "campaign_lines")
    if before is not None:
        lines = lines.where(file_token(F.col("file_key")) < before.strftime("%Y%m%d"))
    payloads = received(read_table(spark, source_dir, "weather_payloads"), "fetched_at", after, before)
    orders = received(read_table(spark, source_dir, "shop_orders"), EXTRACTED_AT, before=before)
    try:
        results = _run_together(
            {
                "relational": lambda: load_relational(wh, source_dir, after=after, before=before),
                "campaigns": lambda: load_campaigns(wh, lines),
                "weather": lambda: load_weather(wh, payloads, orders),
            }
        )
    except Exception as error:
        raise RuntimeError("a load failed; the model build did not run") from error
    return [*results["relational"], results["campaigns"], results["weather"]]


def loaded_warehouse(spark: SparkSession, source_dir: str, label: str) -> Warehouse:
    wh = Warehouse.fresh(spark, label, read_table(spark, source_dir, "load_cursors"))
    load_all(wh, source_dir)
    return wh


def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every raw table, build the eight marts and count their rows."""
    wh = loaded_warehouse(spark, source_dir, "star-schema")
    return mart_counts(build_marts(wh, read_table(spark, source_dir, "locations")))


def nightly_refresh(spark: SparkSession, source_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Loads, then the model build, then the quality report (returned).

    A failed load stops the job before the build; failing checks do not.
    """
    wh = loaded_warehouse(spark, source_dir, "nightly")
    locations = read_table(spark, source_dir, "locations")
    built = build_marts(wh, locations)
    return quality_suite(wh, locations, built, as_of)


def quality_report(spark: SparkSession, source_dir: str, as_of: datetime | None = None) -> DataFrame:
    """The quality report over freshly built models."""
    return nightly_refresh(spark, source_dir, as_of)


def refresh_night(
    wh: Warehouse, source_dir: str, after: datetime | None = None, before: datetime | None = None, as_of: datetime | None = None
) -> DataFrame:
    """One night of a standing warehouse: loads on top of what is there, then marts and quality report anew.

    Raw tables and cursors go on from the night before. What the loads did is
    added to the ``load_nights`` table, which is returned. Files of earlier
    nights stay until ``clean_up``.
    """
    results = load_all(wh, source_dir, after, before)
    locations = read_table(wh.spark, source_dir, "locations")
    quality_suite(wh, locations, build_marts(wh, locations), as_of)
    stored = {f"raw.{table}": (table, schema) for table, schema in RAW_TABLES.values()}
    night = (wh.read(NIGHTS).agg(F.max("night")).first()[0] if wh.store.exists(NIGHTS) else 0) + 1
    rows = [(night, r.table, r.inserted, r.updated, wh.read(*stored[r.table]).count(), r.cursor_after) for r in results]
    schema = "night long, table_name string, rows_inserted long, rows_updated long, row_count long, watermark_value string"
    wh.store.append(NIGHTS, wh.spark.createDataFrame(rows, schema).coalesce(1))
    return wh.read(NIGHTS)


def clean_up(wh: Warehouse) -> None:
    """Remove the versions of all tables that this warehouse object wrote and later ones replaced."""
    for name in wh.store.written_tables():
        wh.store.clean_up(name)


def refresh_standing_warehouse(spark: SparkSession, source_dir: str, second_night: datetime = SECOND_NIGHT) -> DataFrame:
    """Two nights over one warehouse, the second going on from the first one's tables and cursors."""
    wh = Warehouse.fresh(spark, "standing", read_table(spark, source_dir, "load_cursors"))
    refresh_night(wh, source_dir, before=second_night)
    nights = refresh_night(wh, source_dir, after=second_night)
    clean_up(wh)
    return nights
