"""Data-quality checks. Each returns its violations; it passes when empty.

Generic checks (``check_not_null``, ``check_unique``,
``check_accepted_values``, ``check_relationships``, ``check_accepted_range``)
take a model and column; the rules take the marts they read. The suite runner
counts every check of a model set in few passes: the row predicates of a model
fold into one aggregate, and all uniqueness and accepted-value checks share one
grouped count.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, StringType, StructField, StructType

# Accepted campaign channels.
CHANNELS = ("Email", "Social Media", "Google Ads", "Facebook", "Instagram", "TV")
# Campaign duration limit, in days.
MAX_CAMPAIGN_DAYS = 90
# Price z-score bands: above 10 is EXTREME, above 5 SEVERE, above 3 MODERATE.
Z_BANDS = ((10, "EXTREME"), (5, "SEVERE"), (3, "MODERATE"))


# ---------------------------------------------------------------------------
# Generic checks.

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value found in two or more rows, with ``n_records``."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))
    return counts.where(F.col("n_records") > 1)


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Each non-null value outside ``values``, with ``n_records``."""
    outside = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
    return outside.groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no parent ``field``."""
    parents = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    keyed = child.where(F.col(column).isNotNull())
    return keyed.join(parents, keyed[column] == parents["__parent_key"], "left_anti")


def _outside(column: str, min_value=None, max_value=None) -> Column:
    c = F.col(column)
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | (c < F.lit(min_value))
    if max_value is not None:
        cond = cond | (c > F.lit(max_value))
    return c.isNotNull() & cond


def check_accepted_range(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    """Rows whose ``column`` is below ``min_value`` or above ``max_value``."""
    return df.where(_outside(column, min_value, max_value))


# ---------------------------------------------------------------------------
# Rules over the marts.

def check_campaign_dates(dim_campaigns: DataFrame) -> DataFrame:
    """Campaigns starting after they end."""
    return dim_campaigns.where(F.col("start_date") > F.col("end_date"))


def check_campaign_budget(dim_campaigns: DataFrame) -> DataFrame:
    """Campaigns that spent more than their budget (exact decimals)."""
    return dim_campaigns.where(F.col("spend") > F.col("budget"))


def check_campaign_duration(dim_campaigns: DataFrame, max_days: int = MAX_CAMPAIGN_DAYS) -> DataFrame:
    """Campaigns lasting more than ``max_days`` days."""
    return dim_campaigns.where(F.datediff("end_date", "start_date") > max_days)


def check_order_before_signup(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Order date of each fact row whose customer signed up after the order."""
    customers = dim_customers.select("customer_key", "created_at")
    joined = fct_orders.select("customer_key", "order_date").join(customers, "customer_key")
    return joined.where(F.col("created_at") > F.col("order_date")).select("order_date")


def _as_of(as_of: datetime | None) -> Column:
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def check_future_orders(fct_orders: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Order id and date of each fact row dated after ``as_of`` (default now)."""
    return fct_orders.where(F.col("order_date") > _as_of(as_of)).select("order_id", "order_date")


def price_stats(dim_products: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of the positive prices, as doubles."""
    price = F.col("unit_price").cast("double")
    return dim_products.where(F.col("unit_price") > 0).agg(
        F.avg(price).alias("avg_price"), F.stddev_samp(price).alias("stddev_price")
    )


def check_price_outliers(dim_products: DataFrame) -> DataFrame:
    """Products priced more than three deviations above the positive mean.

    Every product is scored, negative prices included; the score is undefined
    when the deviation is zero or null. Bands use the unrounded score; the
    output score is rounded to two places and sorted highest first. The
    statistics are one row, read back as literals for the scoring pass.
    """
    stats = price_stats(dim_products).collect()[0]
    avg_price, stddev_price = stats["avg_price"], stats["stddev_price"]
    avg_lit = F.lit(avg_price).cast("double")
    sd_lit = F.lit(stddev_price).cast("double")
    z = F.try_divide(F.col("unit_price").cast("double") - avg_lit, F.when(sd_lit != 0, sd_lit))
    band = None
    for limit, name in Z_BANDS:
        band = F.when(z > limit, F.lit(name)) if band is None else band.when(z > limit, F.lit(name))
    scored = dim_products.where(z > Z_BANDS[-1][0]).select(
        "product_id",
        "unit_price",
        avg_lit.alias("avg_price"),
        sd_lit.alias("stddev_price"),
        F.round(z, 2).alias("z_score"),
        band.alias("severity"),
    )
    return scored.orderBy(F.col("z_score").desc(), F.col("product_id"))


# ---------------------------------------------------------------------------
# The declared suite, by model: (column, check, argument).
# Arguments: accepted_values names a value list ("cities" or "channels");
# relationships names (parent model, parent field); accepted_range is (min, max).

DECLARED_CHECKS: dict[str, list[tuple]] = {
    "stg_locations": [("city", "not_null", None), ("country", "not_null", None)],
    "stg_orders": [
        ("order_id", "not_null", None), ("order_id", "unique", None),
        ("customer_id", "not_null", None), ("customer_id", "relationships", ("stg_customers", "customer_id")),
        ("store_id", "not_null", None), ("store_id", "relationships", ("stg_stores", "store_id")),
        ("order_date", "not_null", None), ("status", "not_null", None),
    ],
    "stg_customers": [
        ("customer_id", "not_null", None), ("customer_id", "unique", None),
        ("first_name", "not_null", None), ("last_name", "not_null", None),
        ("email", "not_null", None), ("email", "unique", None),
        ("city", "not_null", None), ("country", "not_null", None),
    ],
    "stg_products": [
        ("product_id", "not_null", None), ("product_id", "unique", None),
        ("product_name", "not_null", None), ("product_name", "unique", None),
        ("category", "not_null", None), ("unit_price", "not_null", None),
    ],
    "stg_order_items": [
        ("order_item_id", "not_null", None), ("order_item_id", "unique", None),
        ("order_id", "not_null", None), ("order_id", "relationships", ("stg_orders", "order_id")),
        ("product_id", "not_null", None), ("product_id", "relationships", ("stg_products", "product_id")),
        ("quantity", "not_null", None), ("unit_price", "not_null", None),
    ],
    "stg_stores": [
        ("store_id", "not_null", None), ("store_id", "unique", None),
        ("store_name", "not_null", None), ("store_name", "unique", None),
        ("city", "not_null", None), ("city", "accepted_values", "cities"),
        ("country", "not_null", None), ("opened_at", "not_null", None),
    ],
    "stg_marketing_campaigns": [
        ("campaign_id", "not_null", None), ("campaign_id", "unique", None),
        ("campaign_name", "not_null", None),
        ("channel", "not_null", None), ("channel", "accepted_values", "channels"),
        ("city", "not_null", None), ("start_date", "not_null", None), ("end_date", "not_null", None),
        ("budget", "not_null", None), ("spend", "not_null", None),
    ],
    "stg_weather": [
        ("location", "not_null", None), ("location", "accepted_values", "cities"),
        ("timestamp", "not_null", None), ("temperature_2m", "not_null", None),
        ("relative_humidity_2m", "not_null", None), ("precipitation", "not_null", None),
        ("wind_speed_10m", "not_null", None),
    ],
    "dim_location": [
        ("location_key", "not_null", None), ("location_key", "unique", None),
        ("city", "not_null", None), ("city", "unique", None), ("country", "not_null", None),
    ],
    "dim_campaigns": [
        ("campaign_key", "not_null", None), ("campaign_key", "unique", None),
        ("campaign_id", "not_null", None), ("campaign_id", "unique", None),
        ("campaign_name", "not_null", None),
        ("channel", "not_null", None), ("channel", "accepted_values", "channels"),
        ("location_key", "not_null", None), ("start_date", "not_null", None), ("end_date", "not_null", None),
        ("budget", "not_null", None), ("budget", "accepted_range", (0, None)),
        ("spend", "not_null", None), ("spend", "accepted_range", (0, None)),
    ],
    "dim_date": [
        ("date_key", "not_null", None), ("date_key", "unique", None),
        ("date_day", "not_null", None), ("date_day", "unique", None),
        ("year", "not_null", None), ("month", "not_null", None),
        ("day_of_month", "not_null", None), ("day_of_week", "not_null", None),
    ],
    "dim_stores": [
        ("store_key", "not_null", None), ("store_key", "unique", None),
        ("store_id", "not_null", None), ("store_id", "unique", None),
        ("store_name", "not_null", None), ("store_name", "unique", None),
        ("location_key", "not_null", None), ("opened_at", "not_null", None),
    ],
    "dim_products": [
        ("product_key", "not_null", None), ("product_key", "unique", None),
        ("product_id", "not_null", None), ("product_id", "unique", None),
        ("product_name", "not_null", None), ("category", "not_null", None), ("unit_price", "not_null", None),
    ],
    "dim_customers": [
        ("customer_key", "not_null", None), ("customer_key", "unique", None),
        ("customer_id", "not_null", None), ("customer_id", "unique", None),
        ("first_name", "not_null", None), ("last_name", "not_null", None),
        ("email", "not_null", None), ("email", "unique", None),
        ("city", "not_null", None), ("country", "not_null", None),
    ],
    "fct_weather": [
        ("location_key", "not_null", None), ("timestamp", "not_null", None),
        ("temperature_2m", "not_null", None),
        ("relative_humidity_2m", "not_null", None), ("relative_humidity_2m", "accepted_range", (0, 100)),
        ("precipitation", "not_null", None), ("wind_speed_10m", "not_null", None),
    ],
    "fct_orders": [
        ("order_item_id", "not_null", None), ("order_item_id", "unique", None),
        ("order_id", "not_null", None),
        ("customer_key", "not_null", None), ("customer_key", "relationships", ("dim_customers", "customer_key")),
        ("product_key", "not_null", None), ("product_key", "relationships", ("dim_products", "product_key")),
        ("store_key", "not_null", None), ("store_key", "relationships", ("dim_stores", "store_key")),
        ("date_key", "not_null", None), ("date_key", "relationships", ("dim_date", "date_key")),
        ("quantity", "not_null", None), ("quantity", "accepted_range", (1, None)),
        ("unit_price", "not_null", None), ("sales_amount", "not_null", None),
    ],
}

# Rules: name, model the report files them under, and severity.
RULES = (
    ("check_campaign_dates", "dim_campaigns", "error"),
    ("check_campaign_budget", "dim_campaigns", "error"),
    ("check_campaign_duration", "dim_campaigns", "error"),
    ("check_order_before_signup", "fct_orders", "error"),
    ("check_future_orders", "fct_orders", "error"),
    ("check_price_outliers", "dim_products", "warn"),
)

REPORT_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("check", StringType()),
        StructField("column", StringType()),
        StructField("failures", LongType()),
        StructField("status", StringType()),
    ]
)


def _count_rows(df: DataFrame, model: str, check: str, column: str | None) -> DataFrame:
    return _failures(df, F.count(F.lit(1)), model, check, column)


def _failures(df: DataFrame, count: Column, model: str, check: str, column: str | None) -> DataFrame:
    return df.agg(count.alias("failures")).select(
        F.lit(model).alias("model"), F.lit(check).alias("check"), F.lit(column).cast("string").alias("column"),
        F.col("failures").cast("long").alias("failures"),
    )


def _quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by name as a balanced tree, so analysis stays cheap for many parts."""
    while len(frames) > 1:
        frames = [a.unionByName(b) if b is not None else a
                  for a, b in zip(frames[::2], frames[1::2] + [None] * (len(frames) % 2))]
    return frames[0]


def run_suite(
    spark: SparkSession,
    models: dict[str, DataFrame],
    cities,
    channels=CHANNELS,
    as_of: datetime | None = None,
    checks: dict[str, list[tuple]] | None = None,
) -> DataFrame:
    """Failures of every declared check and rule, one row per check.

    ``status`` is ``pass`` with no failures, else ``error``, except for rules
    of severity ``warn``, which report ``warn``. For ``unique`` and
    ``accepted_values`` the failures are offending values; for the others,
    offending rows.
    """
    checks = DECLARED_CHECKS if checks is None else checks
    lists = {"cities": list(cities), "channels": list(channels)}
    parts: list[DataFrame] = []
    grouped: list[DataFrame] = []
    expected: list[tuple] = []
    for model, model_checks in checks.items():
        df = models[model]
        row_checks, value_checks = [], []
        for column, check, arg in model_checks:
            expected.append((model, check, column))
            c = _quoted(column)
            if check == "not_null":
                row_checks.append((check, column, f"{c} IS NULL"))
            elif check == "accepted_range":
                low, high = arg
                bounds = [f"{c} < {low}"] if low is not None else []
                bounds += [f"{c} > {high}"] if high is not None else []
                row_checks.append((check, column, f"{c} IS NOT NULL AND ({' OR '.join(bounds) or 'false'})"))
            elif check in ("unique", "accepted_values"):
                value = F.col(c)
                if check == "accepted_values":
                    value = F.when(value.isNotNull() & ~value.isin(*lists[arg]), value)
                # Ids stay numbers, which take less room than text when they are shuffled.
                is_id = isinstance(df.schema[column].dataType, IntegralType)
                number, text = (value.cast("long"), F.lit(None).cast("string")) if is_id else (F.lit(None).cast("long"), value.cast("string"))
                value_checks.append(F.struct(F.lit(len(expected) - 1).alias("place"), number.alias("number"), text.alias("text")))
            elif check == "relationships":
                parent, field = arg
                # Equal keys are counted before they meet the parents, so each moves once.
                keys = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n_records"))
                orphans = check_relationships(keys, column, models[parent], field)
                parts.append(_failures(orphans, F.coalesce(F.sum("n_records"), F.lit(0)), model, check, column))
            else:
                raise ValueError(f"unknown check {check}")
        if row_checks:
            counts = df.agg(*[F.expr(f"count_if({cond})").alias(f"c{i}") for i, (_, _, cond) in enumerate(row_checks)])
            rows = ", ".join(f"'{check}', '{column}', CAST(c{i} AS BIGINT)" for i, (check, column, _) in enumerate(row_checks))
            parts.append(
                counts.selectExpr(f"stack({len(row_checks)}, {rows}) AS (check, column, failures)").selectExpr(
                    f"'{model}' AS model", "check", "column", "failures"
                )
            )
        if value_checks:
            # One row per value that a check looks at, with the check's place in
            # ``expected``; no value marks a row that the check skips.
            seen = df.select(F.explode(F.array(*value_checks)).alias("e")).select("e.*")
            grouped.append(seen.where("number IS NOT NULL OR text IS NOT NULL"))
    if grouped:
        values = _union_all(grouped)
        per_value = values.groupBy("place", "number", "text").agg(F.count(F.lit(1)).alias("n"))
        counted = per_value.groupBy("place").agg(F.count(F.lit(1)).alias("values"), F.count_if(F.col("n") > 1).alias("repeated"))
        declared = spark.createDataFrame(
            [(place, *e) for place, e in enumerate(expected) if e[1] in ("unique", "accepted_values")],
            "place int, model string, check string, column string",
        )
        failures = F.when(F.col("check") == "unique", F.col("repeated")).otherwise(F.col("values")).alias("failures")
        parts.append(
            declared.join(counted, "place", "left").select("model", "check", "column", failures).select(
                "model", "check", "column", F.coalesce("failures", F.lit(0)).cast("long").alias("failures")
            )
        )
    rule_frames = {
        "check_campaign_dates": lambda: check_campaign_dates(models["dim_campaigns"]),
        "check_campaign_budget": lambda: check_campaign_budget(models["dim_campaigns"]),
        "check_campaign_duration": lambda: check_campaign_duration(models["dim_campaigns"]),
        "check_order_before_signup": lambda: check_order_before_signup(models["fct_orders"], models["dim_customers"]),
        "check_future_orders": lambda: check_future_orders(models["fct_orders"], as_of),
        "check_price_outliers": lambda: check_price_outliers(models["dim_products"]),
    }
    severities = {}
    for name, model, severity in RULES:
        if model not in models:
            continue
        severities[name] = severity
        parts.append(_count_rows(rule_frames[name](), model, name, None))
    report = _union_all(parts)
    warn_rules = [n for n, s in severities.items() if s == "warn"]
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("check").isin(*warn_rules) if warn_rules else F.lit(False), F.lit("warn"))
        .otherwise(F.lit("error"))
    )
    return report.select("model", "check", "column", "failures", status.alias("status"))
