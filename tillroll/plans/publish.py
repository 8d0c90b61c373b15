"""Marts that readers get all together, and only once their checks have passed.

A build goes to a folder of its own, which no reader knows yet. After the
checks, one row that names this folder is written as a new version of the
``published_marts`` table. That single switch shows all eight marts at once; if
a check errs, it isn't made and readers keep the marts they had.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.marts import MART_ORDER
from tillroll.plans.refresh import build_marts, check_models, loaded_warehouse
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.shop import read_table
from tillroll.storage import TableStore

PUBLISHED = "published_marts"
CHECKS = "publication_checks"


@dataclass(frozen=True)
class Limits:
    """How many failures of a check are tolerated, and whether more than that may stop a publication."""

    severity: str = "error"
    warn_above: int = 0
    error_above: int = 50


# Limits of single checks, by the check's name or by (model, check, column). All others have the defaults.
LIMITS: dict[str | tuple, Limits] = {"check_price_outliers": Limits(severity="warn")}


def judge(report: DataFrame, limits: dict[str | tuple, Limits]) -> DataFrame:
    """Severity and status of each check, from its failures and its own limits."""

    def chosen(field: str):
        value = F.lit(getattr(Limits, field))
        # Limits of one column's check come last, as they go before those of all checks of a name.
        for place, own in sorted(limits.items(), key=lambda item: isinstance(item[0], tuple)):
            names = place if isinstance(place, tuple) else (None, place, None)
            here = [F.col(c).eqNullSafe(F.lit(name)) for c, name in zip(("model", "check", "column"), names) if isinstance(place, tuple) or name]
            value = F.when(here[0] if len(here) == 1 else here[0] & here[1] & here[2], F.lit(getattr(own, field))).otherwise(value)
        return value

    status = (
        F.when((F.col("severity") == "error") & (F.col("failures") > chosen("error_above")), "error")
        .when(F.col("failures") > chosen("warn_above"), "warn").otherwise("pass")
    )
    return report.withColumn("severity", chosen("severity")).select("model", "check", "column", "severity", "failures", status.alias("status"))


def publish(wh: Warehouse, locations: DataFrame, limits=None, as_of: datetime | None = None) -> DataFrame:
    """Build and check the marts, publish them if no check errs, and return the checks."""
    built = TableStore(wh.spark, f"{wh.root}/mart_sets/{uuid.uuid4().hex[:12]}")
    wh.mart_sets.append(built)
    marts = build_marts(wh, locations, store=built)
    wh.store.replace(CHECKS, judge(check_models(wh, locations, marts, as_of), LIMITS if limits is None else limits))
    checks = wh.read(CHECKS)
    if checks.where("status = 'error'").isEmpty():
        wh.store.replace(PUBLISHED, wh.spark.createDataFrame([(built.root,)], "folder string"))
    return checks


def published_marts(wh: Warehouse) -> dict[str, DataFrame]:
    """The marts that readers see; none before the first publication."""
    if not wh.store.exists(PUBLISHED):
        return {}
    store = TableStore(wh.spark, wh.read(PUBLISHED).first()["folder"])
    return {name: store.read(name) for name in MART_ORDER}


def remove_unpublished(wh: Warehouse) -> None:
    """Remove the mart builds of this warehouse object that readers don't see, or no longer."""
    shown = wh.read(PUBLISHED).first()["folder"] if wh.store.exists(PUBLISHED) else None
    for built in [own for own in wh.mart_sets if own.root != shown]:
        for name in built.written_tables():
            built.drop(name)
        wh.mart_sets.remove(built)


def publish_checked_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all raw tables, then build, check and publish the marts; returns the checks."""
    return publish(loaded_warehouse(spark, source_dir, "publish"), read_table(spark, source_dir, "locations"))
