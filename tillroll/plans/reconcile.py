"""Find and mend raw rows that the loads missed.

A cursor load never sees a row without a cursor value, nor one that was
changed after its cursor had moved on. This job compares each raw table with
the current version of every row in the full extracts, lists what is missing
or stale, and merges those versions into the raw table. Cursors stay as they
are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans.ingest import merge_into, relational_warehouse
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import EXTRACTED_AT, INGESTED_AT, LoadSpec
from tillroll.sources.shop import read_table


def current_versions(extracts: DataFrame, spec: LoadSpec) -> DataFrame:
    """The row of each key in its latest extract, stamped with that extract's time."""
    others = [name for name in spec.column_names if name not in spec.keys]
    keyed = extracts.where(" AND ".join(f"{key} IS NOT NULL" for key in spec.keys))
    newest = keyed.groupBy(*spec.keys).agg(F.max(F.struct(EXTRACTED_AT, *others)).alias("newest"))
    return newest.select(*spec.keys, *[f"newest.{name}" for name in others], F.col(f"newest.{EXTRACTED_AT}").alias(INGESTED_AT))


def differences(raw: DataFrame, extracts: DataFrame, spec: LoadSpec) -> DataFrame:
    """Current versions that the raw table lacks or holds otherwise, with the ``problem``."""
    held = raw.select(*spec.keys, F.struct(*spec.column_names).alias("held"))
    joined = current_versions(extracts, spec).join(held, list(spec.keys), "left")
    same = F.col("held").eqNullSafe(F.struct(*spec.column_names))
    problem = F.when(F.col("held").isNull(), "missing").when(~same, "stale")
    return joined.select(*spec.raw_schema.fieldNames(), problem.alias("problem")).where("problem IS NOT NULL").dropDuplicates(list(spec.keys))


def reconcile(wh: Warehouse, source_dir: str, specs=schemas.RELATIONAL_LOADS) -> DataFrame:
    """List the differences of the raw tables as ``table_name, id, problem`` and mend them.

    The list of each table is stored before its repair, so it tells what was
    wrong also when the repair has to run again.
    """
    found = []
    for spec in specs:
        name = f"{spec.raw}_differences"
        extracts = read_table(wh.spark, source_dir, spec.source)
        wh.store.replace(name, differences(wh.read(spec.raw, spec.raw_schema), extracts, spec))
        listed = wh.read(name)
        if not listed.isEmpty():
            merge_into(wh, spec.raw, spec.raw_schema, listed.drop("problem"), spec.keys)
        found.append(listed.select(F.lit(spec.cursor_name).alias("table_name"), F.col(spec.keys[0]).alias("id"), "problem"))
    return reduce(DataFrame.union, found)


def reconcile_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the cursor loads of the five shop tables missed; the raw tables are mended."""
    return reconcile(relational_warehouse(spark, source_dir, "reconcile"), source_dir)
