"""Recovery drill for the relational load.

Runs the relational load, stops it at a chosen step, starts it again from
the stored tables and cursors, and returns the cursor table. Operators use it
to confirm that a restart reaches the state of a run that never stopped: no
raw table is ever half written (readers see the last committed version), and
rows re-read at or above a cursor merge again without change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans.ingest import load_relational
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.shop import read_table


class StoppedForDrill(BaseException):
    """Raised by the drill at the chosen step.

    Like an interrupt, it isn't a failed load: no load catches it and goes on.
    """


def stop_at(step: str, table: str):
    """A step hook that stops the load once ``step`` of ``table`` completed."""

    def hook(done_step: str, done_table: str) -> None:
        if (done_step, done_table) == (step, table):
            raise StoppedForDrill(f"stopped after {step} of {table}")

    return hook


def middle_extract_time(spark: SparkSession, source_dir: str):
    """The middle of the span of order extract times (stop between extracts)."""
    orders = read_table(spark, source_dir, schemas.ORDERS.source)
    row = orders.agg(
        F.timestamp_seconds(
            (F.unix_seconds(F.min(schemas.EXTRACTED_AT)) + F.unix_seconds(F.max(schemas.EXTRACTED_AT))) / 2
        ).alias("middle")
    ).collect()[0]
    return row["middle"]


def resume_after_stop(
    spark: SparkSession,
    source_dir: str,
    step: str = "merged",
    table: str = schemas.CUSTOMERS.cursor_name,
    first_run_until=None,
) -> tuple[Warehouse, DataFrame]:
    """Stop the load after ``step`` of ``table``, restart it, return the cursors.

    The first run sees only extracts received up to ``first_run_until``
    (default: the middle of the extract span); the restart sees them all.
    """
    wh = Warehouse.fresh(spark, "recovery", read_table(spark, source_dir, "load_cursors"))
    until = first_run_until if first_run_until is not None else middle_extract_time(spark, source_dir)
    wh.on_step = stop_at(step, table)
    try:
        load_relational(wh, source_dir, until=until)
    except StoppedForDrill:
        pass
    wh.on_step = None
    load_relational(wh, source_dir)
    return wh, wh.cursors().select("table_name", "watermark_value")


def resume_after_stop_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cursor table after a stopped and restarted relational load."""
    return resume_after_stop(spark, source_dir)[1]
