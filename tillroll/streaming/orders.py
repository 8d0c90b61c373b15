"""Order extracts as a stream: newly landed extracts are one incremental load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll import schemas
from tillroll.plans.ingest import load_extracts
from tillroll.plans.warehouse import Warehouse
from tillroll.streaming.runner import drain_folder


def stream_order_extracts(wh: Warehouse, landing_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Load every landed order extract; return the raw orders table.

    Each micro-batch runs the order load (cursor filter, upsert, cursor
    advance), which replays its extracts in the order of their extract times,
    so files may have landed in any order. ``files_per_batch`` bounds a
    micro-batch; files must then have landed in that order. Of an extract that
    lands after the load of a later one, only rows at or above the stored
    cursor are merged; ``plans.reconcile`` finds the others.
    """
    spec = schemas.ORDERS

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_extracts(wh, spec, batch)

    drain_folder(wh.spark, landing_dir, spec.source_schema, checkpoint_dir, handle, files_per_batch)
    return wh.read(spec.raw, spec.raw_schema)
