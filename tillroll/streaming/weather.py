"""Weather payloads as a stream: newly landed payloads are one load.

The newest fetch of an hour wins, in whatever order the files land. Rejected
payloads of every load are reported, those of repeated loads again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll import schemas
from tillroll.plans.ingest import WEATHER, load_weather
from tillroll.plans.warehouse import Warehouse
from tillroll.streaming.runner import drain_in_order


def stream_weather_payloads(wh: Warehouse, landing_dir: str, checkpoint_dir: str, orders: DataFrame) -> DataFrame:
    """Load every landed payload file; return the raw weather table."""
    drain_in_order(
        wh.spark, landing_dir, schemas.WEATHER_PAYLOADS, checkpoint_dir, "fetched_at", lambda payloads: load_weather(wh, payloads, orders)
    )
    return wh.read(WEATHER, schemas.RAW_WEATHER)
