"""The warehouse a load writes to: raw tables, marts and the cursor table.

The cursor table (``pipeline_metadata``) holds one row per loaded table:
``table_name``, the ``watermark_value`` as text and ``completed_at``. It is
rewritten as one upsert on ``table_name`` whenever cursors move, and always
after the data it describes has been committed.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.merge import upsert
from tillroll.schemas import CURSOR_TABLE
from tillroll.session import run_folder, use_utc
from tillroll.storage import TableStore

CURSORS = "pipeline_metadata"

# A raw table larger than this is split into ranges of about this size, of
# which a merge rewrites only those it touches.
RANGE_BYTES = 256 * 1024 * 1024

# Called after each completed step of a load with (step, table name); a
# callback may raise to stop the load there.
StepHook = Callable[[str, str], None]


class Warehouse:
    """Raw tables, marts and load cursors below one root folder.

    Loads of different tables may run from concurrent driver threads; cursor
    updates, the one shared table, are serialized.
    """

    def __init__(self, spark: SparkSession, root: str, on_step: StepHook | None = None, range_bytes: int = RANGE_BYTES):
        use_utc(spark)
        self.spark = spark
        self.root = root
        self.store = TableStore(spark, root)
        self.on_step = on_step
        self.range_bytes = range_bytes
        # Builds of the marts that this object made apart from the warehouse's own tables.
        self.mart_sets: list[TableStore] = []
        self._cursor_lock = threading.Lock()
        self._cursor_rows: dict[str, tuple] | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, label: str, cursors: DataFrame | None = None) -> "Warehouse":
        """An empty warehouse in a new run folder, seeded with stored cursors."""
        wh = cls(spark, run_folder(spark, label))
        if cursors is not None:
            wh.store.replace(CURSORS, cursors.select(*CURSOR_TABLE.fieldNames()))
        return wh

    def step(self, name: str, table: str) -> None:
        if self.on_step is not None:
            self.on_step(name, table)

    def read(self, name: str, schema=None) -> DataFrame:
        return self.store.read(name, schema)

    def cursors(self) -> DataFrame:
        return self.store.read(CURSORS, CURSOR_TABLE)

    def _cursor_table(self) -> dict[str, tuple]:
        """The cursor rows, read once: this object is the table's only writer."""
        if self._cursor_rows is None:
            self._cursor_rows = {r["table_name"]: tuple(r) for r in self.cursors().collect()}
        return self._cursor_rows

    def cursor(self, table_name: str) -> str | None:
        with self._cursor_lock:
            row = self._cursor_table().get(table_name)
        return None if row is None else row[1]

    def advance(self, values: dict[str, str]) -> None:
        """Upsert new watermark texts on ``table_name``, stamping ``completed_at``."""
        if not values:
            return
        rows = self.spark.createDataFrame(
            list(values.items()), "table_name string, watermark_value string"
        ).withColumn("completed_at", F.current_timestamp())
        with self._cursor_lock:
            merged = upsert(self.cursors(), rows, ["table_name"])
            self.store.replace(CURSORS, merged.coalesce(1))
            self._cursor_rows = None
