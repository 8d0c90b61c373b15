"""Tables kept as complete Parquet versions, switched atomically.

A table is a folder of numbered folders: ``v00000001`` holds a whole version,
and ``a00000002`` rows appended to it. Every write goes to a new folder, where
Spark's commit protocol puts the ``_SUCCESS`` marker last. Readers take the
newest marked version and the marked appends after it, so they see either the
old or the new contents and never a half-written table. A failed or stopped
write leaves an unmarked folder that is ignored. One writer per table is
assumed; there is no transaction log.

A large table can be split into ranges of a whole number, one folder
``width=W/low=L`` for each range from L up to L + W. A write ``p00000003`` then
holds only the ranges it changed, and readers take the others from before.

Old versions stay readable until ``clean_up`` removes those that this store
object wrote itself.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^([vap])(\d{8})$")


def range_columns(value: Column, width: int) -> list[Column]:
    """``width`` and ``low``, which name the range that a value is in; a null counts as 0."""
    whole = F.coalesce(value.cast("long"), F.lit(0))
    return [F.lit(width).cast("long").alias("width"), (whole - F.pmod(whole, F.lit(width).cast("long"))).alias("low")]


class TableStore:
    """A folder of versioned Parquet tables on any Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._written: set[str] = set()

    def _path(self, *parts: str):
        return self._path_cls("/".join([self.root, *parts]))

    def _folders(self, name: str) -> list[tuple[int, str, bool]]:
        """Number, folder name and whether it is committed, for every write, oldest first."""
        folder = self._path(name)
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            own = status.getPath().getName()
            match = _VERSION.match(own)
            if match and status.isDirectory():
                found.append((int(match.group(2)), own, self._fs.exists(self._path(name, own, "_SUCCESS"))))
        return sorted(found)

    def _subfolders(self, where: str, prefix: str) -> list[tuple[int, str]]:
        """Number and path of the folders ``<prefix><number>`` below a folder."""
        names = [status.getPath().getName() for status in self._fs.listStatus(self._path_cls(where)) if status.isDirectory()]
        return [(int(own.removeprefix(prefix)), f"{where}/{own}") for own in names if own.startswith(prefix)]

    def _contents(self, name: str) -> tuple[int | None, dict[int, str], list[str]]:
        """Range width, folder of each range by its lower bound, and folders that aren't split."""
        committed = [own for _, own, done in self._folders(name) if done]
        versions = [place for place, own in enumerate(committed) if own.startswith("v")]
        width, ranges, whole = None, {}, []
        for own in committed[versions[-1] :] if versions else []:
            where = f"{self.root}/{name}/{own}"
            split = self._subfolders(where, "width=")
            for width, below in split:
                ranges.update(self._subfolders(below, "low="))
            whole += [] if split else [where]
        return width, ranges, whole

    def ranges(self, name: str) -> tuple[int | None, dict[int, str]]:
        """Width of the ranges a table is split into and the folder of each; None and nothing if it isn't split."""
        return self._contents(name)[:2]

    def locations(self, name: str) -> list[str]:
        """Folders of the current contents. Empty for no table."""
        _, ranges, whole = self._contents(name)
        return [*whole, *ranges.values()]

    def size_bytes(self, name: str) -> int:
        """Bytes on storage of the current contents (0 for no table)."""
        return sum(int(self._fs.getContentSummary(self._path_cls(where)).getLength()) for where in self.locations(name))

    def exists(self, name: str) -> bool:
        return bool(self.locations(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The current contents; an empty frame of ``schema`` if none."""
        where = self.locations(name)
        if not where:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed version in {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*where)

    def _next(self, name: str, kind: str) -> str:
        number = max((number for number, *_ in self._folders(name)), default=0) + 1
        target = f"{self.root}/{name}/{kind}{number:08d}"
        self._written.add(target)
        return target

    def _write(self, name: str, df: DataFrame, kind: str) -> str:
        target = self._next(name, kind)
        df.write.mode("errorifexists").parquet(target)
        return target

    def replace_ranges(self, name: str, df: DataFrame, width: int, touched: set[int] | None = None) -> str:
        """Write the rows of ``df``, with their ranges in its columns ``width`` and ``low``.

        They take the place of the touched ranges, or of the whole table if
        none are named. A touched range without a row is empty from then on.
        """
        target = self._next(name, "v" if touched is None else "p")
        for low in touched or ():
            self._fs.mkdirs(self._path_cls(f"{target}/width={width}/low={low}"))
        df.write.mode("append").partitionBy("width", "low").parquet(target)
        return target

    def replace(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the next version and make it current."""
        return self._write(name, df, "v")

    def append(self, name: str, df: DataFrame) -> str:
        """Add the rows of ``df`` to the table (a new one if none)."""
        return self._write(name, df, "a" if self.exists(name) else "v")

    def written_tables(self) -> list[str]:
        """Tables that this store object wrote to."""
        return sorted({where.removeprefix(f"{self.root}/").rsplit("/", 1)[0] for where in self._written})

    def drop(self, name: str) -> None:
        """Remove all that this store object wrote of the table."""
        for where in [w for w in self._written if w.startswith(f"{self.root}/{name}/")]:
            self._fs.delete(self._path_cls(where), True)
            self._written.discard(where)

    def clean_up(self, name: str) -> None:
        """Remove what this store wrote of the table and later versions replaced.

        Frames read before the last switch can't be read any more after it.
        """
        current = self.locations(name)
        for where in [w for w in self._written if w.startswith(f"{self.root}/{name}/")]:
            if not any(f"{own}/".startswith(f"{where}/") for own in current):
                self._fs.delete(self._path_cls(where), True)
                self._written.discard(where)
                continue
            for _, below in self._subfolders(where, "width="):
                for _, part in self._subfolders(below, "low="):
                    if part not in current:
                        self._fs.delete(self._path_cls(part), True)
