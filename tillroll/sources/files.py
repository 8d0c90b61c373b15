"""Campaign drops and shop extracts read from where they land.

Campaign CSV objects in a folder (any Hadoop file system or object store)
become the same lines table the parser takes: one row per line with the
object's path as ``file_key`` and its 1-based ``line_no``. Listing uses the
binary-file source without reading content; reading keeps only the dated files
at or after the cursor, filtered on the file name before any byte is read.

Each file is read whole and split into lines, so one task holds one file; a
campaign drop is a small CSV, and the parse after the split is spread by the
line-level join of ``scan_campaign_csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import LoadSpec
from tillroll.sources.campaign_files import DATED_FILE, file_token, records
from tillroll.sources.shop import since


def list_campaign_files(spark: SparkSession, root: str, cursor: str | None = None) -> DataFrame:
    """Dated campaign objects below ``root`` at or after the cursor, by path."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select(F.col("path"))
    )
    dated = listing.where(F.col("path").rlike(DATED_FILE))
    if cursor is not None:
        dated = dated.where(file_token(F.col("path")) >= F.lit(cursor))
    return dated.select(F.col("path").alias("file_key"), file_token(F.col("path")).alias("file_date"))


def read_campaign_lines(spark: SparkSession, root: str, cursor: str | None = None) -> DataFrame:
    """The lines of the dated campaign objects below ``root`` (``file_key``, ``line_no``, ``line``)."""
    whole = (
        spark.read.text(root, wholetext=True, recursiveFileLookup=True)
        .select(F.col("_metadata.file_path").alias("file_key"), F.col("_metadata.file_name").alias("name"), "value")
        .where(F.col("name").rlike(DATED_FILE))
    )
    if cursor is not None:
        whole = whole.where(file_token(F.col("name")) >= F.lit(cursor))
    return records(whole.select("file_key", F.col("value").alias("content")))


def jdbc_extract(
    spark: SparkSession,
    url: str,
    table: str,
    spec: LoadSpec,
    cursor,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    partitions: int | None = None,
) -> DataFrame:
    """Rows of a source-database table at or after a typed cursor.

    The cursor comparison is pushed to the database. With a partition column
    and bounds the read is split into ``partitions`` parallel range queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(partitions or spark.sparkContext.defaultParallelism))
        )
    return since(reader.load(), spec.cursor, cursor, spec.kind)
