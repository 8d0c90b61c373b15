"""Small helpers that the text operators share: tables, batches, labelled samples and components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import stored

#: Rows of an Arrow batch, which a task holds in memory several times.
BATCH_ROWS = 1000


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def in_short_batches(table: DataFrame) -> DataFrame:
    """The table, with Arrow batches of few rows from now on in its session.

    Texts may be long, and a batch is held in memory several times on its way
    to Python and back.
    """
    table.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return table


def held_out(doc_id: str = "doc_id"):
    """Whether a document is in the third of the rows that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most so many documents of each label, with ``text`` and ``label``, for fitting a model.

    Held-out documents are never among them. The choice depends on the ids
    alone, so reruns agree. The ids are broadcast; ``rows`` bounds their number.
    """
    usable = labels.where(~held_out()).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = [usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for value in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of a graph given as edges ``(a, b)`` of longs.

    Returns ``node`` and ``component``, its smallest node, for every node on
    an edge. Each turn points the neighbours of a node at the smallest of
    them, first the larger ones, then the smaller ones, so that every
    component ends as one star after about log(n) turns. Minima are
    aggregated before the shuffle, so a node with very many edges is no
    burden for one task.
    """
    links = edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("least"))
        links = stored(
            large.join(lower, "a")
            .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a <> b").distinct()
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == seen:
            break
        seen = state
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
