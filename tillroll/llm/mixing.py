"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a target in words. A target above the source's size is met by
whole passes over it; what remains is a selection of its documents. For that,
every document draws an exponential key, divided by its quality weight, and
documents are taken by rising key until their words reach the target
(Efraimidis and Spirakis, 2006). Better documents tend to come first.

The prefix sum runs on two levels: over slices of a source's keys, then within
the one slice where the target is reached. No source is ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table
from tillroll.session import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, over and over.
WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
#: Quality weights, by how many symbol characters a document has for each word.
QUALITY = ((0.02, 1.0), (0.1, 0.5), (0.5, 0.25), (float("inf"), 0.125))
SLICE_ROWS = 10_000
#: A plan for so many sources is small enough to send to every task.
BROADCAST_SOURCES = 100_000


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add ``size`` (words), ``quality`` (a weight) and the document's sampling ``key``."""
    symbols = F.coalesce(F.regexp_count("text", F.lit("[#*$%&|<>]")), F.lit(0)) / F.greatest("size", F.lit(1))
    quality = F.lit(QUALITY[-1][1])
    for limit, weight in reversed(QUALITY[:-1]):
        quality = F.when(symbols < limit, weight).otherwise(quality)
    draw = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    return (
        docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
        .withColumn("quality", quality)
        .withColumn("key", -F.log(draw) / F.col("quality"))
    )


def source_targets(sized: DataFrame) -> DataFrame:
    """Words to take from each source.

    Sources share the words of all by weight. Where that is more than
    ``MAX_PASSES`` times a source's size, the excess goes to the others by
    weight. Sources are taken in the order in which they fill up, so the first
    that doesn't fill up settles the share of all that follow.
    """
    each = [F.count(F.when(F.col("quality") == weight, 1)).alias(f"n{i}") for i, (_, weight) in enumerate(QUALITY)]
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"), *each)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1)
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    every, before = Window.partitionBy(), filling.rowsBetween(Window.unboundedPreceding, -1)
    return (
        totals.withColumn("weight", weight)
        .withColumn("most", MAX_PASSES * F.col("source_size"))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0)))
        .withColumn("share", F.col("left") / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
        .withColumn("open_share", F.min(F.when(F.col("fills_at") > F.col("share"), F.struct("fills_at", "share"))).over(every)["share"])
        .withColumn("target", F.when(F.col("fills_at") > F.col("share"), F.col("open_share") * F.col("weight")).otherwise(F.col("most").cast("double")))
    )


def _slice() -> Column:
    """Slice of a source's keys that a row is in; slices hold about equally many rows.

    Keys of one quality weight are exponentially distributed, so the share of
    a source's keys below a given one is known from its count of each weight.
    """
    below = sum(F.col(f"n{i}") * (1 - F.exp(-F.col("key") * weight)) for i, (_, weight) in enumerate(QUALITY))
    return F.floor(below / SLICE_ROWS)


def mixing_plan(sized: DataFrame) -> DataFrame:
    """For each source its target, whole passes, and the slice, key and id at which its selection ends."""
    targets = source_targets(sized)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(targets.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))
    placed = with_plan(sized, targets).withColumn("slice", _slice())
    along = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = placed.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    ends = (
        slices.withColumn("before", F.coalesce(F.sum("words").over(along), F.lit(0)))
        .where("before < rest AND rest <= before + words").select(F.col("source").alias("s"), F.col("slice").alias("end_slice"), "before")
    )
    within = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        placed.join(ends, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("end_slice")))
        .withColumn("middle", F.col("before") + F.sum("size").over(within) - F.col("size") / 2)
        .groupBy("s", "end_slice").agg(F.max(F.when(F.col("middle") < F.col("rest"), F.struct("key", "doc_id"))).alias("last"))
    )
    return stored(targets.join(last, F.col("source").eqNullSafe(F.col("s")), "left").drop("s"))


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add a source's plan to its rows; rows stay where they are unless there are very many sources."""
    plan = plan.withColumnRenamed("source", "plan_source")
    plan = F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan
    return rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")


def copies() -> Column:
    """How often the mix takes a document: whole passes, and once more if selected."""
    place, last = F.struct("key", "doc_id"), F.col("last")
    selected = (_slice() < F.col("end_slice")) | ((_slice() == F.col("end_slice")) & (place <= last))
    return (F.col("passes") + F.coalesce(selected, F.lit(False)).cast("int")).cast("int")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The words that the mix takes of every document.

    Returns ``doc_id, source, size, source_size, target, copies, taken``. The
    choice depends on ids alone, so reruns agree. Null texts have no words; a
    null source is one of its own and comes last; rows that repeat an id are
    taken or left together; other columns are ignored.
    """
    sized = stored(with_sizes(docs.select("doc_id", "source", "text")).drop("text"))
    return with_plan(sized, mixing_plan(sized)).withColumn("copies", copies()).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    columns = docs.columns
    plan = mixing_plan(stored(with_sizes(docs.select("doc_id", "source", "text")).drop("text")))
    row = F.struct(*columns).alias("row")
    taken = with_plan(with_sizes(docs.select(row, "doc_id", "source", "text")), plan).withColumn("copies", copies())
    return taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    return mix_sources(read_table(spark, source_dir, "documents"))
