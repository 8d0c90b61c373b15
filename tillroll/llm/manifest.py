"""A Merkle manifest of a dataset, and proofs that single documents belong to it.

Each document is a leaf, the digest of its fields. Per language the leaves
stand in the order of their ids; every eight neighbours become one node, whose
digest covers theirs, until one is left. The languages' last nodes are joined
into the root in the same way. Whoever knows the root can check a document
with its proof alone: the digests beside its path.

The manifest is a table of records, each from a node's digest to those of its
children, so equal branches are stored once. A proof is read from the root
down: at each level a digit of the leaf's rank in base eight names the child to
follow, and the others are noted. Leaves with the same path share it until
they part.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small
from tillroll.session import stored

CHILDREN = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass
class Manifest:
    """Leaves with their places, the records of all nodes, and the digests on top."""

    leaves: DataFrame  # tree, rank, digest, and the columns given to it
    records: DataFrame  # digest, children
    subroots: DataFrame  # tree, subroot, depth
    root: str | None
    depth: int  # levels between the root and the subroots


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each with its length in bytes before it, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def _ranked(leaves: DataFrame, *order: str) -> DataFrame:
    """Number the rows of each ``tree`` from 0 and add its ``size``; rows stay spread over tasks."""
    place = F.monotonically_increasing_id()
    lined = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).select("*", F.spark_partition_id().alias("part"), place.alias("place")))
    runs = lined.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = stored(runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size")))
    return lined.join(broadcast_if_small(runs), ["tree", "part"]).withColumn("rank", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def _grow(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame], int]:
    """Join neighbours until each tree is one node: ``tree, digest, depth``, the records on the way and the depth."""
    tops, records, depth = [], [], 0
    nodes = nodes.select("tree", "rank", "size", "digest")
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        tops.append(nodes.where("size = 1").select("tree", "digest", F.lit(depth).alias("depth")))
        run = F.array_sort(F.collect_list(F.struct("rank", "digest"))).getField("digest")
        grouped = nodes.where("size > 1").groupBy("tree", F.expr(f"rank div {CHILDREN}").alias("rank")).agg(F.first("size").alias("size"), run.alias("children"))
        nodes = stored(grouped.select("tree", "rank", F.expr(f"(size + {CHILDREN - 1}) div {CHILDREN}").alias("size"), F.sha2(F.array_join("children", ""), 256).alias("digest"), "children"))
        records.append(nodes.select("digest", "children"))
        largest, depth = -(-largest // CHILDREN), depth + 1
    tops.append(nodes.select("tree", "digest", F.lit(depth).alias("depth")).where("size = 1"))
    return stored(reduce(DataFrame.union, tops)), records, depth


def build_manifest(leaves: DataFrame) -> Manifest:
    """The manifest of ``lang, doc_id, digest`` rows; further columns stay with their leaf.

    A null language comes before all others, a null id before all others of
    its language, and rows that repeat an id are ordered by their digest.
    """
    langs = leaves.select(F.col("lang").alias("tree_lang")).distinct()
    # One row for each language, so one task can number them.
    trees = stored(langs.withColumn("tree", F.row_number().over(Window.orderBy("tree_lang")).cast("long") - 1))
    planted = leaves.join(broadcast_if_small(trees), F.col("lang").eqNullSafe(F.col("tree_lang"))).drop("tree_lang")
    ranked = _ranked(planted, "doc_id", "digest")
    subroots, records, _ = _grow(ranked)
    grove = subroots.select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("rank"), F.lit(trees.count()).cast("long").alias("size"), "digest")
    top, more, depth = _grow(grove)
    root = top.first()
    empty = leaves.select("digest", F.array("digest").alias("children")).where("false")
    every = reduce(DataFrame.union, [*records, *more], empty).dropDuplicates(["digest"])
    return Manifest(ranked, every, subroots.withColumnRenamed("digest", "subroot"), root and root["digest"], depth)


def _descend(paths: DataFrame, records: DataFrame) -> DataFrame:
    """Follow every path that has more than ``left`` = 1 levels below it to all its children."""
    children = records.select(F.col("digest").alias("node"), "children")
    joined = paths.join(children, (F.col("digest") == F.col("node")) & (F.col("left") > 1), "left")
    below = F.transform("children", lambda child, digit: F.struct(
        (F.col("rank") * CHILDREN + digit).alias("rank"), child.alias("digest"), (F.col("left") - 1).alias("left"),
        F.concat("path", F.array(_beside(F.col("children"), digit))).alias("path"),
    ))
    stays = F.array(F.struct("rank", "digest", "left", "path"))
    return joined.select("tree", F.inline(F.coalesce(below, stays)))


def _beside(children: Column, digit: Column) -> Column:
    """The digests before and behind a child, each side as one text."""
    digit = digit.cast("int")
    return F.struct(
        F.array_join(F.slice(children, F.lit(1), digit), "").alias("before"),
        F.array_join(F.slice(children, digit + 2, F.lit(CHILDREN)), "").alias("behind"),
    )


def proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """The requested rows of ``manifest.leaves`` with ``subroot`` and ``proof``.

    A proof is a list of the digests ``before`` and ``behind`` the path, from
    the leaf's level up. Only branches that lead to a request are read.
    """
    if manifest.root is None:
        return requests.select("*", F.lit(None).cast("string").alias("subroot"), F.lit(None).cast("array<struct<before:string,behind:string>>").alias("proof"))
    records = manifest.records
    spark = records.sparkSession
    runs = requests.select("tree", F.expr(f"rank div {CHILDREN}").alias("run")).distinct()
    subroots = broadcast_if_small(manifest.subroots.select("tree", "subroot", "depth"))
    start = spark.createDataFrame([(-1, 0, manifest.root, manifest.depth + 1, [])], "tree long, rank long, digest string, left int, path array<struct<before:string,behind:string>>")
    for _ in range(manifest.depth):
        start = _descend(start, records)
    paths = start.select(F.col("rank").alias("tree"), "digest", "path").join(subroots, "tree")
    paths = stored(paths.select("tree", F.lit(0).cast("long").alias("rank"), "digest", F.col("depth").alias("left"), "path"))
    deepest = manifest.subroots.agg(F.max("depth")).first()[0]
    # Of each run of leaves, the nodes above it, by the levels left below them.
    above = runs.join(subroots, "tree").select("tree", "run", F.explode(F.sequence(F.lit(1), F.greatest("depth", F.lit(1)))).alias("left"))
    above = stored(above.select("tree", "left", F.expr(f"run div CAST(pow({CHILDREN}, left - 1) AS BIGINT)").alias("rank")).distinct())
    for _ in range(deepest - 1):
        wanted = above.select("tree", F.col("rank"), "left")
        paths = _descend(paths, records).withColumn("at", F.greatest("left", F.lit(1))).join(wanted.withColumnRenamed("left", "at"), ["tree", "rank", "at"], "left_semi").drop("at")
    last = paths.join(records.withColumnRenamed("digest", "node"), (F.col("digest") == F.col("node")) & (F.col("left") == 1), "left")
    last = last.select(F.col("tree").alias("of_tree"), F.col("rank").alias("of_run"), "children", "path")
    joined = requests.join(last, (F.col("tree") == F.col("of_tree")) & (F.expr(f"rank div {CHILDREN}") == F.col("of_run")))
    own = _beside(F.col("children"), F.expr(f"rank % {CHILDREN}"))
    down = F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat("path", F.array(own)))
    return joined.join(subroots.drop("depth"), "tree").withColumn("proof", F.reverse(down)).drop("of_tree", "of_run", "children", "path")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with a proof."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["behind"]), 256))


def verify_received(docs: DataFrame) -> DataFrame:
    """Check the texts that a reader received against the manifest of the dataset.

    Takes documents that hold, beside ``text``, the ``received_text``. Returns
    for every row its ``doc_id, leaf, subroot, root, proof_sha256`` and the
    ``folded_root`` that the received document leads to; ``verified`` tells
    whether that is the root. Nulls count as values of their own, and an
    empty table has no rows.
    """
    original, received = leaf_digest(*map(F.col, FIELDS)), leaf_digest(*map(F.col, FIELDS[:-1]), F.col("received_text"))
    same = F.col("text").eqNullSafe(F.col("received_text"))
    leaves = stored(docs.select("doc_id", "lang", original.alias("digest"), F.when(~same, received).alias("received")))
    manifest = build_manifest(leaves)
    found = proofs(manifest, manifest.leaves)
    beside = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["behind"])), "")
    root = F.lit(manifest.root).cast("string")
    return found.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"), F.sha2(beside, 256).alias("proof_sha256"),
        folded(F.coalesce("received", "digest"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
