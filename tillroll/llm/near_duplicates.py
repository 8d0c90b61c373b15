"""Near-duplicate documents by SetSketch registers, verified on full shingle sets.

1. Every document becomes the set of its 5-word shingles and a sketch of it.
   Documents with equal sets are one node from here on.
2. Registers are cut into bands. Nodes that agree in a band meet in a bucket,
   where the joint likelihood of their registers tells which are close.
3. Close nodes form families. Within a family the full sets are intersected,
   and pairs at or above the threshold are links.
4. The connected components of the links are the groups.

Buckets and families of any size are cut into blocks. Each block meets a few
representatives first; only members that these don't join meet all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import setsketch
from tillroll.llm.tables import components, in_short_batches, read_table
from tillroll.llm.words import Words, mix, runs_of_words
from tillroll.operators.joins import broadcast_if_small
from tillroll.session import stored

SHINGLE_WORDS = 5
#: Links have a Jaccard similarity of at least this many hundredths.
THRESHOLD_PERCENT = 75
#: A pair at the threshold shares none of the 32 bands of 4 registers with probability 5e-6.
BAND_REGISTERS = 4
#: Registers of 75 % similar sets give an estimate below this with probability 1e-5.
CLOSE = 0.6
#: Most members of a block, and most shingles of a block of a family, on average.
BLOCK_MEMBERS, BLOCK_SHINGLES = 500, 400_000
#: Representatives of a large key fill about one part in so many of a block.
REPRESENTATIVES = 4


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of some texts and the text each is from.

    A text with fewer words than a shingle is one shingle as a whole.
    """
    hashes = words.hashes()
    begin, values = words.windows(SHINGLE_WORDS, hashes)
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = counts[short].astype(np.uint64)
    for place in range(SHINGLE_WORDS - 1):
        there = counts[short] > place
        whole[there] = mix(whole[there] ^ hashes[words.first[short[there]] + place])
    return np.concatenate([values, whole]), np.concatenate([words.text[begin], short])


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, words in runs_of_words(batch.column(1), fold_case=True):
            values, owner = shingles(words)
            order = np.lexsort((values, owner))
            values, owner = values[order], owner[order]
            new = np.ones(len(values), dtype=bool)
            new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
            values, owner = values[new], owner[new]
            sums = np.zeros((2, len(words)), dtype=np.uint64)
            np.add.at(sums[0], owner, mix(values))
            np.add.at(sums[1], owner, mix(~values))
            registers = setsketch.sketches(values, owner, len(words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, len(words)),
                    pa.array(np.bincount(owner, minlength=len(words)), pa.int64()),
                    pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                    pa.array([r.tobytes() for r in registers], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "registers"],
            )


def sketch_documents(texts: DataFrame) -> DataFrame:
    """Set size, 128-bit identity of the set and registers of each ``(doc_id, text)``."""
    return in_short_batches(texts).mapInArrow(_sketch_batches, "doc_id long, n_shingles long, set_a long, set_b long, registers binary")


def _stars(nodes: np.ndarray, first: np.ndarray, second: np.ndarray) -> pd.DataFrame:
    """Join every node that pairs of positions connect to the foremost node it reaches."""
    root = np.arange(len(nodes))
    while True:
        lower = root.copy()
        np.minimum.at(lower, first, root[second])
        np.minimum.at(lower, second, root[first])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    joined = nodes != nodes[root]
    return pd.DataFrame({"a": nodes[joined], "b": nodes[root[joined]]})


def _neighbours(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of positions with equal keys in a sorted array, by distance."""
    end = np.searchsorted(keys, keys, side="right")
    first = np.arange(len(keys))
    for distance in range(1, len(keys)):
        first = first[first + distance < end[first]]
        if not len(first):
            break
        yield first, first + distance


def _close_in_buckets(members: pd.DataFrame) -> pd.DataFrame:
    """Join nodes that share a bucket and whose registers make them close."""
    members = members.sort_values(["key", "late", "node"])
    registers = np.frombuffer(b"".join(members["registers"]), dtype=np.uint16).reshape(len(members), -1)
    sizes, nodes = members["n_shingles"].to_numpy(), members["node"].to_numpy()
    pairs = [np.zeros((4, 0), dtype=np.int32)]
    for first, second in _neighbours(members["key"].to_numpy()):
        ours, theirs = registers[first], registers[second]
        above, below = (ours > theirs).sum(axis=1), (ours < theirs).sum(axis=1)
        maybe = above + below <= registers.shape[1] // 2
        pairs.append(np.stack([first, second, above, below])[:, maybe].astype(np.int32))
    first, second, above, below = np.concatenate(pairs, axis=1)
    likely = setsketch.likeness(above, below, sizes[first], sizes[second]) >= CLOSE
    return _stars(nodes, first[likely], second[likely])


def _links_in_families(members: pd.DataFrame) -> pd.DataFrame:
    """Join nodes of a family whose full sets reach the threshold."""
    return pd.concat([_links_in_family(family) for _, family in members.sort_values(["late", "node"]).groupby("key")])


def _links_in_family(family: pd.DataFrame) -> pd.DataFrame:
    sets: list[np.ndarray] = []
    for _, words in runs_of_words(pa.array(family["text"], pa.large_string()), fold_case=True):
        values, owner = shingles(words)
        order = np.argsort(owner, kind="stable")
        sets += [np.unique(part) for part in np.split(values[order], np.cumsum(np.bincount(owner, minlength=len(words)))[:-1])]
    sizes = np.array([len(s) for s in sets])
    member = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    member, column = member[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [begin, begin + width])
        holds = np.zeros((len(sets), width), dtype=np.float32)
        holds[member[low:high], column[low:high] - begin] = 1
        common += holds @ holds.T
    union = sizes[:, None] + sizes[None, :] - common
    return _stars(family["node"].to_numpy(), *np.nonzero(100 * common.astype(np.float64) >= THRESHOLD_PERCENT * union))


def _compared(dealt: DataFrame, content: DataFrame, compare) -> DataFrame:
    """Links between the members that were dealt to the same piece of work."""
    return stored(dealt.select("key", "pack", "piece", "node", "late").join(content, "node").groupBy("pack", "piece").applyInPandas(compare, "a long, b long"))


def _connected(members: DataFrame, weight: Column, content: DataFrame, compare) -> DataFrame:
    """Components of the links between members ``(key, node)`` of the same key.

    ``content`` holds what is compared, by node. ``weight`` is a member's share
    of a block. Keys that fit in one block are packed together. The members of
    a larger one are dealt over blocks, and a few of them, the representatives,
    go to every block and stand first there. That joins most members of a group
    of copies to the same representative, with work that grows with their
    number alone. Only those not joined to the key's most frequent one meet
    all others.
    """
    members = members.select("key", "node", weight.alias("weight"))
    groups = stored(members.groupBy("key").agg(F.sum("weight").alias("weight"), F.count("*").alias("members")).where("members > 1"))
    packed, heaviest = groups.agg(F.sum(F.when(F.col("weight") <= 1, F.col("weight"))), F.max("weight")).first()
    blocks = F.col("blocks")
    placed = members.join(groups.select("key", F.ceil("weight").cast("int").alias("blocks")), "key")
    represents = (blocks > 1) & (F.pmod(F.xxhash64("node", F.lit("represents")), REPRESENTATIVES * blocks) == 0)
    pieces = F.when(represents, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(_block("node", blocks)))
    pack = F.when(blocks == 1, F.pmod(F.xxhash64("key"), F.lit(int(packed or 0) + 1))).otherwise(F.col("key"))
    links = _compared(placed.select("*", F.explode(pieces).alias("piece"), pack.alias("pack"), (~represents).alias("late")), content, compare)
    if heaviest is not None and heaviest > 1:
        links = links.union(_compared(_still_apart(placed.where(blocks > 1), links), content, compare))
    return components(links)


def _block(node: str, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(node), blocks).cast("int")


def _still_apart(placed: DataFrame, links: DataFrame) -> DataFrame:
    """Pieces of work in which members not joined to a key's most frequent centre meet one another and all its other members."""
    centres = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("centre"))
    known = stored(placed.join(centres, "node", "left").select("key", "node", "weight", F.coalesce("centre", "node").alias("centre")))
    sizes = known.groupBy("key", "centre").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("members", "centre")).alias("top")).select("key", F.col("top.centre").alias("largest"))
    marked = known.join(largest, "key").withColumn("apart", F.col("centre") != F.col("largest"))
    sides = marked.groupBy("key").agg(
        F.ceil(F.sum(F.when(F.col("apart"), F.col("weight")))).cast("int").alias("apart_blocks"),
        F.ceil(F.sum(F.when(~F.col("apart"), F.col("weight")))).cast("int").alias("joined_blocks"),
    ).where("apart_blocks > 0")
    apart, joined = F.col("apart_blocks"), F.col("joined_blocks")
    ours, theirs = _block("node", apart), _block("node", joined)
    # Blocks of joined members have the numbers -1, -2, ...
    among = F.transform(F.sequence(F.lit(0), apart - 1), lambda other: F.struct(F.least(ours, other).alias("i"), F.greatest(ours, other).alias("j")))
    across = F.transform(F.sequence(F.lit(0), joined - 1), lambda other: F.struct(ours.alias("i"), (-1 - other).alias("j")))
    back = F.transform(F.sequence(F.lit(0), apart - 1), lambda other: F.struct(other.alias("i"), (-1 - theirs).alias("j")))
    pieces = F.when(F.col("apart"), F.concat(among, across)).otherwise(back)
    return marked.join(sides, "key").select("key", F.col("key").alias("pack"), F.explode(pieces).alias("piece"), "node", F.lit(False).alias("late"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose 5-word shingle sets are at least 75 % alike, directly or over others.

    Returns one row for each id: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (the smallest id of the group) and ``kept`` (whether the
    document is that one). A-Z count as a-z. A text with fewer than five words
    is one shingle. Null texts and texts without words have an empty set and
    stay alone. Every row of an id that occurs more than once is returned.
    Rows with a null id are left out. Other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    sketched = stored(sketch_documents(texts))
    node = F.struct("doc_id", "registers")
    nodes = stored(
        sketched.where("n_shingles > 0").groupBy("set_a", "set_b")
        .agg(F.min(node).alias("first"), F.first("n_shingles").alias("n_shingles"))
        .select(F.col("first.doc_id").alias("node"), "n_shingles", "first.registers", "set_a", "set_b")
    )
    width = 2 * BAND_REGISTERS
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(setsketch.REGISTERS // BAND_REGISTERS - 1)),
        lambda band: F.xxhash64(band, F.substring(F.col("registers"), band * width + 1, F.lit(width))),
    )
    banded = nodes.select("node", F.explode(bands).alias("key"))
    content = nodes.select("node", "n_shingles", "registers")
    families = _connected(banded, F.lit(1 / BLOCK_MEMBERS), content, _close_in_buckets)
    relatives = stored(families.withColumnRenamed("component", "key").join(nodes.select("node", "n_shingles"), "node"))
    weight = F.greatest(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_MEMBERS))
    # Most documents have no relatives, and their texts stay where they are.
    related = texts.withColumnRenamed("doc_id", "node").join(broadcast_if_small(relatives.select("node")), "node", "left_semi")
    links = _connected(relatives, weight, related, _links_in_families)
    classes = nodes.join(links, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    return (
        sketched.join(classes, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.expr("doc_id = component_id"))
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
