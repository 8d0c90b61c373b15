"""Exact copies: find texts that were seen before by a minimal perfect hash of their digests.

A text's digest is that of its bytes without white space. The distinct
digests of the texts seen so far go into an index, cut into blocks by the
digest. In a block, a minimal perfect hash gives every digest a slot of its
own, without room in between. The slot holds the whole digest and says which
row of the group stays. A digest that the block doesn't hold also leads to
some slot, so the stored digest decides.

To look up rows, Spark sends each one to its block's tasks, behind the block
itself. Blocks with more rows than usual are copied to several tasks, so a
text that a third of all rows repeat is no burden for one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import in_short_batches, read_table
from tillroll.llm.words import bytes_of, mix
from tillroll.operators.joins import broadcast_if_small
from tillroll.session import stored

#: Rows for each block of the index, on average.
BLOCK_ROWS = 1 << 16
#: Blocks are no fewer than this, so that small tables are looked up in parallel too.
LEAST_BLOCKS = 64
#: A digest is placed on its first free bit; so many bits stand ready for each.
BITS_PER_DIGEST = 2

_SPACES = b" \t\n\v\f\r"
_WORDS = 4  # a digest as 64-bit words


# ---------------------------------------------------------------------------
# The hash.


def _bits(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bit that each digest falls on, at one level of the hash."""
    value = np.full(len(digests), level + 1, dtype=np.uint64)
    for word in range(_WORDS):
        value = mix(value ^ digests[:, word])
    return (value % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> list[np.ndarray]:
    """Levels of bits on which each of the distinct digests has one for itself.

    At each level the digests that share a bit leave it empty and try the next.
    """
    levels = []
    while len(digests):
        size = BITS_PER_DIGEST * len(digests)
        at = _bits(digests, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        digests = digests[~alone[at]]
    return levels


def slots_of(digests: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Slot of each digest, from 0 to the number of hashed digests; -1 for some that were never hashed."""
    slots, left, before = np.full(len(digests), -1, dtype=np.int64), np.arange(len(digests)), 0
    for level, taken in enumerate(levels):
        at = _bits(digests[left], level, len(taken))
        rank = np.cumsum(taken)
        hit = taken[at]
        slots[left[hit]] = before + rank[at[hit]] - 1
        left, before = left[~hit], before + int(rank[-1])
    return slots


# ---------------------------------------------------------------------------
# The index as a table of blocks.


def _words_of(digests: pa.Array | pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() if isinstance(x, pa.Scalar) else x for x in digests), dtype=np.uint64).reshape(-1, _WORDS)


def _build_block(group: pd.DataFrame) -> pd.DataFrame:
    """One block from its distinct digests with the rows that stay."""
    digests = _words_of(group["digest"])
    levels = perfect_hash(digests)
    order = np.argsort(slots_of(digests, levels))
    slots = np.column_stack([digests.view(np.int64), group[["keep_row", "keep_id", "has_id", "group_size"]].to_numpy(dtype=np.int64)])[order]
    return pd.DataFrame({
        "block": [group["block"].iloc[0]], "group_size": [int(group["group_size"].sum())],
        "sizes": [[len(level) for level in levels]], "bits": [np.packbits(np.concatenate(levels)).tobytes()], "slots": [slots.tobytes()],
    })


def _block_of(blocks: int):
    return F.pmod(F.xxhash64("digest"), F.lit(blocks))


def digest_index(digested: DataFrame, least_rows: int = 1) -> DataFrame:
    """Index of the distinct digests that at least so many rows hold.

    Takes what ``text_digests`` returns. Of equal texts the row with the most
    code points stays, then that with the smallest id, then the first one.
    """
    best = F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("low_id"), F.bitwise_not("row").alias("low_row"))).alias("best")
    groups = digested.groupBy("digest").agg(best, F.count("*").alias("group_size")).where(F.col("group_size") >= least_rows)
    blocks = max(LEAST_BLOCKS, -(-digested.count() // BLOCK_ROWS))
    slots = groups.select(
        _block_of(blocks).alias("block"), "digest", "group_size", F.bitwise_not("best.low_row").alias("keep_row"),
        F.coalesce(F.bitwise_not("best.low_id"), F.lit(0)).alias("keep_id"), F.col("best.low_id").isNotNull().cast("long").alias("has_id"),
    )
    built = slots.groupBy("block").applyInPandas(_build_block, "block long, group_size long, sizes array<long>, bits binary, slots binary")
    return stored(built.withColumn("blocks", F.lit(blocks).cast("long")))


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with what their slot says; each block stands before the rows that look into it."""
    block, levels, slots = None, [], np.zeros((0, _WORDS + 4), dtype=np.int64)
    for batch in batches:
        blocks, kinds = batch.column("block").to_numpy(), batch.column("is_row").to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.concatenate([[True], (blocks[1:] != blocks[:-1]) | ~kinds[1:] | ~kinds[:-1]])) if len(batch) else []
        for start, end in zip(edges, [*edges[1:], len(batch)]):
            if not kinds[start]:
                block = blocks[start]
                bits = np.unpackbits(np.frombuffer(batch.column("bits")[start].as_py(), dtype=np.uint8)).astype(bool)
                bounds = np.cumsum([0, *batch.column("sizes")[start].as_py()])
                levels = [bits[a:b] for a, b in zip(bounds, bounds[1:])]
                slots = np.frombuffer(batch.column("slots")[start].as_py(), dtype=np.int64).reshape(-1, _WORDS + 4)
                continue
            own = batch.slice(start, end - start)
            digests = _words_of(own.column("digest"))
            at = slots_of(digests, levels) if block == blocks[start] else np.full(len(own), -1)
            found = np.zeros(len(own), dtype=bool)
            found[at >= 0] = (slots[at[at >= 0], :_WORDS] == digests.view(np.int64)[at >= 0]).all(axis=1)
            told = np.zeros((len(own), 4), dtype=np.int64)
            told[found] = slots[at[found], _WORDS:]
            yield pa.RecordBatch.from_arrays(
                [
                    own.column("row"), own.column("doc_id"), own.column("n_chars"), own.column("digest"), pa.array(told[:, 0], mask=~found),
                    pa.array(told[:, 1], mask=~found | (told[:, 2] == 0)), pa.array(told[:, 3], mask=~found),
                ],
                names=["row", "doc_id", "n_chars", "digest", "keep_row", "keep_id", "group_size"],
            )


def look_up(digested: DataFrame, index: DataFrame) -> DataFrame:
    """The rows with ``keep_row``, ``keep_id`` and ``group_size`` of their text; null where the index doesn't hold it."""
    first = index.select("blocks").first()
    if first is None:
        return digested.select("*", *[F.lit(None).cast("long").alias(name) for name in ("keep_row", "keep_id", "group_size")])
    blocks = first[0]
    rows = digested.withColumn("block", _block_of(blocks))
    usual = max(digested.count() // blocks, 1)
    shares = rows.groupBy("block").agg(F.ceil(F.count("*") / (2 * usual)).alias("shares")).where("shares > 1")
    shares = broadcast_if_small(stored(shares))
    dealt = rows.join(shares, "block", "left").select(
        "block", F.pmod(F.xxhash64("row"), F.coalesce("shares", F.lit(1))).alias("share"), F.lit(True).alias("is_row"), "row", "doc_id", "n_chars", "digest"
    )
    copies = index.join(shares, "block", "left").select(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("shares", F.lit(1)) - 1)).alias("share"), F.lit(False).alias("is_row"), "sizes", "bits", "slots"
    )
    lined = dealt.unionByName(copies, allowMissingColumns=True).repartition("block", "share").sortWithinPartitions("block", "share", "is_row")
    return lined.mapInArrow(_look_up, "row long, doc_id long, n_chars long, digest binary, keep_row long, keep_id long, group_size long")


# ---------------------------------------------------------------------------
# Texts.


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = bytes_of(batch.column(1))
        data = data.tobytes()
        digests = [sha256(data[a:b].translate(None, _SPACES)).digest() for a, b in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(digests, pa.binary())], names=["doc_id", "n_chars", "digest"])


def text_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``row, doc_id, n_chars`` and ``digest`` of every row; a null text counts as an empty one."""
    texts = in_short_batches(docs).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(F.length(text), F.lit(0)).cast("long").alias("n_chars"))
    digested = texts.mapInArrow(_digest_batches, "doc_id long, n_chars long, digest binary")
    return stored(digested.withColumn("row", F.monotonically_increasing_id()))


def exact_copies(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Which row stays of all those whose texts are equal but for white space.

    Returns ``doc_id, keep_id, group_size, kept`` and ``text_sha256`` for every
    row of ``docs``. Null and empty texts are equal. One row of each group
    stays, also where rows repeat an id or have none.

    With an index of earlier texts (``digest_index`` of their
    ``text_digests``), rows that it holds go, and ``keep_id`` is the earlier
    document's; the others are judged among themselves. Without it, the texts
    of ``docs`` that occur more than once are indexed, and all others stand
    alone.
    """
    return _copies(text_digests(docs), history)


def _copies(digested: DataFrame, history: DataFrame | None) -> DataFrame:
    if history is not None:
        found = stored(look_up(digested, history))
        known = found.where("group_size IS NOT NULL").select("doc_id", "keep_id", "group_size", F.lit(False).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
        return known.union(_copies(found.where("group_size IS NULL").select(digested.columns), None))
    found = look_up(digested, digest_index(digested, least_rows=2))
    alone = F.col("group_size").isNull()
    return found.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact copies among all ``documents``."""
    return exact_copies(read_table(spark, source_dir, "documents"))
