"""Remove passages that an earlier document already holds, by parsing documents into factors.

A factor is a stretch of a document, given by its first word, its length and a
source: an earlier document that holds every 50-word window of it. Every word
in a factor is cut; what lies between is kept.

1. Index: every 50-word window has an anchor, the 16-word block in it with the
   least hash. Equal windows have equal anchors, and neighbouring windows
   mostly share theirs, so about one block in 18 words enters the index.
2. Match: only windows whose anchor stands in an earlier document are looked
   up, all documents' at once. Each gets the first document that holds it.
3. Parse: from its first match, a factor is extended word by word as long as
   the next window has the same source. Where it doesn't, the next factor
   begins with the window across the boundary, so factors overlap there and no
   repeated window is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.llm.tables import in_short_batches, read_table
from tillroll.llm.words import Words, bytes_of, mix, runs_of_words

WINDOW_WORDS = 50
BLOCK_WORDS = 16


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of every window."""
    hashes = words.hashes()
    begin, window = words.windows(WINDOW_WORDS, hashes)
    least = np.full(len(hashes) + WINDOW_WORDS, np.iinfo(np.uint64).max)
    at, block = words.windows(BLOCK_WORDS, hashes)
    least[at] = block
    blocks, span = WINDOW_WORDS - BLOCK_WORDS + 1, 1
    while 2 * span <= blocks:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return begin, window, np.minimum(least[begin], least[begin + blocks - span])


def _anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, versions = batch.column(0).to_numpy(), batch.column(2).to_numpy()
        for row, words in runs_of_words(batch.column(1)):
            begin, _, anchor = _windows(words)
            text = words.text[begin]
            new = np.ones(len(begin), dtype=bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            at = row + text[new]
            yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(versions[at]), pa.array(anchor[new].view(np.int64))], names=["doc_id", "version", "anchor"])


def _window_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of (doc_id, text, anchors, version) whose anchor is among the row's anchors."""
    for batch in batches:
        ids, anchors, versions = batch.column(0).to_numpy(), batch.column(2), batch.column(3).to_numpy()
        bounds = np.concatenate([[0], np.cumsum(anchors.value_lengths().to_numpy())])
        wanted = anchors.flatten().to_numpy().view(np.uint64)
        for row, words in runs_of_words(batch.column(1)):
            begin, window, anchor = _windows(words)
            text = words.text[begin]
            own = np.repeat(np.arange(len(words)), np.diff(bounds[row : row + len(words) + 1]))
            here = np.isin(mix(anchor + text.astype(np.uint64)), mix(wanted[bounds[row] : bounds[row + len(words)]] + own.astype(np.uint64)))
            first = (begin - words.first[text])[here]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row + text[here]]), pa.array(versions[row + text[here]]), pa.array(window[here].view(np.int64)), pa.array(first.astype(np.int32))],
                names=["doc_id", "version", "window", "start"],
            )


def _factor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend the matches of each document into factors."""
    for batch in batches:
        start, source = (batch.column(k).flatten().to_numpy() for k in (2, 3))
        row = np.repeat(np.arange(len(batch)), batch.column(2).value_lengths().to_numpy())
        order = np.lexsort((start, row))
        row, start, source = row[order], start[order], source[order]
        goes_on = (row[1:] == row[:-1]) & (start[1:] == start[:-1] + 1) & (source[1:] == source[:-1])
        first = np.flatnonzero(np.concatenate([[True], ~goes_on])) if len(row) else np.zeros(0, np.int64)
        last = np.append(first[1:], len(row)) - 1
        factors = pa.StructArray.from_arrays(
            [pa.array(start[first]), pa.array(start[last] - start[first] + np.int32(WINDOW_WORDS)), pa.array(source[first])], names=["start", "length", "source_id"]
        )
        bounds = pa.array(np.searchsorted(row[first], np.arange(len(batch) + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.ListArray.from_arrays(bounds, factors)], names=["cut_id", "cut_version", "factors"])


def repeated_factors(texts: DataFrame) -> DataFrame:
    """The factors of every document that has some, each with the earlier document it stands in.

    Takes ``(doc_id, text)`` and returns ``cut_id, cut_version, factors``. The
    version is a short hash of the text, which tells apart the few texts that
    may share an id. The first document of each anchor and window is found by aggregation
    before the shuffle, so passages that very many documents share stay small.
    """
    texts = in_short_batches(texts).select("doc_id", "text", F.hash("text").alias("version"))
    anchors = texts.mapInArrow(_anchor_batches, "doc_id long, version int, anchor long")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest")).where("lowest < highest")
    marked = (
        anchors.join(shared, "anchor").groupBy("doc_id", "version")
        .agg(
            F.collect_set(F.when(F.col("doc_id") < F.col("highest"), F.col("anchor"))).alias("lent"),
            F.collect_set(F.when(F.col("doc_id") > F.col("lowest"), F.col("anchor"))).alias("borrowed"),
        )
    )
    schema = "doc_id long, version int, window long, start int"
    recurring = texts.join(marked, ["doc_id", "version"])
    lent = recurring.where(F.size("lent") > 0).select("doc_id", "text", "lent", "version").mapInArrow(_window_batches, schema)
    borrowed = recurring.where(F.size("borrowed") > 0).select("doc_id", "text", "borrowed", "version").mapInArrow(_window_batches, schema)
    reference = lent.groupBy("window").agg(F.min("doc_id").alias("source"))
    # Two plain lists, filled row by row and so in the same order, take a third of the room of a list of pairs.
    matches = F.collect_list("start").alias("starts"), F.collect_list("source").alias("sources")
    found = borrowed.join(reference, "window").where("source < doc_id").groupBy("doc_id", "version").agg(*matches)
    return found.mapInArrow(_factor_batches, "cut_id long, cut_version int, factors array<struct<start:int,length:int,source_id:long>>")


def _with_factors(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` with the factors of their own text."""
    found = repeated_factors(docs.where("doc_id IS NOT NULL").select("doc_id", "text"))
    return docs.join(found, (F.col("doc_id") == F.col("cut_id")) & (F.hash("text") == F.col("cut_version")), "left")


def _without(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> tuple[int, int, bytes, bytes]:
    """Word count, removed words, kept words joined by spaces, and the text without its factors."""
    words = text.split()
    if not len(starts):
        return len(words), 0, b" ".join(words), text
    edge = np.zeros(len(words) + 1, dtype=np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + lengths, -1)
    kept = np.cumsum(edge[:-1]) == 0
    _, parsed = next(runs_of_words(pa.array([text], pa.large_binary()).cast(pa.large_string())))
    begin = np.append(parsed.start, len(text))
    turns = np.flatnonzero(np.diff(np.concatenate([[False], kept, [False]]).astype(np.int8)))
    left = b"".join(text[begin[a] : begin[b]] for a, b in turns.reshape(-1, 2))
    return len(words), int((~kept).sum()), b" ".join(compress(words, kept)), left


def _kept_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = bytes_of(batch.column(1))
        data, starts, lengths = data.tobytes(), batch.column(2), batch.column(3)
        rows = [
            _without(data[offsets[i] : offsets[i + 1]], *(np.array(own[i].as_py() or [], dtype=np.int64) for own in (starts, lengths))) for i in range(len(batch))
        ]
        total, removed, joined, left = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                pa.array([sha256(x).hexdigest() for x in joined], pa.string()), pa.array(left, pa.binary()).cast(pa.string()),
            ],
            names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every word that lies in a 50-word window which starts in a document with a smaller id.

    Returns ``doc_id, n_words, n_removed, kept_sha256`` (of the kept words
    joined by one space) and ``kept_text`` (the text without the cut spans)
    for every row. Null texts have no words. Rows that repeat an id are no
    reference for each other, and rows with a null id are neither cut nor a
    reference. Other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return _with_factors(texts).select("doc_id", "text", "factors.start", "factors.length").mapInArrow(
        _kept_batches, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )


@F.pandas_udf(StringType())
def _left_text(texts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.Series:
    return pd.Series(
        [text if own is None or text is None else _without(text.encode(), np.asarray(own, dtype=np.int64), np.asarray(long, dtype=np.int64))[3].decode() for text, own, long in zip(texts, starts, lengths)],
        dtype=object,
    )


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with their own columns, ``text`` and ``n_chars`` without repeated passages.

    Documents of which nothing is left are dropped; others that had no words
    to begin with stay, and so do rows without an id.
    """
    others = F.struct(*[name for name in docs.columns if name not in ("doc_id", "text")], F.lit(0).alias("none so far"))
    found = _with_factors(docs.select("doc_id", "text", others.alias("others")))
    cut = found.withColumn("text", _left_text("text", "factors.start", "factors.length"))
    left = cut.where(F.col("factors").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return left.select(*[own.get(name, F.col("others").getField(name).alias(name)) for name in docs.columns])


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words left in each of the ``documents`` once repeated passages are gone."""
    return remove_repeated_passages(read_table(spark, source_dir, "documents")).drop("kept_text")
