"""Quality rules: fixed limits, then robust multivariate outliers of text statistics.

Each document becomes a vector of transformed statistics. For every language
and source, the minimum-covariance-determinant estimate finds the half of the
documents that lie closest together, and with it a centre and covariance that
junk can't pull away. Documents at a great Mahalanobis distance are rejected.

The estimate starts from medians and repeats concentration steps: measure all
distances, take the closer half, estimate anew. Each step is a grouped
aggregation over all documents, so a source may hold any share of them.

A few documents can't tell a covariance. So the same is estimated for each
language and for all documents, and every estimate is drawn towards that of
the level above, the more so the fewer documents it rests on.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tillroll.llm.tables import in_short_batches, read_table
from tillroll.llm.words import Words, mix, runs_of_words, span_hashes
from tillroll.operators.joins import broadcast_if_small
from tillroll.session import stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
STEPS = 4
#: The level above weighs as much as this many documents of a group.
PRIOR_DOCUMENTS = 60
#: Most groups whose estimates are shipped whole to every executor, at about 400 bytes each.
BROADCAST_GROUPS = 50_000
#: Share of clean, normally distributed documents beyond the cut.
TAIL = 1e-9
#: Statistics of real texts have heavier tails than the normal distribution; the cut is this much further out.
SLACK = 3.0

STATISTICS = ("word_length", "symbols", "capitals", "marks", "distinct", "line_words")
#: Level 0 is all documents, 1 a language, 2 a language and source; what a level doesn't tell apart is empty.
GROUP = ("level", "lang", "source")


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in characters]] = True
    return table


_SYMBOLS = _bytes("#*$%&|<>")
_MARKS = _bytes(".,;:!?")
_CAPITALS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _repeats(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a 3-word window found more than once in it."""
    begin, window = words.windows(REPEAT_WINDOW, hashes)
    _, which, count = np.unique(mix(window + words.text[begin].astype(np.uint64)), return_inverse=True, return_counts=True)
    hit = begin[count[which] > 1]
    covered = np.zeros(len(hashes), dtype=bool)
    for place in range(REPEAT_WINDOW):
        covered[hit + place] = True
    return np.bincount(words.text[covered], minlength=len(words))


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those equal to an earlier one, for each text."""
    breaks = np.flatnonzero(words.data == 10)
    start = np.union1d(words.offsets[:-1][np.diff(words.offsets) > 0], breaks + 1)
    start = start[start < len(words.data)]
    end = np.append(start[1:], len(words.data))
    end = end - (words.data[end - 1] == 10)
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    text = np.searchsorted(words.offsets, start, side="right") - 1
    line = mix(span_hashes(words.prefix, start, end) + text.astype(np.uint64))
    _, first = np.unique(line, return_index=True)
    total = np.bincount(text, minlength=len(words))
    return total, total - np.bincount(text[first], minlength=len(words))


def _statistic_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, words in runs_of_words(batch.column(3)):
            hashes, n = words.hashes(), words.counts()
            inside = np.zeros(len(words.data) + 1, dtype=np.int8)
            inside[words.start] = 1
            inside[words.end] -= 1
            letters = words.per_text(np.cumsum(inside[:-1], dtype=np.int8).astype(bool) & ((words.data & 0xC0) != 0x80))
            symbols, marks, capitals = (words.per_text(table[words.data]) for table in (_SYMBOLS, _MARKS, _CAPITALS))
            repeats = _repeats(words, hashes)
            lines, repeated_lines = _lines(words)
            _, first = np.unique(mix(hashes + words.text.astype(np.uint64)), return_index=True)
            distinct = np.bincount(words.text[first], minlength=len(words))
            some, chars = np.maximum(n, 1), np.maximum(letters, 1)
            vector = np.stack(
                [
                    np.log(chars / some), np.sqrt(symbols / chars), np.sqrt(capitals / chars), np.sqrt(marks / chars),
                    # The share of distinct words falls with length by itself; this exponent falls far less.
                    np.log(np.maximum(distinct, 1) + 1) / np.log(some + 1), np.log((n + 1) / (lines + 1)),
                ]
            )
            yield pa.RecordBatch.from_arrays(
                [c.slice(row, len(words)) for c in batch.columns[:3]]
                + [pa.array(x.astype(np.int64)) for x in (n, letters, symbols, repeated_lines, repeats)]
                + [pa.array(x) for x in vector],
                names=["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *STATISTICS],
            )


_SCHEMA = (
    "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    + ", ".join(f"{s} double" for s in STATISTICS)
)


def _chi_square(dimensions: int, share: float) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty's approximation)."""
    spread = 2 / (9 * dimensions)
    return dimensions * (1 - spread + NormalDist().inv_cdf(share) * spread**0.5) ** 3


@F.pandas_udf(ArrayType(DoubleType()))
def _precision(covariance: pd.Series) -> pd.Series:
    """Inverse of each covariance matrix, with a small ridge for statistics that don't vary."""
    size = len(STATISTICS)
    ridge = np.eye(size) * 1e-6
    return covariance.map(lambda c: np.linalg.inv(np.array(c, dtype=float).reshape(size, size) + ridge).ravel())


def _distance():
    """Squared Mahalanobis distance of a row from its group's ``centre`` under ``precision``."""
    size = len(STATISTICS)
    off = [F.col(s) - F.col("centre")[i] for i, s in enumerate(STATISTICS)]
    return sum(off[i] * off[j] * F.col("precision")[i * size + j] for i in range(size) for j in range(size))


def _drawn_to_level_above(own: DataFrame) -> DataFrame:
    """Blend the ``values`` of each group, which rest on ``n`` documents, with the blended ones of the level above."""
    levels = [own.where("level = 0").select(*GROUP, "values")]
    for level, shared in ((1, []), (2, ["lang"])):
        above = F.broadcast(levels[-1].select(*shared, F.col("values").alias("above")))  # one row, or one for each language
        rows = own.where(F.col("level") == level)
        rows = rows.join(above, shared) if shared else rows.crossJoin(above)
        weight = F.col("n") / (F.col("n") + PRIOR_DOCUMENTS)
        levels.append(rows.select(*GROUP, F.zip_with("values", "above", lambda own, above: weight * own + (1 - weight) * above).alias("values")))
    return levels[0].union(levels[1]).union(levels[2])


def _estimates(own: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group from its ``n`` and ``values``, which hold its own mean and covariance."""
    size = len(STATISTICS)
    drawn = _drawn_to_level_above(stored(own))
    return stored(drawn.select(*GROUP, F.slice("values", 1, size).alias("centre"), _precision(F.slice("values", size + 1, size * size)).alias("precision")))


def _small(groups: DataFrame) -> DataFrame:
    return broadcast_if_small(groups, BROADCAST_GROUPS)


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Centre, inverse covariance and scale of each language and source.

    ``rows`` holds ``lang``, ``source`` (no nulls) and the statistics. ``scale``
    is the factor by which distances must shrink for their median to be that
    of normally distributed documents.
    """
    size, none = len(STATISTICS), F.lit("")
    levels = [(0, none, none), (1, F.col("lang"), none), (2, F.col("lang"), F.col("source"))]
    groups = F.array(*[F.struct(F.lit(level).alias("level"), lang.alias("lang"), source.alias("source")) for level, lang, source in levels])
    rows = rows.select(F.explode(groups).alias("group"), *STATISTICS).select("group.*", *STATISTICS)
    medians = stored(rows.groupBy(*GROUP).agg(F.count("*").alias("n"), F.array(*[F.percentile_approx(s, 0.5, 1000) for s in STATISTICS]).alias("centre")))
    counts = medians.select(*GROUP, "n")
    spread = [F.pow(F.avg(F.abs(F.col(s) - F.col("centre")[i])), 2) for i, s in enumerate(STATISTICS)]
    diagonal = [spread[i] if i == j else F.lit(0.0) for i in range(size) for j in range(size)]
    means = [F.avg(s) for s in STATISTICS]
    covariance = [F.covar_pop(a, b) for a in STATISTICS for b in STATISTICS]
    first = rows.join(_small(medians), list(GROUP)).groupBy(*GROUP).agg(F.first("n").alias("n"), F.first("centre").alias("centre"), F.array(*diagonal).alias("spread"))
    estimate = _estimates(first.select(*GROUP, "n", F.concat("centre", "spread").alias("values")))
    for _ in range(STEPS):
        near = rows.join(_small(estimate), list(GROUP)).withColumn("distance", _distance())
        half = stored(near.groupBy(*GROUP).agg(F.percentile_approx("distance", 0.5, 1000).alias("half")))
        closer = near.join(_small(half), list(GROUP)).where("distance <= half").groupBy(*GROUP).agg(F.array(*means, *covariance).alias("values"))
        estimate = _estimates(closer.join(counts, list(GROUP)))
    middle = rows.join(_small(estimate), list(GROUP)).withColumn("distance", _distance()).groupBy(*GROUP).agg(F.percentile_approx("distance", 0.5, 1000).alias("half"))
    scale = F.log(F.greatest(F.col("half") / _chi_square(size, 0.5), F.lit(1e-9)))
    scales = _drawn_to_level_above(stored(middle.join(counts, list(GROUP)).select(*GROUP, "n", F.array(scale).alias("values"))))
    found = estimate.join(scales, list(GROUP)).where("level = 2")
    return stored(found.select("lang", "source", "centre", "precision", F.exp(F.col("values")[0]).alias("scale")))


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Statistics of every document and whether it is kept.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept`` and ``distance``, how far the document
    lies from its language and source in units of the cut (null if it failed
    the fixed limits). Null texts have no words and
    fail. Null languages and sources are groups of their own. Repeated rows
    are judged one by one. Other columns are ignored.
    """
    columns = [F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(lang), F.lit("")).alias("lang"), F.coalesce(F.col(source), F.lit("")).alias("source"), F.col(text).alias("text")]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = stored(in_short_batches(docs).select(columns).mapInArrow(_statistic_batches, _SCHEMA).withColumn("base_failed", failed))
    cut = SLACK * _chi_square(len(STATISTICS), 1 - TAIL)
    judged = rows.join(_small(robust_estimates(rows.where("NOT base_failed"))), ["lang", "source"], "left")
    return judged.withColumn("distance", F.when(~F.col("base_failed"), _distance() / F.col("scale") / cut)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= 1)).alias("kept"), "distance",
    )


def document_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics and the verdict for the whole ``documents`` table."""
    return judge_quality(read_table(spark, source_dir, "documents"))
