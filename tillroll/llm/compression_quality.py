"""Document quality by compression.

Two Zstandard dictionaries are built, one from good and one from bad labelled
text. Text like that of a dictionary compresses better with it, so the
difference of the two sizes, relative to their sum, tells which kind a
document resembles. A logistic curve fitted on further labelled documents
turns it into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillroll.llm import logistic
from tillroll.llm.tables import held_out, in_short_batches, labelled_sample, read_table

#: Labelled documents of each kind that the model is fitted on, at most.
SAMPLE_ROWS = 2000
DICTIONARY_BYTES = 1 << 17
#: Texts are compressed in pieces, so that the dictionary counts over the whole text.
PIECE_BYTES = 2048
ACCEPT = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text and the weights of the logistic curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()


def _own_lines(texts: list[bytes], shared: Counter) -> list[bytes]:
    """The texts without lines that several documents of the sample share: those tell nothing of quality."""
    return [b"\n".join(line for line in text.split(b"\n") if shared[line] < 2) for text in texts]


def _pieces(texts: list[bytes]) -> list[bytes]:
    return [text[i : i + PIECE_BYTES] for text in texts for i in range(0, len(text), PIECE_BYTES)]


def _dictionary(texts: list[bytes]) -> bytes:
    """A dictionary over pieces of the texts; their raw text if there is too little to train on."""
    pieces = _pieces(texts)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[-DICTIONARY_BYTES:] or b"        "


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=1, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=False, write_dict_id=False, write_checksum=False
    )


def _features(model: QualityModel, texts: list[str | None]) -> np.ndarray:
    """Size difference over the text, in its worst piece, and the log of the compressed share of the text."""
    good, bad = _compressor(model.good), _compressor(model.bad)
    out = np.zeros((len(texts), 3))
    for row, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        if data:
            pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
            sizes = np.array([(len(good.compress(p)), len(bad.compress(p))) for p in pieces], dtype=float)
            difference = (sizes[:, 1] - sizes[:, 0]) / sizes.sum(axis=1)
            share = np.array([len(p) for p in pieces]) / len(data)
            out[row] = difference @ share, difference.min(), np.log(sizes[:, 0].sum() / (len(data) + 64))
    return out * (10, 10, 1)


def fit_texts(sample: list[tuple[str, int]], good: float) -> QualityModel:
    """Fit on labelled texts; ``good`` is the share of good ones among all documents.

    Half of them build the dictionaries, the others the curve. Without
    documents of both kinds every text scores 1.
    """
    learn, rest = sample[::2], sample[1::2]
    texts = [[t.encode("utf-8", "replace") for t, label in learn if label == kind] for kind in (1, 0)]
    shared = Counter(line for text in texts[0] + texts[1] for line in set(text.split(b"\n")))
    model = QualityModel(*(_dictionary(_own_lines(kind, shared)) for kind in texts))
    target = np.array([label for _, label in rest], dtype=float)
    if len(set(target)) < 2:
        return QualityModel(model.good, model.bad, (0.0, 0.0, 0.0, 40.0))
    # The sample may hold equally many of both kinds; the curve is fitted to their true shares.
    weight = np.where(target == 1, good / target.mean(), (1 - good) / (1 - target.mean()))
    weights = logistic.fit(_features(model, [t for t, _ in rest]), target, weight=weight)
    return QualityModel(model.good, model.bad, tuple(weights))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``rows`` documents of each label, held-out ones left out."""
    sample = labelled_sample(in_short_batches(docs), labels, "quality", rows).select("text", "label").orderBy(F.xxhash64("doc_id")).collect()
    good = labels.where(~held_out()).agg(F.avg("quality")).first()[0]
    return fit_texts([(text or "", label) for text, label in sample], good)


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Probability that a text is good, over its whole length; empty texts get that of their size."""

    @F.pandas_udf(DoubleType())
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = np.array(model.weights)
        for texts in parts:
            yield pd.Series(logistic.sigmoid(_features(model, list(texts)) @ weights[:-1] + weights[-1]))

    return score(F.col(text))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score`` (0 to 1, higher is better) and ``predicted`` for every row.

    Only the text counts for the score. Null texts score as empty ones;
    repeated rows are scored one by one; other columns are ignored.
    """
    model = fit_quality(docs, labels)
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learnt from ``labels``."""
    return score_quality(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
