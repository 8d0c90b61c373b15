"""Toxicity by weak supervision.

Many weak voters look at a document: word lists of insults, words and word
beginnings that labelled toxic text uses far more than other text, and, where
a document has one, its label. A
generative label model takes the votes of a class as normally distributed
around the voters' rates, with one covariance for how voters go together. It
estimates both by expectation maximisation and returns the chance that a
document is toxic. A linear classifier over many more terms is then trained on
these chances, and scores whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from tillroll.llm import logistic
from tillroll.llm.tables import held_out, in_short_batches, labelled_sample, read_table
from tillroll.llm.words import PUNCTUATION, Words, hash_words, mix, runs_of_words, span_hashes

#: Labelled documents of each kind that the models are fitted on, at most.
SAMPLE_ROWS = 2000
#: A term must occur in so many documents of the sample to be a voter or a feature.
MIN_DOCUMENTS = 5
MINED_VOTERS, TERMS = 100, 400
#: Lengths in bytes of the word beginnings that count as terms.
BEGINNINGS = (6, 7, 8)
PENALTY = 1e-5
ACCEPT = 0.7

#: Common insults, one list for each language; each list is a voter.
INSULTS = {
    "en": "idiot moron stupid dumb loser scum trash worthless pathetic disgusting clown imbecile fool bastard jerk",
    "de": "idiot dumm trottel arschloch abschaum versager widerlich wertlos erbärmlich dummkopf drecksack",
    "fr": "idiot imbécile crétin connard salaud débile abruti ordure minable stupide",
    "es": "idiota imbécil estúpido basura asqueroso cabrón pendejo inútil patético escoria",
}


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the text each is from."""
    size = words.end - words.start
    hashes, owner = [words.hashes()], [words.text]
    for length in BEGINNINGS:
        longer = size > length
        start = words.start[longer]
        hashes.append(mix(span_hashes(words.prefix, start, start + length) + np.uint64(length)))
        owner.append(words.text[longer])
    return np.concatenate(hashes), np.concatenate(owner)


@F.pandas_udf(BinaryType())
def _distinct_terms(texts: pd.Series) -> pd.Series:
    out = []
    for _, words in runs_of_words(pa.array(texts, pa.string()), fold_case=True, separators=PUNCTUATION):
        terms, owner = _terms(words)
        order = np.argsort(owner, kind="stable")
        out += [np.unique(part).tobytes() for part in np.split(terms[order], np.cumsum(np.bincount(owner, minlength=len(words)))[:-1])]
    return pd.Series(out, dtype=object)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted term hashes, the weight of each, and the intercept."""

    terms: np.ndarray
    weights: np.ndarray
    intercept: float


def _presence(documents: list[np.ndarray], terms: np.ndarray) -> np.ndarray:
    return np.array([np.isin(terms, document, assume_unique=True) for document in documents], dtype=float).reshape(len(documents), len(terms))


def _telling_terms(documents: list[np.ndarray], toxic: np.ndarray, count: int) -> np.ndarray:
    """Terms whose presence most raises the odds of toxicity, those in more documents first."""
    terms, which = np.unique(np.concatenate(documents), return_inverse=True)
    owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    among = np.bincount(which, weights=toxic[owner], minlength=len(terms))
    rest = np.bincount(which, minlength=len(terms)) - among
    odds = np.log((among + 0.5) / (toxic.sum() + 1)) - np.log((rest + 0.5) / ((1 - toxic).sum() + 1))
    gain = np.where((among >= MIN_DOCUMENTS) & (odds > 1), among * odds, 0)
    best = np.argsort(-gain, kind="stable")[:count]
    return terms[best[gain[best] > 0]]


def label_model(votes: np.ndarray, guess: np.ndarray, turns: int = 20) -> np.ndarray:
    """Chance of the positive class for each row of votes.

    Starts from ``guess`` (labels of the rows). Voters that go together within
    a class share their say, because weights come from the inverse covariance.
    """
    chance = guess.astype(float)
    for _ in range(turns):
        share = np.clip(chance.mean(), 1e-3, 1 - 1e-3)
        centre = np.stack([(1 - chance) @ votes / max((1 - chance).sum(), 1e-9), chance @ votes / max(chance.sum(), 1e-9)])
        off = [votes - centre[0], votes - centre[1]]
        covariance = (off[0] * (1 - chance)[:, None]).T @ off[0] + (off[1] * chance[:, None]).T @ off[1]
        covariance = covariance / len(votes) + np.eye(votes.shape[1]) * 0.01
        weights = np.linalg.solve(covariance, centre[1] - centre[0])
        chance = logistic.sigmoid((votes - centre.mean(axis=0)) @ weights + np.log(share / (1 - share)))
    return chance


def fit_terms(documents: list[np.ndarray], toxic: np.ndarray, share: float) -> ToxicityModel:
    """Fit on the distinct terms of labelled documents; ``share`` of all documents are toxic.

    Terms are mined as voters on half of them and judged by the label model on all.
    Without documents of both kinds only the word lists count.
    """
    insults = [hash_words(text) for text in INSULTS.values()]
    if len(set(toxic)) < 2:
        terms = np.unique(np.concatenate(insults))
        return ToxicityModel(terms, np.full(len(terms), 4.0), -3.0)
    mined = _telling_terms(documents[::2], toxic[::2], MINED_VOTERS)
    lists = np.array([[np.isin(words, document).any() for words in insults] for document in documents], dtype=float)
    chance = label_model(np.hstack([lists, _presence(documents, mined), toxic[:, None]]), toxic)
    terms = np.unique(np.concatenate([_telling_terms(documents, chance, TERMS), *insults]))
    weight = np.where(toxic == 1, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    weights = logistic.fit(_presence(documents, terms), chance, penalty=PENALTY, weight=weight)
    return ToxicityModel(terms, weights[:-1], float(weights[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` documents of each label, held-out ones left out."""
    sample = labelled_sample(in_short_batches(docs), labels, "toxic", rows).orderBy(F.xxhash64("doc_id")).select(_distinct_terms("text"), "label").collect()
    documents = [np.frombuffer(terms, dtype=np.uint64) for terms, _ in sample]
    share = labels.where(~held_out()).agg(F.avg("toxic")).first()[0]
    return fit_terms(documents, np.array([label for _, label in sample], dtype=float), share)


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Probability that a text is toxic, over its whole length."""

    @F.pandas_udf(DoubleType())
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.zeros(1 << 20, dtype=bool)
        table[model.terms & np.uint64(len(table) - 1)] = True
        for texts in parts:
            out = np.full(len(texts), model.intercept)
            for row, words in runs_of_words(pa.array(texts, pa.string()), fold_case=True, separators=PUNCTUATION):
                terms, owner = _terms(words)
                maybe = table[terms & np.uint64(len(table) - 1)]
                terms, owner = terms[maybe], owner[maybe]
                place = np.minimum(np.searchsorted(model.terms, terms), len(model.terms) - 1)
                found = np.unique(np.stack([owner, place])[:, model.terms[place] == terms], axis=1)
                np.add.at(out, row + found[0], model.weights[found[1]])
            yield pd.Series(logistic.sigmoid(out))

    return score(F.col(text))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score`` (0 to 1, higher is more toxic) and ``predicted`` for every row.

    Only the text counts for the score. Null texts score as empty ones;
    repeated rows are scored one by one; other columns are ignored.
    """
    model = fit_toxicity(docs, labels)
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learnt from ``labels``."""
    return score_toxicity(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
