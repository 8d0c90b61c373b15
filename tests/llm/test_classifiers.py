"""Quality and toxicity scores on documents that the models never saw."""

from __future__ import annotations

import pytest

from tillroll.llm.compression_quality import score_quality
from tillroll.llm.toxicity import score_toxicity
from tests.conftest import data_dir


@pytest.mark.parametrize("score, label, least", [(score_quality, "quality", 0.95), (score_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, score, label, least):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    judged = score(docs, labels).where("held_out").join(labels, "doc_id")
    assert judged.selectExpr(f"avg(int(predicted = {label}))").first()[0] >= least


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_odd_and_no_documents(score, documents, no_documents, labels, rows):
    found = score(documents, labels).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert score(no_documents, labels).count() == 0
    assert score(documents, labels.where("false")).count() == len(rows)
