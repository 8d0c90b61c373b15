from __future__ import annotations

import pytest

import corpus_pipeline


def test_stages_keep_the_columns_and_narrow_the_corpus(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = spark.createDataFrame(stage(spark, docs, odd_dir).collect(), docs.schema)
        assert left.columns == columns and 0 < left.count() <= docs.count()
        assert left.selectExpr("sum(length(text))").first()[0] < docs.selectExpr("sum(length(text))").first()[0]
        docs = left


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (3, c), (3, c), (4, None), (None, c)], "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == [(0, c), (1, a), (2, b), (3, c), (4, "")]


def test_whole_run(spark, small_dir):
    assert corpus_pipeline.run(spark, small_dir).where("NOT decodes").count() == 0


@pytest.mark.parametrize("place", range(len(corpus_pipeline.STAGES)))
def test_each_stage_takes_odd_rows_and_any_column_name(spark, documents, labels, tmp_path, place):
    """Nulls, empty texts, repeated rows and columns named as those inside; then a table without rows."""
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    names = "row_id rows first version same_id place doc others factors cut_id start component_id row copies target label".split()
    docs = documents.union(documents.where("doc_id = 10")).selectExpr("*", *[f"'x' AS {name}" for name in names])
    stage = corpus_pipeline.STAGES[place][1]
    left = stage(spark, docs, str(tmp_path))
    rows = left.collect()
    assert 0 < len(rows) <= 3 * docs.count()
    if place < len(corpus_pipeline.STAGES) - 1:
        assert left.columns == docs.columns and all(r[name] == "x" for r in rows for name in names)
    assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
