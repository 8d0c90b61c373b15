"""Neighbours by id, and likeness and places of edits against plain versions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tillroll.llm.fingerprints import compare_versions, edited_paragraphs, fingerprint, likeness, with_next


@pytest.mark.parametrize("ids", [range(3000), [i**7 % (1 << 62) for i in range(1, 1500)], [5], [1, 1 << 62], [-4, 7, 7, 7, None, None, 2]], ids=["dense", "spread", "one", "far apart", "repeated"])
def test_each_document_is_followed_by_the_next_lower_one(spark, ids):
    rows = [(doc_id, f"t{place}") for place, doc_id in enumerate(ids)]
    hashed = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "xxhash64(text) AS place", "'x' AS cell").repartition(5)
    order = sorted(hashed.collect(), key=lambda r: (r.doc_id is None, -(r.doc_id or 0), r.place))
    found = {r.text: (r.doc_id, r.next_text) for r in with_next(hashed, "text").collect()}
    assert found == {r.text: (r.doc_id, after.text) for r, after in zip(order, order[1:] + order[:1])}


def leaves(text):
    return set(re.findall(r"(?:\S+[^\S\n]*){1,8}|\s", text)) or {""}


def test_versions_compare_as_their_leaves_do(spark, rows):
    texts = sorted({row[1] or "" for row in rows})
    pairs = list(enumerate(zip(texts, texts[1:] + texts[:1])))
    table = spark.createDataFrame([(i, a, b) for i, (a, b) in pairs], "doc_id long, text string, edited string")
    table = table.withColumn("fingerprint", fingerprint(F.col("text"))).withColumn("next_fingerprint", fingerprint(F.col("edited")))
    found = {r.doc_id: r for r in compare_versions(table).collect()}
    for i, (a, b) in pairs:
        expected = 2 * len(leaves(a) & leaves(b)) / (len(leaves(a)) + len(leaves(b)))
        assert found[i].near_edited == found[i].near_next == pytest.approx(1.0 if a == b else expected)
        assert (found[i].fingerprint == found[i].edited_fingerprint) == (a == b)


def test_edits_are_found_in_any_section(spark):
    sections = [f"a{i} one\nb{i} two\nc{i} three\n\n" for i in range(6)]
    before = "".join(sections)
    cases = [(before, []), (before.replace("b4", "x"), [17]), (before.replace("a0", "x").replace("c5", "y"), [0, 22]), (before + "new", [24]), ("", [0])]
    table = spark.createDataFrame([(before, after) for after, _ in cases], "a string, b string")
    found = table.select(edited_paragraphs(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("places"), likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect()
    assert [r.places for r in found] == [places for _, places in cases]
    assert found[0].near == 1 and found[4].near == 0


def test_no_documents(no_documents):
    assert with_next(no_documents, "text").count() == 0
