"""Manifest and proofs against a plain Merkle tree."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillroll.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def grow(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def beside(levels, place):
    out = []
    for level in levels[:-1]:
        first = place // 8 * 8
        out.append((level[first:place], level[place + 1 : first + 8]))
        place //= 8
    return out


def leaf(fields):
    return digest(*["-" if field is None else f"{len(str(field).encode())}:{field}" for field in fields])


def plain(rows):
    """Per (doc_id, lang, received text): leaf, subroot, root, digest of the proof, and the folded root."""
    trees = {}
    for row in rows:
        trees.setdefault(row["lang"], []).append(row)
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    fields = lambda row, text: leaf((row["doc_id"], row["source"], row["lang"], row["n_chars"], row[text]))
    for own in trees.values():
        own.sort(key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, fields(row, "text")))
    grown = {lang: grow([fields(row, "text") for row in trees[lang]]) for lang in langs}
    top = grow([grown[lang][-1][0] for lang in langs])
    out = []
    for place, lang in enumerate(langs):
        for rank, row in enumerate(trees[lang]):
            path = beside(grown[lang], rank) + beside(top, place)
            now = fields(row, "received_text")
            for before, behind in path:
                now = digest(*before, now, *behind)
            out.append((fields(row, "text"), grown[lang][-1][0], top[-1][0], digest(*[x for a, b in path for x in a + b]), now, now == top[-1][0]))
    return sorted(out)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8}, {"en": 9, None: 1}, {"en": 513, "de": 64, "": 2, None: 70}, {f"l{i}": i + 1 for i in range(9)}], ids=str)
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [
        {"doc_id": 1000 * place + i, "source": None if i % 4 == 0 else "s", "lang": lang, "n_chars": i or None, "text": None if i % 5 == 0 else f"Text é {i}", "received_text": None if i % 5 == 0 else f"{'t' if i % 3 == 0 else 'T'}ext é {i}"}
        for place, (lang, size) in enumerate(sizes.items()) for i in range(size)
    ]
    rows.append(rows[0])  # a repeated row
    schema = "doc_id long, source string, lang string, n_chars long, text string, received_text string"
    docs = spark.createDataFrame(rows, schema).selectExpr("*", "'x' AS digest_of", "'x' AS rank", "'x' AS tree").repartition(3)
    found = manifest.verify_received(docs).drop("doc_id").collect()
    assert sorted(map(tuple, found)) == plain(rows)


def test_a_few_leaves_can_be_asked_for(spark):
    leaves = spark.range(600).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    built = manifest.build_manifest(leaves)
    found = manifest.proofs(built, built.leaves.where("doc_id IN (0, 77, 599)")).withColumn("root", manifest.folded(F.col("digest"), F.col("proof"))).collect()
    assert sorted(r.doc_id for r in found) == [0, 77, 599] and {r.root for r in found} == {built.root}
    assert all(len(r.proof) == 4 for r in found)


def test_no_documents(no_documents):
    assert manifest.verify_received(no_documents.withColumn("received_text", F.col("text"))).count() == 0
