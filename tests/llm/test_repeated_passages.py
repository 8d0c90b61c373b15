from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from tillroll.llm.repeated_passages import cut_repeated_passages, remove_repeated_passages, repeated_factors


def expected(rows):
    """Words left of each text when every window is looked up in all texts before it."""
    seen, out = {}, {}
    for doc_id, text, *_ in sorted(set(rows), key=lambda row: row[0]):
        words = (text or "").encode().split()
        cut = set()
        for start in range(len(words) - 49):
            if seen.setdefault(tuple(words[start : start + 50]), doc_id) < doc_id:
                cut.update(range(start, start + 50))
        kept = [word for place, word in enumerate(words) if place not in cut]
        out[doc_id] = (len(words), len(cut), sha256(b" ".join(kept)).hexdigest())
    return out


def test_cuts_every_window_of_an_earlier_document(documents, rows):
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_passages(documents).collect()}
    assert found == expected(rows)


def test_factors_are_stretches_whose_windows_stand_in_their_source(documents, rows):
    texts = {doc_id: (text or "").split() for doc_id, text, *_ in rows}
    found = {r.cut_id: r.factors for r in repeated_factors(documents).collect()}
    assert [tuple(f) for f in found[13]] == [(0, 300, 10)]  # a whole copy is one factor
    for doc_id, factors in found.items():
        for f in factors:
            words, source = texts[doc_id][f.start : f.start + f.length], texts[f.source_id]
            held = {tuple(source[i : i + 50]) for i in range(len(source) - 49)}
            assert f.source_id < doc_id and f.length >= 50
            assert all(tuple(words[i : i + 50]) in held for i in range(f.length - 49))


def test_cut_documents_keep_their_columns(documents):
    left = {r.doc_id: r for r in cut_repeated_passages(documents).collect()}
    assert set(left[10].asDict()) == set(documents.columns)
    assert 13 not in left  # a copy of document 10
    assert len(left[25].text.split()) == 9 and left[25].n_chars == len(left[25].text)
    assert left[37].text is None and left[40].text == ""


def test_texts_under_one_id_are_cut_by_themselves(spark):
    shared, own = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(55))
    docs = spark.createDataFrame([(1, shared), (2, f"{own} {shared}"), (2, own), (2, "short")], "doc_id long, text string")
    found = sorted((r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert found == [(1, 60, 0), (2, 1, 0), (2, 55, 0), (2, 115, 60)]
    assert sorted(r.text.strip() for r in cut_repeated_passages(docs.withColumn("n_chars", F.length("text"))).collect()) == sorted([shared, own, own, "short"])


def test_no_documents(no_documents):
    assert remove_repeated_passages(no_documents).count() == 0
    assert cut_repeated_passages(no_documents).count() == 0
