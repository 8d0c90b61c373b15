"""Exact copies against plain grouping, and the hash behind them."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np

from tillroll.llm import exact_copies as copies


def bare(text):
    return re.sub("[\x20\x09-\x0d]", "", text or "")


def plain(rows):
    groups = {}
    for place, (doc_id, text, *_) in enumerate(rows):
        groups.setdefault(bare(text), []).append((-len(text or ""), doc_id, place))
    return sorted((row[0], min(groups[bare(row[1])])[1], len(groups[bare(row[1])]), sha256(bare(row[1]).encode()).hexdigest()) for row in rows)


def test_each_digest_has_a_slot_of_its_own():
    digests = np.random.default_rng(1).integers(0, 1 << 63, size=(5000, 4)).astype(np.uint64)
    levels = copies.perfect_hash(digests)
    assert sorted(copies.slots_of(digests, levels)) == list(range(5000))
    others = copies.slots_of(digests + np.uint64(1), levels)
    assert others.min() >= -1 and others.max() < 5000


def test_copies_equal_plain_groups(documents, rows):
    found = copies.exact_copies(documents).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == plain(rows)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({bare(row[1]) for row in rows}) and all(r.doc_id == r.keep_id for r in kept)


def test_a_very_common_text_is_shared_out(spark):
    rows = [(i, "common  text" if i == 700 else "common text" if i % 3 else f"text {i}") for i in range(3000)]
    found = copies.exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == plain(rows)


def test_rows_without_id_and_repeated_rows_leave_one(spark):
    table = spark.createDataFrame([(None, "a b"), (None, "ab"), (7, "c"), (7, "c"), (8, "c")], "doc_id long, text string")
    found = copies.exact_copies(table).collect()
    assert sorted((r.text_sha256, r.kept) for r in found if r.kept) == sorted((sha256(x).hexdigest(), True) for x in (b"ab", b"c"))
    assert {r.keep_id for r in found} == {None, 7}


def test_earlier_texts_win_and_new_ones_group_separately(spark):
    def table(rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    history = copies.digest_index(copies.text_digests(table([(1, "old"), (2, "o ld"), (3, "other")])))
    found = copies.exact_copies(table([(10, "old"), (11, "new"), (12, "n ew"), (13, None)]), history).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == {10: (2, 2, False), 11: (12, 2, False), 12: (12, 2, True), 13: (13, 1, True)}


def test_no_documents(no_documents):
    assert copies.exact_copies(no_documents).count() == 0
