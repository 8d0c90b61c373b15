from __future__ import annotations

from itertools import combinations

import numpy as np

from tests.llm.conftest import sentence
from tillroll.llm import near_duplicates as near_duplicates_module
from tillroll.llm import setsketch
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.words import mix
from tillroll.llm.tables import components


def shingle_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def groups_of_all_pairs(sets):
    group = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {doc_id: low if own == high else own for doc_id, own in group.items()}
    return group


def test_groups_equal_those_of_all_pairs(documents, rows):
    sets = {doc_id: shingle_set(text) for doc_id, text, *_ in rows}
    group = groups_of_all_pairs(sets)
    found = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents).collect()}
    assert found == {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def test_families_of_many_blocks_lose_no_link(spark, monkeypatch):
    """Copies with an edit each, and a chain of texts in which only neighbours are alike."""
    monkeypatch.setattr(near_duplicates_module, "BLOCK_MEMBERS", 4)
    monkeypatch.setattr(near_duplicates_module, "BLOCK_SHINGLES", 1500)
    copied, chain = sentence(30, 300).split(" "), sentence(31, 1200).split(" ")
    texts = [" ".join(copied[: 9 * i] + ["edit"] + copied[9 * i :]) for i in range(30)]
    texts += [" ".join(chain[25 * i : 25 * i + 300]) for i in range(30)] + [sentence(32, 100)]
    sets = {doc_id: shingle_set(text) for doc_id, text in enumerate(texts)}
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    group = groups_of_all_pairs(sets)
    assert len(set(group.values())) == 3
    assert {r.doc_id: r.component_id for r in found} == group


def test_only_texts_with_relatives_are_compared(spark, monkeypatch):
    connected, compared = near_duplicates_module._connected, []

    def watched(members, weight, content, compare):
        compared.append(content.count())
        return connected(members, weight, content, compare)

    monkeypatch.setattr(near_duplicates_module, "_connected", watched)
    texts = [sentence(40, 200)] * 2 + [sentence(40, 200) + " edit"] + [sentence(seed, 200) for seed in range(41, 61)]
    near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert compared[-1] == 2


def test_no_documents(no_documents):
    assert near_duplicates(no_documents).count() == 0


def test_registers_merge_and_estimate_likeness():
    elements = mix(np.arange(3000, dtype=np.uint64))
    parts = setsketch.sketches(np.concatenate([elements[:2000], elements[1000:], elements]), np.repeat([0, 1, 2], [2000, 2000, 3000]), 3)
    assert (np.maximum(parts[0], parts[1]) == parts[2]).all()
    above, below = (parts[0] > parts[1]).sum(), (parts[0] < parts[1]).sum()
    assert abs(setsketch.likeness(*(np.array([x]) for x in (above, below, 2000, 2000)))[0] - 1 / 3) < 0.15


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 160)}
