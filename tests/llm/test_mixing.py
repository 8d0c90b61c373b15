from __future__ import annotations

from collections import Counter

import pytest

from tillroll.llm.mixing import mix_sources, mixed_documents


@pytest.fixture(scope="module")
def sources(spark):
    """Sources of very different sizes, one of them null."""
    sizes = {"a": 400, "b": 20, "c": 5, None: 200}
    rows = [(hash((s, i)) % 10**9, "w " * (i % 7 + 1), s) for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame([(i, text, s) for i, (_, text, s) in enumerate(rows)], "doc_id long, text string, source string").repartition(4)


def targets(sizes, weights):
    """Share all words by weight, cut at three times a source's size, and share the excess again."""
    full, total = set(), sum(sizes.values())
    while True:
        left, open_weight = total - sum(3 * sizes[s] for s in full), sum(weights[s] for s in sizes if s not in full)
        above = {s for s in sizes if s not in full and left * weights[s] / open_weight > 3 * sizes[s]}
        if not above:
            return {s: 3 * sizes[s] if s in full else left * weights[s] / open_weight for s in sizes}
        full |= above


def test_words_taken_meet_the_targets(sources):
    found = mix_sources(sources).collect()
    sizes, taken = Counter(), Counter()
    for row in found:
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        assert row.taken == row.copies * row.size and row.copies <= 3
    wanted = targets(sizes, {"a": 1, "b": 2, "c": 3, None: 1})
    assert {r.source: r.target for r in found} == pytest.approx(wanted)
    assert all(abs(taken[s] - wanted[s]) <= 7 for s in sizes)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mix_sources(sources.repartition(2)).collect()), key=str)


def test_mixed_documents_repeat_as_taken(sources):
    copies = {r.doc_id: r.copies for r in mix_sources(sources).collect() if r.copies}
    mixed = mixed_documents(sources)
    assert mixed.columns == sources.columns and Counter(r.doc_id for r in mixed.collect()) == copies


def test_odd_and_no_documents(documents, no_documents, rows):
    assert mix_sources(documents).count() == len(rows)
    assert mix_sources(no_documents).count() == 0 and mixed_documents(no_documents).count() == 0
