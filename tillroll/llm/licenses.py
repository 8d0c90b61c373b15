"""License scans: exact phrases, and stretches of text that contain a license notice.

A stretch is a run of words that may go over line breaks, since notices are
often wrapped. It matches a template when it holds at least 80 % of the
template's distinct words. All matches are found without comparing every
stretch with every template. Template words are ordered by how many lines of
the corpus hold them, rarest first. Then

* prefix and position: a stretch whose rarest template word comes i-th can
  share only the words from there on, so a match must hold one of the first few;
* length: a stretch with too few template words can't match.

Only stretches that pass are intersected with the template. Licenses borrow
each other's sentences, so where matches overlap, the fullest one counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import in_short_batches, read_table
from tillroll.llm.words import PUNCTUATION, Words, hash_words, runs_of_words

CONTAINMENT = 0.8
#: A stretch has this many words for each distinct word of the template. Longer ones hold the
#: common words of other notices by chance: the whole MIT text has nearly all words of the ISC notice.
STRETCH = 2

#: Phrases whose words must stand next to each other, with the license each names.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: The usual notices of common licenses, shortened to their telling sentence.
TEMPLATES = {
    "apache": "Licensed under the Apache License, Version 2.0",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "cc": "This work is licensed under a Creative Commons Attribution International License",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "boost": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
    "epl": "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
}

#: Notices too short, or too like another license's, to be told by most of their words. These must stand as they are.
NOTICES = {
    "cc": ("under CC BY", "under a CC BY", "under the CC BY", "CC BY-SA", "CC BY-NC", "CC BY-ND", "Creative Commons Attribution"),
    "lgpl": ("Lesser General Public License", "Library General Public License"),
    "agpl": ("Affero General Public License",),
    "boost": ("Boost Software License",),
}


def _words_of_templates() -> np.ndarray:
    return np.unique(np.concatenate([hash_words(text) for text in TEMPLATES.values()]))


def _line_of_words(words: Words) -> np.ndarray:
    """Number of the line that each word is in, over all texts of a run."""
    ends = np.union1d(np.flatnonzero(words.data == 10), words.offsets)
    return np.searchsorted(ends, words.start, side="right")


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many lines of a task hold each word of the templates."""
    wanted = _words_of_templates()
    total = np.zeros(len(wanted), dtype=np.int64)
    for batch in batches:
        for _, words in runs_of_words(batch.column(0), fold_case=True, separators=PUNCTUATION):
            place, here = _look_up(words.hashes(), wanted)
            held = np.unique(np.stack([_line_of_words(words)[here], place[here]]), axis=1)
            total += np.bincount(held[1], minlength=len(wanted))
    yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(total)], names=["word", "lines"])


def _look_up(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each hash among sorted wanted ones, and which hashes are there at all."""
    table = np.zeros(1 << 16, dtype=bool)
    table[wanted & np.uint64(0xFFFF)] = True
    place = np.zeros(len(hashes), dtype=np.int64)
    maybe = np.flatnonzero(table[hashes & np.uint64(0xFFFF)])
    place[maybe] = np.minimum(np.searchsorted(wanted, hashes[maybe]), len(wanted) - 1)
    here = np.zeros(len(hashes), dtype=bool)
    here[maybe] = wanted[place[maybe]] == hashes[maybe]
    return place, here


def _in_stretches(words: Words, hashes: np.ndarray, template: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and containment of every stretch that matches a template, given as word hashes, rarest first."""
    need = ceil(CONTAINMENT * len(template) - 1e-9)
    order = np.argsort(template)
    place, here = _look_up(hashes, template[order])
    at = np.flatnonzero(here)
    rank, text = order[place[at]], words.text[at]
    stop = np.minimum(np.searchsorted(at, at + STRETCH * len(template)), np.searchsorted(text, text, side="right"))
    rare = np.concatenate([[0], np.cumsum(rank <= len(template) - need)])
    begin = np.flatnonzero((stop - np.arange(len(at)) >= need) & (rare[stop] > rare[:-1]))
    held = np.zeros(len(begin), dtype=np.int64)
    for word in range(len(template) if len(begin) else 0):
        seen = np.concatenate([[0], np.cumsum(rank == word)])
        held += seen[stop[begin]] > seen[begin]
    begin, held = begin[held >= need], held[held >= need]
    return at[begin], at[stop[begin] - 1] + 1, held / len(template)


def _phrase_starts(words: Words, hashes: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """First words of all places where a phrase stands within one text."""
    start = np.flatnonzero(hashes == phrase[-1]) - len(phrase) + 1
    start = start[start >= 0]
    for place, word in enumerate(phrase):
        start = start[hashes[start + place] == word]
    return start[words.text[start] == words.text[start + len(phrase) - 1]]


def _contained(words: Words, hashes: np.ndarray, templates: list[tuple[str, np.ndarray]]) -> Iterator[tuple[int, str, float]]:
    """Text, label and containment of every stretch that matches a template, but for those that overlap a fuller match."""
    fullest = np.zeros(len(hashes))
    matches = [(label, *match) for label, template in templates for match in zip(*_in_stretches(words, hashes, template))]
    for _, begin, end, containment in matches:
        np.maximum(fullest[begin:end], containment, out=fullest[begin:end])
    for label, begin, end, containment in matches:
        if containment >= fullest[begin:end].max():
            yield int(words.text[begin]), label, containment


def _scan(templates: list[tuple[str, np.ndarray]]):
    phrases = [(label, hash_words(phrase)) for phrase, label in PHRASES.items()]
    notices = [(label, hash_words(notice)) for label, own in NOTICES.items() for notice in own]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in runs_of_words(batch.column(1), fold_case=True, separators=PUNCTUATION):
                hashes = words.hashes()
                found: list[set[str]] = [set() for _ in range(len(words))]
                places: list[list[int]] = [[] for _ in range(len(words))]
                score = np.zeros(len(words))
                for label, phrase in phrases:
                    for at in _phrase_starts(words, hashes, phrase):
                        found[words.text[at]].add(label)
                        places[words.text[at]].append(int(at - words.first[words.text[at]]))
                        score[words.text[at]] = 1.0
                labels = [set(own) for own in found]
                for label, notice in notices:
                    for text in words.text[_phrase_starts(words, hashes, notice)]:
                        labels[text].add(label)
                        score[text] = 1.0
                for text, label, containment in _contained(words, hashes, templates):
                    labels[text].add(label)
                    score[text] = max(score[text], containment)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(words)), pa.array(words.counts().astype(np.int64)), pa.array([len(p) for p in places], pa.int64()),
                        pa.array([min(p, default=None) for p in places], pa.int64()), pa.array([max(p, default=None) for p in places], pa.int64()),
                        pa.array([",".join(sorted(x)) for x in found], pa.string()), pa.array([",".join(sorted(x)) for x in labels], pa.string()), pa.array(score),
                    ],
                    names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
                )

    return scan


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licenses named in every document.

    Returns ``doc_id, n_words``; ``n_base, first_word, last_word,
    base_labels`` for places where a known phrase stands; ``labels``, which
    adds short notices and the templates contained in a stretch; and ``score``,
    1 for a phrase or short notice, else the greatest containment found. Case and punctuation don't count.
    Null texts have no words; repeated rows are scanned one by one; other
    columns are ignored.
    """
    texts = in_short_batches(docs).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    counts = texts.select("text").mapInArrow(_count_batches, "word long, lines long").groupBy("word").agg(F.sum("lines")).collect()
    lines = {np.uint64(word % (1 << 64)): total for word, total in counts}
    templates = [
        (label, np.array(sorted(set(hash_words(notice)), key=lambda w: (lines.get(w, 0), int(w))), dtype=np.uint64)) for label, notice in TEMPLATES.items()
    ]
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return texts.mapInArrow(_scan(templates), schema)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses in the whole ``documents`` table."""
    return scan_licenses(read_table(spark, source_dir, "documents"))
