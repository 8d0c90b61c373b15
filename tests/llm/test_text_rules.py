"""Text statistics with outliers, license scans and fingerprints against plain versions."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from tillroll.llm.fingerprints import edited_paragraphs, fingerprint, likeness
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.outliers import judge_quality


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i, window in enumerate(zip(words, words[1:], words[2:])) if windows[window] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_plain_ones(documents, rows):
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judge_quality(documents).collect()}
    assert found == {doc_id: statistics(text) for doc_id, text, *_ in rows}


def test_outliers_are_rejected_and_others_kept(spark, mid_dir):
    clean = spark.read.parquet(f"{mid_dir}/documents.parquet").join(spark.read.parquet(f"{mid_dir}/labels.parquet").where("quality = 1"), "doc_id")
    clean = clean.where("lang = 'en'").select("doc_id", "text", "lang", F.lit("one").alias("source"))
    junk = clean.where("doc_id % 20 = 0").select((-F.col("doc_id") - 1).alias("doc_id"), F.replace("text", F.lit(" "), F.lit("#*$ ")).alias("text"), "lang", "source")
    judged = judge_quality(clean.union(junk)).where("NOT base_failed")
    shares = {r.junk: r.kept for r in judged.groupBy((F.col("doc_id") < 0).alias("junk")).agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[False] > 0.99 and shares[True] == 0


def test_outliers_are_rejected_in_sources_of_few_documents(spark, mid_dir):
    clean = spark.read.parquet(f"{mid_dir}/documents.parquet").join(spark.read.parquet(f"{mid_dir}/labels.parquet").where("quality = 1"), "doc_id")
    clean = clean.select("doc_id", "text", "lang", F.concat(F.lit("s"), F.col("doc_id") % 30).alias("source"))
    junk = clean.where("doc_id % 20 = 0").select((-F.col("doc_id") - 1).alias("doc_id"), F.replace("text", F.lit(" "), F.lit("#*$ ")).alias("text"), "lang", F.lit("junk").alias("source"))
    judged = judge_quality(clean.union(junk)).where("NOT base_failed")
    shares = {r.junk: r.kept for r in judged.groupBy((F.col("doc_id") < 0).alias("junk")).agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[False] > 0.99 and shares[True] == 0


def test_license_phrases_and_templates(spark):
    texts = {
        1: "Released under the (MIT) License. See the Apache-License; mit\nlicense",
        2: "x\nredistribution and use in source and binary forms with or without modification are permitted provided the following conditions are met!\ny",
        3: "permitted license", 4: None, 5: "GNU General Public License mit licenses",
    }
    found = {r.doc_id: tuple(r)[1:] for r in scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found[1] == (11, 3, 3, 9, "apache,mit", "apache,mit", 1.0)
    assert found[2][1:6] == (0, None, None, "", "bsd") and 0.8 <= found[2][6] < 1
    assert found[3][1:] == (0, None, None, "", "", 0.0) and found[4] == (0, 0, None, None, "", "", 0.0)
    assert found[5][:5] == (6, 1, 1, 1, "gpl")


def test_wrapped_and_short_license_notices(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction"
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met:"
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above"
    gpl = "it under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3"
    scattered = "\n".join(word + " x" * 30 for word in mit.split())
    texts = [mit, bsd, isc, gpl, gpl.replace("General", "Lesser General"), "Licensed under CC BY-NC 4.0.", "a\nlicensed under CC\nBY 4.0", "CC BY-SA 3.0", "sent cc by mail", scattered]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["mit", "bsd", "isc", "gpl", "gpl,lgpl", "cc", "cc", "cc", "", ""]
    assert [r.n_base for r in found] == [0, 0, 0, 1, 1, 0, 0, 0, 0, 0]
    assert all((r.score >= 0.8) == (r.labels != "") for r in found)


def test_licenses_that_share_sentences(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
    (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so. THE SOFTWARE IS
    PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, INCLUDING FITNESS FOR A PARTICULAR PURPOSE, OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    boost = """Permission is hereby granted, free of charge, to any person or organization
    obtaining a copy of the software and accompanying documentation covered by
    this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software"""
    texts = [mit, " ".join(mit.split()), boost, " ".join(boost.split()), boost + " x" * 50 + mit]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["mit", "mit", "boost", "boost", "boost,mit"]


def test_no_documents(no_documents):
    assert judge_quality(no_documents).count() == 0
    assert scan_licenses(no_documents).count() == 0


def test_fingerprints_tell_equality_and_where_edits_are(spark):
    before = "One two three.\nFour five six.\n\nSeven eight nine ten.\nEleven."
    pairs = [(before, before), (before, before.replace("eight", "ate")), (before, before + "\n"), (None, ""), ("a", "b")]
    table = spark.createDataFrame(pairs, "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    found = table.select(F.expr("a = b").alias("equal"), likeness(F.col("a"), F.col("b")).alias("near"), edited_paragraphs(F.col("a"), F.col("b")).alias("edited")).collect()
    assert [r.equal for r in found] == [True, False, False, True, False]
    assert [r.near for r in found][::3] == [1.0, 1.0] and 0 < found[1].near < 1 and found[4].near == 0
    assert found[1].edited == [3]  # the empty line counts
