"""Campaign objects read from a folder give the same lines as the lines table."""

from __future__ import annotations

import os

from tests.oracle import as_multiset
from tests.test_campaigns import FIRST, SECOND
from tillroll.sources import campaign_files
from tillroll.sources.files import list_campaign_files, read_campaign_lines
from tillroll.session import run_folder


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        handle.write(text + "\n")


def test_folder_of_objects_reads_like_the_lines_table(spark):
    root = run_folder(spark, "campaign-objects").replace("file:", "")
    _write(f"{root}/inbox", "campaigns_20260801.csv", FIRST)
    _write(f"{root}/inbox", "campaigns_20260802.csv", SECOND)
    _write(f"{root}/inbox", "campaigns_20260803.csv.tmp", SECOND)
    _write(f"{root}/inbox", "notes.txt", "not a campaign file")

    listed = sorted(r.file_date for r in list_campaign_files(spark, root).collect())
    assert listed == ["20260801", "20260802"]
    assert [r.file_date for r in list_campaign_files(spark, root, "20260802").collect()] == ["20260802"]

    lines = read_campaign_lines(spark, root)
    rows = campaign_files.scan_campaign_csv(lines).collect()
    assert len(rows) == 10 + 1
    by_line = {(os.path.basename(r.file_key), r.line_no): r for r in rows}
    assert by_line[("campaigns_20260801.csv", 2)].city == "Velimr"
    assert by_line[("campaigns_20260802.csv", 2)].spend == "950"
    newer = read_campaign_lines(spark, root, "20260802")
    assert as_multiset([(os.path.basename(r.file_key),) for r in newer.select("file_key").distinct().collect()]) == [
        ("campaigns_20260802.csv",)
    ]
