"""Campaign files: parsing against Python's csv module, cleaning against a
plain-Python chain, and the load's cursor on hand-made dirty files."""

from __future__ import annotations

import csv
import os
import re
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from tests.oracle import as_multiset
from tillroll import schemas
from tillroll.operators import cleaning
from tillroll.operators.quality import CHANNELS, check_accepted_values, check_campaign_budget, check_campaign_duration
from tillroll.plans import marts
from tillroll.plans.ingest import CAMPAIGNS, load_campaigns
from tillroll.plans.warehouse import Warehouse
from tillroll.functions.parsing import integer_id, money
from tillroll.sources import campaign_files

FIELDS = schemas.CAMPAIGN_TEXT_FIELDS
DATED = re.compile(r"(^|/)[^/]*_([0-9]{8})\.csv$")


def parse_with_csv_module(lines):
    """Data rows of every dated file, bound by each file's header."""
    files = {}
    for key, no, line in lines:
        if DATED.search(key):
            files.setdefault(key, []).append((no, line))
    out = []
    for key, rows in files.items():
        rows.sort()
        header = dict(rows).get(1)
        if header is None:
            continue
        names = next(csv.reader([header]))
        for no, line in rows:
            if no == 1 or not line.strip():
                continue
            fields = next(csv.reader([line]))
            bound = {n: (fields[i] if i < len(fields) else None) for i, n in enumerate(names)}
            out.append((key, no, *[(bound.get(f) or None) for f in FIELDS]))
    return out


def _lines(folder):
    table = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], folder, "campaign_lines.parquet"))
    return list(zip(*[table.column(c).to_pylist() for c in ("file_key", "line_no", "line")]))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_scan_binds_fields_by_header_name(spark, folder):
    lines = _lines(folder)
    df = spark.createDataFrame(lines, schemas.CAMPAIGN_LINES)
    got = [tuple(r) for r in campaign_files.scan_campaign_csv(df).collect()]
    assert as_multiset(got) == as_multiset(parse_with_csv_module(lines))


def test_records_of_whole_objects(spark):
    """Objects made up for the test: quoted line breaks, a byte order mark, empty quotes, very many quotes."""
    long_name = '"' + '""' * 10_000 + '"'
    content = f'\ufeffcampaign_id,campaign_name,spend\r\n1,"two\nlines, ""x""",""\r\n\r\n12\r,{long_name}\n'
    files = spark.createDataFrame([("in/campaigns_20260101.csv", content), ("in/notes.txt", "x")], "file_key string, content string")
    rows = campaign_files.scan_campaign_csv(campaign_files.records(files)).orderBy("line_no").collect()
    assert [(r.campaign_id, r.campaign_name, r.spend) for r in rows] == [("1", 'two\nlines, "x"', None), ("12\r", '"' * 10_000, None)]
    odd = "a\u001eb\u001b1\u001b0\u001b\u001e"
    files = spark.createDataFrame([("in/campaigns_20260101.csv", f'campaign_name\n{odd}\n"{odd}\n"')], "file_key string, content string")
    rows = campaign_files.scan_campaign_csv(campaign_files.records(files)).orderBy("line_no").collect()
    assert [r.campaign_name for r in rows] == [odd, odd + "\n"]
    typed = spark.createDataFrame([("12\r",), ("12.0",)], "t string").select(integer_id("t"), money("t")).collect()
    assert typed[0] == (None, None) and typed[1][0] == 12


# ---------------------------------------------------------------------------
# A plain-Python cleaning chain, written from the rules.

def py_id(t):
    if t is None or not re.fullmatch(r"[+-]?[0-9]+(\.0*)?", t):
        return None
    value = int(re.match(r"[+-]?[0-9]+", t).group(0))
    return value if -(2**63) <= value < 2**63 else None


def py_date(t):
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return date.fromisoformat(t)
    except ValueError:
        return None


def py_money(t):
    if t is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return None
    value = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 16 else None


def py_clean(rows, aliases):
    typed = []
    for key, no, cid, name, channel, city, start, end, budget, spend in rows:
        typed.append((key, no, py_id(cid), name, channel, city, py_date(start), py_date(end), py_money(budget), py_money(spend)))
    first = {}
    for row in sorted((r for r in typed if r[2] is not None), key=lambda r: (r[0].encode(), r[1])):
        first.setdefault(row[2], row)
    out = []
    for key, no, cid, name, channel, city, start, end, budget, spend in first.values():
        city = aliases.get(city, city) if city is not None else None
        if spend is None or spend < 0:
            continue
        if start is None or end is None or end < start:
            continue
        row = (cid, name, channel, city, start, end, budget, spend)
        if any(v is None for v in row):
            continue
        out.append(row)
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_cleaning_chain_matches_the_rules(spark, folder):
    lines = _lines(folder)
    rows = parse_with_csv_module(lines)
    df = spark.createDataFrame(lines, schemas.CAMPAIGN_LINES)
    got = [tuple(r) for r in cleaning.clean_campaigns(campaign_files.scan_campaign_csv(df)).collect()]
    assert as_multiset(got) == as_multiset(py_clean(rows, cleaning.CITY_ALIASES))


def test_typing_rules(spark):
    rows = [("12",), ("12.0",), ("12.5",), ("- 3",), ("",), (None,), ("1004.00",), ("abc",)]
    df = spark.createDataFrame(rows, "campaign_id string")
    assert [r[0] for r in cleaning.conform_types(df).collect()] == [12, 12, None, None, None, None, 1004, None]
    money = spark.createDataFrame([("1,000",), ("NA",), ("1.005",), ("-2.5",), ("tbd",), ("7",)], "budget string")
    money = money.withColumn("spend", money["budget"])
    got = [r[0] for r in cleaning.to_money(money).collect()]
    assert got == [None, None, Decimal("1.01"), Decimal("-2.50"), None, Decimal("7.00")]
    dates = spark.createDataFrame([("2026-04-31",), ("2026/03/01",), ("01.03.2026",), ("2026-03-01",)], "start_date string")
    dates = dates.withColumn("end_date", dates["start_date"])
    assert [r[0] for r in cleaning.parse_dates(dates).collect()] == [None, None, None, date(2026, 3, 1)]


def test_alias_replacement_is_exact(spark):
    df = spark.createDataFrame([("Stavgrad",), ("stavgrad",), ("Stavgrad ",), (None,), ("Stavgradovo",)], "city string")
    got = [r[0] for r in cleaning.replace_values(df).collect()]
    assert got == ["Stavograd", "stavgrad", "Stavgrad ", None, "Stavgradovo"]


# ---------------------------------------------------------------------------
# Two hand-made campaign drops (made up for the test) and two load runs.

FIRST = """campaign_id,campaign_name,channel,city,start_date,end_date,budget,spend
1,Spring,Email,Velimr,2026-03-01,2026-03-31,1000,900.50
2,Bad first,TV,Ostrava Mala,2026-03-01,2026-03-31,500,-1
2,Good second,TV,Ostrava Mala,2026-03-01,2026-03-31,500,100
3,No spend,TV,Ostrava Mala,2026-03-01,2026-03-31,500,
4,Backwards,TV,Ostrava Mala,2026-04-02,2026-04-01,500,10
5,Bad date,TV,Ostrava Mala,2026-02-30,2026-03-31,500,10
6,,TV,Ostrava Mala,2026-03-01,2026-03-31,500,10
7,One day,Facebook,Lunport,2026-05-01,2026-05-01,0,0
8,Over and long,Radio,Ostrava Mala,2026-01-01,2026-04-02,100,150
9,Elsewhere,Email,Subotica,2026-01-01,2026-04-01,100,100"""
SECOND = """campaign_id,campaign_name,channel,city,start_date,end_date,budget,spend
1,Spring v2,Email,Velimor,2026-03-01,2026-03-31,1000,950"""
CITIES = [("Velimor", "Dravia", 1, None, 41.25, 17.5), ("Lunport", "Dravia", 1, None, 42.75, 16.0),
          ("Ostrava Mala", "Dravia", 1, None, 40.5, 18.25)]


def _drop(spark, files):
    rows = []
    for key, text in files.items():
        for no, line in enumerate(text.split("\n"), start=1):
            rows.append((key, no, line))
    return spark.createDataFrame(rows, schemas.CAMPAIGN_LINES)


def test_two_runs_over_dated_files(spark):
    lines = _drop(spark, {"in/campaigns_20260801.csv": FIRST, "in/campaigns_20260802.csv": SECOND,
                          "in/campaigns_20260803.csv.tmp": SECOND, "in/notes.txt": "not a campaign file"})
    wh = Warehouse.fresh(spark, "campaign-runs", spark.createDataFrame([], schemas.CURSOR_TABLE))
    run_at = datetime(2026, 8, 3, 5, tzinfo=timezone.utc)
    load_campaigns(wh, lines, run_at, aliases={"Velimr": "Velimor"})
    raw = {r.campaign_id: r for r in wh.read(CAMPAIGNS, schemas.RAW_CAMPAIGNS).collect()}
    assert sorted(raw) == [1, 7, 8, 9]
    assert raw[1].city == "Velimor" and raw[1].spend == Decimal("900.50")
    assert wh.cursor(schemas.CAMPAIGN_CURSOR) == "20260802"

    load_campaigns(wh, lines, datetime(2026, 8, 4, 5, tzinfo=timezone.utc), aliases={"Velimr": "Velimor"})
    raw = {r.campaign_id: r for r in wh.read(CAMPAIGNS, schemas.RAW_CAMPAIGNS).collect()}
    assert raw[1].spend == Decimal("950.00") and raw[1]._ingested_at == datetime(2026, 8, 3, 5)

    locations = spark.createDataFrame(CITIES, schemas.LOCATIONS)
    dims = marts.dim_campaigns(wh.read(CAMPAIGNS, schemas.RAW_CAMPAIGNS), marts.dim_location(locations))
    assert sorted(r.campaign_id for r in dims.collect()) == [1, 7, 8]
    assert [r.campaign_id for r in check_campaign_budget(dims).collect()] == [8]
    assert [r.campaign_id for r in check_campaign_duration(dims).collect()] == [8]
    assert [tuple(r) for r in check_accepted_values(dims, "channel", CHANNELS).collect()] == [("Radio", 1)]


def test_no_selected_file_is_a_quiet_no_op(spark):
    lines = _drop(spark, {"in/campaigns_20250101.csv": FIRST})
    cursors = spark.createDataFrame([("raw.marketing_campaigns", "20260101", datetime(2026, 1, 1))], schemas.CURSOR_TABLE)
    wh = Warehouse.fresh(spark, "campaign-none", cursors)
    result = load_campaigns(wh, lines)
    assert not result.loaded and not wh.store.exists(CAMPAIGNS)
    assert wh.cursor(schemas.CAMPAIGN_CURSOR) == "20260101"
