"""Document fingerprints: a Merkle tree over the paragraphs and sections of a text.

The leaves are pieces of at most eight words. A paragraph's hash covers its
text, a section's (up to an empty line) those of its paragraphs, and the root
those of the sections. Equal roots mean equal texts. Where roots differ, the
differing sections lead to the paragraphs that were edited, and the shared
leaves tell how much is left.

A fingerprint is one string: root, sections, paragraphs and leaves, separated
by colons, the hashes of a level in hexadecimal and separated by dots. A dash
parts the paragraphs of one section from those of the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small
from tillroll.session import stored

PIECES = r"(?:[^\s]++[^\S\n]*+){1,8}+|\s"
#: Hexadecimal digits of the hashes below the root. With ten, unrelated texts of a million words share about one leaf.
DIGITS = 10
#: Documents are lined up within cells of about so many, and cells within groups of so many cells.
CELL_ROWS, GROUP_CELLS = 256, 4096


def _hex(value: Column, digits: int) -> Column:
    """The last digits of a hash, with leading zeros."""
    return F.substring(F.hex(value.bitwiseOR(F.lit(-1 << 63))), -digits, digits)


def _level(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda value: _hex(value, DIGITS)), ".")


def _parts(text: Column, end: str) -> Column:
    """A text cut behind every line end; an empty text is one part."""
    parts = F.split(text, f"(?<={end})")
    return F.when(text == "", parts).otherwise(F.filter(parts, lambda part: part != ""))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text of any length; a null text has that of an empty one."""
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.transform(_parts(text, "\n\n"), lambda section: F.transform(_parts(section, "\n"), lambda paragraph: F.xxhash64(paragraph)))
    sections = F.transform(paragraphs, lambda own: F.xxhash64(own))
    root = F.concat(_hex(F.xxhash64(sections), 16), _hex(F.xxhash64(F.flatten(paragraphs), F.lit(1)), 16))
    pieces = F.transform(F.regexp_extract_all(text, F.lit(PIECES), F.lit(0)), lambda piece: F.xxhash64(piece))
    return F.concat_ws(":", root, _level(sections), F.array_join(F.transform(paragraphs, _level), "-"), _level(pieces))


def _hashes(fingerprint: Column, level: int, ends: str = "\\.") -> Column:
    return F.split(F.split_part(fingerprint, F.lit(":"), F.lit(level)), ends)


def likeness(ours: Column, theirs: Column) -> Column:
    """Share of their distinct leaves that two fingerprints have in common, from 0 to 1; 1 for equal texts."""
    a, b = F.array_distinct(_hashes(ours, 4)), F.array_distinct(_hashes(theirs, 4))
    return F.when(ours == theirs, 1.0).otherwise(2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b)))


def edited_paragraphs(before: Column, after: Column) -> Column:
    """Positions, from 0, of the paragraphs after an edit that weren't there before it.

    Only sections that differ are looked into; equal roots end the search at once.
    """
    old_sections, old = _hashes(before, 2), _hashes(before, 3, "[.-]")
    sections = F.arrays_zip(_hashes(after, 2).alias("section"), _hashes(after, 3, "-").alias("paragraphs"))

    def looked_into(zipped: Column) -> Column:
        same = F.array_contains(old_sections, zipped["section"])
        return F.transform(F.split(zipped["paragraphs"], "\\."), lambda own: ~same & ~F.array_contains(old, own))

    places = F.transform(F.flatten(F.transform(sections, looked_into)), lambda new, place: F.when(new, place))
    return F.when(before == after, F.array().cast("array<int>")).otherwise(F.filter(places, lambda place: place.isNotNull()))


# ---------------------------------------------------------------------------
# Documents beside the next one.


def _next_cells(cells: DataFrame) -> DataFrame:
    """For each cell that holds documents, the next lower one; for the lowest, the highest."""
    cells = cells.withColumn("group", F.floor(F.col("cell") / GROUP_CELLS))
    groups = cells.groupBy("group").agg(F.max("cell").alias("highest"))
    # One row for each million documents, so one task can line them up.
    down, every = Window.orderBy(F.desc("group")), Window.partitionBy()
    after = groups.select("group", F.coalesce(F.lead("highest").over(down), F.max("highest").over(every)).alias("after"))
    within = Window.partitionBy("group").orderBy(F.desc("cell"))
    return cells.withColumn("lower", F.lead("cell").over(within)).join(after, "group").select("cell", "head", F.coalesce("lower", "after").alias("next_cell"))


def with_next(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id`` and the columns, with ``next_<column>`` of the document that follows by falling id.

    After the last document comes the first. Rows that repeat an id are
    ordered by the hash of their columns, and rows without an id come last.

    Ids are cut into cells of equal width, and each cell is lined up by
    itself. The document that follows a cell's last one is the first of the
    next cell, so a copy of it is added at the end.
    """
    lowest = F.lit(-(1 << 63))
    span = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("rows")).first()
    low = span["low"] or 0
    width = max((span["high"] or 0) - low, 1) / max(span["rows"] / CELL_ROWS, 1)
    cell = F.coalesce(F.floor((F.col("doc_id").cast("double") - float(low)) / width), F.lit(-1))
    placed = docs.select(F.coalesce("doc_id", lowest).alias("place"), cell.alias("cell"), "doc_id", *columns)
    cells = stored(placed.groupBy("cell").agg(F.max("place").alias("head")))
    also = _next_cells(cells).select(F.col("cell").alias("also"), "next_cell").join(cells.select(F.col("cell").alias("next_cell"), F.col("head").alias("place")), "next_cell").select("place", "also")
    also = broadcast_if_small(stored(also))
    own, copy = F.struct("cell", F.lit(0).alias("copy")), F.struct(F.col("also").alias("cell"), F.lit(1).alias("copy"))
    dealt = placed.join(also, "place", "left").withColumn("at", F.explode(F.when(F.col("also").isNull(), F.array(own)).otherwise(F.array(own, copy))))
    order = Window.partitionBy("at.cell").orderBy("at.copy", F.desc("place"), F.xxhash64(*columns))
    followed = dealt.select("doc_id", *columns, F.col("at.copy").alias("copy"), *[F.lead(name).over(order).alias(f"next_{name}") for name in columns])
    return followed.where("copy = 0").drop("copy")


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of an earlier and a later version of each text, and how alike they are.

    Takes ``doc_id, text, edited`` with the ``fingerprint`` of the text and that
    of the next document. Neither version may be null; a text may be empty.
    """
    return docs.withColumn("edited_fingerprint", fingerprint(F.col("edited"))).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
