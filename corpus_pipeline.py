"""From raw documents to token ids: the stages of the text corpus, in order.

Each stage takes what the one before it kept. All but the last return
documents with the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import compression_quality
from tillroll.llm.mixing import mixed_documents
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.pieces import default_model, encode_documents
from tillroll.llm.repeated_passages import cut_repeated_passages
from tillroll.llm.tables import read_table
from tillroll.operators.joins import broadcast_if_small
from tillroll.session import run_folder, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that resemble good rather than bad labelled text.

    Each row is judged by its text alone, null and empty ones too, so rows
    that repeat stay or go together.
    """
    model = compression_quality.fit_quality(docs, read_table(spark, source_dir, "labels"))
    return docs.where(compression_quality.quality_score(model) >= compression_quality.ACCEPT)


def _one_row_of_each_text(docs: DataFrame) -> DataFrame:
    """Each document as one column ``doc`` beside a ``row_id``, and one row only for each id and text.

    The row id is the document's id. Further texts under the same id get
    ids above all others, so that each is judged by itself.
    """
    packed = docs.select(F.struct("*").alias("doc"))
    doc_id, text = F.col("doc.doc_id"), F.xxhash64("doc.text")
    versions = packed.where(doc_id.isNotNull()).groupBy(doc_id.alias("same_id"), text.alias("version")).agg(F.count("*").alias("rows"))
    ids = versions.groupBy("same_id").agg(F.min("version").alias("first"), F.sum("rows").alias("all_rows")).where("all_rows > 1")
    repeated = stored(versions.join(ids, "same_id").select("same_id", "version", "rows", "first", F.monotonically_increasing_id().alias("place")))
    if repeated.isEmpty():
        return packed.select("doc", doc_id.alias("row_id"))
    above = docs.agg(F.max("doc_id")).first()[0] + 1
    row_id = F.when(F.col("version") != F.col("first"), F.col("place") + above).otherwise(doc_id)
    marked = packed.join(broadcast_if_small(repeated), (doc_id == F.col("same_id")) & (text == F.col("version")), "left").withColumn("row_id", row_id)
    single = marked.where("rows IS NULL OR rows = 1").select("doc", "row_id")
    return single.union(marked.where("rows > 1").select("doc", "row_id").dropDuplicates(["row_id"]))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, that with the smallest id.

    Of rows that repeat an id and a text, one stays. Rows without an id, text
    or words are linked with nothing and stay.
    """
    rows = _one_row_of_each_text(docs)
    dropped = near_duplicates(rows.select("row_id", "doc.text"), doc_id="row_id").where("NOT kept").select(F.col("doc_id").alias("row_id"))
    return rows.join(dropped, "row_id", "left_anti").select("doc.*")


def cut_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages that an earlier document holds.

    Null and empty texts stay as they are; rows that repeat an id are no
    reference for each other.
    """
    return cut_repeated_passages(docs)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    Documents without words take up no room, and go with the passes and the
    selection as others do. A null source is a source of its own.
    """
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Piece ids of every document; a null or empty text has none."""
    return encode_documents(docs, default_model())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_passages),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table, each stored before the next reads it."""
    docs, folder = read_table(spark, source_dir, "documents"), run_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
