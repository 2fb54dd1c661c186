"""A training corpus from raw documents, in stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. It is written
as Parquet and read again for the next stage, so a lost executor or a stopped
run costs one stage at most. All stages but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.llm import near_duplicates, packing, quality_rules, repeated_passages, surrogates
from edustats.session import stored
from edustats.sources.tables import load_table

SURROGATE_KEY = "corpus"


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    kept = quality_rules.apply_rules(docs.select(F.struct(*docs.columns).alias("row"), "text")).where("quality.kept")
    return kept.select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of least doc_id of every group of near duplicates.

    Rows without doc_id stay. Of equal rows with one doc_id one stays; different
    rows with one doc_id all stay, as the id does not tell which of them is a copy.
    """
    repeated = stored(spark, _repeated_ids(docs), "repeated-ids")
    if not repeated.isEmpty():
        once = docs.join(repeated, "doc_id", "left_semi").distinct()
        docs = stored(spark, docs.join(repeated, "doc_id", "left_anti").union(once).select(*docs.columns), "distinct-rows")
    classes = near_duplicates.near_duplicates(spark, docs)
    copies = classes.where("not kept").select("doc_id").join(_repeated_ids(docs), "doc_id", "left_anti")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def repeats_removed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has as well; texts that share a doc_id stay whole."""
    passages = repeated_passages.repeated_passages(spark, docs).join(_repeated_ids(docs), "doc_id", "left_anti")
    passages = stored(spark, passages, "passages")
    return _sized(repeated_passages.without_passages(docs, passages)).select(*docs.columns)


def private_data_replaced(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts with surrogates in place of personal data."""
    return _sized(surrogates.replace_personal_data(spark, docs, SURROGATE_KEY)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of the remaining documents in training sequences."""
    return packing.pack(spark, docs)


def _repeated_ids(docs: DataFrame) -> DataFrame:
    """Every doc_id that several rows have."""
    return docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")


def _sized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", repeats_removed),
    ("personal data", private_data_replaced),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
