"""Exact duplicates by Grace hashing.

Two documents are equal when their texts are identical without white space.
Records are dealt by a hash of that content to partitions, whose files Spark
writes while it shuffles. One task reads a partition into an open-addressing
table that compares complete contents. The table is bounded: contents it has no
room for are written out and dealt again by another hash, until none is left.

A first pass over the input combines the copies that one task sees, so a text
that a third of all documents share reaches its partition as one record a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edustats.session import stored

WHITE_SPACE = b" \t\n\v\f\r"
TABLE_BYTES = 96_000_000
#: What an entry of the table takes besides its content.
ENTRY_BYTES = 150


class ContentTable:
    """The first row of every distinct content, in a dict: an open-addressing table that compares whole keys."""

    def __init__(self, room: int):
        self.room = room
        self.first: dict[bytes, int] = {}

    def find(self, content: bytes, row: int) -> int | None:
        """The first row with this content, which may be ``row`` itself; None if it is new and there is no room.

        An empty table takes a content of any size.
        """
        found = self.first.get(content)
        if found is None and (not self.first or len(content) + ENTRY_BYTES <= self.room):
            self.first[content] = found = row
            self.room -= len(content) + ENTRY_BYTES
        return found


def exact_duplicates(spark: SparkSession, docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group the documents (doc_id, text) with equal texts and say which row of each group stays.

    That is the row with the most code points in its original text, then the
    least doc_id (NULL last); of rows alike in both, any single one. NULL is an
    empty text. Returns one row per input row: doc_id, keep_id (doc_id of the row
    that stays), group_size, kept and text_sha256 (of the text without white
    space). Other columns are ignored.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable(table_bytes)
        for batch in batches:
            rows, texts = batch.column(2).to_pylist(), batch.column(3).cast(pa.large_binary())
            firsts, digests, contents = [], [], []
            for row, text in zip(rows, texts, strict=True):
                content = text.as_py().translate(None, WHITE_SPACE)
                first = table.find(content, row)
                if first is None:
                    table = ContentTable(table_bytes)
                    first = table.find(content, row)
                firsts.append(first)
                digests.append(hashlib.sha256(content).digest())
                contents.append(content if first == row else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), pa.array(firsts, pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(contents, pa.binary())],
                names=["doc_id", "n_chars", "row", "first", "digest", "content"])

    text = F.coalesce("text", F.lit(""))
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.length(text).cast("long").alias("n_chars"),
                         F.monotonically_increasing_id().alias("row"), text.alias("text"))
    records = stored(spark, source.mapInArrow(
        read, "doc_id long, n_chars long, row long, first long, digest binary, content binary"), "contents")
    groups = _settle(spark, records.where("content is not null").select("row", "digest", "content"), table_bytes)

    # One row per content and task of the first pass, so a group has few of them.
    part = records.groupBy("first").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("doc"), F.bitwise_not("row").alias("row"))).alias("best"))
    group = Window.partitionBy("group")
    part = part.join(groups.withColumnRenamed("row", "first"), "first").select(
        "first", F.sum("n").over(group).alias("group_size"), F.max("best").over(group).alias("best"))
    return records.join(part, "first").select(
        "doc_id", F.bitwise_not("best.doc").alias("keep_id"), "group_size",
        (F.col("row") == F.bitwise_not("best.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def _settle(spark: SparkSession, contents: DataFrame, table_bytes: int) -> DataFrame:
    """The group of every content (row, digest, content): (row, group), the group being one of its rows."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable(table_bytes)
        for batch in batches:
            found = [table.find(content.as_py(), row) for row, content in zip(
                batch.column(0).to_pylist(), batch.column(2), strict=True)]
            groups = pa.array(found, pa.int64())
            settled = pc.is_valid(groups)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), groups, pc.if_else(settled, None, batch.column(1)),
                 pc.if_else(settled, None, batch.column(2))], names=["row", "group", "digest", "content"])

    settled = None
    level = 0
    while size := contents.agg(F.sum(F.length("content") + ENTRY_BYTES)).first()[0]:
        # Tables are half full on average, so that few partitions have to be dealt again.
        n = max(spark.sparkContext.defaultParallelism, -(-2 * size // table_bytes))
        dealt = contents.repartition(n, F.xxhash64("digest", F.lit(level)))
        placed = stored(spark, dealt.mapInArrow(place, "row long, group long, digest binary, content binary"), "groups")
        done = placed.where("group is not null").select("row", "group")
        settled = done if settled is None else settled.union(done)
        contents = placed.where("group is null").select("row", "digest", "content")
        level += 1
    return contents.selectExpr("row", "row as group") if settled is None else settled
