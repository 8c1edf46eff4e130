"""Exact duplicates of documents, found by a 128-bit content hash and confirmed byte by byte.

Two texts are equal when they are identical after lower-casing A-Z. Rows are grouped by the MD5
of that text; only texts whose hash occurs again are shuffled, and those are grouped by hash and
text, which compares the bytes. Copies are combined inside each task before they are shuffled, so
a text that a third of the corpus repeats costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.lines import load_table
from .tables import ascii_lower, keep_rows, saved


def find_copies(
    documents: DataFrame, id: str = "doc_id", text: str = "text", content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per row of `documents`: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`.

    Of equal texts the row with the largest id stays. NULL texts count as empty and equal each
    other. Rows that repeat an id with the same text are counted one by one in `group_size` and
    share one `kept`. A NULL id stays only if its text has no other id. An empty table gives no
    rows; other columns of `documents` are ignored.
    """
    body = ascii_lower(F.col(text)).alias("body")
    rows = documents.select(F.col(id).alias("doc_id"), body).withColumn("hash", content_hash(F.col("body")))
    hashed = saved(rows.select("doc_id", "hash", F.sha2("body", 256).alias("text_sha256")), "content-hashes")
    groups = hashed.groupBy("hash").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    repeated = groups.where("group_size > 1").select("hash")
    texts = saved(
        rows.join(repeated, "hash", "left_semi").groupBy("hash", "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "repeated-texts",
    )
    collided = texts.groupBy("hash").count().where("count > 1").select("hash")
    out = hashed.join(groups, "hash")
    if not collided.isEmpty():
        apart = rows.join(collided, "hash", "left_semi").join(texts, ["hash", "body"])
        out = out.join(collided, "hash", "left_anti").unionByName(
            apart.withColumn("text_sha256", F.sha2("body", 256)).drop("body")
        )
    return out.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """`documents` with one row of each group of equal texts, all columns unchanged."""
    keys = {"doc_id": F.col(id), "text_sha256": F.sha2(ascii_lower(F.col(text)), 256)}
    return keep_rows(documents, keys, find_copies(documents, id, text))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which of the `documents` stay when every text is kept once."""
    return find_copies(load_table(spark, sf_dir, "documents"))
