"""Exact deduplication that keeps hot digests out of the shuffle.

Every text is reduced to a SHA-256 digest. A Misra-Gries summary (Spark's ``approx_top_k``)
names the digests that may be frequent. Their rows are counted exactly, and the few that prove
frequent are broadcast and resolved where the rows already are. All other digests go through an
ordinary shuffle, in which no group is large.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.llm.tables import read_documents, written

# Digests the summary tracks, and how many of them may be broadcast.
TRACKED = 4096
MOST_FREQUENT = 1000
# Copies from which a digest is resolved by broadcast.
FREQUENT_COPIES = 100


def lower_ascii(text: Column) -> Column:
    """Only A-Z are lower-cased; every other character stays."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z. The document with the
    largest id of each group is kept. A NULL text counts as empty, so all NULL and empty texts
    form one group. Rows that repeat an id are counted as rows, and all rows with the kept id
    are kept; a row with a NULL id is dropped unless its whole group has none. An empty table
    gives an empty result. Other columns are ignored, whatever their names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digests = written(docs.select(F.col(id_col).alias("id"),
                                  F.sha2(lower_ascii(text), 256).alias("digest")), "digests")
    frequent = frequent_digests(digests)
    tagged = digests.join(F.broadcast(frequent), "digest", "left")
    hot = tagged.where(F.col("copies").isNotNull())
    group = Window.partitionBy("digest")
    others = tagged.where(F.col("copies").isNull()) \
        .withColumn("largest", F.max("id").over(group)) \
        .withColumn("copies", F.count(F.lit(1)).over(group))
    return hot.unionByName(others).select(
        F.col("id").alias(id_col), F.col("largest").alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("largest")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def frequent_digests(digests: DataFrame) -> DataFrame:
    """``digest``, ``largest`` id and exact ``copies`` of at most ``MOST_FREQUENT`` digests.

    The summary never misses a digest that makes up more than a small share of the rows (about
    1/3000 here); a digest it misses is merely grouped by the shuffle.
    """
    summary = F.expr(f"approx_top_k(digest, {MOST_FREQUENT}, {TRACKED})")
    named = digests.agg(summary.alias("top")).select(F.explode("top.item").alias("digest"))
    return digests.join(F.broadcast(named), "digest") \
        .groupBy("digest").agg(F.max("id").alias("largest"), F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") >= FREQUENT_COPIES)


def exact_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents under ``root`` into exact copies and mark the one that stays."""
    return group_copies(read_documents(spark, root))
