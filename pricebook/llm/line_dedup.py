"""Removing boilerplate lines by how common they are on their own site.

A line's frequency is the share of its host's pages that contain it. Menus, banners and licence
lines reach a high share on one site even when they are rare in the corpus as a whole.

Copies of one document share all their lines as well, but those are its text. Pages with the same lines
therefore count once, and a page that has hardly anything besides shared lines is taken for a near copy
and stays whole. Removing copies is left to the jobs that keep one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.tables import free_names, read_documents, whole_text, written

# A line on more than this share of a host's pages, and on two or more, is boilerplate.
BOILERPLATE_RATIO = 0.1
# A page with at least this share of its characters in boilerplate lines is a near copy of other pages.
COPY_SHARE = 0.8


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def boilerplate_lines(docs: DataFrame, host_col: str, text_col: str, ratio: float) -> DataFrame:
    """Per host with any: ``host`` and ``boilerplate``, the hashes of its boilerplate lines.

    A page counts once for a line it repeats, and pages with the same lines are one page. Blank lines are never boilerplate. A host has at
    most (lines per page / ratio) such lines, so the list stays small however large the host.
    Lines are compared by 64-bit hash within one host only; a chance match would need one of a
    few hundred hashes to be hit.
    """
    pages = docs.select(F.col(host_col).alias("host"), whole_text(text_col).alias("text"))
    shown = F.filter(lines_of(F.col("text")), lambda line: F.trim(line) != "")
    hashes = F.array_distinct(F.transform(shown, lambda line: F.xxhash64(line)))
    pages = pages.select("host", hashes.alias("lines")).distinct()
    counts = pages.select("host", F.explode("lines").alias("line")) \
        .groupBy("host", "line").agg(F.count(F.lit(1)).alias("shown_on")) \
        .where(F.col("shown_on") > 1)
    totals = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages")) \
        .withColumnRenamed("host", "total_host")
    common = counts.join(totals, F.col("host").eqNullSafe(F.col("total_host"))) \
        .where(F.col("shown_on") > ratio * F.col("pages"))
    return common.groupBy("host").agg(F.collect_list("line").alias("boilerplate"))


def drop_boilerplate(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                     ratio: float = BOILERPLATE_RATIO, copy_share: float | None = COPY_SHARE) -> DataFrame:
    """``docs`` without boilerplate lines in ``text_col``; every row and column stays.

    Adds ``lines_dropped`` (replacing a column of that name). A page with ``copy_share`` or more of its
    characters in boilerplate lines is taken for a near copy of other pages and stays as it is; with None
    it loses these lines too. A NULL text stays NULL; NULL hosts form one site. Rows that repeat count as
    one page. An empty table gives an empty result.
    """
    docs = docs.drop("lines_dropped")
    host, boilerplate, kept = free_names(docs, "_site", "_boilerplate", "_kept")
    found = written(boilerplate_lines(docs, host_col, text_col, ratio), "boilerplate")
    site = found.select(F.col("host").alias(host), F.col("boilerplate").alias(boilerplate))
    joined = docs.join(site, F.col(host_col).eqNullSafe(F.col(host)), "left")
    lines = lines_of(F.col(text_col))
    own = F.filter(lines, lambda line: ~F.array_contains(boilerplate, F.xxhash64(line)))
    affected = F.col(boilerplate).isNotNull() & F.col(text_col).isNotNull()
    if copy_share is not None:
        cleaned = affected & (F.length(F.array_join(kept, "")) > (1 - copy_share) * F.length(F.array_join(lines, "")))
    else:
        cleaned = affected
    result = joined.withColumn(kept, F.when(affected, own)) \
        .withColumn("lines_dropped", F.when(cleaned, F.size(lines) - F.size(kept)).otherwise(0)) \
        .withColumn(text_col, F.when(F.col("lines_dropped") > 0, F.array_join(kept, "\n"))
                    .otherwise(F.col(text_col)))
    return result.drop(host, boilerplate, kept)


def boilerplate_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document under ``root`` without its source's boilerplate lines: doc_id, source,
    lines_dropped and the text that is left."""
    return drop_boilerplate(read_documents(spark, root)) \
        .select("doc_id", "source", "lines_dropped", "text")
