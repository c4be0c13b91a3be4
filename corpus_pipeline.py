"""From raw documents to training tokens: select, clean, deduplicate, mix and encode.

``STAGES`` lists the steps in order. Each is a function of the session, the documents so far and the
folder of tables, and returns the documents it keeps; the last returns their token ids. ``run``
applies them to the table ``documents`` and writes every step to shared storage before the next one
reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.line_dedup import drop_boilerplate
from pricebook.llm.mixing import mix
from pricebook.llm.near_duplicates import find_near_duplicates
from pricebook.llm.pieces import encode, read_model
from pricebook.llm.quality import select_quality
from pricebook.llm.tables import read_documents, written
from pricebook.sources.tables import read_table


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for those whose ``doc_id`` is in ``dropped``; a NULL id always stays."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that resemble those labelled good."""
    chosen = select_quality(docs, read_table(spark, root, "labels"))
    return without(docs, chosen.where("NOT kept"))


def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents without the boilerplate lines of their source."""
    cleaned = drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.when(F.col("lines_dropped") > 0, F.length("text").cast("long"))
                              .otherwise(F.col("n_chars"))).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every class of near-duplicates: the one with the smallest id."""
    return without(docs, find_near_duplicates(docs).where("doc_id <> class_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's token ids, with an end id."""
    texts = docs.select("doc_id", "source", "lang", "text")
    return encode(texts, read_model(), end_id=2).drop("text").withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_quality),
    ("boilerplate lines", clean_lines),
    ("near-duplicates", keep_one_of_each),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
