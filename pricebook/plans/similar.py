"""The cards whose texts are most alike, by the cosine of their term weights.

Most terms of a large catalogue are on very many cards, so an index of terms would pair nearly all cards.
``nearest_rows`` rules out pairs by a bound on their cosine instead. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators.merge import write_new_version
from pricebook.plans.catalog import refresh_search_tokens, search_tokens, tfidf_terms
from pricebook.session import new_work_dir
from pricebook.sources.tables import read_table


def similar_cards(terms: DataFrame, k: int = 10, at_once: int = 128) -> DataFrame:
    """Per card its ``k`` most similar other cards with their rank and similarity, equal ones by id.

    ``terms`` holds one row per card and term with its ``weight``, as ``tfidf_terms`` gives; terms are told apart
    by a 64-bit hash. Only similarities above 0 after rounding count, so a card without such a neighbour, or
    without weights, gives no rows. A task compares ``at_once`` of its cards at a time, which bounds its memory.
    """
    # Imported here, so that the other plans also work without numpy and pyarrow.
    from pricebook.operators.nearest import nearest_rows

    weighted = F.array_sort(F.collect_list(F.struct(F.xxhash64("term").alias("term"), "weight")))
    vectors = terms.where("cardid IS NOT NULL").groupBy(F.col("cardid").alias("id")).agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"), weighted.alias("vector")).where("length > 0")
    nearest = nearest_rows(vectors.select("id", "length", F.col("vector.term").alias("terms"), F.col("vector.weight").alias("weights")), k, at_once)
    return nearest.select(F.col("id").alias("cardid"), "rank", F.col("other").alias("similar_cardid"), F.col("cosine").alias("similarity"))


def refresh_similar_cards(spark: SparkSession, stored_tokens: DataFrame, cards: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Upsert the token table by the loaded ``cards``, find every card's similar ones anew and store both
    tables under the fresh ``folder``, which replaces the one before. Returns both tables."""
    tokens = write_new_version(spark, refresh_search_tokens(stored_tokens, cards), f"{folder}/search_tokens")
    terms = write_new_version(spark, tfidf_terms(tokens), f"{folder}/card_terms")
    return tokens, write_new_version(spark, similar_cards(terms), f"{folder}/similar_cards")


def similar_cards_job(spark: SparkSession, root: str) -> DataFrame:
    terms = tfidf_terms(search_tokens(read_table(spark, root, "cards")))
    return similar_cards(write_new_version(spark, terms, new_work_dir(spark, "card-terms")))
