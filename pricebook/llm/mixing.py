"""Mixing sources to target weights by pivotal rounding.

Every document of a source should be taken ``target / source size`` times on average. The whole
part of that rate is fixed; the fractions are rounded together so that the words taken from a
source hardly move. Two documents meet, and a random choice moves words from one fraction to the
other until one of them is 0 or 1. The document that is still fractional goes on to meet the next.
Blocks of documents are reduced in parallel, and the one left over from each block enters the
next level of the tree, until a source has one fraction left, which is rounded to the nearer side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.llm.tables import WORD, free_names, read_documents, whole_text, written

# Weights given to the sources in order, repeating.
WEIGHTS = (1, 2, 3)
# A source gives at most this many times its size.
MOST_REPEATS = 3
# Documents reduced together at one node of the tree.
BLOCK = 64
SEED = 7


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words, from rows of ``source`` and ``size``.

    Sources in code-point order (NULL last) take the ``weights`` in turn and share the words of
    all documents by weight. A target stops at ``most_repeats`` times its source's size, and the
    others share the excess by weight, until none is above. All others then sit at one level of
    words per weight, which is found by adding up the sources from the first to reach its limit.
    The windows see one row per source.
    """
    everything = Window.partitionBy()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn(
        "weight", F.get(F.array(*[F.lit(w) for w in weights]), turn % len(weights))) \
        .withColumn("limit", most_repeats * F.col("source_size")) \
        .withColumn("limit_level", F.col("limit") / F.col("weight"))
    by_limit = Window.orderBy("limit_level", F.col("source").asc_nulls_last())
    filled = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(filled), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0))
    levels = weighted.withColumn("level", words_left / weight_left) \
        .withColumn("place", F.row_number().over(by_limit))
    first_below = F.when(F.col("limit_level") >= F.col("level"), F.struct("place", "level"))
    level = F.min(first_below).over(everything)["level"]
    return levels.withColumn("target", F.least(F.col("limit").cast("double"), level * F.col("weight"))) \
        .select("source", "source_size", "target")


def _coin(*parts: Column) -> Column:
    """A repeatable number from 0 to 1 for the given values."""
    return F.pmod(F.xxhash64(*parts, F.lit(SEED)), F.lit(1 << 40)) / float(1 << 40)


def _meet(state: Column, doc: Column) -> Column:
    """Let the open document of ``state`` and ``doc`` exchange words until one is settled."""
    held = state["open"]
    to_held = F.least((1 - held["part"]) * held["size"], doc["part"] * doc["size"])
    to_doc = F.least(held["part"] * held["size"], (1 - doc["part"]) * doc["size"])
    gain = F.when(_coin(held["id"], doc["id"]) * (to_held + to_doc) < to_doc, to_held).otherwise(-to_doc)

    def settle(moved: Column) -> Column:
        a, b = held["part"] + moved / held["size"], doc["part"] - moved / doc["size"]
        # The one nearest to a whole number is the one that was settled; rounding errors go.
        held_done = F.abs(a - F.round(a)) * held["size"] <= F.abs(b - F.round(b)) * doc["size"]
        held_now, doc_now = held.withField("part", a), doc.withField("part", b)
        done = F.when(held_done, held_now.withField("part", F.round(a))) \
            .otherwise(doc_now.withField("part", F.round(b)))
        return F.struct(F.when(held_done, doc_now).otherwise(held_now).alias("open"),
                        F.concat(state["done"], F.array(done)).alias("done"))

    # The one-element array binds the amount to a name, so that it is worked out once.
    return F.get(F.transform(F.array(gain), settle), 0)


def _reduce(fractions: DataFrame, blocks: Column, level: int) -> DataFrame:
    """One level of the tree: within each block all documents but one are settled (``done``)."""
    place = F.xxhash64("id", "size", F.lit(SEED + level))
    doc = F.struct(place.alias("place"), "id", "size", "part")
    groups = fractions.groupBy("source", F.pmod(place, blocks).alias("block")) \
        .agg(F.sort_array(F.collect_list(doc)).alias("docs"))
    start = F.struct(F.get("docs", 0).alias("open"), F.slice("docs", 1, 0).alias("done"))
    rest = F.slice("docs", F.lit(2), F.size("docs"))
    folded = groups.select("source", F.aggregate(rest, start, _meet).alias("state"))
    # The document that is still open comes first.
    return folded.select("source", F.posexplode(F.concat(F.array("state.open"), "state.done"))) \
        .select("source", "col.id", "col.size", "col.part", (F.col("pos") > 0).alias("done"))


def round_fractions(fractions: DataFrame) -> DataFrame:
    """Settle every ``part`` (between 0 and 1) of ``id``, ``source``, ``size`` > 0 to 0 or 1.

    Each level leaves about one row in ``BLOCK``. A hot source is spread over as many blocks as
    it needs, and the number of levels is the logarithm of its rows.
    """
    left, settled, level = fractions, [], 0
    while True:
        counts = left.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
        rows = counts.agg(F.max("rows")).first()[0] or 0
        blocks = counts.select(F.col("source").alias("counted"), F.ceil(F.col("rows") / BLOCK).alias("blocks"))
        spread = left.join(blocks, F.col("source").eqNullSafe(F.col("counted")))
        reduced = written(_reduce(spread, F.col("blocks"), level), "mixing-level")
        if rows <= BLOCK:
            settled.append(reduced.withColumn("part", F.round("part")))
            break
        settled.append(reduced.where("done"))
        left, level = reduced.where("NOT done"), level + 1
    rounded = settled[0]
    for more in settled[1:]:
        rounded = rounded.unionByName(more)
    return rounded.select("id", "source", "size", "part")


def choose_copies(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                  text_col: str = "text") -> DataFrame:
    """How often the mix takes each document.

    One row per row of ``docs``: the id, ``source``, ``size`` in words, ``source_size``,
    ``target`` of the source and ``copies``. The words taken from a source differ from its target
    by less than one document. A document without words (NULL or blank text) is taken 0 times if
    its source's rate is below 1, and never changes the sums. NULL is a source of its own. Reruns
    over the same rows agree. An empty table gives an empty result.
    """
    sizes = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                F.regexp_count(whole_text(text_col), F.lit(WORD)).cast("long").alias("size")),
                    "sizes")
    targets = written(source_targets(sizes), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Rates a rounding error away from a whole number are whole.
    whole = F.floor(rate + 1e-9)
    rates = targets.select(F.col("source").alias("rated"), "source_size", "target",
                           whole.alias("whole"), F.greatest(rate - whole, F.lit(0.0)).alias("part"))
    rated = sizes.join(rates, F.col("source").eqNullSafe(F.col("rated")))
    open_ = (F.col("part") > 1e-9) & (F.col("size") > 0)
    rounded = round_fractions(rated.where(open_).select("id", "source", "size", "part"))
    again = rounded.join(rates.drop("part"), F.col("source").eqNullSafe(F.col("rated")))
    both = rated.where(~open_).withColumn("part", F.lit(0.0)).unionByName(again)
    return both.select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                       (F.col("whole") + F.col("part")).cast("long").alias("copies"))


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
        text_col: str = "text") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, columns unchanged.

    Ids should be unique; rows that repeat an id are each taken as often as one of them."""
    chosen_id, copies, copy = free_names(docs, "_chosen", "_copies", "_copy")
    chosen = choose_copies(docs, id_col, source_col, text_col).where("copies > 0") \
        .groupBy(F.col(id_col).alias(chosen_id)).agg(F.max("copies").cast("int").alias(copies))
    repeated = docs.join(chosen, F.col(id_col) == F.col(chosen_id)) \
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents under ``root``: words taken per document, with its source's target."""
    return choose_copies(read_documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
