"""Quality selection by importance resampling.

Two bags of hashed word pairs and single words are counted: one over all documents and one over
documents labelled good. A document's weight is the log ratio of its likelihood under the two. The
share of documents worth keeping is read from the labels, and that many are drawn without replacement,
in proportion to their weights, by taking the largest sums of log weight and Gumbel noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.arrow import slices
from pricebook.llm.hashing import PUNCTUATION, mixed, word_hashes
from pricebook.llm.tables import read_documents, whole_text, written
from pricebook.sources.tables import read_table

BUCKETS = 1 << 15
# At most this many labelled documents are used; their ids and labels are broadcast.
MOST_LABELLED = 20_000
# Occurrences as expected that every bucket is given besides those counted.
PRIOR = 3.0
# All texts weigh as if they had this many features, so that length alone decides nothing.
TYPICAL_FEATURES = 100
SEED = 11


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words and word pairs, and the row of each.

    Runs of punctuation are words. A word followed by itself is the same pair whatever the word."""
    words, starts = word_hashes(texts, PUNCTUATION)
    rows = np.repeat(np.arange(len(texts)), np.diff(starts))
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])
    pairs[words[:-1] == words[1:]] = 1
    together = rows[:-1] == rows[1:]
    buckets = np.concatenate([words, pairs[together]]) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate([rows, rows[:-1][together]])


def bounded_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """``labelled`` id, ``good`` and ``held_out`` of at most ``MOST_LABELLED`` labelled rows, chosen
    by hash. The half held out takes no part in the counts and sets the cut."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("labelled")).agg((F.min(label_col) > 0).alias("good"))
    return known.orderBy(F.xxhash64("labelled", F.lit(SEED)), "labelled").limit(MOST_LABELLED) \
        .withColumn("held_out", F.pmod(F.xxhash64("labelled", F.lit(SEED + 1)), F.lit(2)) == 1)


def count_features(docs: DataFrame) -> np.ndarray:
    """Log ratio per bucket of its share in good documents over its share in all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for part in slices(batches):
            buckets, rows = features(part.column("text"))
            every += np.bincount(buckets, minlength=BUCKETS)
            chosen = part.column("counted").to_numpy(zero_copy_only=False)
            good += np.bincount(buckets[chosen[rows]], minlength=BUCKETS)
        seen = np.flatnonzero(every)
        yield pa.RecordBatch.from_pydict({"bucket": seen, "every": every[seen], "good": good[seen]})

    counted = F.coalesce(F.col("good") & ~F.col("held_out"), F.lit(False)).alias("counted")
    sums = docs.select("text", counted).mapInArrow(run, "bucket long, every long, good long") \
        .groupBy("bucket").agg(F.sum("every").alias("every"), F.sum("good").alias("good")).toPandas()
    expected = sums["every"] * (sums["good"].sum() / max(1, sums["every"].sum()))
    ratios = np.zeros(BUCKETS)
    ratios[sums["bucket"]] = np.log((sums["good"] + PRIOR) / (expected + PRIOR))
    return ratios


def log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``id``, ``test`` (the label if held out) and ``weight``: a text's mean log ratio
    times ``TYPICAL_FEATURES``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            buckets, rows = features(part.column("text"))
            count = np.maximum(np.bincount(rows, minlength=part.num_rows), 1)
            weights = TYPICAL_FEATURES * np.bincount(rows, ratios[buckets], part.num_rows) / count
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("test"), pa.array(weights)],
                                             ["id", "test", "weight"])

    kind = docs.schema["id"].dataType.simpleString()
    test = F.when(F.col("held_out"), F.col("good")).alias("test")
    return docs.select("id", "text", test).mapInArrow(run, f"id {kind}, test boolean, weight double")


def best_cut(weights: DataFrame) -> float:
    """The weight that best tells the held-out documents apart, both labels counting alike.

    Without documents of both labels every weight is above the cut."""
    known = weights.where(F.col("test").isNotNull()).select("weight", "test").limit(MOST_LABELLED).toPandas()
    known = known.sort_values("weight")
    good, bad = known["test"].to_numpy(bool), ~known["test"].to_numpy(bool)
    if not good.any() or not bad.any():
        return -np.inf
    # Rows below the cut: bad ones are right, good ones are lost.
    gain = np.cumsum(bad) / bad.sum() - np.cumsum(good) / good.sum()
    at = int(gain.argmax())
    values = known["weight"].to_numpy()
    return float(values[at] if at + 1 == len(values) else (values[at] + values[at + 1]) / 2)


def largest(scores: DataFrame, count: int, column: str) -> DataFrame:
    """The ``count`` rows with the largest ``column``, ties by id, without sorting them all.

    Two approximate percentiles enclose the last place; only rows between them are ranked."""
    rows = scores.count()
    if count >= rows:
        return scores
    share = 1 - count / rows
    low, high = scores.agg(F.percentile_approx(
        column, [max(0.0, share - 0.001), min(1.0, share + 0.001)], 10_000)).first()[0]
    above = scores.where(F.col(column) > high)
    between = scores.where((F.col(column) >= low) & (F.col(column) <= high))
    return above.unionByName(between.orderBy(F.col(column).desc(), "id").limit(max(0, count - above.count())))


def select_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """Per document: its id, ``log_weight``, the noisy ``score`` and whether it is ``kept``.

    ``labels`` gives 1 for good and 0 for bad documents under the same id column. A document whose
    labels disagree is bad. Texts without words (NULL, blank) have weight 0. Copies have equal
    weights but noise of their own unless they share an id. Without labels of both kinds all
    documents are kept. An empty table gives an empty result.
    """
    known = F.broadcast(written(bounded_labels(labels, id_col, label_col), "labels"))
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")) \
        .join(known, F.col("id") == F.col("labelled"), "left").select("id", "text", "good", "held_out")
    weights = written(log_weights(texts, count_features(texts)), "weights")
    chance = (F.pmod(F.xxhash64("id", F.lit(SEED)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    scores = weights.withColumn("score", F.col("weight") - F.log(-F.log(chance)))
    count = weights.where(F.col("weight") > best_cut(weights)).count()
    kept = largest(scores, count, "score").select(F.col("id").alias("kept_id")).distinct()
    return scores.join(kept, F.col("id").eqNullSafe(F.col("kept_id")), "left").select(
        F.col("id").alias(id_col), F.col("weight").alias("log_weight"), "score",
        F.col("kept_id").isNotNull().alias("kept"))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Weigh all documents under ``root`` against those labelled good, and draw the ones to keep."""
    return select_quality(read_documents(spark, root), read_table(spark, root, "labels"))
