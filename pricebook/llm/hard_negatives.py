"""Hard negatives for contrastive training: rows of another label that score close to a positive.

For every anchor the best rows of its own label are its positives, and each positive asks for the best
rows of other labels whose score lies between two shares of its own score. The upper limits of an
anchor's positives cut the scores into disjoint slots. Tasks keep only the best rows of every slot, and
the slots from a positive's own downwards are merged to answer it, so overlapping windows share one pass.

Anchors are written to shared storage, and every task reads them block by block beside its own rows.
Neither side is ever held whole, and a lost task only reads them again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.llm.tables import open_store, written
from pricebook.operators.ranking import rank_within

# A task scores this many anchors at a time against as many rows as hold about this many components.
ANCHORS = 128
COMPONENTS = 4_000_000
# Squared lengths below this keep every score, also times 100, within 64 bits.
MOST_SQUARED = 2.0 ** 54

FOUND = "anchor long, slot int, score long, other long"


def scaled(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """One row of whole numbers per vector; short vectors are filled with 0."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    whole = np.zeros((len(sizes), int(sizes.max(initial=0))))
    whole[np.arange(whole.shape[1]) < sizes[:, None]] = np.floor(scale * vectors.flatten().to_numpy().astype(np.float64))
    return whole


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors and rows as 64-bit integers."""
    width = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :width], rows[:, :width]
    if width * np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) < 2.0 ** 53:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def best(found: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, equal ones by smaller id."""
    places = np.arange(len(found))
    if len(found) > count:
        places = np.flatnonzero(found >= np.partition(found, -count)[-count])
    return places[np.lexsort((ids[places], -found[places]))[:count]]


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables of about ``COMPONENTS`` components."""
    waiting, held = [], 0
    for batch in batches:
        width = max(1, len(batch.column("vector").flatten()) // max(1, batch.num_rows))
        for at in range(0, batch.num_rows, max(1, COMPONENTS // width)):
            waiting.append(batch.slice(at, max(1, COMPONENTS // width)))
            held += waiting[-1].num_rows * width
            if held >= COMPONENTS:
                yield pa.Table.from_batches(waiting)
                waiting, held = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def anchor_blocks(files: list[str]) -> Iterator[pa.RecordBatch]:
    """The stored anchors in blocks."""
    for file in files:
        store, path = open_store(file)
        with store.open_input_file(path) as source:
            yield from pq.ParquetFile(source).iter_batches(ANCHORS)


def search(rows: DataFrame, anchors: DataFrame, same_label: bool, count: int, scale: int) -> DataFrame:
    """Per anchor and slot, the ``count`` best rows of each chunk of ``rows``.

    ``anchors`` has the descending upper limits of its slots in ``limits`` and the lowest score of
    use in ``lowest``. Slot n holds the scores above limit n + 1 and up to limit n, from 0.
    """
    files = anchors.inputFiles()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            ids, labels = chunk.column("id").to_numpy(), chunk.column("label").to_numpy()
            vectors = scaled(chunk.column("vector").combine_chunks(), scale)
            for block in anchor_blocks(files):
                table = scores(scaled(block.column("vector"), scale), vectors)
                asked = block.drop_columns(["vector"]).to_pylist()
                out = []
                for own, anchor in zip(table, asked):
                    limits = anchor["limits"]
                    fits = (labels == anchor["label"]) & (ids != anchor["id"]) if same_label else labels != anchor["label"]
                    places = np.flatnonzero(fits & (own >= anchor["lowest"]) & (own <= limits[0]))
                    slots = len(limits) - 1 - np.searchsorted(limits[::-1], own[places])
                    for slot in np.unique(slots).tolist():
                        inside = places[slots == slot]
                        top = inside[best(own[inside], ids[inside], count)]
                        out.append((np.full(len(top), anchor["id"]), np.full(len(top), slot, np.int32), own[top], ids[top]))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                     names=["anchor", "slot", "score", "other"])

    found = rows.mapInArrow(run, FOUND)
    ranked = rank_within(found, ["anchor", "slot"], [F.col("score").desc(), F.col("other")])
    return ranked.where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", positives: int = 5, negatives: int = 10, low: int = 30,
                        high: int = 90, scale: int = 256) -> DataFrame:
    """Per anchor and positive, the best ``negatives`` rows of other labels in the positive's window.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``,
    ``negative_score``. A score is the inner product of two vectors whose components x became
    floor(scale * x); higher scores come first, equal ones by smaller id. Anchors are the rows where
    ``is_anchor`` holds. An anchor's positives are its ``positives`` best other rows of the same label,
    and a negative's score lies between ``low`` and ``high`` percent of the positive's. A positive with
    a score below 0 has an empty window.

    Rows with a NULL id, label, vector or component, or with an infinite or NaN one, take no part, nor do
    vectors of a scaled squared length of 2**54 or more. Of vectors of different lengths the shorter one
    counts as filled with 0. Of anchors that repeat an id one is used; other repeated rows all count.
    An empty table gives no rows, and other columns of ``vectors`` are ignored.
    """
    squared = F.aggregate(vector_col, F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * scale, F.lit(2)))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (squared < MOST_SQUARED))
    columns = [F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
               F.col(vector_col).alias("vector")]
    rows = usable.select(*columns)
    anchors = usable.where(is_anchor).select(*columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")) \
        .select("id", "row.*")
    whole_range = [F.array(F.lit(2 ** 62)).alias("limits"), F.lit(-2 ** 62).alias("lowest")]
    asked = written(anchors.select("*", *whole_range), "anchors")

    best_rows = F.array_sort(F.collect_list(F.struct("rank", "other", "score")))
    chosen = search(rows, asked, True, positives, scale).where("score >= 0").groupBy(F.col("anchor").alias("id")) \
        .agg(best_rows.alias("positives"))
    limited = asked.select("id", "label", "vector").join(chosen, "id").select(
        "*", F.expr(f"transform(positives, p -> p.score * {high} div 100)").alias("limits"),
        F.expr(f"array_min(transform(positives, p -> (p.score * {low} + 99) div 100))").alias("lowest"))
    windows = written(limited, "windows")

    order = F.struct((-F.col("score")).alias("down"), "other", "slot", "score")
    slots = search(rows, windows, False, negatives, scale).groupBy(F.col("anchor").alias("id")) \
        .agg(F.array_sort(F.collect_list(order)).alias("found"))
    asking = windows.join(slots, "id").select("id", "found", F.posexplode("positives").alias("slot", "positive"))
    merged = F.slice(F.filter("found", lambda n: n.slot >= F.col("slot")), 1, negatives)
    inside = F.filter(merged, lambda n: n.score * 100 >= F.col("positive.score") * low)
    return asking.select("id", "positive", F.posexplode(inside).alias("place", "negative")).select(
        F.col("id").alias("anchor_id"), F.col("positive.other").alias("positive_id"), (F.col("place") + 1).alias("rank"),
        F.col("negative.other").alias("negative_id"), F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"))
