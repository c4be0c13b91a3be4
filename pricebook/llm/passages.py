"""Removing passages that an earlier document already has.

A window of 50 words is removed from a document if a document with a smaller id has the same 50
words. Every window contains an anchor, the 20-word run with the least hash in it, and equal windows
have equal anchors. Anchors found in one document only are dropped. The words around each of the
others go to the shard of their anchor, which builds a compressed full-text index over them and
searches it for all windows of the documents that pass by.

An anchor in very many documents is spread over several shards. Each lists its different windows with
their least document, these lists are merged, and every shard looks its windows up in the merged ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.arrow import slices, whole_groups
from pricebook.llm.hashing import mixed, runs_of, word_hashes
from pricebook.llm.tables import read_documents, whole_text, written
from pricebook.llm.word_index import WordIndex

WINDOW = 50
ANCHOR = 20
REACH = WINDOW - ANCHOR
# Stretches of words that one index holds, and documents per shard of an anchor that has more.
INDEX_ROWS = 2000
# Windows that begin in one stretch at most; longer ones are cut into overlapping pieces.
PIECE = 500


def text_sha256(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of the anchors of all windows of one document."""
    if len(words) < WINDOW:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    runs = runs_of(words, ANCHOR)
    views = np.lib.stride_tricks.sliding_window_view(runs, REACH + 1)
    at = np.unique(np.arange(len(views)) + views.argmin(axis=1))
    return runs[at], at


def stretches_around(values: np.ndarray, places: np.ndarray, n_words: int) -> Iterator[tuple[int, int, int]]:
    """Anchor, start and end of the stretches that hold every window around the anchors at ``places``.

    Text that repeats itself has the same anchor every few words. Their surroundings overlap and
    become one stretch, so that each window stands in it once.
    """
    order = np.lexsort((places, values))
    values, places = values[order], places[order]
    starts, ends = np.maximum(places - REACH, 0), np.minimum(places + WINDOW, n_words)
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (starts[1:] > ends[:-1])
    last = np.append(new[1:], True)[:len(new)]
    for value, start, end in zip(values[new].tolist(), starts[new].tolist(), ends[last].tolist()):
        for at in range(start, end - WINDOW + 1, PIECE):
            yield value, at, min(end, at + PIECE + WINDOW - 1)


def summarize(docs: DataFrame) -> DataFrame:
    """Per document: ``n_words``, ``sha256`` of its words, ``words_hash`` and its anchors' hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, borders = word_hashes(part.column("text"))
            found = [np.unique(anchors(hashes[a:b])[0]).view(np.int64) for a, b in zip(borders[:-1], borders[1:])]
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(np.diff(borders)),
                pa.array([text_sha256(t.encode().split()) for t in part.column("text").to_pylist()]),
                pa.array(found, pa.list_(pa.int64()))], names=["id", "n_words", "sha256", "anchors"])

    return docs.mapInArrow(run, "id long, n_words long, sha256 string, anchors array<long>")


def surroundings(docs: DataFrame) -> DataFrame:
    """The words around each anchor in ``shared``: ``shard``, ``id``, ``start`` and 32-bit ``words``.

    ``shards`` tells over how many shards each anchor is spread. ``anchor`` is NULL if it has only one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, borders = word_hashes(part.column("text"))
            rows: dict[str, list] = {"shard": [], "anchor": [], "id": [], "start": [], "words": []}
            for id_, shared, shards, a, b in zip(*(part.column(c).to_pylist() for c in ("id", "shared", "shards")), borders[:-1], borders[1:]):
                spread = dict(zip(shared, shards))
                salt = int(mixed(np.array([id_], np.int64).view(np.uint64))[0])
                values, places = anchors(hashes[a:b])
                wanted = np.isin(values.view(np.int64), np.array(shared, np.int64))
                short = (hashes[a:b] >> np.uint64(32)).astype("<u4")
                for value, start, end in stretches_around(values[wanted].view(np.int64), places[wanted], b - a):
                    crowded = spread[value] > 1
                    rows["shard"].append(hash((value, salt % spread[value])) if crowded else value)
                    rows["anchor"].append(value if crowded else None)
                    rows["id"].append(id_)
                    rows["start"].append(start)
                    rows["words"].append(short[start:end].tobytes())
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema(
                [("shard", pa.int64()), ("anchor", pa.int64()), ("id", pa.int64()), ("start", pa.int64()), ("words", pa.binary())]))

    return docs.mapInArrow(run, "shard long, anchor long, id long, start long, words binary")


def stretches_of(rows: np.ndarray, offsets: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Neighbouring windows, given by row and offset, as stretches of words."""
    order = np.lexsort((offsets, rows))
    rows, offsets = rows[order], offsets[order]
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:] != rows[:-1]) | (offsets[1:] != offsets[:-1] + 1)
    last = np.append(first[1:], True)[:len(first)]
    return {"id": ids[rows[first]], "start": starts[rows[first]] + offsets[first],
            "end": starts[rows[last]] + offsets[last] + WINDOW}


def repeated_stretches(around: DataFrame) -> DataFrame:
    """``id``, ``start`` and ``end`` of stretches of words covered by windows of earlier documents.

    Rows of anchors with several shards are passed on with their ``words``, for ``crowded_stretches``."""
    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                        ("shard", pa.int64()), ("anchor", pa.int64()), ("words", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard", INDEX_ROWS):
            crowded = pc.is_valid(table.column("anchor"))
            for batch in table.filter(crowded).to_batches():
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(batch), f.type) if f.name == "end" else batch.column(f.name) for f in schema], schema=schema)
            table = table.filter(pc.invert(crowded))
            if not len(table):
                continue
            ids, starts = table.column("id").to_numpy(), table.column("start").to_numpy()
            parts = table.column("words").to_pylist()
            borders = np.cumsum([0] + [len(p) // 4 for p in parts])
            index = WordIndex(np.frombuffer(b"".join(parts), "<u4"), borders, ids, WINDOW)
            found = stretches_of(*index.earlier_windows(), ids, starts)
            nothing = [None] * len(found["id"])
            yield pa.RecordBatch.from_pydict(found | {"shard": nothing, "anchor": nothing, "words": nothing}, schema=schema)

    return around.repartition("shard").sortWithinPartitions("shard") \
        .mapInArrow(run, "id long, start long, end long, shard long, anchor long, words binary")


def windows_in(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and offset of every window in rows of 32-bit words."""
    hashes = [runs_of(mixed(np.frombuffer(p, "<u4").astype(np.uint64)), WINDOW).view(np.int64) for p in parts]
    sizes = [len(h) for h in hashes]
    return np.concatenate(hashes), np.repeat(np.arange(len(parts)), sizes), np.concatenate([np.arange(n) for n in sizes])


def crowded_stretches(crowded: DataFrame) -> DataFrame:
    """Like ``repeated_stretches``, for the rows of anchors with several shards."""
    def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "words"):
            windows, rows, _ = windows_in(part.column("words").to_pylist())
            table = pa.table({"window": windows} | {c: part.column(c).to_numpy()[rows] for c in ("anchor", "shard", "id")})
            least = table.group_by(["anchor", "shard", "window"]).aggregate([("id", "min"), ("id", "max")])
            yield from least.select(["anchor", "shard", "window", "id_min", "id_max"]).rename_columns(
                ["anchor", "shard", "window", "low", "high"]).to_batches()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard"):
            merged = pc.is_null(table.column("words"))
            known, table = table.filter(merged), table.filter(pc.invert(merged))
            if not len(known) or not len(table):
                continue
            windows, least = known.column("start").to_numpy(), known.column("id").to_numpy()
            order = np.lexsort((least, windows))
            windows, least = windows[order], least[order]
            for part in slices(table.to_batches(), "words"):
                ids, starts = part.column("id").to_numpy(), part.column("start").to_numpy()
                hashes, rows, offsets = windows_in(part.column("words").to_pylist())
                at = np.minimum(np.searchsorted(windows, hashes), len(windows) - 1)
                hit = (windows[at] == hashes) & (least[at] < ids[rows])
                yield pa.RecordBatch.from_pydict(stretches_of(rows[hit], offsets[hit], ids, starts))

    own = written(crowded.select("anchor", "shard", "id", "words").mapInArrow(
        owners, "anchor long, shard long, window long, low long, high long")
        .groupBy("anchor", "shard", "window").agg(F.min("low").alias("low"), F.max("high").alias("high")), "window-owners")
    least = own.groupBy("anchor", "window").agg(F.min("low").alias("least"), F.max("high").alias("most")).where("least < most")
    # A shard gets only the windows that one of its documents has after another document.
    merged = own.join(least, ["anchor", "window"]).where("least < high") \
        .select("shard", F.col("least").alias("id"), F.col("window").alias("start"), F.lit(None).cast("binary").alias("words"))
    return crowded.select("shard", "id", "start", "words").unionByName(merged) \
        .repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "id long, start long, end long")


def cut_out(docs: DataFrame) -> DataFrame:
    """The words of ``text`` outside ``stretches``: ``n_words``, ``n_removed`` and ``kept``, joined by one blank."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts, removed, kept = [], [], []
            for text, stretches in zip(part.column("text").to_pylist(), part.column("stretches").to_pylist()):
                words = text.encode().split()
                counts.append(len(words))
                if stretches:
                    change = np.zeros(len(words) + 1, np.int64)
                    for stretch in stretches:
                        change[min(stretch["start"], len(words))] += 1
                        change[min(stretch["end"], len(words))] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept"])

    return docs.mapInArrow(run, "id long, n_words long, n_removed long, kept string")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``n_words``, ``n_removed`` and ``kept``, the words that stay, joined by one blank.

    Windows are judged on the texts as given. A NULL text has no words; texts under 50 words stay whole.
    Ids should be unique; rows that repeat an id don't remove each other's words. An empty table gives
    an empty result, and other columns are ignored. A document with the same words as an earlier one
    is settled by their digest and enters no index.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    summary = written(summarize(texts), "word-summaries")
    first = written(summary.groupBy("sha256").agg(F.min("id").alias("first")), "first-copies")
    known = summary.join(first, "sha256")
    originals = known.where(F.col("id") == F.col("first")).select("id", F.explode("anchors").alias("anchor")).distinct()
    shared = originals.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count(F.lit(1)).alias("holders")) \
        .where("low < high").select("anchor", F.ceil(F.col("holders") / INDEX_ROWS).cast("long").alias("shards"))
    marked = originals.join(shared, "anchor").groupBy(F.col("id").alias("marked")) \
        .agg(F.collect_list(F.struct("anchor", "shards")).alias("shared"))
    around = surroundings(texts.join(marked, F.col("id") == F.col("marked"))
                          .select("id", "text", F.col("shared.anchor").alias("shared"), F.col("shared.shards").alias("shards")))
    found = written(repeated_stretches(around), "stretches")
    spans, crowded = found.where("words IS NULL").select("id", "start", "end"), found.where("words IS NOT NULL")
    if not crowded.isEmpty():
        spans = spans.unionByName(written(crowded_stretches(crowded), "crowded-stretches"))
    copies = known.where((F.col("id") > F.col("first")) & (F.col("n_words") >= WINDOW)) \
        .select("id", F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end"))
    stretches = spans.unionByName(copies).groupBy(F.col("id").alias("cut")) \
        .agg(F.collect_set(F.struct("start", "end")).alias("stretches"))
    return cut_out(texts.join(stretches, F.col("id") == F.col("cut"), "left").select("id", "text", "stretches")) \
        .withColumnRenamed("id", id_col)


def passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove from all documents under ``root`` the 50-word passages that earlier ones have, and give
    the digest of what stays."""
    return remove_repeated_passages(read_documents(spark, root)) \
        .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
