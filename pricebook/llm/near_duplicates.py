"""Documents whose word 5-grams overlap: an n-gram Jaccard join over a forest of minimum hashes.

Each document stands in several prefix trees, in each under a row of minimum hashes of its own. Documents
meet if their rows begin alike in some tree. The longer the shared beginning, the fewer strangers meet, so
whole rows are shortened only until a pair right at the threshold meets with the wanted probability. That
follows from the threshold and the number of trees, whatever the documents are. Who shares a longer prefix
also shares each shorter one, so only the length settled on is joined.

Documents that meet are compared by all their minimum hashes, those that look alike are brought
together, and their 5-gram sets are compared exactly.

Documents with equal 5-gram sets are compared once. No pairs are listed: a task that holds a group
counts each member's partners and passes on who belongs together. Large groups are cut into blocks,
and every two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.arrow import slices, whole_groups
from pricebook.llm.components import components
from pricebook.llm.hashing import BLANKS, mixed, runs_of, word_hashes
from pricebook.llm.tables import read_documents, whole_text, written

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 18
LONGEST_PREFIX = 8
# Share of the pairs right at the threshold that have to meet; more similar ones meet more often.
RECALL = 0.998
# Standard deviations by which the estimate from minimum hashes may fall short of the threshold.
MARGIN = 4
# Documents per block of a large group: under one prefix, and for the exact comparison.
PREFIX_BLOCK = 4096
EXACT_BLOCK = 512


def expected_length(threshold: float, recall: float = RECALL) -> int:
    """The longest prefix at which a pair at the threshold is expected to meet often enough."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - threshold ** length) ** TREES < recall:
        length -= 1
    return length


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different 5-gram hashes of each text, ascending, and where each text's begin.

    A text of one to four words has one shingle, all its words; a text without words has none."""
    words, borders = word_hashes(texts, BLANKS)
    counts = np.diff(borders)
    runs = runs_of(words, SHINGLE_WORDS)
    rows = np.repeat(np.arange(len(texts)), counts)[:len(runs)]
    inside = np.arange(len(runs)) + SHINGLE_WORDS <= borders[rows + 1]
    values, rows = runs[inside], rows[inside]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        whole = np.array([runs_of(words[borders[r]:borders[r + 1]], int(counts[r]))[0] for r in short.tolist()], np.uint64)
        values, rows = np.concatenate([values, whole]), np.concatenate([rows, short])
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    values, rows = values[new], rows[new]
    return values, np.searchsorted(rows, np.arange(len(texts) + 1))


def signatures(docs: DataFrame) -> DataFrame:
    """``id``, ``digest`` of the shingle set and ``hashes``, the last byte of every minimum hash, tree by
    tree. Texts without words are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = mixed(np.arange(1, 1 + TREES * LONGEST_PREFIX, dtype=np.uint64)) | np.uint64(1)
        for part in slices(batches):
            values, borders = shingle_sets(part.column("text"))
            filled = np.flatnonzero(np.diff(borders))
            if not len(filled):
                continue
            starts = borders[:-1][filled]
            least = np.empty((len(filled), len(keys)), np.uint8)
            for k, key in enumerate(keys):
                least[:, k] = np.minimum.reduceat((((values ^ (key >> np.uint64(7))) * key) >> np.uint64(32)).astype(np.uint32), starts)
            digest = [np.add.reduceat(mixed(values ^ key), starts).astype("<u8") for key in keys[:2]]
            yield pa.RecordBatch.from_arrays([
                part.column("id").take(pa.array(filled)),
                pa.array([a + b for a, b in zip(*([d.tobytes()[i:i + 8] for i in range(0, 8 * len(filled), 8)] for d in digest))], pa.binary()),
                pa.array([row.tobytes() for row in least], pa.binary()),
            ], names=["id", "digest", "hashes"])

    return docs.mapInArrow(run, "id long, digest binary, hashes binary")


def in_blocks(members: DataFrame, group: list[str], size: Column, block: int) -> DataFrame:
    """``members`` once for every pair of blocks they take part in, with the pair's ``cell`` and the
    member's ``own`` block (-1 where a block meets itself).

    A group of up to ``block`` members is one cell. A larger one of n blocks repeats each member n
    times, and any two members meet in exactly one cell."""
    blocks = F.ceil(size / block).cast("int")
    placed = members.withColumn("own", F.pmod(F.xxhash64("rep"), blocks).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    cell = F.xxhash64(*group, F.least("own", "other"), F.greatest("own", "other"))
    return placed.withColumn("cell", cell) \
        .withColumn("own", F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own"))) \
        .drop("other", *group)


def alike_by_hashes(cells: DataFrame, least: float) -> DataFrame:
    """Links ``a``-``b`` that connect all members of a cell whose minimum hashes agree in a share of
    ``least`` or more; at most one link per member."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            cell, rep, own = (table.column(c).to_numpy() for c in ("cell", "rep", "own"))
            hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint8).reshape(len(rep), -1)
            needed = least * hashes.shape[1]
            at = np.arange(len(rep))
            place = at.copy()
            found: list[tuple[int, int]] = []

            def top(x: int) -> int:
                while place[x] != x:
                    place[x] = place[place[x]]
                    x = place[x]
                return x

            step = 1
            first = at[:-1]
            while len(first):
                first = first[first + step < len(rep)]
                first = first[cell[first] == cell[first + step]]
                open_ = first[((own[first] < 0) | (own[first] != own[first + step])) & (place[first] != place[first + step])]
                same = np.empty(len(open_), bool)
                for start in range(0, len(open_), 65_536):
                    part = open_[start:start + 65_536]
                    same[start:start + len(part)] = np.count_nonzero(hashes[part] == hashes[part + step], axis=1) >= needed
                for a in open_[same].tolist():
                    x, y = top(a), top(a + step)
                    if x != y:
                        place[max(x, y)] = min(x, y)
                        found.append((a, a + step))
                while (place != place[place]).any():
                    place = place[place]
                step += 1
            if found:
                a, b = np.array(found).T
                yield pa.RecordBatch.from_pydict({"a": rep[a], "b": rep[b]})

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def count_partners(cells: DataFrame, threshold: float) -> DataFrame:
    """Per member of a cell: ``partners``, the documents whose Jaccard similarity to it reaches the
    threshold, and ``with``, one member of the cell it is connected to (itself if there is none)."""
    def compared(sets: list[np.ndarray], copies: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count[column] > 1
        owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(column.max(initial=-1)) + 1, 8192):
            part = (column >= start) & (column < start + 8192)
            table = np.zeros((len(sets), min(8192, int(column.max()) + 1 - start)), np.float32)
            table[owner[part], column[part] - start] = 1
            common += table @ table.T
        linked = common + 1e-6 >= threshold * (sizes[:, None] + sizes - common)
        linked &= (own[:, None] != own) | (own[:, None] < 0)
        np.fill_diagonal(linked, False)
        places, before = np.arange(len(sets)), None
        while before is None or (before != places).any():
            before = places
            places = np.minimum(places, np.where(linked, places, len(sets)).min(axis=1))
        return linked @ copies, places

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            sets: list[np.ndarray] = []
            for part in slices(table.combine_chunks().to_batches()):
                values, borders = shingle_sets(part.column("text"))
                sets += [values[a:b] for a, b in zip(borders[:-1], borders[1:])]
            cell, rep, own, copies = (table.column(c).to_numpy() for c in ("cell", "rep", "own", "copies"))
            starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
            partners, together = np.zeros(len(rep), np.int64), rep.copy()
            for a, b in zip(starts, np.r_[starts[1:], len(rep)]):
                if b - a > 1:
                    partners[a:b], places = compared(sets[a:b], copies[a:b], own[a:b])
                    together[a:b] = rep[a:b][places]
            yield pa.RecordBatch.from_pydict({"rep": rep, "with": together, "partners": partners})

    return cells.repartition("cell").sortWithinPartitions("cell") \
        .mapInArrow(run, "rep long, with long, partners long")


def find_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Per document: its id, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose sets of word 5-grams have a Jaccard similarity of at
    least ``threshold``, copies included. Documents connected by such links share a class, named
    after its smallest id. A text without words (NULL, blank) is alone in its class. Ids should be
    unique; rows that repeat an id count as copies. An empty table gives an empty result, and other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    signed = written(signatures(texts), "signatures")
    reps = written(signed.groupBy("digest").agg(
        F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"),
        F.first("hashes").alias("hashes")), "representatives")

    # Who shares a prefix in some tree, and how many do.
    length = expected_length(threshold)
    places = reps.select("rep", F.explode(F.array(*[
        F.xxhash64(F.lit(tree), F.substring("hashes", 1 + tree * LONGEST_PREFIX, length)) for tree in range(TREES)])).alias("prefix"))
    crowded = places.groupBy("prefix").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = places.join(crowded, "prefix").join(reps.select("rep", "hashes"), "rep")
    spread = (threshold * (1 - threshold) / (TREES * LONGEST_PREFIX)) ** 0.5
    links = alike_by_hashes(in_blocks(met, ["prefix"], F.col("members"), PREFIX_BLOCK)
                            .select("cell", "rep", "own", "hashes"), threshold - MARGIN * spread)
    groups = written(components(links), "groups")

    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    grouped = groups.join(sizes, "component").join(reps.select(F.col("rep").alias("node"), "copies"), "node") \
        .withColumnRenamed("node", "rep")
    cells = in_blocks(texts.join(grouped, F.col("id") == F.col("rep")).drop("id"), ["component"],
                      F.col("members"), EXACT_BLOCK)
    counted = written(count_partners(cells.select("cell", "rep", "own", "copies", "text"), threshold), "partners")
    partners = counted.groupBy("rep").agg(F.sum("partners").alias("partners"))
    classes = components(counted.select(F.col("rep").alias("a"), F.col("with").alias("b")))

    placed = reps.select("rep", "digest", "copies").join(partners, "rep", "left") \
        .join(classes.withColumnRenamed("node", "rep"), "rep", "left") \
        .withColumn("component", F.coalesce("component", "rep"))
    names = placed.groupBy("component").agg(F.min("rep").alias("class_id"))
    answers = placed.join(names, "component").select(
        "digest", "class_id", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = signed.select("id", "digest").join(answers, "digest").select(F.col("id").alias("known"), "class_id", "n_links").distinct()
    return texts.select("id").join(known, F.col("id") == F.col("known"), "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Classes of near-duplicates and the number of links of all documents under ``root``."""
    return find_near_duplicates(read_documents(spark, root))
