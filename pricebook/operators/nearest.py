"""The rows whose weighted terms are most alike, by cosine, without comparing every pair term by term.

Terms fall into a few columns by their hash, and a row's weights add up there. As no weight is negative, the
product of two such short rows is never below their cosine. So one matrix product rules out nearly all pairs,
and only those that may still be among a row's nearest are compared exactly.

Each task holds a few thousand rows and reads the stored table beside them block by block, so that neither
side is ever held whole and nothing but the result leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.tables import open_store, written

COLUMNS = 128
# Rows that a task holds, and rows that it reads at a time.
ROWS, BLOCK = 4096, 2048
# Until a row has its first neighbours every pair counts, so the first rows are read in small pieces.
FIRST = 64
# Cosines are rounded to this many steps, and the matrix product is off by less than the slack.
STEPS, SLACK = 10 ** 6, 1e-5


class Vectors(NamedTuple):
    ids: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray  # of each row's terms, with the end of the last
    terms: np.ndarray
    weights: np.ndarray
    short: np.ndarray

    def part(self, start: int, stop: int) -> Vectors:
        inside = slice(self.starts[start], self.starts[stop])
        return Vectors(self.ids[start:stop], self.lengths[start:stop], self.starts[start:stop + 1] - self.starts[start],
                       self.terms[inside], self.weights[inside], self.short[start:stop])


def unpacked(rows: pa.Table | pa.RecordBatch) -> Vectors:
    columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in (rows["terms"], rows["weights"])]
    terms, weights = (c.flatten().to_numpy() for c in columns)
    sizes, lengths = pc.list_value_length(columns[0]).to_numpy(), rows["length"].to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    short = np.bincount(row * COLUMNS + terms % COLUMNS, weights / lengths[row], len(sizes) * COLUMNS)
    ids = np.array(rows["id"].to_pylist(), object)
    return Vectors(ids, lengths, np.append(0, np.cumsum(sizes)), terms, weights, short.reshape(-1, COLUMNS).astype(np.float32))


def numbered(rows: Vectors, known: np.ndarray) -> Vectors:
    """The rows with places in ``known`` for terms; all other terms get the number behind the last."""
    place = np.minimum(np.searchsorted(known, rows.terms), len(known) - 1)
    return rows._replace(terms=np.where(known[place] == rows.terms, place, len(known)))


class Table(NamedTuple):
    """Numbered rows with their weights spread out; the first column is for terms that none of them has."""
    rows: Vectors
    column: np.ndarray  # of each term number
    weights: np.ndarray


def spread_out(rows: Vectors, terms: int) -> Table:
    here, place = np.unique(rows.terms, return_inverse=True)
    column = np.zeros(terms + 1, np.int64)
    column[here] = np.arange(1, len(here) + 1)
    weights = np.zeros((len(rows.ids), len(here) + 1))
    weights[np.repeat(np.arange(len(rows.ids)), np.diff(rows.starts)), place + 1] = rows.weights
    return Table(rows, column, weights)


def cosines(own: Table, i: np.ndarray, other: Vectors, j: np.ndarray) -> np.ndarray:
    """Rounded cosines of the pairs (i, j), summed in the order of the terms, so that both sides agree."""
    sizes = np.diff(other.starts)[j]
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1]) + np.repeat(other.starts[j] - ends + sizes, sizes)
    cell = np.repeat(i * own.weights.shape[1], sizes) + own.column[other.terms][at]
    total = np.bincount(np.repeat(np.arange(len(j)), sizes), own.weights.ravel()[cell] * other.weights[at], len(j))
    return np.floor(total / (own.rows.lengths[i] * other.lengths[j]) * STEPS + 0.5) / STEPS


def improve(own: Table, best: np.ndarray, names: np.ndarray, other: Vectors) -> None:
    """Bring the nearest rows so far, ``best`` cosines and ``names``, up to date with ``other``.

    Rows come in the order of their ids, so a later one never replaces an equal one."""
    last = best[:, -1]
    needed = np.where(last < 1, np.maximum(last - SLACK, 0.4 / STEPS), np.inf).astype(np.float32)
    i, j = np.divmod(np.flatnonzero(own.rows.short @ other.short.T >= needed[:, None]), len(other.ids))
    different = own.rows.ids[i] != other.ids[j]
    i, j = i[different], j[different]
    if not len(i):
        return
    found = cosines(own, i, other, j)
    better = found > last[i]
    i, j, found = i[better], j[better], found[better]
    rows, k = np.unique(i), best.shape[1]
    row = np.append(np.repeat(rows, k), i)
    cosine, name = np.append(best[rows], found), np.append(names[rows], other.ids[j])
    order = np.lexsort((-cosine, row))
    top = order[np.searchsorted(row[order], rows)[:, None] + np.arange(k)]
    best[rows], names[rows] = cosine[top], name[top]


def pieces(files: list[str]) -> Iterator[Vectors]:
    """The stored rows in pieces, each at most as large as all before it."""
    seen = 0
    for file in files:
        store, path = open_store(file)
        with store.open_input_file(path) as source:
            for batch in pq.ParquetFile(source).iter_batches(BLOCK):
                block, start = unpacked(batch), 0
                while start < batch.num_rows:
                    stop = min(batch.num_rows, start + max(FIRST, seen))
                    yield block.part(start, stop)
                    seen, start = seen + stop - start, stop


def search(rows: pa.Table, files: list[str], k: int, at_once: int) -> pa.RecordBatch:
    """The ``k`` nearest stored rows of each of the ``rows`` of one task."""
    whole = unpacked(rows)
    known = np.unique(whole.terms)
    whole = numbered(whole, known)
    own = [spread_out(whole.part(at, min(at + at_once, rows.num_rows)), len(known)) for at in range(0, rows.num_rows, at_once)]
    best, names = np.zeros((rows.num_rows, k)), np.full((rows.num_rows, k), None, object)
    for other in pieces(files):
        other = numbered(other, known)
        for n, part in enumerate(own):
            inside = slice(n * at_once, (n + 1) * at_once)
            improve(part, best[inside], names[inside], other)
    row, rank = np.nonzero(best)
    return pa.RecordBatch.from_arrays([
        pa.array(whole.ids[row], pa.string()), pa.array(rank + 1, pa.int32()), pa.array(names[row, rank], pa.string()),
        pa.array(best[row, rank])], names=["id", "rank", "other", "cosine"])


def nearest_rows(vectors: DataFrame, k: int, at_once: int = 128) -> DataFrame:
    """Per row its ``k`` nearest other rows by cosine, rounded to 6 decimals and above 0, equal ones by id.

    ``vectors`` has a text ``id`` that never repeats, ascending ``terms`` as 64-bit numbers, their ``weights``, none of
    them negative, and the ``length`` above 0. A task compares ``at_once`` of its rows at a time, which bounds its memory.
    """
    stored = written(vectors.select("id", "length", "terms", "weights").orderBy("id"), "vectors")
    files = sorted(stored.inputFiles())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            yield search(pa.Table.from_batches(held), files, k, max(1, at_once))

    tasks = -(-stored.count() // ROWS)
    return stored.repartition(max(1, tasks)).mapInArrow(run, "id string, rank int, other string, cosine double")
