"""Helpers for steps that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 2_000_000


def slices(batches: Iterable[pa.RecordBatch], text_col: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of a few megabytes of text; one long text is one slice."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(text_col)
        ends = np.cumsum(pc.fill_null(pc.binary_length(sizes), 0))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int = 10_000) -> Iterator[pa.Table]:
    """The rows in tables that hold only whole groups of the integer column ``key``, by which the
    rows are sorted. A table has about ``rows`` rows, or as many as its largest group."""
    waiting: list[pa.RecordBatch] = []
    for batch in (b.slice(at, rows) for b in batches for at in range(0, b.num_rows, rows)):
        keys = batch.column(key).to_numpy()
        if waiting and waiting[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        others = np.flatnonzero(keys != keys[-1])
        cut = int(others[-1]) + 1 if len(others) else 0
        if cut:
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)


def list_array(parts: Sequence[bytes], kind: pa.DataType, width: int) -> pa.Array:
    """A list column from one run of little-endian values per row."""
    ends = np.cumsum([0] + [len(p) // width for p in parts], dtype=np.int32)
    values = pa.Array.from_buffers(kind, int(ends[-1]), [None, pa.py_buffer(b"".join(parts))])
    return pa.ListArray.from_arrays(pa.array(ends), values)


class Remembered:
    """A bounded memory from short strings to their encoded ids, filled in bulk.

    Words repeat, so most of a text is looked up. When the memory is full it becomes the old one
    and a new one starts; strings found in the old one move over. So frequent words stay, rare ones
    go, and a worker's use is bounded whatever passes through it.
    """

    def __init__(self, encode: Callable[[list], Sequence[bytes]], most: int = 250_000):
        self.encode = encode
        self.most = most
        self.known: dict = {}
        self.old: dict = {}

    def lookup(self, texts: Sequence[Sequence]) -> list[bytes]:
        """For each text, given as a list of its pieces, the ids of all its pieces in a row."""
        needed = set().union(*texts)
        if len(self.known) > self.most:
            self.known, self.old = {}, self.known
        missing = needed.difference(self.known)
        new = list(missing.difference(self.old))
        self.known.update((piece, self.old[piece]) for piece in missing.intersection(self.old))
        if new:
            self.known.update(zip(new, self.encode(new)))
        find = self.known.__getitem__
        return [b"".join(map(find, pieces)) for pieces in texts]
