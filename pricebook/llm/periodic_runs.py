"""Stretches of a text that repeat one phrase over and over, as broken pages and looping generators leave.

A run is a stretch of words with smallest period q (words q apart are equal) that no neighbouring word
extends. Runs are found through squares, a phrase of q words said twice. The suffix automaton of the words
keeps, per state, where its phrases ended last. Each appended word recolours the states of all suffixes
that end there, as access does in a link-cut tree. A recoloured segment holds phrases of some lengths that
all ended last at one earlier place; if the distance to it is among these lengths, a square ends here.
Squares of one period that end at neighbouring words form a run.

The suffix links are known before the first word is recoloured, so the paths needn't be splay trees: each
heavy path of the link tree keeps its coloured segments on a stack.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.arrow import slices
from pricebook.llm.hashing import runs_of, word_hashes
from pricebook.llm.tables import whole_text

Run = tuple[int, int, int]
WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def suffix_automaton(words: Sequence) -> tuple[list[int], list[int], list[int]]:
    """Longest phrase and suffix link of every state, and the state of each prefix."""
    lengths, links, follow, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        state = len(lengths)
        lengths.append(lengths[last] + 1)
        links.append(0)
        follow.append({})
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = state
            at = links[at]
        if at >= 0:
            found = follow[at][word]
            if lengths[found] > lengths[at] + 1:
                copy = len(lengths)
                lengths.append(lengths[at] + 1)
                links.append(links[found])
                follow.append(follow[found].copy())
                links[found] = copy
                while at >= 0 and follow[at].get(word) == found:
                    follow[at][word] = copy
                    at = links[at]
                found = copy
            links[state] = found
        prefixes.append(state)
        last = state
    return lengths, links, prefixes


def heavy_paths(lengths: list[int], links: list[int]) -> list[int]:
    """The topmost state of the heavy path that each state lies on; none of them holds the root."""
    order = np.argsort(lengths, kind="stable").tolist()
    sizes, heavy = [1] * len(lengths), [-1] * len(lengths)
    for state in reversed(order[1:]):
        up = links[state]
        sizes[up] += sizes[state]
        if heavy[up] < 0 or sizes[state] > sizes[heavy[up]]:
            heavy[up] = state
    tops = list(range(len(lengths)))
    for state in order[1:]:
        if links[state] and heavy[links[state]] == state:
            tops[state] = tops[links[state]]
    return tops


def squares(words: Sequence) -> Iterator[tuple[int, int]]:
    """(end, period) of every place where a phrase that is itself no repetition is said twice in a row."""
    lengths, links, prefixes = suffix_automaton(words)
    tops = heavy_paths(lengths, links)
    # Per heavy path its segments from the deepest up: longest phrase and where it ended last.
    stacks: dict[int, list[tuple[int, int]]] = {}
    for end, state in enumerate(prefixes):
        while state:
            top = tops[state]
            reach, low = lengths[state], lengths[links[top]]
            stack = stacks.setdefault(top, [])
            while stack:
                high, earlier = stack[-1]
                if low < end - earlier <= min(high, reach):
                    yield end, end - earlier
                if high > reach:
                    break
                low = high
                stack.pop()
            stack.append((reach, end))
            state = links[top]


def runs_in(words: Sequence, least_length: int, least_repeats: int) -> list[Run]:
    """(start, length, period) of the runs of at least these sizes, by start, then period."""
    found, open_runs = [], {}
    for end, period in squares(words):
        first, last = open_runs.get(period, (end, end))
        if end > last + 1:
            found.append((first, last, period))
            first = end
        open_runs[period] = (first, end)
    found += [(first, last, period) for period, (first, last) in open_runs.items()]
    runs = ((first - 2 * period + 1, last - first + 2 * period, period) for first, last, period in found)
    return sorted((run for run in runs if run[1] >= max(least_length, least_repeats * run[2])), key=lambda r: (r[0], r[2]))


def repeated_phrase(least_length: int, least_repeats: int) -> int:
    """How many words from any place of a run on are said again one period before or after."""
    return min(max(least_length, least_repeats * period) - 2 * period + 1 for period in range(1, least_length + 1))


def stretches(hashes: np.ndarray, starts: np.ndarray, least_length: int, least_repeats: int) -> np.ndarray:
    """(start, end) of stretches of words outside of which no run can lie.

    Every phrase of a run comes again within a share of the run's length. The texts are cut where a phrase
    does not, and what is left is cut again until nothing changes.
    """
    size = repeated_phrase(least_length, least_repeats)
    phrases = runs_of(hashes, size)
    order = np.argsort(phrases, kind="stable")
    same = phrases[order[1:]] == phrases[order[:-1]]
    gap = np.where(same, np.diff(order), len(hashes))
    after, before = np.full(len(phrases), len(hashes)), np.full(len(phrases), len(hashes))
    after[order[:-1]] = before[order[1:]] = gap
    # A stretch starts as one whole text.
    bounds = np.stack([starts[:-1], starts[1:]], axis=1)
    while True:
        bounds = bounds[bounds[:, 1] - bounds[:, 0] >= least_length]
        sizes = bounds[:, 1] - bounds[:, 0]
        places = np.repeat(bounds[:, 0] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        start, end, most = np.repeat(bounds[:, 0], sizes), np.repeat(bounds[:, 1], sizes), np.repeat(sizes // least_repeats, sizes)
        whole = places + size <= end
        places, start, end, most = places[whole], start[whole], end[whole], most[whole]
        again = (after[places] <= most) & (places + after[places] + size <= end) | \
            (before[places] <= most) & (places - before[places] >= start)
        places, start = places[again], start[again]
        fresh = np.flatnonzero(np.r_[True, (np.diff(places) != 1) | (np.diff(start) != 0)][:len(places)])
        cut = np.stack([places[fresh], places[np.r_[fresh[1:], len(places)][:len(fresh)] - 1] + size], axis=1)
        if len(cut) == len(bounds) and (cut == bounds).all():
            return cut
        bounds = cut


def text_runs(texts: pa.Array, least_length: int, least_repeats: int) -> dict[int, tuple[list[bytes], list[Run]]]:
    """The words and runs of the texts that have stretches to search, by their place among ``texts``."""
    hashes, starts = word_hashes(texts)
    found: dict[int, tuple[list[bytes], list[Run]]] = {}
    for start, end in stretches(hashes, starts, least_length, least_repeats).tolist():
        at = int(np.searchsorted(starts, start, side="right")) - 1
        words, runs = found.setdefault(at, (WORDS.findall(texts[at].as_py().encode()), []))
        first = start - int(starts[at])
        runs += [(first + s, length, period) for s, length, period in
                 runs_in(words[first:first + end - start], least_length, least_repeats)]
    return found


def collapsed(text: str, runs: list[Run]) -> str:
    """The text with only the first period of every run, and the blanks behind dropped words gone too."""
    data = text.encode()
    borders = [word.start() for word in WORDS.finditer(data)] + [len(data)]
    dropped = np.zeros(len(borders) + 1, bool)
    for start, length, period in runs:
        dropped[start + period + 1:start + length + 1] = True
    edges = np.flatnonzero(dropped[1:] != dropped[:-1]).tolist()
    kept = [data[a:b] for a, b in zip([0, *(borders[e] for e in edges[1::2])], [borders[e] for e in edges[::2]] + [len(data)])]
    return b"".join(kept).decode()


def collapse_runs(docs: DataFrame, least_length: int = 6, least_repeats: int = 4, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per document its id, the ``runs`` (start, length, period) in words from 0 that have at least
    ``least_length`` words and ``least_repeats`` periods (2 or more), and ``text`` with each run cut to its
    first period.

    Words are parts between ASCII blanks, compared exactly. Texts without runs stay as they are, NULL
    included. Runs are ordered by start, then period. Rows that repeat an id are each answered. Other
    columns are ignored, and an empty table gives no rows. A text's repetitive stretches take about 1 KB of
    a task's memory a word; all else is handled in slices.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text")
            found = {at: runs for at, (_, runs) in text_runs(texts.fill_null(""), least_length, least_repeats).items() if runs}
            runs = [[dict(zip(("start", "length", "period"), r)) for r in found.get(at, [])] for at in range(len(texts))]
            if found:
                texts = pa.array([collapsed(text, found[at]) if at in found else text
                                  for at, text in enumerate(texts.to_pylist())], texts.type)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(runs, kind), texts], names=[id_col, "runs", "text"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind_of_id = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind_of_id}, runs array<struct<start:long,length:long,period:long>>, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Describe each document's runs and what is left of its text.

    Per ``doc_id``: ``n_runs``, the longest run's ``start``, ``length``, ``period`` and ``exponent_milli``,
    and hashes of all runs and of the words kept.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    words = F.trim(F.regexp_replace(whole_text(), r"[\x20\x09-\x0D]+", " "))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2(words, 256).alias("collapsed_sha256"))
