"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is a row of symbols, at first its characters. An agenda holds all adjacent pairs that form
a piece of the vocabulary; the pair with the highest score, the leftmost among equals, is merged,
and its new neighbours enter the agenda, until none is left. Symbols outside the vocabulary become
byte pieces.

No piece mixes letters with other characters, so texts are cut there and each word is encoded
once per worker. Short words share one vectorised agenda; long ones get a heap. Every word's ids are
checked against the sentencepiece library, batch by batch.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.arrow import Remembered, list_array, slices
from pricebook.llm.tables import read_documents, whole_text

BLANK = "▁"
# Words up to this length share the vectorised agenda.
SHORT = 24
NO_PAIR = np.iinfo(np.int32).max

# A run of letters or of other characters, each with the blanks before it, or a line break. No
# piece reaches across their borders, which the encoder makes sure of.
WORDS = re.compile(r" *[^\W\d_²]+| *(?:[^\w \n]|[\d_²])+|\n| +")


class PieceEncoder:
    """Encodes words with the vocabulary of a serialized sentencepiece model of BPE type."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        ids = range(size)
        names = self.library.id_to_piece(list(ids))
        plain = [i for i in ids if not (self.library.is_control(i) or self.library.is_byte(i)
                                        or self.library.is_unknown(i))]
        self.piece_id = {names[i]: i for i in plain}
        self.byte_id = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if torn := [names[i] for i in plain if len(WORDS.findall(names[i].replace(BLANK, " "))) > 1]:
            raise ValueError(f"pieces reach across words: {torn[:5]}")
        # Symbols: pieces by id, then the single characters that occur only inside pieces.
        self.symbol = dict(self.piece_id)
        for name in sorted({c for i in plain for c in names[i]} - self.symbol.keys()):
            self.symbol[name] = size + len(self.symbol)
        self.width = max(self.symbol.values()) + 2
        order = sorted(plain, key=lambda i: -self.library.get_score(i))
        # Equal scores share a rank, so that the leftmost pair wins among them.
        ranks, last, rank = {}, None, -1
        for i in order:
            score = self.library.get_score(i)
            rank += score != last
            ranks[i], last = rank, score
        pairs = {}
        for i in plain:
            for cut in range(1, len(names[i])):
                left, right = self.symbol.get(names[i][:cut]), self.symbol.get(names[i][cut:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = (ranks[i], i)
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k][0] for k in self.pair_keys.tolist()], dtype=np.int32)
        self.pair_ids = np.array([pairs[k][1] for k in self.pair_keys.tolist()], dtype=np.int32)

    def _bytes_of(self, char: str) -> list[int]:
        return [self.byte_id[b] for b in char.encode()]

    def encode_long(self, word: str) -> list[int]:
        """The ids of one word, by a heap of pairs over a linked row of symbols."""
        unknown = self.width - 1
        symbols = [self.symbol.get(c, unknown) for c in word]
        left = list(range(-1, len(word) - 1))
        right = list(range(1, len(word))) + [-1]
        agenda: list[tuple[int, int, int, int, int]] = []

        def propose(a: int, b: int) -> None:
            if a >= 0 and b >= 0:
                found = self.pairs.get(symbols[a] * self.width + symbols[b])
                if found:
                    heapq.heappush(agenda, (found[0], a, b, symbols[a], symbols[b]))

        for at in range(len(word) - 1):
            propose(at, at + 1)
        while agenda:
            _, a, b, was_a, was_b = heapq.heappop(agenda)
            if symbols[a] != was_a or symbols[b] != was_b or right[a] != b:
                continue
            symbols[a] = self.pairs[was_a * self.width + was_b][1]
            symbols[b] = -1
            right[a] = right[b]
            if right[b] >= 0:
                left[right[b]] = a
            propose(left[a], a)
            propose(a, right[a])
        ids: list[int] = []
        at = 0
        while at >= 0 and word:
            known = symbols[at] in self._final
            ids += [symbols[at]] if known else self._bytes_of(word[at])
            at = right[at]
        return ids

    @property
    def _final(self) -> range:
        return range(self.library.get_piece_size())

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair; ``NO_PAIR`` where the two don't form a piece."""
        keys = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = (self.pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_ranks[at], NO_PAIR), self.pair_ids[at]

    def encode_short(self, words: list[str]) -> list[bytes]:
        """The ids of many words of at most ``SHORT`` characters, as 32-bit runs.

        Each round takes the top of every word's agenda at once: words don't touch, so this is
        the order in which each would be merged alone.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(lengths.max(initial=1))
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        inside = np.arange(width) < lengths[:, None]
        slots = np.flatnonzero(inside)
        distinct, where = np.unique(points, return_inverse=True)
        known = np.array([self.symbol.get(chr(c), self.width - 1) for c in distinct.tolist()], np.int32)
        # One slot per character, words below each other; the slot past the end stands for "none".
        none = inside.size
        symbols, merged = np.full(none + 1, -1, np.int32), np.zeros(none + 1, np.int32)
        symbols[slots] = known[where]
        following, before = np.full(none + 1, none), np.full(none + 1, none)
        joined = np.flatnonzero(inside[:, 1:].ravel())
        joined = joined + joined // max(width - 1, 1)
        following[joined], before[joined + 1] = joined + 1, joined
        ranks = np.full(none + 1, NO_PAIR, np.int32)
        ranks[joined], merged[joined] = self._ranks(symbols[joined], symbols[joined + 1])
        agendas = ranks[:none].reshape(inside.shape)
        rows = np.arange(len(words))
        while len(rows):
            at = rows * width + agendas[rows].argmin(axis=1)
            live = ranks[at] != NO_PAIR
            rows, at = rows[live], at[live]
            gone = following[at]
            after, left = following[gone], before[at]
            new = merged[at]
            symbols[at], symbols[gone], ranks[gone] = new, -1, NO_PAIR
            following[at], before[after] = after, at
            pairs = self._ranks(np.concatenate([new, symbols[left]]), np.concatenate([symbols[after], new]))
            changed = np.concatenate([at, left])
            ranks[changed], merged[changed] = pairs
        first_char = np.zeros(none, np.uint32)
        first_char[slots] = points
        return self._runs(symbols[:none].reshape(inside.shape), first_char.reshape(inside.shape))

    def _runs(self, symbols: np.ndarray, first_char: np.ndarray) -> list[bytes]:
        present = symbols >= 0
        outside = present & (symbols >= self.library.get_piece_size())
        ends = np.cumsum(present.sum(axis=1))
        flat = symbols[present].astype("<i4").tobytes()
        runs = [flat[4 * a:4 * b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        for row in np.flatnonzero(outside.any(axis=1)).tolist():
            ids: list[int] = []
            for symbol, char in zip(symbols[row][present[row]].tolist(), first_char[row][present[row]].tolist()):
                ids += [symbol] if symbol < self.library.get_piece_size() else self._bytes_of(chr(char))
            runs[row] = np.array(ids, "<i4").tobytes()
        return runs

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, checked against the library; raises where the two differ."""
        words = [w.replace(" ", BLANK) for w in words]
        runs: list[bytes] = [b""] * len(words)
        short = sorted((i for i, w in enumerate(words) if len(w) <= SHORT), key=lambda i: len(words[i]))
        for start in range(0, len(short), 4096):
            part = short[start:start + 4096]
            for i, run in zip(part, self.encode_short([words[i] for i in part])):
                runs[i] = run
        for i, word in enumerate(words):
            if len(word) > SHORT:
                runs[i] = np.array(self.encode_long(word), "<i4").tobytes()
        self.check(words, runs)
        return runs

    def check(self, words: list[str], runs: list[bytes]) -> None:
        """Compare with the library, which gets the words as lines of a text."""
        start_ids, line_break = self.library.encode("\n"), self.library.encode("\n")[-1:]
        first = np.array(start_ids, "<i4").tobytes()
        between = np.array(line_break, "<i4").tobytes()
        texts = ["\n" + "\n".join(words[at:at + 64]) for at in range(0, len(words), 64)]
        for at, ids in enumerate(self.library.encode(texts, num_threads=1)):
            own = first + between.join(runs[64 * at:64 * at + 64])
            if own != np.array(ids, "<i4").tobytes():
                raise ValueError(f"ids differ from the sentencepiece library's in {texts[at]!r}")


def words_of(text: str) -> list[str]:
    """The parts of a text that are encoded on their own, with the blank that the encoder puts in
    front of every text."""
    return WORDS.findall(" " + text.replace(BLANK, " ")) if text else []


@functools.lru_cache(maxsize=1)
def word_memory(model: bytes) -> Remembered:
    """The words this worker has encoded with ``model``, kept from task to task."""
    return Remembered(PieceEncoder(model).encode_words)


def encode(docs: DataFrame, model: bytes, text_col: str = "text", end_id: int | None = None) -> DataFrame:
    """``docs`` with ``ids``: the piece ids of each whole text, and ``end_id`` last if given.

    A NULL text counts as empty and has no ids but the end id. Very long texts and texts without
    blanks are encoded whole. Repeated rows are encoded alike. A column named ``ids`` is replaced.
    """
    last = b"" if end_id is None else np.array([end_id], "<i4").tobytes()
    columns = [c for c in docs.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_memory(model)
        for part in slices(batches, text_col):
            texts = [words_of(t or "") for t in part.column(text_col).to_pylist()]
            ids = [found + last for found in memory.lookup(texts)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in columns), list_array(ids, pa.int32(), 4)], names=[*columns, "ids"])

    kept = docs.select(*[F.col(f"`{c}`") for c in columns])
    schema = kept.withColumn("ids", F.lit(None).cast("array<int>")).schema
    return kept.mapInArrow(run, schema)


def decode(tokens: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """``tokens`` with ``decoded``, the text of each row's ids, in place of the ids column.

    NULL or no ids give the empty text. A column named ``decoded`` is replaced."""
    columns = [c for c in tokens.columns if c not in (ids_col, "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for part in batches:
            texts = [library.decode(ids.as_py() or []) if ids.is_valid else "" for ids in part.column(ids_col)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in columns), pa.array(texts, pa.string())], names=[*columns, "decoded"])

    kept = tokens.select(*[F.col(f"`{c}`") for c in columns], ids_col)
    schema = kept.drop(ids_col).withColumn("decoded", F.lit(None).cast("string")).schema
    return kept.mapInArrow(run, schema)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file from ``folder``, by default the one in the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def ids_text(ids: Column) -> Column:
    """The ids in decimal, joined by one blank."""
    return F.array_join(ids.cast("array<string>"), " ")


def encode_and_decode(docs: DataFrame, model: bytes, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every text with an end id and decode it again.

    Columns: the id, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``. NULL texts count as
    empty; an empty table gives an empty result; other columns are ignored."""
    end = sentencepiece.SentencePieceProcessor(model_proto=model).eos_id()
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    encoded = encode(texts, model, end_id=end).select(
        "id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids_text(F.col("ids")), 256).alias("ids_sha256"), "ids")
    return decode(encoded, model).select(
        F.col("id").alias(id_col), "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def pieces_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents under ``root`` with the vocabulary in TOKENIZER_DIR."""
    return encode_and_decode(read_documents(spark, root), read_model())
