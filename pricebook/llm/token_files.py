"""Token ids in flat binary files that a training loader can memory-map.

Each range of documents becomes one set of files: ``.ids`` holds all ids as little-endian unsigned
integers (16 bits wide if the vocabulary allows it, else 32), ``.offsets`` the 64-bit position where each document starts, plus the end, and
``.docs`` the 64-bit document ids. A manifest has one row per set with ``base``, the number of ids in
all sets before it, so ``base + offset`` is a document's place in the whole corpus.
"""

from __future__ import annotations

import functools
import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricebook.llm.arrow import Remembered, slices
from pricebook.llm.pieces import read_model
from pricebook.llm.tables import open_store, read_documents, whole_text, written
from pricebook.session import new_work_dir

WORDS_PER_CALL = 2048
# Letters and digits behind which the tokenizer surely cuts a full stop or comma off.
LETTERS = "A-Za-z0-9\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
JOINED_STOP = re.compile(rf"[.,](?<=[^{LETTERS} \t-\r].)")
CUT_STOP = re.compile(rf"[.,](?<=[{LETTERS}].)")


class WordEncoder:
    """Encodes single words with a tokenizer that drops blanks and marks the ends of words.

    The tokenizer must treat the parts of a text between ASCII blanks on their own, which holds
    when its rules split at white space and drop it.
    """

    def __init__(self, definition: bytes):
        self.library = Tokenizer.from_str(definition.decode())
        rules = json.loads(definition)
        suffix = rules["model"].get("end_of_word_suffix")
        if not suffix or self._ids("a b") != self._ids("a") + self._ids("b"):
            raise ValueError("the tokenizer must drop blanks and mark the ends of words")
        vocabulary = self.library.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.width = "<u2" if len(self.ends) <= 1 << 16 else "<u4"
        self.special = [t["content"] for t in rules.get("added_tokens", [])]
        self.ignores_case = '"Lowercase"' in json.dumps(rules["normalizer"])

    def _ids(self, text: str) -> list[int]:
        return self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def words_of(self, text: str) -> list[bytes]:
        """The words of a text; lower-cased in A-Z where that can't change their ids.

        Full stops and commas behind a letter or digit are cut off, since the tokenizer cuts there too."""
        if self.ignores_case and not any(s[:2] in text for s in self.special):
            if JOINED_STOP.search(text):
                return CUT_STOP.sub(r" \g<0>", text).encode().lower().split()
            return text.encode().lower().replace(b".", b" .").replace(b",", b" ,").split()
        return text.encode().split()

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as a run of integers of the vocabulary's width.

        Words of letters only, also with a full stop or comma behind them, go to the library many
        at a time and are told apart by their word ends. All others go as texts of their own.
        """
        texts = [w.decode() for w in words]
        stems = [t[:-1] if t[-1] in ".," else t for t in texts]
        plain = list({s for s in stems if s.isalpha()})
        known: dict[str, bytes] = {}
        for start in range(0, len(plain), WORDS_PER_CALL):
            part = plain[start:start + WORDS_PER_CALL]
            ids = np.array(self._ids(" ".join(part)), self.width)
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(part):
                run, ends = ids.tobytes(), (ids.itemsize * cuts).tolist()
                known.update(zip(part, (run[a:b] for a, b in zip([0, *ends], ends))))
        tails = {tail: np.array(self._ids(tail), self.width).tobytes() for tail in ".,"} | {"": b""}
        single = [text for text, stem in zip(texts, stems) if stem not in known]
        found = self.library.encode_batch_fast(single, add_special_tokens=False)
        others = {text: np.array(word.ids, self.width).tobytes() for text, word in zip(single, found)}
        return [known[stem] + tails[text[len(stem):]] if stem in known else others[text] for text, stem in zip(texts, stems)]


@functools.lru_cache(maxsize=1)
def word_memory(definition: bytes) -> tuple[WordEncoder, Remembered]:
    """The encoder and the words this worker has encoded with it, kept from task to task."""
    encoder = WordEncoder(definition)
    return encoder, Remembered(encoder.encode, most=700_000)


def write_token_files(docs: DataFrame, definition: bytes, folder: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text with an end id and write the files under ``folder``; the manifest.

    Manifest columns: ``file`` (path without suffix), ``first_doc``, ``docs``, ``tokens``,
    ``width`` (numpy's name of the integer type) and ``base``. Documents are in ascending order of their ids within and across files. Every attempt of
    a task writes files of its own, and the manifest names those of the attempts that counted, so
    a lost executor or a repeated task does no harm.

    A NULL text counts as empty and has the end id only. Rows that repeat an id are all written.
    Rows with a NULL id come first, as id -1. An empty table gives an empty manifest.
    """
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, memory = word_memory(definition)
        end = np.array([end_id], encoder.width).tobytes()
        files, path = open_store(folder)
        name, starts, ids = uuid.uuid4().hex, [0], []
        out = None
        for part in slices(batches):
            out = out or files.open_output_stream(f"{path}/{name}.ids")
            runs = memory.lookup([encoder.words_of(t or "") for t in part.column("text").to_pylist()])
            for tokens in runs:
                out.write(tokens + end)
                starts.append(starts[-1] + len(tokens) // len(end) + 1)
            ids.append(part.column("id").to_numpy())
        if out:
            out.close()
            for suffix, values in (("offsets", np.array(starts, "<i8")), ("docs", np.concatenate(ids).astype("<i8"))):
                with files.open_output_stream(f"{path}/{name}.{suffix}") as side:
                    side.write(values.tobytes())
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "first_doc": [int(ids[0][0])],
                                              "docs": [len(starts) - 1], "tokens": [starts[-1]], "width": [encoder.width]})

    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("id"), whole_text(text_col).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    files = written(ordered.mapInArrow(run, "file string, first_doc long, docs long, tokens long, width string"), "token-files")
    # One row per file.
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


class TokenFile:
    """One set of files, memory-mapped where they are local and read by range elsewhere."""

    def __init__(self, file: str, width: str):
        self.width = np.dtype(width)
        store, path = open_store(file)
        self.offsets = np.frombuffer(store.open_input_file(f"{path}.offsets").read(), "<i8")
        self.docs = np.frombuffer(store.open_input_file(f"{path}.docs").read(), "<i8")
        self.local = isinstance(store, fs.LocalFileSystem)
        self.ids = np.memmap(f"{path}.ids", self.width, "r") if self.local else store.open_input_file(f"{path}.ids")

    def tokens(self, at: int) -> np.ndarray:
        """The ids of the document at position ``at``."""
        start, end = int(self.offsets[at]), int(self.offsets[at + 1])
        if self.local:
            return self.ids[start:end]
        self.ids.seek(self.width.itemsize * start)
        return np.frombuffer(self.ids.read(self.width.itemsize * (end - start)), self.width)


def read_token_files(manifest: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document in the files: its id, ``start`` in the whole corpus, ``n_tokens`` and
    ``ids_crc32`` of its ids as 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["file"], row["width"])
                sums = [zlib.crc32(file.tokens(at).astype("<u4").tobytes()) for at in range(len(file.docs))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.docs), pa.array(file.offsets[:-1] + row["base"]), pa.array(np.diff(file.offsets)),
                     pa.array(sums, pa.int64())], names=[id_col, "start", "n_tokens", "ids_crc32"])

    files = max(1, manifest.count())
    return manifest.select("file", "width", "base").repartition(files) \
        .mapInArrow(run, f"`{id_col}` long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents under ``root`` as token files with end id 2 and read them back."""
    definition = read_model(name="word_bpe_49k.json")
    manifest = write_token_files(read_documents(spark, root), definition, new_work_dir(spark, "tokens"), end_id=2)
    return read_token_files(manifest)
