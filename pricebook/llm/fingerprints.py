"""Merkle-tree fingerprints of documents.

A text is a tree: sections of eight paragraphs, and paragraphs (lines). Paragraphs are hashed from
their text and each level above from the one below, all by SHA-256, so equal roots mean equal texts,
and walking down the branches whose hashes differ leads to the edited paragraphs. Short hashes of the
blocks of 32 characters within a paragraph tell how alike two texts are.

The fingerprint is a string: ``root/section/section...``, where a section is
``digest:paragraph.paragraph...`` and a paragraph is ``digest-`` and the 8-digit hashes of its blocks
in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.llm.tables import range_bounds, range_of, read_documents, whole_text

SECTION_PARAGRAPHS = 8
BLOCK_CHARS = 32
HASH_DIGITS = 8


def fingerprint(text: Column) -> Column:
    """The fingerprint string of a text. The empty text has one empty paragraph."""
    blocks = rf"(?s).{{1,{BLOCK_CHARS}}}"

    def paragraph(line: Column) -> Column:
        cut = F.regexp_extract_all(line, F.lit(blocks), F.lit(0))
        short = F.array_join(F.transform(cut, lambda b: F.substring(F.md5(b), 1, HASH_DIGITS)), "")
        return F.concat(F.sha2(line, 256), F.lit("-"), short)

    paragraphs = F.transform(F.split(text, "\n"), paragraph)
    return _tree(paragraphs)


def _tree(paragraphs: Column) -> Column:
    """Root and sections above the hashed ``paragraphs``."""
    def section(start: Column, leaves: Column) -> Column:
        return F.array_join(F.slice(leaves, start, SECTION_PARAGRAPHS), ".")

    def sections(leaves: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(leaves), F.lit(SECTION_PARAGRAPHS))
        bodies = F.transform(starts, lambda s: section(s, leaves))
        return F.array_join(F.transform(bodies, lambda b: F.concat(F.sha2(b, 256), F.lit(":"), b)), "/")

    # One-element arrays bind a value to a name, so that it is computed once.
    body = F.transform(F.array(paragraphs), sections)
    return F.get(F.transform(body, lambda b: F.concat(F.sha2(b, 256), F.lit("/"), b)), 0)


def root_of(print_: Column) -> Column:
    """The root hash: equal for equal texts only."""
    return F.substring_index(print_, "/", 1)


def block_hashes(print_: Column) -> Column:
    """The distinct block hashes of a fingerprint."""
    blocks = F.regexp_replace(print_, "(^[0-9a-f]{64}/|[/.])([0-9a-f]{64}[:-])+", ".")
    leaves = F.regexp_extract_all(blocks, F.lit(rf"[0-9a-f]{{{HASH_DIGITS}}}"), F.lit(0))
    return F.array_distinct(leaves)


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: twice the shared block hashes over all block hashes of two hash sets.

    Two texts without any block are alike (1)."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Numbers (from 0) of the paragraphs of ``new`` that differ from those of ``old``.

    Only sections whose digests differ are opened. A paragraph inserted in the middle marks
    the ones that moved as well."""
    old_sections = F.slice(F.split(old, "/"), 2, 1 << 30)
    new_sections = F.slice(F.split(new, "/"), 2, 1 << 30)

    def in_section(section: Column, at: Column) -> Column:
        before = F.get(old_sections, at)
        was = F.split(F.substring_index(before, ":", -1), "[.]")
        now = F.split(F.substring_index(section, ":", -1), "[.]")
        numbers = F.transform(now, lambda p, i: F.when(~p.eqNullSafe(F.get(was, i)),
                                                       at * SECTION_PARAGRAPHS + i))
        none = F.array().cast("array<int>")
        return F.when(section.eqNullSafe(before), none) \
            .otherwise(F.filter(numbers, lambda n: n.isNotNull()))

    return F.flatten(F.transform(new_sections, in_section))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``id``, ``text`` and ``next_text``: the text of the next id, for the last id that of the
    first.

    Ids are cut into ranges of about equal size. Each range also gets the first document of the
    range after it, so that no range needs to see another and nothing is sorted in one task.
    """
    placed = docs.withColumn("range", range_of("id", range_bounds(docs, "id")))
    firsts = placed.groupBy("range").agg(F.min("id").alias("id"))
    # One row per range, so about the square root of the number of documents.
    before = F.lag("range").over(Window.orderBy("range"))
    last = F.max("range").over(Window.partitionBy())
    lenders = firsts.select("id", F.coalesce(before, last).alias("range"))
    lent = docs.join(F.broadcast(lenders), "id").withColumn("borrowed", F.lit(True))
    order = Window.partitionBy("range").orderBy("borrowed", "id")
    return placed.withColumn("borrowed", F.lit(False)).unionByName(lent) \
        .withColumn("next_text", F.lead("text").over(order)) \
        .where(~F.col("borrowed")).select("id", "text", "next_text")


def edited_text(text: Column, following: Column) -> Column:
    """``text`` with its last half (rounded down) replaced by the beginning of ``following``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half),
                    F.substring(following, F.lit(1), half))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they are.

    Columns: the id, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness to the edited text and to the next document).
    A NULL text counts as empty. Rows that repeat an id follow each other in any order. Rows
    with a NULL id are left out, as they have no place in the order. A table of one document is
    its own next document; an empty table gives an empty result.
    """
    plain = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text")) \
        .where(F.col("id").isNotNull())
    edited = with_next_text(plain).withColumn("edited", edited_text(F.col("text"), F.col("next_text")))
    prints = edited.select(
        "id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        fingerprint(F.col("next_text")).alias("next_fingerprint"))
    hashed = prints.select(
        "*", block_hashes(F.col("fingerprint")).alias("_own"),
        block_hashes(F.col("edited_fingerprint")).alias("_edited"),
        block_hashes(F.col("next_fingerprint")).alias("_next"))
    return hashed.select(
        F.col("id").alias(id_col), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("_own"), F.col("_edited")).alias("near_edited"),
        likeness(F.col("_own"), F.col("_next")).alias("near_next"))


def fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document under ``root`` and its edited version."""
    return fingerprint_edits(read_documents(spark, root))
