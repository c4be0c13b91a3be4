"""Conversations from reply trees: the best-rated paths from a first message to a last reply.

Messages name the message they reply to, so a tree branches wherever a message has several replies. Every
message first learns what lies above it by joins of the messages with themselves, each of which doubles
the distance covered. Last replies are ranked by the mean score of their whole path, and a second series
of joins lists the messages on the chosen paths only. So a deep tree takes few joins, and the
paths of branches that aren't chosen are never written out.

A formatted turn reads ``<s>[INST] role [/INST]text</s>``. Where a role or text holds one of these control
strings itself, a backslash is put behind the string's first character; one that already has
backslashes there gets one more, so nothing is lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.tables import written
from pricebook.operators.ranking import rank_within

CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
OPENING, MIDDLE, CLOSING = "<s>[INST] ", " [/INST]", "</s>"


def escaped(text: Column) -> Column:
    """The text with its control strings made harmless; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), CONTROL, r"$1\\$2$3")


def restored(text: str) -> str:
    """The text before ``escaped``."""
    return ESCAPED.sub(r"\1\2\3", text)


def union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def climb(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """For messages (tree, id, parent, score), how far each is from its root and the sum of scores on
    the way; and for n = 0, 1, ... the message 2**n steps above each that has one.

    Messages in or below a circle of replies reach no root and are left out.
    """
    known = messages.select("tree", F.col("id").alias("parent"), F.lit(True).alias("known"))
    first = written(messages.join(known, ["tree", "parent"], "left").select(
        "tree", "id", F.when(F.col("known"), F.col("parent")).alias("up"), F.lit(1).cast("long").alias("steps"), "score"), "replies")
    most, levels = first.count(), []
    reached, climbing = [first.where("up IS NULL")], first.where("up IS NOT NULL")
    while 2 ** len(levels) <= most and not climbing.isEmpty():
        levels.append(climbing.select("tree", "id", "up"))
        above = union([*reached, climbing]).select("tree", F.col("id").alias("up"), F.col("up").alias("next"),
                                                   F.col("steps").alias("more"), F.col("score").alias("added"))
        higher = written(climbing.join(above, ["tree", "up"]).select(
            "tree", "id", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"),
            (F.col("score") + F.col("added")).alias("score")), "replies")
        reached.append(higher.where("up IS NULL"))
        climbing = higher.where("up IS NOT NULL")
    return union(reached).drop("up"), levels


def best_paths(messages: DataFrame, branches: int) -> DataFrame:
    """The messages (tree, branch, steps, id) on the ``branches`` best paths of each tree.

    ``steps`` counts from 1 at the root. Paths rank by mean score, then by the last message's id.
    """
    reached, levels = climb(messages)
    answered = messages.select("tree", F.col("parent").alias("id")).where("id IS NOT NULL").distinct()
    ends = reached.join(answered, ["tree", "id"], "left_anti")
    ranked = rank_within(ends, ["tree"], [(F.col("score") / F.col("steps")).desc(), F.col("id")], "branch")
    parts = [written(ranked.where(F.col("branch") <= branches).select("tree", "branch", "steps", "id"), "paths")]
    for n in reversed(range(len(levels))):
        below = union(parts).where(F.col("steps") > 2 ** n)
        parts.append(written(below.join(levels[n], ["tree", "id"]).select(
            "tree", "branch", (F.col("steps") - 2 ** n).alias("steps"), F.col("up").alias("id")), "paths"))
    return union(parts)


def format_reply_trees(messages: DataFrame, tree_col: str = "tree_id", id_col: str = "message_id",
                       parent_col: str = "parent_id", score_col: str | None = "score", role_col: str = "role",
                       text_col: str = "text", branches: int = 1, learned: str = "assistant") -> DataFrame:
    """One row per chosen path: ``tree_id``, ``branch`` from 1, ``n_turns``, the formatted ``text`` and in
    ``loss`` the (start, end) code points of all texts whose role is ``learned``, in order.

    A reply to an unknown or NULL message starts a path of its own. Without ``score_col``, or where a
    score is NULL, it counts as 0. NULL roles and texts count as empty. Messages with a NULL id or tree
    and replies that go round in a circle are left out. ``id_col`` must be unique within its tree. Other
    columns are ignored, and an empty table gives no rows. One conversation must fit into a task's memory, as it is one row.
    """
    score = F.coalesce(F.col(score_col).cast("double"), F.lit(0.0)) if score_col else F.lit(0.0)
    rows = messages.where(F.col(tree_col).isNotNull() & F.col(id_col).isNotNull())
    links = written(rows.select(F.col(tree_col).alias("tree"), F.col(id_col).alias("id"), F.col(parent_col).alias("parent"),
                                score.alias("score")), "links")
    head = F.concat(F.lit(OPENING), escaped(F.col(role_col)), F.lit(MIDDLE))
    said = rows.select(F.col(tree_col).alias("tree"), F.col(id_col).alias("id"), F.col(role_col).eqNullSafe(learned).alias("learn"),
                       head.alias("head"), escaped(F.col(text_col)).alias("said"))
    turns = best_paths(links, branches).join(said, ["tree", "id"])
    width = F.length("head") + F.length("said") + len(CLOSING)
    before = Window.partitionBy("tree", "branch").orderBy("steps")
    placed = turns.withColumn("end", F.sum(width.cast("long")).over(before) - len(CLOSING))
    span = F.struct((F.col("end") - F.length("said")).alias("start"), "end")
    turn = F.struct("steps", F.concat("head", "said", F.lit(CLOSING)).alias("turn"), F.when(F.col("learn"), span).alias("span"))
    whole = placed.groupBy("tree", "branch").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return whole.select(F.col("tree").alias("tree_id"), "branch", F.size("turns").cast("long").alias("n_turns"),
                        F.array_join("turns.turn", "").alias("text"), F.array_compact("turns.span").alias("loss"))


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The role and text of every turn of a formatted conversation."""
    for turn in text.split(CLOSING)[:-1]:
        role, said = turn[len(OPENING):].split(MIDDLE, 1)
        yield restored(role), restored(said)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say: ``tree_id``, ``branch``, ``turns`` as (role, text),
    ``learned``, the texts under the loss mask, and ``n_chars``, the formatted length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column("text").to_pylist(), batch.column("loss").to_pylist()
            turns = [[{"role": role, "text": said} for role, said in read_turns(text)] for text in texts]
            learned = [[restored(text[s["start"]:s["end"]]) for s in own] for text, own in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree_id"), batch.column("branch"), pa.array(turns, pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))),
                 pa.array(learned, pa.list_(pa.string())), pa.array([len(text) for text in texts], pa.int64())],
                names=["tree_id", "branch", "turns", "learned", "n_chars"])

    tree = formatted.schema["tree_id"].dataType.simpleString()
    return formatted.select("tree_id", "branch", "text", "loss").mapInArrow(
        run, f"tree_id {tree}, branch int, turns array<struct<role:string,text:string>>, learned array<string>, n_chars long")


def linear_conversations(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Rows of unbranched conversations as replies: each answers the turn before it.

    Turns of equal number are ordered by role, then text, NULLs first. Adds ``message_id`` and ``parent_id``.
    """
    order = [F.col(c).asc_nulls_first() for c in (turn_col, "role", "text")]
    ranked = rank_within(turns, [conversation_col], order, "message_id")
    return ranked.withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))


def formatted_digests(messages: DataFrame) -> DataFrame:
    """Format the conversations of ``linear_conversations`` and describe what is read back from them.

    Per ``conv_id``: ``n_turns``, ``turns_sha256`` of role, line break, text and line break per turn,
    ``loss_chars`` and ``loss_sha256`` of the texts to learn, and the length ``formatted_chars``.
    """
    formatted = written(format_reply_trees(messages, "conv_id", score_col=None), "conversations")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read_conversations(formatted).select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.col("n_chars").alias("formatted_chars"))
