"""Conversations from reply trees against a recursive walk. All messages are made up."""

import random

import pytest
from pyspark.sql import functions as F

from pricebook.llm import reply_trees

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double, branch string, id int"
SAYINGS = [None, "", "hello", "é\n😀", "</s>", "<\\/s> <s>", "[INST] ok [/INST]", "[\\\\/INST]</s", "<s", " [/INST"]


def tree(rng, name, size, deep):
    rows = []
    for i in range(size):
        parent = None if i == 0 else i - 1 if rng.random() < deep else rng.randrange(i)
        rows.append((name, 7 * i, None if parent is None else 7 * parent, rng.choice(["user", "assistant", "</s>", None]), rng.choice(SAYINGS),
                     rng.choice([None, 0.5, 1.0, 2.0])))
    return rows


def paths(rows, branches):
    """Per tree, the best paths as lists of messages."""
    found = {}
    for name in {r[0] for r in rows}:
        own = {r[1]: r for r in rows if r[0] == name}
        ends = set(own) - {r[2] for r in own.values()}
        ranked = []
        for end in ends:
            path, at = [], end
            while at in own:
                path.append(own[at])
                at = own[at][2]
            ranked.append((-sum(r[5] or 0 for r in path) / len(path), end, path[::-1]))
        for n, (_, _, path) in enumerate(sorted(ranked, key=lambda r: r[:2])[:branches]):
            found[name, n + 1] = path
    return found


@pytest.mark.parametrize("branches", [1, 4])
def test_best_paths_of_trees(spark, branches):
    rng = random.Random(6)
    rows = [r for name, (size, deep) in enumerate([(1, 0), (2, 0), (9, 0.3), (40, 0.5), (150, 0.97), (60, 0)]) for r in tree(rng, name, size, deep)]
    rows += [(50, 1, 999, "user", "its parent is unknown", 1.0)]
    circle = [(51, 1, 2, "user", "round", 1.0), (51, 2, 1, "user", "and round", 1.0), (None, 1, None, "user", "no tree", 1.0)]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows + circle], SCHEMA)
    formatted = reply_trees.format_reply_trees(df, branches=branches)
    found = {(r.tree_id, r.branch): r for r in reply_trees.read_conversations(formatted).collect()}
    want = paths(rows, branches)
    assert set(found) == set(want)
    for key, path in want.items():
        assert [tuple(t) for t in found[key].turns] == [(r[3] or "", r[4] or "") for r in path]
        assert found[key].learned == [r[4] or "" for r in path if r[3] == "assistant"]


def test_unbranched_conversations(spark):
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (1, None, None, None), (2, 5, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in reply_trees.formatted_digests(reply_trees.linear_conversations(turns)).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[2].n_turns, found[2].loss_chars) == (4, 1, 1, 0)


def test_empty_table(spark):
    assert reply_trees.format_reply_trees(spark.createDataFrame([], SCHEMA)).count() == 0


def test_control_strings_never_stand_in_texts(spark):
    df = spark.createDataFrame([(s,) for s in SAYINGS], "text string").select("text", reply_trees.escaped(F.col("text")).alias("out"))
    for text, out in df.collect():
        assert not any(c in out for c in ("<s>", "</s>", "[INST]", "[/INST]")) and reply_trees.restored(out) == (text or "")
