"""Periodic runs against a comparison of all words at every distance."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricebook.llm import periodic_runs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def brute_runs(words, least_length, least_repeats):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = period
        while start < len(words):
            end = start
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            first, length = start - period, end - start + period
            own = words[first:first + length]
            if length >= max(least_length, least_repeats * period) and not any(own[p:] == own[:-p] for p in range(1, period)):
                found.append((first, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


looping = st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=6), st.integers(1, 9)).map(lambda p: p[0] * p[1])
texts = st.lists(st.lists(st.one_of(looping, st.lists(st.sampled_from("abcdé"), max_size=9)), max_size=4).map(lambda parts: sum(parts, [])), max_size=4)


@settings(max_examples=300, deadline=None)
@given(texts, st.sampled_from([(6, 4), (2, 2), (4, 3), (10, 2)]))
def test_runs_equal_brute_force(texts, least):
    found = periodic_runs.text_runs(pa.array([" ".join(words) for words in texts], pa.string()), *least)
    for at, words in enumerate(texts):
        assert sorted(found.get(at, (0, []))[1], key=lambda r: (r[0], r[2])) == brute_runs(words, *least)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [None, "", " \n", "a b c", "buy now! " * 40, "start\nla la la la la la la\tend ", "x y x y x y x y z z z z z z", "é " * 6 + "\n\nnext line",
            " ".join(f"w{i % 900}" for i in range(9000)), " ".join(f"w{i}" for i in range(30000))]
    return spark.createDataFrame([(i, t, "clash", 5) for i, t in enumerate(rows + rows[4:6])], "doc_id int, text string, runs string, id int")


def test_collapsed_texts(docs):
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    for row in docs.collect():
        words = WORDS.findall(row.text or "")
        runs = brute_runs(words, 6, 4) if len(words) < 1000 else [(0, 9000, 900)] * (len(words) == 9000)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in found[row.doc_id].runs] == runs
        assert WORDS.findall(found[row.doc_id].text or "") == [w for i, w in enumerate(words) if i not in dropped]
        assert runs or found[row.doc_id].text == row.text
    assert found[5].text == "start\nla end " and found[7].text == "é next line"


def test_empty_table(docs):
    assert periodic_runs.collapse_runs(docs.where("false")).count() == 0
    assert periodic_runs.run_digests(docs.where("doc_id = 0")).first().n_runs == 0
