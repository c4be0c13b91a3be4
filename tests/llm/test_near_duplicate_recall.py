"""How many of the links between real documents the near-duplicate join finds."""

import os
from collections import Counter

from pricebook.llm import near_duplicates
from pricebook.llm.tables import read_documents


def test_recall_on_documents(spark):
    docs = read_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    shingles, holders = {}, {}
    for row in docs.select("doc_id", "text").collect():
        words = (row.text or "").encode().split()
        shingles[row.doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        for shingle in shingles[row.doc_id]:
            holders.setdefault(shingle, []).append(row.doc_id)
    shared = Counter((a, b) for ids in holders.values() for a in ids for b in ids if a < b)
    links = Counter()
    for (a, b), common in shared.items():
        if common >= 0.8 * (len(shingles[a]) + len(shingles[b]) - common):
            links.update((a, b))
    found = {r.doc_id: r.n_links for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert sum(links.values()) > 100
    assert all(n <= links[i] for i, n in found.items())
    assert sum(found.values()) >= 0.99 * sum(links.values())


def test_prefixes_are_shortened_until_enough_partners_meet():
    longest, trees = near_duplicates.LONGEST_PREFIX, near_duplicates.TREES
    assert near_duplicates.expected_length(0.8, 0.99) == 6
    assert near_duplicates.expected_length(0.8) == 5
    assert near_duplicates.expected_length(1.0) == longest
    for threshold in (0.5, 0.6, 0.7, 0.8, 0.9, 0.95):
        for recall in (0.9, 0.99, 0.998):
            enough = [n for n in range(1, longest + 1) if 1 - (1 - threshold ** n) ** trees >= recall]
            assert near_duplicates.expected_length(threshold, recall) == max(enough, default=1)


def test_no_part_of_the_documents_decides_for_all(spark, monkeypatch):
    def refused(*_):
        raise AssertionError("only some documents are read")

    # Made-up texts in pairs of copies that differ in their first word.
    rows = [(n, " ".join([f"first{n}", *[f"w{n // 2}x{k}" for k in range(60)]])) for n in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(type(docs), "limit", refused)
    found = near_duplicates.find_near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == [(n, n - n % 2, 1) for n in range(40)]
