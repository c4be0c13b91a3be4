"""Similar cards equal a comparison of all cards, however many a task compares at a time."""

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricebook.operators import nearest
from pricebook.plans import similar
from pricebook.plans.catalog import search_tokens, tfidf_terms
from pricebook.session import new_work_dir
from pricebook.sources.tables import read_table


def expected(vectors, k):
    found = {}
    for a, own in vectors.items():
        for b, other in vectors.items():
            size = math.dist(own.values(), [0] * len(own)) * math.dist(other.values(), [0] * len(other))
            dot = sum(own[t] * other[t] for t in sorted(own.keys() & other.keys()))
            if a != b and size and round(dot / size, 6) > 0:
                found.setdefault(a, []).append((-round(dot / size, 6), b))
    return {a: [(b, -s) for s, b in sorted(rows)[:k]] for a, rows in found.items()}


@pytest.mark.parametrize("at_once", [1000, 12, 0])
def test_best_ten_equal_all_pairs(spark, at_once):
    rng = random.Random(7)
    texts = {f"c{i}": ["on every card"] + rng.choices([f"often {n}" for n in range(4)], k=2) + rng.choices([f"t{n}" for n in range(60)], k=rng.randint(0, 9))
             for i in range(120)} | {"empty": [], "alone": ["nowhere else"], "blank": ["", " "]}
    terms = tfidf_terms(spark.createDataFrame(list(texts.items()), "cardid string, vector array<string>")).collect()
    vectors = {}
    for row in terms:
        vectors.setdefault(row.cardid, {})[row.term] = row.weight
    found = {}
    rows = similar.similar_cards(spark.createDataFrame(terms), 5, at_once).collect()
    for row in sorted(rows, key=lambda r: (r.cardid, r.rank)):
        found.setdefault(row.cardid, []).append((row.similar_cardid, row.similarity))
    want = expected(vectors, 5)
    assert found.keys() == want.keys()
    assert found == want


def test_few_pairs_are_compared_term_by_term_where_every_term_is_common(tmp_path, monkeypatch):
    rng = np.random.default_rng(3)
    has = np.stack([rng.permutation(200) < 10 for _ in range(4000)])
    weights = has * rng.uniform(1, 3, 200)
    lengths = np.sqrt((weights ** 2).sum(axis=1))
    ids = [f"{i:04}" for i in range(len(has))]
    rows = pa.table({"id": ids, "length": lengths, "terms": [np.flatnonzero(h) for h in has], "weights": [w[h] for w, h in zip(weights, has)]})
    pq.write_table(rows, tmp_path / "rows.parquet")
    compared, cosines = [], nearest.cosines
    monkeypatch.setattr(nearest, "cosines", lambda own, i, other, j: compared.append(len(i)) or cosines(own, i, other, j))
    found = nearest.search(rows.slice(0, 500), [str(tmp_path / "rows.parquet")], 10, 128)
    assert sum(compared) < 0.2 * 500 * len(has)
    every = np.round(weights[:500] @ weights.T / np.outer(lengths[:500], lengths), 6)
    every[np.arange(500), np.arange(500)] = 0
    best = np.argsort(-every, axis=1, kind="stable")[:, :10]
    assert found["other"].to_pylist() == [ids[i] for i in best.ravel()]
    assert np.allclose(found["cosine"], np.take_along_axis(every, best, 1).ravel(), atol=1e-9)


def test_many_equal_cards_give_the_first_by_id(spark):
    texts = [(f"c{i}", ["same", "text"]) for i in range(300)] + [(f"d{i}", [f"own {i}"]) for i in range(9)]
    rows = similar.similar_cards(tfidf_terms(spark.createDataFrame(texts, "cardid string, vector array<string>")), 3).collect()
    found = {(r.cardid, r.rank): (r.similar_cardid, r.similarity) for r in rows}
    assert len(found) == len(rows) == 900
    assert [found["c0", n] for n in (1, 2, 3)] == [("c1", 1.0), ("c10", 1.0), ("c100", 1.0)]
    assert [found["c299", n] for n in (1, 2, 3)] == [("c0", 1.0), ("c1", 1.0), ("c10", 1.0)]


def test_refresh_replaces_loaded_cards_only(spark, sf0001):
    cards = read_table(spark, sf0001, "cards")
    stored = search_tokens(cards).limit(0)
    tokens, first = similar.refresh_similar_cards(spark, stored, cards, new_work_dir(spark, "similar-test"))
    again, second = similar.refresh_similar_cards(spark, tokens, cards.limit(3), new_work_dir(spark, "similar-test"))
    assert again.count() == tokens.count() == cards.count()
    assert sorted(first.collect()) == sorted(second.collect())


def test_a_term_on_every_card_is_spread_over_tasks(spark):
    tokens = spark.range(2000).selectExpr(
        "cast(id AS string) AS cardid", "array('everywhere', 'everywhere', concat('t', id % 300), NULL) AS vector")
    whole, split = tfidf_terms(tokens), tfidf_terms(tokens, rows_per_split=100)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        tasks = split.where("term = 'everywhere'").select(F.spark_partition_id().alias("task")).distinct().count()
        assert tasks >= 3
        assert split.exceptAll(whole).isEmpty() and whole.exceptAll(split).isEmpty()
        assert whole.count() == 4000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
