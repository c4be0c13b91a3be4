"""The whole chain on a small made-up corpus, and jobs beside columns that use their names."""

import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from pricebook.llm import line_dedup, mixing, pieces
from pricebook.session import new_work_dir


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(11)
    good = ["".join(rng.choices("aeioustrnl", k=5)) for _ in range(300)]
    bad = ["".join(rng.choices("xqzjk#", k=5)) for _ in range(300)]
    rows = []
    for i in range(600):
        body = [" ".join(rng.choices(bad if i % 5 == 0 else good, k=12)) for _ in range(6)]
        rows.append([i, "\n".join(["site menu", *body]), "en", "ab"[i % 2], 0])
    for i in range(600, 660):
        rows.append([i, rows[i - 599][1].replace("site menu\n", "site menu\nnew ", 1), "en", "ab"[i % 2], 0])
    rows += [[700, None, None, None, None], [701, "", "en", "a", 0]]
    root = new_work_dir(spark, "corpus-test")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .withColumn("n_chars", F.length("text").cast("long")).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_every_stage_takes_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, corpus), "stage-test")
        after[name] = docs
        if name != "token ids":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id for r in after["quality"].select("doc_id").collect()}
    assert sum(i % 5 > 0 for i in kept if i < 600) >= 470 and sum(i % 5 == 0 for i in kept if i < 600) <= 5
    assert after["boilerplate lines"].where("text LIKE '%site menu%'").count() == 0
    left = {r.doc_id for r in after["near-duplicates"].select("doc_id").collect()}
    assert not {i for i in left if 600 <= i < 660 and i - 599 in left}
    sizes = {r.source: r.words for r in after["source mix"].where("source IS NOT NULL").groupBy("source").agg(
        F.sum(F.size(F.split("text", r"\s+"))).alias("words")).collect()}
    assert sizes["b"] == pytest.approx(2 * sizes["a"], rel=0.1)
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())
    texts = {r.doc_id: r.text for r in after["source mix"].collect()}
    for row in after["token ids"].limit(50).collect():
        assert row.ids == library.encode(texts[row.doc_id] or "", add_eos=True)


def test_columns_named_like_those_the_jobs_use(spark):
    names = ["_site", "_boilerplate", "_kept", "_Chosen", "_copies", "_copy"]
    rows = [(i, f"menu\nown page {i}", "a", *names) for i in range(5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    cleaned = line_dedup.drop_boilerplate(df)
    assert cleaned.columns == [*df.columns, "lines_dropped"] and mixing.mix(df).columns == df.columns
    for row in [*cleaned.collect(), *mixing.mix(df).collect()]:
        assert list(row[3:9]) == names
    assert {r.text for r in cleaned.collect()} == {f"own page {i}" for i in range(5)}


def test_near_copies_lose_shared_lines_only_on_request(spark):
    story = [f"paragraph {n} of a long story" for n in range(12)]
    rows = [(i, "\n".join([*story, f"edit {i}"]), "a") for i in range(15)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.lines_dropped for r in line_dedup.drop_boilerplate(df).collect()} == {0}
    assert {r.text for r in line_dedup.drop_boilerplate(df, copy_share=None).collect()} == {f"edit {i}" for i in range(15)}
