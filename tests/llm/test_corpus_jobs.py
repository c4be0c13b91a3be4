"""The corpus jobs against plain loops over small made-up texts, with NULLs, empty and long texts,
copies, and columns whose names clash with those the jobs use."""

from __future__ import annotations

import hashlib
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricebook.llm import (exact_dedup, fingerprints, line_dedup, mixing, near_duplicates, passages,
                           personal_data, pieces, quality, token_files)
from pricebook.session import new_work_dir

SCHEMA = "doc_id long, text string, source string, digest string, id int, cell int"
UPPER_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(rng, count):
    return ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) + rng.choice(["", "", ",", ".", "!)"]) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [words(rng, n) for n in (1, 3, 49, 50, 60, 200, 400, 3000)]
    found = [None, "", " \n", "x" * 5000, "A b\nC", "a B\nc"]
    for sample in base:
        for edits in (0, 0, 1, 3):
            copy = list(sample)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            found.append(" ".join(copy).replace("! ", "!\n"))
    found.append(" ".join(words(rng, 30) + base[5][20:120] + words(rng, 30)))
    rng.shuffle(found)
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * i, t, [None, "a", "b", "b"][i % 4], "clash", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def plain(texts):
    return {3 * i: t or "" for i, t in enumerate(texts)}


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_copies(docs, plain):
    groups = defaultdict(list)
    for i, text in plain.items():
        groups[text.translate(UPPER_TO_LOWER)].append(i)
    want = {i: (i, max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids}
    assert {i: tuple(r) for i, r in by_id(exact_dedup.group_copies(docs)).items()} == want


def test_frequent_copies_are_resolved_alike(spark):
    df = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.col("id").cast("string"))
                                  .otherwise("Same").alias("text"))
    found = by_id(exact_dedup.group_copies(df))
    assert found[1].group_size == 666 and found[1].keep_id == 998 and found[3].group_size == 1


def test_boilerplate_lines_go_only_where_they_are_common(spark):
    rows = [(i, f"menu\nown {i}\n\nmenu", "a") for i in range(12)] + [(99, "menu\nown", "b"), (100, None, "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = by_id(line_dedup.drop_boilerplate(df))
    assert found[3].text == "own 3\n" and found[3].lines_dropped == 2
    assert found[99].text == "menu\nown" and found[100].text is None


def test_small_sites_lose_their_boilerplate_too(spark):
    rows = [(10 * n + i, f"menu\nown page {i}", f"site {n}") for n in (1, 2, 3, 9) for i in range(n)]
    found = by_id(line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert found[10].text == "menu\nown page 0"
    assert all(found[i].text == text.split("\n")[1] for i, text, _ in rows[1:])


def test_copies_of_a_document_keep_their_lines(spark):
    story = [f"paragraph {n} of a long story" for n in range(12)]
    rows = [(i, f"menu\nown page {i}", "a") for i in range(30)] + [(100 + i, "\n".join(["menu", *story]), "a") for i in range(15)]
    rows += [(200 + i, "\n".join([*story[:6], f"edit {i}", *story[7:]]), "b") for i in range(15)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = by_id(line_dedup.drop_boilerplate(df))
    assert found[0].text == "own page 0"
    assert all(found[100 + i].text == "\n".join(story) and found[200 + i].text == rows[45 + i][1] for i in range(15))


def test_piece_ids_and_texts_equal_the_library(docs, plain):
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = by_id(pieces.encode_and_decode(docs, model))
    for i, text in plain.items():
        ids = library.encode(text, add_eos=True)
        assert tuple(found[i]) == (i, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))


def test_token_files_round_trip(spark, docs, plain):
    definition = pieces.read_model(name="word_bpe_49k.json")
    library = Tokenizer.from_str(definition.decode())
    manifest = token_files.write_token_files(docs, definition, new_work_dir(spark, "tokens-test"), end_id=2)
    found, start = by_id(token_files.read_token_files(manifest)), 0
    for i in sorted(plain):
        ids = library.encode(plain[i], add_special_tokens=False).ids + [2]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def check_passages(docs, plain):
    found, first = by_id(passages.remove_repeated_passages(docs)), {}
    for i in sorted(plain):
        own = plain[i].encode().split()
        covered = [False] * len(own)
        for at in range(len(own) - 49):
            if first.setdefault(tuple(own[at:at + 50]), i) < i:
                covered[at:at + 50] = [True] * 50
        kept = b" ".join(w for w, c in zip(own, covered) if not c).decode()
        assert tuple(found[i]) == (i, len(own), sum(covered), kept), i


@pytest.mark.parametrize("rows", [2000, 2])
def test_repeated_passages(monkeypatch, docs, plain, rows):
    monkeypatch.setattr(passages, "INDEX_ROWS", rows)
    check_passages(docs, plain)


def test_a_passage_in_many_documents_is_spread(monkeypatch, spark):
    rng, sizes = random.Random(9), []
    shared = words(rng, 70)
    plain = {i: " ".join(words(rng, 20) + shared[i % 3:] + words(rng, 20)) for i in range(200)}
    search = passages.repeated_stretches

    def watched(around):
        sizes.append(around.groupBy(around.columns[0]).count().agg(F.max("count")).first()[0])
        return search(around)

    monkeypatch.setattr(passages, "INDEX_ROWS", 20)
    monkeypatch.setattr(passages, "repeated_stretches", watched)
    check_passages(spark.createDataFrame(list(plain.items()), "doc_id long, text string"), plain)
    assert sizes[0] < 50


def test_passages_of_texts_that_repeat_themselves(spark):
    rng = random.Random(8)
    plain = {}
    for i in range(12):
        cycle = ["one", "two", "three", "four", "five"][:1 + i % 5]
        plain[i] = " ".join(words(rng, 20 * i) + cycle * (700 // (1 + i)) + words(rng, 40))
    check_passages(spark.createDataFrame(list(plain.items()), "doc_id long, text string"), plain)


@pytest.mark.parametrize("block", [512, 3])
def test_near_duplicates(monkeypatch, docs, plain, block):
    monkeypatch.setattr(near_duplicates, "EXACT_BLOCK", block)
    monkeypatch.setattr(near_duplicates, "PREFIX_BLOCK", block)
    sets = {}
    for i, text in plain.items():
        own = text.split()
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    links, place = Counter(), {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((place[a], place[b]))
                place = {i: low if p == high else p for i, p in place.items()}
    found = by_id(near_duplicates.find_near_duplicates(docs))
    assert {i: (r.class_id, r.n_links) for i, r in found.items()} == {i: (place[i], links[i]) for i in sets}


def test_well_formed_personal_data():
    # Made-up numbers and addresses.
    text = "a.b@mail.example.com, 10.0.0.256 10.0.0.25 é +1 (515) 555-0100 or 4111 1111 1111 1111"
    found = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.well_formed(text)]
    assert found == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (515) 555-0100")]


def test_context_finds_malformed_numbers(spark):
    # Made-up numbers: twelve well-formed ones teach the context of the last.
    rows = [(i, f"word{'xyz'[i % 3]} please call me +1 515 555 01{i:02d} today") for i in range(12)]
    rows += [(50, "now please call me 5155550199 today"), (51, "order number 5155550123 shipped"), (52, None)]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [tuple(s) for s in found[50].found] == [(3, 19, 29)]
    assert not found[51].found and not found[52].base


def test_found_numbers_teach_further_contexts(spark):
    # Made-up numbers: well-formed ones teach "call me", numbers found there teach "fax to", and those "wire us".
    rows = [f"please call me +1 515 555 {i:04d} today" for i in range(140)]
    for i in range(28):
        rows += [f"please call me 51555502{i:02d} today", f"or fax to 51555502{i:02d} instead"]
    for i in range(5):
        rows += [f"or fax to 51555503{i:02d} instead", f"else wire us 51555503{i:02d} now"]
    rows += ["else wire us 5155550999 now", "order number 5155550123 shipped"]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = by_id(personal_data.find_personal_data(df))
    assert [rows[i] for i in found if not found[i].base and not found[i].found] == rows[-1:]


@pytest.mark.parametrize("text, want", [
    # Made-up numbers.
    ("call 515 555 0199 today", ["515 555 0199"]), ("(020 7946 0958), or", ["020 7946 0958"]),
    ("card 4111 1111 1111 1112.", ["4111 1111 1111 1112"]), ("at (515) 555-0199!", ["(515) 555-0199"]),
    ("515 555 0199 515 555 0123", ["515 555 0199", "515 555 0123"]), ("5155550199 24 hours", ["5155550199"]),
    ("515 555 0199 3pm, id AB123-456 x", ["515 555 0199", "AB123-456"]), ("in 12 of 345 cases", []),
    ("123456 1234567 12345678 1", ["123456", "1234567", "12345678"]), ("515 555 0199 +1 515 555 0100", ["515 555 0199"]),
    ("me@host 515 555\n0199", ["me@host", "515 555"])])
def test_numbers_in_groups_are_one_identifier(text, want):
    assert [text[a:b] for a, b in personal_data.other_identifiers(text, personal_data.well_formed(text))] == want


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), rng.choice(["a", "a", "a", "b", None])) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.choose_copies(df).collect()
    taken, target = Counter(), {}
    for r in found:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert abs(sum(target.values()) - sum(r.size for r in found)) < 1e-3
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)
    assert sorted(mixing.mix(df).groupBy("doc_id").count().collect()) == \
        sorted((r.doc_id, r.copies) for r in found if r.copies)


def test_fingerprints(docs, plain):
    found, ids = by_id(fingerprints.fingerprint_edits(docs)), sorted(plain)
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, half = plain[i], len(plain[i]) // 2
        assert found[i].edited_sha256 == sha(text[:len(text) - half] + plain[after][:half])
        assert (found[i].fingerprint == found[after].fingerprint) == (text == plain[after])
    old, new = (fingerprints.fingerprint(F.lit("\n".join(t))) for t in ("abcdefghij", "abcdefghXj"))
    assert docs.limit(1).select(fingerprints.changed_paragraphs(old, new)).first()[0] == [8]


def test_fingerprints_differ_where_short_block_hashes_agree(docs):
    seen, number = {}, 0
    while (short := hashlib.md5(str(number).encode()).hexdigest()[:8]) not in seen:
        seen[short] = number
        number += 1
    old, new = (fingerprints.fingerprint(F.lit(f"same\n{n}")) for n in (seen[short], number))
    row = docs.limit(1).select(
        (fingerprints.root_of(old) == fingerprints.root_of(new)).alias("same"), fingerprints.changed_paragraphs(old, new).alias("changed"),
        fingerprints.block_hashes(old).alias("old"), fingerprints.block_hashes(new).alias("new")).first()
    assert not row.same and row.changed == [1]
    assert row.old == row.new == [hashlib.md5(b"same").hexdigest()[:8], short]


def test_block_hashes_of_long_paragraphs(docs):
    lines = ["".join(chr(97 + (n * k) % 26) for k in range(32 * n)) for n in range(20)]
    want = dict.fromkeys(hashlib.md5(t[k:k + 32].encode()).hexdigest()[:8] for t in lines for k in range(0, len(t), 32))
    found = docs.limit(1).select(fingerprints.block_hashes(fingerprints.fingerprint(F.lit("\n".join(lines))))).first()[0]
    assert found == list(want)


def test_quality_on_held_out_labels(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("aeioustr", k=4)) for _ in range(200)]
    rows = [(i, " ".join(w + ("" if i % 4 else "!!") for w in rng.choices(vocabulary, k=40))) for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)], "doc_id long, quality int")
    found = by_id(quality.select_quality(df, labels))
    assert sum(found[i].kept == (i % 4 > 0) for i in range(300, 800)) >= 490


@pytest.mark.parametrize("job", [
    exact_dedup.group_copies, line_dedup.drop_boilerplate, mixing.choose_copies, fingerprints.fingerprint_edits,
    passages.remove_repeated_passages, near_duplicates.find_near_duplicates, personal_data.find_personal_data,
    lambda docs: pieces.encode_and_decode(docs, pieces.read_model()),
    lambda docs: quality.select_quality(docs, docs.selectExpr("doc_id", "1 AS quality"))])
def test_empty_table(docs, job):
    assert job(docs.where("false")).count() == 0
