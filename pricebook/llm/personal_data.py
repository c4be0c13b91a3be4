"""Personal data in texts: well-formed entities by pattern, others by their context.

Emails, IP addresses, card and phone numbers that are written as usual are the seeds. The words
around them are lexical patterns. Patterns and the identifiers they surround form a graph, which is
scored in rounds: a pattern is as good as the share of its identifiers that are known, and an
identifier is as good as the patterns around it. Identifiers found so lead to further patterns. What good patterns surround is reported too, such as
a number that always stands where phone numbers stand.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.arrow import slices
from pricebook.llm.tables import read_documents, whole_text, written

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin within a run of digits unless it could begin at its start.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS_ONLY = re.compile(r"[^0-9]")
SIGN = re.compile(r"[0-9@]")
BLANK = re.compile(r"\s")
# Digits that no letter follows, directly or behind punctuation, and what may part them from the group before.
GROUP = r"([0-9]++)(?![().-]*[^\W\d]|[^\s\w().-]\w)"
FIRST_GROUP = re.compile(GROUP)
NEXT_GROUP = re.compile(r"[ ().-]{1,3}" + GROUP)

# An identifier that isn't well-formed has a sign of one and this many digits, or an @.
LEAST_DIGITS = 6
# Groups of digits that follow each other are one number of up to this many digits ...
MOST_DIGITS = 19
# ... that ends with a group this long, which is a whole number without what comes next.
LONG_GROUP = 10
# Context is read from this many characters on each side.
CONTEXT_CHARS = 60
# A pattern counts from this many different known identifiers and this share of known ones.
LEAST_SUPPORT = 5
LEAST_CONFIDENCE = 0.8

Span = tuple[int, int, int]


def emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def well_formed(text: str) -> list[Span]:
    """Kind number, start and end of every entity that is written as usual, by kind and start."""
    found = [(0, *span) for span in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = DIGITS_ONLY.sub("", match[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *match.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGITS_ONLY.sub("", m[0])) <= 15]
    return found


def numbers_from(text: str, at: int, limit: int) -> list[tuple[int, int]]:
    """The numbers in the run of digit groups that begins at ``at``.

    A run with too many digits for one number is a row of numbers written alike, such as two phone
    numbers, or else every word of it is a number."""
    groups: list[tuple[int, int]] = []
    match = FIRST_GROUP.match(text, at, limit)
    while match:
        groups.append(match.span(1))
        match = NEXT_GROUP.match(text, match.end(), limit) if match.end() - match.start(1) < LONG_GROUP else None
    sizes = [end - start for start, end in groups]
    if sum(sizes) <= MOST_DIGITS:
        return [(groups[0][0], groups[-1][1])] if groups else []
    for n in range(1, min(len(groups) // 2, MOST_DIGITS) + 1):
        if LEAST_DIGITS <= sum(sizes[:n]) <= MOST_DIGITS and len(groups) % n == 0 and sizes[n:] == sizes[:-n]:
            return [(groups[i][0], groups[i + n - 1][1]) for i in range(0, len(groups), n)]
    found = groups[:1]
    for start, end in groups[1:]:
        if " " in text[found[-1][1]:start]:
            found.append((start, end))
        else:
            found[-1] = found[-1][0], end
    return found


def without_punctuation(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without punctuation around it, but with both brackets of a pair."""
    core = text[start:end].strip("\"'.,;:!?()[]{}<>")
    start = text.index(core, start)
    end = start + len(core)
    if 0 <= core.find(")") and "(" not in core[:core.find(")")] and text[max(0, start - 1):start] == "(":
        start -= 1
    if 0 <= core.rfind("(") and ")" not in core[core.rfind("("):] and text[end:end + 1] == ")":
        end += 1
    return start, end


def other_identifiers(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """Words and numbers in groups with enough digits or an @ that touch no known entity, without
    punctuation around."""
    taken = sorted((start, end) for _, start, end in known)
    at, place = SIGN.search(text), 0
    while at:
        start = at.start()
        while start and not text[start - 1].isspace():
            start -= 1
        blank = BLANK.search(text, at.end())
        end = blank.start() if blank else len(text)
        while place < len(taken) and taken[place][1] <= start:
            place += 1
        limit = taken[place][0] if place < len(taken) else len(text)
        if limit >= end:
            spans = [(start, end)]
            if not any(c.isalnum() for c in text[start:at.start()]):
                numbers = numbers_from(text, at.start(), limit)
                if numbers and numbers[-1][1] > end:
                    spans = [(start, numbers[0][1]), *numbers[1:]]
                    blank = BLANK.search(text, numbers[-1][1], limit)
                    end = blank.start() if blank else limit
                    spans[-1] = spans[-1][0], end
            for a, b in spans:
                if "@" in text[a:b] or len(DIGITS_ONLY.sub("", text[a:b])) >= LEAST_DIGITS:
                    yield without_punctuation(text, a, b)
        at = SIGN.search(text, end)


def patterns_around(text: str, start: int, end: int) -> list[str]:
    """The words before, and the words on both sides, without digits and in lower case."""
    before = re.sub("[0-9]+", "0", text[max(0, start - CONTEXT_CHARS):start].lower()).split()[-2:]
    after = re.sub("[0-9]+", "0", text[end:end + CONTEXT_CHARS].lower()).split()[:1]
    return [" ".join(before) + " _", " ".join(before[-1:]) + " _ " + " ".join(after)]


MENTIONS = "array<struct<kind:int,start:int,end:int,identifier:string,patterns:array<string>>>"


def find_mentions(docs: DataFrame) -> DataFrame:
    """Per row of ``id`` and ``text``: ``base`` spans, and all ``mentions`` with their patterns.

    A mention's kind is NULL when its form doesn't tell. Identifiers are kept as digests only."""
    def mention(text: str, kind: int | None, start: int, end: int) -> dict:
        digest = hashlib.blake2b(text[start:end].lower().encode(), digest_size=12).hexdigest()
        return {"kind": kind, "start": start, "end": end, "identifier": digest,
                "patterns": patterns_around(text, start, end)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            mentions = []
            for text in part.column("text").to_pylist():
                known = well_formed(text)
                mentions.append([mention(text, *span) for span in known]
                                + [mention(text, None, *span) for span in other_identifiers(text, known)])
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(mentions, MENTION_TYPE)], ["id", "mentions"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, mentions {MENTIONS}")


MENTION_TYPE = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("identifier", pa.string()), ("patterns", pa.list_(pa.string()))]))


def score_graph(mentions: DataFrame) -> DataFrame:
    """``identifier`` and ``kind`` of the identifiers that good patterns surround.

    Each round scores every pattern by the mean score of its different identifiers and every open
    identifier by its best patterns (one minus the product of their doubts). Identifiers found in one
    round count towards the patterns of the next, until a round finds no more. Hot patterns and
    identifiers are summed where their rows are before they are shuffled.
    """
    links = written(mentions.select(F.explode("mentions").alias("m"))
                    .select("m.identifier", "m.kind", F.explode("m.patterns").alias("pattern"))
                    .groupBy("identifier", "pattern").agg(F.max("kind").alias("form"), F.max(F.col("kind").isNull()).alias("open")), "links")
    seeds = links.where("form IS NOT NULL").select("identifier", F.col("form").alias("kind")).distinct().withColumn("score", F.lit(1.0))
    # A pattern around fewer identifiers than the support can never count.
    sizes = links.groupBy("pattern").agg(F.count(F.lit(1)).alias("identifiers")).where(F.col("identifiers") >= LEAST_SUPPORT)
    graph = written(links.join(sizes, "pattern"), "pattern-graph")
    unknown = graph.where("open").select("identifier", "pattern")
    known, before = seeds, 0
    while True:
        sums = graph.select("identifier", "pattern", "identifiers").join(known, "identifier").groupBy("pattern", "kind") \
            .agg(F.sum("score").alias("total"), F.count(F.lit(1)).alias("support"), F.first("identifiers").alias("identifiers"))
        good = sums.withColumn("confidence", F.col("total") / F.col("identifiers")) \
            .where((F.col("support") >= LEAST_SUPPORT) & (F.col("confidence") >= LEAST_CONFIDENCE))
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-6)))))
        scored = unknown.join(good, "pattern").groupBy("identifier", "kind").agg((1 - doubt).alias("score"))
        found = written(scored.where(F.col("score") >= LEAST_CONFIDENCE), "found-identifiers")
        count = found.count()
        if count <= before:
            return found.groupBy("identifier").agg(F.max_by("kind", "score").alias("kind"))
        known, before = seeds.unionByName(found).groupBy("identifier", "kind").agg(F.max("score").alias("score")), count


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span by kind and start, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["kind"], s["start"], s["end"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``' ids with ``base`` and ``found`` spans: arrays of kind number, start and end.

    Positions are code points, the end exclusive. A NULL text counts as empty; rows that repeat are
    treated alike; an empty table gives an empty result. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    mentions = written(find_mentions(texts), "mentions")
    found = score_graph(mentions).withColumnRenamed("kind", "found_kind")
    span = F.struct(F.col("found_kind").alias("kind"), F.col("m.start"), F.col("m.end"))
    placed = mentions.select("id", F.explode("mentions").alias("m")).where("m.kind IS NULL") \
        .join(found, F.col("m.identifier") == F.col("identifier")) \
        .groupBy(F.col("id").alias("found_id")).agg(F.collect_set(span).alias("found"))
    base = F.transform(F.filter("mentions", lambda m: m["kind"].isNotNull()),
                       lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return mentions.select("id", base.alias("base")).join(placed, F.col("id") == F.col("found_id"), "left") \
        .select(F.col("id").alias(id_col), "base", F.coalesce("found", F.slice("base", 1, 0)).alias("found"))


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """All personal data in the documents under ``root``: counts per kind and the spans."""
    spans = find_personal_data(read_documents(spark, root))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [count(kind) for kind in range(len(KINDS))]
    return spans.select("doc_id", *counts, F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
                        spans_text(F.concat("base", "found")).alias("spans"))
