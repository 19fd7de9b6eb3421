"""Find personal data in texts, and the terms near it that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their
form. They are the protected entities. A term that the corpus shows again and again
beside one entity, and hardly anywhere else, reveals that entity even when it is
removed, wherever the term stands. How much it reveals is the share of the entity's information content that
the term carries: pointwise mutual information over the entity's own surprisal.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaspark.llm.scratch import Scratch
from pharmaspark.llm.words import slices
from pharmaspark.sources.tables import table

KINDS = ("email", "ip", "card", "phone")
#: A term is generalised if it carries this share of an entity's information ...
DISCLOSURE = 0.8
#: ... and was seen beside it in at least this many different passages.
PASSAGES = 3
NEARBY = 80
#: Up to this many terms go to the texts; beyond it, the texts' words are joined with them.
BROADCAST_TERMS = 1_000_000
#: Likewise for the digests of texts that have copies (about 16 MB).
BROADCAST_COPIES = 1_000_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,40}")
_DIGITS = re.compile(r"[^0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards: the same spans as a search from the left, in linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", at + 1)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) in code points, by kind and start; matches that fail their check are dropped."""
    found = [(0, a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _DIGITS.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_DIGITS.sub("", m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def _words(text: str, spans: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """The words of a text that do not touch its spans, in order."""
    taken, n, end = sorted((a, b) for _, a, b in spans), 0, 0
    for m in _TERM.finditer(text):
        while n < len(taken) and taken[n][0] < m.end():
            end = max(end, taken[n][1])
            n += 1
        if end <= m.start():
            yield m


def _terms(text: str, spans: list[tuple[int, int, int]]) -> set[str]:
    """The different terms of a text outside its spans."""
    return {w.lower() for w in set(m[0] for m in _words(text, spans))} if spans else {w.lower() for w in set(_TERM.findall(text))}


def _nearby(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every term whose whole word stands near an entity, with the entity, the text's digest and the passage."""
    number = lambda s: xxhash.xxh64_intdigest(s.encode()) - (1 << 63)
    for batch in slices(batches, "text"):
        near = []
        for digest, text in zip(batch.column("digest").to_pylist(), batch.column("text")):
            text = text.as_py() or ""
            if not (spans := personal_spans(text)):
                continue
            words = [*_words(text, spans)]
            starts, ends = [m.start() for m in words], [m.end() for m in words]
            for kind, a, b in spans:
                beside = [m[0].lower() for m in words[bisect_left(starts, a - NEARBY) : bisect_left(ends, b + NEARBY + 1)]]
                entity, passage = number(f"{KINDS[kind]}:{text[a:b]}"), number(" ".join(beside))
                near += [(entity, digest, passage, term) for term in set(beside)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([n[i] for n in near], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string()))],
            names=["entity", "digest", "passage", "term"])


def _few(terms: DataFrame) -> frozenset[str] | None:
    """The terms, if they are few enough to go to every text."""
    return frozenset(terms.toArrow()["term"].to_pylist()) if terms.count() <= BROADCAST_TERMS else None


def _uses(known: frozenset[str] | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many texts use each term of `known`, or each term at all; the copies of a text share a count of one."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            count: Counter = Counter()
            for copies, text in zip(batch.column("copies").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                terms = _terms(text, personal_spans(text))
                for term in terms if known is None else terms & known:
                    count[term] += 1 / copies
            yield pa.RecordBatch.from_arrays([pa.array(list(count), pa.string()), pa.array(list(count.values()), pa.float64())], names=["term", "count"])

    return run


def _scan(known: frozenset[str] | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Base spans of each text, and the places of its terms of `known`, or of all its terms."""
    places = pa.list_(pa.struct({"term": pa.string(), "start": pa.int64(), "end": pa.int64()}))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, joined, terms = [], [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = personal_spans(text)
                kinds = [kind for kind, _, _ in spans]
                counts.append([kinds.count(k) for k in range(4)])
                joined.append(",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans))
                some = known is None or known and not known.isdisjoint(_terms(text, spans))
                terms.append([{"term": term, "start": m.start(), "end": m.end()} for m in _words(text, spans)
                              if (term := m[0].lower()) and (known is None or term in known)] if some else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("key"), *(pa.array([c[k] for c in counts], pa.int64()) for k in range(4)),
                 pa.array([hashlib.sha256(s.encode()).hexdigest() for s in joined]), pa.array(joined), pa.array(terms, places)],
                names=["row", "key", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "terms"])

    return run


def revealing_terms(near: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """(entity, term): terms that disclose at least `DISCLOSURE` of an entity, judged on the whole corpus.

    All frequencies are numbers of different texts: those with the term beside the entity,
    and those that use it anywhere. A text counts once however often it is copied.
    """
    pairs = scratch.save("pairs", near.groupBy("entity", "term").agg(
        F.count_distinct("passage").alias("passages"), F.count_distinct("digest").alias("both")).where(F.col("passages") >= PASSAGES))
    terms = scratch.save("terms", pairs.select("term").distinct())
    if not terms.take(1):
        return pairs.select("entity", "term")
    copied = scratch.save("copied", texts.groupBy("digest").agg(F.count("*").alias("copies")).where("copies > 1"))
    size = copied.agg(F.count("*").alias("texts"), F.coalesce(F.sum("copies"), F.lit(0)).alias("rows")).first()
    total = texts.count() - size.rows + size.texts
    counted = texts.join(F.broadcast(copied) if size.texts <= BROADCAST_COPIES else copied, "digest", "left").select(
        "text", F.coalesce("copies", F.lit(1)).alias("copies"))
    # Counted before the join, which then has one row a term however many texts use it.
    used = scratch.save("used", counted.mapInArrow(_uses(_few(terms)), "term string, count double").groupBy("term").agg(
        F.round(F.sum("count")).alias("count")).join(terms, "term"))
    share = lambda c: F.greatest(F.lit(1.0), F.lit(float(total)) / c)
    entity = pairs.groupBy("entity").agg(F.max("both").alias("seen"))
    return (
        pairs.join(used, "term").join(entity, "entity")
        .where(F.log(share(F.col("seen")) * F.least(F.lit(1.0), F.col("both") / F.col("count")))
               >= DISCLOSURE * F.log(share(F.col("seen"))))
        .select("entity", "term")
    )


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in every text.

    Returns one row per input row: the id, n_email, n_ip, n_card, n_phone, base_sha256
    (of the spans found by form) and spans: `kind:start:end` joined by commas, in code
    points with an exclusive end, by kind and then start. Every place of a term that reveals
    an entity follows as kind `term`, also in texts without the entity. A null text
    counts as empty. Other columns are ignored; ids may repeat or be null.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    texts = docs.select(F.col(id).alias("key"), F.col(text).cast("string").alias("text"))
    digested = texts.select("text", F.xxhash64("text").alias("digest"))
    near = scratch.save("near", digested.mapInArrow(_nearby, "entity long, digest long, passage long, term string"))
    reveal = scratch.save("reveal", revealing_terms(near, digested, scratch).select("term").distinct())
    scratch.drop("near", "pairs", "terms", "copied", "used")
    known = _few(reveal)
    found = texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_scan(known), (
        f"row long, key {texts.schema['key'].dataType.simpleString()}, n_email long, n_ip long, n_card long, n_phone long, "
        "base_sha256 string, spans string, terms array<struct<term: string, start: long, end: long>>"))
    if known is None:
        found = scratch.save("found", found)
        places = found.select("row", F.inline("terms")).join(reveal, "term").groupBy("row").agg(
            F.array_sort(F.collect_list(F.struct("start", "end"))).alias("terms"))
        found = found.drop("terms").join(places, "row", "left")
    added = F.transform("terms", lambda t: F.concat_ws(":", F.lit("term"), t["start"], t["end"]))
    return found.select(
        F.col("key").alias(id), "n_email", "n_ip", "n_card", "n_phone", "base_sha256",
        F.concat_ws(",", F.when(F.col("spans") != "", F.col("spans")), added).alias("spans"))


def sanitise(text: str, spans: str) -> str:
    """`text` with every span of `find_personal_data` replaced by its kind in brackets."""
    out, done = [], 0
    for start, end, kind in sorted((int(a), int(b), k) for k, a, b in (s.split(":") for s in spans.split(",") if s)):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's personal data, by kind and place."""
    return find_personal_data(table(spark, tables, "documents"))
