"""Toxicity of texts from two class-conditional Kneser-Ney word models.

As in Kneser-Ney smoothing, a word's counts are the numbers of different texts that use
it, each class's count is discounted, and what the discount takes is given back
through backoff counts that both classes share. A word is only evidence where a
class departs from the shared rate by more than the discount, so rare words and chance
differences score zero. A text's score compares its log-likelihood under the toxic and
the ordinary model, per word, and a logistic curve fitted on labelled texts that the
models have not seen turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaspark.llm.scratch import Scratch
from pharmaspark.llm.words import Words, byte_table, slices
from pharmaspark.sources.tables import table

DISCOUNT = 3.0
DISCOUNT_DEVIATIONS = 2.0
#: Weight of the shared backoff model against a class's own counts.
BACKOFF = 10.0
LEVELS = 2000
#: Up to this many labels (about 16 MB) go to the texts; beyond it, texts and labels meet in a shuffle.
BROADCAST_LABELS = 1_000_000
#: Up to this many words of evidence (about 32 MB) go to the texts; beyond it, the texts' words are joined with them.
BROADCAST_WORDS = 2_000_000

_BYTES = byte_table(b"!\"#$%&()*+,-./0123456789:;<=>?@[\\]^_`{|}~", lower=True)


@dataclass
class ToxicityModel:
    """Log-likelihood ratio of each word that is evidence, and the curve from a text's mean ratio to a probability."""

    evidence: DataFrame
    intercept: float = 0.0
    slope: float = 1.0

    def probability(self, ratio: Column) -> Column:
        return 1 / (1 + F.exp(-(F.lit(self.intercept) + F.lit(self.slope) * ratio)))


def _different(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different words, by text: the text's row number, the word's hash, and how often it occurs."""
    text, word = words.text_of_word(), words.hashes.view(np.int64)
    order = np.lexsort((word, text))
    text, word = text[order], word[order]
    new = np.ones(len(word), bool)
    new[1:] = (text[1:] != text[:-1]) | (word[1:] != word[:-1])
    first = np.flatnonzero(new)
    return text[first], word[first], np.diff(np.r_[first, len(word)])


def _text_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and ordinary texts each word occurs."""
    for batch in slices(batches, "text"):
        text, word, _ = _different(Words(batch.column("text"), _BYTES))
        label = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        word, place = np.unique(word, return_inverse=True)
        toxic = np.bincount(place, label[text], len(word)).astype(np.int64)
        ordinary = np.bincount(place, minlength=len(word)) - toxic
        yield pa.RecordBatch.from_arrays([*map(pa.array, (word, ordinary, toxic))], names=["word", "ordinary", "toxic"])


def word_evidence(counts: DataFrame) -> DataFrame:
    """(word, ratio): log P(word | toxic) - log P(word | ordinary) from the classes' text counts, where it is not zero."""
    totals = counts.agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).first()
    if not totals.ordinary or not totals.toxic:
        return counts.select("word", F.lit(0.0).alias("ratio")).where("false")
    total = float(totals.ordinary + totals.toxic)
    shared = F.col("ordinary") + F.col("toxic")
    expected = shared * F.lit(totals.toxic / total)
    excess = F.col("toxic") - expected
    spread = F.sqrt(F.least(expected, shared - expected))
    kept = F.signum(excess) * F.greatest(F.abs(excess) - DISCOUNT - DISCOUNT_DEVIATIONS * spread, F.lit(0.0))
    backoff = BACKOFF * shared / total
    ratio = F.log(((expected + kept) / totals.toxic + backoff) / ((shared - expected - kept) / totals.ordinary + backoff))
    return counts.where(kept != 0).select("word", ratio.alias("ratio"))


def _joined_ratios(rows: DataFrame, evidence: DataFrame, scratch: Scratch) -> DataFrame:
    """`mean_ratios` by a join of the texts' words with the evidence, for evidence of any size."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), _BYTES)
            text, word, times = _different(words)
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            uses = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(word), pa.array(times)], ["word", "times"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("key"), pa.array(np.diff(words.first)), uses], names=["row", "key", "size", "uses"])

    # Ids may repeat or be null, so every text has a written number of its own.
    texts = scratch.save("texts", rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        run, f"row long, key {rows.schema['key'].dataType.simpleString()}, size long, uses array<struct<word: long, times: long>>"))
    sums = texts.select("row", F.inline("uses")).join(evidence, "word").groupBy("row").agg(F.sum(F.col("times") * F.col("ratio")).alias("total"))
    return texts.select("row", "key", "size").join(sums, "row", "left").select(
        "key", F.coalesce(F.col("total") / F.col("size"), F.lit(0.0)).alias("ratio"))


def mean_ratios(docs: DataFrame, evidence: DataFrame, scratch: Scratch, id: str, text: str) -> DataFrame:
    """(key, ratio): the mean word ratio of every text, 0 for a text without words."""
    rows = docs.select(F.col(id).alias("key"), F.col(text).cast("string").alias("text"))
    if evidence.count() > BROADCAST_WORDS:
        return _joined_ratios(rows, evidence, scratch)
    found = evidence.toArrow().sort_by("word")
    # The last entry is found by words that are greater than all others.
    known = np.r_[found["word"].to_numpy(), np.iinfo(np.int64).max]
    ratios = np.r_[found["ratio"].to_numpy(), 0.0]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), _BYTES)
            word = words.hashes.view(np.int64)
            place = np.searchsorted(known, word)
            total = np.r_[0.0, np.cumsum(np.where(known[place] == word, ratios[place], 0.0))]
            size = np.diff(words.first)
            mean = (total[words.first[1:]] - total[words.first[:-1]]) / np.maximum(size, 1)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(mean)], names=["key", "ratio"])

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, ratio double")


def _logistic(x: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the likeliest logistic curve through counted labels (lightly regularised)."""
    n = toxic + ordinary
    if not n.sum():
        return 0.0, 1.0
    scale = np.sqrt(np.average(x**2, weights=n)) or 1.0
    design, w = np.c_[np.ones(len(x)), x / scale], np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), design.T @ (toxic - n * p) - 0.1 * w)
        w += step * min(1.0, 2 / (np.abs(step).max() + 1e-12))
    return float(w[0]), float(w[1] / scale)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, scratch: Scratch, id: str = "doc_id", text: str = "text", label: str = "toxic",
) -> tuple[ToxicityModel, DataFrame]:
    """Fit on all labelled texts, and return the model and the mean ratio of every text of `docs`.

    Texts are split by the hash of their ids: three quarters are counted, the others place the
    curve. Rows without a text, an id or a label are left out of the fit. `labels` holds
    the ids to learn from; those missing in `docs` are ignored.
    """
    texts = docs.select(F.col(id).alias("key"), F.col(text).cast("string").alias("text"))
    marks = labels.where(F.col(label).isNotNull()).groupBy(F.col(id).alias("key")).agg(F.max(label).cast("int").alias("toxic"))
    marks = scratch.save("marks", marks)
    if marks.count() <= BROADCAST_LABELS:
        marks = F.broadcast(marks)
    counted = F.pmod(F.xxhash64("key"), F.lit(4)) > 0
    counts = scratch.save("counts", texts.where(counted & F.col("text").isNotNull()).join(marks.where(counted), "key").select("text", "toxic").mapInArrow(
        _text_counts, "word long, ordinary long, toxic long").groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))
    model = ToxicityModel(scratch.save("evidence", word_evidence(counts)))
    ratios = scratch.save("ratios", mean_ratios(docs, model.evidence, scratch, id, text))
    scratch.drop("counts", "texts")
    level = F.round(F.col("ratio") * LEVELS) / LEVELS
    curve = ratios.join(marks.where(~counted), "key").groupBy(level.alias("x")).agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")).toPandas().astype(float)
    model.intercept, model.slope = _logistic(*(curve[c].to_numpy() for c in ("x", "toxic", "ordinary")))
    return model, ratios


def score_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """Probability that each text is toxic, learned from `labels` (id, 0 or 1).

    Returns one row per input row: the id, score (0 to 1) and predicted (1 from 0.5 on). A null
    or empty text gets the score of a text without evidence. Other columns are
    ignored; ids may repeat or be null. Without labels of both classes no word is
    evidence and every text gets the same score.
    """
    model, ratios = fit_toxicity(docs, labels, Scratch(docs.sparkSession, "toxicity"), id, text, label)
    score = model.probability(F.col("ratio"))
    return ratios.select(F.col("key").alias(id), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def held_out(id: str = "doc_id") -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.pmod(F.crc32(F.col(id).cast("string")), F.lit(5)) == 0


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity, learned from the four fifths that are not held out."""
    labels = table(spark, tables, "labels").where(~held_out())
    scores = score_toxicity(table(spark, tables, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
