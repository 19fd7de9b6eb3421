"""A log-bilinear language model over all words of a corpus, trained by noise-contrastive estimation.

The model predicts the unit of the next token from the units of the tokens before it: each of
the most frequent words is a unit of its own, and all others are grouped by their last two
bytes, which carry inflection, punctuation and language. A unit's probability comes from a vector
for every place before the token and one for the token itself. Inside a group, words
share its probability by their counts in the whole corpus, so the vocabulary has no limit
and the probabilities of all words, one unseen word of each group included, add up to one.

Every task trains on all of its texts, starting from the unigram model, and the mean of
the tasks' vectors is used. Scoring normalises over all units with one matrix product
for a block of tokens.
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

#: Words with a unit of their own (the end of a text is one of them), and groups of other words.
OWN, GROUPS = 128, 128
UNITS = OWN + GROUPS
#: Tokens before a token that predict it, and the size of the vectors.
CONTEXT, SIZE = 3, 8
#: Training: tokens of a step, noise units drawn for it, step size, and tokens that a task sees at least (if there are as many).
STEP, NOISE, RATE, TASK_TOKENS = 2048, 24, 0.2, 1 << 21
#: At most so many words, the most frequent ones, are sent to the texts with their counts (16 MB); the rest meet them in a join.
SENT_WORDS = 1 << 20
#: Stands for the end of a text among the hashes of words.
END = 0

_BYTES = byte_table(lower=True)


def _groups(words: Words) -> np.ndarray:
    """The group of each word, by its last two bytes."""
    last = words.starts + words.lengths - 1
    before = np.where(words.lengths > 1, words.data[last - 1], 0).astype(np.uint64)
    ending = words.data[last].astype(np.uint64) * np.uint64(256) + before
    return ((ending * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(57)).astype(np.int64) % GROUPS


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a slice of texts, with its group."""
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"), _BYTES)
        word, first, n = np.unique(words.hashes.view(np.int64), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[END, word]), pa.array(np.r_[0, _groups(words)[first]]), pa.array(np.r_[batch.num_rows, n])], names=["word", "group", "n"])


@dataclass
class LanguageModel:
    """Counts of all words (a table), and what is sent to the texts: the frequent words' counts, the units and the vectors."""

    counts: DataFrame
    tokens: int
    distinct: int
    words: np.ndarray  # sorted hashes of the frequent words
    word_counts: np.ndarray
    own: np.ndarray  # sorted hashes of the words that are units
    share: np.ndarray  # of each unit in the corpus
    group_mass: np.ndarray  # of each unit, what its words' counts (plus a half) are divided by
    context: np.ndarray  # place x unit x size
    target: np.ndarray  # unit x size
    bias: np.ndarray

    def __getstate__(self) -> dict:
        """Tasks get all but the table."""
        return self.__dict__ | {"counts": None}

    def units(self, words: Words) -> np.ndarray:
        """The unit of each word."""
        place = np.minimum(np.searchsorted(self.own, words.hashes.view(np.int64)), len(self.own) - 1)
        return np.where(self.own[place] == words.hashes.view(np.int64), place, OWN + _groups(words))

    def tokens_of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The units of all tokens, an end after each text, and of those before them (ends, in front of a text)."""
        end = np.int16(np.searchsorted(self.own, END))
        texts = len(words.first) - 1
        first = words.first + np.arange(texts + 1)
        units = np.full(first[-1], end, np.int16)
        units[np.arange(len(words)) + words.text_of_word()] = self.units(words)
        before = np.full((CONTEXT, len(units)), end, np.int16)
        for place in range(CONTEXT):
            before[place, place + 1 :] = units[: -place - 1]
            for ahead in range(place + 1):
                heads = first[:-1] + ahead
                before[place, heads[heads < first[1:]]] = end
        return units, before


def _unit_sums(units: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of the rows of `values` for each unit."""
    flat = (units[:, None].astype(np.int64) * SIZE + np.arange(SIZE)).ravel()
    return np.bincount(flat, values.ravel(), UNITS * SIZE).reshape(UNITS, SIZE).astype(np.float32)


class _Trainer:
    """Noise-contrastive steps on the vectors of one task, each with a rate that falls with its past gradients."""

    def __init__(self, model: LanguageModel):
        self.rng = np.random.default_rng(0)
        self.share, self.noise_level = model.share, np.log(NOISE * np.maximum(model.share, 1e-12)).astype(np.float32)
        self.weights = [*model.context.copy(), model.target.copy(), model.bias.copy()]
        self.past = [np.full_like(w, 1e-2) for w in self.weights]
        self.seen = 0

    def step(self, units: np.ndarray, before: np.ndarray) -> None:
        *context, target, bias = self.weights
        h = sum(c[b] for c, b in zip(context, before))
        noise = self.rng.choice(UNITS, NOISE, p=self.share)
        real = 1 / (1 + np.exp((h * target[units]).sum(axis=1) + (bias - self.noise_level)[units]))
        drawn = -1 / (1 + np.exp(-(h @ target[noise].T + (bias - self.noise_level)[noise])))
        back = real[:, None] * target[units] + drawn @ target[noise]
        slopes = [_unit_sums(b, back) for b in before] + [_unit_sums(units, real[:, None] * h), np.bincount(units, real, UNITS).astype(np.float32)]
        np.add.at(slopes[-2], noise, drawn.T @ h)
        np.add.at(slopes[-1], noise, drawn.sum(axis=0))
        for weight, past, slope in zip(self.weights, self.past, slopes):
            slope /= len(units)
            past += slope * slope
            weight += RATE * slope / np.sqrt(past)
        self.seen += len(units)


def _train(model: LanguageModel, texts: DataFrame) -> None:
    """Train the vectors on all texts: each task by itself, then their mean, weighted by tokens."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = _Trainer(model)
        for batch in slices(batches, "text"):
            units, before = model.tokens_of(Words(batch.column("text"), _BYTES))
            order = trainer.rng.permutation(len(units))
            for at in range(0, len(order), STEP):
                some = order[at : at + STEP]
                trainer.step(units[some], before[:, some])
        if trainer.seen:
            values = np.concatenate([w.ravel() for w in trainer.weights]).astype(float) * trainer.seen
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values), pa.array(np.full(len(values), trainer.seen))], names=["place", "value", "seen"])

    tasks = max(1, model.tokens // TASK_TOKENS)
    mean = texts.coalesce(tasks).mapInArrow(run, "place long, value double, seen long").groupBy("place").agg(
        (F.sum("value") / F.sum("seen")).alias("value")).toArrow().sort_by("place")["value"].to_numpy().astype(np.float32)
    cut = CONTEXT * UNITS * SIZE
    model.context, model.target, model.bias = (
        mean[:cut].reshape(CONTEXT, UNITS, SIZE), mean[cut:-UNITS].reshape(UNITS, SIZE), mean[-UNITS:])


def fit_language_model(docs: DataFrame, scratch: Scratch, text: str = "text") -> LanguageModel:
    """Count the words of all texts of `docs` and train the model on them. A null text counts as empty."""
    texts = docs.select(F.col(text).cast("string").alias("text"))
    counts = scratch.save("counts", texts.mapInArrow(_count, "word long, group long, n long").groupBy("word").agg(
        F.sum("n").alias("n"), F.max("group").alias("group")))
    level = F.floor(8 * F.log2("n"))
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).orderBy(F.desc("level")).collect()
    sent = np.cumsum([r.words for r in levels]) <= SENT_WORDS
    lowest = min((r.level for r, s in zip(levels, sent) if s), default=1 << 20)
    is_sent = (level >= lowest) | (F.col("word") == END)
    frequent = counts.where(is_sent).toArrow().sort_by("word")
    word, n, group = (frequent[c].to_numpy() for c in ("word", "n", "group"))

    own = np.r_[np.flatnonzero(word == END), np.setdiff1d(np.lexsort((word, -n)), np.flatnonzero(word == END), assume_unique=True)][:OWN]
    own = np.sort(own)
    groups = np.zeros((2, UNITS))
    for r in counts.groupBy("group").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        groups[:, OWN + r.group] = r.n, r.words
    np.subtract.at(groups[0], OWN + group[own], n[own])
    np.subtract.at(groups[1], OWN + group[own], 1)
    mass = groups[0] + (groups[1] + 1) / 2
    mass[: len(own)], mass[len(own) : OWN] = n[own] + 0.5, 0.0
    share = mass / mass.sum()
    start = np.random.default_rng(0).normal(0, 0.3, (UNITS, SIZE)).astype(np.float32)
    model = LanguageModel(
        counts.where(~is_sent), sum(r.n for r in levels), sum(r.words for r in levels), word, n,
        word[own] if len(own) else np.array([END]), share, mass, np.zeros((CONTEXT, UNITS, SIZE), np.float32), start,
        np.log(np.maximum(share, 1e-12)).astype(np.float32))
    if model.tokens:
        _train(model, texts)
    return model


def score_texts(docs: DataFrame, model: LanguageModel, scratch: Scratch, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of each text, its end included.

    Returns one row per input row: the id, n_tokens (words and one end), n_known (tokens that the
    model's corpus holds), base_score (by smoothed counts alone) and score (by the model). A
    null text counts as empty. Ids may repeat or be null; other columns are ignored.
    """
    rows = docs.select(F.col(id).alias("key"), F.col(text).cast("string").alias("text"), F.monotonically_increasing_id().alias("row"))
    known, counts = model.words, np.log10(model.word_counts + 0.5)
    weights = np.vstack([model.target.T, model.bias])
    mass = np.log10(np.maximum(model.group_mass, 0.5))
    everything = np.log10(model.tokens + 0.5 * (model.distinct + 1))

    def predicted(units: np.ndarray, before: np.ndarray) -> np.ndarray:
        """log10 of each unit's probability after the units before it."""
        out, ones = np.empty(len(units)), np.ones(UNITS, np.float32)
        for at in range(0, len(units), 4096):
            some = slice(at, at + 4096)
            h = np.ones((len(units[some]), SIZE + 1), np.float32)
            h[:, :SIZE] = sum(c[b] for c, b in zip(model.context, before[:, some]))
            scores = np.clip(h @ weights, -60, 60)
            chosen = scores[np.arange(len(scores)), units[some]]
            out[some] = chosen - np.log(np.exp(scores, out=scores) @ ones)
        return out / np.log(10)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), _BYTES)
            units, before = model.tokens_of(words)
            first = words.first + np.arange(batch.num_rows + 1)
            word = np.full(len(units), END)
            word[np.arange(len(words)) + words.text_of_word()] = words.hashes.view(np.int64)
            place = np.minimum(np.searchsorted(known, word), max(len(known) - 1, 0))
            found = known[place] == word if len(known) else np.zeros(len(word), bool)
            count = np.where(found, counts[place], 0.0) if len(known) else np.zeros(len(word))
            score = predicted(units, before) + np.where(units >= OWN, count - mass[units], 0.0)
            # Words that were not sent are looked up in the table, each once for a text.
            rare = np.flatnonzero(~found)
            text = np.searchsorted(first, rare, "right") - 1
            order = np.lexsort((word[rare], text))
            rare, text = word[rare][order], text[order]
            new = np.flatnonzero(np.r_[True, (rare[1:] != rare[:-1]) | (text[1:] != text[:-1])][: len(rare)])
            ends = np.searchsorted(text[new], np.arange(batch.num_rows + 1)).astype(np.int32)
            uses = pa.StructArray.from_arrays([pa.array(rare[new]), pa.array(np.diff(np.r_[new, len(rare)]))], ["word", "times"])
            total = lambda x: pa.array(np.add.reduceat(x, first[:-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("key"), pa.array(np.diff(first)), total(found.astype(np.int64)), total(count - everything), total(score),
                 pa.ListArray.from_arrays(pa.array(ends), uses)],
                names=["row", "key", "n_tokens", "n_known", "base_score", "score", "rare"])

    texts = scratch.save("texts", rows.mapInArrow(
        run, f"row long, key {rows.schema['key'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double, "
        "rare array<struct<word: long, times: long>>"))
    looked_up = texts.select("row", F.inline("rare")).join(model.counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("part"))
    plus = lambda name, part: (F.col(name) + F.coalesce(part, F.lit(0))).alias(name)
    return texts.drop("rare").join(looked_up, "row", "left").select(
        F.col("key").alias(id), "n_tokens", plus("n_known", "more"), plus("base_score", "part"), plus("score", "part"))


def held_out(id: str = "doc_id") -> Column:
    """A fifth of all documents, which the model never learns from."""
    return F.pmod(F.crc32(F.col(id).cast("string")), F.lit(5)) == 1


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's probability under a model of the four fifths that are not held out."""
    docs, scratch = table(spark, tables, "documents"), Scratch(spark, "language-model")
    model = fit_language_model(docs.where(~held_out()), scratch)
    return score_texts(docs, model, scratch).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
