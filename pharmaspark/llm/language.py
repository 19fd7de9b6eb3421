"""Language of texts, and of the spans inside mixed texts.

Each word is scored for every language from its byte trigrams. The word's script
first rules out languages that are hardly ever written in it. A Viterbi pass with a
penalty for switching then labels spans of words, and the language that covers most of the text's
letters names the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaspark.llm.words import Words, byte_table, slices
from pharmaspark.sources.tables import table

UNKNOWN = "und"
#: Labelled texts of each language that the model is fitted on, about.
SAMPLE_TEXTS = 5000
FEATURES = 1 << 16
SWITCH_PENALTY = 12.0
#: First code points of script ranges; a word belongs to the range of its first letter.
SCRIPT_STARTS = np.array([0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0700, 0x0900, 0x0980, 0x0E00, 0x0F00,
                          0x10A0, 0x1100, 0x1200, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3100, 0x3400, 0xAC00, 0xD7B0])
_LETTER = regex.compile(r"\p{L}")
_BYTES = byte_table(b"!\"#$%&()*+,-./0123456789:;<=>?@[\\]^_`{|}~", lower=True)


@dataclass
class LanguageModel:
    """log-probabilities of features by language, and the share of each script in a language."""

    languages: list[str]
    features: np.ndarray
    scripts: np.ndarray


def _trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature number at every byte of a word (with the bytes around it), and where each word begins."""
    data = np.r_[np.uint8(32), words.data]
    sizes = words.lengths
    begin = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(words.starts - begin, sizes)
    code = data[at].astype(np.uint32) << 16 | data[at + 1].astype(np.uint32) << 8 | data[at + 2]
    return (code * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64), begin


def _scripts(words: Words) -> np.ndarray:
    """Script range of each word's first character."""
    b = words.data[words.starts[:, None] + np.arange(3)].astype(np.int64)
    code = np.where(b[:, 0] < 0xC0, b[:, 0], np.where(
        b[:, 0] < 0xE0, (b[:, 0] & 31) << 6 | b[:, 1] & 63, (b[:, 0] & 15) << 12 | (b[:, 1] & 63) << 6 | b[:, 2] & 63))
    return np.searchsorted(SCRIPT_STARTS, code, side="right") - 1


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature and script counts by language; scripts are numbered after the features."""
    total: dict[str, np.ndarray] = {}
    for batch in slices(batches, "text"):
        for lang in set(batch.column("lang").to_pylist()):
            own = batch.filter(pa.compute.equal(batch.column("lang"), lang))
            words = Words(own.column("text"), _BYTES)
            count = np.bincount(_trigrams(words)[0], minlength=FEATURES + len(SCRIPT_STARTS))
            count[FEATURES:] = np.bincount(_scripts(words), minlength=len(SCRIPT_STARTS))
            total[lang] = total.get(lang, 0) + count
    for lang, count in total.items():
        seen = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(count[seen])], names=["lang", "feature", "n"])


def fit_languages(labelled: DataFrame, id: str, text: str, lang: str, sample: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit on about `sample` texts of each language, chosen by the hash of their ids.

    Rows without a text or language are left out. Without any rows the model has no language.
    """
    rows = labelled.select(F.col(id).alias("key"), F.col(text).cast("string").alias("text"), F.col(lang).alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    size = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(size)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros((len(SCRIPT_STARTS), 0), bool))
    part = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample / size[k]))])
    chosen = rows.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < part[F.col("lang")] * (1 << 20))
    found = chosen.select("text", "lang").mapInArrow(_counts, "lang string, feature long, n long").groupBy(
        "lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    count = np.zeros((FEATURES + len(SCRIPT_STARTS), len(languages)))
    count[found["feature"], pd.Index(languages).get_indexer(found["lang"].to_pylist())] = found["n"]
    features, scripts = count[:FEATURES] + 0.1, count[FEATURES:]
    allowed = scripts >= 0.001 * np.maximum(1, scripts.sum(axis=0))
    allowed |= ~allowed.any(axis=1, keepdims=True)
    return LanguageModel(languages, np.log(features / features.sum(axis=0)).astype(np.float32), allowed)


def word_languages(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Best language of each word: the path with the highest total score less `penalty` for each switch."""
    total = scores.sum(axis=0, dtype=np.float64)
    best = int(total.argmax())
    gain = np.cumsum((scores.max(axis=1) - scores[:, best]).astype(np.float64))
    if not len(gain) or gain[-1] <= penalty:
        return np.full(len(scores), best)
    rival = np.delete(scores, best, axis=1).max(axis=1) - scores[:, best] if scores.shape[1] > 1 else -np.ones(len(scores))
    run = np.r_[0.0, np.cumsum(rival, dtype=np.float64)]
    if (run - np.minimum.accumulate(run)).max() <= penalty:  # no stretch in other languages pays for a switch
        return np.full(len(scores), best)
    state, back = scores[0].astype(np.float64), np.empty(scores.shape, np.int16)
    same = np.arange(scores.shape[1])
    for i in range(1, len(scores)):
        top = int(state.argmax())
        back[i] = np.where(state >= state[top] - penalty, same, top)
        state = np.maximum(state, state[top] - penalty) + scores[i]
    path = np.empty(len(scores), np.int64)
    path[-1] = state.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = back[i, path[i]]
    return path


def label_languages(docs: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every text, from the text alone.

    Returns one row per input row: the id, lang_pred, score (share of the text's letters
    in that language, 0 to 1) and spans, a list of (lang, first_word, n_words). A null text, one
    without letters, or any text under an empty model gives `und`, score 0 and no spans.
    Other columns are ignored; ids may repeat or be null.
    """
    names = np.array(model.languages, dtype=object)
    span = pa.list_(pa.struct({"lang": pa.string(), "first_word": pa.int64(), "n_words": pa.int64()}))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), _BYTES)
            if len(words) and len(names):
                features, begin = _trigrams(words)
                scores = np.add.reduceat(model.features[features], begin, axis=0)
                scores[~model.scripts[_scripts(words)]] -= 1000
            labels, shares, spans = [], [], []
            for row, value in enumerate(batch.column("text")):
                a, b = words.first[row], words.first[row + 1]
                if a == b or not len(names) or not _LETTER.search(value.as_py()):
                    labels.append(UNKNOWN), shares.append(0.0), spans.append([])
                    continue
                path = word_languages(scores[a:b])
                letters = np.bincount(path, weights=words.lengths[a:b], minlength=len(names))
                labels.append(names[letters.argmax()])
                shares.append(float(letters.max() / letters.sum()))
                heads = np.flatnonzero(np.r_[True, path[1:] != path[:-1]])
                spans.append([{"lang": names[path[h]], "first_word": int(h), "n_words": int(n)}
                              for h, n in zip(heads, np.diff(np.r_[heads, b - a]))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(labels, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, span)],
                names=["key", "lang_pred", "score", "spans"])

    rows = docs.select(F.col(id).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, (
        f"key {rows.schema['key'].dataType.simpleString()}, lang_pred string, score double, "
        "spans array<struct<lang: string, first_word: long, n_words: long>>")).withColumnRenamed("key", id)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language, learned from the two thirds that are not held out."""
    docs = table(spark, tables, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = fit_languages(docs.where(~held_out), "doc_id", "text", "lang")
    return label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
