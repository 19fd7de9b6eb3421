"""Remove word passages that occur more than once in a corpus.

The corpus is read as a compacted de Bruijn graph of word sequences. Every window of
`window` words is an edge; consecutive windows that share their anchor (the short
word sequence with the least hash inside the window) form a path without branches
and travel as one row. Equal windows always have equal anchors, so joins on the anchor find
every repeat:

1. a path whose anchor occurs once holds no repeat and is dropped;
2. equal paths repeat as a whole, at the coordinates of each occurrence;
3. where paths with one anchor differ, the graph branches. One source of each
   distinct path is read again at its coordinates and compared window by window.

A window is identified by its anchor and its own hash, 128 bits together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaspark.llm.scratch import Scratch
from pharmaspark.llm.words import Sequences, Words, mix, slices, sliding_min
from pharmaspark.sources.tables import table

WINDOW = 35
_ORDER_BITS = np.uint64((1 << 28) - 1)


def _window_anchors(words: Words, seq: Sequences, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word of each window, its anchor's position, hash of the anchor at each position)."""
    size = max(1, min(6, window // 2))
    if len(words) < window:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64)
    anchors = seq.of(np.arange(len(words) - size + 1), size)
    ranked = (mix(anchors) & ~_ORDER_BITS) | np.arange(len(anchors), dtype=np.uint64)
    at = (sliding_min(ranked, window - size + 1) & _ORDER_BITS).astype(np.int64)
    starts = np.arange(len(words) - window + 1)
    inside = words.first[1:][words.text_of_word()[starts]] >= starts + window
    return starts[inside], at[inside], anchors


def _paths(window: int):
    """Map texts to their unbranched paths: anchor, path hash, key, first word, number of windows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            seq = Sequences(words.hashes)
            starts, at, anchors = _window_anchors(words, seq, window)
            if not len(starts):
                continue
            row = words.text_of_word()[starts]
            heads = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (row[1:] != row[:-1])])
            counts = np.diff(np.r_[heads, len(starts)])
            begin, row = starts[heads], row[heads]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors[at[heads]].view(np.int64)),
                    pa.array(seq.of(begin, counts + window - 1).view(np.int64)),
                    batch.column("key").take(pa.array(row)),
                    pa.array((begin - words.first[row]).astype(np.int32)),
                    pa.array(counts.astype(np.int32)),
                ],
                names=["anchor", "path", "key", "start", "windows"],
            )

    return run


def _branch_windows(window: int):
    """Map texts with listed paths to the hash of every window on those paths."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            seq = Sequences(words.hashes)
            spans = batch.column("spans")
            row = np.repeat(np.arange(len(batch)), spans.value_lengths().to_numpy(zero_copy_only=False))
            flat = spans.flatten()
            field = lambda name: flat.field(name).to_numpy(zero_copy_only=False)
            counts = field("windows").astype(np.int64)
            each = np.repeat(np.arange(len(counts)), counts)
            offset = np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = field("start")[each] + offset
            inside = start + window <= np.diff(words.first)[row[each]]
            each, start = each[inside], start[inside]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(field("anchor")[each]),
                    pa.array(seq.of(words.first[row[each]] + start, window).view(np.int64)),
                    batch.column("key").take(pa.array(row[each])),
                    pa.array(start.astype(np.int32)),
                ],
                names=["anchor", "hash", "key", "start"],
            )

    return run


def repeated_spans(texts: DataFrame, window: int, scratch: Scratch) -> DataFrame:
    """(key, start, windows): runs of windows, from word `start` of text `key`, that also start elsewhere.

    `texts` has the columns key and text. A row that occurs twice counts as two texts.
    """
    key = texts.schema["key"].dataType.simpleString()
    paths = scratch.save("paths", texts.mapInArrow(
        _paths(window), f"anchor long, path long, key {key}, start int, windows int"))
    anchors = scratch.save("anchors", paths.groupBy("anchor").count().where("count > 1").select("anchor"))
    live = scratch.save("live", paths.join(anchors, "anchor"))
    scratch.drop("paths", "anchors")
    classes = scratch.save("classes", live.groupBy("anchor", "path").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "windows")).alias("at")))
    whole = live.join(classes.where("n > 1").select("anchor", "path"), ["anchor", "path"])
    branching = scratch.save("branching", classes.groupBy("anchor").count().where("count > 1").select("anchor"))
    sources = (
        classes.join(branching, "anchor")
        .select("anchor", "n", "at.*")
        .groupBy("key").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("spans"))
    )
    compared = scratch.save("compared", texts.join(sources, "key").select("key", "text", "spans").mapInArrow(
        _branch_windows(window), f"anchor long, hash long, key {key}, start int"))
    repeats = scratch.save("repeats", compared.groupBy("anchor", "hash").count().where("count > 1").drop("count"))
    single = compared.join(repeats, ["anchor", "hash"]).select("key", "start", F.lit(1).alias("windows"))
    return whole.select("key", "start", "windows").unionByName(single)


def _cut(window: int):
    """Map texts and their repeated spans to the digest of what is left."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n_words, n_removed, kept, digests = [], [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                words = (text or "").encode().split()
                n_words.append(len(words))
                if spans:
                    edge = np.zeros(len(words) + 1, np.int32)
                    for span in spans:
                        edge[min(span["start"], len(words))] += 1
                        edge[min(span["start"] + span["windows"] + window - 1, len(words))] -= 1
                    words = [w for w, covered in zip(words, np.cumsum(edge).tolist()) if not covered]
                n_removed.append(n_words[-1] - len(words))
                left = b" ".join(words)
                kept.append(left.decode())
                digests.append(hashlib.sha256(left).hexdigest())
            columns = {"n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                       "kept_text": pa.array(kept, pa.string()), "kept_sha256": pa.array(digests, pa.string())}
            yield pa.RecordBatch.from_arrays([batch.column("key"), *columns.values()], names=["key", *columns])

    return run


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Cut every word that lies in a window of `window` words whose words also start elsewhere.

    Windows are judged on the texts as given, and the same text counts as elsewhere.
    Returns one row per input row: the id, n_words, n_removed, kept_text (kept words
    joined by one space) and kept_sha256. A null text has no words; other columns of
    `docs` are ignored. Ids should be unique: rows that share an id are cut at each
    other's repeats too, and rows with a null id are neither compared nor cut.
    """
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    texts = docs.select(F.col(id).alias("key"), F.col(text).cast("string").alias("text"))
    spans = repeated_spans(texts.where("key is not null"), window, scratch).groupBy("key").agg(
        F.collect_list(F.struct("start", "windows")).alias("spans"))
    key = texts.schema["key"].dataType.simpleString()
    return texts.join(spans.hint("shuffle_hash"), "key", "left").select("key", "text", "spans").mapInArrow(
        _cut(window), f"key {key}, n_words long, n_removed long, kept_text string, kept_sha256 string",
    ).withColumnRenamed("key", id)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's word counts and digest after its repeated 35-word passages are cut."""
    return remove_repeated_passages(table(spark, tables, "documents")).drop("kept_text")
