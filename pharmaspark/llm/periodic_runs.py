"""Stretches of words that repeat with a fixed period, found through synchronising positions.

At every scale t (8, 16, 32 ... words), the hashes of all stretches of t words pick about two
positions in t; whether a position is picked depends only on the 2t words from it on, so equal
passages have equal positions. Two neighbouring picks with the same 2t words propose their
distance as a period, which is then compared word by word. Inside a run whose period is far
below t no position can be picked consistently; such regions are known from the
smaller scales and left out. Periods below 8 words are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmaspark.llm.words import Words, mix, slices, sliding_min

#: A run holds its period at least so many times, and at least so many words.
TIMES = 4
LEAST_WORDS = 6
_DIRECT = 8
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stretches of true entries begin and end."""
    edges = np.flatnonzero(np.diff(np.r_[False, same, False]))
    return edges[::2], edges[1::2]


def _short_periods(words: np.ndarray) -> Iterator[np.ndarray]:
    """Runs (start, end, period) with a period below 8, by comparing every word with the one a period later."""
    agreed = {}
    for q in range(1, min(_DIRECT, len(words))):
        same = words[q:] == words[:-q]
        first, last = _stretches(same)
        keep = last - first >= (TIMES - 1) * q
        first, end = first[keep], last[keep] + q
        for p in (p for p in agreed if q % p == 0):
            smaller = agreed[p][end - p] - agreed[p][first] == end - p - first
            first, end = first[~smaller], end[~smaller]
        if q < _DIRECT / 2:
            agreed[q] = np.r_[0, np.cumsum(same)]
        yield np.column_stack([first, end, np.full(len(first), q)])


def _picked(hashes: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising positions of a scale, given the hashes of its stretches and the runs with smaller periods."""
    inner = runs[(runs[:, 2] * TIMES <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    if len(inner):
        depth = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(depth, inner[:, 0], 1)
        np.add.at(depth, inner[:, 1] - scale + 1, -1)
        hashes = np.where(np.cumsum(depth[:-1]) > 0, _NONE, hashes)
    least = sliding_min(hashes, scale + 1)
    n = len(least)
    return np.flatnonzero((least != _NONE) & ((least == hashes[:n]) | (least == hashes[scale:])))


def _proposed(words: np.ndarray, edges: np.ndarray, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The runs around positions `at` with the proposed periods; `edges` are the first positions of the texts."""
    found = []
    text = np.searchsorted(edges, at, "right") - 1
    order = np.lexsort((at, period, text))
    at, period, text = at[order], period[order], text[order]
    cuts = np.flatnonzero((np.diff(text) != 0) | (np.diff(period) != 0)) + 1
    for group in np.split(np.arange(len(at)), cuts):
        q, low = period[group[0]], edges[text[group[0]]]
        part = words[low : edges[text[group[0]] + 1]]
        first, last = _stretches(part[q:] == part[:-q])
        hit = np.unique(np.searchsorted(first, at[group] - low, "right") - 1)
        hit = hit[last[hit] - first[hit] >= (TIMES - 1) * q]
        found.append(np.column_stack([first[hit] + low, last[hit] + low + q, np.full(len(hit), q)]))
    return np.concatenate(found)


def word_runs(words: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """All runs (start, end, period) that hold their period four times, in texts that begin at `edges` and end with a word of their own."""
    runs = np.concatenate([np.zeros((0, 3), np.int64), *_short_periods(words)])
    longest = int(np.diff(edges).max(initial=0)) - 1
    hashes, size = words, 1
    while size * TIMES <= longest:
        double = mix(hashes[:-size] * _STEP + hashes[size:])
        if size >= _DIRECT:
            at = _picked(hashes, size, runs)
            order = np.argsort(double[at], kind="stable")
            a, b = at[order[:-1]], at[order[1:]]
            near = (double[a] == double[b]) & (b - a >= size) & (b - a < 2 * size)
            if near.any():
                runs = np.concatenate([runs, _proposed(words, edges, a[near], (b - a)[near])])
        hashes, size = double, 2 * size
    runs = runs[runs[:, 1] - runs[:, 0] >= LEAST_WORDS]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept_text(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    text = words.text_of_word()[kept]
    size = words.lengths[kept] + 1
    last = np.r_[text[1:] != text[:-1], True][: len(text)]
    ends = np.cumsum(size)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.starts[kept] - (ends - size), size)
    data = words.data[np.minimum(source, len(words.data) - 1)]
    data[ends - 1] = 32
    data = np.delete(data, ends[last] - 1)
    lengths = np.bincount(text, size - last, len(words.first) - 1).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(np.r_[0, np.cumsum(lengths)]), pa.py_buffer(data)).cast(pa.string())


def _collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"))
        texts = batch.num_rows
        # A word of its own after each text keeps runs inside their texts.
        edges = words.first + np.arange(texts + 1)
        marked = np.empty(len(words) + texts, np.uint64)
        marked[edges[1:] - 1] = mix(np.arange(texts).astype(np.uint64) * _STEP + np.uint64(1))
        marked[np.arange(len(words)) + words.text_of_word()] = words.hashes
        runs = word_runs(marked, edges)
        text = np.searchsorted(edges, runs[:, 0], "right") - 1
        repeats = np.zeros(len(words) + 1, np.int64)
        np.add.at(repeats, runs[:, 0] + runs[:, 2] - text, 1)
        np.add.at(repeats, runs[:, 1] - text, -1)
        found = pa.StructArray.from_arrays(
            [pa.array(runs[:, 0] - edges[text]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"])
        ends = np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(ends), found),
             _kept_text(words, np.flatnonzero(np.cumsum(repeats[:-1]) == 0))],
            names=["key", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find stretches of words that repeat with a fixed period four times or more, and cut the repeats.

    Returns one row per input row: the id, n_words, runs (start and length in words, and the
    smallest period, ordered by start and period; each as long as it can be, and of six words at
    least) and collapsed: the text's words joined by one space, without those that any run repeats
    after its first period. A null or empty text has no runs and an empty collapsed text. Ids may
    repeat or be null; other columns are ignored. Each text is handled as a whole, however long.
    """
    rows = docs.select(F.col(id).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(
        _collapse, f"key {rows.schema['key'].dataType.simpleString()}, n_words long, "
        "runs array<struct<start: long, length: long, period: long>>, collapsed string").withColumnRenamed("key", id)


def run_digests(found: DataFrame, id: str = "doc_id") -> DataFrame:
    """One short row for each result of `periodic_runs`: how many runs, the most often repeated one, and digests.

    The run with the greatest length per period is shown (on ties, the first start, then the
    smallest period), with exponent_milli, that ratio in thousandths, rounded down.
    """
    run = lambda name: F.col(f"most.{name}").alias(name)
    ahead = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    order = lambda a, b: F.signum(F.when(ahead(a, b) != 0, ahead(a, b)).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(
        a["period"] - b["period"])).cast("int")
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("most", F.get(F.array_sort("runs", order), F.lit(0))).select(
        id, F.size("runs").cast("long").alias("n_runs"), run("start"), run("length"), run("period"),
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
