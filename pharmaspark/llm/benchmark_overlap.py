"""Find benchmark items inside documents.

Windows as long as a benchmark item slide over each document. The SimHash of a window's
word shingles is compared with the items' through an index on blocks of its bits: two
fingerprints within the radius differ by no more than the radius divided by the
number of blocks in at least one block, so looking up every block value that near finds all
of them. Exact weighted similarity of the shingles then decides. Windows that share no
shingle with any item have similarity zero and are not fingerprinted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaspark.llm.words import Sequences, Words, byte_table, mix, slices
from pharmaspark.sources.tables import table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Shingle sets with similarity 0.8 differ in 10 of 64 bits on average; 24 is five deviations more.
RADIUS = 24
BLOCK_BITS = 8
#: Items searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000

_BYTES = byte_table(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", lower=True)
_BYTE_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def _votes(shingles: np.ndarray) -> np.ndarray:
    """+1 or -1 for each bit of each shingle's hash."""
    return np.unpackbits(mix(shingles).view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


def _weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two lists of shingles, each weighted by how often it occurs."""
    values, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = (np.bincount(p, minlength=len(values)) for p in (place[: len(a)], place[len(a) :]))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class ItemIndex:
    """Items of one length in words, by fingerprint blocks."""

    def __init__(self, length: int, shingles: list[np.ndarray], numbers: list[int]):
        self.length, self.shingles, self.numbers = length, shingles, numbers
        prints = np.stack([np.packbits(_votes(s).sum(axis=0) > 0) for s in shingles])
        self.prints = prints.view(np.uint64)[:, 0]
        self.near = np.stack([_BYTE_DISTANCE[:, prints[:, b]] <= RADIUS // (64 // BLOCK_BITS) for b in range(8)])

    def matches(
        self, shingles: np.ndarray, votes: np.ndarray, starts: np.ndarray, size: int, wanted: np.ndarray,
    ) -> Iterator[tuple[int, int, float]]:
        """(start, item, similarity) of windows of `size` shingles similar to a wanted item; votes are running sums."""
        prints = np.packbits(votes[starts + size] - votes[starts] > 0, axis=1)
        candidates = np.zeros((len(starts), len(wanted)), bool)
        for block in range(8):
            candidates |= self.near[block][prints[:, block, None], wanted]
        for w, i in zip(*np.nonzero(candidates)):
            i = wanted[i]
            if np.bitwise_count(prints[w].view(np.uint64)[0] ^ self.prints[i]) <= RADIUS:
                similarity = _weighted_similarity(shingles[starts[w] : starts[w] + size], self.shingles[i])
                if similarity >= SIMILARITY:
                    yield int(starts[w]), self.numbers[i], similarity


def _find(items: list[tuple[int, str]]):
    """Map texts to the best window for each item found in them."""
    words = Words(pa.array([text for _, text in items], pa.string()), _BYTES)
    seq, sizes = Sequences(words.hashes), np.diff(words.first)
    groups: dict[tuple[int, int], tuple[list, list]] = {}
    for number, (begin, size) in enumerate(zip(words.first, sizes)):
        if size:
            width = min(SHINGLE_WORDS, int(size))
            own = groups.setdefault((width, int(size)), ([], []))
            own[0].append(seq.of(np.arange(begin, begin + size - width + 1), width))
            own[1].append(number)
    by_width: dict[int, list[ItemIndex]] = {}
    for (width, size), (shingles, numbers) in groups.items():
        by_width.setdefault(width, []).append(ItemIndex(size, shingles, numbers))
    known, owners = {}, {}
    for width, own in by_width.items():
        shingles = np.concatenate([s for index in own for s in index.shingles])
        owner = np.concatenate([np.full(len(s), n) for index in own for s, n in zip(index.shingles, index.numbers)])
        order = np.argsort(shingles, kind="stable")
        known[width], owners[width] = shingles[order], owner[order]

    def sharing(shingles: np.ndarray, width: int) -> np.ndarray:
        """Items that have any of the shingles; all others have similarity zero."""
        low, high = (np.searchsorted(known[width], shingles, side) for side in ("left", "right"))
        return np.unique(np.concatenate([owners[width][a:b] for a, b in zip(low, high)]))

    def search(seq: Sequences, first: int, last: int, hits: np.ndarray, width: int) -> dict[int, tuple]:
        found: dict[int, tuple] = {}
        longest = max(index.length for index in by_width[width])
        for part in np.split(hits, np.flatnonzero(np.diff(hits) > longest) + 1):
            low, high = max(first, part[0] - longest), min(last, part[-1] + longest + width)
            shingles = seq.of(np.arange(low, high - width + 1), width)
            votes = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_votes(shingles), axis=0, dtype=np.int32)])
            items_here = sharing(np.unique(seq.of(part, width)), width)
            for index in by_width[width]:
                wanted = np.flatnonzero(np.isin(index.numbers, items_here))
                if not len(wanted):
                    continue
                size = min(index.length - width + 1, len(shingles))
                starts = np.unique((part[:, None] - low - np.arange(size)).ravel())
                starts = starts[(starts >= 0) & (starts + size <= len(shingles))]
                for start, item, similarity in index.matches(shingles, votes, starts, size, wanted):
                    if similarity > found.get(item, (0.0,))[0]:
                        found[item] = (similarity, low + start - first, size + width - 1)
        return found

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), _BYTES)
            seq, rows = Sequences(words.hashes), []
            for width, shingles in known.items():
                if len(words) < width:
                    continue
                present = np.zeros(1 << 20, bool)
                present[shingles >> np.uint64(44)] = True
                every = seq.of(np.arange(len(words) - width + 1), width)
                hits = np.flatnonzero(present[every >> np.uint64(44)])
                hits = hits[np.isin(every[hits], shingles)]
                text = np.searchsorted(words.first, hits, side="right") - 1
                inside = hits + width <= words.first[text + 1]
                hits, text = hits[inside], text[inside]
                for own in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(text)) + 1) if len(hits) else ():
                    row = int(text[own[0]])
                    found = search(seq, words.first[row], words.first[row + 1], hits[own], width)
                    rows += [(row, items[item][0], start, size, similarity) for item, (similarity, start, size) in found.items()]
            if rows:
                row, item, start, size, similarity = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(row)), pa.array(item, pa.int64()), pa.array(start, pa.int64()),
                     pa.array(size, pa.int64()), pa.array(similarity, pa.float64())],
                    names=["key", "item_id", "first_word", "n_words", "similarity"])

    return run


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Benchmark items that occur, whole and nearly unchanged, in documents.

    Case and ASCII punctuation do not count. Returns one row for each document and item found in it: the
    id, item_id, first_word and n_words of the best window, and similarity. Clean documents
    have no row. Null or empty texts and items match nothing; an item of fewer than five
    words is one shingle. Other columns are ignored; ids may repeat or be null. The
    benchmark is searched for in passes of `ITEMS_PER_PASS` items.
    """
    rows = docs.select(F.col(id).alias("key"), F.col(text).cast("string").alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, item_id long, first_word long, n_words long, similarity double"
    items = benchmark.select(F.col(item).cast("long"), F.col(item_text).cast("string")).dropna().distinct()
    found, part = docs.sparkSession.createDataFrame([], schema), []
    for one in items.toLocalIterator():
        part.append(tuple(one))
        if len(part) == ITEMS_PER_PASS:
            found, part = found.unionByName(rows.mapInArrow(_find(part), schema)), []
    if part:
        found = found.unionByName(rows.mapInArrow(_find(part), schema))
    return found.withColumnRenamed("key", id)


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in a document, with its place."""
    return find_benchmark_items(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
