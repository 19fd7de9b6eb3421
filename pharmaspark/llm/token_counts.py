"""Token counts of texts by byte-pair merging, without making the tokens."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaspark.llm.pieces import Vocabulary, model_bytes
from pharmaspark.llm.words import slices
from pharmaspark.sources.tables import table

TOKEN_LIMIT = 4096
REMEMBERED_WORDS = 300_000


def merged_spans(word: str, ranks: dict[str, int]) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost on a tie; where each is left, its end, else 0.

    Symbols are a linked list over the word's characters. The heap holds a candidate
    pair as (rank, start, end); one whose symbols have changed since is skipped.
    """
    n = len(word)
    end, back = list(range(1, n + 1)), list(range(-1, n))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        _, i, stop = heappop(heap)
        middle = end[i]
        if not middle or middle >= stop or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            back[stop] = i
            if (r := ranks.get(word[i : end[stop]])) is not None:
                heappush(heap, (r, i, end[stop]))
        if i and (r := ranks.get(word[back[i] : stop])) is not None:
            heappush(heap, (r, back[i], stop))
    return end


def count_word(word: str, ranks: dict[str, int]) -> int:
    """Initial symbols less merges; a character outside the vocabulary counts its bytes."""
    left = len(word) - merged_spans(word, ranks).count(0)
    return left + sum(len(c.encode()) - 1 for c in word if c not in ranks)


def count_tokens(docs: DataFrame, model: bytes, id: str = "doc_id", text: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every text under a SentencePiece BPE model, without added special tokens.

    Returns one row per input row: the id, n_bytes (UTF-8), n_tokens and over_limit
    (more than `limit` tokens). A null text counts as empty: 0 bytes, 0 tokens. Other columns are
    ignored; ids may repeat or be null.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = Vocabulary(model), {}
        for batch in slices(batches, "text"):
            sizes, counts = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                words = vocabulary.marked(text)
                for word in words:
                    if word not in known:
                        known[word] = count_word(word, vocabulary.ranks)
                sizes.append(len(text.encode()))
                counts.append(sum(map(known.__getitem__, words)))
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                names=["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id).alias("key"), F.col(text).cast("string").alias("text"))
    key = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {key}, n_bytes long, n_tokens long").select(
        F.col("key").alias(id), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's size in bytes and tokens."""
    return count_tokens(table(spark, tables, "documents"), model_bytes())
