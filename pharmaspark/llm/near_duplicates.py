"""Near duplicates by SimHash fingerprints and vantage-point partitioning.

Fingerprints are shared out by their Hamming distances to fixed vantage points. By
the triangle inequality, two fingerprints at most r bits apart differ by at most r in
each such distance. To keep that margin from copying most fingerprints into several
shards, the 64 bits are cut into blocks and distances are measured on some of the
blocks only: r differing bits leave some view (choice of blocks) untouched, and in that
view both fingerprints have the same distances and meet in one shard. Every pair within r
bits is found, and each fingerprint goes to a fixed number of shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaspark.llm.components import connected_components
from pharmaspark.llm.scratch import Scratch
from pharmaspark.sources.tables import table

SHINGLE_WORDS = 3
MAX_BITS = 2
SHARD_ROWS = 50_000
VANTAGE_POINTS = [
    0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0, 0x082EFA98EC4E6C89,
    0x452821E638D01377, 0xBE5466CF34E90C6C, 0xC0AC29B7C97C50DD, 0x3F84D5B5B5470917,
]  # fractional digits of pi


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def simhash(text: str | None, shingle: int) -> int:
    """64-bit fingerprint: a bit is set if more than half of the shingles' XXH64 hashes have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]].tolist()
    n = max(1, len(words) - shingle + 1)
    ends = (ends - 1).tolist()[-n:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends)], dtype=">u8")
    total = np.zeros(64, np.int64)
    for part in range(0, n, 65536):
        total += np.unpackbits(hashes[part : part + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id: str, text: str, shingle: int) -> DataFrame:
    """(key, fingerprint) of every row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [_signed(simhash(t.as_py(), shingle)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(values, pa.int64())], names=["key", "fingerprint"])

    rows = docs.select(F.col(id).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint long")


def _views(max_bits: int) -> list[int]:
    """Bit masks such that any `max_bits` differing bits leave at least one mask untouched."""
    blocks = max_bits + 3
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [sum(1 << b for b in range(a, z)) for a, z in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(block, 3)]


def _shard_links(max_bits: int):
    """Links within one shard: enough of them to connect all that is connected there."""

    def run(shard: pa.Table) -> pa.Table:
        leaf = shard.column("leaf").to_numpy()
        prints = shard.column("fingerprint").to_numpy().view(np.uint64)
        vantage = np.bitwise_count(prints ^ np.uint64(VANTAGE_POINTS[0])).astype(np.int16)
        order = np.lexsort((vantage, leaf))
        leaf, prints, vantage = leaf[order], prints[order], vantage[order]
        root = list(range(len(order)))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        left, right, near = [], [], np.arange(len(order))
        for step in range(1, len(order)):
            near = near[near + step < len(order)]
            near = near[(leaf[near] == leaf[near + step]) & (vantage[near + step] - vantage[near] <= max_bits)]
            if not len(near):
                break
            for a in near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits].tolist():
                if (x := top(a)) != (y := top(a + step)):
                    root[y] = x
                    left.append(a)
                    right.append(a + step)
        key = shard.column("key").take(pa.array(order))
        return pa.table({"a": key.take(pa.array(left, pa.int64())), "b": key.take(pa.array(right, pa.int64()))})

    return run


def near_duplicate_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most `max_bits` differing bits.

    Returns one row per input row: the id, fingerprint (16 hex digits) and component_id, the
    smallest id of the group. A null, empty or blank text has fingerprint zero and is linked
    like any other; a text of fewer than `shingle` words is one shingle. Other columns are
    ignored. A row with a null id is in no group: its component_id is null.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    rows = scratch.save("rows", fingerprints(docs, id, text, shingle))
    distinct = scratch.save("distinct", rows.where("key is not null").groupBy("fingerprint").agg(F.min("key").alias("key")))
    views = F.explode(F.array(*[
        F.xxhash64(F.lit(i), *[
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_signed(v))).bitwiseAND(F.lit(_signed(mask))))
            for v in VANTAGE_POINTS
        ]) for i, mask in enumerate(_views(max_bits))
    ]))
    shards = max(1, distinct.count() * len(_views(max_bits)) // SHARD_ROWS)
    key = rows.schema["key"].dataType.simpleString()
    links = (
        distinct.select("key", "fingerprint", views.alias("leaf"))
        .withColumn("shard", F.pmod("leaf", F.lit(shards)))
        .groupBy("shard").applyInArrow(_shard_links(max_bits), f"a {key}, b {key}")
    )
    roots = connected_components(links, scratch).withColumnRenamed("node", "key")
    groups = scratch.save("groups", distinct.join(roots, "key", "left").select(
        "fingerprint", F.coalesce("root", "key").alias("component")))
    return rows.join(groups, "fingerprint", "left").select(
        F.col("key").alias(id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("key").isNotNull(), F.col("component")).alias("component_id"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its group within two bits."""
    return near_duplicate_groups(table(spark, tables, "documents"))
