import random

import xxhash

from pharmaspark.llm.components import connected_components
from pharmaspark.llm.near_duplicates import near_duplicate_groups
from pharmaspark.llm.scratch import Scratch
from tests.llm.texts import corpus, frame


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_same_as_comparing_all_pairs(spark):
    rng, rows = random.Random(3), corpus(7, 100)
    base = [f"w{i}" for i in range(900)]
    for i in range(len(rows), len(rows) + 120):
        near = list(base)
        for _ in range(rng.randrange(1, 4)):
            near[rng.randrange(900)] = f"changed{i}"
        rows.append((i, " ".join(near), None, None, None))
    prints = {r[0]: fingerprint(r[1]) for r in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    want = components(prints, linked)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(frame(spark, rows)).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(set(want.values())) < len(rows) - 50


def test_empty_table(spark):
    assert near_duplicate_groups(frame(spark, [])).count() == 0


def test_components_of_long_chains_and_hubs(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test")).collect()
    want = components({n for link in links for n in link}, links)
    assert {r.node: r.root for r in found} == {n: r for n, r in want.items() if n != r}
