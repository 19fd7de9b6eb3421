import random

from pharmaspark.llm.benchmark_overlap import find_benchmark_items
from tests.llm.texts import frame


def test_finds_every_similar_window_and_nothing_else(spark):
    rng = random.Random(6)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [text(rng.randrange(14, 60)) for _ in range(40)] + [["tiny", "item"], []]
    bench = [(i, " ".join(words)) for i, words in enumerate(items)] + [(99, None)]
    rows, want = [(0, None), (1, ""), (2, "w1"), (3, " ".join(items[3][:8]))], set()
    for i in range(4, 300):
        words = text(rng.randrange(1, 300))
        if i % 4 == 0:
            item = rng.randrange(40)
            copy = list(items[item])
            if i % 8 == 0:  # one word less at an end leaves the similarity above 0.8
                copy.pop()
            at = rng.randrange(len(words) + 1)
            words[at:at] = [w.upper() + "," for w in copy]
            want.add((i, item))
        rows.append((i, "\n".join(words)))
    rows.append((400, "a Tiny item."))
    got = find_benchmark_items(frame(spark, [(*r, None, None, None) for r in rows]), spark.createDataFrame(bench, "item_id long, text string"))
    found = {(r.doc_id, r.item_id): r for r in got.collect()}
    assert set(found) == want | {(400, 40)}
    assert all(r.similarity >= 0.8 for r in found.values())


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(frame(spark, [(1, "a", None, None, None)]), none).count() == 0
    assert find_benchmark_items(frame(spark, []), none).count() == 0
