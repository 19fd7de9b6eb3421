import random

from pyspark.sql import functions as F

from pharmaspark.llm import toxicity
from pharmaspark.llm.toxicity import score_toxicity
from tests.llm.texts import frame


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choices("abcdefghij", k=n))
    common, rude = [letters(4) for _ in range(300)], ["rotten", "vile", "Nasty,"]  # made-up insults for the test
    rows, labels = [], []
    for i in range(1200):
        toxic = i % 6 == 0
        words = [rng.choice(common) if rng.random() < 0.8 else letters(9) for _ in range(rng.randrange(20, 200))]
        for _ in range(len(words) // 25 + 1 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(rude))
        rows.append((i, " ".join(words), None, None, None))
        labels.append((i, int(toxic) if i % 7 else None))
    rows += [(5000, None, None, None, None), (5001, "", None, None, None), (None, "vile vile", None, None, None)]
    marked = spark.createDataFrame([x for x in labels if x[0] < 900], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(frame(spark, rows), marked).collect()}
    assert len(got) == len(rows)
    assert sum(got[i].predicted == int(i % 6 == 0) for i in range(900, 1200)) >= 291
    assert got[5000].predicted == got[5001].predicted == 0 and got[None].predicted == 1


def test_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    some = score_toxicity(frame(spark, [(1, "a", None, None, None), (2, "b c", None, None, None)]), none)
    assert some.select(F.count_distinct("score")).first()[0] == 1
    assert score_toxicity(frame(spark, []), none).count() == 0


def test_each_word_has_its_own_evidence(spark, monkeypatch):
    """'rultenl' and 'vile' share the first 20 bits of their hashes."""
    rows = [(i, f"some plain words {'vile' if i % 2 else 'kind'} here", None, None, None) for i in range(200)]
    rows += [(1000, "rultenl rultenl", None, None, None), (1001, "unseen unseen", None, None, None), (None, "vile", None, None, None),
             (1002, "vile vile plain", None, None, None), (1002, "", None, None, None)]
    marked = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    scores = lambda: sorted((r.doc_id or -1, round(r.score, 9)) for r in score_toxicity(frame(spark, rows), marked).collect())
    sent = scores()
    got = dict(sent)
    assert got[1000] == got[1001] < 0.5 < got[-1]
    monkeypatch.setattr(toxicity, "BROADCAST_WORDS", 0)
    assert scores() == sent
