import random

import corpus_pipeline


def test_each_decision_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(11)
    letters = lambda n: "".join(rng.choices("abcdefghij", k=n))
    common = [letters(5) for _ in range(2000)]
    text = lambda n: " ".join(rng.choice(common) for _ in range(n))
    rude = lambda t: " ".join(w if i % 12 else "rotten" for i, w in enumerate(t.split()))  # a made-up insult
    rows = [(i, rude(text(120)) if i % 10 == 0 else text(120)) for i in range(800)]
    item = text(30)
    rows += [(800, rows[1][1].replace(" ", "\n")), (801, rows[2][1] + "  "), (802, text(40) + " " + item + " " + text(40)), (803, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {i for i in range(800) if i % 10} - {2} | {801, 803}
    assert all(r.round_trip for r in got.values())
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), str(tmp_path)).columns == docs.columns
