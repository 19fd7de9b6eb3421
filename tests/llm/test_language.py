import random

import numpy as np
from pyspark.sql import functions as F

from pharmaspark.llm.language import fit_languages, label_languages, word_languages
from tests.llm.texts import frame

SPOKEN = {
    "en": "the house and this thing with what they have there", "de": "das haus und diese sache mit was sie dort nicht haben",
    "ru": "этот дом и эта вещь что они там имеют", "uk": "цей дім і ця річ що вони там мають її",
}


def sample(rng, lang, n=40):
    return " ".join(rng.choice(SPOKEN[lang].split()) for _ in range(n))


def test_held_out_accuracy_mixed_texts_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, sample(rng, lang), lang) for i, lang in enumerate(list(SPOKEN) * 40)]
    model = fit_languages(spark.createDataFrame(rows[:80], "doc_id long, text string, lang string"), "doc_id", "text", "lang")
    assert model.languages == sorted(SPOKEN)
    odd = [(1000, None), (1001, ""), (1002, "12 34, !"), (1003, sample(rng, "en", 60) + ". " + sample(rng, "de", 30))]
    tests = [(r[0], r[1], None, None, None) for r in rows[80:]] + [(*r, None, None, None) for r in odd]
    got = {r.doc_id: r for r in label_languages(frame(spark, tests), model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows[80:]]) > 0.97
    assert [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    mixed = got[1003]
    assert mixed.lang_pred == "en" and 0.5 < mixed.score < 0.8
    assert [s.lang for s in mixed.spans] == ["en", "de"] and abs(mixed.spans[0].n_words - 60) <= 2


def test_path_equals_trying_every_path():
    rng = np.random.default_rng(5)
    for _ in range(200):
        scores = rng.normal(size=(rng.integers(1, 7), 3)).astype(np.float32) * 3
        value = lambda p: sum(scores[i, x] for i, x in enumerate(p)) - 2.0 * sum(a != b for a, b in zip(p, p[1:]))
        paths = np.stack(np.meshgrid(*[range(3)] * len(scores), indexing="ij"), -1).reshape(-1, len(scores)).tolist()
        assert abs(value(word_languages(scores, 2.0).tolist()) - max(map(value, paths))) < 1e-4


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = fit_languages(none, "doc_id", "text", "lang")
    assert label_languages(none, model).count() == 0
    assert label_languages(none.unionByName(none.sparkSession.range(1).select(
        F.col("id").alias("doc_id"), F.lit("a").alias("text"), F.lit(None).cast("string").alias("lang"))), model).first().lang_pred == "und"
