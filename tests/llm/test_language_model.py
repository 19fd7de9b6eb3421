import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from pharmaspark.llm import language_model as lm
from pharmaspark.llm.scratch import Scratch
from pharmaspark.llm.words import Words
from tests.llm.texts import corpus, frame


def _tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in lower.translate({c: " " for c in range(9, 14)}).split(" ") if w] + [None]


def _base(train, texts):
    counts = Counter(t for text in train for t in _tokens(text))
    n, v = sum(counts.values()), len(counts)
    score = lambda t: log10((counts[t] + 0.5) / (n + 0.5 * (v + 1)))
    return n, [(len(_tokens(t)), sum(counts[w] > 0 for w in _tokens(t)), sum(map(score, _tokens(t)))) for t in texts]


@pytest.mark.parametrize("sent", [1 << 20, 8])
def test_counts_equal_brute_force(spark, monkeypatch, sent):
    """Also when most words are looked up in the table instead of being sent to the texts."""
    monkeypatch.setattr(lm, "SENT_WORDS", sent)
    rows = corpus(5)
    train = [r for r in rows if r[0] % 3]
    scratch = Scratch(spark, "test-language-model")
    model = lm.fit_language_model(frame(spark, train), scratch)
    n, want = _base([r[1] for r in train], [r[1] for r in rows])
    assert model.tokens == n
    got = {r.doc_id: r for r in lm.score_texts(frame(spark, rows), model, scratch).collect()}
    assert len(got) == len(rows)
    for (doc_id, *_), (tokens, known, base) in zip(rows, want):
        r = got[doc_id]
        assert (r.n_tokens, r.n_known) == (tokens, known)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score < 0


def test_probabilities_of_all_words_add_up_to_one(spark):
    train = [r for r in corpus(6)]
    scratch = Scratch(spark, "test-language-model")
    model = lm.fit_language_model(frame(spark, train), scratch)
    words = sorted({t for r in train for t in _tokens(r[1]) if t})
    # The next word after "the sun,": the text "the sun, w" less what its end adds, which the text alone cannot tell apart.
    units, before = model.tokens_of(Words(pa.array(["the sun,"]), lm._BYTES))
    h = sum(c[b] for c, b in zip(model.context, before[:, 2]))
    scores = h @ model.target.T + model.bias
    unit = np.exp(scores - scores.max())
    unit /= unit.sum()
    listed = Words(pa.array([" ".join(words)]), lm._BYTES)
    place = np.searchsorted(model.words, listed.hashes.view(np.int64))
    of = model.units(listed)
    share = np.where(of < lm.OWN, 1.0, (model.word_counts[place] + 0.5) / np.maximum(model.group_mass[of], 0.5))
    unseen = (0.5 / np.maximum(model.group_mass[lm.OWN :], 0.5)) @ unit[lm.OWN :]
    assert (unit[of] * share).sum() + unseen + unit[np.searchsorted(model.own, lm.END)] == pytest.approx(1, abs=1e-5)


def test_order_of_words_is_learned(spark):
    rng = random.Random(2)
    follow = {w: [f"{w}{e}" for e in "abc"] for w in "klmnopqr"}

    def text():
        return " ".join(x for _ in range(60) for w in [rng.choice("klmnopqr")] for x in (w, rng.choice(follow[w])))

    rows = [(i, text(), None, 1, None) for i in range(900)]
    scratch = Scratch(spark, "test-language-model")
    model = lm.fit_language_model(frame(spark, rows[:800]), scratch)
    got = lm.score_texts(frame(spark, rows[800:]), model, scratch).collect()
    assert all(r.score > 0.8 * r.base_score for r in got)


def test_without_texts_and_odd_rows(spark):
    scratch = Scratch(spark, "test-language-model")
    model = lm.fit_language_model(frame(spark, []), scratch)
    rows = [(1, "a b", None, 1, None), (1, None, None, 1, None), (None, "", None, 1, None)]
    got = lm.score_texts(frame(spark, rows), model, scratch).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.base_score) for r in got) == [(0, 1, 0, 0), (1, 1, 0, 0), (1, 3, 0, 0)]
    assert lm.score_texts(frame(spark, []), model, Scratch(spark, "test-language-model")).count() == 0
