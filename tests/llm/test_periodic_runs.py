import random
from hashlib import sha256

from pharmaspark.llm.periodic_runs import periodic_runs, run_digests
from tests.llm.texts import corpus, frame


def _words(text):
    return [w for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]


def _runs(w):
    """Every period tried at every word."""
    found = []
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(6, 4 * q) and not any(q % p == 0 and w[i : i + length - p] == w[i + p : i + length] for p in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _texts(seed):
    rng = random.Random(seed)
    texts = [t for _, t, *_ in corpus(seed, 30)] + ["ab " * 5, "ab " * 6, "a\0 a " * 8, "a b " * 3000, " ".join("ab"[bin(i).count("1") % 2] for i in range(600))]
    for _ in range(60):
        block = lambda n: [rng.choice("abcdefgh"[: rng.choice([2, 3, 8])]) for _ in range(n)]
        inner = block(rng.randrange(1, 5)) * rng.randrange(1, 12) + block(rng.randrange(0, 6))
        repeated = inner * rng.randrange(2, 9)
        texts.append(" ".join(block(rng.randrange(0, 9)) + repeated[: rng.randrange(1, len(repeated) + 1)] + block(rng.randrange(0, 9))))
    for q in (31, 32, 33, 63, 64, 100):
        block = [rng.choice("abc") for _ in range(q)]
        texts.append(" ".join((block * 5)[: 4 * q + rng.choice([-1, 0, 3])]))
    return texts


def test_equals_comparing_all_periods(spark):
    for seed in (1, 2):
        texts = _texts(seed)
        got = periodic_runs(frame(spark, [(i, t, None, 1, None) for i, t in enumerate(texts)])).collect()
        assert len(got) == len(texts)
        for r in got:
            w = _words(texts[r.doc_id])
            runs = _runs(w)
            assert [tuple(x) for x in r.runs] == runs, texts[r.doc_id][:200]
            repeats = {i for s, length, q in runs for i in range(s + q, s + length)}
            assert r.n_words == len(w) and r.collapsed == " ".join(x for i, x in enumerate(w) if i not in repeats)


def test_digests_show_the_most_repeated_run(spark):
    texts = ["x y " * 4 + "z " * 7 + "q r s " * 9, "z " * 8 + "- " + "y " * 8, None, ""]
    got = {r.doc_id: r for r in run_digests(periodic_runs(frame(spark, [(i, t, None, 1, None) for i, t in enumerate(texts)]))).collect()}
    assert (got[0].n_runs, got[0].start, got[0].length, got[0].period, got[0].exponent_milli) == (3, 15, 27, 3, 9000)
    assert (got[1].start, got[1].exponent_milli) == (0, 8000)
    assert got[0].runs_sha256 == sha256(b"0,8,2\n8,7,1\n15,27,3\n").hexdigest()
    assert got[0].collapsed_sha256 == sha256(b"x y z q r s").hexdigest()
    assert got[2][1:] == got[3][1:] == (0, None, None, None, None, sha256(b"").hexdigest(), sha256(b"").hexdigest())


def test_rows_with_one_id_and_no_rows(spark):
    rows = [(1, "a " * 9, None, 1, None), (1, "b", None, 1, None), (None, "c c " * 3, None, 1, None)]
    assert sorted((r.doc_id or 0, r.collapsed) for r in periodic_runs(frame(spark, rows)).collect()) == [(0, "c"), (1, "a"), (1, "b")]
    assert periodic_runs(frame(spark, [])).count() == 0
