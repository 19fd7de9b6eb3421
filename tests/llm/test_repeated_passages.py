import hashlib
from collections import Counter

import pytest

from pharmaspark.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import corpus, frame


def by_hand(rows, window):
    words = {r[0]: (r[1] or "").encode().split() for r in rows}
    seen = Counter(tuple(w[i : i + window]) for w in words.values() for i in range(len(w) - window + 1))
    out = {}
    for key, w in words.items():
        cut = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                cut.update(range(i, i + window))
        kept = b" ".join(x for i, x in enumerate(w) if i not in cut)
        out[key] = (len(w), len(cut), kept.decode(), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("window, seed", [(35, 1), (3, 2), (8, 3), (1, 4)])
def test_same_as_comparing_all_windows(spark, window, seed):
    rows = corpus(seed)
    got = {r[0]: tuple(r)[1:] for r in remove_repeated_passages(frame(spark, rows), window=window).collect()}
    assert got == by_hand(rows, window)
    assert any(r[1] for r in got.values())


def test_empty_table_null_and_repeated_ids(spark):
    assert remove_repeated_passages(frame(spark, [])).count() == 0
    text = " ".join(map(str, range(50)))
    rows = [(None, text, None, None, None), (1, text, None, None, None), (1, text, None, None, None), (1, "short", None, None, None)]
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_passages(frame(spark, rows)).collect())
    assert got == [(0, 50, 0), (1, 1, 1), (1, 50, 50), (1, 50, 50)] or got == [(0, 50, 0), (1, 1, 0), (1, 50, 50), (1, 50, 50)]
