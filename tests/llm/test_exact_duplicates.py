import hashlib
import re
from collections import defaultdict

from corpus_pipeline import drop_exact_duplicates
from pharmaspark.llm.exact_duplicates import group_exact_duplicates
from tests.llm.texts import corpus, frame


def test_same_as_grouping_whole_texts(spark):
    rows = corpus(5, 150)
    groups = defaultdict(list)
    solid = {r[0]: re.sub(r"[\x20\x09-\x0D]", "", r[1] or "") for r in rows}
    for r in rows:
        groups[solid[r[0]]].append((-len(r[1] or ""), r[0]))
    got = {r[0]: tuple(r)[1:] for r in group_exact_duplicates(frame(spark, rows)).collect()}
    want = {}
    for text, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            want[i] = (keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest())
    assert got == want


def test_empty_table_and_null_ids(spark):
    assert group_exact_duplicates(frame(spark, [])).count() == 0
    rows = [(None, "a b", None, None, None), (None, "ab", None, None, None), (2, "ab", None, None, None), (3, None, None, None, None)]
    got = sorted((r.doc_id or 0, r.group_size, r.kept) for r in group_exact_duplicates(frame(spark, rows)).collect())
    assert got == [(0, 1, True), (0, 1, True), (2, 1, True), (3, 1, True)]


def test_null_and_repeated_ids_do_not_mix_texts(spark):
    rows = [(i, t, None, None, None) for i, t in [(None, "A"), (None, "B"), (8, "A"), (9, "B"), (5, "C"), (5, "D"), (6, "C"), (7, "D"), (4, "E"), (4, "E")]]
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in group_exact_duplicates(frame(spark, rows)).collect())
    assert got == [(0, 0, 1, True), (0, 0, 1, True), (4, 4, 2, False), (4, 4, 2, True), (5, 5, 2, True), (5, 5, 2, True),
                   (6, 5, 2, False), (7, 5, 2, False), (8, 8, 1, True), (9, 9, 1, True)]
    left = drop_exact_duplicates(spark, frame(spark, rows), "")
    assert left.columns == frame(spark, rows).columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [
        (0, "A"), (0, "B"), (4, "E"), (5, "C"), (5, "D"), (8, "A"), (9, "B")]
