import hashlib
import re

from pharmaspark.llm import personal_data
from pharmaspark.llm.personal_data import find_personal_data, personal_spans, sanitise
from tests.llm.texts import frame

# All addresses and numbers are made up for the tests.
TEXTS = [
    None, "", "mail a.b@c.de, x@y.z.w@q.r @a.b a@b 1.2.3.4.5.6.7.8 300.1.1.1 001.002.003.0004",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112; 4111111111111111 5 +1 (555) 010-9999. +12 +1-2-3-4-5-6-7-8-9",
    "@" * 50 + "a" * 20_000, "1" * 20_000, "1." * 9_000, "été +49 30 1234567 ñ é@ü.de a@b.c", "+1((((((((", "4111 1111 1111 1111 2",
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def by_pattern(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    ]
    return [(k, *m.span()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0])]


def test_spans_equal_the_plain_patterns():
    for text in TEXTS:
        if text and len(text) < 5000:
            assert personal_spans(text) == by_pattern(text), text
    assert personal_spans("@" * 50 + "a" * 20_000) == personal_spans("1" * 20_000) == []


def test_digest_counts_and_odd_rows(spark):
    got = {r.doc_id: r for r in find_personal_data(frame(spark, [(i, t, None, None, None) for i, t in enumerate(TEXTS)])).collect()}
    for i, text in enumerate(TEXTS):
        spans = personal_spans(text or "")
        joined = ",".join(f"{('email', 'ip', 'card', 'phone')[k]}:{a}:{b}" for k, a, b in spans)
        assert (got[i].base_sha256, got[i].spans) == (hashlib.sha256(joined.encode()).hexdigest(), joined)
        assert [got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone] == [sum(s[0] == k for s in spans) for k in range(4)]
    assert find_personal_data(frame(spark, [])).count() == 0


def test_a_name_that_gives_an_address_away_is_found(spark):
    names = ["green", "brown", "white", "black", "stone", "field"]
    rows = [(i, f"yesterday {names[i]} wrote that Zebulon uses zeb@mail.example and {names[-i]} agreed", None, None, None) for i in range(5)]
    rows += [(10 + i, f"yesterday someone wrote about the weather and {n} agreed", None, None, None) for i, n in enumerate(names * 5)]
    got = {r.doc_id: r.spans for r in find_personal_data(frame(spark, rows)).collect()}
    for i, text, *_ in rows[:5]:
        hidden = sanitise(text, got[i])
        assert "Zebulon" not in hidden and "zeb@" not in hidden
        assert "yesterday" in hidden and names[i] in hidden
    assert all(got[i] == "" for i, *_ in rows[5:])


def test_a_revealing_name_is_found_wherever_it_stands(spark, monkeypatch):
    far = "and so on " * 30
    rows = [(i, f"note {i} {'abcde'[i] * 4} by Zebulon at zeb@mail.example {far} Zebulon", None, None, None) for i in range(5)]
    rows += [(None, f"zebulon came {far}", None, None, None), (7, "Zebulons came", None, None, None), (7, "ZEBULON", None, None, None)]
    rows += [(10 + i, f"note {i} by someone at home {far}", None, None, None) for i in range(60)]
    found = lambda: sorted((-1 if r.doc_id is None else r.doc_id, r.spans) for r in find_personal_data(frame(spark, rows)).collect())
    sent = found()
    for i, text, *_ in rows[:5]:
        assert "Zebulon" not in sanitise(text, dict(sent)[i])
    assert sent[0] == (-1, "term:0:7") and [s for i, s in sent if i == 7] == ["", "term:0:7"]
    assert all(s == "" for i, s in sent if i >= 10)
    monkeypatch.setattr(personal_data, "BROADCAST_TERMS", 0)
    assert found() == sent


def test_copies_do_not_hide_a_revealing_name(spark):
    notes = [f"{w} wrote to Zebulon at zeb@mail.example" for w in ("green", "brown", "white")]
    others = [f"{w} wrote to someone at home on day {i}" for i, w in enumerate(["green", "brown", "white", "black"] * 10)]
    for copies in (notes * 20, [f"{n} {'and so on ' * 20} {i}" for i in range(20) for n in notes]):
        rows = [(i, t, None, None, None) for i, t in enumerate(copies + others)]
        got = {r.doc_id: r.spans for r in find_personal_data(frame(spark, rows)).collect()}
        assert all("Zebulon" not in sanitise(t, got[i]) for i, t in enumerate(copies))
        assert all(got[len(copies) + i] == "" for i in range(len(others)))
