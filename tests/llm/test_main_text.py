import random
from collections import Counter, defaultdict

import pytest

from pharmaspark.llm.main_text import extract_main_text, main_text, read_page, site_templates
from pharmaspark.llm.scratch import Scratch

PLAIN = """<!DOCTYPE html><html><head><title>{t}</title><style>p{{}}</style><script>var a="</p><article>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">{n}</a></ul></nav><!-- <p>no --><div class="cookie-notice">We use cookies</div>
<article class="post"><h1>{t}</h1>{b}<aside>More</aside><form><p>Mail</p><input></form></article>
<section id="comments"><p>First! {n}</p></section><footer>&copy; {n}</footer></body></html>"""
NAMELESS = """<html><body><div class=top><div class="menu"><a>{n}</a></div></div><div class="page"><div class="c1"><h2>{t}</h2>{b}<p>Thanks for reading</p></div>
<div class="c2 sidebar"><p>{n} {n}</p></div></div></body></html>"""


@pytest.mark.parametrize("page, size", [(PLAIN, 1), (PLAIN, 40), (NAMELESS, 1), (NAMELESS, 19), (NAMELESS, 20), (NAMELESS, 40)])
def test_articles_without_what_surrounds_them(spark, page, size):
    rng = random.Random(8)
    words = lambda n: " ".join(rng.choice("alpha beta gamma delta rho sigma".split()) + str(rng.randrange(999)) for _ in range(n))
    rows, want = [], {}
    for i in range(size):
        title, blocks = words(4), [words(rng.randrange(5, 40)) for _ in range(rng.randrange(1, 6))]
        body = "".join(rng.choice(["<p>{}</p>", "<p>{}", "<p><b>{}</b></p>", "<p> {}<br></p>\n"]).format(b.replace(" ", " \n\t", 1)) for b in blocks)
        rows.append((i, f"https://Site.example/{i}", page.format(t=title, b=body, n=words(2)), "x"))
        want[i] = "\n".join([title, *blocks, *(["Thanks for reading"] if page is NAMELESS else [])])
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == want


def test_odd_pages(spark):
    odd = [None, "", "plain &amp; simple &eacute;&#233; &lt;p&gt;", "<p>a<p>b</div>c", "<article><p>x <i>y</i>z<br>w", "<" * 30_000, "<a b='" * 9_000,
           "<div>" * 5_000 + "deep", "a < b <3"]
    pages = spark.createDataFrame([(i, None if i % 2 else "no url", h) for i, h in enumerate(odd)], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    assert [got[i][0] for i in (0, 1, 2, 3, 4, 7)] == ["", "", "plain & simple éé <p>", "a\nb\nc", "x yz w", "deep"]
    assert all(n == len(t) for t, n in got.values())
    assert extract_main_text(pages.limit(0)).count() == 0
    assert main_text("a < b", None) == "a < b"


def texts(spark, sources):
    pages = spark.createDataFrame([(i, "https://a.example/", h) for i, h in enumerate(sources)], "page_id long, url string, html string")
    return [r.text for r in extract_main_text(pages).orderBy("page_id").collect()]


@pytest.mark.parametrize("page", [PLAIN, NAMELESS])
def test_copies_of_a_page_keep_its_article(spark, page):
    one = page.format(t="A title", b="<h3>Summary</h3><p>The same text on all pages.</p><div>And more</div>", n="x")
    for n in (1, 19, 20):
        assert {t.removesuffix("\nThanks for reading") for t in texts(spark, [one] * n)} == {
            "A title\nSummary\nThe same text on all pages.\nAnd more"}


def test_names_only_mark_what_they_fully_describe(spark):
    body = """<body><header class="site-header"><h2>Site</h2></header>{open}<header class="entry-header"><h1>Title</h1></header><h2 id="related-work">Related</h2>
    <div class="form-factor">Sizes</div><div class="ad-slot">Buy</div><div class="post-comments">First</div><p>End</p>{close}</body>"""
    for around in (("<article>", "</article>"), ('<div class="post">', "</div>")):
        assert texts(spark, [body.format(open=around[0], close=around[1])]) == ["Title\nRelated\nSizes\nEnd"]


def test_each_kind_of_page_has_its_template(spark):
    """Articles on some of a site's pages, lists of teasers and plain pages on others."""
    article = "<body><div class=x>Beside</div><main><div class=y>Trail</div><article><h1>T{0}</h1><p>" + "long text " * 20 + "{0}</p></article></main></body>"
    teasers = "<body><div class=x>Beside</div><main>" + "<article><p>Teaser {0}</p></article>" * 2 + "</main></body>"
    plain = "<body><p>Plain {0}</p></body>"
    got = texts(spark, [(article, teasers, plain)[0 if i < 20 else 1 + i % 2].format(i) for i in range(24)])
    assert all(t == f"T{i}\n" + "long text " * 20 + str(i) for i, t in enumerate(got[:20]))
    assert got[20:] == ["Teaser 20\nTeaser 20", "Plain 21", "Teaser 22\nTeaser 22", "Plain 23"]


def test_classes_are_those_of_equal_occurrence_vectors(spark):
    rng = random.Random(2)
    sources = ["<body>" + "".join(f"<div class=c{rng.randrange(4)}><section>{i}</section></div>" * rng.randrange(3) for _ in range(3)) for i in range(12)]
    vectors = defaultdict(lambda: [0] * len(sources))
    for i, source in enumerate(sources):
        for path, n in Counter(e.path for e in read_page(source)[0]).items():
            vectors[path][i] = n
    scratch = Scratch(spark, "classes")
    site_templates(spark.createDataFrame([("s", h) for h in sources], "site string, html string"), scratch)
    classes, want = defaultdict(set), defaultdict(set)
    for r in spark.read.parquet(f"{scratch.root}/tokens").collect():
        classes[r.vector].add(r.path)
    for path, vector in vectors.items():
        want[tuple(vector)].add(path)
    assert sorted(map(sorted, classes.values())) == sorted(map(sorted, want.values()))
