"""Main text of web pages, by deducing the templates that the pages of a site share.

A page is read as tokens: opening tags, told apart by their path. Tokens with the same
occurrence vector over a site's pages (the same count on each page) form an equivalence
class. The class of the page itself is the template that all pages share; classes of fewer
pages nest inside it, since a path names all that a token stands in, and are the templates
of single kinds of page. Each class proposes the element whose slots hold most of its
text, and a page takes the first proposal that it has. Text is never a token, so
what repeats inside an article, or all of it on copied pages, stays. Menus, notices,
adverts, forms and comments are known by their tags and names.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaspark.llm.scratch import Scratch
from pharmaspark.llm.words import slices
from pharmaspark.sources.tables import table

#: A class counts as a template on this share of a site's pages, and its tokens stand once on this share of their pages.
SUPPORT = 0.05
SINGLE = 0.9
#: An element stands for a larger one if it holds this share of its text, and its titles.
MOST = 0.7

BLOCKS = frozenset((
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section select "
    "summary table tbody td tfoot th thead title tr ul"
).split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg math".split())
SIDE_TAGS = frozenset("head nav aside footer form menu dialog button select search fieldset object canvas audio video".split())
#: Words of class names and ids that mark what stands beside the content, if all other words of the name are neutral.
SIDE_WORDS = frozenset((
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices "
    "alert popup modal overlay sidebar side aside widget widgets comment comments respond replies disqus menu nav navbar navigation "
    "breadcrumb breadcrumbs pagination pager toolbar share sharing social newsletter subscribe subscription signup login related "
    "recommended recommendations footer skip form search"
).split())
HEADER_WORDS = frozenset("header masthead topbar".split())
#: Headers with one of these words in their names belong to an article.
ARTICLE_WORDS = frozenset("article entry post".split())
NEUTRAL_WORDS = frozenset((
    "area article bar block bottom box container content entry global group inner item items left link links list main outer page panel "
    "post posts primary right row secondary section site slot top wrap wrapper"
).split())
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that can hold an article.
CONTAINERS = frozenset("html body main article section div td center".split())

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>", re.S)
_NAMES = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
#: Opening one of these ends an open one of the others at the same depth.
_ENDS = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody"}, "td": {"td", "th", "tr"},
         "th": {"td", "th", "tr"}, "option": {"option"}}


def _named(names: dict[str, str], words: frozenset[str]) -> bool:
    """Whether a class or id consists of neutral words and at least one of `words`."""
    for name in f"{names.get('class', '')} {names.get('id', '')}".lower().split():
        parts = [p for p in re.split(r"[-_\d]+", name) if p]
        if any(p in words for p in parts) and all(p in words or p in SIDE_WORDS or p in NEUTRAL_WORDS for p in parts):
            return True
    return False


def _is_header(tag: str, names: dict[str, str]) -> bool:
    """Whether an element heads the page, and not an article."""
    own = re.findall(r"[a-z]+", f"{names.get('class', '')} {names.get('id', '')}".lower())
    return tag not in HEADINGS and ARTICLE_WORDS.isdisjoint(own) and (tag == "header" or _named(names, HEADER_WORDS))


def _is_side(tag: str, names: dict[str, str]) -> bool:
    if tag in SIDE_TAGS or "hidden" in names or names.get("aria-hidden") == "true":
        return True
    if tag in HEADINGS or tag in ("html", "body", "article", "main"):
        return False
    return names.get("role", "").lower() in SIDE_ROLES or _named(names, SIDE_WORDS)


def _number(*parts: object) -> int:
    return xxhash.xxh64_intdigest("\0".join(map(str, parts)).encode("utf-8", "surrogatepass")) - (1 << 63)


@dataclass(slots=True)
class Element:
    """An open tag: its path as a number, what it stands in, and whether it is beside the content or in a page's header."""

    tag: str
    path: int
    parent: int
    depth: int
    side: bool
    header: bool


def read_page(source: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """A page's elements in order, from the page itself, and its text blocks with the number of their element."""
    elements, blocks = [Element("", 0, -1, 0, False, False)], []
    stack, words = [0], []
    at, end = 0, len(source)

    def close() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            blocks.append((stack[-1], text))
        words.clear()

    while at < end:
        m = _MARKUP.search(source, at)
        words.append(source[at : m.start() if m else end])
        if not m:
            break
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in RAW:
            if not m[1] and not m[3].endswith("/"):
                stop = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(source, at)
                at = stop.end() if stop else end
            continue
        if tag == "br":
            words.append(" ")
        elif tag in VOID:
            if tag in BLOCKS:
                close()
        elif tag in BLOCKS or tag in SIDE_TAGS:
            close()
            if m[1]:
                for place in range(len(stack) - 1, 0, -1):
                    if elements[stack[place]].tag == tag:
                        del stack[place:]
                        break
                continue
            while tag in _ENDS.get(elements[stack[-1]].tag, ()):
                stack.pop()
            above = elements[stack[-1]]
            names = {n[0].lower(): n[1] or n[2] or n[3] for n in _NAMES.findall(m[3])} if m[3] else {}
            label = f"{tag}.{names['class'].split()[0]}" if names.get("class", "").strip() else tag
            elements.append(Element(
                tag, _number(above.path, label), stack[-1], above.depth + 1, above.side or _is_side(tag, names),
                above.header or _is_header(tag, names)))
            stack.append(len(elements) - 1)
    close()
    return elements, blocks


_TOKENS = ("pages", "single", "vector", "size", "titles", "depth", "named")


def _tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per site and token: pages, pages with it once, the occurrence vector's sum, characters of
    content and of titles below, depth, and whether it is an article."""
    for batch in slices(batches, "html"):
        total: dict[tuple, list[int]] = defaultdict(lambda: [0] * len(_TOKENS))
        for site, source in zip(batch.column("site").to_pylist(), batch.column("html").to_pylist()):
            elements, blocks = read_page(source or "")
            page, below, titles = _number(source), [0] * len(elements), [0] * len(elements)
            for place, text in blocks:
                if not (elements[place].side or elements[place].header):
                    below[place] += len(text)
                    titles[place] += len(text) if elements[place].tag in ("h1", "h2") else 0
            for place in range(len(elements) - 1, 0, -1):
                below[elements[place].parent] += below[place]
                titles[elements[place].parent] += titles[place]
            sizes, heads = Counter(), Counter()
            for element, size, title in zip(elements, below, titles):
                sizes[element.path] += size
                heads[element.path] += title
            times = Counter(e.path for e in elements)
            for e in {e.path: e for e in elements if not e.tag or e.tag in CONTAINERS and not e.side}.values():
                own, n = total[site, e.path], times[e.path]
                for i, value in enumerate((1, n == 1, _number(page, n) >> 24, sizes[e.path], heads[e.path])):
                    own[i] += value
                own[5:] = e.depth, e.tag in ("article", "main")
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in total], pa.string()), pa.array([k[1] for k in total], pa.int64()),
             *(pa.array([int(v[i]) for v in total.values()], pa.int64()) for i in range(len(_TOKENS)))], names=["site", "path", *_TOKENS])


def propose_articles(tokens: pd.DataFrame) -> list[int]:
    """Paths of the elements that hold a site's articles, in the order in which pages try them.

    Classes with an article or main element come first, the innermost of those that hold most of the
    text leading. The last proposal is the innermost element of the shared template that holds
    most of its text, for pages without such elements.
    """
    once = tokens[(tokens["single"] >= SINGLE * tokens["pages"]) & (tokens["size"] > 0)].assign(mean=lambda t: t["size"] / t["pages"])

    def innermost(t: pd.DataFrame) -> pd.DataFrame:
        """Elements with most of the text and all titles, from the innermost."""
        title = t["titles"] / t["pages"]
        whole = (t["mean"] >= MOST * t["mean"].max()) & (title >= SINGLE * title.max())
        return (t[whole] if whole.any() else t).sort_values(["depth", "mean", "path"], ascending=[False, False, True])

    named = once[once["named"] > 0]
    proposals = [innermost(own).iloc[0] for _, own in named.groupby("vector")]
    ranked = innermost(pd.DataFrame(proposals))["path"].tolist() if proposals else []
    ranked += [int(p["path"]) for p in sorted(proposals, key=lambda p: (-p["mean"], p["path"])) if p["path"] not in ranked]
    shared = once[once["vector"].isin(tokens.loc[tokens["depth"] == 0, "vector"])]
    return [*map(int, ranked), *map(int, innermost(shared)["path"].iloc[:1])]


def site_templates(pages: DataFrame, scratch: Scratch) -> DataFrame:
    """(site, articles): the elements that may hold the article on a site's pages."""
    sums = [(F.max if c in ("depth", "named") else F.sum)(c).alias(c) for c in _TOKENS]
    tokens = scratch.save("tokens", pages.select("site", "html").mapInArrow(
        _tokens, "site string, path long, " + ", ".join(f"{c} long" for c in _TOKENS)).groupBy("site", "path").agg(*sums))
    sites = scratch.save("sites", tokens.where("depth = 0").select("site", F.col("pages").alias("site_pages")))
    # A page has few tokens, so few can stand on this share of the pages, however many there are.
    frequent = tokens.join(sites, "site").where(F.col("pages") >= SUPPORT * F.col("site_pages"))
    return scratch.save("templates", frequent.groupBy("site").applyInPandas(
        lambda own: pd.DataFrame({"site": own["site"].iloc[:1], "articles": [propose_articles(own)]}), "site string, articles array<long>"))


def main_text(source: str | None, articles: Iterable[int] | None = ()) -> str:
    """The content below the first of `articles` that the page has with text, or all content of a page that has none."""
    elements, blocks = read_page(source or "")
    present = {e.path for e in elements}
    for article in articles or ():
        if article in present:
            inside = [False] * len(elements)
            for place, element in enumerate(elements):
                inside[place] = element.path == article or element.parent >= 0 and inside[element.parent]
            own = [text for place, text in blocks if inside[place] and not elements[place].side]
            if own:
                return "\n".join(own)
    return "\n".join(text for place, text in blocks if not (elements[place].side or elements[place].header))


def extract_main_text(pages: DataFrame, id: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """Main text of every page.

    A site is the host in the page's URL. Returns one row per input row: the id, the url, text (blocks
    joined by line feeds, white space inside a block as one space; empty if there is none) and
    n_chars. A null page gives an empty text; pages without a URL count as one site. Other columns
    are ignored; ids may repeat or be null, and copies of a page all get its text.
    """
    site = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id).alias("key"), F.col(url).alias("url"), F.col(source).cast("string").alias("html"), site.alias("site"))
    templates = site_templates(rows, Scratch(pages.sparkSession, "main-text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("html", "articles")))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("url"), pa.array(texts, pa.string())], names=["key", "url", "text"])

    key, address = (rows.schema[c].dataType.simpleString() for c in ("key", "url"))
    return rows.join(templates, "site", "left").select("key", "url", "html", "articles").mapInArrow(
        run, f"key {key}, url {address}, text string",
    ).select(F.col("key").alias(id), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every web page's main text."""
    return extract_main_text(table(spark, tables, "pages"))
