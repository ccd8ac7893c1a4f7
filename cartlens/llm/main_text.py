"""The main text of web pages, chosen by boosted trees over their elements.

A page is read as a tree of block elements. Each element is described by its text
density, links, depth, siblings and the words in its tag and attributes, and boosted
trees give the chance that it is main text. The elements of a page are then decided
together: main text begins at few places, everything below such a place belongs to
it unless dropped, and nothing comes back below a dropped element.

The trees are fitted on pages in which the main text is marked. Where none are at
hand, ``arranged_pages`` makes them: words of the given pages in layouts of known parts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import escape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.sources.tables import read_table
from cartlens.storage import keep

#: Pages that the trees are fitted on, about, and the layouts made from each.
FIT_PAGES = 600
LAYOUTS = 2
TREES = 20
#: Cost of beginning main text at one more place, in units of log likelihood.
NEW_PLACE = 2.0
#: Pages whose elements a task scores at a time.
SCORED_PAGES = 200

#: Elements that begin a new block of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody
    td tfoot th thead tr ul""".split())
#: Elements whose text is never shown as running text.
SILENT = set("audio button canvas datalist iframe math noscript object script select style svg template textarea title video".split())
#: Elements without an end tag.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold text of their own; text elsewhere is a paragraph without a tag.
HOLDERS = set("address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary td th".split())
#: An element ends open ones of the first kind, up to the nearest of the second.
ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "td": ("td th", "tr table"),
    "th": ("td th", "tr table"), "tr": ("tr", "table"), "tbody": ("thead tbody", "table"), "body": ("head", "html"),
}
ENDS = {tag: (set(ended.split()), set(within.split())) for tag, (ended, within) in ENDS.items()}

#: The parts of a page beside its main text: usual tag, and words in their tags and attributes.
PARTS = {
    "header": ("header", "header masthead banner topbar branding"),
    "menu": ("nav", "nav menu navbar navigation breadcrumb breadcrumbs pagination toc"),
    "footer": ("footer", "footer bottom copyright legal colophon"),
    "sidebar": ("aside", "aside sidebar side related recommended widget trending more"),
    "notice": ("div", "cookie cookies consent gdpr notice alert warning popup modal overlay"),
    "advert": ("div", "ad ads advert advertisement sponsor sponsored promo promotion"),
    "comments": ("section", "comment comments reply replies respond discussion disqus"),
    "form": ("form", "form subscribe subscription newsletter login signup search share social"),
}
MAIN_WORDS = "article main content post entry story body text prose"
_BESIDE = {word for _, names in PARTS.values() for word in names.split()}
_MAIN = set(MAIN_WORDS.split())
_KINDS = [{"p"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "li", "menu"}, {"table", "tbody", "tr", "td", "th"}]


@lru_cache(100_000)
def _named(names: str) -> tuple[int, int]:
    """How many words for main text, and for other parts, a tag and its attributes have."""
    found = {x.lower() for x in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)}
    return len(found & _MAIN), len(found & _BESIDE)


class Page(HTMLParser):
    """The block elements of a page in order, as lists, and its blocks of text.

    The page itself is element 0. ``mark`` is 1 in main text and 0 outside it,
    where a page says so by the attribute data-main."""

    def __init__(self, html: str):
        super().__init__()
        self.tag, self.parent, self.main, self.beside, self.mark = ["page"], [-1], [0], [0], [0]
        self.chars, self.linked, self.stops = [0], [0], [0]
        self.texts: list[tuple[int, str]] = []
        self.open, self.count = [("page", 0)], Counter()
        self.silent, self.link, self.run = 0, None, []
        self.feed(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", html))
        self.close()
        self._end_block()

    def _add(self, tag: str, names: str = "", mark: str | None = None) -> int:
        parent = self.open[-1][1]
        main, beside = _named(f"{tag} {names}")
        if tag == "header" and any(self.main[at] for _, at in self.open[-3:]):
            beside = 0  # an article's own heading
        for column, value in ((self.tag, tag), (self.parent, parent), (self.main, main), (self.beside, beside),
                              (self.mark, self.mark[parent] if mark is None else int(mark == "1")),
                              (self.chars, 0), (self.linked, 0), (self.stops, 0)):
            column.append(value)
        return len(self.tag) - 1

    def _end_block(self) -> None:
        text = " ".join("".join(x for x, _ in self.run).split())
        if text:
            tag, at = self.open[-1]
            at = at if tag in HOLDERS else self._add("p")
            self.chars[at] += len(text)
            self.linked[at] += min(len(text), sum(len(x) for x, linked in self.run if linked))
            self.stops[at] += len(re.findall(r"[.!?…。！？]", text))
            self.texts.append((at, text))
        self.run = []

    def _pop(self, ended: set[str], within: set[str] = frozenset()) -> None:
        if not any(self.count[tag] for tag in ended):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in ended:
                self._end_block()
                for tag, _ in self.open[k:]:
                    self.count[tag] -= 1
                    self.silent -= tag in SILENT
                del self.open[k:]
                if self.link is not None and self.link > k:
                    self.link = None
                return
            if self.open[k][0] in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._pop({"p"}, {"table"})
            if tag in ENDS:
                self._pop(*ENDS[tag])
            self._end_block()
        if tag in EMPTY:
            if tag != "wbr":
                self.run.append((" ", False))
        elif tag in BLOCKS or tag in SILENT:
            own = dict(attrs)
            names = " ".join(own.get(x) or "" for x in ("class", "id", "role"))
            self.open.append((tag, self._add(tag, names, own.get("data-main")) if tag in BLOCKS else self.open[-1][1]))
            self.count[tag] += 1
            self.silent += tag in SILENT
        elif tag == "a":
            self.link = len(self.open)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "a":
            self.link = None
        elif tag in BLOCKS or tag in SILENT:
            self._pop({tag})

    def handle_data(self, data):
        if not self.silent:
            self.run.append((data, self.link is not None))


def describe(page: Page) -> np.ndarray:
    """A row of numbers for each element of a page."""
    parent = np.maximum(page.parent, 0)
    n = len(parent)
    below = np.array([page.chars, page.linked, page.stops, [1] * n], float)
    sums = below.T.tolist()
    for k in range(n - 1, 0, -1):
        own, up = sums[k], sums[page.parent[k]]
        for i in range(4):
            up[i] += own[i]
    chars, linked, stops, elements = np.array(sums).T
    depth, above = [0] * n, [(0, 0)] * n
    place, kin, same = [0] * n, [0] * n, Counter()
    for k in range(1, n):
        up = page.parent[k]
        depth[k] = depth[up] + 1
        above[k] = above[up][0] + page.main[up], above[up][1] + page.beside[up]
        place[k] = kin[up]
        kin[up] += 1
        same[up, page.tag[k]] += 1
    siblings = np.array(kin)[parent]
    alike = np.array([same[up, tag] for up, tag in zip(page.parent, page.tag)])
    family = np.array([page.parent[k] == page.parent[k - 1] for k in range(n)])
    log = np.log1p(chars)
    columns = [
        page.main, page.beside, *np.array(above).T, np.minimum(depth, 30), log, chars / max(1, chars[0]), np.log1p(chars / elements),
        linked / np.maximum(1, chars), stops / np.maximum(1, chars) * 50, np.log1p(below[0]), np.log1p(siblings),
        place / np.maximum(1, siblings), alike / np.maximum(1, siblings), chars / np.maximum(1, chars[parent]),
        np.where(family, np.roll(log, 1), 0), *([tag in kind for tag in page.tag] for kind in _KINDS)]
    return np.column_stack(columns).astype(float)


def arranged_pages(html: str, layouts: int = LAYOUTS) -> Iterator[str]:
    """Pages made of a page's own words, with all usual parts and the main text marked.

    Most parts have their usual tag or a telling word in an attribute; some have
    neither, so that density, links and neighbours count too."""
    words = [word for _, text in Page(html).texts for word in text.split()]
    rng = np.random.default_rng(zlib.crc32(html.encode("utf-8", "replace")))
    if not words:
        return

    def some(least: int, most: int) -> str:
        at = int(rng.integers(len(words)))
        return escape(" ".join((words * (1 + most // len(words)) + words)[at : at + int(rng.integers(least, most + 1))]))

    def wrap(tag: str, names: str, inner: str, mark: str = "", sure: bool = False) -> str:
        chosen = rng.random()
        name = str(rng.choice(names.split()))
        if chosen < 0.4:
            return f"<{tag}{mark}>{inner}</{tag}>" if tag != "div" and tag != "section" else f'<{tag} class="{name}"{mark}>{inner}</{tag}>'
        if chosen < 0.9 or sure:
            return f'<div {rng.choice(["class", "id"])}="{name}{rng.choice(["", "-box", " wide"])}"{mark}>{inner}</div>'
        return f"<div{mark}>{inner}</div>"

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/">{some(1, 4)}</a></li>' for _ in range(n)) + "</ul>"

    def paragraphs(n: int, most: int) -> str:
        return "".join(f"<p>{some(1, most)}</p>" for _ in range(n))

    def part(name: str) -> str:
        tag, names = PARTS[name]
        few = int(rng.integers(1, 8))
        inner = {
            "header": lambda: rng.choice([f"<h1>{some(1, 4)}</h1>", f"<p>{some(1, 12)}</p>", some(1, 6)]), "menu": lambda: links(few),
            "footer": lambda: rng.choice([some(2, 25), paragraphs(2, 15), links(few)]),
            "sidebar": lambda: f"<h3>{some(1, 4)}</h3>" + rng.choice([links(few), paragraphs(few, 30)]),
            "notice": lambda: rng.choice([some(4, 40), paragraphs(1, 40)]) + "<button>OK</button>",
            "advert": lambda: rng.choice([some(2, 30), paragraphs(1, 30), f'<a href="/">{some(2, 10)}</a>']),
            "comments": lambda: f"<h3>{some(1, 3)}</h3>" + "".join(
                rng.choice([f'<div class="comment"><p>{text}</p></div>', f"<article><p>{text}</p></article>", f"<p>{text}</p>", f"<li>{text}</li>"])
                for text in (some(2, 60) for _ in range(few))),
            "form": lambda: f"<label>{some(1, 5)}</label><input><p>{some(2, 20)}</p><button>OK</button>",
        }[name]()
        return wrap(tag, names, str(inner), ' data-main="0"', sure=name in ("comments", "notice", "sidebar"))

    for _ in range(layouts):
        inner = [f"<h1>{some(2, 12)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(int(rng.integers(1, 12))):
            inner.append(str(rng.choice([paragraphs(1, 150), paragraphs(2, 60), paragraphs(1, 4), some(5, 80), f"<h2>{some(1, 8)}</h2>{paragraphs(1, 90)}",
                                         f"<ul><li>{some(2, 20)}</li><li>{some(2, 20)}</li></ul>", f"<blockquote>{some(5, 40)}</blockquote>",
                                         f"<table><tr><td>{some(1, 5)}</td><td>{some(1, 5)}</td></tr></table>"], p=[0.4, 0.2, 0.1, 0.06, 0.1, 0.06, 0.04, 0.04])))
        bare = rng.random() < 0.15  # nothing but main text
        loose, often = bare or rng.random() < 0.15, 0.0 if bare else 0.6
        if loose:  # directly in the page, without an element of its own
            inner = [re.sub(r"<(p|h1|h2|ul|blockquote|table)>", r'<\1 data-main="1">', x if x[0] == "<" else f"<p>{x}</p>") for x in inner]
        for name in rng.choice(list(PARTS), int(rng.integers(0, 3)), replace=False):
            if name not in ("header", "footer") and often:
                inner.insert(int(rng.integers(1, len(inner) + 1)), part(name))
        main = "".join(inner) if loose else wrap(str(rng.choice(["article", "main"])), MAIN_WORDS, "".join(inner), ' data-main="1"')
        before = [part(x) for x in ("notice", "header", "menu", "advert") if rng.random() < often]
        after = [part(x) for x in ("sidebar", "advert", "comments", "form", "footer") if rng.random() < often]
        middle = "".join([main, *after[:-1]])
        middle = f'<div class="{rng.choice(["wrapper", "page", "container", "row"])}">{middle}</div>' if rng.random() < 0.4 else middle
        yield main if bare else f"<html><head><title>{some(1, 5)}</title></head><body>{''.join(before)}{middle}{''.join(after[-1:])}</body></html>"


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for html in batch["html"].to_pylist():
            page = Page(html or "")
            yield pa.RecordBatch.from_arrays([pa.array(describe(page).tolist()), pa.array(page.mark, pa.float64())], ["features", "label"])


def _arranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for html in batch["html"].to_pylist():
            yield pa.RecordBatch.from_arrays([pa.array(list(arranged_pages(html or "")), pa.string())], ["html"])


@dataclass
class Trees:
    """Boosted trees as tables: a row per tree, a column per node. A leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    def chance(self, rows: np.ndarray) -> np.ndarray:
        at, tree = np.zeros((len(rows), len(self.value)), int), np.arange(len(self.value))
        for _ in range(self.depth):
            right = np.take_along_axis(rows, self.feature[tree, at], 1) > self.threshold[tree, at]
            at = self.children[tree, at, right.astype(int)]
        return 1 / (1 + np.exp(-2 * self.value[tree, at].sum(1)))


def tables_of(model: GBTClassificationModel) -> Trees:
    tables = []
    for tree, weight in zip(model.trees, model.treeWeights):
        nodes, waiting = [], [tree._java_obj.rootNode()]
        for node in waiting:
            if node.subtreeDepth():
                nodes.append((node.split().featureIndex(), node.split().threshold(), len(waiting), len(waiting) + 1, 0.0))
                waiting += [node.leftChild(), node.rightChild()]
            else:
                nodes.append((0, 0.0, len(nodes), len(nodes), weight * node.prediction()))
        tables.append(nodes)
    full = np.array([nodes + [(0,) * 5] * (max(map(len, tables)) - len(nodes)) for nodes in tables])
    return Trees(full[..., 0].astype(int), full[..., 1], full[..., 2:4].astype(int), full[..., 4], max(t.depth for t in model.trees))


def fit_main_text(marked: DataFrame) -> Trees:
    """Trees fitted on ``html`` in which main text has the attribute data-main="1",
    and what is to be dropped within it data-main="0"."""
    examples = keep(marked.select("html").mapInArrow(_examples, "features array<double>, label double"), "page-elements")
    if examples.select("label").distinct().count() < 2:  # nothing to tell apart, so nothing is main text
        return Trees(np.zeros((1, 1), int), np.zeros((1, 1)), np.zeros((1, 1, 2), int), np.full((1, 1), -9.0), 0)
    model = GBTClassifier(maxIter=TREES, maxDepth=5, stepSize=0.3, seed=1).fit(examples.select(array_to_vector("features").alias("features"), "label"))
    return tables_of(model)


def choose(page: Page, chance: np.ndarray) -> list[bool]:
    """Which elements are main text: the likeliest choice for the whole page in
    which main text, once begun, ends for good where it is dropped."""
    chance = np.clip(chance, 1e-4, 1 - 1e-4)
    inside, dropped = (-np.log(chance)).tolist(), (-np.log(1 - chance)).tolist()
    outside = dropped.copy()
    for k in range(len(inside) - 1, 0, -1):
        up = page.parent[k]
        inside[up] += min(inside[k], dropped[k])
        outside[up] += min(inside[k] + NEW_PLACE, outside[k])
        dropped[up] += dropped[k]
    state = ["in" if inside[0] + NEW_PLACE < outside[0] else "out"]
    for k in range(1, len(inside)):
        up = state[page.parent[k]]
        if up == "out":
            state.append("in" if inside[k] + NEW_PLACE < outside[k] else "out")
        else:
            state.append("in" if up == "in" and inside[k] <= dropped[k] else "dropped")
    return [x == "in" for x in state]


def extract_main_text(pages: DataFrame, trees: Trees) -> DataFrame:
    """The input rows with text added, replacing a column of that name.

    Character references are decoded, white space within a block is one space, and
    blocks are joined by one space in page order. A null or empty page, or one
    without main text, has an empty text. Repeated rows are treated alike."""
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SCORED_PAGES):
                some = batch.slice(first, SCORED_PAGES)
                read = [Page(html or "") for html in some["html"].to_pylist()]
                chances = shared.value.chance(np.concatenate([describe(page) for page in read]))
                texts = []
                for page, chance in zip(read, np.split(chances, np.cumsum([len(page.tag) for page in read])[:-1])):
                    chosen = choose(page, chance)
                    texts.append(" ".join(text for at, text in page.texts if chosen[at]))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], [*some.schema.names, "text"])

    rest = pages.drop("text")
    return rest.mapInArrow(extract, rest.withColumn("text", F.lit("").cast("string")).schema)


def fit_on_pages(pages: DataFrame) -> Trees:
    """Trees fitted on layouts arranged from about ``FIT_PAGES`` of the pages, chosen by a hash of their address."""
    share = min(1.0, FIT_PAGES / max(1, pages.count()))
    chosen = pages.where(F.pmod(F.xxhash64(*(x for x in ("page_id", "url") if x in pages.columns)), F.lit(1_000_003)) < share * 1_000_003)
    return fit_main_text(chosen.select("html").repartition(8).mapInArrow(_arranged, "html string"))


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_on_pages(pages)).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
