"""Main text of web pages: boosted trees judge a page's elements, one decision per subtree.

No page comes with its main text marked. The trees learn from pages of the
table whose tags or text tell article and surroundings apart; their blocks are
laid out anew in several ways, so that the trees also know pages made of plain
``div`` elements, and notices, forms and comments that few pages have.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html import escape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipscope.llm.trees import FlatTrees, train

#: Elements inside a line of text; all others begin and end a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag, and elements whose text is never shown.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head script style template noscript title textarea select svg math iframe object".split())
#: Elements that end an open one of the same group up to the given ancestors.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}

#: Words in class, id and role that speak for and against main text.
FOR = set("article body content entry main page post story text".split())
AGAINST = set(
    "ad ads advert advertisement aside author banner breadcrumb breadcrumbs byline comment comments consent cookie copyright footer form header login "
    "menu nav navbar navigation newsletter notice pagination popup promo recommended related replies reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe tags toolbar widget".split()
)
MAIN_TAGS = {"article", "main"}
OTHER_TAGS = set("aside button dialog fieldset footer form header menu nav".split())
TEXT_TAGS = set("blockquote figcaption h1 h2 h3 h4 h5 h6 p pre td th".split())

#: Part of a page's text from which on an element may be the whole article.
MOST_TEXT = 0.6
#: Pages that the trees learn from, and layouts made of each.
SAMPLE_PAGES, LAYOUTS = 300, 8


class Page(HTMLParser):
    """Block elements of a page in order, and its text blocks with the element each stands in."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.words, self.marks = ["body"], [-1], [set()], [""]
        self.links, self.block = 0, 0
        self.open = [0]
        self.hidden: list[str] = []
        self.texts: list[list] = []  # element, block, text, characters of it in links
        self.feed(html)
        self.close()

    def _end(self, at: int) -> None:
        del self.open[at:]
        self.block += 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.append(tag)
            elif tag != "body" or self.hidden != ["head"]:
                return
            else:
                self.hidden.clear()
        if tag == "br":
            self.handle_data(" ")
        if tag == "a":
            self.links += 1
        if tag in HIDDEN:
            self.hidden.append(tag)
        if tag in INLINE or tag in HIDDEN or tag in ("html", "body"):
            return
        if self.tags[self.open[-1]] == "p":
            self._end(len(self.open) - 1)
        if tag in ENDS:
            same, within = (x.split() for x in ENDS[tag])
            for at in range(len(self.open) - 1, 0, -1):
                name = self.tags[self.open[at]]
                if name in within:
                    break
                if name in same:
                    self._end(at)
                    break
        self.block += 1
        if tag not in VOID:
            named = dict(attrs)
            self.tags.append(tag)
            self.parents.append(self.open[-1])
            self.words.append(set(re.findall(r"[a-z]+", " ".join(named.get(k) or "" for k in ("class", "id", "role")).lower())))
            self.marks.append(named.get("data-part") or "")
            self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag) :]
            return
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag not in INLINE:
            at = next((k for k in range(len(self.open) - 1, 0, -1) if self.tags[self.open[k]] == tag), len(self.open))
            self._end(at)

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        linked = len(data) if self.links else 0
        if self.texts and self.texts[-1][1] == self.block:
            self.texts[-1][2] += data
            self.texts[-1][3] += linked
        else:
            self.texts.append([self.open[-1], self.block, data, linked])


def element_features(page: Page) -> np.ndarray:
    """One row per block element: its tag, attribute words, depth, siblings and the text below it."""
    n = len(page.tags)
    parent = np.array(page.parents)
    chars, linked, stops, below = (np.zeros(n) for _ in range(4))
    for element, _, text, links in page.texts:
        size = len(text.strip())
        chars[element] += size
        linked[element] += min(links, size)
        stops[element] += text.count(". ") + text.count(", ") + text.rstrip().endswith((".", "!", "?"))
    depth, nth, siblings = np.zeros(n), np.zeros(n), np.zeros(n)
    for k in range(1, n):
        depth[k] = depth[parent[k]] + 1
        nth[k] = siblings[parent[k]]
        siblings[parent[k]] += 1
    for k in range(n - 1, 0, -1):
        for total in (chars, linked, stops):
            total[parent[k]] += total[k]
        below[parent[k]] += below[k] + 1
    good = np.array([len(w & FOR) for w in page.words], float)
    bad = np.array([len(w & AGAINST) for w in page.words], float)
    kind = lambda names: np.array([t in names for t in page.tags], float)
    main, other = kind(MAIN_TAGS), kind(OTHER_TAGS)
    for k in range(1, n):  # what the elements around it say
        good[k] += 0.1 * (good[parent[k]] > 0)
        bad[k] += 0.1 * (bad[parent[k]] > 0)
        main[k] = max(main[k], 0.5 * (main[parent[k]] > 0))
        other[k] = max(other[k], 0.5 * (other[parent[k]] > 0))
    size = np.maximum(chars, 1)
    return np.stack(
        [main, other, kind(TEXT_TAGS), kind({"ul", "ol", "li", "dl"}), good, bad, depth, nth, siblings[parent], below,
         np.log1p(chars), chars / max(chars[0], 1), linked / size, stops / size, below / size,
         chars[parent] / max(chars[0], 1), (linked / size)[parent]],
        axis=1,
    )


def kept_elements(page: Page, scores: np.ndarray) -> np.ndarray:
    """The elements to keep: the choice of the highest total log odds in which every kept one has a kept parent.

    Trees that have learnt nothing speak neither for nor against an element, and it stays.
    """
    scores = np.clip(scores, 0.01, 0.99)
    gain = np.log(scores / (1 - scores))
    for k in range(len(gain) - 1, 0, -1):
        gain[page.parents[k]] += max(0.0, gain[k])
    kept = np.ones(len(gain), bool)
    for k in range(1, len(gain)):
        kept[k] = kept[page.parents[k]] and gain[k] >= 0
    return kept


def _fullest_element(page: Page) -> int:
    """The innermost element that holds most of a page's text outside links; 0 is the page itself."""
    own = np.zeros(len(page.tags))
    for element, _, text, links in page.texts:
        own[element] += max(0, len(text.strip()) - links)
    for k in range(len(own) - 1, 0, -1):
        own[page.parents[k]] += own[k]
    found = 0
    for k in range(1, len(own)):
        if page.parents[k] == found and page.tags[k] not in TEXT_TAGS and own[k] > own[0] * MOST_TEXT:
            found = k
    return found


def _layouts(html: str, seed: int) -> Iterator[str]:
    """Pages made of the blocks of one page, with ``data-part`` telling main text (1) from the rest (0)."""
    page = Page(html)
    centre = None if MAIN_TAGS & set(page.tags) else _fullest_element(page)
    side = []
    for k, (tag, parent, words) in enumerate(zip(page.tags, page.parents, page.words, strict=True)):
        above = side[parent] if side else None
        inside = tag in MAIN_TAGS or k == centre
        side.append("0" if tag in OTHER_TAGS or words & AGAINST else above if above else "1" if inside else None)
    if centre:
        side = [x or "0" for x in side]
    main, rest = ([escape(" ".join(t.split())) for e, _, t, _ in page.texts if side[e] == x and t.strip()] for x in "10")
    if not main or not rest:
        return
    draw = random.Random(seed)
    part = lambda tag, name, inner: f'<{tag} data-part="0"{f" class={chr(34)}{name}{chr(34)}" if name else ""}>{inner}</{tag}>'
    links = lambda: "<ul>" + "".join(f'<li><a href="#">{x[:30]}</a></li>' for x in draw.choices(rest, k=draw.randint(3, 9))) + "</ul>"
    line = lambda: f"<p>{draw.choice(rest)}</p>"
    # Not every page names its menus and adverts.
    maybe = lambda name: name if draw.random() < 0.4 else ""
    prose = lambda: "".join(f"<p>{x[:400]}</p>" for x in draw.choices(main, k=draw.randint(1, 4)))
    makers = [
        lambda: part(*draw.choice([("nav", ""), ("div", maybe("menu")), ("div", maybe("navbar")), ("div", "breadcrumb")]), links()),
        lambda: part(*draw.choice([("aside", ""), ("div", maybe("sidebar")), ("div", "related")]), line() + links()),
        lambda: part("div", maybe(draw.choice(["ad", "advert", "promo banner", "sponsored"])), draw.choice(rest)),
        lambda: part("div", draw.choice(["cookie-notice", "notice", "consent"]), line() + "<button>OK</button>"),
        lambda: part("form", draw.choice(["", "search", "newsletter"]), f"<label>{draw.choice(rest)[:40]}</label><input>"),
        lambda: part(*draw.choice([("section", "comments"), ("div", "comments"), ("div", "replies")]), f'<div class="comment">{prose()}</div>'),
    ]
    for _ in range(LAYOUTS):
        tag, name = draw.choice([("article", ""), ("main", ""), ("div", "content"), ("div", "post-content"), ("section", "story"), ("div", "")])
        blocks = [f"<h1>{main[0][:80]}</h1>"] + [draw.choice(["<p>{}</p>"] * 6 + ["<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>", "<h2>{}</h2>"]).format(x) for x in main]
        if draw.random() < 0.4:
            blocks.insert(draw.randint(1, len(blocks)), draw.choice(makers)())
        text = f'<{tag} data-part="1" class="{name}">{"".join(blocks)}</{tag}>'
        top = part(*draw.choice([("header", ""), ("div", maybe("header"))]), line()) + makers[0]()
        end = part(*draw.choice([("footer", ""), ("div", maybe("footer"))]), draw.choice(rest))
        others = [draw.choice(makers)() for _ in range(draw.randint(0, 4))]
        cut = draw.randint(0, len(others))
        yield f"<body>{top}{''.join(others[:cut])}{text}{''.join(others[cut:])}{end}</body>"


def fit_main_text(pages: DataFrame) -> FlatTrees:
    """Learn which elements hold main text from up to ``SAMPLE_PAGES`` pages of the table.

    The sample is the pages whose hashed ids come first. On a page without
    ``article`` or ``main``, the element with most of the text outside links
    stands for the article. A page that has nothing else teaches nothing, and
    where no page teaches anything, all text is kept.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, labels = [], []
            for seed, html in zip(batch.column("seed").to_pylist(), batch.column("html").to_pylist(), strict=True):
                for layout in _layouts(html, seed):
                    page = Page(layout)
                    marks = page.marks
                    for k in range(1, len(marks)):
                        marks[k] = marks[k] or marks[page.parents[k]]
                    known = [k for k, mark in enumerate(marks) if mark]
                    features += element_features(page)[known].tolist()
                    labels += [int(marks[k]) for k in known]
            yield pa.record_batch([pa.array(features, pa.list_(pa.float64())), pa.array(labels, pa.int32())], names=["features", "label"])

    seeded = pages.where("html is not null").select(F.xxhash64("page_id", "url").alias("seed"), "html")
    first = seeded.orderBy("seed").limit(SAMPLE_PAGES).repartition(8)
    return train(first.mapInArrow(examples, "features array<double>, label int"), trees=30, depth=5)


def extract_main_text(pages: DataFrame, trees: FlatTrees) -> DataFrame:
    """Main text of every page of ``pages``, which has ``page_id``, ``url`` and ``html``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by an empty line in page order. Returns
    ``page_id``, ``url``, ``text`` and ``n_chars``. A null or empty page, or one
    without main text, has an empty text; broken markup is read as far as it
    makes sense.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                pages = [Page(html or "") for html in batch.column("html").to_pylist()]
                ends = np.cumsum([len(p.tags) for p in pages])
                scores = trees.score(np.concatenate([element_features(p) for p in pages]))
                texts = []
                for page, own in zip(pages, np.split(scores, ends[:-1]), strict=True):
                    kept = kept_elements(page, own)
                    blocks = [" ".join(text.split()) for element, _, text, _ in page.texts if kept[element]]
                    texts.append("\n\n".join(filter(None, blocks)))
                yield pa.record_batch(
                    [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"],
                )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages, fit_main_text(pages))
