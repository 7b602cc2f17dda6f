"""Main text of web pages by wrapper induction.

Pages of one host come from one template.  Their DOM trees are aligned by
simple tree matching (Yang 1991): of two nodes with equal labels, the
children are matched in order so that as many nodes as possible pair up.
Every page is then aligned with the template of its host: text that is the
same on all pages belongs to the template, text that varies fills a slot.
Menus, footers, adverts and the like may vary too; those are told by their
elements, roles and class names.  A marked article fills one slot as a whole,
so it keeps lines that all articles share, such as the name of the author,
while a box marked as an article that is the same everywhere is left out.

Text is constant only if different pages agree on it.  Pages are told apart
by their prose, so copies of one article under several addresses count as
one page and keep their text, and so does the only page of a host.

Trees are aligned where the pages lie; only one template per host and task
moves, and templates merge in two steps, so a host may have any number of pages.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.llm.common import stored

#: Siblings with equal labels that are aligned one by one; later ones count as one with the last of these.
SIBLINGS = 8
#: Elements nested deeper are not aligned; their text counts as varying.
DEPTH = 60

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^'\">]|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that a start tag of the same group closes when they are still open.
_CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
           "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_CHROME_TAGS = frozenset("nav footer aside form button menu dialog head object".split())
_CHROME_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
#: Words of class names and ids that mark anything but the article.
_CHROME_NAMES = frozenset("""ad ads advert adverts advertisement banner sponsor sponsored promo sidebar nav navbar navigation menu
    breadcrumb breadcrumbs footer comment comments commentlist disqus respond notice cookie cookies consent popup modal
    newsletter subscribe share sharing social related recommended widget toolbar pagination pager""".split())
#: Words that may stand beside them in a name: "top-ad" is an advert, "related-work" may be a chapter.
_PLAIN_NAMES = frozenset("""top bottom left right upper lower first last site page main primary secondary global mobile desktop
    list box area wrap wrapper container block section inner outer unit slot bar row col item items link links button buttons icons
    post posts article articles content header form text message signup js the""".split())
_ARTICLE = ("article", "main")
#: Elements that hold the page and are never surroundings.
_FRAME = ("html", "body", *_ARTICLE)
#: Elements whose equal siblings may serve different ends; others, such as paragraphs, count as one slot.
_CONTAINERS = frozenset("article div section ul ol dl table center fieldset".split())


class Node:
    """An element of a page: label (tag and classes), children, the text blocks of its slot, and what marks it as surroundings.

    The text of a ``whole`` element, an article or a ``main`` without articles, fills one slot.
    """
    __slots__ = ("label", "tag", "chrome", "named", "children", "blocks", "parent", "constant", "whole")

    def __init__(self, label: str, tag: str, chrome: bool, named: bool, parent: Node | None):
        self.label, self.tag, self.chrome, self.named, self.parent = label, tag, chrome, named, parent
        self.children: list[Node] = []
        self.blocks: list[str] = []
        self.constant = False
        self.whole = tag in _ARTICLE


@lru_cache(100_000)
def _marks(name: str, in_article: bool) -> bool:
    """Whether a class name or id as a whole names surroundings; the header of an article belongs to it."""
    parts = {p for p in re.split(r"[_-]+|\d+", name) if p}
    return parts <= _CHROME_NAMES | _PLAIN_NAMES and not (parts.isdisjoint(_CHROME_NAMES) and (in_article or "header" not in parts))


def _opened(tag: str, attributes: str, parent: Node, in_article: bool) -> Node:
    classes, ids, roles = [], [], []
    for key, value in _NAMES.findall(attributes) if attributes else ():
        {"role": roles, "id": ids, "class": classes}[key.lower()].extend(value.strip("\"'").lower().split())
    # Numbered names differ from page to page and would keep equal elements apart.
    label = ".".join([tag, *sorted({c for c in classes if not re.search(r"\d", c)})])
    if tag in _FRAME:
        return Node(label, tag, False, False, parent)
    chrome = (tag in _CHROME_TAGS or not _CHROME_ROLES.isdisjoint(roles) or not in_article and tag == "header"
              or bool(attributes and _HIDDEN.search(attributes)))
    return Node(label, tag, chrome, any(_marks(n, in_article) for n in classes + ids), parent)


def parse(source: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The element tree of a page and its text blocks in page order, each with the element that it starts in."""
    root = node = Node("#page", "#page", False, False, None)
    blocks: list[tuple[Node, str]] = []
    text: list[str] = []
    owner, at = root, 0
    articles: list[Node] = []                # those still open
    outermost: list[Node] = []

    def close_block():
        whole = " ".join(html.unescape("".join(text)).split())
        if whole:
            blocks.append((owner, whole))
        text.clear()

    def leave(to: Node):
        nonlocal node
        while node is not to:
            if node.tag in _ARTICLE:
                articles.pop()
            node = node.parent

    for m in _MARKUP.finditer(source):
        if m.start() > at:
            if not text:
                owner = node
            text.append(source[at:m.start()])
        at = m.end()
        tag = m[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
            continue
        if tag in _INLINE:                   # inline elements neither divide text nor matter to the template
            continue
        close_block()
        if m[2]:
            up = node
            while up and up.tag != tag:
                up = up.parent
            if up:
                leave(up.parent)
        elif tag not in _VOID:
            closed = _CLOSES.get(tag, ("p",))
            up = node
            while up.parent and up.tag in closed:
                up = up.parent
            leave(up)
            node = _opened(tag, m[4], node, bool(articles))
            node.parent.children.append(node)
            if tag in _ARTICLE:
                if not articles:
                    outermost.append(node)
                elif articles[-1].tag == "main":
                    articles[-1].whole = False
                articles.append(node)
    if not text:
        owner = node
    text.append(source[at:])
    close_block()
    if len(outermost) == 1:                  # no class name makes surroundings of what holds the only article
        up = outermost[0].parent
        while up:
            up.named, up = False, up.parent
    return root, blocks


def _hash(blocks: list[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(blocks).encode("utf-8", "replace"))


def skeleton(root: Node, members: dict[int, list[Node]] | None = None) -> list:
    """Template of one page: nodes of ``[label, lowest and highest text hash, lowest and highest page, children]``.

    A node without text has a lowest value above its highest.  Pages are told
    apart by the marked article with most prose, or else by the slot with most.
    ``members`` receives the page's elements by the ``id`` of their template node.
    """
    parts, prose, articles = [], [(0, 0)], []

    def fold(nodes: list[Node], depth: int) -> list:
        groups: list[list[Node]] = []
        same: dict[str, list[list[Node]]] = {}
        for n in nodes:
            if n.chrome or n.named:
                continue
            known = same.setdefault(n.label, [])
            if not known or n.tag in _CONTAINERS and len(known) < SIBLINGS:
                known.append([])
                groups.append(known[-1])
            known[-1].append(n)
        out = []
        for group in groups:
            blocks = [b for n in group for b in n.blocks]
            text = _hash(blocks) if blocks else None
            if blocks:
                # Squares: a paragraph outweighs a long menu.
                (articles if group[0].whole else prose).append((sum(len(b) ** 2 for b in blocks), text))
            inner = [] if depth == DEPTH else fold([c for n in group if not n.whole for c in n.children], depth + 1)
            out.append([group[0].label, *((text, text) if blocks else _NO_TEXT), *_NO_TEXT, inner])
            parts.append(out[-1])
            if members is not None:
                members[id(out[-1])] = group
        return out

    template = fold(root.children, 0)
    page = max(articles or prose)[1]
    for part in parts:
        if part[1] <= part[2]:
            part[3] = part[4] = page
    return template


#: Lowest and highest hash of no text at all.
_NO_TEXT = (1 << 64, -1)


def tree_match(a: list, b: list) -> int:
    """Nodes that pair up in the best ordered matching of two template nodes."""
    return 1 + _matching(a[5], b[5])[-1][-1] if a[0] == b[0] else 0


def _matching(xs: list, ys: list) -> list[list[int]]:
    best = [[0] * (len(ys) + 1)]
    for x in xs:
        row = [0]
        for k, y in enumerate(ys):
            row.append(max(row[k], best[-1][k + 1], best[-1][k] + tree_match(x, y) if x[0] == y[0] else 0))
        best.append(row)
    return best


def align(xs: list, ys: list) -> list[tuple[list | None, list | None]]:
    """Siblings of two templates in order, in pairs where the best matching pairs them."""
    if [x[0] for x in xs] == [y[0] for y in ys]:
        return list(zip(xs, ys))
    best, i, j, pairs = _matching(xs, ys), len(xs), len(ys), []
    while i or j:
        if i and best[i][j] == best[i - 1][j]:
            i, pair = i - 1, (xs[i - 1], None)
        elif j and best[i][j] == best[i][j - 1]:
            j, pair = j - 1, (None, ys[j - 1])
        else:
            i, j, pair = i - 1, j - 1, (xs[i - 1], ys[j - 1])
        pairs.append(pair)
    return pairs[::-1]


def merge(xs: list, ys: list) -> list:
    """Two aligned lists of sibling templates as one; nodes without a partner keep their place."""
    out, same = [], {}
    for x, y in align(xs, ys):
        part = _both(x, y) if x and y else x or y
        known = same.setdefault(part[0], [])
        if len(known) < SIBLINGS:
            known.append(len(out))
            out.append(part)
        else:
            out[known[-1]] = _both(out[known[-1]], part)
    return out


def _both(x: list, y: list) -> list:
    return [x[0], min(x[1], y[1]), max(x[2], y[2]), min(x[3], y[3]), max(x[4], y[4]), merge(x[5], y[5])]


def _slots(blocks: list[tuple[Node, str]]) -> list[tuple[Node, str, bool]]:
    """Text blocks outside surroundings, each with the element whose slot it fills and whether it lies in an article."""
    known: dict[int, tuple[bool, bool, Node | None]] = {id(None): (False, False, None)}
    out = []
    for owner, text in blocks:
        node, chain = owner, []
        while id(node) not in known:
            chain.append(node)
            node = node.parent
        drop, article, whole = known[id(node)]
        for n in reversed(chain):
            drop, article, whole = drop or n.chrome or n.named, article or n.tag in _ARTICLE, whole or (n if n.whole else None)
            known[id(n)] = drop, article, whole
        if not drop:
            slot = whole or owner
            slot.blocks.append(text)
            out.append((slot, text, article))
    return out


def page_template(source: str) -> list:
    """The template that a single page gives."""
    root, blocks = parse(source)
    _slots(blocks)
    return skeleton(root)


def main_text(source: str | None, template: list = ()) -> str:
    """Text blocks of the article, joined by empty lines; empty for a null or textless page.

    The page is aligned with its host's ``template``, and the text that fills
    slots counts.  Where some of it lies in an ``article`` or ``main`` element,
    only that does.
    """
    if not source:
        return ""
    root, blocks = parse(source)
    slots = _slots(blocks)
    members: dict[int, list[Node]] = {}
    todo = [(skeleton(root, members), template)]
    while todo:
        for mine, known in align(*todo.pop()):
            if mine and known:
                for node in members[id(mine)]:
                    node.constant = known[1] == known[2] and known[3] < known[4]
                todo.append((mine[5], known[5]))
    varying = [(text, article) for slot, text, article in slots if not slot.constant]
    return "\n\n".join([text for text, article in varying if article] or [text for text, _ in varying])


def host_templates(pages: DataFrame, html_col: str) -> DataFrame:
    """``host, template`` (as JSON) of pages with a ``host`` column."""
    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates: dict[str, list] = {}

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(templates, pa.string()),
                                               pa.array(map(json.dumps, templates.values()), pa.string())], names=["host", "template"])

        for batch in batches:
            for host, source in zip(*(c.to_pylist() for c in batch.columns)):
                own = page_template(source)
                templates[host] = merge(templates[host], own) if host in templates else own
            if len(templates) > 10_000:          # a task may meet any number of hosts
                yield rows()
                templates.clear()
        yield rows()

    def combine(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        template = []
        for t in map(json.loads, group["template"]):
            template = merge(template, t)
        return pd.DataFrame({"host": [key[0]], "template": [json.dumps(template)]})

    per_task = pages.where(F.col(html_col).isNotNull()).select("host", html_col).mapInArrow(induce, "host string, template string") \
        .withColumn("part", F.spark_partition_id() % 256)
    per_part = per_task.groupBy("host", "part").applyInPandas(combine, "host string, template string")
    return per_part.groupBy("host").applyInPandas(combine, "host string, template string")


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The input with ``text``, the main text of each page.

    Pages are grouped by the lower-cased host of their address; those without
    a readable one form a group of their own.  Null, empty and textless pages
    get an empty text.  Repeated rows give repeated results.  An input column
    ``text`` is replaced.
    """
    host = F.coalesce(F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST"))), F.lit(""))
    templates = stored(host_templates(pages.select(host.alias("host"), html_col), html_col), "host-templates") \
        .select(F.col("host").alias("_host"), F.col("template").alias("_template"))

    @F.pandas_udf("string")
    def text(source: pd.Series, template: pd.Series) -> pd.Series:
        known = {t: json.loads(t) for t in template.dropna().unique()}
        return pd.Series([main_text(s, known.get(t, [])) for s, t in zip(source, template)], dtype=object)

    return (pages.withColumn("_host", host).join(templates, "_host", "left")
            .withColumn("text", text(F.col(html_col), F.col("_template"))).drop("_host", "_template"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
