"""The main text of web pages, by a graphical model over each page's element tree.

Every block element is main text, is something else, or holds both. Its tag,
names, length and links speak for one of these, and so does its parent: parts of
an article are mostly article, parts of a menu are menu. Sum-product messages, up the tree and down
again, turn both into each block's probability. The potentials are counted on
pages whose markup tells where the article is, on top of prior counts for names
that web authors commonly give to menus, adverts and the like.

Text is decoded, white space within a block becomes one space, and blocks are
joined in page order by a line feed. Odd rows: a null or empty page, or one
without main text, gives an empty text; broken markup is read as browsers do in
the common cases (open paragraphs and list items end where the next begins).
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighline.llm.tables import read

#: Pages with an article or main element to learn from, picked by a hash of their id.
LABELLED_PAGES = 20_000
#: Kinds of blocks whose weights a task remembers before it starts afresh; saves time only.
REMEMBERED_BLOCKS = 50_000
LEAST_COUNT = 3

TEXTS = "page_id long, url string, text string, n_chars long"

_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td "
    "template tfoot th thead title tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style noscript iframe svg textarea template title".split())
# In any case, but for these letters alone: others change length between cases.
_RAW_ENDS = {tag: re.compile(f"</{tag}", re.IGNORECASE | re.ASCII) for tag in _RAW}
#: An element of the key's name ends an open element of the listed names, unless one of ``_SCOPES`` lies between.
_ENDS = {name: ("p",) for name in _BLOCKS - {"option", "button", "caption", "tr", "td", "th", "tbody", "thead", "tfoot"}} | {
    "li": ("li", "p"), "dd": ("dd", "dt", "p"), "dt": ("dd", "dt", "p"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)
}
_SCOPES = frozenset("article aside body div dl footer form header main nav ol section table ul".split())

OTHER, MAIN, BOTH = STATES = (0, 1, 2)
#: Blocks that prior counts weigh against; pages' own counts are scaled to as many.
PRIOR_BLOCKS = 1000.0
# Prior counts by state of names (tags, classes, ids): some speak for themselves, some tags serve any part of a page.
_PRIOR = dict.fromkeys(
    "ad ads advert advertisement advertising aside banner breadcrumb breadcrumbs button comment comments consent cookie cookies copyright "
    "disclaimer discussion disqus footer form gdpr head header label legend login masthead menu nav navbar navigation newsletter notice notices option "
    "pagination popup promo promoted related reply respond replies search select share sharing sidebar signup social sponsor sponsored "
    "subscribe tags title toolbar widget".split(), (200.0, 0.2, 0.2)
) | dict.fromkeys("article main".split(), (0.2, 200.0, 2.0)) | dict.fromkeys("content entry post story".split(), (2.0, 200.0, 60.0)) | dict.fromkeys("html body".split(), (0.2, 2.0, 200.0)) | dict.fromkeys(
    "blockquote dd div dl dt figure li ol section table tbody td th tr ul".split(), (100.0, 100.0, 20.0)
) | dict.fromkeys("h1 h2 h3 h4 h5 h6 p pre".split(), (60.0, 200.0, 2.0))
#: Length and share of links tell less, since every part has short blocks and long ones.
_PRIOR_MEASURE = (60.0, 60.0, 60.0)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?A-Za-z][^>]*+(?:>|\Z)|[^<]++|<", re.S
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_NAME_PART = re.compile(r"[a-z]+")


class Node:
    """A block element: its own text and how much of it is links, and the tree around it."""

    __slots__ = ("chars", "inside", "linked", "names", "parent", "sentence", "tag")

    def __init__(self, tag: str, names: frozenset[str], parent: int, inside: tuple[bool, bool]):
        self.tag, self.names, self.parent, self.inside = tag, names, parent, inside
        self.chars = self.linked = 0
        self.sentence = False


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements, parents first, and the pieces of text with the element that holds each."""
    nodes = [Node("html", frozenset(), -1, (False, False))]
    stack: list[tuple[str, int]] = [("html", 0)]  # open elements, each with the block it lies in
    pieces: list[tuple[int, list[str]]] = []
    links, split, skip_to, position = 0, True, 0, 0
    for m in _TOKEN.finditer(page):
        position = m.start()
        if position < skip_to:
            continue
        tag = m[2]
        if tag is None:
            text = m[0]
            if text[0] == "<" and len(text) > 1:
                continue
            at = stack[-1][1]
            if split or pieces[-1][0] != at:
                pieces.append((at, []))
                split = False
            text = html.unescape(text)
            pieces[-1][1].append(text)
            nodes[at].chars += len(text)
            nodes[at].linked += len(text) * (links > 0)
            nodes[at].sentence |= "." in text
            continue
        tag = tag.lower()
        if m[1]:
            if tag == "a":
                links = max(0, links - 1)
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if stack[i][0] in _SCOPES and tag not in _SCOPES:
                    break
            split |= tag in _BLOCKS
        elif tag == "br":
            if not split:
                pieces[-1][1].append(" ")
        elif tag in _RAW:
            end = _RAW_ENDS[tag].search(page, m.end())
            skip_to = end.start() if end else len(page)
        else:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in _ENDS.get(tag, ()):
                    del stack[i:]
                    break
                if stack[i][0] in _SCOPES:
                    break
            block = stack[-1][1]
            if tag in _BLOCKS:
                names = frozenset(part for found in _NAMES.findall(m[3]) for part in _NAME_PART.findall(found.lower()))
                around, against = nodes[block].inside
                bad = any(name in _PRIOR and _PRIOR[name][OTHER] == 200 for name in (tag, *names))
                nodes.append(Node(tag, names, block, (around or tag in ("article", "main"), against or bad)))
                block, split = len(nodes) - 1, True
            if tag not in _VOID:
                stack.append((tag, block))
                links += tag == "a"
    return nodes, [(at, " ".join("".join(parts).split())) for at, parts in pieces]


def features(node: Node) -> tuple[str, ...]:
    own = [node.tag, *sorted(node.names - {node.tag})]
    if node.chars:
        own += [f"chars {min(node.chars.bit_length(), 9)}{' .' if node.sentence else ''}", f"links {4 * node.linked // node.chars}"]
    return tuple(own)


def states(nodes: list[Node]) -> list[int]:
    """The state of each block of a page whose markup marks the article."""
    found = [MAIN if node.inside == (True, False) else OTHER for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        above = nodes[i].parent
        if found[i] != OTHER and found[above] == OTHER and not nodes[above].inside[1]:
            found[above] = BOTH
    return found


class Model:
    """Potentials of features for each state, and of child states under each parent state."""

    def __init__(self, weights: dict[str, tuple[float, ...]], edges: list[tuple[float, ...]]):
        self.weights, self.edges = weights, edges
        self.known: dict[tuple[str, ...], tuple[float, ...]] = {}

    @classmethod
    def from_counts(cls, counts: dict[str, tuple[float, ...]]) -> Model:
        """``counts`` has, by feature, the blocks of each state."""
        blocks = counts.get("all", (0, 0, 0))
        scale = PRIOR_BLOCKS / max(sum(blocks), 1)
        weights = {}
        for name in counts.keys() | _PRIOR.keys():
            if name != "all" and not name.startswith("edge "):
                seen, prior = counts.get(name, (0, 0, 0)), _PRIOR.get(name, _PRIOR_MEASURE if " " in name else (1.0, 1.0, 1.0))
                shares = [(n * scale + more) / (total * scale + PRIOR_BLOCKS / 3) for n, more, total in zip(seen, prior, blocks, strict=True)]
                weights[name] = tuple(math.log(share / max(shares)) for share in shares)
        # Parts of main text and of other parts stay what they are, unless pages show otherwise.
        prior = {OTHER: (200.0, 0.2, 0.2), MAIN: (5.0, 200.0, 1.0), BOTH: (50.0, 50.0, 10.0)}
        edges = []
        for parent in STATES:
            seen = counts.get(f"edge {parent}", (0, 0, 0))
            sums = [n * scale + more for n, more in zip(seen, prior[parent], strict=True)]
            edges.append(tuple(n / sum(sums) for n in sums))
        return cls(weights, edges)

    def _own(self, node: Node) -> tuple[float, ...]:
        key = features(node)
        if key not in self.known:
            if len(self.known) > REMEMBERED_BLOCKS:
                self.known.clear()
            sums = [sum(w) for w in zip((0.0, 0.0, 0.0), *(self.weights[f] for f in key if f in self.weights), strict=True)]
            self.known[key] = tuple(math.exp(max(x - max(sums), -30.0)) for x in sums)
        return self.known[key]

    def marginals(self, nodes: list[Node]) -> list[tuple[float, ...]]:
        """Each block's weight for every state, by exact messages over the tree."""
        below = [self._own(node) for node in nodes]
        up: list[tuple[float, ...]] = [(1.0, 1.0, 1.0)] * len(nodes)
        (oo, om, ob), (mo, mm, mb), (bo, bm, bb) = self.edges
        for i in range(len(nodes) - 1, 0, -1):
            x, y, z = below[i]
            a, b, c = up[i] = (oo * x + om * y + ob * z, mo * x + mm * y + mb * z, bo * x + bm * y + bb * z)
            x, y, z = below[nodes[i].parent]
            x, y, z = x * a, y * b, z * c
            top = max(x, y, z)
            below[nodes[i].parent] = (max(x / top, 1e-60), max(y / top, 1e-60), max(z / top, 1e-60))
        for i in range(1, len(nodes)):
            (x, y, z), (a, b, c) = below[nodes[i].parent], up[i]
            a, b, c = x / a, y / b, z / c
            x, y, z = below[i]
            x, y, z = x * (oo * a + mo * b + bo * c), y * (om * a + mm * b + bm * c), z * (ob * a + mb * b + bb * c)
            top = max(x, y, z)
            below[i] = (max(x / top, 1e-60), max(y / top, 1e-60), max(z / top, 1e-60))
        return below


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature counts over pages whose markup marks the article; its menus, adverts and the like are no main text."""
    counts = [Counter() for _ in STATES]
    for batch in batches:
        for page in batch.column("html").to_pylist():
            nodes, _ = parse(page or "")
            found = states(nodes)
            if MAIN in found:
                for node, state in zip(nodes, found, strict=True):
                    counts[state].update(["all", *features(node)])
                    if node.parent >= 0:
                        counts[state][f"edge {found[node.parent]}"] += 1
    names = list(set().union(*counts))
    columns = [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in counts)]
    yield pa.RecordBatch.from_arrays(columns, ["feature", "other", "main", "both"])


def train(pages: DataFrame, labelled_pages: int = LABELLED_PAGES) -> Model:
    """The model of at most ``labelled_pages`` pages with an article or main element."""
    chosen = pages.where("html rlike '(?i)<(article|main)[ >]'").select("page_id").distinct()
    chosen = chosen.orderBy(F.xxhash64("page_id"), "page_id").limit(labelled_pages)
    rows = (
        pages.join(F.broadcast(chosen), "page_id").select("html")
        .mapInArrow(count_features, "feature string, other long, main long, both long")
        .groupBy("feature").agg(*(F.sum(state).alias(state) for state in ("other", "main", "both")))
        .where(f"other + main + both >= {LEAST_COUNT}").collect()
    )
    return Model.from_counts({r.feature: (r.other, r.main, r.both) for r in rows})


def main_text(page: str | None, model: Model) -> str:
    if not page:
        return ""
    nodes, pieces = parse(page)
    weights = model.marginals(nodes)
    return "\n".join(text for at, text in pieces if text and weights[at][MAIN] >= weights[at][OTHER])


def extract(pages: DataFrame, model: Model) -> DataFrame:
    """The main text of every page (page_id, url, html)."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(page, model) for page in batch.column("html").to_pylist()]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(texts, TEXTS)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page of the folder."""
    pages = read(spark, folder, "pages")
    return extract(pages, train(pages))
